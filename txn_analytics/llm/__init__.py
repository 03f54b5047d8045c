"""Text-corpus operators for preparing language-model training data.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``source``, ``lang``) and a ``run_<name>(spark, root)`` function that applies
it to the tables under ``root``. Nothing outside this package imports it.
"""
