"""Card-transaction fraud analytics on Apache Spark.

The package turns raw card transactions into validated fact tables, fraud
aggregates, data marts, alert stores, exploratory profiles and trained fraud
models. Every operator is a function from DataFrames to DataFrames built from
Spark SQL built-ins, so Catalyst plans, prunes and distributes the work; I/O
sits at the edges in ``sources``, multi-step batch jobs in ``plans`` and
Structured Streaming jobs in ``streaming``.
"""

__version__ = "0.1.0"
