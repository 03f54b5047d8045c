"""License scan: known license sentences, then ordered rules over them.

Texts are compared in lower case with only letters and digits. A known sentence
is found where it begins and ends at a sentence end or a line break; between, it
may run over any number of lines, so headings, list items and comment marks
around it do not hide it. A document's known sentences, in order of appearance,
form a sequence of identifiers, and a license is recognised when the sentences of
its rule appear in that sequence in the rule's order. Sentences that complete a longer
rule do not count for a shorter one that it begins with.

Null and empty texts, and texts without known sentences, have no license;
repeated rows each get their result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.rows import text_rows
from txn_analytics.sources.tables import read_table

# Sentences of published license texts and notices.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-include": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "lgpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "reserved": "All rights reserved",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
# License of each ordered sequence of sentences.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-include")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-terms")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-terms")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("LGPL-2.1-or-later", ("lgpl2-terms",)),
    ("LGPL-3.0-or-later", ("lgpl3-terms",)),
    ("AGPL-3.0-or-later", ("agpl3-terms",)),
    ("MPL-2.0", ("mpl2-terms",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Unlicense", ("unlicense",)),
    # Not a license; listed so that such texts differ from those without any notice.
    ("All-Rights-Reserved", ("reserved",)),
)
# One-line tags that name a license by its identifier.
TAGGED = sorted({license_id for license_id, _ in RULES} - {"All-Rights-Reserved"} | {"GPL-2.0-only", "GPL-3.0-only"})
SENTENCES |= {f"tag-{license_id}": f"SPDX-License-Identifier: {license_id}" for license_id in TAGGED}
RULES += tuple((license_id, (f"tag-{license_id}",)) for license_id in TAGGED)
# A sentence ends at a full stop, colon, semicolon, exclamation or question mark before a space, and may end at a line break.
SENTENCE_END = r"[.:;!?]\s|[\n\r]"


def normalised(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def known_sentences(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """The names of the known sentences in ``text``, in order of appearance."""
    names = {normalised(wording): name for name, wording in sentences.items()}
    # Words with one character between them: a line feed where a sentence can end, else a space.
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_END, "\n"), r"[^a-z0-9\n]+", " ")
    plain = F.regexp_replace(F.concat(F.lit("\n"), plain, F.lit("\n")), r" ?\n[ \n]*", "\n")
    # The longest first, as some sentences begin with another.
    wordings = "|".join(w.replace(" ", r"[ \n]") for w in sorted(names, key=len, reverse=True))
    found = F.regexp_extract_all(plain, F.lit(rf"\n({wordings})(?= ?\n)"), F.lit(1))
    table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.transform(found, lambda s: F.element_at(table, F.translate(s, "\n", " ")))


def _without_longer_rules(sequence: Column, steps: tuple[str, ...], rules: tuple[tuple[str, tuple[str, ...]], ...]) -> Column:
    """``sequence`` less the sentences of rules that begin with ``steps`` and go on, which name another license."""
    for _, longer in rules:
        if len(longer) > len(steps) and longer[: len(steps)] == steps:
            between = f"(?:(?!<{re.escape(longer[0])}>).)*?"
            sequence = F.regexp_replace(sequence, between.join(f"<{re.escape(s)}>" for s in longer), "")
    return sequence


def recognise_licenses(docs: DataFrame, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """Per document row: ``sentences`` (known ones in order) and ``licenses`` (sorted, each once)."""
    rows = text_rows(docs).select("doc_id", known_sentences(F.col("text")).alias("sentences"))
    sequence = F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")
    holds = [
        F.when(_without_longer_rules(sequence, steps, rules).like("%" + "%".join(f"<{s}>" for s in steps) + "%"), F.lit(license_id))
        for license_id, steps in rules
    ]
    licenses = F.array_sort(F.array_distinct(F.array_compact(F.array(*holds))))
    return rows.select("doc_id", "sentences", licenses.alias("licenses"))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in every text of ``documents``."""
    return recognise_licenses(read_table(spark, root, "documents"))
