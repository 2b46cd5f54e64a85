"""Licence scan: canonical digests of texts, joined to those of known licences.

Two texts get one digest if they differ only in case, punctuation, white space,
copyright lines or equivalent spellings. Whole documents, their paragraphs and their
lines are looked up, each in full. A text of several paragraphs is found where all of
them stand in a document, whatever stands around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short licence texts and the usual one-line notices, by SPDX name. Longer texts are in license_texts.
PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""
DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE."""
KNOWN = [
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("0BSD", f"{PERMISSION}.\n\n{DISCLAIMER}"),
    (
        "ISC",
        f"{PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies."
        f"\n\n{DISCLAIMER}",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]

# Spellings that mean the same, once punctuation is gone.
SPELLINGS = {
    "licence": "license",
    "gnu gpl": "gnu general public license",
    " v2": " version 2",
    " v3": " version 3",
    " v4": " version 4",
    "non infringement": "noninfringement",
    "creative commons attribution": "cc by",
}

# All licences listed here have one of these words, so only texts with one are looked up.
NEEDED = "licen[cs]e|permission|redistribution"

# Paragraphs end at a line without words and before an item of a list.
PARAGRAPH = r"\r?\n(?:[ \t\r\f#/*;-]*\n)+(?:\s*\d{1,2}\.[ \t])?|\r?\n(?:[ \t]*\d{1,2}\.|[ \t]{2,}[*-])[ \t]"

# A line that names a holder of rights, not one of a sentence that goes on with "copyright".
HOLDER = (
    r"(?m)^[ \t#/*;-]*(?:copyright(?!\s+(?:notice|holder|owner|law|licen|interest|treat|the software|and |or |on ))"
    r"|\(c\)(?!\s+(?:you must|under ))|©)[^\n]*$"
)


def canonical(text: Column) -> Column:
    """``text`` without what does not count: case, punctuation, copyright lines and spelling variants."""
    plain = F.regexp_replace(F.lower(text), HOLDER, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for variant, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    return plain


def known_licenses(spark: SparkSession) -> DataFrame:
    """Name and text of the common licences, without titles and instructions for use around the terms."""
    rows = list(KNOWN)
    for file in files(__package__).joinpath("license_texts").iterdir():
        terms = file.read_text(encoding="utf-8").split("END OF TERMS AND CONDITIONS")[0]
        rows.append((file.name.removesuffix(".txt"), re.split(r"\n\s*Preamble\s*\n", terms)[-1]))
    return spark.createDataFrame(rows, "license string, text string")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id", known: DataFrame | None = None) -> DataFrame:
    """Known licences that stand in each text as the whole of it, as paragraphs or as a line.

    ``known`` lists them with the columns ``license`` and ``text``; a licence may have several
    texts. Without it the common ones are looked for. Returns ``key``, ``license`` and
    ``n_places`` for each licence found in a document; documents without one, null and empty
    texts give no row. Equal documents are reported each on its own. A text that is part of a
    longer one counts only where it stands without the rest. Only matches are shuffled; the
    digests of the known texts are broadcast.
    """
    spark = docs.sparkSession
    known = known_licenses(spark) if known is None else known
    parts = F.filter(F.split("text", PARAGRAPH), lambda p: canonical(p) != "")
    listed = (
        known.where(canonical(F.col("text")) != "")
        .select("license", digest(F.col("text")).alias("whole"), F.transform(parts, digest).alias("parts"), F.lower("text").rlike(NEEDED).alias("usual"))
        .distinct()
        .collect()
    )
    needed = NEEDED if all(r.usual for r in listed) else ""
    rows = [(i, r.license, len({*r.parts}), part, d) for i, r in enumerate(listed) for part, d in [(False, r.whole), *((True, d) for d in {*r.parts})]]
    wanted = spark.createDataFrame(rows, "known int, license string, n_parts int, part boolean, digest string")

    source = docs.select(docs[key].alias("id"), docs[text].alias("text")).where(F.lower("text").rlike(needed))
    paragraphs = F.split("text", PARAGRAPH)
    lines = F.flatten(F.transform(F.filter(paragraphs, lambda p: F.contains(p, F.lit("\n"))), lambda p: F.split(p, r"\r?\n")))
    units = F.concat(
        F.array(F.struct(F.lit(False).alias("part"), F.col("text").alias("unit"))),
        F.transform(F.concat(paragraphs, F.filter(lines, lambda x: F.lower(x).rlike(needed))), lambda u: F.struct(F.lit(True).alias("part"), u.alias("unit"))),
    )
    found = (
        source.select("id", F.explode(units).alias("u"))
        .select("id", "u.part", digest(F.col("u.unit")).alias("digest"))
        .join(F.broadcast(wanted), ["part", "digest"])
        .groupBy("id", "known", "license", "n_parts", "part", "digest")
        .agg(F.count("*").alias("n"))
        .groupBy("id", "known", "license", "n_parts")
        .agg(F.count_if("part").alias("seen"), F.min(F.when(F.col("part"), F.col("n"))).alias("n"), F.max(~F.col("part")).alias("whole"))
        .select("id", "known", "license", F.when(F.col("seen") == F.col("n_parts"), F.col("n")).when(F.col("whole"), 1).alias("n"))
        .where("n is not null")
    )
    # Every place of a text counts for itself, and against the texts that are part of it.
    counts = [(i, i, 1) for i in range(len(listed))] + [(i, j, -1) for i, j in contained([{*r.parts} for r in listed])]
    return (
        found.withColumnRenamed("known", "within")
        .join(F.broadcast(spark.createDataFrame(counts, "known int, within int, sign int")), "within")
        .groupBy("id", "known")
        .agg(F.max(F.when(F.col("sign") > 0, F.col("license"))).alias("license"), F.sum(F.col("n") * F.col("sign")).alias("n"))
        .where("n > 0")
        .groupBy(F.col("id").alias(key), "license")
        .agg(F.sum("n").alias("n_places"))
    )


def contained(texts: list[set[str]]) -> list[tuple[int, int]]:
    """Pairs of a text and the next longer ones that have all its paragraphs and more."""
    having = defaultdict(set)
    for i, parts in enumerate(texts):
        for part in parts:
            having[part].add(i)
    longer = [{j for j in set.intersection(*(having[p] for p in parts)) if len(texts[j]) > len(parts)} for parts in texts]
    return [(i, j) for i, above in enumerate(longer) for j in above if not any(j in longer[k] for k in above)]
