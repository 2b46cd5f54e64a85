"""How quality filters act on each other, in every order in which they could be applied.

Which filters a document fails is a small mask, and the mask alone decides at which step
of each order the document goes. So each mask stands for one wide integer with a field
for every step of every order, 1 where the document goes and 0 elsewhere. Adding these
integers counts all steps of all orders at once. A field has 64 bits, more than any
number of documents needs, so no field runs over into the next.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The filters of ``failures``: short, repetitive, shouting, symbols, copy.
FILTERS = "ABCDE"

FIELD_BYTES = 8

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


@lru_cache(maxsize=4)
def wide_masks(filters: str) -> list[int]:
    """For each mask of failed filters, its wide integer; bit ``i`` of a mask is filter ``i``."""
    steps = [name for order in permutations(filters) for name in order]
    wide = [0]
    for mask in range(1, 1 << len(filters)):
        failed = {name for i, name in enumerate(filters) if mask >> i & 1}
        fields = np.array([name in failed for name in steps]).reshape(-1, len(filters))
        first = fields & (fields.cumsum(axis=1) == 1)
        wide.append(int.from_bytes(first.astype("<u8").tobytes(), "little"))
    return wide


def unpacked(total: int, filters: str) -> np.ndarray:
    """The fields of a sum of wide integers: one row per order, one column per step."""
    fields = len(wide_orders(filters)) * len(filters)
    return np.frombuffer(total.to_bytes(fields * FIELD_BYTES, "little"), "<u8").astype(np.int64).reshape(-1, len(filters))


@lru_cache(maxsize=4)
def wide_orders(filters: str) -> list[str]:
    return ["".join(order) for order in permutations(filters)]


def step_counts(documents: int, removed: int, good: int, toxic: int, filters: str) -> dict[str, np.ndarray]:
    """All counts of one part from its three sums of wide integers, in the order of the fields.

    The fields hold everything else, too: a filter's failures are what it removes as the
    first step, and the failures of it alone are what it removes as the last one.
    """
    gone, at = unpacked(removed, filters), np.array([[filters.index(c) for c in order] for order in wide_orders(filters)])
    fails, alone, total = (np.zeros(len(filters), np.int64) for _ in range(3))
    fails[at[:, 0]], alone[at[:, -1]] = gone[:, 0], gone[:, -1]
    np.add.at(total, at, gone)
    found = [documents - gone.cumsum(axis=1), gone, fails[at] - gone, alone[at], unpacked(good, filters), unpacked(toxic, filters), total[at]]
    return {name: counts.ravel() for name, counts in zip(COUNTS, found)}


def audit(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of the filters does in each part.

    ``rows`` has ``part`` (string), ``mask`` (the filters that a document fails), ``good``
    and ``toxic`` (booleans) and ``n``, how many documents the row stands for. Returns one
    row per part, ``filter_order`` and ``step``, zeros included, with the counts of documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing only its filter), ``good_lost`` and ``toxic_lost``
    (among the removed), and ``shapley`` (removed by its filter, over all orders). No rows, no
    parts. Rows are counted per part and mask before they are shuffled.
    """
    counted = rows.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    orders = [order for order in wide_orders(filters) for _ in filters]
    steps = [*range(1, len(filters) + 1)] * len(wide_orders(filters))

    def run(group: pa.Table) -> pa.Table:
        masks, documents, removed, good, toxic = wide_masks(filters), 0, 0, 0, 0
        for row in group.to_pylist():
            lost = row["n"] * masks[row["mask"]]
            documents, removed = documents + row["n"], removed + lost
            good, toxic = good + lost * row["good"], toxic + lost * row["toxic"]
        counts = step_counts(documents, removed, good, toxic, filters)
        part = pa.array([group["part"][0].as_py()] * len(steps), pa.string())
        return pa.table({"part": part, "filter_order": orders, "step": pa.array(steps, pa.int32()), **counts})

    longs = ", ".join(f"{name} long" for name in COUNTS)
    return counted.groupBy("part").applyInArrow(run, f"part string, filter_order string, step int, {longs}")


def text_failures(text: Column) -> Column:
    """Mask of the filters that a whole text fails by itself; null counts as empty.

    A: under 100 words. B: under 80 % of its words differ. C: over 10 % of its characters
    are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        capitals.cast("long") * 100 > F.char_length(text).cast("long") * 10,
        text.rlike("[#$%&*|]"),
    ]
    return sum((fails.cast("int") * (1 << i) for i, fails in enumerate(failed)), F.lit(0))


def failures(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "lang") -> DataFrame:
    """The input of ``audit`` for a table of documents and their labels.

    Filter E fails a text that also stands under a smaller key, wherever that is. Texts are
    compared by their SHA-256. A null part counts as an empty string. A null key is neither
    smaller nor larger than others. Of repeated labels any 1 counts; a document without a
    label is neither good nor toxic. Texts stay where they are read; what is shuffled is their
    digest, and copies of one text are counted before they meet.
    """
    own = docs.select(
        docs[key].alias("key"),
        F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")).cast("binary"), 256)).alias("digest"),
        text_failures(docs[text]).alias("mask"),
    )
    known = labels.groupBy(labels[key].alias("key")).agg(
        F.coalesce(F.max(labels["quality"] == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(labels["toxic"] == 1), F.lit(False)).alias("toxic"),
    )
    marks = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    marked = own.join(known, "key", "left").select("key", "part", "digest", "mask", *marks)
    alike = ["digest", "mask", "part", "good", "toxic"]
    copies = (
        marked.groupBy("key", *alike).agg(F.count("*").alias("n"))
        .groupBy(*alike)
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
            F.min(F.when(F.col("key").isNotNull(), F.struct("key", "n"))).alias("first"),
        )
    )
    lowest = F.min("first.key").over(Window.partitionBy("digest"))
    originals = F.col("unnamed") + F.when(F.col("first.key") == F.col("lowest"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("mask"), originals.alias("n")),
        F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - originals).alias("n")),
    )
    return copies.withColumn("lowest", lowest).select("part", "good", "toxic", F.inline(split)).where("n > 0")
