"""All pairs within groups of any size, compared in blocks inside tasks.

A group is cut into blocks by a hash of the ids, and every two of its blocks meet in
one task. So no task holds more than two blocks of one group, and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK = ["task", "low", "high"]


def with_blocks(rows: DataFrame, group: list[str], sizes: DataFrame, block: int) -> DataFrame:
    """``rows`` once for each pair of blocks they belong to.

    ``sizes`` has the ``group`` columns and ``size``; groups missing there are left
    out. Adds ``task`` (a hash of the group), ``low`` and ``high`` (the blocks) and
    ``side`` (1 in the second of two different blocks). ``rows`` has a column ``id``.
    """
    blocks = sizes.select(*group, F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    return (
        rows.join(blocks, group)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64(*group))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
        .drop("blocks", "own", "other")
    )


def brought_together(rows: DataFrame, group: list[str]) -> DataFrame:
    """The rows of each pair of blocks next to each other in one partition."""
    return rows.repartition(*TASK).sortWithinPartitions(*TASK, *group)


def groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows that agree in ``columns``, as one table each."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        marks = np.stack([table[c].to_numpy() for c in columns])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            mark = tuple(marks[:, a])
            if held and mark != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = mark
    if held:
        yield pa.concat_tables(held)


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``size`` positions over links ``a, b``."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(before, root):
            return root
