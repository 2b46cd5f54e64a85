"""Dealing rows to tasks that stay small however large the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def dealt(rows: DataFrame, size: int, *keys: str, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` with equal ``keys`` together, in enough tasks for ``size`` rows of ``per_task`` each.

    Where nearly every row is a group of its own, combining before the shuffle saves
    nothing and fills the memory of a task with its whole input. An aggregation by
    ``keys``, or by these and more columns, needs no other shuffle after this one.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-size // per_task)), *keys)
