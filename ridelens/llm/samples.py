"""Bounded training samples, chosen alike on every run and without a sort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANGE = 1 << 40


def place(key: Column) -> Column:
    """Where a row stands among all possible ones, by a hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(_RANGE))


def limit(rows: int, wanted: int) -> int:
    """The place below which about ``wanted`` of ``rows`` rows stand."""
    return _RANGE * wanted // max(rows, wanted)


def sampled(key: Column, rows: int, wanted: int) -> Column:
    """Whether a row is among about ``wanted`` of ``rows`` rows, by a hash of its key.

    All rows are taken if there are no more than ``wanted``. Null keys are never taken.
    """
    return key.isNotNull() & (place(key) < F.lit(limit(rows, wanted)))
