"""Joins that stay balanced when one key holds a large share of the rows.

A lookup join attaches columns from a table with at most one row per key
(the registry, a rider list) to a large table (trips). A single rider can
hold a third of a day's trips; a plain shuffle join would send all of them
to one task. ``small_lookup`` spreads every key, for a lookup with few rows.
``skew_aware_lookup`` finds the keys holding at least
``hot_share`` of the rows, spreads only those keys' rows over ``buckets``
salt values, and replicates only their lookup rows to match. Everything
else joins as usual.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key holding at least this share of the rows is treated as hot.
HOT_SHARE = 0.01

# How many buckets a hot key's rows are spread over.
SALT_BUCKETS = 64


def hot_keys(big: DataFrame, key: str | list[str], hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys without nulls holding at least ``hot_share`` of ``big``'s rows.

    The per-key counts combine map-side, and at most ``1 / hot_share`` keys
    can qualify, so the result is small by construction.
    """
    keys = [key] if isinstance(key, str) else key
    counts = big.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    scaled = int(round(hot_share * 1_000_000))
    return counts.where(F.col("_n") * F.lit(1_000_000) >= F.lit(scaled) * total).select(
        *keys, F.lit(True).alias("_hot")
    )


def row_salt(rows: DataFrame, buckets: int) -> Column:
    """A salt from a hash of the row.

    The hash leaves out fractional numbers: a recomputed average may differ in its
    last digit, and its row must get the same salt again.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c, kind in rows.dtypes if kind not in ("float", "double")]), F.lit(buckets))


def small_lookup(big: DataFrame, lookup: DataFrame, key: str | list[str], buckets: int = 16) -> DataFrame:
    """``big.join(lookup, key, "left")`` for a ``lookup`` with at most one row per key and far fewer rows than ``big``.

    All rows of ``big`` are spread over ``buckets`` salts and ``lookup`` is copied once
    per salt, so no key has to be counted first.
    """
    keys = [key] if isinstance(key, str) else key
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return big.withColumn("_salt", row_salt(big, buckets)).join(copies, [*keys, "_salt"], "left").drop("_salt")


def skew_aware_lookup(
    big: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str = "left",
    hot_share: float = HOT_SHARE,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``big.join(lookup, key, how)`` for a ``lookup`` with at most one row per key.

    ``key`` is one column or a list of them. Hot keys' rows in ``big`` get a
    salt, and their lookup row is copied once per salt. Equality on
    ``key`` stays plain, so a null key never matches; such rows are spread over
    all salts too. The hot-key list holds at most ``1 / hot_share`` rows, which
    is why broadcasting it is safe.
    """
    keys = [key] if isinstance(key, str) else key
    hot = F.broadcast(hot_keys(big, keys, hot_share))
    no_match = reduce(or_, [F.col(k).isNull() for k in keys])
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot") | no_match, row_salt(big, buckets)).otherwise(F.lit(0)).cast("long")
    ).drop("_hot")
    salts = F.when(
        F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    salted_lookup = lookup.join(hot, keys, "left").withColumn("_salt", F.explode(salts)).drop("_hot")
    return salted_big.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
