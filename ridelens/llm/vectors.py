"""Near-duplicate vectors by random-hyperplane signs, with exact cosine checks.

The signs of a vector against random planes form a short code; vectors at a small
angle often share it. Several tables of codes make a miss unlikely. Where vectors share
a code, all their signs are compared first, a few bytes each; only vectors that have a
partner with enough equal signs are fetched, and checked by their cosine in double
precision. A pair counts only in the first table where it meets, so no list of pairs is
needed to count links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import skew_aware_lookup
from .blocks import TASK, brought_together, groups, roots, with_blocks
from .components import connected, stored

COSINE = 0.93

# Probability that a pair exactly at the limit meets in no table.
MISS = 1e-6

# Vectors that a code should hold on average, and the shortest code.
PER_CODE, LEAST_BITS = 64, 8

# Rows compared with each other at once; codes with more are split into blocks.
BLOCK = 1024


def tables_needed(bits: int, cosine: float = COSINE, miss: float = MISS) -> int:
    """Tables of ``bits``-long codes so that a pair at ``cosine`` is missed at most with ``miss``."""
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(miss) / math.log1p(-same))


def planes(size: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng(97).standard_normal((size, tables * bits))


def packed_signs(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The sides of all planes that each vector lies on, one bit each."""
    return np.packbits(vectors @ planes(vectors.shape[1], tables, bits) >= 0, axis=1)


def codes(packed: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """One integer per vector and table."""
    signs = np.unpackbits(packed, axis=1, count=tables * bits).reshape(len(packed), tables, bits)
    return signs @ (1 << np.arange(bits))


def signs_of(rows: pa.Table) -> np.ndarray:
    """The stored signs of some rows, as ``packed_signs`` gave them."""
    return np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint8).reshape(len(rows), -1)


def most_differing(signs: int, cosine: float = COSINE, miss: float = MISS) -> int:
    """Signs in which a pair at ``cosine`` may differ; more are less likely than ``miss``."""
    share = math.acos(cosine) / math.pi
    tail, at = 0.0, signs
    while at > 0:
        tail += math.exp(
            math.lgamma(signs + 1) - math.lgamma(at + 1) - math.lgamma(signs - at + 1)
            + at * math.log(share) + (signs - at) * math.log1p(-share)
        )
        if tail > miss:
            break
        at -= 1
    return at


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label whose vector is finite throughout and not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(
        F.col("label").isNotNull()
        & F.col("vector").isNotNull()
        & ~F.exists("vector", bad)
        & F.exists("vector", lambda x: x != 0)
    )


def new_pairs(a: np.ndarray, b: np.ndarray, own: np.ndarray, side: np.ndarray, table: int) -> np.ndarray:
    """Which pairs of rows count here: met in no earlier table, and not left to a task that has their block alone."""
    earlier = [(own[a[i : i + 65536], :table] == own[b[i : i + 65536], :table]).any(axis=1) for i in range(0, len(a), 65536)]
    here = ~np.concatenate([np.zeros(0, bool), *earlier])
    return here & (side[a] != side[b]) if side.any() else here


def promising(packed: np.ndarray, side: np.ndarray, table: int, tables: int, bits: int, differing: int) -> np.ndarray:
    """Rows of one code with a partner, first met here, that differs in at most ``differing`` signs."""
    signs = np.unpackbits(packed, axis=1, count=tables * bits).astype(np.float32) * 2 - 1
    a, b = np.nonzero(np.triu(signs @ signs.T >= tables * bits - 2 * differing, 1))
    new = new_pairs(a, b, codes(packed, tables, bits), side, table)
    return np.union1d(a[new], b[new])


def compare(
    ids: np.ndarray, copies: np.ndarray, side: np.ndarray, raw: np.ndarray, own: np.ndarray, table: int, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links first met within one code of ``table`` (``own`` has all codes): ids, how many links they have, and the smallest linked id."""
    unit = raw / np.abs(raw).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    new = new_pairs(a, b, own, side, table)
    a, b = a[new], b[new]
    root = roots(len(ids), a, b)
    count = np.zeros(len(ids), np.int64)
    np.add.at(count, a, copies[b])
    np.add.at(count, b, copies[a])
    met = np.union1d(a, b)
    return ids[met], count[met], ids[root[met]]


def near_duplicates(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label", cosine: float = COSINE
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest key reachable, the vector's own included) and ``kept``. Vectors that are
    null, zero or hold null or non-finite numbers, and those without a label, link
    with nothing. Equal vectors are compared once and counted in full. Vectors under
    one label must have one length. Keys must be unique whole numbers and not null; labels
    are whole numbers too. Other columns are not read.
    """
    spark = vectors.sparkSession
    single = vectors.select(vectors[vector]).dtypes[0][1] == "array<float>"  # exact as it is, at half the size
    source = vectors.select(
        vectors[key].alias("id"),
        vectors[label].alias("label"),
        vectors[vector].cast("array<float>" if single else "array<double>").alias("vector"),
    )
    valid = usable(source)
    groups_of_equal = stored(
        spark,
        valid.groupBy("label", "vector").agg(F.min("id").alias("class_id"), F.count("*").alias("copies")),
        "vectors",
    )
    largest = groups_of_equal.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(LEAST_BITS, math.ceil(math.log2(largest / PER_CODE)))
    tables = tables_needed(bits, cosine)

    differing = most_differing(tables * bits, cosine)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                own = lists.take(rows).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                packed = packed_signs(own, tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("class_id").take(rows),
                        batch.column("label").take(rows),
                        pa.array([row.tobytes() for row in packed], pa.binary()),
                        pa.array(list(codes(packed, tables, bits)), pa.list_(pa.int64())),
                    ],
                    names=["id", "label", "signs", "codes"],
                )

    code_type = T.StructType([
        T.StructField("id", groups_of_equal.schema["class_id"].dataType),
        groups_of_equal.schema["label"],
        T.StructField("signs", T.BinaryType()),
        T.StructField("codes", T.ArrayType(T.LongType())),
    ])
    in_tables = groups_of_equal.select("class_id", "label", "vector").mapInArrow(coded, code_type)
    signed = stored(spark, in_tables, "signs")
    placed = signed.select("id", "label", "signs", F.posexplode("codes").alias("table", "code"))
    code = ["label", "table", "code"]
    sizes = placed.groupBy(*code).agg(F.count("*").alias("size")).where("size > 1")
    order = [*TASK, *code]
    met_in_code = brought_together(with_blocks(placed, code, sizes, BLOCK), code).select(*order, "side", "id", "signs")

    def worth_comparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in groups(batches, order):
            rows = promising(signs_of(own), own["side"].to_numpy(), own["table"][0].as_py(), tables, bits, differing)
            yield from own.take(pa.array(rows)).to_batches()

    near = stored(spark, met_in_code.mapInArrow(worth_comparing, met_in_code.schema), "near").withColumnRenamed("id", "class_id")
    rows = brought_together(near.join(groups_of_equal.drop("label"), "class_id"), code)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in groups(batches, order):
            raw = own["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(own), -1)
            columns = (own[c].to_numpy() for c in ("class_id", "copies", "side"))
            found = compare(*columns, raw, codes(signs_of(own), tables, bits), own["table"][0].as_py(), cosine)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["id", "links", "root"])

    rows = rows.select(*order, "class_id", "copies", "side", "vector", "signs")
    met = stored(spark, rows.mapInArrow(links, "id long, links long, root long"), "met")
    reached = connected(spark, met.where("id != root").select("id", "root"))
    per_class = (
        groups_of_equal.join(met.groupBy("id").agg(F.sum("links").alias("links")).toDF("class_id", "links"), "class_id", "left")
        .join(reached.toDF("class_id", "component_id"), "class_id", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "class_id").alias("component_id"),
        )
    )
    return (
        skew_aware_lookup(source, per_class, ["label", "vector"])
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )

