"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Every document gets 128 minima of its word shingles. Bands of four minima find
candidate pairs: a pair at similarity 0.75 is missed with probability 5e-6. The
two lowest bits of each minimum, packed into four integers, then estimate a pair's
similarity by bit counts; only pairs far below the limit are dismissed that way, and
all others are compared on their whole sets.

Large groups never form all their pairs. Equal sets are one class from the start.
Within a band each class is first compared with the one there that meets most others
(the original, where many copies differ), which joins almost every group. What is left,
pairs from different components, is compared in blocks inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import skew_aware_lookup
from .blocks import TASK, brought_together, groups, roots, with_blocks
from .components import connected, stored
from .shingles import distinct_sets, mixed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
KEPT_BITS = 2

# Standard errors by which an estimate must fall short before a pair is dismissed.
MARGIN = 6

# Slots that tell which texts may be needed again (a broadcast of 20 MB at most).
FILTER_SLOTS = 1 << 20

SLICE_ROWS = 128

# Documents of a group, and shingles, that are compared at once.
BLOCK, COLUMNS = 512, 1 << 14

_random = np.random.default_rng(7_001)
_FACTOR = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, its smallest value under each of ``MINIMA`` hash functions."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), MINIMA), np.uint32)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat((values ^ _SHIFT[k]) * _FACTOR[k], starts)
    return out


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, of its four minima and its number."""
    pairs = lowest.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(lowest), 1))
    for i in range(BAND_ROWS):
        key = mixed(key + pairs[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
    return key.view(np.int64)


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The ``KEPT_BITS`` lowest bits of every minimum, packed into 64-bit integers."""
    per_word = 64 // KEPT_BITS
    bits = (lowest & np.uint32((1 << KEPT_BITS) - 1)).astype(np.uint64).reshape(-1, MINIMA // per_word, per_word)
    return (bits << (np.arange(per_word, dtype=np.uint64) * np.uint64(KEPT_BITS))).sum(axis=2, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity from two signatures, corrected for bits that agree by chance."""
    differing = F.lit(0)
    for i in range(MINIMA * KEPT_BITS // 64):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        differing += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 2.0**-KEPT_BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def lowest_estimate(percent: int) -> float:
    """The estimate below which a pair cannot reasonably reach ``percent``."""
    chance = 2.0**-KEPT_BITS
    agree = chance + (1 - chance) * percent / 100
    return percent / 100 - MARGIN * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)


def sketches(docs: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """Per document: set size, a digest of the set, band keys and packed signature."""
    source = docs.select(docs[key], docs[text])
    schema = T.StructType([
        T.StructField("id", source.schema[0].dataType),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.StringType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("signature", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sets = distinct_sets(part.column(1), words)
                full = [i for i, s in enumerate(sets) if len(s)]
                digests, bands, signatures = ([None] * len(sets) for _ in range(3))
                if full:
                    lowest = minima([sets[i] for i in full])
                    for i, b, s in zip(full, band_keys(lowest), packed_bits(lowest)):
                        own = sets[i]
                        total = int(own.sum(dtype=np.uint64)), int(mixed(own).sum(dtype=np.uint64))
                        digests[i], bands[i], signatures[i] = "%x-%016x%016x" % (len(own), *total), b, s
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.string()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(signatures, pa.list_(pa.int64())),
                    ],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets are alike enough. ``texts`` has ``id, text``."""
    both = (
        pairs.select("a", "b")
        .join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
    )
    schema = T.StructType(both.schema.fields[:2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                alike = []
                for x, y in zip(distinct_sets(part.column(2), words), distinct_sets(part.column(3), words)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    alike.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    return both.mapInArrow(run, schema)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every two sets, from products of their incidence matrix."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(often > 1) - 1  # a shingle of one set is shared with none
    use = often[place] > 1
    rows, place = rows[use], column[place[use]]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    out = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        a, b = np.searchsorted(place, [first, first + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[rows[a:b], place[a:b] - first] = 1
        out += (held @ held.T).astype(np.int64)
    return out


def links_across(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of one group that lie in different components, as few as join them."""
    order = [*TASK, "centre"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, order):
            component = table["component"].to_numpy()
            if component.min() == component.max():
                continue
            sets = distinct_sets(table["text"].combine_chunks(), words)
            shared, size = shared_counts(sets), np.array([len(s) for s in sets])
            alike = 100 * shared >= percent * (size[:, None] + size - shared)
            a, b = np.nonzero(np.triu(alike & (component[:, None] != component), 1))
            root = roots(len(sets), a, b)
            ids, moved = table["id"].to_numpy(), np.flatnonzero(root != np.arange(len(sets)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    together = brought_together(rows, ["centre"]).select(*order, "id", "component", "text")
    kind = rows.schema["id"].dataType
    return together.mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable
    over links, the document's own included) and ``kept`` (true for that document).
    Documents without words stand alone and are kept. Keys must be unique and not
    null. Other columns are not read. Intermediate tables go to the shared
    checkpoint folder.
    """
    spark = docs.sparkSession
    sketch = stored(spark, sketches(docs, text, key, words), "sketches")

    # Equal sets form a class, named by its smallest document. One may hold a large share of all documents.
    classes = sketch.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("class_id"), F.count("*").alias("size"))
    repeated = classes.where("size > 1").drop("size")
    member = skew_aware_lookup(sketch.select("id", "n_shingles", "digest"), repeated, "digest")
    member = stored(spark, member.select("id", "n_shingles", F.coalesce("class_id", "id").alias("class_id")), "classes")
    heads = sketch.join(member.where("id = class_id and n_shingles > 0").select("id"), "id", "left_semi")

    # Classes that share a band with another, and in each band the one that meets most others.
    banded = heads.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    together = stored(spark, banded.join(shared, "band"), "bands")
    meetings = stored(spark, together.groupBy("id").agg(F.sum("size").alias("met")), "meetings")
    central = F.max(F.struct("met", "id"))["id"]
    centres = together.join(meetings, "id").groupBy("band").agg(central.alias("centre"))
    signature = stored(spark, heads.select("id", "signature").join(meetings, "id", "left_semi"), "signatures")

    # Their texts. A table of at most FILTER_SLOTS slots sorts out most others before the join.
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_SLOTS)).alias("slot")
    used = F.broadcast(meetings.select(slot).distinct())
    source = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    source = source.select("*", slot).join(used, "slot", "left_semi").drop("slot")
    texts = stored(spark, source.join(signature.select("id"), "id", "left_semi"), "texts")
    limit = lowest_estimate(percent)

    def worth_comparing(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(signature.toDF("a", "bits_a"), "a")
            .join(signature.toDF("b", "bits_b"), "b")
            .where(estimated_similarity("bits_a", "bits_b") >= limit)
            .select("a", "b")
        )

    stars = stored(spark, together.join(centres, "band").select("id", "centre").distinct(), "stars")
    near = (
        stars.where("id != centre")
        .join(signature.toDF("id", "bits"), "id")
        .join(signature.toDF("centre", "centre_bits"), "centre")
        .where(estimated_similarity("bits", "centre_bits") >= limit)
    )
    links = stored(spark, confirmed(near.select(F.col("id").alias("a"), F.col("centre").alias("b")), texts, words, percent), "links")
    reached = connected(spark, links)

    # Documents that share a band also share its centre, so groups by centre hold all pairs that are left.
    placed = stars.join(reached, "id", "left").select("centre", "id", F.coalesce("component_id", "id").alias("component"))
    sizes = (
        placed.groupBy("centre")
        .agg(F.count("*").alias("size"), F.min("component").alias("first"), F.max("component").alias("last"))
        .where("first < last and size > 2")
    )
    apart = with_blocks(placed, ["centre"], sizes, BLOCK).join(texts, "id")
    more = stored(spark, links_across(apart, words, percent), "links")
    reached = connected(spark, links.union(more))

    found = skew_aware_lookup(member, reached.toDF("class_id", "component_id"), "class_id").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "class_id").alias("component_id")
    )
    return found.withColumn("kept", F.col(key) == F.col("component_id"))
