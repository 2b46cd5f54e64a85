"""Text quality scores by gradient-boosted trees over document statistics.

The trees are grown on histograms of a bounded sample of labelled documents. Every
tree is complete and lies in flat arrays, so numpy walks all documents down a tree
one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .samples import sampled
from .shingles import word_hashes

# Labelled documents that the trees are grown on, about.
TRAINING_ROWS = 20_000

# Score from which a document counts as good.
GOOD = 0.3

TREES, DEPTH, BINS, RATE, LEAF_WEIGHT = 80, 4, 64, 0.15, 3.0

SLICE_ROWS = 256

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\r",
    "line": b"\n",
    "stop": b".,;:?",
    "loud": b"!",
    "sign": b"#$%&*|<>{}[]=+_^~@\\/",
    "wide": bytes(range(0x80, 0x100)),
}
_CLASS = np.zeros((256, len(_KINDS)), np.float32)
for _i, _bytes in enumerate(_KINDS.values()):
    _CLASS[list(_bytes), _i] = 1


def statistics(texts: pa.StringArray) -> np.ndarray:
    """One row of numbers per text: size, shares of character kinds, words and repetition."""
    words, first = word_hashes(texts)
    out = np.zeros((len(texts), len(_KINDS) + 6))
    for i, text in enumerate(texts.to_pylist()):
        raw = (text or "").encode()
        if not raw:
            continue
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS
        own = words[first[i] : first[i + 1]]
        _, often = np.unique(own, return_counts=True)
        lines = text.split("\n")
        out[i, : len(_KINDS)] = counts / len(raw)
        out[i, len(_KINDS) :] = (
            np.log1p(len(raw)),
            len(raw) / max(1, len(own)),
            len(often) / max(1, len(own)),
            often.max(initial=0) / max(1, len(own)),
            len(set(lines)) / len(lines),
            len(raw) / len(lines),
        )
    return out


@dataclass
class Trees:
    """Complete trees of one depth: a column and a limit per inner node, a value per leaf."""

    column: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for column, limit, leaf in zip(self.column, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, column[node]] > limit[node])
            total += leaf[node - len(column)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Trees for the probability of label 1. Without both labels the score is their smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, columns = (1 << DEPTH) - 1, rows.shape[1]
    column, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    trees = Trees(column, limit, leaf, float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return trees
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, c], rows[:, c]) for c in range(columns)], axis=1)
    flat = binned + BINS * np.arange(columns)
    total = np.full(len(rows), trees.start)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            base, wide = (1 << level) - 1, columns * BINS
            place = (((node - base) * wide)[:, None] + flat).ravel()
            sums = [
                np.bincount(place, np.repeat(x, columns), wide << level).reshape(-1, columns, BINS).cumsum(axis=2)
                for x in (slope, weight)
            ]
            (left, left_weight), (all_, all_weight) = sums, (s[:, :, -1:] for s in sums)
            gain = left**2 / (left_weight + LEAF_WEIGHT) + (all_ - left) ** 2 / (all_weight - left_weight + LEAF_WEIGHT)
            gain = gain[:, :, :-1].reshape(1 << level, -1)
            best = gain.argmax(axis=1)
            found, cut = best // (BINS - 1), best % (BINS - 1)
            column[t, base : 2 * base + 1], limit[t, base : 2 * base + 1] = found, edges[cut, found]
            at = node - base
            node = 2 * node + 1 + (binned[np.arange(len(rows)), found[at]] > cut[at])
        slope = np.bincount(node - inner, slope, inner + 1)
        leaf[t] = RATE * slope / (np.bincount(node - inner, weight, inner + 1) + LEAF_WEIGHT)
        total += leaf[t][node - inner]
    return trees


def held_out(key: str) -> F.Column:
    """Whether a document's label is kept for judging the model: a fifth of all, by a hash of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> Trees:
    """Grow trees on about ``TRAINING_ROWS`` labelled documents, chosen by a hash; held-out ones are never used."""
    known = labels.select(labels[key].alias("id"), labels[label].cast("double").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0.0, 1.0) & ~held_out("id")
    )
    chosen = known.where(sampled(F.col("id"), known.count(), TRAINING_ROWS))
    source = docs.select(docs[key].alias("id"), docs[text].alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = pa.array(list(statistics(part.column(1))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column(0), rows, part.column(2)], names=["id", "row", "label"])

    sample = source.select("id", "text", "label").mapInArrow(
        run, T.StructType([source.schema["id"], T.StructField("row", T.ArrayType(T.DoubleType())), T.StructField("label", T.DoubleType())])
    )
    found = sorted(((r.id, r.row, r.label) for r in sample.collect()), key=lambda r: r[0])
    rows = np.array([r[1] for r in found]).reshape(len(found), len(_KINDS) + 6)
    return grow(rows, np.array([r[2] for r in found]))


def scored(docs: DataFrame, trees: Trees, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text.

    Null and empty texts are scored like any other, from statistics that are all zero.
    A column already named like ``score`` is replaced.
    """
    kept = docs.drop(score)
    at = kept.columns.index(text)
    schema = T.StructType([*kept.schema, T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                scores = pa.array(trees.score(statistics(part.column(at))))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=schema.names)

    return kept.mapInArrow(run, schema)
