"""Vector links against every pair's cosine."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from brute import components
from ridelens.llm import vectors


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 32)
    choice = np.random.default_rng(2)
    rows = []
    for label in (0, 1, None):
        for spread in (0.0, 0.1, 0.25, 0.35):
            centre = choice.standard_normal(16)
            rows += [((centre + spread * choice.standard_normal(16)).tolist(), label) for _ in range(45)]
    nan, inf = float("nan"), float("inf")
    rows += [(None, 0), ([0.0] * 16, 0), ([nan] + [1.0] * 15, 0), ([inf] + [1.0] * 15, 0), ([None] + [1.0] * 15, 0)]
    rows += [([1e-200] * 16, 1), ([3e200] * 16, 1), ([1.0] * 16, 1), ([1.0] * 16, 0)]
    data = [(i, v, label, i) for i, (v, label) in enumerate(rows)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, class_id long").repartition(4)

    def cosine(a, b):
        a, b = (np.array(x) / np.abs(x).max() for x in (a, b))
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    fine = [i for i, v, label, _ in data if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    links = [(a, b) for a, b in combinations(fine, 2) if rows[a][1] == rows[b][1] and cosine(rows[a][0], rows[b][0]) >= 0.93]
    ends = np.bincount(np.array(links).ravel(), minlength=len(rows))
    expected = components(range(len(rows)), links)
    got = vectors.near_duplicates(frame).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id, r.kept) == (ends[r.vec_id], expected[r.vec_id], expected[r.vec_id] == r.vec_id)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(none).count() == 0


def test_tables_needed_keep_the_miss_rate():
    for bits in (8, 12, 20):
        same = (1 - np.arccos(vectors.COSINE) / np.pi) ** bits
        assert (1 - same) ** vectors.tables_needed(bits) <= vectors.MISS


def test_signs_keep_the_miss_rate():
    """Pairs exactly at the limit differ in fewer signs than are dismissed; the allowance is far below chance."""
    choice = np.random.default_rng(5)
    a, other = choice.standard_normal((2, 20_000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (a * other).sum(axis=1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    b = vectors.COSINE * a + (1 - vectors.COSINE**2) ** 0.5 * other
    tables = vectors.tables_needed(8)
    signs = [np.unpackbits(vectors.packed_signs(v, tables, 8), axis=1, count=tables * 8) for v in (a, b)]
    limit = vectors.most_differing(tables * 8)
    assert (signs[0] != signs[1]).sum(axis=1).max() <= limit < tables * 8 / 3


def test_single_precision_vectors(spark):
    rows = [(1, [1.0, 0.1], 1), (2, [1.0, 0.2], 1), (3, [0.1, -1.0], 1), (4, [1.0, 0.1], 1), (5, [1.0, 0.1], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(frame).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (2, 1), 5: (0, 5)}
