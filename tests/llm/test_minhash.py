"""Near-duplicate groups against a comparison of every pair of full sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from brute import components
from ridelens.llm import minhash, shingles


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def edited(words: list[str], edits: int, choice: random.Random) -> str:
    words = list(words)
    for at in choice.sample(range(len(words)), edits):
        words[at] = f"new{choice.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: families of copies with more and more edits, shared passages, odd texts."""
    choice = random.Random(11)
    prose = lambda n: [f"w{choice.randrange(5000)}" for _ in range(n)]
    out = [None, "", " \t\n", "one", "ONE", "a b c", "A  b\nc", "É é", "é É", "a b", "x " * 4000, "x " * 3999]
    for size in (8, 12, 60, 200, 900):
        base = prose(size)
        out += [edited(base, edits, choice) for edits in range(0, max(2, size // 12), max(1, size // 90)) for _ in range(3)]
    passage = prose(60)
    out += [" ".join(prose(20) + passage + prose(20)) for _ in range(40)]
    hub = prose(300)
    out += [edited(hub, 6, choice) for _ in range(60)]
    return out


def test_groups_equal_brute_force(spark, texts):
    sets = [shingle_set(t) for t in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = components(range(len(texts)), links)
    rows = [(i, t, "more", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, band string, id long").repartition(5)
    got = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimate_follows_true_similarity(spark):
    choice = np.random.default_rng(4)
    for share in (0.0, 0.5, 0.9):
        common = choice.integers(0, 1 << 63, int(2000 * share), dtype=np.uint64)
        own = [choice.integers(0, 1 << 63, 2000 - len(common), dtype=np.uint64) for _ in range(2)]
        sets = [np.unique(np.concatenate([common, o])) for o in own]
        bits = minhash.packed_bits(minhash.minima(sets)).tolist()
        frame = spark.createDataFrame([tuple(bits)], "a array<long>, b array<long>")
        got = frame.select(minhash.estimated_similarity("a", "b")).first()[0]
        assert abs(got - len(common) / (4000 - len(common))) < 0.2


def test_shingles_do_not_depend_on_neighbours(texts):
    together = shingles.distinct_sets(pa.array(texts, pa.string()), 5)
    for text, own in zip(texts, together):
        assert np.array_equal(own, shingles.distinct_sets(pa.array([text], pa.string()), 5)[0])
        assert len(own) == len(shingle_set(text))
