"""Fingerprints of documents beside their revised versions and the next documents."""

from __future__ import annotations

import hashlib
import random

import pytest

from ridelens.llm.syncmers import fingerprint_of, likeness_of, versions_compared

CHOICE = random.Random(12)


def revision():
    """A function made here travels to the workers, which do not know this module."""

    def new_ending(text: str, following: str) -> str:
        cut = len(text) // 3
        return text[: len(text) - cut] + following[:cut]

    return new_ending


def expected(docs: list[tuple]) -> list[tuple]:
    """The same in plain Python, over one sorted list."""
    order = sorted(((k, t or "") for k, t in docs if k is not None), reverse=True)
    rows = []
    for (key, text), (_, after) in zip(order, order[1:] + order[:1]):
        new = revision()(text, after)
        own = fingerprint_of(text)
        likeness = [likeness_of(own, fingerprint_of(other)) for other in (new, after)]
        rows.append((key, len(text), hashlib.sha256(new.encode()).hexdigest(), own, fingerprint_of(new), *likeness))
    return rows


@pytest.mark.parametrize("size", [0, 1, 2, 7, 400])
def test_documents_are_compared_with_the_next_one_across_all_ranges(spark, size):
    def text():
        return "".join(CHOICE.choice("abcdefgh é😀") for _ in range(CHOICE.choice([0, 3, 11, 12, 16, 20, 900])))

    docs = [(3 * i - 50, CHOICE.choice([None, text(), text(), text()])) for i in range(size)]
    rows = spark.createDataFrame([(*d, "x") for d in docs] + [(None, "no place in the order", "x")], "doc_id long, text string, fingerprint string")
    got = sorted((tuple(r) for r in versions_compared(rows, revision()).collect()), reverse=True)
    assert got == expected(docs)


def test_repeated_keys_follow_each_other(spark):
    docs = spark.createDataFrame([(i // 3, f"text number {i} of some length") for i in range(90)], "doc_id long, text string")
    got = versions_compared(docs, lambda text, following: following).collect()
    assert sorted(r.edited_sha256 for r in got) == sorted(hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect())


def test_different_short_texts_are_not_alike():
    texts = ["hello world!", "other words.", *("".join(CHOICE.choices("abcdefghij ", k=CHOICE.randrange(1, 21))) for _ in range(2000))]
    prints = {text: fingerprint_of(text) for text in texts}
    assert all(prints.values()) and len(set(prints.values())) == len(prints)
    assert likeness_of(prints["hello world!"], prints["other words."]) == 0
