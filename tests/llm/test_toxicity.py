"""Toxicity scores: exact nearest examples, and accuracy on documents that were not learned from."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from ridelens.llm import toxicity
from ridelens.llm.quality import held_out

CHOICE = random.Random(6)


def test_the_index_finds_the_same_examples_as_comparing_with_all():
    def made_up(i):
        terms = sorted(CHOICE.sample(range(40), CHOICE.randrange(0, 6)))
        return i, CHOICE.randrange(5, 3000), terms, [CHOICE.randrange(1, 9) for _ in terms], i % 2

    rows = [made_up(i) for i in range(3000)]
    rows += [(3000 + i, *rows[i][1:]) for i in range(200)]
    index = toxicity.Examples(rows, np.linspace(1, 4, 40))

    def dense(words, terms, often):
        out = np.zeros(41)
        out[[*terms, 40]] = index.weights(words, terms, often)
        return out

    every = np.array([dense(*r[1:4]) for r in rows if r[2]])
    for _, words, terms, often, _ in (made_up(0) for _ in range(200)):
        if terms:
            wanted = np.sort(every @ dense(words, terms, often))[::-1][: toxicity.NEAREST]
            places, cosines = index.nearest(words, terms, often)
            assert np.allclose(cosines, wanted) and len(set(places.tolist())) == toxicity.NEAREST


def test_made_up_insults_are_learned_and_odd_rows_have_a_score(spark):
    """Texts and insults are invented for this test."""
    plain = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]

    def text(i):
        words = CHOICE.choices(plain, k=60)
        return " ".join(words + (["Blorfhead!", "gnarfling"] if i % 4 == 0 else []))

    docs = [(i, text(i), 0.5) for i in range(600)] + [(1000, None, 0.0), (1001, "", 0.0), (None, text(0), 0.0), (1002, "blorfheads " * 300_000, 0.0)]
    table = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = toxicity.scored(table, labels).collect()
    assert len(got) == len(docs) + 1
    score = {r.doc_id: r.score for r in got}
    assert all((score[i] >= toxicity.TOXIC) == (i % 4 == 0) for i in range(600))
    assert score[None] >= toxicity.TOXIC and score[1000] == score[1001] < 0.1
    near = next(r.evidence for r in got if r.doc_id == 0)
    assert len(near) == toxicity.NEAREST and all(e.toxic and 0 < e.cosine <= 1 for e in near)
    assert {r.score for r in toxicity.scored(table, labels.limit(0)).collect()} == {0.5}
    assert toxicity.scored(table.limit(0), labels).count() == 0


def test_scores_hold_on_labels_that_were_not_learned_from(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = toxicity.scored(docs, labels).join(labels, "doc_id").where(held_out("doc_id")).select("score", "toxic").toPandas()
    found, toxic = judged.score >= toxicity.TOXIC, judged.toxic == 1
    print("precision", (found & toxic).sum() / found.sum(), "recall", (found & toxic).sum() / toxic.sum(), "Brier", ((judged.score - judged.toxic) ** 2).mean())
    assert (found & toxic).sum() / found.sum() > 0.95
    assert (found & toxic).sum() / toxic.sum() > 0.75
    assert ((judged.score - judged.toxic) ** 2).mean() < 0.03
