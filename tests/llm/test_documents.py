"""Licences, quality, languages, fingerprints and tool calls on small made-up rows."""

from __future__ import annotations

import json
import random
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.llm import chat, languages, licenses, quality, syncmers
from ridelens.llm.samples import sampled

CHOICE = random.Random(8)


def test_licences_are_found_whole_despite_spelling(spark):
    texts = {
        1: "Some prose.\nRELEASED under the MIT-Licence\nMore.",
        2: "Copyright (c) 2020 Someone\n\n" + licenses.MIT.replace(",", " ,").upper(),
        3: licenses.MIT[:-200],
        4: None,
        5: "",
        6: "licensed under the apache licence, v2.0!\nLicensed under the Apache License, Version 2.0.",
        7: "We talked about a license.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    got = {(r.doc_id, r.license): r.n_places for r in licenses.scan(docs).collect()}
    assert got == {(1, "MIT"): 1, (2, "MIT"): 1, (6, "Apache-2.0"): 2}
    assert licenses.scan(docs.limit(0)).count() == 0
    import re

    assert all(re.search(licenses.NEEDED, text.lower()) for _, text in licenses.KNOWN)


def test_full_licence_texts_are_found_inside_longer_documents(spark):
    full = {f.name.removesuffix(".txt"): f.read_text() for f in files("ridelens.llm").joinpath("license_texts").iterdir()}
    texts = {name: f"# Notes\n\nHow to build.\n\n{text}\n\nThanks!" for name, text in full.items()}
    texts["MIT"] = f"# Notes\n\nHow to build.\n\nMIT License\n\nCopyright 2020 Someone\n\n{licenses.MIT}\n\nThanks!"
    bullets = full["BSD-3-Clause"].replace("\n\n", "\n").replace("\n1.", "\n  *").replace("\n2.", "\n  *").replace("\n3.", "\n  *")
    docs = [*texts.items(), ("bullets", bullets.replace("\nTHIS", "\n\nTHIS")), ("cut", full["BSD-2-Clause"][:-300])]
    got = {(r.doc_id, r.license, r.n_places) for r in licenses.scan(spark.createDataFrame(docs, "doc_id string, text string")).collect()}
    assert {*texts} >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"}
    assert got == {(name, name, 1) for name in texts} | {("bullets", "BSD-3-Clause", 1)}


def test_licences_can_be_given(spark):
    own = spark.createDataFrame([("Own", "Do as you like.\n\nBut be kind."), ("Short", "Do as you like.")], "license string, text string")
    docs = spark.createDataFrame([(1, "a\n\nDo as you like!\n\nb\n\nBut be kind"), (2, "x\ndo as you like"), (3, "But be kind.")], "doc_id long, text string")
    assert {tuple(r) for r in licenses.scan(docs, known=own).collect()} == {(1, "Own", 1), (2, "Short", 1)}


def test_trees_learn_what_needs_two_columns():
    rows = np.random.default_rng(1).random((3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    trees = quality.grow(rows[:2000], labels[:2000])
    assert ((trees.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    one = quality.grow(rows[:10], np.ones(10))
    assert np.allclose(one.score(rows), 11 / 12)


def test_quality_on_held_out_documents(spark):
    good = lambda: " ".join(CHOICE.choices("the of people said that water runs down hills".split(), k=60)) + "."
    bad = lambda: "$$$ ".join(CHOICE.choices("BUY NOW FREE ### %%%".split(), k=60))
    rows = [(i, bad() if i % 3 == 0 else good(), 1.0) for i in range(600)] + [(600, None, 1.0), (601, "", 1.0), (602, "x" * 10**6, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = quality.scored(docs, quality.fit(docs, labels)).withColumn("held", quality.held_out("doc_id")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held and r.doc_id < 600]
    assert len(held) > 60 and all((r.score >= quality.GOOD) == (r.doc_id % 3 != 0) for r in held)
    empty = quality.fit(docs, labels.limit(0))
    assert quality.scored(docs.limit(0), empty).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    texts = ["One two.\nOne two.", None, "", "%%% é", "A" * 5000]
    together = quality.statistics(pa.array(texts))
    assert np.allclose(together, np.concatenate([quality.statistics(pa.array([t], pa.string())) for t in texts]))


@pytest.fixture(scope="module")
def profile(spark):
    words = {"en": "the and with that which water have from", "de": "der und nicht mit eine wasser haben von", "fr": "le et avec que une eau avoir pour"}
    rows = [(" ".join(CHOICE.choices(w.split(), k=30)), lang) for lang, w in words.items() for _ in range(40)]
    rows = [(i, *row) for i, row in enumerate([*rows, (None, "en"), ("the", None)])]
    return languages.fit(spark.createDataFrame([*rows, (None, "xx", "xx")], "doc_id long, text string, lang string"))


def test_samples_are_bounded_and_whole_when_small(spark):
    ids = spark.range(20_000).union(spark.createDataFrame([(None,)], "id long"))
    assert ids.where(sampled(F.col("id"), 20_001, 30_000)).count() == 20_000
    assert abs(ids.where(sampled(F.col("id"), 20_001, 4_000)).count() - 4_000) < 300
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert languages.fit(none).languages == []


def test_rare_languages_are_known_in_large_tables(spark):
    ids = spark.range(20_000).toDF("doc_id")
    rare = [r.doc_id for r in ids.where(~sampled(F.col("doc_id"), 20_000, 5_000)).limit(3).collect()]
    is_rare = F.col("doc_id").isin(rare)
    docs = ids.select("doc_id", F.when(is_rare, "voda je v rieke").otherwise("the water").alias("text"), F.when(is_rare, "SK").otherwise("en").alias("lang"))
    assert languages.fit(docs).languages == ["en", "sk"]


def test_languages_join_text_with_hints(spark, profile):
    rows = [
        (1, "der und nicht mit eine", "fr", "a.example.com"),  # text outweighs a wrong declaration
        (2, "xq", "de", "b.example.com"),  # too short: the declaration decides
        (3, "xq", None, "www.beispiel.de"),  # or the country ending
        (4, "12 %", "en", None),
        (5, None, None, None),
        *[(i, "le et avec que une eau", None, "presse.example.net") for i in range(10, 60)],
        *[(i, "der und nicht mit eine", None, None) for i in range(110, 160)],
        (60, "xq", None, "presse.example.net"),  # or what is usual for the host
        (61, "xq", None, "neu.example.net"),  # or for its domain
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    got = {r.doc_id: r for r in languages.identify(texts, profile, declared=F.col("declared"), host=F.col("host")).collect()}
    assert len(got) == len(rows)
    assert [got[i].language for i in (1, 2, 3, 60, 61)] == ["de", "de", "de", "fr", "fr"]
    assert got[1].accepted and not got[4].accepted and not got[5].accepted
    assert languages.identify(texts.limit(0), profile).count() == 0


def test_page_text_and_markup(spark):
    html = '<!DOCTYPE html><html class=x lang="en-GB"><script>var t="</p>";</script><!-- no --><p>Hello&amp;<b>you</b></p>'
    row = spark.createDataFrame([(html,)], "h string").select(
        languages.visible_text(F.col("h")).alias("text"), languages.markup_language(F.col("h")).alias("lang")
    ).first()
    assert row.text.split() == ["Hello", "you"] and row.lang == "en-GB"


def test_fingerprints_follow_shared_passages(spark):
    prose = lambda n: "".join(CHOICE.choices("abcdefgh ijklmnop", k=n))
    text, other = prose(3000), prose(3000)
    same = syncmers.likeness_of(*map(syncmers.fingerprint_of, (text, text[:2000] + other[:1000])))
    moved = syncmers.likeness_of(*map(syncmers.fingerprint_of, (text, other[:100] + text)))
    unlike = syncmers.likeness_of(*map(syncmers.fingerprint_of, (text, other)))
    assert 0.3 < same < 0.75 and moved > 0.8 and unlike < 0.05
    rows = [("", ""), (None, ""), ("", "abc"), ("abc", "abc"), ("é" * 40_000, "é" * 40_000)]
    frame = spark.createDataFrame(rows, "a string, b string").select(syncmers.fingerprint("a").alias("a"), syncmers.fingerprint("b").alias("b"))
    assert [r[0] for r in frame.select(syncmers.likeness("a", "b")).collect()] == [1.0, 1.0, 0.0, 1.0, 1.0]


def test_scattered_edits_leave_texts_alike():
    words = ["".join(CHOICE.choices("abcdefghijklmnop", k=CHOICE.randrange(3, 10))) for _ in range(1000)]
    edited = [w + "xyz" if i % 50 == 25 else w for i, w in enumerate(words)]
    prints = [syncmers.fingerprint_of(" ".join(w)) for w in (words, edited, words[500:] + words[:500])]
    assert syncmers.likeness_of(*prints[:2]) > 0.75
    assert 0.3 < syncmers.likeness_of(prints[0], prints[2]) < 0.75
    assert [syncmers.in_order(p) for p in ([], [3, 1, 2, 5, 4], [3, 2, 1])] == [0, 3, 1]


def test_anchors_are_the_runs_with_an_extreme_piece():
    text = "".join(CHOICE.choices("abcde", k=400))
    places = set()

    def order(piece: str) -> int:
        x = int.from_bytes(piece.encode(), "little")
        x = (x ^ x >> 15) * 0x2C1B3C6D % 2**32
        return x ^ x >> 12

    for i in range(len(text) - syncmers.RUN + 1):
        inner = [order(text[j : j + syncmers.INNER]) for j in range(i, i + syncmers.RUN - syncmers.INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            places.add(i)
    assert set(syncmers.anchors(text)[1].tolist()) <= places
    assert len(syncmers.anchors(text)[0]) == min(syncmers.ANCHORS, len({text[i : i + syncmers.RUN] for i in places}))


def test_tool_calls_are_linked_ordered_and_validated(spark):
    schema = {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}}
    rows = [  # conv_id, turn, role, text, call_id, tool, arguments, after
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "tool", "late", "b", None, None, None),
        (1, 2, "assistant", None, "b", "add", '{"n": 1, "a": 2}', "a"),
        (1, 3, "tool", "early", "a", None, None, None),
        (1, 4, "assistant", None, "a", "add", '{"n": "x"}', None),
        (1, 5, "tool", "lost", "z", None, None, None),
        (2, 0, "assistant", None, "p", "add", "{", "q"),
        (2, 1, "assistant", None, "q", "other", "{}", "p"),
        (2, 2, "tool", "r", "p", None, None, None),
        (2, 3, "tool", "r", "q", None, None, None),
        (None, None, None, None, None, None, None, None),
    ]
    kinds = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string"
    got = chat.link_tool_calls(spark.createDataFrame(rows, kinds), {"add": schema}).collect()
    assert len(got) == len(rows)
    first = sorted((r for r in got if r.conv_id == 1), key=lambda r: (r.place, r.depth, r.turn))
    assert [r.turn for r in first] == [0, 4, 3, 2, 1, 5]
    assert [r.status for r in first] == ["ok", "arguments.n is not of type integer", "ok", "ok", "ok", "no call"]
    assert '"arguments":{"a":2,"n":1}' in first[3].line
    assert json.loads(first[1].line)["call_id"] == "a"
    assert {r.turn: r.status for r in got if r.conv_id == 2} == {
        0: "arguments are not JSON", 1: "unknown tool", 2: "waits for itself", 3: "waits for itself",
    }
