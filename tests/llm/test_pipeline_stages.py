"""Pipeline stages on documents with more columns than they know."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_language, corpus_pipeline.keep_good_texts])
def test_further_columns_pass_through_unchanged(spark, stage):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = {name: F.concat(F.lit(f"{name} "), F.col("doc_id")) for name in ("found_language", "language", "quality_score", "score")}
    kept = stage(spark, docs.withColumns(own), folder)
    assert kept.columns == [*docs.columns, *own]
    rows = kept.collect()
    assert 0 < len(rows) <= docs.count()
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in own)
    assert stage(spark, docs.withColumns(own).limit(0), folder).count() == 0


# Made up for the test: odd texts, a repeated one, a near copy, an invented address; columns named like a stage's own.
PROSE = " ".join(f"word{i}" for i in range(60))
ODD = [
    (1, PROSE, "en", "a.example", 1),
    (2, PROSE, "en", "a.example", None),
    (3, PROSE + " more", None, None, 3),
    (4, None, None, None, None),
    (5, "", "de", "", 5),
    (6, "Write to jane.roe@mail.example today", "en", "b.example", 6),
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, "
LAST = [corpus_pipeline.drop_near_duplicates, corpus_pipeline.replace_personal_data, corpus_pipeline.pack_sequences]


def odd_documents(spark, extra: str):
    return spark.createDataFrame([(*row, "mine") for row in ODD], COLUMNS + f"{extra} string")


@pytest.mark.parametrize("extra", ["component_id", "digest", "_salt"])
def test_one_document_of_each_group_stays(spark, extra):
    docs = odd_documents(spark, extra)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(*row, "mine") for row in ODD if row[0] not in (2, 3)}


@pytest.mark.parametrize("extra", ["spans", "replaced"])
def test_only_personal_data_changes(spark, extra):
    docs = odd_documents(spark, extra)
    safe = corpus_pipeline.replace_personal_data(spark, docs, "")
    rows = {r.doc_id: r for r in safe.collect()}
    assert safe.columns == docs.columns and len(rows) == len(ODD)
    assert [rows[i].text for i in range(1, 6)] == [row[1] for row in ODD[:5]]
    assert "jane.roe" not in rows[6].text and rows[6].text.startswith("Write to ")
    assert all(r[extra] == "mine" and r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())


def test_every_document_is_packed_whole(spark):
    pieces = corpus_pipeline.pack_sequences(spark, odd_documents(spark, "offset"), "").collect()
    lengths = {i: sum(p.length for p in pieces if p.doc_id == i) for i in range(1, 7)}
    assert lengths == {p.doc_id: p.doc_tokens for p in pieces} and lengths[4] == lengths[5] == 1


@pytest.mark.parametrize("stage", LAST)
def test_no_documents_give_no_rows(spark, stage):
    assert stage(spark, odd_documents(spark, "more").limit(0), "").count() == 0
