"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of ``(spark, docs, tables_dir)``. Each but the last returns the
columns of ``docs``, and all rows that it keeps. ``run`` writes each stage's result to the
shared checkpoint folder, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import bpe, languages, minhash, packing, pseudonyms, quality
from ridelens.llm.components import stored
from ridelens.llm.queries import read


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is clear, and name it in ``lang``; null and empty texts have none and go."""
    found = languages.identify(docs, languages.fit(docs), declared=F.col("lang"), host=F.col("source"))
    named = found.where("accepted").select("doc_id", F.col("language").alias("lang"))
    return docs.drop("lang").join(named, "doc_id").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality model takes for good."""
    trees = quality.fit(docs, read(spark, tables_dir, "labels"))
    score = "score" + "_" * max(map(len, docs.columns))  # longer than any column of docs
    return quality.scored(docs, trees, score=score).where(F.col(score) >= quality.GOOD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(minhash.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; ``n_chars`` follows the new text."""
    safe = pseudonyms.pseudonymise(docs, pseudonyms.session_secret(spark), spans=None)
    return safe.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack what is left, one row per piece of a training sequence."""
    return packing.pack(docs, bpe.vocabulary_path())


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name)
    return docs
