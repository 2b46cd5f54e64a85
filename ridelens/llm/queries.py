"""The corpus operators applied to the tables of a warehouse folder.

Each function takes ``(spark, tables_dir)``, reads its whole table and returns one
row per document, vector or piece, with digests in place of bulky columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import bpe, filter_audit, infill, languages, licenses, minhash, packing, pseudonyms, quality, toxicity, vectors


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens, one row per piece."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), bpe.vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = bpe.encode_decode(read(spark, tables_dir, "documents"), bpe.vocabulary_path())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of equal label whose cosine is at least 0.93."""
    return vectors.near_duplicates(read(spark, tables_dir, "embeddings"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    docs = read(spark, tables_dir, "documents")
    return pseudonyms.pseudonymise(docs, pseudonyms.session_secret(spark))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licences that stand in each document."""
    return licenses.scan(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the fifth of them marked whose labels were not learned from."""
    docs = read(spark, tables_dir, "documents")
    trees = quality.fit(docs, read(spark, tables_dir, "labels"))
    return quality.scored(docs.select("doc_id", "text"), trees).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from its text, its declared language and what is usual for its source."""
    docs = read(spark, tables_dir, "documents")
    return languages.identify(docs, languages.fit(docs), declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its visible text, markup, country ending and host."""
    pages = read(spark, tables_dir, "pages").select(
        "page_id",
        languages.visible_text(F.col("html")).alias("text"),
        languages.markup_language(F.col("html")).alias("markup"),
        F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"),
    )
    profile = languages.fit(read(spark, tables_dir, "documents"))
    return languages.identify(pages, profile, key="page_id", declared=F.col("markup"), host=F.col("host"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the fifth of them marked whose labels were not learned from."""
    judged = toxicity.scored(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes in each language, in every order of the filters."""
    return filter_audit.audit(filter_audit.failures(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their middle moved to the end, and digests of the texts rebuilt from that."""
    moved = infill.fill_in_middle(read(spark, tables_dir, "documents"))
    digests = [
        F.sha2(text.cast("binary"), 256).alias(name)
        for name, text in (("output_sha256", F.col("output")), ("restored_sha256", infill.restored(F.col("output"), F.col("form"))))
    ]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
