"""Language of texts from several kinds of evidence, joined by Bayes' rule.

The text speaks through its byte trigrams. To that come the language that the markup
declares, the country ending of the address, and what is usual for the host. A host with
few texts leans on its parent domain, and that on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import stored
from .samples import limit, place

# Texts of each declared language that the trigram model is fitted on, about.
TEXTS_PER_LANGUAGE = 5_000

# A text counts as at most this many independent trigrams, as neighbours repeat each other.
FULL_WEIGHT = 60

# How often a declaration and a country ending name the language of the text.
DECLARED_RIGHT, ENDING_RIGHT = 0.9, 0.8

# Texts that a host or domain needs to count as much as the level above it.
HOST_WEIGHT = 20

# Languages of country endings.
ENDINGS = {"at": "de", "de": "de", "es": "es", "fr": "fr", "it": "it", "mx": "es", "pt": "pt", "uk": "en", "us": "en"}

# Probability from which a language is accepted.
ACCEPTED = 0.5

SLOTS = 1 << 15
SLICE_ROWS = 256


def trigrams(text: str | None) -> np.ndarray:
    """Slots of the byte trigrams of a text's letters, lower-cased, other characters as one blank."""
    letters = "".join([c if c.isalpha() else " " for c in (text or "").lower()])
    raw = np.frombuffer(" ".join(["", *letters.split(), ""]).encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.zeros(0, np.int64)
    code = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


@dataclass
class Profile:
    """Log probabilities of trigram slots (columns) for each language (rows)."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray | None:
        """Log likelihood of a text for each language; ``None`` for a text without letters."""
        slots = trigrams(text)
        if not len(slots):
            return None
        counts = np.bincount(slots, minlength=SLOTS)
        used = np.flatnonzero(counts)
        return self.weights[:, used] @ counts[used] * (min(len(slots), FULL_WEIGHT) / len(slots))


def fit(texts: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> Profile:
    """Trigram counts of every declared language over about ``TEXTS_PER_LANGUAGE`` of its texts, chosen by a hash of the key.

    A rare language is known by all its texts, however large the table. Texts are counted
    where they lie; only the sums per language and slot reach the driver.
    """
    known = texts.select(
        texts[key].alias("id"), texts[text].alias("text"), F.lower(texts[language]).alias("language")
    ).dropna()
    limits = [(name, limit(rows, TEXTS_PER_LANGUAGE)) for name, rows in known.groupBy("language").count().collect()]
    limited = texts.sparkSession.createDataFrame(limits, "language string, below long")
    sample = known.join(F.broadcast(limited), "language").where(place(F.col("id")) < F.col("below"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for one, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.setdefault(name, np.zeros(SLOTS, np.int64))
                counts[name] += np.bincount(trigrams(one), minlength=SLOTS)
        for name, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                names=["language", "slot", "n"],
            )

    parts = sample.select("text", "language").mapInArrow(run, "language string, slot long, n long")
    total = parts.groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(total["language"].unique())
    counts = np.full((len(languages), SLOTS), 0.1)
    counts[np.searchsorted(languages, total["language"]), total["slot"]] += total["n"]
    return Profile(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def named(language: Column, languages: list[str], right: float) -> Column:
    """Log probability of a hint for each language; no evidence if the hint names none of them."""
    other = np.log((1 - right) / max(1, len(languages) - 1))
    hint = F.array(*(F.when(language == n, float(np.log(right))).otherwise(float(other)) for n in languages))
    return F.when(language.isin(languages), hint).otherwise(F.array(*(F.lit(0.0) for _ in languages)))


def smoothed(counts: DataFrame, level: str, above: DataFrame, parent: str | None, languages: list[str]) -> DataFrame:
    """Language shares per ``level``, pulled towards those of the level above."""
    joined = counts.join(above, parent) if parent else counts.crossJoin(F.broadcast(above))
    total = sum((F.col(f"n{i}") for i in range(len(languages))), F.lit(0))
    shares = [
        ((F.col(f"n{i}") + HOST_WEIGHT * F.col("share")[i]) / (total + HOST_WEIGHT)) for i in range(len(languages))
    ]
    return joined.select(level, *([parent] if parent else []), F.array(*shares).alias("share"))


def identify(
    texts: DataFrame,
    profile: Profile,
    text: str = "text",
    key: str = "doc_id",
    declared: Column | None = None,
    host: Column | None = None,
) -> DataFrame:
    """The most probable language of every whole text.

    ``declared`` is a language tag such as ``en`` or ``en-GB``; ``host`` is a host name
    whose country ending and usual languages count. Either may be missing or null.
    Returns ``key``, ``language``, ``probability`` and ``accepted``. A text without letters
    has no language of its own and is not accepted. Rows are kept one for one.
    """
    languages, spark = profile.languages, texts.sparkSession
    if not languages:
        return texts.select(
            texts[key], F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"),
            F.lit(False).alias("accepted"),
        )
    none = F.lit(None).cast("string")
    source = texts.select(
        texts[key].alias("id"),
        F.lower(F.regexp_extract(declared if declared is not None else none, r"^\s*([A-Za-z]+)", 1)).alias("declared"),
        F.lower(host if host is not None else none).alias("host"),
        texts[text].alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = pa.array([profile.evidence(t) for t in part.column(3).to_pylist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], found], names=["id", "declared", "host", "evidence"])

    schema = T.StructType([*source.schema[:3], T.StructField("evidence", T.ArrayType(T.DoubleType()))])
    seen = stored(
        spark,
        source.mapInArrow(run, schema)
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("guess", F.array_position("evidence", F.array_max("evidence")) - 1),
        "evidence",
    )

    # Shares of languages: the corpus, then domains, then hosts.
    votes = [F.count(F.when(F.col("guess") == i, 1)).alias(f"n{i}") for i in range(len(languages))]
    hosts = seen.where("host is not null").groupBy("host", "domain").agg(*votes)
    domains = hosts.groupBy("domain").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))))
    everywhere = seen.agg(*votes)
    total = sum((F.col(f"n{i}") for i in range(len(languages))), F.lit(0))
    overall = everywhere.select(F.array(*((F.col(f"n{i}") + 1) / (total + len(languages)) for i in range(len(languages)))).alias("share"))
    usual = smoothed(hosts, "host", smoothed(domains, "domain", overall, None, languages), "domain", languages)

    ending = F.element_at(F.create_map(*(F.lit(x) for pair in ENDINGS.items() for x in pair)), F.substring_index("host", ".", -1))
    hints = [named(F.col("declared"), languages, DECLARED_RIGHT), named(ending, languages, ENDING_RIGHT)]
    base = overall.select(F.col("share").alias("overall"))
    fused = (
        seen.join(usual.select("host", "share"), "host", "left")
        .crossJoin(F.broadcast(base))
        .withColumn("prior", F.coalesce("share", "overall"))
        .withColumn("declared_hint", hints[0])
        .withColumn("ending_hint", hints[1])
    )
    log = F.array(*(
        F.coalesce(F.col("evidence")[i], F.lit(0.0)) + F.log(F.col("prior")[i]) + F.col("declared_hint")[i] + F.col("ending_hint")[i]
        for i in range(len(languages))
    ))
    best = F.array_max("log")
    probability = 1 / F.aggregate("log", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    return (
        fused.select("id", log.alias("log"), F.col("evidence").isNotNull().alias("written"))
        .select(
            F.col("id").alias(key),
            F.element_at(F.array(*map(F.lit, languages)), F.array_position("log", best).cast("int")).alias("language"),
            probability.alias("probability"),
            "written",
        )
        .select(key, "language", "probability", (F.col("written") & (F.col("probability") >= ACCEPTED)).alias("accepted"))
    )


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments, tags and character references."""
    plain = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(plain, r"(?s)<[^>]*>|&#?\w+;", " ")


def markup_language(html: Column) -> Column:
    """The ``lang`` attribute of a page's root element; empty if there is none."""
    return F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z-]+)""", 1)
