"""Toxicity of texts by the labelled examples that are most alike.

Texts are compared by the cosine of their TF-IDF weights over *marking terms*: words and
word beginnings that stand in toxic examples more often than chance allows. One more
weight, for the length of the text, tells a text full of such terms from a long one that
holds one by accident. The examples lie in an inverted index cut into blocks. For every
term a block knows the highest weight in it, so a block that cannot hold one of the
nearest examples is passed over, and the nearest examples found are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import stored
from .quality import held_out
from .samples import sampled

# Labelled documents that serve as examples, about.
EXAMPLES = 20_000

# Most terms that mark toxic texts, and how sure each must be: so high a chi-squared value
# (one degree of freedom) is a matter of chance for less than one in ten million terms.
TERMS, SURE = 4096, 30.0

# How much the length of a text weighs against its marking terms.
LENGTH = 1.5

# Letters of the word beginnings that count as terms besides whole words.
BEGINNINGS = (4, 5, 6)

# Examples that vote, and how much the nearer ones count for more.
NEAREST, SHARPNESS = 15, 4

# Score from which a text counts as toxic.
TOXIC = 0.5

# Examples in a block, and how many of the likeliest blocks are searched before others are ruled out.
BLOCK, FIRST_BLOCKS = 64, 4
ROUNDING = 1e-9

SLICE_ROWS = 256
TEXT_BLOCK = 1 << 20
REMEMBERED_WORDS = 1_000_000

WORD = re.compile(r"[^\W\d_]+")
NO_LETTER = re.compile(r"[\W\d_]")


def words_of(text: str) -> Iterator[list[str]]:
    """The lower-case words of a text, block by block; a block ends where a word ends."""
    start = 0
    while start < len(text):
        end = start + TEXT_BLOCK
        border = NO_LETTER.search(text, end) if end < len(text) else None
        end = border.start() if border else len(text)
        yield WORD.findall(text[start:end].lower())
        start = end


def terms_of(word: str) -> list[str]:
    """A word and its beginnings; these end in a hyphen, which no word has."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def marking_terms(examples: DataFrame) -> list[str]:
    """Terms that stand in toxic examples clearly more often than in others, the surest first.

    ``examples`` has ``text`` and ``toxic`` (0 or 1). At most ``TERMS`` come back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                found: tuple[Counter, Counter] = Counter(), Counter()
                for text, toxic in zip(*(c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns)):
                    words = set().union(*words_of(text or ""))
                    found[toxic].update({term for word in words for term in terms_of(word)})
                terms = list(found[0] | found[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), *(pa.array([side[t] for t in terms], pa.int64()) for side in found)],
                    names=["term", "clean", "toxic"],
                )

    whole = examples.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    clean, toxic = map(float, whole)
    counts = examples.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    sure = (a * clean - b * toxic) ** 2 * (clean + toxic) / ((a + b) * (clean + toxic - a - b) * clean * toxic)
    found = (
        counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((a * clean > b * toxic) & (a + b < clean + toxic))
        .select("term", sure.alias("sure"))
        .where(F.col("sure") >= SURE)
        .orderBy(F.desc("sure"), "term")
        .limit(TERMS)
    )
    return [row.term for row in found.collect()] if clean and toxic else []


class Marks:
    """Counts the marking terms of texts; remembers which words it has looked at."""

    def __init__(self, terms: list[str]):
        self.numbers = {term: i for i, term in enumerate(terms)}
        self.seen: set[str] = set()
        self.marked: dict[str, list[int]] = {}

    def of(self, text: str) -> tuple[int, dict[int, int]]:
        """Number of words, and how often each marking term occurs."""
        total, often = 0, Counter()
        for words in words_of(text):
            total += len(words)
            distinct = set(words)
            for word in distinct - self.seen:
                if own := [self.numbers[t] for t in terms_of(word) if t in self.numbers]:
                    self.marked[word] = own
            self.seen |= distinct
            if found := distinct & self.marked.keys():
                counts = Counter(words)
                for word in found:
                    often.update(dict.fromkeys(self.marked[word], counts[word]))
            if len(self.seen) > REMEMBERED_WORDS:
                self.seen, self.marked = set(), {}
        return total, often


def marks(docs: DataFrame, terms: list[str], text: str, key: str) -> DataFrame:
    """``id``, ``words``, and the numbers (``terms``) and counts (``often``) of each text's marking terms."""
    source = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    schema = T.StructType([source.schema["id"], *T._parse_datatype_string("words long, terms array<int>, often array<int>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Marks(terms)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                ids, texts = batch.slice(start, SLICE_ROWS).columns
                found = [own.of(t or "") for t in texts.to_pylist()]
                columns = [[n for n, _ in found], [sorted(m) for _, m in found], [[m[t] for t in sorted(m)] for _, m in found]]
                kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], names=schema.names)

    return source.mapInArrow(run, schema)


def nearest_of(places: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``NEAREST`` of some examples, the nearest first; ties go to the lower place."""
    if len(places) > NEAREST:
        near = cosines >= np.partition(cosines, -NEAREST)[-NEAREST] - ROUNDING
        places, cosines = places[near], cosines[near]
    best = np.lexsort((places, -cosines.round(9)))[:NEAREST]
    return places[best], cosines[best]


class Examples:
    """Block-max inverted index over labelled examples.

    ``rows`` holds ``(id, words, terms, often, toxic)``; ``rarity`` is the weight of each
    term. Examples without a marking term have no direction; they only give the share of
    toxic texts among such.
    """

    def __init__(self, rows: list[tuple], rarity: np.ndarray):
        self.rarity = rarity
        known = [(self.weights(words, terms, often), terms, name, toxic) for name, words, terms, often, toxic in rows if terms]
        # Examples with the same heaviest term and a like share of other words lie in one block, which keeps its bounds tight.
        known.sort(key=lambda e: (e[1][int(e[0][:-1].argmax())], e[0][-1], e[2]))
        self.names = [name for _, _, name, _ in known]
        self.toxic = np.array([toxic for *_, toxic in known], float)
        plain = [toxic for _, _, terms, _, toxic in rows if not terms]
        self.unmarked = (sum(plain) + 1) / (len(plain) + 2) if rows else 0.5
        self.blocks = -(-len(known) // BLOCK)

        place = np.repeat(np.arange(len(known)), [len(w) for w, *_ in known])
        term = np.array([t for _, terms, *_ in known for t in (*terms, len(rarity))], np.int64)
        weight = np.concatenate([w for w, *_ in known]) if known else np.zeros(0)
        order = np.lexsort((place, term))
        self.place, self.weight = place[order], weight[order]
        lists = term[order] * self.blocks + self.place // BLOCK
        self.begin = np.searchsorted(lists, np.arange((len(rarity) + 1) * self.blocks + 1))
        self.highest = np.zeros((len(rarity) + 1) * self.blocks)
        np.maximum.at(self.highest, lists, self.weight)
        self.highest = self.highest.reshape(len(rarity) + 1, self.blocks)

    def weights(self, words: int, terms: list[int], often: list[int]) -> np.ndarray:
        """Weights of a text's terms, and of its length, with a norm of one."""
        found = np.append((1 + np.log(often)) * self.rarity[terms], LENGTH * np.log1p(words))
        return found / np.sqrt(found @ found)

    def nearest(self, words: int, terms: list[int], often: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, the nearest first; ties go to the lower place."""
        weights, rows = self.weights(words, terms, often), np.append(terms, len(self.rarity)).astype(np.int64)
        bounds = weights @ self.highest[rows]
        order = np.argsort(-bounds, kind="stable")
        places, cosines = self.best(weights, rows, order[:FIRST_BLOCKS])
        rest = order[FIRST_BLOCKS:]
        if len(places) == NEAREST:
            rest = rest[bounds[rest] >= cosines[-1] - ROUNDING]
        if len(rest):
            more, other = self.best(weights, rows, rest)
            places, cosines = nearest_of(np.append(places, more), np.append(cosines, other))
        return places, cosines

    def best(self, weights: np.ndarray, rows: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of some blocks, from the postings of the terms in ``rows``."""
        lists = (rows[:, None] * self.blocks + blocks).ravel()
        sizes = self.begin[lists + 1] - self.begin[lists]
        posting = np.repeat(self.begin[lists] - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
        slot = np.repeat(np.tile(np.arange(len(blocks)) * BLOCK, len(rows)), sizes) + self.place[posting] % BLOCK
        cosines = np.bincount(slot, self.weight[posting] * np.repeat(np.repeat(weights, len(blocks)), sizes), len(blocks) * BLOCK)
        places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        held = places < len(self.names)
        return nearest_of(places[held], cosines[held])

    def judge(self, words: int, terms: list[int], often: list[int]) -> tuple[float, list[dict]]:
        """Share of toxic ones among the nearest examples, and these examples as evidence."""
        if not terms or not self.blocks:
            return self.unmarked, []
        places, cosines = self.nearest(words, terms, often)
        votes = cosines**SHARPNESS
        evidence = [
            {"id": self.names[p], "cosine": min(1.0, c), "toxic": bool(self.toxic[p])} for p, c in zip(places.tolist(), cosines.tolist())
        ]
        return min(1.0, float(votes @ self.toxic[places] / votes.sum())), evidence


def scored(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """The chance that each whole text is toxic, with the examples that say so.

    Returns ``key``, ``score`` (0 to 1) and ``evidence``: id, cosine and label of the
    nearest examples. Examples are about ``EXAMPLES`` labelled documents, chosen by a hash
    of their key; held-out ones are never used. How rare a term is comes from all documents.
    One row out per row in. Null and empty texts, and all others without a marking term, get
    the share of toxic texts among examples without one; without any labels that is 0.5.
    Each text is read once for its terms, which are kept in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    known = labels.groupBy(labels[key].alias("id")).agg(F.max(labels[label]).cast("int").alias("toxic")).where(
        F.col("id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out("id")
    )
    chosen = F.broadcast(known.where(sampled(F.col("id"), known.count(), EXAMPLES)))
    terms = marking_terms(docs.select(docs[key].alias("id"), docs[text].alias("text")).join(chosen, "id"))

    found = stored(spark, marks(docs, terms, text, key), "marks")
    whole = found.count()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = np.log((whole + 1) / (np.array([holding.get(i, 0) for i in range(len(terms))], float) + 1))
    rows = [tuple(r) for r in found.join(chosen, "id").select("id", "words", "terms", "often", "toxic").collect()]
    examples = Examples(rows, rarity)

    evidence = T._parse_datatype_string("array<struct<id long, cosine double, toxic boolean>>")
    evidence.elementType["id"].dataType = found.schema["id"].dataType
    schema = T.StructType([T.StructField(key, found.schema["id"].dataType), T.StructField("score", T.DoubleType()), T.StructField("evidence", evidence)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                judged = [examples.judge(*row) for row in zip(*(c.to_pylist() for c in part.columns[1:]))]
                near = pa.list_(pa.struct([("id", part.schema[0].type), ("cosine", pa.float64()), ("toxic", pa.bool_())]))
                columns = [part.column(0), pa.array([s for s, _ in judged], pa.float64()), pa.array([e for _, e in judged], near)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(run, schema)
