"""Byte-pair encoding as a streaming transducer, and incremental decoding.

A merge list rewrites text by rank, so later characters can still change
earlier tokens. How far back is a property of the merge list alone: the
*lookahead*. Tokens that end at least that many symbols before the end of what
has been read are final, so text of any length is encoded while holding only a
window of it. Decoding feeds each token's bytes to a UTF-8 state machine, which
holds back a character whose bytes are still incomplete.

Token ids travel as binary: little-endian unsigned 32-bit integers, end to end.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD_VOCABULARY = "word_bpe_49k.json"

# Words whose ids one Python worker remembers (about 80 MB at most), and the longest of them.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 64

# Characters of a text that are split into words at once.
TEXT_BLOCK = 1 << 18

# The splitting pattern of ``WORD_VOCABULARY``, and the same for lower-case ASCII texts in Python's faster module.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ASCII_WORDS = re.compile(r"[a-z]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\sa-z0-9]+", re.ASCII)

# Symbols that the transducer takes in at once, at least.
WINDOW = 64

# A merge is its rank above the id of the token that it makes.
TOKEN = (1 << 32) - 1
NO_MERGE = 1 << 62

# Documents handled at once inside a task.
SLICE_ROWS = 128


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Transducer:
    """Encodes and decodes with one vocabulary file of the word-ending kind.

    Raises ``ValueError`` for a file whose normaliser, splitter or decoder this
    class does not follow, and for a merge list that uses a token before the
    merge that makes it (the lookahead bound holds only without such merges).
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splitter = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            steps != ["NFC", "Replace", "Lowercase"]
            or [s["type"] for s in splitter] != ["Split", "ByteLevel"]
            or spec["decoder"] is not None
            or splitter[0]["pattern"].get("Regex") != WORD_PATTERN
            or not spec["model"]["end_of_word_suffix"]
        ):
            raise ValueError(f"{path} is not a lower-casing vocabulary with word endings")
        vocab, ending = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        alphabet = byte_alphabet()
        self.inner = [vocab[c] for c in alphabet]
        self.final = [vocab[c + ending] for c in alphabet]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(WORD_PATTERN)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.width = {i: 1 for i in (*self.inner, *self.final)}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            a, b, made = vocab[left], vocab[right], vocab[left + right]
            if a not in self.width or b not in self.width:
                raise ValueError(f"merge {rank} of {path} uses a token that is made later")
            self.width.setdefault(made, self.width[a] + self.width[b])
            self.merges[a, b] = rank << 32 | made
        self.lookahead = sufficient_lookahead(spec["model"]["merges"])

        self.token_bytes = [names.get(i, "").encode() for i in range(max(names) + 1)]
        byte_of = {c: bytes([b]) for b, c in enumerate(alphabet)}
        self.text_bytes = [
            b"".join(byte_of.get(c, b"") for c in t.removesuffix(ending)) + b" " * t.endswith(ending)
            if i not in self.special.values()
            else t.encode()
            for i, t in sorted(names.items())
        ]

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merge list to ``symbols`` in place: lowest rank first, then leftmost."""
        known = self.merges.get
        ranked = [known(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while ranked and (best := min(ranked)) != NO_MERGE:
            at = ranked.index(best)
            symbols[at] = best & TOKEN
            del symbols[at + 1], ranked[at]
            if at:
                ranked[at - 1] = known((symbols[at - 1], symbols[at]), NO_MERGE)
            if at < len(ranked):
                ranked[at] = known((symbols[at], symbols[at + 1]), NO_MERGE)
        return symbols

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word, each given as soon as no later symbol can change it."""
        source, step = iter(symbols), max(WINDOW, self.lookahead)
        pending = list(islice(source, step + self.lookahead))
        while more := list(islice(source, step)):
            settled, used = len(pending) - self.lookahead, 0
            for token in self.merge(pending[:]):
                if used + self.width[token] > settled:
                    break
                used += self.width[token]
                yield token
            pending = pending[used:] + more
        yield from self.merge(pending)

    def split(self, text: str) -> list[str]:
        """The words and written-out special tokens of ``text``; each is encoded on its own."""
        if not any(mark in text for mark in self.special):
            return self.plain_words(text)
        parts = self.marks.split(text)
        return [w for part in parts for w in ([part] if part in self.special else self.plain_words(part))]

    def plain_words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        # Lower-casing is per character: no special form for a final sigma.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def word(self, word: str) -> bytes:
        """Packed ids of one word of any length."""
        if word in self.special:
            return struct.pack("<I", self.special[word])
        raw = word.encode()
        letters = [self.inner[b] for b in raw]
        letters[-1] = self.final[raw[-1]]
        # A word within the window ends before the window moves, so it is merged once.
        ids = self.merge(letters) if len(letters) <= WINDOW else list(self.stream(letters))
        return struct.pack(f"<{len(ids)}I", *ids)

    def decoder(self, readable: bool = False) -> TextDecoder:
        """Tokens as written in the vocabulary with blanks between, or the text they stand for."""
        return TextDecoder(self.text_bytes, b"") if readable else TextDecoder(self.token_bytes, b" ")


def sufficient_lookahead(merges: list[list[str]]) -> int:
    """How many symbols from the end of its input an encoder's tokens may still change.

    More input changes a token only through a chain of merges of rising rank that
    walks to the left: each takes one token ``x`` left of the changed part, and
    the right side of the next one was built up from that ``x``. The heaviest such
    chain, in symbols, bounds the change.
    """
    reach: dict[str, int] = {}
    built_from: dict[str, set[str]] = {}  # a token and all it grew from at its left edge
    longest = 1
    for left, right in merges:
        grown = built_from.setdefault(right, {right})
        here = len(left) + max(reach.get(token, 0) for token in grown)
        reach[left] = max(reach.get(left, 0), here)
        built_from.setdefault(left + right, {left + right}).update(built_from.setdefault(left, {left}))
        longest = max(longest, here + len(right))
    return longest


class TextDecoder:
    """Turns token ids into text piece by piece; incomplete characters wait for the next piece."""

    def __init__(self, table: list[bytes], between: bytes):
        self.table, self.between, self.begun = table, between, False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        ids = list(ids)
        if not ids:
            return ""
        lead = self.between if self.begun else b""
        self.begun = True
        return self.state.decode(lead + self.between.join(map(self.table.__getitem__, ids)))

    def end(self) -> str:
        self.begun = False
        rest = self.state.decode(b"", final=True)
        self.state.reset()
        return rest


class Words(dict):
    """Packed ids by word; the transducer works them out when a word is first asked for."""

    def __init__(self, transducer: Transducer, known: Iterable[tuple[str, bytes]] = ()):
        super().__init__(known)
        self.transducer = transducer

    def __missing__(self, word: str) -> bytes:
        ids = self.transducer.word(word)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids


def blocks(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``TEXT_BLOCK`` characters, cut at blanks, which no token crosses."""
    start = 0
    while len(text) - start > TEXT_BLOCK:
        end = min((at for at in (text.find(blank, start + TEXT_BLOCK) for blank in " \n") if at >= 0), default=len(text))
        yield text[start:end]
        start = end
    yield text[start:] if start else text


class TextEncoder:
    """Encodes texts with a bounded memory of the words met before."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.words = Words(transducer)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of whole texts, each read block by block."""
        if len(self.words) > REMEMBERED_WORDS:
            # Frequent words come early, so the older half is worth more.
            self.words = Words(self.transducer, islice(self.words.items(), REMEMBERED_WORDS // 2))
        ids, split = self.words.__getitem__, self.transducer.split
        return [b"".join([b"".join(map(ids, split(block))) for block in blocks(text or "")]) for text in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a vocabulary file."""
    return TextEncoder(Transducer(path))


def decode_packed(transducer: Transducer, packed: bytes, readable: bool = False, block: int = 1 << 16) -> str:
    """Text of packed ids, decoded block by block."""
    decoder, ids = transducer.decoder(readable), np.frombuffer(packed, "<u4")
    pieces = [decoder.feed(ids[i : i + block].tolist()) for i in range(0, len(ids), block)]
    return "".join(pieces) + decoder.end()


def encode_decode(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``key``, ``n_tokens``, ``ids`` (packed token ids) and ``decoded`` (the
    tokens as the vocabulary writes them, blanks between). One row out per row in;
    a null text counts as empty, which has no ids and decodes to an empty string.
    Other columns of ``docs`` are not read. Runs without a shuffle.
    """
    source = docs.select(docs[key], docs[text])
    schema = T.StructType([
        T.StructField(key, source.schema[0].dataType),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("decoded", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = texts.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(p) // 4 for p in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([decode_packed(texts.transducer, p) for p in ids], pa.string()),
                    ],
                    names=[key, "n_tokens", "ids", "decoded"],
                )

    return source.mapInArrow(run, schema)
