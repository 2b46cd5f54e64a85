"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelens.llm import bpe, packing

# Made up: words with accents, marks, digits, special tokens, odd white space and no white space.
TEXTS = [
    None,
    "",
    " \n\t ",
    "The cat's mats, and 1234 dogs!",
    "Éléphant ΣΑΣ straße İstanbul café 日本語　文字 \x1c\x85 a b",
    "end<|endoftext|>of <|StartOfText|> <|startoftext|>",
    "anthe" * 3000,
    "x" * 5000 + "é" * 3000,
    "the same text",
    "the same text",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@pytest.fixture(scope="module")
def docs(spark):
    words = random.Random(5)
    prose = [" ".join(words.choices(["tion", "anther", "of", "Rest,", "é", "7"], k=n)) for n in range(1, 3000, 97)]
    rows = [(i, t, "extra", i) for i, t in enumerate([*TEXTS, *prose])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length long")


def test_ids_and_decoded_text_equal_the_library(docs, library):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = bpe.encode_decode(docs, bpe.vocabulary_path()).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.n_tokens == len(expected)
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_streamed_words_equal_the_library(library):
    transducer, choice = bpe.Transducer(bpe.vocabulary_path()), random.Random(3)
    for letters in ("anthe", "abcdefghijklmnopqrstuvwxyz", "ouié"):
        word = "".join(choice.choices(letters, k=4000))
        got = np.frombuffer(transducer.word(word), "<u4").tolist()
        assert got == library.encode(word, add_special_tokens=False).ids


def test_tokens_are_emitted_before_the_word_ends():
    transducer, read = bpe.Transducer(bpe.vocabulary_path()), []

    def letters():
        for i in range(100_000):
            read.append(i)
            yield transducer.inner[97 + i % 7]

    next(transducer.stream(letters()))
    assert len(read) <= 4 * max(64, transducer.lookahead)


def test_readable_decoding_joins_characters_split_between_tokens():
    transducer = bpe.Transducer(bpe.vocabulary_path())
    packed = bpe.TextEncoder(transducer).encode(["été 日本 done"])[0]
    assert bpe.decode_packed(transducer, packed, readable=True, block=1) == "été 日本 done "


def test_a_merge_list_out_of_order_is_refused(tmp_path):
    import json

    spec = json.load(open(bpe.vocabulary_path(), encoding="utf-8"))
    spec["model"]["merges"].reverse()
    path = tmp_path / "reversed.json"
    path.write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="made later"):
        bpe.Transducer(str(path))


def test_packing_keeps_every_id_once_with_little_padding(docs, library):
    pieces = packing.pack(docs.repartition(3), bpe.vocabulary_path()).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for row in docs.collect():
        own = sorted(of_document[row.doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    padding = tokens = 0
    for own in of_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        filled = sum(p.length for p in own)
        assert filled <= packing.CAPACITY
        tokens += filled
        padding += 0 if filled & (filled - 1) == 0 else packing.CAPACITY - filled
    assert padding <= 0.02 * tokens


@pytest.mark.parametrize("length", [1, 2, 63, 64, 65, 1365, 1366, 2048, 2049, 4095, 4096, 4097, 100_000])
def test_cut_lengths_fit_their_class(length):
    pieces = packing.cut(length)
    assert sum(size for size, _ in pieces) == length
    assert all(size * j <= packing.CAPACITY for size, j in pieces)
    assert len(pieces) <= length // packing.CAPACITY + 6


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_decode(none, bpe.vocabulary_path()).count() == 0
    assert packing.pack(none, bpe.vocabulary_path()).count() == 0
