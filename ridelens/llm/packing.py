"""Packing of tokenised documents into training sequences by length classes.

Harmonic packing: a piece whose length lies just below ``capacity / j`` belongs
to class ``j``, and a sequence of that class holds exactly ``j`` such pieces. A
class needs no knowledge of the others or of other tasks, so every task packs its
own documents in one pass, without a shuffle, holding only unfinished sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .bpe import SLICE_ROWS, encoder

CAPACITY = 4096
END_OF_DOCUMENT = 2

# The finest class. Shorter pieces would fill a sequence with scraps of too many documents.
CLASSES = 64

# Largest share of a sequence that whole document ends may leave as padding.
SLACK = 1 / 128


def cut(length: int, capacity: int = CAPACITY, classes: int = CLASSES, slack: float = SLACK) -> list[tuple[int, int]]:
    """Piece lengths of a document with their classes; class 0 marks a scrap.

    A rest that nearly fills its share of a sequence stays whole. Any other is
    cut at the next smaller share, so what remains shrinks quickly.
    """
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        j = capacity // rest
        if j > classes:
            pieces.append((rest, 0))
            break
        if capacity - j * rest > slack * capacity and capacity // (j + 1) < rest:
            j += 1
            if j > classes:
                pieces.append((rest, 0))
                break
        size = min(rest, capacity // j)
        pieces.append((size, j))
        rest -= size
    return pieces


class Packer:
    """Packs one task's documents. ``done`` holds finished rows until they are taken."""

    def __init__(self, first_sequence: int, capacity: int, classes: int, slack: float):
        self.sequence, self.capacity = first_sequence, capacity
        self.cutting = capacity, classes, slack
        self.open: dict[int, list[tuple]] = {j: [] for j in range(1, classes + 1)}
        self.scraps: list[tuple] = []
        self.scrap_tokens = 0
        self.done: list[tuple] = []

    def add(self, key, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        for size, j in cut(total, *self.cutting):
            piece = key, start, total, ids[4 * start : 4 * (start + size)]
            start += size
            if j:
                self.open[j].append(piece)
                if len(self.open[j]) == j:
                    self.close(self.open[j])
                    self.open[j] = []
            else:
                self.scrap(piece)

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, total, ids in pieces:
            self.done.append((key, start, len(ids) // 4, total, self.sequence, offset, ids))
            offset += len(ids) // 4
        self.sequence += 1

    def scrap(self, piece: tuple) -> None:
        """Join scraps end to end; a full sequence ends where it must, inside a piece if need be."""
        key, start, total, ids = piece
        while ids:
            room = self.capacity - self.scrap_tokens
            part, ids = ids[: 4 * room], ids[4 * room :]
            self.scraps.append((key, start, total, part))
            start += len(part) // 4
            self.scrap_tokens += len(part) // 4
            if self.scrap_tokens == self.capacity:
                self.close(self.scraps)
                self.scraps, self.scrap_tokens = [], 0

    def finish(self) -> None:
        """Join what unfinished sequences hold; cut the last one at powers of two, which need no padding."""
        for pieces in self.open.values():
            for piece in pieces:
                self.scrap(piece)
        last, left = self.scraps, self.scrap_tokens
        self.scraps, self.scrap_tokens, capacity = [], 0, self.capacity
        while left:
            self.capacity = 1 << (left.bit_length() - 1)
            held, last = last, []
            for key, start, total, ids in held:
                room = 4 * max(0, self.capacity - self.scrap_tokens)
                if room:
                    self.scraps.append((key, start, total, ids[:room]))
                    self.scrap_tokens += len(ids[:room]) // 4
                if ids[room:]:
                    last.append((key, start + room // 4, total, ids[room:]))
            self.close(self.scraps)
            left -= self.capacity
            self.scraps, self.scrap_tokens = [], 0
        self.capacity = capacity


def pack(
    docs: DataFrame,
    vocabulary: str,
    text: str = "text",
    key: str = "doc_id",
    capacity: int = CAPACITY,
    end: int = END_OF_DOCUMENT,
    classes: int = CLASSES,
    slack: float = SLACK,
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``capacity`` tokens.

    Every document's ids are followed by ``end``, so a null or empty text is that
    one id. One row per piece: ``key``, ``start`` (ids of the document before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and the packed ``ids``. Each id of a document lies in exactly one piece. Equal
    documents are packed each on its own; other columns are not read.
    """
    source = docs.select(docs[key], docs[text])
    schema = T.StructType([
        T.StructField(key, source.schema[0].dataType),
        *(T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("ids", T.BinaryType()),
    ])
    ending = np.array([end], "<u4").tobytes()

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*done)
        kinds = [kind, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(vocabulary)
        packer = Packer(TaskContext.get().partitionId() << 32, capacity, classes, slack)
        kind = None
        for batch in batches:
            kind = batch.schema[0].type
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                for name, ids in zip(part.column(0).to_pylist(), texts.encode(part.column(1).to_pylist())):
                    packer.add(name, ids + ending)
                if packer.done:
                    yield rows(packer.done, kind)
                    packer.done = []
        packer.finish()
        if packer.done:
            yield rows(packer.done, kind)

    return source.mapInArrow(run, schema)
