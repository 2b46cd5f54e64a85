"""Document fingerprints from closed syncmers.

A run of ``RUN`` bytes is an anchor if the smallest of its inner ``INNER``-byte pieces
stands at one of its ends. That depends on the run alone, so the same passage yields
the same anchors wherever it stands. A fingerprint keeps the anchors with the lowest
hashes and their places; two texts are alike as far as they share anchors in the same
order, so edits that shift what follows them cost no more than the text they change.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import mixed

RUN, INNER = 12, 4
ANCHORS = 64

SLICE_ROWS = 256


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ascending) and places of a text's anchors with the lowest hashes.

    A text without any, which only short ones are, is its own single anchor.
    """
    raw = text.encode("utf-8", "surrogatepass")
    whole = np.array([zlib.crc32(raw)] if raw else [], np.uint64)
    if len(raw) < RUN:
        return whole, np.zeros(len(whole), np.int64)
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    pieces = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    order = (pieces ^ pieces >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    order ^= order >> np.uint32(12)
    wide = RUN - INNER + 1
    low, reach = order, 1
    while reach < wide:  # smallest piece of each run, by doubling
        step = min(reach, wide - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    at = np.flatnonzero((order[: len(low)] == low) | (order[wide - 1 :] == low))
    if not len(at):
        return whole, np.zeros(1, np.int64)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(0, RUN, INNER):
        hashes = mixed(hashes + pieces[at + i] + np.uint64(1))
    hashes, first = np.unique(hashes >> np.uint64(32), return_index=True)
    return hashes[:ANCHORS], at[first[:ANCHORS]]


def fingerprint_of(text: str | None) -> str:
    hashes, places = anchors(text or "")
    return "".join(f"{h & 0xFFFFFFFF:08x}{p & 0xFFFFFFFF:08x}" for h, p in zip(hashes.tolist(), places.tolist()))


def read(fingerprint: str) -> dict[int, int]:
    numbers = np.frombuffer(bytes.fromhex(fingerprint), ">u4").tolist()
    return dict(zip(numbers[::2], numbers[1::2]))


def likeness_of(a: str | None, b: str | None) -> float:
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, two = read(a), read(b)
    lowest = sorted(one.keys() | two.keys())[:ANCHORS]
    shared = sorted((one[h], two[h]) for h in lowest if h in one and h in two)
    return in_order([place for _, place in shared]) / len(lowest)


def in_order(places: list[int]) -> int:
    """Length of the longest rising selection of ``places``."""
    ends: list[int] = []  # the lowest end of a selection of each length
    for place in places:
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


@partial(F.pandas_udf, returnType=T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column. Null counts as empty, whose fingerprint is empty; equal texts agree."""
    return text.map(fingerprint_of)


@partial(F.pandas_udf, returnType=T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of anchors that two fingerprints have in common and in order, 0 to 1; 1 for equal ones, 0 if just one is empty."""
    return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype=float)


def versions_compared(docs: DataFrame, revise: Callable[[str, str], str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's fingerprint beside those of a revised version and of the next document.

    Documents stand in descending order of their integer ``key``; after the last comes the
    first. ``revise`` makes the new version from a text and the next one. Returns ``key``,
    ``n_chars`` (code points), ``edited_sha256`` (of the revised text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (how alike the fingerprint is to
    the revised text's and to the next document's). A null text counts as empty. Rows without
    a key are left out, as they have no place in the order; rows with the same key follow
    each other. A single document is its own next one.

    Texts are shuffled once, by ranges of the key. The first document of each range is also
    sent to the range before it, where it is only read as the next one.
    """
    source = docs.select(docs[key].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).alias("text")).where("id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("id", [i / parts for i in range(1, parts)] or [1.0], 10_000)
    found, last = source.agg(cuts, F.max("id")).first()
    starts = sorted({*(found or []), *([] if last is None else [last])}, reverse=True)
    array = F.array(*(F.lit(s).cast("long") for s in starts)) if starts else F.array().cast("array<bigint>")
    own = F.size(F.filter(array, lambda s: s >= F.col("id"))) - 1
    place = F.struct(own.alias("part"), F.lit(0).alias("copy"))
    before = F.struct(F.pmod(own - 1, F.lit(max(1, len(starts)))).alias("part"), F.lit(1).alias("copy"))
    places = F.when(F.array_contains(array, F.col("id")), F.array(place, before)).otherwise(F.array(place))
    dealt = (
        source.select("id", F.xxhash64("text").alias("hash"), "text", F.explode(places).alias("at"))
        .select("at.part", "at.copy", "id", "hash", "text")
        .repartitionById(max(1, len(starts)), "part")
        .sortWithinPartitions("copy", F.desc("id"), "hash")
        .select("copy", "id", "text")
    )
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, closed = None, False
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                out = []
                for copy, name, text in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                    if closed:
                        break
                    own_print = fingerprint_of(text)
                    if held:
                        held_name, held_text, held_print = held
                        new = revise(held_text, text)
                        new_print = fingerprint_of(new)
                        likenesses = likeness_of(held_print, new_print), likeness_of(held_print, own_print)
                        out.append((held_name, len(held_text), hashlib.sha256(new.encode()).hexdigest(), held_print, new_print, *likenesses))
                    held, closed = (name, text, own_print), bool(copy)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    kinds = ["long", "long", "string", "string", "string", "double", "double"]
    return dealt.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
