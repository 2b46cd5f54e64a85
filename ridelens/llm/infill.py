"""Documents rearranged so that a model learns to fill in their middle.

A text is cut in three at the borders of its lines, and the middle is moved to the end
behind markers. The cuts are ranks of lines, drawn from a hash of the document's key.
Where a rank stands in the text is read from an indexable skip list: every link of an
express lane knows how many lines and how many characters it passes over, so the way
down the lanes ends exactly at the cut.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE = re.compile(r"[^\n]*\n|[^\n]+")

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Links of one lane that a link of the next express lane passes over.
FAN = 16

SLICE_ROWS = 256


class Lines:
    """Skip list over the lines of a text; each link is ``(lines, characters)`` passed over."""

    def __init__(self, text: str):
        self.lanes = [[(1, len(line)) for line in LINE.findall(text)]]
        while len(self.lanes[-1]) > FAN:
            below = self.lanes[-1]
            runs = (below[i : i + FAN] for i in range(0, len(below), FAN))
            self.lanes.append([(sum(n for n, _ in run), sum(c for _, c in run)) for run in runs])

    def __len__(self) -> int:
        return sum(lines for lines, _ in self.lanes[-1])

    def place(self, rank: int) -> int:
        """Characters before line number ``rank``; the number of lines gives the whole length."""
        lines = characters = at = 0
        for lane in reversed(self.lanes):
            at *= FAN
            while at < len(lane) and lines + lane[at][0] <= rank:
                lines, characters, at = lines + lane[at][0], characters + lane[at][1], at + 1
        return characters


def draws(key: object, seed: int) -> list[int]:
    """Four numbers from a hash of ``seed`` and ``key``; a null key counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, key: object, seed: int, rate: int, suffix_first: int) -> tuple:
    """Number of lines, form, characters of prefix and middle, and the text in that form."""
    lines = Lines(text)
    one, two, chance, order = draws(key, seed)
    if not text or chance % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(lines), "plain", None, None, text
    a, b = (lines.place(rank) for rank in sorted((one % (len(lines) + 1), two % (len(lines) + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return len(lines), "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(lines), "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7, rate: int = 100, suffix_first: int = 50
) -> DataFrame:
    """Every whole text with its middle moved to the end; one row out per row in.

    Returns ``key``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` (code
    points) and ``output``. ``rate`` percent of the texts are rearranged, of which
    ``suffix_first`` percent put the suffix first (form ``spm``, else ``psm``). Empty texts
    and texts that contain a marker stay as they are (form ``plain``, no character counts).
    A null text counts as empty. Rows with the same key and text give the same result;
    other columns are not read. Runs without a shuffle.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kinds = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "output": T.StringType()}
    schema = T.StructType([T.StructField(key, source.schema[0].dataType), *(T.StructField(n, k) for n, k in kinds.items())])
    arrow = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                keys, texts = batch.slice(start, SLICE_ROWS).columns
                rows = [rearranged(t or "", k, seed, rate, suffix_first) for k, t in zip(keys.to_pylist(), texts.to_pylist())]
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, k) for c, k in zip(zip(*rows), arrow))], names=schema.names)

    return source.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)
