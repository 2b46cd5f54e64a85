"""Texts with their middle moved to the end, against slices cut by plain counting."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ridelens.llm import infill

CHOICE = random.Random(4)


def made_up_texts() -> list[str | None]:
    odd = [None, "", "\n", "\n\n\n", "one line", "é\n😀\n\nlast", "holds <M> itself\nand more", "ends in <\n<S\nP>", "a\r\nb\x0bc\x85d\n"]
    return odd + ["".join(CHOICE.choice("ab é😀\n<>") for _ in range(CHOICE.randrange(1, 4000))) for _ in range(60)]


def expected(key, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    one, two, _, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_as_counted_line_by_line_and_texts_can_be_rebuilt(spark):
    texts = made_up_texts()
    rows = [*enumerate(texts), (None, "no key\nat all"), (4, texts[4])]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id long, text string, form string")
    moved = infill.fill_in_middle(docs)
    got = moved.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    assert sorted((tuple(r[:6]) for r in got), key=repr) == sorted(((k, *expected(k, t)) for k, t in rows), key=repr)
    assert sorted((r.doc_id or -1, r.back) for r in got) == sorted((k or -1, t or "") for k, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_every_rank_of_a_long_text_is_found_through_the_lanes():
    widths = [CHOICE.randrange(0, 5) for _ in range(infill.FAN**2 * 3 + 7)]
    lines = infill.Lines("".join("x" * w + "\n" for w in widths))
    assert len(lines.lanes) == 3 and len(lines) == len(widths)
    for rank in range(len(widths) + 1):
        assert lines.place(rank) == sum(widths[:rank]) + rank


def test_rates_are_followed(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    forms = {r.form: r["count"] for r in infill.fill_in_middle(docs, rate=50, suffix_first=10).groupBy("form").count().collect()}
    assert 150 < forms["plain"] < 250 and forms["spm"] < forms["psm"] / 4
