"""The audit of filters against applying them one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from ridelens.llm import filter_audit

CHOICE = random.Random(3)


def one_after_the_other(docs, labels) -> dict:
    """All counts by really applying the five filters in every order."""
    smallest: dict[str, int] = {}
    for key, text, _ in docs:
        if key is not None:
            smallest[text or ""] = min(key, smallest.get(text or "", key))
    rows = []
    for key, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": key is not None and smallest[text] < key,
        }
        rows.append((part or "", {f for f in fails if fails[f]}, *labels.get(key, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        own, total = [r[1:] for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                redundant = sum(name in r[0] for r in own) - len(gone)
                left = [r for r in left if name not in r[0]]
                total[name] += len(gone)
                alone = sum(r[0] == {name} for r in own)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, alone, sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


def made_up_documents():
    words = ["plain", "Word", "LOUD", "x#", "a|b", "é😀", "and", *(f"w{i}" for i in range(300))]
    texts = [None, "", " \x0b ", "CAPS", "* " * 120]
    texts += [CHOICE.choice(" \n\t").join(CHOICE.sample(words, CHOICE.choice([90, 99, 100, 101, 250]))) for _ in range(40)]
    texts += [" ".join(CHOICE.choices(words, k=150)) for _ in range(20)]
    docs = [(i, CHOICE.choice(texts), CHOICE.choice(["en", "de", "", None])) for i in range(300)]
    docs += [docs[7], docs[7], (None, texts[9], "en"), (None, texts[9], "en"), (1000, texts[9], "en")]
    labels = {i: (CHOICE.choice([0, 1, None]), CHOICE.choice([0, 1])) for i in range(0, 300, 2)}
    return docs, labels


def test_every_step_of_every_order_is_counted(spark):
    docs, labels = made_up_documents()
    table = spark.createDataFrame([(*d, 5, True) for d in docs], "doc_id long, text string, lang string, n int, good boolean")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failures(table, marks)).collect()
    assert len(got) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in got} == one_after_the_other(docs, labels)
    assert filter_audit.audit(filter_audit.failures(table.limit(0), marks)).count() == 0
    assert filter_audit.audit(filter_audit.failures(table, marks.limit(0))).agg(F.sum("good_lost")).first()[0] == 0


def test_fields_hold_sums_beyond_any_table(spark):
    many = 1 << 61
    rows = spark.createDataFrame([("x", 31, True, False, many), ("x", 0, False, False, 3)], "part string, mask int, good boolean, toxic boolean, n long")
    got = filter_audit.audit(rows).where("step = 1 or step = 5").collect()
    assert {(r.step, r.kept, r.removed, r.good_lost) for r in got} == {(1, 3, many, many), (5, 3, 0, 0)}
