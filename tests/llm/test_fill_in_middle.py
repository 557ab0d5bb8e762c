import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from laketrail.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "größe – 日本 😀 end", "has <S> inside", "<P", "\0\0 zero", "x\r\ny\n", "same text", "same text", "word " * 4000]


def _expected(doc_id, text):
    """The rule written out for one document."""
    text, h = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_every_text_is_rewritten_by_the_rule_and_restored(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("ab <>é日😀\n", k=rng.randint(0, 40))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "id again", None)]
    out = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = out.withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    want = sorted(((i, *_expected(i, t), t or "") for i, t, _ in rows), key=key)
    assert sorted((tuple(r) for r in got), key=key) == want
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_long_texts_are_cut_in_slices(monkeypatch):
    monkeypatch.setattr(fim, "_UNITS", 5)
    texts = ["0123456789é日😀abc", "", "xy", "exactly 10"]
    first, second = np.array([3, 0, 1, 5]), np.array([12, 0, 2, 10])
    parts = [p.to_pylist() for p in fim.cut_texts(texts, first, second)]
    assert parts == [[t[:a] for t, a in zip(texts, first)], [t[a:b] for t, a, b in zip(texts, first, second)], [t[b:] for t, b in zip(texts, second)]]


def test_an_empty_table_gives_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
