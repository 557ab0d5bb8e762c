import os
import random
import re
from itertools import permutations

import pytest

from laketrail.llm import filter_audit
from laketrail.llm.filter_audit import RadixTrie, audit_filters, common_prefix


def test_common_prefix():
    rng = random.Random(2)
    for _ in range(2000):
        a, b = (bytes(rng.choices(b"ab", k=rng.randint(0, 70))) for _ in range(2))
        b = a[: rng.randint(0, len(a))] + b if rng.random() < 0.7 else b
        assert common_prefix(a, b) == len(os.path.commonprefix([a, b]))


def test_trie_keeps_the_smallest_id_of_each_text():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abc", k=rng.randint(0, 5))) for _ in range(500)]
    ids = rng.sample(range(10_000), len(texts))
    trie, settled = RadixTrie(), []
    for i, text in zip(ids, texts):
        settled += trie.add(text, i, (i,))
    smallest = {}
    for i, text in zip(ids, texts):
        smallest[text] = min(i, smallest.get(text, i))
    assert {text: rows for text, rows in trie.traverse()} == {text: [(i,)] for text, i in smallest.items()}
    assert sorted(i for i, in settled) == sorted(set(ids) - set(smallest.values()))


def _failures(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((t or "") == text and other is not None and (doc_id is None or other < doc_id) for other, _, t in rows),
    }


def _by_hand(rows, labels):
    """Every order applied to every part, document by document."""
    out = {}
    for part in {p or "" for _, p, _ in rows}:
        docs = [(i, _failures(i, t or "", rows)) for i, p, t in rows if (p or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if d[1][f]]
                redundant = sum(d[1][f] for d in gone)
                left, gone = [d for d in left if not d[1][f]], gone + removed
                removed_by[f] += len(removed)
                only = sum(d[1][f] and sum(d[1].values()) == 1 for d in docs)
                marks = [sum(labels.get(i, (0, 0))[m] == 1 for i, _ in removed) for m in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(removed), redundant, only, *marks, f]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return out


@pytest.mark.parametrize("trie_bytes", [16_000_000, 40])
def test_audit_equals_applying_every_order(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "_TRIE_BYTES", trie_bytes)
    rng = random.Random(4)
    # Short runs of invented words, so that texts repeat and share beginnings.
    texts = [" ".join(rng.choices(["ab", "abc", "é", "X", "AB", "#"], k=rng.choice([0, 1, 2, 3]))) for _ in range(150)]
    texts += [" ".join(f"w{rng.randint(0, 90)}" for _ in range(60)) + rng.choice(["", "%", "\x0b", " ", " BIG WORDS HERE"]) for _ in range(40)]
    rows = [(i * 7 % 1000, rng.choice(["a", "b", None, ""]), t) for i, t in enumerate(texts)]
    rows += [(2000, "a", None), (2001, "b", ""), (None, "a", "ab"), (None, "b", "nowhere else"), (3000 + 1, "c", texts[-1])]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows if i is not None and rng.random() < 0.6}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, part string, text string, mask string").repartition(5)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(docs, marks, ranges=7).collect()}
    assert got == _by_hand(rows, labels)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, part string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
