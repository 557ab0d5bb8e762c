import random

import numpy as np

from laketrail.llm import ngram_join


def _sets(texts, n=5):
    out = []
    for t in texts:
        w = (t or "").lower().replace(",", " ").replace("!", " ").split()
        out.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    return out


def _by_comparing_all(rows, threshold):
    sets = _sets([t for _, t in rows])
    like = lambda a, b: bool(a) and bool(b) and len(a & b) / len(a | b) >= threshold
    label = {d: d for d, _ in rows}
    links = {}
    for i, (d, _) in enumerate(rows):
        near = {frozenset(s) for s in sets if like(sets[i], s)} - {frozenset(sets[i])}
        links[d] = len(near)
    changed = True
    while changed:
        changed = False
        for i, (a, _) in enumerate(rows):
            for j, (b, _) in enumerate(rows):
                if like(sets[i], sets[j]) and label[b] > label[a]:
                    label[b], changed = label[a], True
    return {d: (label[d], links[d]) for d, _ in rows}


def _made_up(rng, families, most):
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(families):
        base = rng.choices(words, k=rng.randint(3, 120))
        for _ in range(rng.randint(1, most)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 3 % 1009, " ".join(text)))
    return rows


def test_equals_comparing_all_pairs(spark, monkeypatch):
    rows = _made_up(random.Random(1), 40, 12)
    rows += [(5000, "Same, words here!"), (5001, "same words HERE"), (5002, "same words"), (5003, None), (5004, ""), (5005, "!!")]
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 4)
    for broadcast_rows in (0, 1000):
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")
        got = {r.doc_id: (r.class_id, r.links) for r in ngram_join.similar_documents(docs, broadcast_rows=broadcast_rows).collect()}
        assert got == _by_comparing_all(rows, 0.8)


def test_unusual_rows(spark):
    long = " ".join(f"v{i}" for i in range(60_000))
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (None, "only this one"), (8, long), (9, long + " end"), (4, "another text of the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in ngram_join.similar_documents(docs).collect()), key=str)
    assert got == sorted(
        [(4, 4, 0, 3), (4, 4, 0, 3), (None, 4, 0, 3), (None, None, 0, 1), (8, 8, 1, 1), (9, 8, 1, 1), (4, 4, 0, 1)], key=str
    )
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 64


def test_block_similarity_is_exact():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 60)).astype("uint64")) for _ in range(30)]
    everyone = np.arange(30)
    got = ngram_join.link_block(sets, everyone, everyone, 0.5)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert got[i, j] == (len(np.intersect1d(a, b)) / len(np.union1d(a, b)) >= 0.5)
