import random

import numpy as np

from laketrail.llm import decontaminate
from laketrail.llm.decontaminate import align, find_benchmark_items

WORDS = [f"w{i}" for i in range(300)]


def _plain_smith_waterman(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max()


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(1, 25)) for _ in range(2))
        best, end = align(a, b)
        assert best == _plain_smith_waterman(a, b)
        assert best == 0 or _plain_smith_waterman(a, b[:end]) == best


def _edited(rng, words, share):
    out = []
    for w in words:
        r = rng.random()
        out += [] if r < share / 3 else [rng.choice(WORDS)] if r < share * 2 / 3 else [w, rng.choice(WORDS)] if r < share else [w]
    return out


def test_copies_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(1)
    items = [(i, rng.choices(WORDS, k=rng.randint(15, 60))) for i in range(30)]
    docs = []
    for d in range(600):
        text = rng.choices(WORDS, k=rng.randint(0, 300))
        if rng.random() < 0.4:
            words = (items[0] if rng.random() < 0.5 else rng.choice(items))[1]
            at = rng.randrange(len(text) + 1)
            text[at:at] = _edited(rng, words, rng.choice([0, 0.1, 0.15]))
        docs.append((d, " ".join(text).capitalize() + "."))
    got = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, ", ".join(w)) for i, w in items], "item_id long, text string"),
    ).collect()
    texts, number = dict(docs), {w: n for n, w in enumerate(WORDS)}
    coded = {d: np.array([number[w] for w in t.lower().rstrip(".").split()]) for d, t in docs}
    truth = {(d, i) for d, t in coded.items() for i, w in items if align(np.array([number[x] for x in w]), t)[0] >= 0.5 * len(w)}
    found = {(r.doc_id, r.item_id) for r in got}
    # A heavily edited copy may have no unchanged run of words left; nothing else may be missed.
    assert found <= truth and len(found) >= 0.99 * len(truth) > 150
    for r in got:
        if r.score == 1:
            passage = texts[r.doc_id].lower().rstrip(".").split()[r.begin_word : r.end_word]
            assert passage == items[r.item_id][1]


def test_slices_and_unusual_rows(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten"
    items = [(1, item), (2, None), (3, ""), (4, "too short"), (None, item.replace("one", "zero")), (6, "alpha beta gamma delta epsilon zeta eta theta")]
    docs = [(1, item), (1, item), (None, f"x {item} y"), (2, None), (3, ""), (4, "too short"), (5, "pad " * 100_000 + item)]
    monkeypatch.setattr(decontaminate, "SLICE_CHARS", 40)
    docs = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string")
    items = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id, r.item_id, r.score) for r in find_benchmark_items(docs, items).collect()), key=str)
    want = [(d, i, s) for d in (1, 1, None, 5) for i, s in ((1, 1.0), (None, 0.9))] + [(4, 4, 1.0)]
    assert got == sorted(want, key=str)
    assert find_benchmark_items(docs.limit(0), items).count() == find_benchmark_items(docs, items.limit(0)).count() == 0


def test_short_items_count_only_if_unchanged(spark):
    items = [(1, "Who painted the ceiling?"), (2, "Name seven rivers"), (3, "Boiling point"), (4, "Photosynthesis"), (5, "?")]
    docs = [
        (1, "Quiz night: who painted the ceiling? Nobody knew."),
        (2, "Who painted the old ceiling? Who painted the wall? Name six rivers."),
        (3, "The boiling point of water. Now name seven rivers and name seven rivers."),
        (4, "photosynthesis"),
        (5, "The point of boiling water?"),
    ]
    got = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1.0, 2, 6), (3, 2, 1.0, 6, 9), (3, 3, 1.0, 1, 3), (4, 4, 1.0, 0, 1)]


def test_a_phrase_shared_by_many_items_hides_no_copy_and_starts_no_search(spark, monkeypatch):
    rng = random.Random(2)
    phrase = "which of the following is".split()
    items = [(i, rng.choices(WORDS, k=6) + phrase + rng.choices(WORDS, k=rng.randint(8, 20))) for i in range(400)]
    docs = []
    for d in range(400):
        text = rng.choices(WORDS, k=80)
        text[20:20] = _edited(rng, items[d][1], rng.choice([0, 0.1, 0.2])) if d % 2 else phrase
        docs.append((d, " ".join(text)))
    seeded, scan = [], decontaminate._scan

    def record(docs, seeds, *rest):
        seeded.append(seeds)
        return scan(docs, seeds, *rest)

    monkeypatch.setattr(decontaminate, "_scan", record)
    got = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"),
    ).collect()
    number = {w: n for n, w in enumerate(WORDS + phrase)}
    coded = [np.array([number[w] for w in t.split()]) for _, t in docs]
    truth = {(d, d) for d in range(1, 400, 2) if align(np.array([number[w] for w in items[d][1]]), coded[d])[0] >= 0.5 * len(items[d][1])}
    found = {(r.doc_id, r.item_id) for r in got}
    assert found == truth and len(truth) > 190
    # No run of words in a document leads to more than a few items.
    assert np.unique(seeded[-1].hashes, return_counts=True)[1].max() <= decontaminate.MOST_ITEMS
