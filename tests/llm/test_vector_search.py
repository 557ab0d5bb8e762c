import random

import numpy as np

from laketrail.llm import vector_search
from laketrail.llm.vector_search import MTree, build_trees, can_match, gather_around, search_trees, top_k, whole_number_vectors


def _brute(rows, queries, k):
    out = []
    for q, x in queries:
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_equals_brute_force_with_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_ROWS", 300)
    monkeypatch.setattr(vector_search, "PAGE_ENTRIES", 16)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = random.Random(1)
    rows = [(i, [rng.randint(-5, 5) for _ in range(6)]) for i in range(1500)]
    rows += [(i, [3, 3, 3, 3, 3, 3]) for i in range(1500, 2200)] + [(i, [0] * 6) for i in range(2200, 2300)]
    rows += [(i, [rng.randint(-900, 900) for _ in range(4)]) for i in range(2300, 2310)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k(df, df.where("vec_id % 100 = 0"), 10).collect()
    assert sorted(map(tuple, got)) == _brute(rows, [r for r in rows if r[0] % 100 == 0], 10)


def test_bounds_avoid_most_pages():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (20, 8))
    vectors = np.concatenate([c + rng.integers(-20, 20, (400, 8)) for c in centres])
    tree, read = MTree(vectors, np.arange(len(vectors)), 11), []
    pages, leaves = tree.pages, sum("children" not in p for p in tree.pages)

    class Counted(list):
        def __getitem__(self, i):
            read.append("children" not in list.__getitem__(self, i))
            return list.__getitem__(self, i)

    tree.pages = Counted(pages)
    tree.search(centres[3], -1, 10)
    assert sum(read) < leaves / 4


def test_queries_skip_trees_that_cannot_match(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_ROWS", 200)
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (20, 8))
    rows = [(i, (centres[i % 20] + rng.integers(-20, 20, 8)).tolist()) for i in range(4000)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    pivots, queries = list(centres), df.where("vec_id < 40").collect()
    trees = build_trees(gather_around(df, pivots), 11)
    near = search_trees(trees, queries, pivots, 10).collect()
    scores = {q: sorted((r.score for r in near if r.query_id == q), reverse=True) for q in range(40)}
    least = np.array([scores[r.vec_id][9] for r in queries])
    matrix = np.array([r.vector for r in queries])
    visits = [can_match(matrix, least, np.array(t.centre), t.reach).sum() for t in trees.collect()]
    assert len(visits) >= 20 and sum(visits) < 40 * len(visits) / 4
    got = top_k(df, df.where("vec_id < 40"), 10).collect()
    assert sorted(map(tuple, got)) == _brute(rows, rows[:40], 10)


def test_only_finite_vectors_take_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.0001]), (1, None), (2, [nan, 1.0]), (3, [1.0, inf]), (4, [None, 1.0]), (5, [1.0, 1.0]), (None, [1.0, 1.0]), (6, []), (7, [1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    whole = whole_number_vectors(df)
    assert sorted((r.vec_id, r.vector) for r in whole.collect()) == [(0, [512, -1]), (5, [1024, 1024]), (7, [1024])]
    assert [tuple(r) for r in top_k(whole, whole.where("vec_id = 0")).collect()] == [(0, 1, 5, 512 * 1024 - 1024)]
    assert top_k(whole.limit(0), whole.limit(0)).count() == 0
