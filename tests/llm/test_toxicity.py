import random

import numpy as np
from pyspark.sql import functions as F

from laketrail.llm import toxicity


def _made_up_documents(n, seed):
    """Invented text for the test: made-up slurs mark the toxic documents."""
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(500)]
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.15
        words = rng.choices(plain, k=rng.randint(5, 300))
        if toxic:
            for _ in range(1 + len(words) // 30):
                words.insert(rng.randrange(len(words)), rng.choice(["grobnak", "zilth" + rng.choice(["ing", "ed", "ers", "y"])]))
        rows.append((i, " ".join(words), int(toxic), rng.random() < 0.4))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _made_up_documents(3000, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[3]], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 2000"), labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == 3000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    right = [got[r[0]].predicted == r[2] for r in rows[2000:]]
    assert np.mean(right) > 0.97


def test_unusual_rows_and_no_labels(spark):
    rows = [(1, None), (2, ""), (None, "x y"), (3, "!!! \n"), (4, "grobnak " * 50_000), (4, "grobnak")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for labels in ([], [(1, None), (None, 1)], [(2, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        got = toxicity.score_toxicity(docs, model).collect()
        assert len(got) == 6 and all(r.score < 0.5 and r.predicted == 0 for r in got)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_unlabelled_toxic_text_does_not_count_as_clean():
    # Half of the unlabelled documents are toxic: the prior corrects for them.
    rng = np.random.default_rng(0)
    marked = rng.random((500, 2)) < [0.9, 0.5]
    hidden = np.vstack([rng.random((500, 2)) < [0.9, 0.5], rng.random((500, 2)) < [0.05, 0.5]])
    add = lambda x: np.hstack([x, np.ones((len(x), 1))]).astype(float)
    weights = toxicity.train_nnpu(add(marked), add(hidden), 0.5, 0)
    assert add(np.array([[1, 0]])) @ weights > 0 > add(np.array([[0, 0]])) @ weights
