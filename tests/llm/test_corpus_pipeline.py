import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(rows):
    return [(i, t, lang, "s", None if t is None else len(t)) for i, t, lang in rows]


def _made_up():
    """Invented documents for the test, with planted copies, benchmark text and rows without words."""
    rng = random.Random(1)
    words = ["".join(rng.choices(["ka", "ro", "mi", "tel", "su"], k=3)) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, "\n".join(text(15) for _ in range(4)), "aa") for i in range(40)]
    item = text(30)
    rows += [(100, rows[0][1], "aa"), (101, rows[1][1].replace("\n", " ") + " end", None)]
    rows += [(102, f"{text(20)} {item} {text(20)}", "aa"), (103, None, "aa"), (104, "12 34 !!", "aa"), (105, "", None)]
    rows += [(None, text(30), "aa"), (None, text(30), None)]
    return rows, item


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    rows, item = _made_up()
    docs = spark.createDataFrame(_documents(rows), SCHEMA)
    folder = corpus_pipeline.Staging(spark, "tables").root
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), SCHEMA)
        kept[name] = {r.doc_id for r in docs.collect()}
        assert all(r.lang == "aa" and r.n_chars == len(r.text) for r in docs.collect())
    clean = {*range(2, 40), None}
    assert kept["language"] == clean | {0, 1, 100, 101, 102}
    assert kept["lines"] == kept["language"] - {100}
    assert clean | {0, 102} <= kept["near_duplicates"] and len(kept["near_duplicates"] & {1, 101}) == 1
    assert kept["benchmarks"] == kept["near_duplicates"] - {102}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == kept["benchmarks"] and len({r.sequence_id for r in packed}) < len(packed) / 2


def test_every_stage_takes_unusual_and_empty_tables(spark):
    folder = corpus_pipeline.Staging(spark, "tables").root
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    row = (None, None, None, None, None)
    same = (1, "The same row twice, with words enough to count.", None, None, None)
    docs = spark.createDataFrame([row, row, same, same, (2, "", "aa", "s", 0)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).collect()
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.unique_documents(spark, docs, folder).where("doc_id = 1").count() == 1
