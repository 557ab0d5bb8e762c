import random

import numpy as np

from laketrail.llm import language_id

SYLLABLES = {"aa": ["ka", "ro", "mi", "tel"], "bb": ["zu", "shn", "ve", "prst"], "cc": ["ée", "ouè", "lle", "ç"]}


def _text(rng, lang, words):
    """Invented words for the test: each made-up language has syllables of its own."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def _model(spark):
    rng = random.Random(2)
    rows = [(_text(rng, lang, 50), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "aa"), ("x", None)]
    return language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_single_and_mixed_documents(spark):
    model, rng = _model(spark), random.Random(3)
    assert model.languages == ["aa", "bb", "cc"]
    truth = [rng.choice(list(SYLLABLES)) for _ in range(200)]
    shares = model.mixtures([_text(rng, lang, 40) for lang in truth])
    assert [model.languages[i] for i in shares.argmax(axis=1)] == truth
    assert ((shares > 0).sum(axis=1) == 1).mean() > 0.98
    mixed = model.mixtures([_text(rng, "aa", 70) + " " + _text(rng, "cc", 30)])[0]
    assert mixed[1] == 0 and abs(mixed[0] - 0.7) < 0.05 and abs(mixed[2] - 0.3) < 0.05


def test_result_does_not_depend_on_neighbouring_documents(spark):
    model, rng = _model(spark), random.Random(4)
    texts = [_text(rng, rng.choice(list(SYLLABLES)), rng.randint(1, 30)) for _ in range(50)] + [None, "", "12 !"]
    alone = np.concatenate([model.mixtures([t]) for t in texts])
    assert np.allclose(model.mixtures(texts), alone, atol=1e-4)


def test_unusual_rows(spark):
    model, rng = _model(spark), random.Random(5)
    rows = [(1, None, "x"), (2, "", None), (3, "12 34 !?", "x"), (None, _text(rng, "bb", 3), "x"), (5, _text(rng, "cc", 200_000), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = [(r.doc_id, r.lang_pred, round(r.score, 2)) for r in language_id.identify_languages(docs, model).collect()]
    assert got == [(1, "und", 0), (2, "und", 0), (3, "und", 0), (None, "bb", 1), (5, "cc", 1)]
    assert language_id.identify_languages(docs.limit(0), model).count() == 0
    nothing = language_id.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
