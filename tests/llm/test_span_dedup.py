import random
import re

from laketrail.llm.span_dedup import SPAN_WORDS, dedupe_spans, sentences

WORDS = [f"w{i}" for i in range(200)]


def _by_comparing_all(rows):
    """Every run of whole sentences with enough words, compared with all earlier ones."""
    seen, out = set(), {}
    for d, text in sorted(rows):
        if text is None:
            out[d] = None
            continue
        split = sentences(text)
        words = [re.findall(r"\w+", s.lower()) for s in split]
        gone = set()
        for i in range(len(split)):
            for j in range(i + 1, len(split) + 1):
                run = tuple(w for s in words[i:j] for w in s)
                if len(run) >= SPAN_WORDS and words[i] and words[j - 1]:
                    if run in seen:
                        gone |= set(range(i, j))
                    seen.add(run)
        out[d] = "".join(s for i, s in enumerate(split) if i not in gone)
    return out


def _sentence(rng):
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 18))).capitalize() + rng.choice([".", "!", "?"])


def test_equals_comparing_all_runs(spark):
    rng = random.Random(1)
    passages = [[_sentence(rng) for _ in range(rng.randint(3, 9))] for _ in range(6)]
    rows = []
    for d in range(120):
        text = [_sentence(rng) for _ in range(rng.randint(0, 12))]
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(passages)
        rows.append((d, "".join(s + rng.choice([" ", "  ", "\n", " -- \n"]) for s in text)))
    rows += [(500, None), (501, ""), (502, "..."), (503, rows[5][1])]
    got = {r.doc_id: r.text for r in dedupe_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _by_comparing_all(rows)


def test_unusual_rows(spark):
    passage = " ".join(f"Sentence number {i} has a few words." for i in range(8))
    rows = [
        (3, passage), (1, f"Start. {passage}"), (3, "Another text of the same id."), (None, passage.upper()), (None, "No id."),
        (7, "word " * 100_000), (8, "word " * 100_000 + "x"),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, key string")
    got = dedupe_spans(docs)
    assert got.columns == ["doc_id", "text", "key", "sentences_removed"]
    found = sorted(((r.doc_id, r.text, r.sentences_removed) for r in got.collect()), key=str)
    assert found == sorted(
        [
            (3, "", 8), (1, f"Start. {passage}", 0), (3, "Another text of the same id.", 0), (None, "", 8), (None, "No id.", 0),
            (7, "word " * 100_000, 0), (8, "word " * 100_000 + "x", 0),
        ],
        key=str,
    )
    assert dedupe_spans(docs.limit(0)).count() == 0


def test_sentences_join_to_the_text():
    for text in ["", "a", "A. B!  C?\n\n D", "。一。二！", "\n\n", " . . ", "e.g. x 3.5 y", "!" * 300_000, " " * 300_000]:
        assert "".join(sentences(text)) == text
    assert sentences('One. "Two!" three, four?** Five\nsix') == ['One. ', '"Two!" ', "three, four?** ", "Five\n", "six"]
