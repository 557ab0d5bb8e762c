import random
import re

from laketrail.llm.line_dedup import MIN_CHARS, WORD_SHARE, dedupe_lines


def _distance_within_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def _within_one_word(a, b):
    x, y = (re.findall(r"[^\W_]+", line.lower()) for line in (a, b))
    if min(len(x), len(y)) < 2 or any(2 * len("".join(words)) < len(line) for words, line in ((x, a), (y, b))):
        return False
    if x == y:
        return True

    def without_one(words, line):
        return {(i, *words[:i], *words[i + 1 :]) for i, word in enumerate(words) if len(word) * WORD_SHARE <= len(line)}

    less_x, less_y = without_one(x, a), without_one(y, b)
    return bool(less_x & less_y) or tuple(y) in {v[1:] for v in less_x} or tuple(x) in {v[1:] for v in less_y}


def _near(a, b):
    return a == b or min(len(a), len(b)) >= MIN_CHARS and (_distance_within_one(a, b) or _within_one_word(a, b))


def _by_comparing_all(rows):
    lines = [(d, p, x.strip()) for d, t in sorted(rows) for p, x in enumerate((t or "").split("\n"))]
    filled = [x for x in lines if x[2]]
    gone = {(d, p) for i, (d, p, x) in enumerate(filled) if any(_near(x, y) for _, _, y in filled[:i])}
    return {
        d: None if t is None else "\n".join(x for p, x in enumerate(t.split("\n")) if (d, p) not in gone) for d, t in rows
    }


def _edited(rng, line):
    i = rng.randrange(len(line))
    return rng.choice([line[:i] + line[i + 1 :], line[:i] + rng.choice("abxé") + line[i:], line[:i] + rng.choice("abxé") + line[i + 1 :]])


def test_equals_comparing_all_lines(spark):
    rng = random.Random(1)
    base = ["".join(rng.choices("ab é", k=rng.randint(15, 40))) for _ in range(40)]
    rows = []
    for d in range(150):
        text = []
        for _ in range(rng.randint(0, 5)):
            line = rng.choice(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                line = _edited(rng, line)
            text.append(rng.choice(["", " "]) + line + rng.choice(["", "\t"]))
        rows.append((d, "\n".join(text)))
    rows.append((1000, None))
    got = {r.doc_id: r.text for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _by_comparing_all(rows)
    # A map this small lets every line through to the joins.
    unfiltered = dedupe_lines(spark.createDataFrame(rows[::-1], "doc_id long, text string"), filter_bits=1024)
    assert {r.doc_id: r.text for r in unfiltered.collect()} == got


def test_unusual_rows(spark):
    line = "a line that is long enough to count"
    rows = [
        (2, f"{line}\nshort\nshort", 1, "x"), (1, f"{line}!", None, "y"), (None, line, 1, None), (None, f"new and only here, truly\n{line}", 1, None),
        (5, "", 1, "x"), (6, None, 1, "x"), (7, "x" * 70_000, 1, "x"), (8, "x" * 69_999, 1, "x"), (9, "\n\n\n", 1, "x"),
        (1, f"{line}!", None, "y"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_removed int, pos string")
    got = dedupe_lines(docs)
    assert got.columns == ["doc_id", "text", "pos", "lines_removed"]
    found = sorted(((r.doc_id, r.text, r.lines_removed) for r in got.collect()), key=str)
    assert found == sorted(
        [
            (1, f"{line}!", 0), (1, f"{line}!", 0), (2, "short", 2), (None, "", 1), (None, "new and only here, truly", 1),
            (5, "", 0), (6, None, 0), (7, "x" * 70_000, 0), (8, "", 1), (9, "\n\n\n", 0),
        ],
        key=str,
    )
    assert dedupe_lines(docs.limit(0)).count() == 0


def test_lines_with_one_changed_word_repeat(spark):
    line = "The harbour office opens at nine and closes at noon on every day of the week"
    texts = [
        line,
        line.replace("noon", "midnight"),
        line.replace("closes at", "closes again at"),
        line.replace("every ", ""),
        line.replace("office opens", "office. Opens").replace("nine", "seven"),
        line.replace("nine", "seven").replace("noon", "midnight"),
        "Internationalisation matters here",
        "Misunderstanding matters here",
        "-------------------- a b",
        "==================== a b",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lines_removed for r in dedupe_lines(docs).collect()}
    # Document 5 differs from the first line in two words, but from documents 1 and 4 in one.
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 0, 7: 0, 8: 0, 9: 0}


def test_equals_comparing_all_lines_with_changed_words(spark):
    rng = random.Random(2)
    words = ["red", "stone", "on", "a", "river", "bank", "Bridge,", "under", "marvellous", "sky."]
    base = [rng.choices(words, k=rng.randint(2, 12)) for _ in range(40)]
    rows = []
    for d in range(150):
        text = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2])):
                i = rng.randrange(len(line))
                line[i : i + rng.choice([0, 1, 1])] = rng.choices(words, k=rng.choice([0, 1, 1])) if len(line) > 2 else [line[i]]
            text.append(" ".join(line))
        rows.append((d, "\n".join(text)))
    got = {r.doc_id: r.text for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _by_comparing_all(rows)


def test_short_lines_go_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nPage 1"), (2, " Read more\n\nPage 2\n}"), (3, "Read more")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in dedupe_lines(docs).collect()}
    assert got == {1: ("Read more\n\nPage 1", 0), 2: ("\nPage 2\n}", 1), 3: ("", 1)}


def test_documents_without_an_id_repeat_each_other_too(spark):
    line = "this line stands in two documents without an id"
    docs = spark.createDataFrame([(None, f"first\n{line}"), (None, f"second\n{line}"), (None, None)], "doc_id long, text string")
    texts = sorted(r.text for r in dedupe_lines(docs).collect() if r.text)
    assert [t.split("\n")[0] for t in texts] == ["first", "second"] and sum(line in t for t in texts) == 1
