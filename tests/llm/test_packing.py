import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from laketrail.llm.packing import ByteBpeEncoder, pack_documents, plan_packing, tokenizer_spec

TEXTS = [
    "", " ", "  ", "a", " a", "plain words here", "it's  two\n\n spaces \t and\ttabs ", "ends with space ",
    "é à ü —   nbsp　wide", "x<|endoftext|> y", "\n\n\n", "don't we'll 123 4,5!!", "emoji 😀 😀😀", "a\x1c \x85b",
]


def test_ids_equal_those_of_tokenizers():
    spec = tokenizer_spec()
    plain, encoder = Tokenizer.from_str(spec), ByteBpeEncoder(spec)
    rng = random.Random(1)
    pieces = ["word", " ", "  ", "\n", "'s", "é", "12", "!", "\t", "Straße", " "]
    for text in TEXTS + ["".join(rng.choices(pieces, k=30)) for _ in range(300)]:
        ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


def _packed(plan, capacity):
    totals = defaultdict(int)
    for contents, times in plan:
        assert 0 < sum(w * n for w, n in contents) <= capacity
        for w, n in contents:
            totals[w] += n * times
    return dict(totals), sum(times for _, times in plan)


def _fewest(items, capacity):
    """The optimal number of bins, by trying every placement."""
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= items[i]:
                j = rooms.index(room)
                go(i + 1, rooms[:j] + [room - items[i]] + rooms[j + 1 :])
        go(i + 1, rooms + [capacity - items[i]])

    go(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_plan_places_every_piece_and_is_near_the_optimum(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 10, 20])
    items = sorted((rng.randint(1, capacity) for _ in range(9)), reverse=True)
    counts = {w: items.count(w) for w in items}
    totals, used = _packed(plan_packing(counts, capacity), capacity)
    assert totals == counts
    assert _fewest(items, capacity) <= used <= _fewest(items, capacity) + 1


def test_plan_is_small_and_tight_for_many_pieces():
    rng = random.Random(3)
    counts = {w: rng.randint(0, 100_000) for w in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    totals, used = _packed(plan, 2048)
    assert totals == {w: n for w, n in counts.items() if n}
    at_least = max(sum(w * n for w, n in counts.items()) / 2048, sum(n for w, n in counts.items() if w > 1024))
    assert at_least <= used <= 1.01 * at_least + 1
    assert len(plan) < 20_000


def _check(spark, rows, capacity):
    spec = tokenizer_spec()
    plain = Tokenizer.from_str(spec)
    df = spark.createDataFrame(rows, "doc_id long, text string, length int, part string")
    out = pack_documents(df, spec, capacity).collect()
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[doc_id].append(plain.encode(text or "", add_special_tokens=False).ids + [0])
    places = defaultdict(list)
    for r in out:
        places[r.sequence_id].append((r.offset, r.length))
        assert any(
            zlib.crc32(np.array(d[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for d in ids[r.doc_id]
        )
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(r.length for r in out) == sum(len(d) for ds in ids.values() for d in ds)
    return out


def test_every_document_is_placed_once_without_gaps(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "in", "é"], k=rng.randint(0, 60))), 1, "x") for i in range(300)]
    rows += [(1000, None, 1, None), (1001, "", 2, "x"), (None, "no id", None, "x"), (7, "same id again", 1, "x"), (7, "same id again", 1, "x")]
    rows += [(2000, "long " * 500, 1, "x")]
    out = _check(spark, rows, 64)
    long = sorted((r.piece, r.length) for r in out if r.doc_id == 2000)
    assert all(n == 64 for _, n in long[1:]) and [p for p, _ in long] == list(range(len(long)))


def test_an_empty_table_gives_no_rows(spark):
    assert _check(spark, [], 64) == []
