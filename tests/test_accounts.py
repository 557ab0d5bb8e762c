import random
from collections import defaultdict

import pyarrow as pa
from laketrail.plans.accounts import _vary, duplicate_accounts_query, name_variants


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def _mistyped(rng, name, edits):
    for _ in range(edits):
        i, c = rng.randint(0, len(name)), rng.choice("abcé ")
        name = rng.choice([name[:i] + c + name[i:], name[:i] + name[i + 1 :], name[:i] + c + name[i + 1 :]])
    return name


def test_names_two_edits_apart_share_a_variant():
    rng = random.Random(1)
    for _ in range(400):
        name = "".join(rng.choices("abcdefé ", k=rng.choice([1, 2, 5, 12, 39, 40, 41, 42, 43, 44, 60])))
        other = _mistyped(rng, name, rng.randint(0, 2))
        assert name_variants(name) & name_variants(other), (name, other)


def test_variants_are_handed_on_in_bounded_pieces():
    # Invented names of forty characters, as many as Spark puts in one batch.
    names = [f"{i:040d}" for i in range(10_000)]
    batch = pa.RecordBatch.from_pydict({"birth_date": ["1990-01-01"] * len(names), "name": names, "entry": range(len(names))})
    first = next(_vary([batch]))
    assert first.num_rows < 500_000 and set(first["variant"].to_pylist()) >= name_variants(names[0])


def _people(rows):
    """Every pair of accounts with a birth date compared, links followed by hand."""
    root = {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_date = defaultdict(list)
    for i, name, date in rows:
        if name and date:
            by_date[date].append((i, name))
    for held in by_date.values():
        for k, (i, a) in enumerate(held):
            for j, b in held[:k]:
                if abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2:
                    root[max(find(i), find(j))] = min(find(i), find(j))
    sizes = defaultdict(int)
    for i in root:
        sizes[find(i)] += 1
    return sorted((i, find(i), sizes[find(i)]) for i in root if sizes[find(i)] > 1)
