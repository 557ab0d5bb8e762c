from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from laketrail.llm.length_buckets import binary_lengths, decompose_documents, write_buckets
from laketrail.llm.packing import tokenizer_spec


def test_lengths_are_the_binary_digits_of_the_total():
    totals = np.array([0, 1, 2, 7, 8, 13, 40])
    length, owner = binary_lengths(totals, 8)
    got = [length[owner == i].tolist() for i in range(len(totals))]
    assert got == [[], [1], [2], [4, 2, 1], [8], [8, 4, 1], [8] * 5]


def test_stored_sequences_hold_every_id_once_and_one_document_each(spark, scratch_dir):
    rows = [(i, "some words é 日本 " * (i % 23), 5, "x") for i in range(200)]
    rows += [(500, None, 1, None), (501, "", 1, None), (None, "no id", 2, "x"), (7, "another text with this id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, ids string").repartition(3)
    spec = tokenizer_spec()
    stored = write_buckets(decompose_documents(docs, spec, longest=64), f"{scratch_dir}/buckets").collect()
    plain = Tokenizer.from_str(spec)
    ids = [(i, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, *_ in rows]
    assert all(r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length and r.length <= 64 for r in stored)
    assert len({r.sequence_id for r in stored}) == len(stored)
    found = defaultdict(list)
    for r in sorted(stored, key=lambda r: r.start):
        found[r.doc_id, r.doc_tokens].append(r)
    whole = [(i, np.frombuffer(b"".join(r.ids for r in held), "<u4").tolist()) for (i, n), held in found.items()]
    key = lambda pair: (pair[0] is None, pair)
    assert sorted(whole, key=key) == sorted(ids, key=key)


def test_an_empty_table_gives_no_rows_and_odd_lengths_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decompose_documents(docs, tokenizer_spec()).collect() == []
    with pytest.raises(ValueError):
        decompose_documents(docs, tokenizer_spec(), longest=100)
