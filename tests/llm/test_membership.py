import pytest

from laketrail.llm.membership import maybe_among


@pytest.mark.parametrize("bits", [1024, 1 << 16, 1 << 28])
def test_rows_with_a_key_always_pass(spark, bits):
    rows = spark.range(-5000, 5000).selectExpr("id as key", "id as __part", "'x' as held")
    keys = spark.range(0, 300, 3).selectExpr("id as key").union(spark.range(0, 300, 3).selectExpr("id"))
    got = maybe_among(rows, "key", keys, bits)
    found = [r.key for r in got.select("key").collect()]
    assert got.columns == rows.columns and len(found) == len(set(found)) and set(range(0, 300, 3)) <= set(found)
    if bits == 1 << 28:
        assert len(found) < 110


def test_nulls_and_no_keys(spark):
    rows = spark.createDataFrame([(None,), (1,), (2,), (2,)], "key long")
    assert maybe_among(rows, "key", rows.limit(0)).count() == 0
    assert [r.key for r in maybe_among(rows, "key", rows.where("key is null")).collect()] == [None]
    assert [r.key for r in maybe_among(rows, "key", rows.where("key = 2")).collect()] == [2, 2]
