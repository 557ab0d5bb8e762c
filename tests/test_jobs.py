import os
from decimal import Decimal

import pytest

from laketrail import schemas
from laketrail.plans.quality import QUARANTINE_SHOP_ORDERS_SQL


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_table_exists_only_hides_missing_tables(spark, scratch_dir):
    from laketrail.sources.lake import table_exists

    assert not table_exists(spark, f"{scratch_dir}/nothing-here")
    spark.range(3).write.parquet(f"{scratch_dir}/numbers")
    assert table_exists(spark, f"{scratch_dir}/numbers")


def test_malformed_listing_response_aborts_the_read(spark, scratch_dir):
    from laketrail.sources.lake import read_listing_responses

    folder = f"{scratch_dir}/responses"
    os.makedirs(folder)
    # A made-up, deliberately truncated response document.
    with open(f"{folder}/part-0.json", "w") as fh:
        fh.write('{"response_id": 1, "data": [{"name": "Alpha", "quote": {"USD": {"price": 1.0}}}]}\n')
        fh.write('{"response_id": 2, "data": [{"name": "Be\n')
    with pytest.raises(Exception):
        read_listing_responses(spark, folder, schemas.LISTING_RESPONSES, multi_line=False).collect()


def test_registering_never_drops_a_managed_table(spark, scratch_dir):
    from laketrail.sources.catalog import register_table

    spark.range(3).write.saveAsTable("kept_numbers")
    with pytest.raises(ValueError):
        register_table(spark, "kept_numbers", f"{scratch_dir}/other", "id BIGINT")
    assert spark.table("kept_numbers").count() == 3
    spark.sql("DROP TABLE kept_numbers")
