import pytest

from laketrail.plans import listings
from tests.oracle import assert_same_rows, duck

CASES = [
    (listings.flatten_listings_query, listings.FLATTEN_LISTINGS_SQL),
    (listings.quote_by_currency_query, listings.QUOTE_BY_CURRENCY_SQL),
    (listings.empty_batch_gate_query, listings.EMPTY_BATCH_GATE_SQL),
    (listings.listing_response_health_query, listings.LISTING_RESPONSE_HEALTH_SQL),
    (listings.quote_currency_coverage_query, listings.QUOTE_CURRENCY_COVERAGE_SQL),
    (listings.assign_serial_ids_query, listings.ASSIGN_SERIAL_IDS_SQL),
    (listings.ingest_listings_query, listings.INGEST_LISTINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_query_matches_sql(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)
