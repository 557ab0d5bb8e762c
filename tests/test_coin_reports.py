import pytest

from laketrail.plans import coins
from tests.oracle import assert_same_rows, duck

CASES = [
    (coins.supply_by_coin_query, coins.SUPPLY_BY_COIN_SQL),
    (coins.top_coins_by_supply_query, coins.TOP_COINS_BY_SUPPLY_SQL),
    (coins.top_coins_by_price_query, coins.TOP_COINS_BY_PRICE_SQL),
    (coins.coin_price_projection_query, coins.COIN_PRICE_PROJECTION_SQL),
    (coins.listing_year_query, coins.LISTING_YEAR_SQL),
    (coins.coin_year_partition_counts_query, coins.COIN_YEAR_PARTITION_COUNTS_SQL),
    (coins.coin_snapshot_dedupe_query, coins.COIN_SNAPSHOT_DEDUPE_SQL),
    (coins.coin_latest_snapshot_query, coins.COIN_LATEST_SNAPSHOT_SQL),
    (coins.coin_market_cap_ranking_query, coins.COIN_MARKET_CAP_RANKING_SQL),
    (coins.coin_top_movers_query, coins.COIN_TOP_MOVERS_SQL),
    (coins.coin_symbol_collisions_query, coins.COIN_SYMBOL_COLLISIONS_SQL),
    (coins.coin_supply_utilization_query, coins.COIN_SUPPLY_UTILIZATION_SQL),
    (coins.coin_price_history_daily_query, coins.COIN_PRICE_HISTORY_DAILY_SQL),
    (coins.coin_return_anomalies_query, coins.COIN_RETURN_ANOMALIES_SQL),
    (coins.required_columns_check_query, coins.REQUIRED_COLUMNS_CHECK_SQL),
    (coins.temp_view_sql_query, coins.TEMP_VIEW_SQL_SQL),
    (coins.table_preview_query, coins.TABLE_PREVIEW_SQL),
    (coins.coin_listing_lag_query, coins.COIN_LISTING_LAG_SQL),
    (coins.coin_supply_changes_query, coins.COIN_SUPPLY_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_coin_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_coin_query_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck(odd_dir), sql)
