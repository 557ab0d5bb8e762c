from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from laketrail.plans import coins, events, shop
from tests.oracle import assert_same_rows, duck

CASES = [
    (shop.products_bought_together_query, shop.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (events.user_retention_cohorts_query, events.USER_RETENTION_COHORTS_SQL),
    (events.open_carts_query, events.OPEN_CARTS_SQL),
    (coins.coin_run_summary_query, coins.COIN_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, data_root, query, sql, tables):
    assert_same_rows(query(spark, f"{data_root}/{tables}"), duck(f"{data_root}/{tables}"), sql)


def test_a_large_basket_is_paired_in_parts(spark):
    baskets = {1: range(300), 2: range(5, 12), 3: [7], 4: range(0, 300, 3)}
    orders = spark.createDataFrame([(c, p) for c, b in baskets.items() for p in b] + [(1, 5), (None, 5), (2, None)], "customer_id int, product_id int")
    got = shop.products_bought_together(orders, k=300, part_size=20).collect()
    together = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    assert {(r.product_id, r.other_product_id): r.customers for r in got if r.product_id < r.other_product_id} == together
    left, right = shop._basket_halves(orders.dropna().distinct(), 20)
    for half in (left, right):
        largest = half.groupBy("customer_id", "i", "j").count().agg(F.max("count")).first()[0]
        assert largest < 60
