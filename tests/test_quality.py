import pytest
from pyspark.sql import functions as F

from laketrail.plans import quality as q
from laketrail.sources.tables import read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    (q.primary_key_check_query, q.PRIMARY_KEY_CHECK_SQL),
    (q.foreign_key_check_query, q.FOREIGN_KEY_CHECK_SQL),
    (q.conform_types_query, q.CONFORM_TYPES_SQL),
    (q.cyclic_category_query, q.CYCLIC_CATEGORY_SQL),
    (q.shop_quality_report_query, q.SHOP_QUALITY_REPORT_SQL),
    (q.quarantine_shop_orders_query, q.QUARANTINE_SHOP_ORDERS_SQL),
    (q.dedupe_customers_query, q.DEDUPE_CUSTOMERS_SQL),
    (q.customer_namesakes_query, q.CUSTOMER_NAMESAKES_SQL),
    (q.category_spelling_variants_query, q.CATEGORY_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_query_matches_sql(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_clean_quarantined_orders_have_unique_ids(spark, sf001):
    out = q.quarantine_shop_orders_query(spark, sf001)
    clean = out.where(F.col("reason").isNull())
    assert clean.count() == clean.select("id").distinct().count()
    assert out.count() == read_table(spark, sf001, "shop_orders").count()


def test_quantiles_within_rank_bound(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        "SELECT p.category, o.total FROM shop_orders o JOIN products p ON o.product_id = p.id "
        "WHERE o.total IS NOT NULL"
    ).fetchall()
    by_cat = {}
    for cat, total in rows:
        by_cat.setdefault(cat, []).append(float(total))
    for r in q.approx_order_total_quantiles_query(spark, sf001).collect():
        values = sorted(by_cat[r.category])
        n = len(values)
        assert r.orders == n
        for quantile, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = quantile * n
            assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n


def test_distinct_customer_estimates_within_bound(spark, sf001):
    con = duck(sf001)
    exact = dict(
        con.execute(
            "SELECT p.category, COUNT(DISTINCT o.customer_id) FROM shop_orders o "
            "JOIN products p ON o.product_id = p.id GROUP BY p.category"
        ).fetchall()
    )
    for r in q.approx_distinct_customers_by_category_query(spark, sf001).collect():
        assert abs(r.customers_estimate - exact[r.category]) <= 0.05 * max(exact[r.category], 1)
