import pytest

from laketrail.plans import shop
from tests.oracle import assert_same_rows, duck

CASES = [
    (shop.sales_by_customer_query, shop.SALES_BY_CUSTOMER_SQL),
    (shop.sales_by_category_query, shop.SALES_BY_CATEGORY_SQL),
    (shop.orders_by_customer_query, shop.ORDERS_BY_CUSTOMER_SQL),
    (shop.avg_order_by_customer_query, shop.AVG_ORDER_BY_CUSTOMER_SQL),
    (shop.quantity_by_category_query, shop.QUANTITY_BY_CATEGORY_SQL),
    (shop.orders_with_customers_query, shop.ORDERS_WITH_CUSTOMERS_SQL),
    (shop.orders_with_products_query, shop.ORDERS_WITH_PRODUCTS_SQL),
    (shop.sort_orders_by_total_query, shop.SORT_ORDERS_BY_TOTAL_SQL),
    (shop.sales_by_customer_id_query, shop.SALES_BY_CUSTOMER_ID_SQL),
    (shop.revenue_by_category_and_status_query, shop.REVENUE_BY_CATEGORY_AND_STATUS_SQL),
    (shop.product_sales_ranking_query, shop.PRODUCT_SALES_RANKING_SQL),
    (shop.top_products_per_category_query, shop.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (shop.order_total_audit_query, shop.ORDER_TOTAL_AUDIT_SQL),
    (shop.category_revenue_share_query, shop.CATEGORY_REVENUE_SHARE_SQL),
    (shop.customer_order_summary_query, shop.CUSTOMER_ORDER_SUMMARY_SQL),
    (shop.price_orders_from_catalog_query, shop.PRICE_ORDERS_FROM_CATALOG_SQL),
    (shop.order_total_query, shop.ORDER_TOTAL_SQL),
    (shop.revenue_subtotals_query, shop.REVENUE_SUBTOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_shop_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_shop_query_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck(odd_dir), sql)
