"""Hand-built tables with namesakes, null keys, orphans, nulls and ties, and the answers
expected from the report rules."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from laketrail import schemas
from laketrail.functions.dates import listing_year
from laketrail.plans import coins, quality, shop


@pytest.fixture(scope="module")
def small(spark):
    customers = spark.createDataFrame(
        [(1, "Ana Lima", "a1@example.com"), (2, "João Reis", "j@example.com"),
         (3, "Ana Lima", "a2@example.com"), (4, "Bia Melo", None)],
        schemas.CUSTOMERS,
    )
    products = spark.createDataFrame(
        [(1, 'Tela 24,5"', "Eletrônicos", D("100.10")), (2, "Teclado", "Informática", D("50.00")),
         (3, "Fone", "Celulares", D("999.99")), (4, "Cabo", "Acessórios", D("75.25")),
         (5, "Câmera", "Eletrônicos", D("200.00"))],
        schemas.PRODUCTS,
    )
    orders = spark.createDataFrame(
        [(1, 1, 1, 2, D("200.20"), "APPROVED"), (2, 3, 2, 1, D("50.00"), "REJECTED"),
         (3, 2, 3, 1, D("999.99"), "PENDING"), (4, 2, 5, 3, D("600.00"), "APPROVED"),
         (5, 99, 2, 4, D("200.00"), "APPROVED"), (6, 1, None, None, None, "PENDING")],
        schemas.ORDERS,
    )
    coin_rows = spark.createDataFrame(
        [(1, "Alpha", "ALP", "2013-01-01T00:00:00.000Z", None, 100.0, None, 10.0, None, None, None, None, None),
         (2, "Alpha", "ALP", "2013-01-01T00:00:00.000Z", None, 110.0, None, 10.0, None, None, None, None, None),
         (3, "Beta", "BET", "2022-06-30T12:00:00.000Z", None, 100.0, None, 15.0, None, None, None, None, None),
         (4, "Gamma", "GAM", None, None, None, None, None, None, None, None, None, None)],
        schemas.TB_COINS,
    )
    return customers, products, orders, coin_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_by_customer_merges_namesakes_in_order(small):
    customers, _, orders, _ = small
    assert rows(shop.sales_by_customer(orders, customers)) == [("João Reis", 1599.99), ("Ana Lima", 250.2)]


def test_sales_by_category_counts_unknown_customers(small):
    _, products, orders, _ = small
    assert rows(shop.sales_by_category(orders, products)) == [
        ("Celulares", 999.99), ("Eletrônicos", 800.2), ("Informática", 250.0)]


def test_orders_by_customer_counts_null_totals(small):
    customers, _, orders, _ = small
    assert rows(shop.orders_by_customer(orders, customers)) == [("Ana Lima", 3), ("João Reis", 2)]


def test_average_leaves_null_totals_out(small):
    customers, _, orders, _ = small
    assert rows(shop.avg_order_by_customer(orders, customers)) == [("João Reis", 799.995), ("Ana Lima", 125.1)]


def test_quantity_ties_break_on_category(small):
    _, products, orders, _ = small
    assert rows(shop.quantity_by_category(orders, products)) == [
        ("Eletrônicos", 5), ("Informática", 5), ("Celulares", 1)]


def test_supply_snapshots_add_up_and_nulls_sort_last(small):
    *_, c = small
    assert rows(coins.top_coins_by_supply(c)) == [("Alpha", 20.0), ("Beta", 15.0), ("Gamma", None)]


def test_price_top_keeps_each_snapshot(small):
    *_, c = small
    assert rows(coins.top_coins_by_price(c)) == [
        (1, "Alpha", "ALP", 110.0), (2, "Alpha", "ALP", 100.0), (3, "Beta", "BET", 100.0), (4, "Gamma", "GAM", None)]


def test_listing_year_is_utc_in_any_session(spark, small):
    *_, c = small
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [r.y for r in c.orderBy("id").select(listing_year(F.col("data_added")).alias("y")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [2013, 2013, 2022, None]


def test_only_real_orphans_fail_the_foreign_key_check(small):
    customers, products, orders, _ = small
    assert rows(quality.foreign_key_check(orders, customers, products)) == [(5, "customer_id", 99)]


def test_sort_by_measure_puts_nulls_last_with_consecutive_ranks(spark, small):
    _, _, orders, _ = small
    out = shop.sort_by_measure(orders, "total", ["id", "customer_id", "product_id", "quantity", "status"])
    assert [(r["rank"], r.id) for r in out.collect()] == [(1, 3), (2, 4), (3, 1), (4, 5), (5, 2), (6, 6)]


def test_quarantine_marks_each_extra_copy(spark):
    orders = spark.createDataFrame(
        [(1, 1, 1, 1, D("1.00"), "APPROVED")] * 3
        + [(2, 1, 1, 1, D("1.00"), "APPROVED"), (2, 1, 1, 2, D("2.00"), "APPROVED"),
           (3, 7, 1, 1, D("1.00"), "APPROVED"), (4, 1, 9, 1, D("1.00"), "APPROVED"),
           (5, 1, 1, 1, D("1.00"), "X" * 21), (6, None, None, None, None, None)],
        schemas.ORDERS,
    )
    customers = spark.createDataFrame([(1, "A", None)], schemas.CUSTOMERS)
    products = spark.createDataFrame([(1, "P", "C", D("1.00"))], schemas.PRODUCTS)
    got = sorted(
        (r.id, r.reason or "") for r in quality.quarantine_orders(orders, customers, products).collect()
    )
    assert got == sorted([
        (1, ""), (1, "duplicate_row"), (1, "duplicate_row"),
        (2, "conflicting_id"), (2, "conflicting_id"),
        (3, "missing_customer"), (4, "missing_product"), (5, "too_long"), (6, ""),
    ])


def test_many_copies_expand_exactly(spark):
    df = spark.createDataFrame([(1, 25001), (2, 1)], "id long, copies long")
    out = quality.expand_copies(df, ["id"], F.col("copies"), chunk=1000)
    assert {r.id: r["count"] for r in out.groupBy("id").count().collect()} == {1: 25001, 2: 1}
