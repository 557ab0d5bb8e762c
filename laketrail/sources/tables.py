"""Read the source tables of the lake: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail import schemas

# Declared schema per table name; a read with a declared schema skips inference.
DECLARED = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "shop_orders": schemas.ORDERS,
    "coin_listings": schemas.TB_COINS,
    "listing_responses": schemas.LISTING_RESPONSES,
    "app_events": schemas.APP_EVENTS,
    "order_changes": schemas.ORDER_CHANGES,
    "customer_accounts": schemas.CUSTOMER_ACCOUNTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))
