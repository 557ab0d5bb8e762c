"""Order joins to the shop dimensions.

All joins are single-column equi-joins with no strategy hint: Spark's planner broadcasts a
side only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merges, and adaptive execution splits skewed partitions (a few customers and
one product hold a large share of the orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of orders to customers on customer id; both sides' repeats multiply."""
    c = customers.select(
        F.col("id").alias("__cid"),
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
    )
    return orders.join(c, orders["customer_id"] == c["__cid"], "inner").drop("__cid")


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of orders to products on product id."""
    p = products.select(
        F.col("id").alias("__pid"),
        F.col("name").alias("product_name"),
        "category",
        "price",
    )
    return orders.join(p, orders["product_id"] == p["__pid"], "inner").drop("__pid")


def order_facts_by(orders: DataFrame, key: str, *extra_keys: str) -> DataFrame:
    """Pre-aggregate orders on a join key before the join.

    One row per key value: row count, count and exact sum of non-null totals and the sum of
    quantity. The partial aggregation runs before the shuffle, so a hot key costs one row
    per map task, and the later join sees one row per key instead of every order.
    """
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(key, *extra_keys)
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count("id").alias("n_ids"),
            F.count("total").alias("n_totals"),
            F.sum("total").alias("sum_total"),
            F.sum("quantity").alias("sum_quantity"),
        )
    )
