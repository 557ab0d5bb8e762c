"""Reports over the log of order changes, which knows when orders were placed and decided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.functions.dates import utc_date
from laketrail.session import use_utc
from laketrail.sources.tables import read_table

FORECAST_DAYS = 28
DECISIONS = ["APPROVED", "REJECTED"]


def _month(at: Column) -> Column:
    return F.trunc(utc_date(at), "month")


def monthly_sales_by_category(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per UTC month of placing and product category.

    An order counts as its last change left it, deleted ones not at all; orders that the log does not
    see placed have no date and are left out.
    """
    last = F.max_by(F.struct("op", "product_id", "quantity", "total"), "change_id")
    placed = F.min_by(F.when(F.col("op") == "I", F.col("changed_at")), F.when(F.col("op") == "I", F.col("change_id")))
    orders = (
        changes.where(F.col("op").isin("I", "U", "D"))
        .groupBy("order_id").agg(last.alias("last"), placed.alias("placed_at"))
        .where("placed_at is not null and last.op <> 'D'")
        .groupBy(_month(F.col("placed_at")).alias("month"), "last.product_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("last.quantity").alias("units"), F.sum("last.total").alias("revenue"))
    )
    joined = orders.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
    return joined.groupBy("month", "category").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue")
    )


def order_decision_times(changes: DataFrame) -> DataFrame:
    """How long orders wait for a decision: count, mean and median hours per month and outcome.

    The time runs from the insert that placed the order to its first change, from there on, to an
    approved or rejected status. The median is exact.
    """
    of_order = Window.partitionBy("order_id")
    insert = F.when(F.col("op") == "I", F.struct("change_id", "changed_at"))
    known = changes.where(F.col("op").isin("I", "U")).withColumn("placed", F.min(insert).over(of_order)).where("placed is not null")
    decision = F.when(
        F.col("status").isin(DECISIONS) & (F.col("change_id") >= F.col("placed.change_id")), F.struct("change_id", "changed_at", "status")
    )
    orders = known.groupBy("order_id").agg(F.first("placed").alias("placed"), F.min(decision).alias("decided"))
    hours = (F.unix_micros("decided.changed_at") - F.unix_micros("placed.changed_at")) / 3_600_000_000
    return (
        orders.select(_month(F.col("placed.changed_at")).alias("month"), F.col("decided.status").alias("outcome"), hours.alias("hours"))
        .groupBy("month", "outcome")
        .agg(F.count(F.lit(1)).alias("orders"), F.mean("hours").alias("mean_hours"), F.percentile("hours", F.lit(0.5)).alias("median_hours"))
    )


def ordered_units(changes: DataFrame) -> DataFrame:
    """Units ordered per product and UTC day."""
    placed = changes.where("op = 'I' and product_id is not null and quantity is not null")
    return placed.groupBy("product_id", utc_date(F.col("changed_at")).alias("day")).agg(F.sum("quantity").alias("units"))


def forecast_units(units: DataFrame, start: Column, keep: float = 0.8) -> DataFrame:
    """Units of each product expected in the ``FORECAST_DAYS`` days from the date ``start`` on.

    A mean over the product's earlier periods of that length since its first order, of which each
    counts ``keep`` times as much as the one after it: single periods vary too much by chance.
    """
    age = F.floor((F.date_diff(start, F.col("day")) - 1) / FORECAST_DAYS)
    known = units.where(F.col("day") < start).withColumn("age", age)
    weight = F.pow(F.lit(keep), F.col("age"))
    # The weights of all periods back to the first order add up to a geometric series.
    all_weights = (1 - F.pow(F.lit(keep), F.max("age") + 1)) / (1 - keep)
    return known.groupBy("product_id").agg((F.sum(F.col("units") * weight) / all_weights).alias("forecast_units"))


def restock_forecast(changes: DataFrame) -> DataFrame:
    """The forecast for the last 28 days of the log, made from what came before, beside the units
    ordered in them and in the 28 days before them."""
    units = ordered_units(changes)
    start = F.date_sub(units.agg(F.max("day")).scalar(), FORECAST_DAYS - 1)
    since = F.date_diff(F.col("day"), start)
    seen = units.groupBy("product_id").agg(
        F.sum(F.when(since.between(-FORECAST_DAYS, -1), F.col("units")).otherwise(0)).alias("previous_units"),
        F.sum(F.when(since >= 0, F.col("units")).otherwise(0)).alias("actual_units"),
    )
    return seen.join(forecast_units(units, start), "product_id")


def next_restock(changes: DataFrame) -> DataFrame:
    """The same forecast for the 28 days after the end of the log."""
    units = ordered_units(changes)
    return forecast_units(units, F.date_add(units.agg(F.max("day")).scalar(), 1))


def monthly_sales_by_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return monthly_sales_by_category(read_table(spark, tables_dir, "order_changes"), read_table(spark, tables_dir, "products"))


def order_decision_times_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return order_decision_times(read_table(spark, tables_dir, "order_changes"))


def restock_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return restock_forecast(read_table(spark, tables_dir, "order_changes"))


MONTHLY_SALES_BY_CATEGORY_SQL = """
WITH l AS (SELECT * FROM order_changes WHERE op IN ('I', 'U', 'D') QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1),
i AS (SELECT order_id, changed_at FROM order_changes WHERE op = 'I' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1)
SELECT CAST(date_trunc('month', i.changed_at) AS DATE) AS month, p.category, COUNT(*) AS orders, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.total) AS DOUBLE) AS revenue
FROM l JOIN i USING (order_id) JOIN products p ON p.id = l.product_id WHERE l.op <> 'D' GROUP BY ALL
"""

ORDER_DECISION_TIMES_SQL = """
WITH i AS (SELECT order_id, change_id, changed_at FROM order_changes WHERE op = 'I' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1),
d AS (SELECT i.order_id, c.changed_at, c.status FROM i JOIN order_changes c ON c.order_id = i.order_id AND c.change_id >= i.change_id
      WHERE c.op IN ('I', 'U') AND c.status IN ('APPROVED', 'REJECTED') QUALIFY row_number() OVER (PARTITION BY i.order_id ORDER BY c.change_id) = 1),
h AS (SELECT CAST(date_trunc('month', i.changed_at) AS DATE) AS month, d.status AS outcome, (epoch_us(d.changed_at) - epoch_us(i.changed_at)) / 3.6e9 AS hours
      FROM i LEFT JOIN d USING (order_id))
SELECT month, outcome, COUNT(*) AS orders, AVG(hours) AS mean_hours, median(hours) AS median_hours FROM h GROUP BY ALL
"""
