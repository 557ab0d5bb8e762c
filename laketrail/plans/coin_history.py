"""What was known about each coin at a given time: the last price before an ingestion run failed,
and the supply periods of its whole history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from laketrail.functions.dates import iso_instant
from laketrail.operators.snapshots import COIN_KEY
from laketrail.session import use_utc
from laketrail.sources.tables import read_table

_IS_COIN = "name is not null and symbol is not null"


def first_at_or_after(instants: list[int], when: Column) -> Column:
    """The index of the first of the sorted ``instants`` that is not before ``when``."""

    @pandas_udf("int")
    def find(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(instants, dtype="int64"), values, side="left").astype("int32"))

    return find(when)


def prices_at_failed_runs(runs: DataFrame, run_rows: DataFrame, coins: DataFrame) -> DataFrame:
    """Every coin's latest quote at or before the start of each run that appended no row.

    The starts of the failed runs cut time in intervals. Each quote counts for the first run after
    it; of a coin's quotes in an interval only the latest matters, which an ordinary aggregate finds
    before any shuffle. What is left, at most one quote for each coin and failed run, holds until the
    coin's next one. The run log has one row per run, so its failed starts are few.
    """
    failed = runs.join(run_rows.select("run_id").distinct(), "run_id", "left_anti").select("run_id", "started_at")
    starts = sorted(r.at for r in failed.select(F.unix_micros("started_at").alias("at")).distinct().collect())
    quotes = coins.where(_IS_COIN).where("price is not null").select(
        *COIN_KEY, F.col("id").alias("listing_id"), iso_instant(F.col("last_updated")).alias("quoted_at"), "price"
    ).where("quoted_at is not null")
    latest = F.max_by(F.struct("listing_id", "quoted_at", "price"), F.struct("quoted_at", "listing_id"))
    per_interval = (
        quotes.withColumn("interval", first_at_or_after(starts, F.unix_micros("quoted_at")))
        .where(F.col("interval") < len(starts))
        .groupBy(*COIN_KEY, "interval").agg(latest.alias("quote"))
    )
    next_one = F.coalesce(F.lead("interval").over(Window.partitionBy(*COIN_KEY).orderBy("interval")), F.lit(len(starts)))
    valid = per_interval.withColumn("next", next_one).withColumn("interval", F.explode(F.expr("sequence(interval, next - 1)"))).drop("next")
    numbered = failed.withColumn("interval", first_at_or_after(starts, F.unix_micros("started_at")))
    return valid.join(numbered, "interval").select("run_id", "started_at", *COIN_KEY, "quote.*")


def supply_history(coins: DataFrame) -> DataFrame:
    """Periods in which neither the total nor the maximum supply of a coin changed.

    Of several snapshots at the same instant the one with the largest id counts. ``valid_to`` is the
    start of the coin's next period, null for the last. The window holds one coin's snapshots, one
    for each ingestion run.
    """
    supplies = ["total_supply", "max_supply"]
    snapshots = (
        coins.where(_IS_COIN)
        .select(*COIN_KEY, iso_instant(F.col("last_updated")).alias("at"), "id", *supplies)
        .where("at is not null")
        .groupBy(*COIN_KEY, "at").agg(F.max_by(F.struct(*supplies), "id").alias("supplies"))
    )
    of_coin = Window.partitionBy(*COIN_KEY).orderBy("at")
    first = F.row_number().over(of_coin) == 1
    same = [F.col(f"supplies.{c}").eqNullSafe(F.lag(f"supplies.{c}").over(of_coin)) for c in supplies]
    numbered = snapshots.withColumn("changed", (first | ~(same[0] & same[1])).cast("int")).withColumn(
        "period", F.sum("changed").over(of_coin)
    )
    periods = numbered.groupBy(*COIN_KEY, "period").agg(
        F.min("at").alias("valid_from"), F.first("supplies").alias("supplies"), F.count(F.lit(1)).alias("snapshots")
    )
    next_start = F.lead("valid_from").over(Window.partitionBy(*COIN_KEY).orderBy("period"))
    return periods.select(*COIN_KEY, "valid_from", next_start.alias("valid_to"), "supplies.*", "snapshots")


def supplies_at(history: DataFrame, instant: str) -> DataFrame:
    """Every coin's supplies at an ISO instant, from its ``supply_history``; coins first seen later are absent."""
    at = iso_instant(F.lit(instant))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *COIN_KEY, "total_supply", "max_supply"
    )


def prices_at_failed_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return prices_at_failed_runs(*(read_table(spark, tables_dir, t) for t in ("coin_runs", "coin_run_rows", "coin_listings")))


def supply_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return supply_history(read_table(spark, tables_dir, "coin_listings"))


_QUOTES = """
SELECT id, name, symbol, price, total_supply, max_supply, TRY_CAST(last_updated AS TIMESTAMPTZ) AS seen FROM coin_listings
WHERE name IS NOT NULL AND symbol IS NOT NULL AND last_updated LIKE '____-__-__T%Z'
"""

PRICES_AT_FAILED_RUNS_SQL = f"""
SELECT r.run_id, r.started_at, q.name, q.symbol, arg_max(q.id, (q.seen, q.id)) AS listing_id, MAX(q.seen) AS quoted_at,
       arg_max(q.price, (q.seen, q.id)) AS price
FROM coin_runs r JOIN ({_QUOTES}) q ON q.seen <= r.started_at AND q.price IS NOT NULL
WHERE r.run_id NOT IN (SELECT run_id FROM coin_run_rows) GROUP BY ALL
"""

SUPPLY_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({_QUOTES}) WHERE seen IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name, symbol, seen ORDER BY id DESC) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR total_supply IS DISTINCT FROM lag(total_supply) OVER w
                OR max_supply IS DISTINCT FROM lag(max_supply) OVER w AS changed
      FROM s WINDOW w AS (PARTITION BY name, symbol ORDER BY seen)),
p AS (SELECT *, SUM(CAST(changed AS INT)) OVER (PARTITION BY name, symbol ORDER BY seen) AS period FROM c),
g AS (SELECT name, symbol, MIN(seen) AS valid_from, any_value(total_supply) AS total_supply, any_value(max_supply) AS max_supply, COUNT(*) AS snapshots
      FROM p GROUP BY name, symbol, period)
SELECT name, symbol, valid_from, lead(valid_from) OVER (PARTITION BY name, symbol ORDER BY valid_from) AS valid_to,
       total_supply, max_supply, snapshots FROM g
"""
