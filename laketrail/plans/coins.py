"""Coin snapshot reports: supply and price marts, latest state, rankings and anomalies.

The snapshot table grows by one row per listed coin and ingestion run. Aggregates are
grouped on coin name or (name, symbol) with partial aggregation, global rankings use
``orderBy().limit()`` (top-k without a full sort) or distributed positions, and supplies are
summed as exact decimals because sums of large whole doubles depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.functions.dates import iso_instant, listing_year, utc_date
from laketrail.operators.positions import with_positions
from laketrail.operators.snapshots import drop_repeated_runs, latest_per_coin
from laketrail.session import use_utc
from laketrail.sources.tables import read_table


def _coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "coin_listings")


def exact_supply_sum(c):
    """Sum of whole-number supplies without rounding, returned as double."""
    return F.sum(c.try_cast("decimal(38,0)")).cast("double")


def supply_by_coin(coins: DataFrame) -> DataFrame:
    """Circulating supply per coin name over every stored snapshot, largest first."""
    return (
        coins.groupBy("name")
        .agg(exact_supply_sum(F.col("circulating_supply")).alias("circulating_supply"))
        .orderBy(F.desc_nulls_last("circulating_supply"), F.asc_nulls_last("name"))
    )


def top_coins_by_supply(coins: DataFrame, k: int = 10) -> DataFrame:
    """The coins_circulating_supply mart: the k names with the largest summed supply."""
    return supply_by_coin(coins).limit(k)


def top_coins_by_price(coins: DataFrame, k: int = 10) -> DataFrame:
    """The top10_price_2022 mart: the k highest-priced snapshot rows (no year filter)."""
    order = [F.desc_nulls_last("price"), F.asc_nulls_last("name"), F.asc_nulls_last("symbol")]
    top = coins.select("name", "symbol", "price").orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name",
        "symbol",
        "price",
    ).orderBy("rank")


def coin_price_projection(coins: DataFrame) -> DataFrame:
    return coins.select("name", "symbol", "price")


def with_listing_year(coins: DataFrame) -> DataFrame:
    return coins.withColumn("year", listing_year(F.col("data_added")))


def coin_year_partition_counts(coins: DataFrame) -> DataFrame:
    """Rows, distinct coins and id range per listing year (null year included)."""
    return with_listing_year(coins).groupBy("year").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.countDistinct("name", "symbol").alias("coins"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def market_cap_ranking(coins: DataFrame) -> DataFrame:
    """Latest snapshot per coin ranked by price x circulating supply, with its share."""
    latest = latest_per_coin(coins).select(
        "name", "symbol", (F.col("price") * F.col("circulating_supply")).alias("market_cap")
    )
    ranked = with_positions(
        latest,
        [F.desc_nulls_last("market_cap"), F.asc("name"), F.asc("symbol")],
        name="cap_rank",
    )
    total = ranked.agg(F.sum("market_cap")).scalar()  # over the stored ranks, not the snapshots again
    return ranked.select(
        "name",
        "symbol",
        "market_cap",
        F.col("cap_rank").cast("int").alias("cap_rank"),
        F.try_divide("market_cap", total).alias("share"),
    )


def top_movers_24h(coins: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest 24-hour gainers and losers among the coins' latest snapshots."""
    latest = latest_per_coin(coins).where(F.col("percent_change_24h").isNotNull())
    latest = latest.select("name", "symbol", "percent_change_24h")

    def side(direction: str, measure):
        order = [measure, F.asc("name"), F.asc("symbol")]
        top = latest.orderBy(*order).limit(k)
        return top.select(
            F.lit(direction).alias("direction"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
            "name",
            "symbol",
            "percent_change_24h",
        )

    return side("gainer", F.desc("percent_change_24h")).unionByName(
        side("loser", F.asc("percent_change_24h"))
    )


def symbol_collisions(coins: DataFrame) -> DataFrame:
    """Symbols used by two or more distinct coin names, with the names sorted."""
    pairs = coins.where(F.col("symbol").isNotNull() & F.col("name").isNotNull())
    # Distinct (symbol, name) pairs first, so each symbol gathers only its distinct names.
    pairs = pairs.select("symbol", "name").distinct()
    return (
        pairs.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sort_array(F.collect_list("name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def supply_utilization(coins: DataFrame) -> DataFrame:
    latest = latest_per_coin(coins)
    return latest.select(
        "name",
        "symbol",
        "circulating_supply",
        "max_supply",
        F.when(F.col("max_supply") != 0, F.col("circulating_supply") / F.col("max_supply")).alias(
            "utilization"
        ),
    )


def price_history_daily(coins: DataFrame) -> DataFrame:
    """Daily open, high, low, close price per coin from the snapshots (UTC days)."""
    rows = coins.withColumn("__t", iso_instant(F.col("last_updated"))).where(
        F.col("name").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("price").isNotNull()
        & F.col("__t").isNotNull()
    )
    key = F.struct(F.col("__t"), F.col("id"))
    return rows.groupBy("name", "symbol", utc_date(F.col("__t")).alias("day")).agg(
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def return_anomalies(coins: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Snapshots whose 24-hour change lies more than ``threshold`` sample deviations from the
    coin's mean. Per-coin moments are aggregated (partial, skew-safe) and joined back."""
    rows = coins.where(
        F.col("name").isNotNull() & F.col("symbol").isNotNull() & F.col("percent_change_24h").isNotNull()
    ).select("id", "name", "symbol", "percent_change_24h")
    stats = (
        rows.groupBy("name", "symbol")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.avg("percent_change_24h").alias("__mean"),
            F.stddev_samp("percent_change_24h").alias("__sd"),
        )
        .where((F.col("__n") >= 2) & (F.col("__sd") > 0))
    )
    z = (F.col("percent_change_24h") - F.col("__mean")) / F.col("__sd")
    return (
        rows.join(stats, ["name", "symbol"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("id", "name", "symbol", "percent_change_24h", "z")
    )


def listing_lag(coins: DataFrame) -> DataFrame:
    """Per coin (name, symbol): when it was listed, when it was first quoted, and the days
    between; coins whose listing date is missing or invalid in every snapshot have null
    listing and lag."""
    rows = coins.where(F.col("name").isNotNull() & F.col("symbol").isNotNull())
    per_coin = rows.groupBy("name", "symbol").agg(
        F.min(iso_instant(F.col("data_added"))).alias("listed_at"),
        F.min(iso_instant(F.col("last_updated"))).alias("first_quoted_at"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    lag = (F.unix_seconds(F.col("first_quoted_at")) - F.unix_seconds(F.col("listed_at"))) / 86400.0
    return per_coin.withColumn("lag_days", lag)


def supply_changes(coins: DataFrame) -> DataFrame:
    """Each snapshot's circulating supply next to the same coin's previous snapshot.

    Snapshots of a coin are ordered by quote instant, then id; rows without name, symbol or
    a valid quote time are left out. The window holds one coin's snapshots (one per
    ingestion run), so its size follows the number of runs, not the table.
    """
    rows = coins.withColumn("__t", iso_instant(F.col("last_updated"))).where(
        F.col("name").isNotNull() & F.col("symbol").isNotNull() & F.col("__t").isNotNull()
    )
    w = Window.partitionBy("name", "symbol").orderBy("__t", "id")
    prev = F.lag("circulating_supply").over(w)
    return rows.select(
        "id",
        "name",
        "symbol",
        "last_updated",
        "circulating_supply",
        prev.alias("previous_supply"),
        (F.col("circulating_supply") - prev).alias("change"),
        F.when(prev != 0, (F.col("circulating_supply") - prev) / prev).alias("change_ratio"),
    )


def required_columns_check(coins: DataFrame, required=("symbol", "price", "data_added")) -> DataFrame:
    """Null count per required column, in one pass over the table."""
    counts = coins.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    return counts.unpivot([], list(required), "column_name", "violations")


def temp_view_symbol_counts(spark: SparkSession, coins: DataFrame, view: str = "tb_coins") -> DataFrame:
    """Register the snapshot table under a name and answer SQL against that name."""
    coins.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT symbol, COUNT(*) AS row_count, COUNT(DISTINCT name) AS name_count "
        f"FROM {view} GROUP BY symbol"
    )


def table_preview(df: DataFrame, n: int = 20, key: str = "id") -> DataFrame:
    """The n rows with the smallest key: the same preview on every run."""
    return df.orderBy(key).limit(n)


def coin_run_summary(runs: DataFrame, run_rows: DataFrame, coins: DataFrame) -> DataFrame:
    """Per ingestion run that listed coins: how many, how many are new since the previous such
    run and how many it dropped.

    A coin is new in a run unless the run before listed it too, which a window over the coin's
    own runs tells; dropped coins follow from the two runs' sizes. Runs are numbered in one
    window over one row per run, a log that stays small.
    """
    listed = (
        run_rows.join(coins.select(F.col("id").alias("listing_id"), "name", "symbol"), "listing_id")
        .join(runs, "run_id")
        .where(F.col("name").isNotNull() & F.col("symbol").isNotNull())
        .select("run_id", "started_at", "name", "symbol")
        .distinct()
    )
    order = Window.orderBy("started_at", "run_id")
    numbers = listed.select("run_id", "started_at").distinct().withColumn("number", F.row_number().over(order))
    of_coin = Window.partitionBy("name", "symbol").orderBy("number")
    seen = listed.join(numbers.select("run_id", "number"), "run_id").withColumn("before", F.lag("number").over(of_coin))
    per_run = seen.groupBy("run_id", "started_at").agg(
        F.count(F.lit(1)).alias("coins"),
        F.count_if(F.col("before").isNull() | (F.col("before") < F.col("number") - 1)).alias("new_coins"),
    )
    previous = F.coalesce(F.lag("coins").over(order), F.lit(0))
    return per_run.withColumn("dropped_coins", previous + F.col("new_coins") - F.col("coins"))


# ---- queries over a folder of tables ---------------------------------------------------


def supply_by_coin_query(spark, tables_dir):
    return supply_by_coin(_coins(spark, tables_dir))


def top_coins_by_supply_query(spark, tables_dir):
    return top_coins_by_supply(_coins(spark, tables_dir))


def top_coins_by_price_query(spark, tables_dir):
    return top_coins_by_price(_coins(spark, tables_dir))


def coin_price_projection_query(spark, tables_dir):
    return coin_price_projection(_coins(spark, tables_dir))


def listing_year_query(spark, tables_dir):
    return with_listing_year(_coins(spark, tables_dir)).select("id", "data_added", "year")


def coin_year_partition_counts_query(spark, tables_dir):
    return coin_year_partition_counts(_coins(spark, tables_dir))


def coin_snapshot_dedupe_query(spark, tables_dir):
    return drop_repeated_runs(_coins(spark, tables_dir))


def coin_latest_snapshot_query(spark, tables_dir):
    return latest_per_coin(_coins(spark, tables_dir))


def coin_market_cap_ranking_query(spark, tables_dir):
    return market_cap_ranking(_coins(spark, tables_dir))


def coin_top_movers_query(spark, tables_dir):
    return top_movers_24h(_coins(spark, tables_dir))


def coin_symbol_collisions_query(spark, tables_dir):
    return symbol_collisions(_coins(spark, tables_dir))


def coin_supply_utilization_query(spark, tables_dir):
    return supply_utilization(_coins(spark, tables_dir))


def coin_price_history_daily_query(spark, tables_dir):
    return price_history_daily(_coins(spark, tables_dir))


def coin_return_anomalies_query(spark, tables_dir):
    return return_anomalies(_coins(spark, tables_dir))


def coin_listing_lag_query(spark, tables_dir):
    return listing_lag(_coins(spark, tables_dir))


def coin_supply_changes_query(spark, tables_dir):
    return supply_changes(_coins(spark, tables_dir))


def required_columns_check_query(spark, tables_dir):
    return required_columns_check(_coins(spark, tables_dir))


def temp_view_sql_query(spark, tables_dir):
    return temp_view_symbol_counts(spark, _coins(spark, tables_dir))


def table_preview_query(spark, tables_dir, n: int = 20):
    return table_preview(_coins(spark, tables_dir), n)


def coin_run_summary_query(spark, tables_dir):
    runs, rows = read_table(spark, tables_dir, "coin_runs"), read_table(spark, tables_dir, "coin_run_rows")
    return coin_run_summary(runs, rows, _coins(spark, tables_dir))


# ---- the same computations in plain SQL over the source tables -------------------------

# Listing year in UTC of ISO text: valid form, year not 0000, text without zone read as UTC.
_YEAR_SQL = """
CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?')
      AND substr({c}, 1, 4) <> '0000'
 THEN CAST(year(DATE '1970-01-01' + CAST(floor(epoch(TRY_CAST(
   CASE WHEN strpos({c}, 'T') = 0 THEN {c} || 'T00:00:00Z'
        WHEN NOT regexp_matches({c}, 'T.*(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {c} || 'Z'
        ELSE {c} END AS TIMESTAMPTZ)) / 86400) AS INTEGER)) AS INTEGER) END
"""

SUPPLY_BY_COIN_SQL = """
SELECT name, CAST(SUM(CAST(circulating_supply AS DECIMAL(38,0))) AS DOUBLE) AS circulating_supply
FROM coin_listings GROUP BY name
"""

TOP_COINS_BY_SUPPLY_SQL = """
SELECT name, CAST(SUM(CAST(circulating_supply AS DECIMAL(38,0))) AS DOUBLE) AS circulating_supply
FROM coin_listings GROUP BY name
ORDER BY circulating_supply DESC NULLS LAST, name ASC NULLS LAST LIMIT 10
"""

TOP_COINS_BY_PRICE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC NULLS LAST, name ASC NULLS LAST,
                               symbol ASC NULLS LAST) AS INTEGER) AS rank, name, symbol, price
FROM coin_listings
ORDER BY price DESC NULLS LAST, name ASC NULLS LAST, symbol ASC NULLS LAST LIMIT 10
"""

COIN_PRICE_PROJECTION_SQL = "SELECT name, symbol, price FROM coin_listings"

LISTING_YEAR_SQL = (
    "SELECT id, data_added, " + _YEAR_SQL.format(c="data_added") + " AS year FROM coin_listings"
)

COIN_YEAR_PARTITION_COUNTS_SQL = (
    "SELECT year, COUNT(*) AS snapshots, "
    "COUNT(DISTINCT CASE WHEN name IS NOT NULL AND symbol IS NOT NULL THEN [name, symbol] END) AS coins, "
    "MIN(id) AS min_id, MAX(id) AS max_id FROM ("
    "SELECT *, " + _YEAR_SQL.format(c="data_added") + " AS year FROM coin_listings) GROUP BY year"
)

COIN_SNAPSHOT_DEDUPE_SQL = """
SELECT * FROM coin_listings
QUALIFY ROW_NUMBER() OVER (PARTITION BY name, symbol, data_added, last_updated, price, volume_24h,
  circulating_supply, total_supply, max_supply, percent_change_1h, percent_change_24h,
  percent_change_7d ORDER BY id) = 1
"""

_LATEST_SQL = """
SELECT * FROM coin_listings WHERE name IS NOT NULL AND symbol IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY name, symbol ORDER BY
  TRY_CAST(CASE WHEN regexp_full_match(last_updated, '\\d{4}-\\d{2}-\\d{2}T.*') THEN last_updated END
           AS TIMESTAMPTZ) DESC NULLS LAST, id DESC) = 1
"""

COIN_LATEST_SNAPSHOT_SQL = _LATEST_SQL

COIN_MARKET_CAP_RANKING_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
caps AS (SELECT name, symbol, price * circulating_supply AS market_cap FROM latest)
SELECT name, symbol, market_cap,
       CAST(ROW_NUMBER() OVER (ORDER BY market_cap DESC NULLS LAST, name, symbol) AS INTEGER) AS cap_rank,
       market_cap / SUM(market_cap) OVER () AS share
FROM caps
"""

COIN_TOP_MOVERS_SQL = f"""
WITH latest AS ({_LATEST_SQL}),
l AS (SELECT name, symbol, percent_change_24h FROM latest WHERE percent_change_24h IS NOT NULL),
g AS (SELECT 'gainer' AS direction, CAST(ROW_NUMBER() OVER (ORDER BY percent_change_24h DESC, name, symbol) AS INTEGER) AS position,
             name, symbol, percent_change_24h FROM l),
s AS (SELECT 'loser' AS direction, CAST(ROW_NUMBER() OVER (ORDER BY percent_change_24h ASC, name, symbol) AS INTEGER) AS position,
             name, symbol, percent_change_24h FROM l)
SELECT * FROM g WHERE position <= 10 UNION ALL SELECT * FROM s WHERE position <= 10
"""

COIN_SYMBOL_COLLISIONS_SQL = """
SELECT symbol, COUNT(DISTINCT name) AS name_count, list_sort(list_distinct(list(name))) AS names
FROM coin_listings WHERE symbol IS NOT NULL AND name IS NOT NULL
GROUP BY symbol HAVING COUNT(DISTINCT name) >= 2
"""

COIN_SUPPLY_UTILIZATION_SQL = f"""
WITH latest AS ({_LATEST_SQL})
SELECT name, symbol, circulating_supply, max_supply,
       CASE WHEN max_supply <> 0 THEN circulating_supply / max_supply END AS utilization
FROM latest
"""

COIN_PRICE_HISTORY_DAILY_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(last_updated, '\\d{4}-\\d{2}-\\d{2}T.*') THEN last_updated END
                     AS TIMESTAMPTZ) AS t
  FROM coin_listings WHERE name IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL)
SELECT name, symbol, DATE '1970-01-01' + CAST(floor(epoch(t) / 86400) AS INTEGER) AS day,
       arg_min(price, (t, id)) AS open, MAX(price) AS high, MIN(price) AS low,
       arg_max(price, (t, id)) AS close, COUNT(*) AS snapshots
FROM r WHERE t IS NOT NULL GROUP BY ALL
"""

COIN_RETURN_ANOMALIES_SQL = """
WITH r AS (SELECT id, name, symbol, percent_change_24h FROM coin_listings
           WHERE name IS NOT NULL AND symbol IS NOT NULL AND percent_change_24h IS NOT NULL),
s AS (SELECT name, symbol, COUNT(*) AS n, AVG(percent_change_24h) AS m,
             STDDEV_SAMP(percent_change_24h) AS sd FROM r GROUP BY name, symbol)
SELECT r.id, r.name, r.symbol, r.percent_change_24h, (r.percent_change_24h - s.m) / s.sd AS z
FROM r JOIN s USING (name, symbol)
WHERE s.n >= 2 AND s.sd > 0 AND abs((r.percent_change_24h - s.m) / s.sd) > 3
"""

REQUIRED_COLUMNS_CHECK_SQL = """
SELECT 'symbol' AS column_name, COUNT(*) FILTER (WHERE symbol IS NULL) AS violations FROM coin_listings
UNION ALL SELECT 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM coin_listings
UNION ALL SELECT 'data_added', COUNT(*) FILTER (WHERE data_added IS NULL) FROM coin_listings
"""

TEMP_VIEW_SQL_SQL = """
SELECT symbol, COUNT(*) AS row_count, COUNT(DISTINCT name) AS name_count
FROM coin_listings GROUP BY symbol
"""

TABLE_PREVIEW_SQL = "SELECT * FROM coin_listings ORDER BY id LIMIT 20"

_INSTANT_SQL = """
CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?')
      AND substr({c}, 1, 4) <> '0000'
 THEN TRY_CAST(CASE WHEN strpos({c}, 'T') = 0 THEN {c} || 'T00:00:00Z'
                    WHEN NOT regexp_matches({c}, 'T.*(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {c} || 'Z'
                    ELSE {c} END AS TIMESTAMPTZ) END
"""

COIN_LISTING_LAG_SQL = (
    "SELECT name, symbol, MIN(" + _INSTANT_SQL.format(c="data_added") + ") AS listed_at, "
    "MIN(" + _INSTANT_SQL.format(c="last_updated") + ") AS first_quoted_at, COUNT(*) AS snapshots, "
    "(epoch(MIN(" + _INSTANT_SQL.format(c="last_updated") + ")) - epoch(MIN(" + _INSTANT_SQL.format(c="data_added")
    + "))) / 86400.0 AS lag_days "
    "FROM coin_listings WHERE name IS NOT NULL AND symbol IS NOT NULL GROUP BY name, symbol"
)

COIN_SUPPLY_CHANGES_SQL = (
    "WITH r AS (SELECT *, " + _INSTANT_SQL.format(c="last_updated") + " AS t FROM coin_listings "
    "WHERE name IS NOT NULL AND symbol IS NOT NULL), "
    "l AS (SELECT *, LAG(circulating_supply) OVER (PARTITION BY name, symbol ORDER BY t, id) AS previous_supply "
    "FROM r WHERE t IS NOT NULL) "
    "SELECT id, name, symbol, last_updated, circulating_supply, previous_supply, "
    "circulating_supply - previous_supply AS change, "
    "CASE WHEN previous_supply <> 0 THEN (circulating_supply - previous_supply) / previous_supply END AS change_ratio "
    "FROM l"
)

COIN_RUN_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT r.run_id, r.started_at, c.name, c.symbol FROM coin_run_rows x
           JOIN coin_runs r USING (run_id) JOIN coin_listings c ON c.id = x.listing_id
           WHERE c.name IS NOT NULL AND c.symbol IS NOT NULL),
     n AS (SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS k
           FROM (SELECT DISTINCT run_id, started_at FROM l)),
     s AS (SELECT n.k, l.name, l.symbol FROM l JOIN n USING (run_id))
SELECT n.run_id, n.started_at, COUNT(*) AS coins, COUNT(*) FILTER (WHERE b.k IS NULL) AS new_coins,
       (SELECT COUNT(*) FROM s o LEFT JOIN s a ON a.k = o.k + 1 AND a.name = o.name AND a.symbol = o.symbol
        WHERE o.k = n.k - 1 AND a.k IS NULL) AS dropped_coins
FROM n JOIN s USING (k) LEFT JOIN s b ON b.k = s.k - 1 AND b.name = s.name AND b.symbol = s.symbol
GROUP BY n.k, n.run_id, n.started_at
"""
