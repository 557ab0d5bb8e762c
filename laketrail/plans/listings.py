"""Saved listing responses: flattening, quote lookup, batch checks and serial ids.

Each response row holds an array of coins; ``posexplode`` turns it into one row per coin with
its 1-based position, and per-response checks use higher-order functions over the array, so
no check needs a shuffle. Numbering new coins continues after the largest stored id using
distributed positions rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.functions.listings import QUOTE_FIELDS, element_count, has_quote, quote_for
from laketrail.operators.positions import with_positions
from laketrail.schemas import COIN_COLUMNS
from laketrail.session import use_utc
from laketrail.sources.tables import read_table

COIN_FIELDS = ["name", "symbol", "data_added", "last_updated"]
SUPPLY_FIELDS = ["circulating_supply", "total_supply", "max_supply"]
FLAT_COLUMNS = (
    ["response_id", "position", "name", "symbol", "data_added", "last_updated"]
    + ["price", "volume_24h"]
    + SUPPLY_FIELDS
    + ["percent_change_1h", "percent_change_24h", "percent_change_7d"]
)


def _elements(responses: DataFrame) -> DataFrame:
    """One row per element of data: response_id, error_code, position (1-based), el."""
    return responses.select(
        "response_id",
        F.col("status.error_code").alias("error_code"),
        F.posexplode("data").alias("pos", "el"),
    ).select("response_id", "error_code", (F.col("pos") + 1).cast("int").alias("position"), "el")


def flatten_listings(responses: DataFrame, currency: str = "USD") -> DataFrame:
    """One flat row per listed coin with its coin fields and the quote in ``currency``."""
    q = quote_for(F.col("el.quote"), currency)
    return _elements(responses).select(
        "response_id",
        "position",
        F.col("el.name").alias("name"),
        F.col("el.symbol").alias("symbol"),
        F.col("el.date_added").alias("data_added"),
        F.col("el.last_updated").alias("last_updated"),
        q["price"].alias("price"),
        q["volume_24h"].alias("volume_24h"),
        *[F.col(f"el.{c}").alias(c) for c in SUPPLY_FIELDS],
        q["percent_change_1h"].alias("percent_change_1h"),
        q["percent_change_24h"].alias("percent_change_24h"),
        q["percent_change_7d"].alias("percent_change_7d"),
    )


def quote_by_currency(responses: DataFrame, currency: str = "USD") -> DataFrame:
    """Each listed coin's quote in ``currency`` with a flag for coins that lack it."""
    q = quote_for(F.col("el.quote"), currency)
    return _elements(responses).select(
        "response_id",
        "position",
        F.lit(currency).alias("currency"),
        has_quote(F.col("el.quote"), currency).alias("has_quote"),
        *[q[f].alias(f) for f in QUOTE_FIELDS],
    )


def empty_batch_gate(responses: DataFrame) -> DataFrame:
    """A response with no coins is an invalid batch."""
    n = element_count(F.col("data"))
    return responses.select("response_id", n.alias("element_count"), (n > 0).alias("is_valid"))


def response_health(responses: DataFrame, currency: str = "USD") -> DataFrame:
    """Per response: status, coin count and how many coins would fail ingestion checks."""
    data = F.coalesce(F.col("data"), F.array())
    no_quote = F.size(F.filter(data, lambda e: ~has_quote(e["quote"], currency)))
    missing_required = F.size(
        F.filter(
            data,
            lambda e: has_quote(e["quote"], currency)
            & (
                e["symbol"].isNull()
                | e["date_added"].isNull()
                | quote_for(e["quote"], currency)["price"].isNull()
            ),
        )
    )
    elements = element_count(F.col("data"))
    code = F.col("status.error_code")
    return responses.select(
        "response_id",
        "fetched_at",
        code.alias("error_code"),
        elements.alias("elements"),
        no_quote.cast("int").alias("missing_usd"),
        missing_required.cast("int").alias("missing_required"),
        F.when(code == 0, elements - no_quote - missing_required).otherwise(0).cast("int").alias("usable"),
    )


def quote_currency_coverage(responses: DataFrame) -> DataFrame:
    """Per quote currency key: coins carrying it, responses carrying it, null prices."""
    quotes = _elements(responses).select(
        "response_id", F.explode(F.col("el.quote")).alias("currency", "q")
    )
    return quotes.groupBy("currency").agg(
        F.count(F.lit(1)).alias("elements"),
        F.countDistinct("response_id").alias("responses"),
        F.count_if(F.col("q.price").isNull()).alias("null_prices"),
    )


def next_id_start(snapshots: DataFrame):
    """Largest stored id plus one (1 for an empty table), as a scalar column."""
    return snapshots.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar() + 1


def assign_serial_ids(flat: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ids continuing after the largest stored id, in (response_id, position) order."""
    return with_positions(
        flat, [F.asc("response_id"), F.asc("position")], name="id", start=next_id_start(snapshots)
    )


def rejection_reason(error_code, currency_present, symbol, price, data_added):
    """The first failed ingestion rule of a listed coin, null when it is accepted."""
    return (
        F.when(error_code.isNull() | (error_code != 0), F.lit("error_response"))
        .when(~currency_present, F.lit("missing_usd_quote"))
        .when(symbol.isNull(), F.lit("missing_symbol"))
        .when(price.isNull(), F.lit("missing_price"))
        .when(data_added.isNull(), F.lit("missing_date_added"))
    )


def checked_listings(responses: DataFrame, currency: str = "USD") -> DataFrame:
    """Every listed coin flattened, with ``reason`` null for accepted coins."""
    q = quote_for(F.col("el.quote"), currency)
    flat = _elements(responses).select(
        "response_id",
        "position",
        "error_code",
        has_quote(F.col("el.quote"), currency).alias("__has_quote"),
        F.col("el.name").alias("name"),
        F.col("el.symbol").alias("symbol"),
        F.col("el.date_added").alias("data_added"),
        F.col("el.last_updated").alias("last_updated"),
        q["price"].alias("price"),
        q["volume_24h"].alias("volume_24h"),
        *[F.col(f"el.{c}").alias(c) for c in SUPPLY_FIELDS],
        q["percent_change_1h"].alias("percent_change_1h"),
        q["percent_change_24h"].alias("percent_change_24h"),
        q["percent_change_7d"].alias("percent_change_7d"),
    )
    reason = rejection_reason(
        F.col("error_code"), F.col("__has_quote"), F.col("symbol"), F.col("price"), F.col("data_added")
    )
    return flat.withColumn("reason", reason).drop("__has_quote")


def accepted_listings(responses: DataFrame, snapshots: DataFrame, currency: str = "USD") -> DataFrame:
    """Accepted coins in the snapshot table's columns, with ids after the stored maximum."""
    accepted = checked_listings(responses, currency).where(F.col("reason").isNull())
    return assign_serial_ids(accepted, snapshots).select(*COIN_COLUMNS)


# ---- queries over a folder of tables ---------------------------------------------------


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "listing_responses")


def flatten_listings_query(spark, tables_dir):
    return flatten_listings(_responses(spark, tables_dir))


def quote_by_currency_query(spark, tables_dir, currency: str = "USD"):
    return quote_by_currency(_responses(spark, tables_dir), currency)


def empty_batch_gate_query(spark, tables_dir):
    return empty_batch_gate(_responses(spark, tables_dir))


def listing_response_health_query(spark, tables_dir):
    return response_health(_responses(spark, tables_dir))


def quote_currency_coverage_query(spark, tables_dir):
    return quote_currency_coverage(_responses(spark, tables_dir))


def assign_serial_ids_query(spark, tables_dir):
    flat = flatten_listings(_responses(spark, tables_dir)).select("response_id", "position")
    ids = assign_serial_ids(flat, read_table(spark, tables_dir, "coin_listings"))
    return ids.select("response_id", "position", "id")


def ingest_listings_query(spark, tables_dir):
    return accepted_listings(_responses(spark, tables_dir), read_table(spark, tables_dir, "coin_listings"))


# ---- the same computations in plain SQL over the source tables -------------------------

_ELEMENTS_SQL = """
SELECT r.response_id, r.status.error_code AS error_code, CAST(u.pos AS INTEGER) AS position, u.el
FROM listing_responses r,
     LATERAL (SELECT UNNEST(r.data) AS el, generate_subscripts(r.data, 1) AS pos) u
"""

FLATTEN_LISTINGS_SQL = f"""
SELECT response_id, position, el.name, el.symbol, el.date_added AS data_added, el.last_updated,
       el.quote['USD'].price AS price, el.quote['USD'].volume_24h AS volume_24h,
       el.circulating_supply, el.total_supply, el.max_supply,
       el.quote['USD'].percent_change_1h AS percent_change_1h,
       el.quote['USD'].percent_change_24h AS percent_change_24h,
       el.quote['USD'].percent_change_7d AS percent_change_7d
FROM ({_ELEMENTS_SQL})
"""

QUOTE_BY_CURRENCY_SQL = f"""
SELECT response_id, position, 'USD' AS currency,
       COALESCE(map_contains(el.quote, 'USD'), false) AS has_quote,
       el.quote['USD'].price AS price, el.quote['USD'].volume_24h AS volume_24h,
       el.quote['USD'].percent_change_1h AS percent_change_1h,
       el.quote['USD'].percent_change_24h AS percent_change_24h,
       el.quote['USD'].percent_change_7d AS percent_change_7d
FROM ({_ELEMENTS_SQL})
"""

EMPTY_BATCH_GATE_SQL = """
SELECT response_id, CAST(COALESCE(len(data), 0) AS INTEGER) AS element_count,
       COALESCE(len(data), 0) > 0 AS is_valid
FROM listing_responses
"""

LISTING_RESPONSE_HEALTH_SQL = f"""
WITH e AS ({_ELEMENTS_SQL}),
per AS (
  SELECT response_id,
         COUNT(*) FILTER (WHERE NOT COALESCE(map_contains(el.quote, 'USD'), false)) AS missing_usd,
         COUNT(*) FILTER (WHERE COALESCE(map_contains(el.quote, 'USD'), false)
            AND (el.symbol IS NULL OR el.date_added IS NULL OR el.quote['USD'].price IS NULL)) AS missing_required
  FROM e GROUP BY response_id)
SELECT r.response_id, r.fetched_at, r.status.error_code AS error_code,
       CAST(COALESCE(len(r.data), 0) AS INTEGER) AS elements,
       CAST(COALESCE(p.missing_usd, 0) AS INTEGER) AS missing_usd,
       CAST(COALESCE(p.missing_required, 0) AS INTEGER) AS missing_required,
       CAST(CASE WHEN r.status.error_code = 0
            THEN COALESCE(len(r.data), 0) - COALESCE(p.missing_usd, 0) - COALESCE(p.missing_required, 0)
            ELSE 0 END AS INTEGER) AS usable
FROM listing_responses r LEFT JOIN per p USING (response_id)
"""

QUOTE_CURRENCY_COVERAGE_SQL = f"""
WITH e AS ({_ELEMENTS_SQL}),
q AS (SELECT response_id, UNNEST(map_entries(el.quote)) AS kv FROM e)
SELECT kv.key AS currency, COUNT(*) AS elements, COUNT(DISTINCT response_id) AS responses,
       COUNT(*) FILTER (WHERE kv.value.price IS NULL) AS null_prices
FROM q GROUP BY kv.key
"""

ASSIGN_SERIAL_IDS_SQL = f"""
SELECT response_id, position,
       (SELECT COALESCE(MAX(id), 0) FROM coin_listings)
         + ROW_NUMBER() OVER (ORDER BY response_id, position) AS id
FROM ({_ELEMENTS_SQL})
"""

INGEST_LISTINGS_SQL = f"""
WITH f AS ({_ELEMENTS_SQL}),
ok AS (SELECT * FROM f WHERE error_code = 0 AND COALESCE(map_contains(el.quote, 'USD'), false)
         AND el.symbol IS NOT NULL AND el.quote['USD'].price IS NOT NULL AND el.date_added IS NOT NULL)
SELECT (SELECT COALESCE(MAX(id), 0) FROM coin_listings)
         + ROW_NUMBER() OVER (ORDER BY response_id, position) AS id,
       el.name, el.symbol, el.date_added AS data_added, el.last_updated,
       el.quote['USD'].price AS price, el.quote['USD'].volume_24h AS volume_24h,
       el.circulating_supply, el.total_supply, el.max_supply,
       el.quote['USD'].percent_change_1h AS percent_change_1h,
       el.quote['USD'].percent_change_24h AS percent_change_24h,
       el.quote['USD'].percent_change_7d AS percent_change_7d
FROM ok
"""
