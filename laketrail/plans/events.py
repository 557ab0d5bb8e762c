"""App event reports: envelopes, JSON, dedupe, funnels, sessions, lateness and user groups.

Events arrive with exact repeats (delivered twice) and late landings. Reports that count
distinct events drop exact repeats first with ``distinct()``, a hash aggregate whose partial
step collapses repeats inside each map task. Per-user work is split by time bucket so that
one very active user (a test device) does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.functions.dates import utc_date_of_epoch
from laketrail.functions.events import (
    FLAT_EVENT_COLUMNS,
    epoch_seconds,
    event_envelope,
    event_json,
    flat_event_columns,
    exact_amount,
    line_amount,
    object_name,
)
from laketrail.operators.components import connected_components
from laketrail.operators.positions import with_positions
from laketrail.operators.sessions import sessions
from laketrail.schemas import EVENT_FIELDS, USER_FIELDS
from laketrail.session import use_utc
from laketrail.sources.tables import read_table

PURCHASE = "purchase"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "app_events")


def events_dedupe(events: DataFrame) -> DataFrame:
    """One row per set of rows equal in user, event and landed_at (nulls equal)."""
    return events.distinct()


def flatten_events(events: DataFrame) -> DataFrame:
    """User and event structs as sixteen flat columns."""
    return events.select(*flat_event_columns())


def envelope_events(flat: DataFrame) -> DataFrame:
    """Sixteen flat columns nested into the user and event structs the app sends."""
    return flat.select(*event_envelope(FLAT_EVENT_COLUMNS))


def events_to_json(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("event.timestamp").alias("event_timestamp"),
        F.col("user.id").alias("user_id"),
        event_json(F.col("user"), F.col("event")).alias("json"),
    )


def events_epoch_seconds(events: DataFrame) -> DataFrame:
    return events.select(
        "landed_at",
        epoch_seconds(F.col("landed_at")).alias("landed_seconds"),
        F.col("event.timestamp").alias("event_timestamp"),
    )


def landing_order() -> list:
    """Landing time, then every user field and event field ascending, nulls first."""
    return (
        [F.asc_nulls_first("landed_at")]
        + [F.asc_nulls_first(f"user.{f}") for f in USER_FIELDS]
        + [F.asc_nulls_first(f"event.{f}") for f in EVENT_FIELDS]
    )


def event_object_names(events: DataFrame) -> DataFrame:
    """Name each landed event by its landing sequence number (from 0) and landing time."""
    numbered = with_positions(events, landing_order(), name="__i", start=0)
    return numbered.select(
        object_name(F.col("__i"), F.col("landed_at")).alias("object_name"),
        "landed_at",
        F.col("user.id").alias("user_id"),
        F.col("event.timestamp").alias("event_timestamp"),
    )


def line_amounts(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("event.timestamp").alias("event_timestamp"),
        F.col("user.id").alias("user_id"),
        F.col("event.product_id").alias("product_id"),
        line_amount(F.col("event.price"), F.col("event.quantity")).alias("amount"),
    )


def page_action_counts(events: DataFrame) -> DataFrame:
    return (
        events_dedupe(events)
        .groupBy(F.col("event.page").alias("page"), F.col("event.action").alias("action"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user.id").alias("users"))
    )


def funnel_by_product(events: DataFrame) -> DataFrame:
    action = F.col("event.action")
    return (
        events_dedupe(events)
        .where(F.col("event.product_id").isNotNull())
        .groupBy(F.col("event.product_id").alias("product_id"))
        .agg(
            F.count_if(action == "view_page").alias("views"),
            F.count_if(action == "add_to_cart").alias("carts"),
            F.count_if(action == "checkout").alias("checkouts"),
            F.count_if(action == PURCHASE).alias("purchases"),
            F.coalesce(F.sum(F.when(action == PURCHASE, F.col("event.quantity"))), F.lit(0))
            .cast("long")
            .alias("units"),
        )
    )


def session_input(events: DataFrame) -> DataFrame:
    """Distinct events with a user and a time, reduced to what sessions need."""
    return (
        events_dedupe(events)
        .where(F.col("user.id").isNotNull() & F.col("event.timestamp").isNotNull())
        .select(
            F.col("user.id").alias("user_id"),
            F.col("event.timestamp").alias("ts"),
            F.coalesce(F.col("event.action") == PURCHASE, F.lit(False)).alias("is_purchase"),
        )
    )


def event_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-user sessions split by more than ``gap_seconds`` of inactivity."""
    return sessions(session_input(events), gap_seconds=gap_seconds).select(
        "user_id", "session_start", "session_end", "events", "purchased"
    )


def late_event_report(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    ts = F.col("event.timestamp")
    rows = events.where(ts.isNotNull()).select(
        utc_date_of_epoch(ts).alias("day"),
        (epoch_seconds(F.col("landed_at")) - ts).alias("delay"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_events"),
        F.max("delay").alias("max_delay_seconds"),
    )


def revenue_by_state(events: DataFrame) -> DataFrame:
    purchases = events_dedupe(events).where(F.col("event.action") == PURCHASE)
    amount = exact_amount(F.col("event.price"), F.col("event.quantity"))
    return purchases.groupBy(F.col("user.state").alias("state")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(amount).cast("decimal(20,2)").alias("revenue"),
    )


def user_activity_daily(events: DataFrame) -> DataFrame:
    ts = F.col("event.timestamp")
    rows = events_dedupe(events).where(F.col("user.id").isNotNull() & ts.isNotNull())
    return rows.groupBy(
        F.col("user.id").alias("user_id"), utc_date_of_epoch(ts).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event.page").alias("pages"),
        F.count_if(F.col("event.action") == PURCHASE).alias("purchases"),
    )


def catalog_orphans(events: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids seen in events that the catalogue does not hold."""
    rows = events.where(F.col("event.product_id").isNotNull()).select(
        F.col("event.product_id").alias("product_id"),
        F.col("user.id").alias("user_id"),
        F.col("event.timestamp").alias("ts"),
    )
    # Fold events per product first; the anti join then sees one row per product id.
    per_product = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    known = products.select(F.col("id").alias("product_id"))
    return per_product.join(known, "product_id", "left_anti")


def approx_distinct_users_by_page(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per page and a HyperLogLog++ estimate of distinct users (relative error ``rsd``)."""
    return events.groupBy(F.col("event.page").alias("page")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user.id", rsd).cast("double").alias("users_estimate"),
    )


def heavy_hitter_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all events that name a product.

    Counts are folded per product with a partial aggregate (the result holds one row per
    product) and compared with the grand total as a scalar subquery.
    """
    rows = events.where(F.col("event.product_id").isNotNull())
    counts = rows.groupBy(F.col("event.product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "product_id", F.col("n").cast("double").alias("events_estimate")
    )


def users_sharing_ip_components(events: DataFrame) -> DataFrame:
    """Group users that share an IP, directly or through others, into components.

    Each IP links its users to the IP's smallest user id (a star, not every pair), and
    the connected components of those links are found to convergence.
    """
    pairs = events.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), F.col("user.ip").alias("ip")
    )
    with_ip = pairs.where(F.col("ip").isNotNull()).distinct()
    ip_min = with_ip.groupBy("ip").agg(F.min("user_id").alias("root"))
    edges = with_ip.join(ip_min, "ip").select(F.col("user_id").alias("src"), F.col("root").alias("dst"))
    nodes = pairs.select(F.col("user_id").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def customer_app_and_order_activity(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    ids = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id")).distinct()
    order_facts = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast("double").alias("spend")
    )
    app = (
        events_dedupe(events)
        .where(F.col("user.id").isNotNull())
        .groupBy(F.col("user.id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("app_events"),
            F.count_if(F.col("event.action") == PURCHASE).alias("app_purchases"),
        )
    )
    return (
        ids.join(order_facts, "customer_id", "left")
        .join(app, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
            "spend",
            F.coalesce(F.col("app_events"), F.lit(0)).alias("app_events"),
            F.coalesce(F.col("app_purchases"), F.lit(0)).alias("app_purchases"),
        )
    )


def product_view_to_order_conversion(products: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    views = (
        events_dedupe(events)
        .where((F.col("event.action") == "view_page") & F.col("event.product_id").isNotNull())
        .groupBy(F.col("event.product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    order_facts = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units")
    )
    joined = (
        products.select(F.col("id").alias("product_id"))
        .join(views, "product_id", "left")
        .join(order_facts, "product_id", "left")
    )
    views_c = F.coalesce(F.col("views"), F.lit(0))
    orders_c = F.coalesce(F.col("orders"), F.lit(0))
    return joined.select(
        "product_id",
        views_c.alias("views"),
        orders_c.alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        F.when(views_c > 0, orders_c.cast("double") / views_c).alias("orders_per_view"),
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users by the month they were first seen in, and how many of them are active in each later month."""
    ts = F.col("event.timestamp")
    active = (
        events.where(F.col("user.id").isNotNull() & ts.isNotNull())
        .select(F.col("user.id").alias("user_id"), F.trunc(utc_date_of_epoch(ts), "month").alias("month"))
        .distinct()
    )
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    after = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = first.groupBy("cohort_month", after.cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("users"))
    # Every user is active in their first month, so that month's users are the whole cohort.
    cohort = F.max(F.when(F.col("months_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", cohort).withColumn("retention", F.col("users") / F.col("cohort_users"))


def open_carts(events: DataFrame) -> DataFrame:
    """Products that a user added to the cart and has neither removed nor bought since."""
    ts, action = F.col("event.timestamp"), F.col("event.action")
    known = F.col("user.id").isNotNull() & F.col("event.product_id").isNotNull() & ts.isNotNull()
    latest = events.where(known).groupBy(F.col("user.id").alias("user_id"), F.col("event.product_id").alias("product_id")).agg(
        F.max(F.when(action == "add_to_cart", ts)).alias("added"),
        F.max(F.when(action.isin("remove_from_cart", PURCHASE), ts)).alias("gone"),
    )
    still_in = F.col("added").isNotNull() & (F.col("gone").isNull() | (F.col("gone") < F.col("added")))
    return latest.where(still_in).select("user_id", "product_id", F.timestamp_seconds("added").alias("added_at"))


# ---- queries over a folder of tables ---------------------------------------------------


def events_dedupe_query(spark, tables_dir):
    return events_dedupe(_events(spark, tables_dir))


def event_envelope_query(spark, tables_dir):
    return envelope_events(flatten_events(_events(spark, tables_dir)))


def event_to_json_query(spark, tables_dir):
    return events_to_json(_events(spark, tables_dir))


def event_epoch_seconds_query(spark, tables_dir):
    return events_epoch_seconds(_events(spark, tables_dir))


def event_object_name_query(spark, tables_dir):
    return event_object_names(_events(spark, tables_dir))


def round_money_query(spark, tables_dir):
    return line_amounts(_events(spark, tables_dir))


def event_page_action_counts_query(spark, tables_dir):
    return page_action_counts(_events(spark, tables_dir))


def event_funnel_by_product_query(spark, tables_dir):
    return funnel_by_product(_events(spark, tables_dir))


def event_sessions_query(spark, tables_dir):
    return event_sessions(_events(spark, tables_dir))


def late_event_report_query(spark, tables_dir):
    return late_event_report(_events(spark, tables_dir))


def event_revenue_by_state_query(spark, tables_dir):
    return revenue_by_state(_events(spark, tables_dir))


def user_activity_daily_query(spark, tables_dir):
    return user_activity_daily(_events(spark, tables_dir))


def event_catalog_orphans_query(spark, tables_dir):
    return catalog_orphans(_events(spark, tables_dir), read_table(spark, tables_dir, "products"))


def approx_distinct_users_by_page_query(spark, tables_dir):
    return approx_distinct_users_by_page(_events(spark, tables_dir))


def approx_heavy_hitter_products_query(spark, tables_dir):
    return heavy_hitter_products(_events(spark, tables_dir))


def users_sharing_ip_components_query(spark, tables_dir):
    return users_sharing_ip_components(_events(spark, tables_dir))


def customer_app_and_order_activity_query(spark, tables_dir):
    events = _events(spark, tables_dir)
    return customer_app_and_order_activity(
        read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "shop_orders"), events
    )


def product_view_to_order_conversion_query(spark, tables_dir):
    events = _events(spark, tables_dir)
    return product_view_to_order_conversion(
        read_table(spark, tables_dir, "products"), events, read_table(spark, tables_dir, "shop_orders")
    )


def user_retention_cohorts_query(spark, tables_dir):
    return retention_cohorts(_events(spark, tables_dir))


def open_carts_query(spark, tables_dir):
    return open_carts(_events(spark, tables_dir))


# ---- the same computations in plain SQL over the source tables -------------------------

_DISTINCT_EVENTS = '(SELECT DISTINCT "user", event, landed_at FROM app_events)'

EVENTS_DEDUPE_SQL = 'SELECT DISTINCT "user", event, landed_at FROM app_events'

# The flat form cannot mark a whole part as missing, so each part is always a struct.
EVENT_ENVELOPE_SQL = """
SELECT struct_pack(id := "user".id, name := "user".name, sex := "user".sex,
                   address := "user".address, ip := "user".ip, state := "user".state,
                   latitude := "user".latitude, longitude := "user".longitude) AS "user",
       struct_pack(timestamp := event.timestamp, page := event.page, action := event.action,
                   product_id := event.product_id, quantity := event.quantity,
                   estoque_id := event.estoque_id, price := event.price,
                   estoque_id_number := event.estoque_id_number) AS event
FROM app_events
"""

EVENT_EPOCH_SECONDS_SQL = """
SELECT landed_at, CAST(floor(epoch(landed_at)) AS BIGINT) AS landed_seconds,
       event.timestamp AS event_timestamp
FROM app_events
"""

EVENT_OBJECT_NAME_SQL = """
SELECT 'event_customers_mobile' || CAST(ROW_NUMBER() OVER (ORDER BY landed_at NULLS FIRST,
         "user".id NULLS FIRST, "user".name NULLS FIRST, "user".sex NULLS FIRST,
         "user".address NULLS FIRST, "user".ip NULLS FIRST, "user".state NULLS FIRST,
         "user".latitude NULLS FIRST, "user".longitude NULLS FIRST,
         event.timestamp NULLS FIRST, event.page NULLS FIRST, event.action NULLS FIRST,
         event.product_id NULLS FIRST, event.quantity NULLS FIRST, event.estoque_id NULLS FIRST,
         event.price NULLS FIRST, event.estoque_id_number NULLS FIRST) - 1 AS VARCHAR)
       || '_' || strftime(landed_at, '%d_%m_%Y_%H_%M_%S') || '.json' AS object_name,
       landed_at, "user".id AS user_id, event.timestamp AS event_timestamp
FROM app_events
"""

ROUND_MONEY_SQL = """
SELECT event.timestamp AS event_timestamp, "user".id AS user_id, event.product_id AS product_id,
       CAST(ROUND(CAST(event.price AS DECIMAL(20,8)) * event.quantity, 2) AS DECIMAL(10,2)) AS amount
FROM app_events
"""

EVENT_PAGE_ACTION_COUNTS_SQL = f"""
SELECT event.page AS page, event.action AS action, COUNT(*) AS events,
       COUNT(DISTINCT "user".id) AS users
FROM {_DISTINCT_EVENTS} GROUP BY event.page, event.action
"""

EVENT_FUNNEL_BY_PRODUCT_SQL = f"""
SELECT event.product_id AS product_id,
       COUNT(*) FILTER (WHERE event.action = 'view_page') AS views,
       COUNT(*) FILTER (WHERE event.action = 'add_to_cart') AS carts,
       COUNT(*) FILTER (WHERE event.action = 'checkout') AS checkouts,
       COUNT(*) FILTER (WHERE event.action = 'purchase') AS purchases,
       CAST(COALESCE(SUM(event.quantity) FILTER (WHERE event.action = 'purchase'), 0) AS BIGINT) AS units
FROM {_DISTINCT_EVENTS} WHERE event.product_id IS NOT NULL GROUP BY event.product_id
"""

EVENT_SESSIONS_SQL = f"""
WITH e AS (SELECT "user".id AS user_id, event.timestamp AS ts,
                  COALESCE(event.action = 'purchase', false) AS p
           FROM {_DISTINCT_EVENTS} WHERE "user".id IS NOT NULL AND event.timestamp IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(ts) OVER w IS NULL OR ts - LAG(ts) OVER w > 1800 THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM f)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       bool_or(p) AS purchased
FROM g GROUP BY user_id, n
"""

LATE_EVENT_REPORT_SQL = """
WITH r AS (SELECT DATE '1970-01-01' + CAST(floor(event.timestamp / 86400) AS INTEGER) AS day,
                  CAST(floor(epoch(landed_at)) AS BIGINT) - event.timestamp AS delay
           FROM app_events WHERE event.timestamp IS NOT NULL)
SELECT day, COUNT(*) AS events, COUNT(*) FILTER (WHERE delay > 3600) AS late_events,
       MAX(delay) AS max_delay_seconds
FROM r GROUP BY day
"""

EVENT_REVENUE_BY_STATE_SQL = f"""
SELECT "user".state AS state, COUNT(*) AS purchases,
       CAST(SUM(CAST(ROUND(CAST(event.price AS DECIMAL(20,8)) * event.quantity, 2) AS DECIMAL(10,2)))
            AS DECIMAL(20,2)) AS revenue
FROM {_DISTINCT_EVENTS} WHERE event.action = 'purchase' GROUP BY "user".state
"""

USER_ACTIVITY_DAILY_SQL = f"""
SELECT "user".id AS user_id,
       DATE '1970-01-01' + CAST(floor(event.timestamp / 86400) AS INTEGER) AS day,
       COUNT(*) AS events, COUNT(DISTINCT event.page) AS pages,
       COUNT(*) FILTER (WHERE event.action = 'purchase') AS purchases
FROM {_DISTINCT_EVENTS}
WHERE "user".id IS NOT NULL AND event.timestamp IS NOT NULL
GROUP BY ALL
"""

EVENT_CATALOG_ORPHANS_SQL = """
SELECT event.product_id AS product_id, COUNT(*) AS events, COUNT(DISTINCT "user".id) AS users,
       MIN(event.timestamp) AS first_seen, MAX(event.timestamp) AS last_seen
FROM app_events
WHERE event.product_id IS NOT NULL
  AND event.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
GROUP BY event.product_id
"""

CUSTOMER_APP_AND_ORDER_ACTIVITY_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM customers WHERE id IS NOT NULL),
o AS (SELECT customer_id, COUNT(*) AS orders, CAST(SUM(total) AS DOUBLE) AS spend
      FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
a AS (SELECT "user".id AS uid, COUNT(*) AS app_events,
             COUNT(*) FILTER (WHERE event.action = 'purchase') AS app_purchases
      FROM {_DISTINCT_EVENTS} WHERE "user".id IS NOT NULL GROUP BY "user".id)
SELECT ids.id AS customer_id, COALESCE(o.orders, 0) AS orders, o.spend,
       COALESCE(a.app_events, 0) AS app_events, COALESCE(a.app_purchases, 0) AS app_purchases
FROM ids LEFT JOIN o ON o.customer_id = ids.id LEFT JOIN a ON a.uid = ids.id
"""

PRODUCT_VIEW_TO_ORDER_CONVERSION_SQL = f"""
WITH v AS (SELECT event.product_id AS pid, COUNT(*) AS views FROM {_DISTINCT_EVENTS}
           WHERE event.action = 'view_page' AND event.product_id IS NOT NULL GROUP BY event.product_id),
o AS (SELECT product_id, COUNT(*) AS orders, SUM(quantity) AS units FROM shop_orders
      WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.id AS product_id, COALESCE(v.views, 0) AS views, COALESCE(o.orders, 0) AS orders,
       CAST(COALESCE(o.units, 0) AS BIGINT) AS units,
       CASE WHEN COALESCE(v.views, 0) > 0 THEN CAST(COALESCE(o.orders, 0) AS DOUBLE) / v.views END
         AS orders_per_view
FROM products p LEFT JOIN v ON v.pid = p.id LEFT JOIN o ON o.product_id = p.id
"""

USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT "user".id AS u, date_trunc('month', make_timestamp(event.timestamp * 1000000)) AS m
           FROM app_events WHERE "user".id IS NOT NULL AND event.timestamp IS NOT NULL),
     f AS (SELECT u, MIN(m) AS c FROM a GROUP BY u)
SELECT CAST(c AS DATE) AS cohort_month, CAST(datediff('month', c, m) AS INTEGER) AS months_after, COUNT(*) AS users,
       (SELECT COUNT(*) FROM f x WHERE x.c = f.c) AS cohort_users,
       COUNT(*) / (SELECT COUNT(*) FROM f x WHERE x.c = f.c) AS retention
FROM a JOIN f USING (u) GROUP BY f.c, m
"""

OPEN_CARTS_SQL = """
WITH e AS (SELECT "user".id AS user_id, event.product_id AS product_id, event.timestamp AS t, event.action AS a FROM app_events
           WHERE "user".id IS NOT NULL AND event.product_id IS NOT NULL AND event.timestamp IS NOT NULL),
     c AS (SELECT user_id, product_id, MAX(t) AS t FROM e WHERE a = 'add_to_cart' GROUP BY ALL)
SELECT user_id, product_id, make_timestamp(t * 1000000) AS added_at FROM c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
                  AND e.a IN ('remove_from_cart', 'purchase') AND e.t >= c.t)
"""
