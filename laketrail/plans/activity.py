"""Reports on how app users move and when they are active: funnels in order of events, peak
numbers of simultaneous sessions, and distinct users of any range of days from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.functions.dates import utc_date_of_epoch
from laketrail.plans.events import EVENT_SESSIONS_SQL, event_sessions
from laketrail.session import run_dir, use_utc
from laketrail.sources.committed import CommittedTable
from laketrail.sources.tables import read_table

DAY, HOUR = 86400, 3600

# The steps of a purchase, in order.
PURCHASE_STEPS = ["view_page", "add_to_cart", "checkout", "purchase"]


def purchase_funnel_in_order(events: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Distinct users who took the first, first two, three and all steps of a purchase in order.

    A row for each product, whose steps must all concern it, and one with a null product for steps
    on any. The last step comes at most ``within_seconds`` after the first; steps in the same second
    count as in order.

    Each step event carries the latest first step it can follow from, which one running maximum per
    step finds. All steps lie within two consecutive stretches of ``within_seconds``, so events are
    grouped by user and pair of stretches: even a very active user is spread over many tasks.
    """
    ts = F.col("ts")
    steps = (
        events.where("user.id is not null and event.timestamp is not null")
        .select(
            F.col("user.id").alias("user_id"), F.col("event.timestamp").alias("ts"), F.col("event.product_id").alias("product_id"),
            F.array_position(F.array(*map(F.lit, PURCHASE_STEPS)), F.col("event.action")).alias("step"),
        )
        .where("step > 0")
        .distinct()
    )
    stretch = F.floor(ts / within_seconds)
    keyed = (
        steps.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("any_product"))
        .where("any_product or product_id is not null")
        .withColumn("product_id", F.when(~F.col("any_product"), F.col("product_id")))
        .select("*", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
        .distinct()
    )
    so_far = Window.partitionBy("user_id", "any_product", "product_id", "stretch").orderBy("ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chained = keyed.withColumn("start", F.when(F.col("step") == 1, ts))
    for step in range(2, len(PURCHASE_STEPS) + 1):
        before = F.max(F.when(F.col("step") == step - 1, F.col("start"))).over(so_far)
        chained = chained.withColumn("start", F.when(F.col("step") == step, before).otherwise(F.col("start")))
    reached = (
        chained.where(ts - F.col("start") <= within_seconds)
        .groupBy("any_product", "product_id", "user_id").agg(F.max("step").alias("step"))
    )
    names = ["viewed", "carted", "checked_out", "bought"]
    return reached.groupBy("any_product", "product_id").agg(
        *(F.count_if(F.col("step") >= i).alias(name) for i, name in enumerate(names, 1))
    ).drop("any_product")


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """For each UTC hour with an open session: how many were open in it, the most at the same second
    and the first second with that many.

    A session counts in every hour it spans. Openings and closings are added up per second first,
    so the running total of an hour covers at most 3,600 rows, whatever the number of sessions.
    """
    hours = F.sequence(F.floor(F.col("session_start") / HOUR), F.floor(F.col("session_end") / HOUR))
    open_in = sessions.select("session_start", "session_end", F.explode(hours).alias("hour")).select(
        "hour",
        F.greatest("session_start", F.col("hour") * HOUR).alias("first"),
        (F.col("session_end") + 1).alias("after"),
    )
    begins = F.struct(F.col("first").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    ends = F.struct(F.col("after").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    changes = (
        open_in.select("hour", F.inline(F.array(begins, ends)))
        .where("at < (hour + 1) * 3600")
        .groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    )
    running = changes.withColumn("open", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    best = F.max(F.struct("open", (-F.col("at")).alias("earlier")))
    return running.groupBy("hour").agg(F.sum("begun").alias("sessions"), best.alias("best")).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "sessions",
        F.col("best.open").alias("peak"), F.timestamp_seconds(-F.col("best.earlier")).alias("peak_at"),
    )


# ---- distinct users from stored summaries -----------------------------------------------

USER_SUMMARIES = "day DATE, page STRING, users BINARY"
# 2 ** 14 registers: a relative standard error of 0.8 % (16 KB for a busy day, less for others).
SKETCH_SIZE = 14


def user_summaries(spark: SparkSession, path: str) -> CommittedTable:
    """The table of summaries under ``path``. Every write adds rows; its ``upkeep`` merges files."""
    return CommittedTable(spark, path, USER_SUMMARIES)


def add_user_summaries(events: DataFrame, summaries: CommittedTable) -> None:
    """Summarise the distinct users of new ``events`` for each UTC day and page.

    Late events and events that were summarised before do no harm: summaries of a day merge into one
    that counts every user once.
    """
    rows = events.where("user.id is not null and event.timestamp is not null").select(
        utc_date_of_epoch(F.col("event.timestamp")).alias("day"), F.col("event.page").alias("page"), F.col("user.id").alias("user_id")
    )
    summaries.write(rows.groupBy("day", "page").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users")))


def active_users(summaries: DataFrame, lengths: list[int], page: str | None = None) -> DataFrame:
    """Estimated distinct users (``users_estimate``) of the ``days`` days up to each ``last_day``, for
    every day that has a summary and each of ``lengths``; of one page, or of all together."""
    chosen = summaries if page is None else summaries.where(F.col("page") == page)
    by_day = chosen.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    days = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    ranges = by_day.select("day", "users", days).select(
        "users", "days", F.explode(F.expr("sequence(day, date_add(day, days - 1))")).alias("last_day")
    )
    return (
        ranges.join(by_day.select(F.col("day").alias("last_day")), "last_day", "left_semi")
        .groupBy("last_day", "days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_estimate"))
    )


# ---- entry points over the source tables -------------------------------------------------


def purchase_funnel_in_order_query(spark, tables_dir):
    use_utc(spark)
    return purchase_funnel_in_order(read_table(spark, tables_dir, "app_events"))


def peak_concurrent_sessions_query(spark, tables_dir):
    use_utc(spark)
    return peak_concurrent_sessions(event_sessions(read_table(spark, tables_dir, "app_events")))


def active_users_by_range_query(spark, tables_dir):
    """Summaries of all events, stored, and from them the users of each day, week and 30 days."""
    use_utc(spark)
    summaries = user_summaries(spark, run_dir(spark, "user-summaries"))
    add_user_summaries(read_table(spark, tables_dir, "app_events"), summaries)
    return active_users(summaries.read(), [1, 7, 30])


# ---- the same computations in plain SQL ---------------------------------------------------

# The steps of a user are followed from each first step on, by joins.
PURCHASE_FUNNEL_IN_ORDER_SQL = """
WITH e AS (SELECT DISTINCT "user".id AS u, event.timestamp AS t, event.product_id AS p, event.action AS a
           FROM app_events WHERE "user".id IS NOT NULL AND event.timestamp IS NOT NULL),
k AS (SELECT u, t, p, a, false AS every FROM e WHERE p IS NOT NULL UNION ALL SELECT DISTINCT u, t, NULL, a, true FROM e),
s1 AS (SELECT u, p, every, t AS t0, t FROM k WHERE a = 'view_page'),
s2 AS (SELECT s.u, s.p, s.every, s.t0, MIN(k.t) AS t FROM s1 s JOIN k ON k.u = s.u AND k.every = s.every AND k.p IS NOT DISTINCT FROM s.p
       AND k.a = 'add_to_cart' AND k.t BETWEEN s.t AND s.t0 + 86400 GROUP BY ALL),
s3 AS (SELECT s.u, s.p, s.every, s.t0, MIN(k.t) AS t FROM s2 s JOIN k ON k.u = s.u AND k.every = s.every AND k.p IS NOT DISTINCT FROM s.p
       AND k.a = 'checkout' AND k.t BETWEEN s.t AND s.t0 + 86400 GROUP BY ALL),
s4 AS (SELECT s.u, s.p, s.every, s.t0, MIN(k.t) AS t FROM s3 s JOIN k ON k.u = s.u AND k.every = s.every AND k.p IS NOT DISTINCT FROM s.p
       AND k.a = 'purchase' AND k.t BETWEEN s.t AND s.t0 + 86400 GROUP BY ALL),
n AS (SELECT every, p, u, 1 AS step FROM s1 UNION ALL SELECT every, p, u, 2 FROM s2
      UNION ALL SELECT every, p, u, 3 FROM s3 UNION ALL SELECT every, p, u, 4 FROM s4)
SELECT p AS product_id, COUNT(DISTINCT u) AS viewed, COUNT(DISTINCT u) FILTER (WHERE step = 2) AS carted,
       COUNT(DISTINCT u) FILTER (WHERE step = 3) AS checked_out, COUNT(DISTINCT u) FILTER (WHERE step = 4) AS bought
FROM n GROUP BY every, p
"""

# The number of open sessions is looked up at every second in which one starts or an hour begins.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({EVENT_SESSIONS_SQL}),
h AS (SELECT UNNEST(generate_series(session_start // 3600, session_end // 3600)) AS hour, session_start AS a, session_end AS b FROM s),
t AS (SELECT DISTINCT hour, greatest(a, hour * 3600) AS sec FROM h),
o AS (SELECT t.hour, t.sec, COUNT(*) AS n FROM t JOIN h ON h.hour = t.hour AND t.sec BETWEEN h.a AND h.b GROUP BY ALL)
SELECT to_timestamp(hour * 3600) AS hour_start, (SELECT COUNT(*) FROM h WHERE h.hour = o.hour) AS sessions,
       MAX(n) AS peak, to_timestamp(arg_max(sec, n * 10000000000 - sec)) AS peak_at
FROM o GROUP BY hour
"""

# Exact numbers, which the estimates come near.
ACTIVE_USERS_BY_RANGE_SQL = """
WITH e AS (SELECT DISTINCT DATE '1970-01-01' + CAST(floor(event.timestamp / 86400) AS INTEGER) AS day, "user".id AS u
           FROM app_events WHERE "user".id IS NOT NULL AND event.timestamp IS NOT NULL)
SELECT d.day AS last_day, n AS days, COUNT(DISTINCT e.u) AS users
FROM (SELECT DISTINCT day FROM e) d, (VALUES (1), (7), (30)) l(n), e
WHERE e.day BETWEEN d.day - (n - 1) AND d.day GROUP BY ALL
"""
