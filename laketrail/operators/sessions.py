"""Inactivity-gap sessions that stay parallel when one user holds a large share of events.

A window over a whole user would put all of that user's events in one task. Events are
instead cut into fixed time buckets per user; gaps are found inside each (user, bucket)
window, the first event of a bucket looks back to the last event of the user's previous
active bucket through a small per-bucket summary, and a running count of session starts
(within the bucket plus all earlier buckets) numbers the sessions. The final per-session
aggregate has a partial step, so a session spanning buckets is combined after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "ts",
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``session_no`` (per user, increasing in time) to events with an epoch-seconds ``ts``.

    A session starts at a user's first event and at any event more than ``gap_seconds``
    after the user's previous event; an event exactly ``gap_seconds`` later stays in it.
    """
    b = "__bucket"
    e = events.withColumn(b, F.floor(F.col(ts) / bucket_seconds))
    in_bucket = Window.partitionBy(user, b).orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    e = e.withColumn("__inner_start", (prev.isNotNull() & (F.col(ts) - prev > gap_seconds)).cast("int"))

    buckets = e.groupBy(user, b).agg(
        F.min(ts).alias("__first"),
        F.max(ts).alias("__last"),
        F.sum("__inner_start").alias("__inner_starts"),
    )
    by_user = Window.partitionBy(user).orderBy(b)
    prev_last = F.lag("__last").over(by_user)
    buckets = buckets.withColumn(
        "__first_start",
        (prev_last.isNull() | (F.col("__first") - prev_last > gap_seconds)).cast("int"),
    ).withColumn("__starts", F.col("__first_start") + F.col("__inner_starts"))
    buckets = buckets.withColumn(
        "__starts_before",
        F.coalesce(
            F.sum("__starts").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(user, b, "__first_start", "__starts_before")

    # A range frame counts every event of the same second together, so tied events always
    # share a session whatever order the sort gives them.
    running = F.sum("__inner_start").over(
        in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        e.withColumn("__running", running)
        .join(buckets, [user, b])
        .withColumn(
            "session_no",
            (F.col("__starts_before") + F.col("__first_start") + F.col("__running")).cast("long"),
        )
        .drop(b, "__inner_start", "__first_start", "__starts_before", "__running")
    )


def sessions(events: DataFrame, user: str = "user_id", ts: str = "ts", flag: str = "is_purchase",
             gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: user, session_start, session_end, events, and any(flag).

    Each (user, bucket) is cut into local sessions by the gap rule and folded to one row per
    local session right after the window, in the same partitioning. The pieces of a user
    (at most one per session plus one per active bucket) are then stitched in time order:
    a piece continues the previous one only when it is the first of its bucket and starts
    within the gap. Events are read and shuffled once.
    """
    b = "__bucket"
    e = events.withColumn(b, F.floor(F.col(ts) / bucket_seconds))
    in_bucket = Window.partitionBy(user, b).orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    e = e.withColumn("__start", (prev.isNotNull() & (F.col(ts) - prev > gap_seconds)).cast("int"))
    e = e.withColumn(
        "__local",
        F.sum("__start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    pieces = e.groupBy(user, b, "__local").agg(
        F.min(ts).alias("__first"),
        F.max(ts).alias("__last"),
        F.count(F.lit(1)).alias("__n"),
        F.max(F.col(flag)).alias("__flag"),
    )
    by_user = Window.partitionBy(user).orderBy(b, "__local")
    prev_last = F.lag("__last").over(by_user)
    starts_new = (F.col("__local") > 0) | prev_last.isNull() | (F.col("__first") - prev_last > gap_seconds)
    pieces = pieces.withColumn("__new", starts_new.cast("int")).withColumn(
        "__session", F.sum("__new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return pieces.groupBy(user, "__session").agg(
        F.min("__first").alias("session_start"),
        F.max("__last").alias("session_end"),
        F.sum("__n").alias("events"),
        F.max("__flag").alias("purchased"),
    ).drop("__session")


def merge_sessions(pieces: DataFrame, extra: list[Column], user: str = "user_id", gap_seconds: int = 1800) -> DataFrame:
    """Join sessions of a user that overlap or lie within the gap of each other.

    ``pieces`` are rows as ``sessions`` gives them, from different sets of events; ``extra`` are
    further aggregates over the pieces of each result.
    """
    by_user = Window.partitionBy(user).orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = before.isNull() | (F.col("session_start") - before > gap_seconds)
    numbered = pieces.withColumn("__new", starts_new.cast("int")).withColumn(
        "__session", F.sum("__new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(user, "__session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.max("purchased").alias("purchased"), *extra,
    ).drop("__session")
