"""A stored table of user sessions, kept up to date as app events land in any order.

The events new in a run are cut into sessions of their own. Only stored sessions near these in time,
and of the same users, can change: they are joined with the new ones where an event closes the gap,
and the days in which a session changed are written again. Other days, and earlier events, are not
read, except for short digests of the same days' events, by which repeated deliveries are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.functions.dates import utc_date_of_epoch
from laketrail.operators.sessions import merge_sessions, sessions
from laketrail.plans.events import PURCHASE
from laketrail.session import use_utc
from laketrail.sources.committed import SlicedTable, folder_numbers
from laketrail.staging import Staging
from laketrail.streaming.events import store_new_rows
from laketrail.streaming.runner import read_event_stream, run_available

SESSIONS = "user_id BIGINT, session_start BIGINT, session_end BIGINT, events BIGINT, purchased BOOLEAN"
_SEEN = "user_id BIGINT, ts BIGINT, purchased BOOLEAN, digest STRING"
_DAY = 86400


def _day(seconds: Column) -> Column:
    return F.floor(seconds / _DAY).cast("long")


def _table(spark: SparkSession, path: str) -> SlicedTable:
    return SlicedTable(spark, f"{path}/sessions", SESSIONS)


def _seen_form(events: DataFrame) -> DataFrame:
    """What sessions need of each event, with a digest that tells events apart."""
    whole = F.struct("user", "event", F.unix_micros("landed_at").alias("landed_at"))
    return events.where("user.id is not null and event.timestamp is not null").select(
        F.col("user.id").alias("user_id"), F.col("event.timestamp").alias("ts"),
        F.coalesce(F.col("event.action") == PURCHASE, F.lit(False)).alias("purchased"),
        F.md5(F.to_json(whole, {"ignoreNullFields": "false"})).alias("digest"),
    )


def update_sessions(spark: SparkSession, events: DataFrame, path: str, number: int, gap_seconds: int = 1800) -> None:
    """Take ``events`` into the session table under ``path`` as its write ``number``.

    Numbers must increase. A write that was committed is not repeated; one that stopped before leaves
    the table as it was and can be repeated.
    """
    _take_in(spark, _seen_form(events), path, number, gap_seconds)


def _take_in(spark: SparkSession, seen: DataFrame, path: str, number: int, gap_seconds: int) -> None:
    table = _table(spark, path)
    last = -1 if table.last is None else table.last
    if last >= number:
        return
    staging = Staging(spark, "session-update")
    # Events stored by a write that stopped are not in the table yet, so they are no repeats.
    new = store_new_rows(seen, number, f"{path}/events", _SEEN, utc_date_of_epoch(F.col("ts")), known=last)
    fresh = staging.store(sessions(new, flag="purchased", gap_seconds=gap_seconds), "fresh")
    # A stored session lies under the day it started on, at most the longest session before its end.
    longest = table.mark or 0
    first, last = _day(F.col("session_start") - gap_seconds - longest), _day(F.col("session_end") + gap_seconds)
    near = [r.day for r in fresh.select(F.explode(F.sequence(first, last)).alias("day")).distinct().collect()]
    stored, users = table.read(near), fresh.select("user_id").distinct()
    pieces = stored.join(users, "user_id", "left_semi").unionByName(fresh.withColumn("slice", F.lit(None).cast("long")))
    joined = merge_sessions(
        pieces, [F.max(F.col("slice").isNull()).alias("changed"), F.collect_set("slice").alias("days")], gap_seconds=gap_seconds
    )
    merged = staging.store(joined.withColumn("slice", _day(F.col("session_start"))), "merged")
    touched = merged.where("changed").select(F.explode(F.array_union("days", F.array("slice"))).alias("day")).distinct()
    days = [r.day for r in touched.collect()]
    others = stored.join(users, "user_id", "left_anti").unionByName(merged.drop("changed", "days"))
    length = merged.agg(F.max(F.col("session_end") - F.col("session_start"))).first()[0] or 0
    table.write(number, others.where(F.col("slice").isin(days)), days, mark=max(longest, length))
    staging.discard("fresh", "merged")


def session_table_stream(
    spark: SparkSession, source: str, path: str, checkpoint: str, gap_seconds: int = 1800, max_files_per_trigger: int | None = None,
) -> None:
    """Take all events that landed under ``source`` since the last run into the session table.

    Micro-batches only keep what sessions need of their events; the run then takes them in together,
    so it goes through the stored sessions once. Events kept by a run that stopped before that are
    taken in by the next.
    """
    use_utc(spark)
    stream = read_event_stream(spark, source, max_files_per_trigger)
    arrived = f"{path}/arrived"

    def keep(batch: DataFrame, batch_id: int) -> None:
        _seen_form(batch).write.mode("overwrite").parquet(f"{arrived}/number={batch_id}")

    run_available(stream.writeStream.foreachBatch(keep), checkpoint)
    last = _table(spark, path).last
    new = [n for n in folder_numbers(spark, arrived) if last is None or n > last]
    if new:
        seen = spark.read.schema(_SEEN).parquet(*[f"{arrived}/number={n}" for n in new])
        _take_in(spark, seen, path, max(new), gap_seconds)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The session table as of the last complete write."""
    return _table(spark, path).read().drop("slice")
