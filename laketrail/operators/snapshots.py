"""Operators over coin snapshot rows: latest state per coin and repeated-run removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions.dates import iso_instant

COIN_KEY = ["name", "symbol"]


def latest_per_coin(snapshots: DataFrame) -> DataFrame:
    """One row per (name, symbol), both non-null: the latest last_updated instant, then largest id.

    ``max_by`` is an ordinary aggregate with a partial step, so a coin with many snapshots is
    folded in each map task before the shuffle. Unparseable quote times rank below any time.
    Merging in any batches and any order gives the same rows (the rule is a maximum).
    """
    cols = snapshots.columns
    rows = snapshots.where(F.col("name").isNotNull() & F.col("symbol").isNotNull())
    order_key = F.struct(iso_instant(F.col("last_updated")).alias("t"), F.col("id").alias("i"))
    latest = rows.groupBy(*COIN_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("row")
    )
    return latest.select(*[F.col("row")[c].alias(c) for c in cols])


def drop_repeated_runs(snapshots: DataFrame) -> DataFrame:
    """Rows equal in every column but id form one group; keep the row with the smallest id."""
    others = [c for c in snapshots.columns if c != "id"]
    kept = snapshots.groupBy(*others).agg(F.min("id").alias("id"))
    return kept.select(*snapshots.columns)
