"""Consecutive positions in a global order, computed without a single-task window.

A ``row_number()`` window with no partition sends every row to one task. Here rows are
range-partitioned on the order, sorted inside each partition and written to the shared
checkpoint folder (so a retried task sees the same partitions); each partition counts its
rows, and a prefix sum over those few counts gives every partition its starting offset.
Only one row per partition is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laketrail.session import shared_dir
from laketrail.staging import Staging

_ROW = "__row_in_partition"
_PART = "__partition"


def with_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    start: int | Column = 1,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (ties in any order)."""
    shared_dir(df.sparkSession)
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # The id holds the partition index in its upper bits and the row number inside the
        # partition in its lower 33 bits.
        .withColumn(_ROW, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
        .checkpoint()
    )
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(name, (start_col + F.col("__offset") + F.col(_ROW)).cast("long"))
        .drop(_PART, _ROW, "__offset")
    )


def with_group_rank(df: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows in the same ``group`` with a strictly larger ``value``
    (nulls rank below every number; equal values share a rank), without a per-group window.

    Rows are range-partitioned on (group, value descending), so equal keys share a partition and
    a large group spans many partitions. Each partition ranks its own part of a group; the
    group's rows in earlier partitions all have larger values, so their count is added.
    """
    order = [F.asc_nulls_first(group), F.desc_nulls_last(value)]
    placed = df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id())
    sorted_rows = Staging(df.sparkSession, "ranks").store(placed, "placed")
    part_of_group = Window.partitionBy(_PART, group).orderBy(F.desc_nulls_last(value))
    ranked = sorted_rows.withColumn("__local", F.rank().over(part_of_group).cast("long"))
    counts = sorted_rows.groupBy(_PART, group).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        group,
        (
            F.sum("__n").over(Window.partitionBy(group).orderBy(_PART)) - F.col("__n")
        ).alias("__offset"),
    )
    return (
        ranked.join(offsets, [ranked[_PART] == offsets[_PART], ranked[group].eqNullSafe(offsets[group])])
        .select(ranked["*"], "__offset")
        .withColumn(name, (F.col("__local") + F.col("__offset")).cast("long"))
        .drop(_PART, "__local", "__offset")
    )
