"""Data checks that report violations as rows instead of failing a load.

Key checks aggregate per key value (partial aggregation folds repeats map-side), reference
checks are anti joins against the distinct parent keys, and length checks are column
expressions, so every check is one or two passes over the data whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions.text import code_points


def key_violations(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Null keys (one row) and key values held by two or more rows, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "row_count"
    )


def missing_references(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Child rows whose non-null ``fk`` finds no parent ``pk``; null references pass."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def too_long_values(df: DataFrame, table_name: str, limits: dict[str, int], key: str = "id") -> DataFrame:
    """One row per row and text column over its declared length in code points."""
    parts = [
        df.where(code_points(F.col(c)) > n).select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("id"),
            F.lit(c).alias("column_name"),
            code_points(F.col(c)).cast("int").alias("length"),
        )
        for c, n in limits.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def any_too_long(limits: dict[str, int]):
    return reduce(lambda a, b: a | b, [F.coalesce(code_points(F.col(c)) > n, F.lit(False)) for c, n in limits.items()])

