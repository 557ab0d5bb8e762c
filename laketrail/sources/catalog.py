"""Expose lake folders to SQL by name, as external tables of the session catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_table(
    spark: SparkSession, name: str, path: str, schema: str, fmt: str = "parquet", partition_by: str | None = None
) -> None:
    """Point table ``name`` at the folder ``path``; registering again gives the same table.

    The table is external, so replacing its definition never touches the files. A managed table
    or view of that name is not replaced, because dropping it would delete what it holds. A
    partitioned folder only shows its partitions after they are recovered from the folder
    layout, so that runs on every registration and picks up partitions added since.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table; choose another name or remove it first")
        spark.sql(f"DROP TABLE {name}")
    partitions = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {fmt} {partitions} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def ensure_table(spark: SparkSession, name: str, schema: str, path: str, fmt: str = "parquet") -> None:
    """Create a typed external table if it is absent; an existing table keeps its rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt} LOCATION '{path}'")


def insert_into(df, name: str, overwrite: bool = False) -> None:
    """Add rows to a registered table by column position."""
    df.write.insertInto(name, overwrite=overwrite)
