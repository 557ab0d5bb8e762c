"""Reading and writing the lake zones: raw (CSV or JSON as delivered), processed and curated.

Each zone root is a full URI (a shared file system or object store); table folders are joined
in one place. Writers raise on failure rather than returning a status. The columnar format is
a parameter (Parquet by default; a table format such as Delta where its connector is on the
classpath).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RAW, PROCESSED, CURATED = "raw", "processed", "curated"

# CSV dialect of the raw zone: a header row, doubled quotes inside quoted text, and spaces
# kept as they are on both ends of a value.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Rows per CSV file: a file is read by one task.
CSV_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class Lake:
    """The three zone roots under one base URI."""

    root: str

    def path(self, zone: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{table}"

    def raw(self, table: str) -> str:
        return self.path(RAW, f"public/{table}")

    def processed(self, table: str) -> str:
        return self.path(PROCESSED, table)

    def curated(self, table: str) -> str:
        return self.path(CURATED, table)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True, keep_empty: bool = False
) -> DataFrame:
    """A folder of CSV files with a header; a declared schema skips the inference pass.

    ``multi_line`` allows line breaks inside quoted values. Each file is then read in one task,
    which is why ``write_csv`` keeps files small; turn it off for large files without such values.
    With ``keep_empty`` a quoted empty text stays one; otherwise it is null, like a missing value.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    if keep_empty:  # a null value of its own tells the two apart
        reader = reader.option("nullValue", "\\N")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).mode(mode).csv(path)


def read_lake_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def write_lake_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: str | None = None,
    only_touched_partitions: bool = False,
) -> None:
    """Write a table; with ``partition_by`` the rows are rebalanced on that column first.

    A rebalance lets adaptive execution split a large partition value across tasks and
    merge small ones, so each partition gets a few well-sized files. An overwrite replaces
    the whole table unless ``only_touched_partitions`` is set, which replaces only the
    partition values present in ``df``.
    """
    writer_df = df.hint("rebalance", partition_by) if partition_by else df
    writer = writer_df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if only_touched_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_json(df: DataFrame, path: str, mode: str = "append") -> None:
    """JSON Lines part files; null fields are written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_listing_responses(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """Saved listing responses (JSON documents) with a declared schema.

    A malformed document aborts the read (FAILFAST), as a broken response must stop an
    ingestion run rather than be loaded as nulls. ``multi_line`` reads pretty-printed
    documents, one per file.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .json(path)
    )


# Errors that mean "there is no table here yet"; anything else is a real failure.
_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table; false only when it is missing or empty."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() in _ABSENT:
            return False
        raise
