"""How much text a task hands to Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "4m"


def bound_text_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of a few megabytes, whatever their number.

    Spark fills batches up to a number of rows meant for short ones. Whole texts would make them
    large, and an executor holds several per task: on both sides of the JVM, going and coming.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
