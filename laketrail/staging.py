"""Intermediate tables of one run: written as Parquet to the shared folder and read back.

A stored table cuts the lineage like a checkpoint does, but it is columnar and compressed, and
it is removed as soon as nothing reads it any more. It lies in the folder all executors share,
so losing an executor costs only the tasks that were running on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.session import run_dir


class Staging:
    """The intermediate tables of one run, in a folder that the run makes for itself."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_dir(spark, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return it as read back."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def discard(self, *names: str) -> None:
        """Remove stored tables of this run that no later step reads."""
        jvm = self.spark._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(conf).delete(path, True)
