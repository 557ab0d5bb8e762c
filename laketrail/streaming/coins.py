"""Streaming jobs over arriving listing responses and coin snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail import schemas
from laketrail.plans.jobs import IngestState, committed_side_table, run_listing_ingestion, upsert_latest_snapshots
from laketrail.sources.committed import CommittedTable
from laketrail.sources.lake import Lake
from laketrail.streaming.runner import read_parquet_stream, run_available


def listing_ingest_stream(
    spark: SparkSession, source: str, snapshot_path: str, lake: Lake, checkpoint: str,
    currency: str = "USD", max_files_per_trigger: int | None = None,
) -> None:
    """Ingest each micro-batch of arriving responses with the batch ingestion job.

    Accepted coins are appended to the snapshot table with serial ids, rejected coins are
    quarantined with a reason and every response is reported. A micro-batch replayed after
    a failure finds its responses already committed and appends nothing again.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        run_listing_ingestion(batch.sparkSession, batch, snapshot_path, lake, currency=currency)

    stream = read_parquet_stream(spark, source, schemas.LISTING_RESPONSES, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(ingest), checkpoint)


def ingested_listings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Accepted coins of all committed ingestion runs, keyed by response and position."""
    state = IngestState(lake)
    return committed_side_table(spark, lake, state.accepted)


def latest_quote_stream(
    spark: SparkSession, source: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Merge each micro-batch of snapshots into the current-state table keyed by coin.

    The merge keeps the latest snapshot per coin, so replaying a batch after a failure
    changes nothing and late snapshots never replace later ones.
    """
    stream = read_parquet_stream(spark, source, schemas.TB_COINS, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest_snapshots(batch.sparkSession, batch, state_path)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)


def read_latest_quotes(spark: SparkSession, state_path: str) -> DataFrame:
    return CommittedTable(spark, state_path, schemas.TB_COINS).read().select("name", "symbol", "id", "last_updated", "price")
