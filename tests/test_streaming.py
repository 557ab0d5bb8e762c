"""Streaming jobs over small event files that arrive in two steps, restarted on the same
checkpoint. The events are made up for the test."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from laketrail import schemas
from laketrail.streaming import coins as coin_streams

UTC = dt.timezone.utc
T0 = 1_704_067_200  # 2024-01-01T00:00:00Z


def _event(uid, ts, action, product=7, price=10.0, qty=1, landed_delay=60, page="products"):
    user = (uid, f"User {uid}", "Female", "Rua 1\nCentro\n00000-000", "192.0.2.1", "Bahia", 1.0, 2.0)
    event = (ts, page, action, product, qty, 1, price, 1)
    landed = dt.datetime.fromtimestamp(ts + landed_delay, UTC)
    return (user, event, landed)


@pytest.fixture()
def arrivals(spark, scratch_dir):
    first = [
        _event(1, T0 + 10, "view_page"),
        _event(1, T0 + 20, "purchase", qty=2, price=9.99),
        _event(1, T0 + 20, "purchase", qty=2, price=9.99),  # delivered twice (same landing)
        _event(2, T0 + 100, "purchase", product=8, qty=1, price=0.05),
    ]
    second = [
        _event(2, T0 + 4000, "view_page", page="home"),
        _event(3, T0 + 30, "purchase", landed_delay=3 * 3600),  # lands three hours late
        _event(3, T0 + 7300, "checkout", page="checkout"),
    ]
    source = f"{scratch_dir}/source"
    spark.createDataFrame(first, schemas.APP_EVENTS).coalesce(1).write.parquet(source)
    return source, second, first


def _arrive(spark, source, rows):
    spark.createDataFrame(rows, schemas.APP_EVENTS).coalesce(1).write.mode("append").parquet(source)


def _purchases_of_many_days(spark, scratch_dir):
    """Made-up purchases of sixty days that arrive together, twice."""
    source = f"{scratch_dir}/source"
    for _ in range(2):
        _arrive(spark, source, [_event(1, T0 + 86_400 * day, "purchase") for day in range(60)])
    return source


def test_latest_quote_stream_keeps_the_latest_snapshot(spark, scratch_dir):
    def coin(i, name, updated, price):
        return (i, name, name[:3].upper(), "2013-01-01T00:00:00.000Z", updated, price,
                None, None, None, None, None, None, None)

    source, state, ckpt = f"{scratch_dir}/coins", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    batch1 = [coin(1, "Alpha", "2024-01-02T00:00:00.000Z", 2.0), coin(2, "Beta", "2024-01-01T00:00:00.000Z", 5.0)]
    batch2 = [coin(3, "Alpha", "2024-01-01T00:00:00.000Z", 1.0), coin(4, "Beta", "2024-01-01T00:00:00.000Z", 6.0)]
    spark.createDataFrame(batch1, schemas.TB_COINS).coalesce(1).write.parquet(source)
    coin_streams.latest_quote_stream(spark, source, state, ckpt)
    spark.createDataFrame(batch2, schemas.TB_COINS).coalesce(1).write.mode("append").parquet(source)
    coin_streams.latest_quote_stream(spark, source, state, ckpt)
    got = {r.name: (r.id, r.price) for r in coin_streams.read_latest_quotes(spark, state).collect()}
    # A late, older Alpha snapshot never replaces the later one; equal times keep the larger id.
    assert got == {"Alpha": (1, 2.0), "Beta": (4, 6.0)}


def test_listing_stream_appends_each_accepted_coin_once(spark, data_root, scratch_dir):
    from laketrail.sources.lake import Lake
    from laketrail.sources.tables import read_table
    from tests.oracle import duck

    tables = f"{data_root}/odd"
    responses = read_table(spark, tables, "listing_responses")
    ids = sorted(r.response_id for r in responses.select("response_id").collect())
    source, lake = f"{scratch_dir}/responses", Lake(scratch_dir)
    snapshot, ckpt = lake.raw("tb_coins"), f"{scratch_dir}/ckpt"
    responses.where(F.col("response_id") <= ids[len(ids) // 2]).coalesce(1).write.parquet(source)
    coin_streams.listing_ingest_stream(spark, source, snapshot, lake, ckpt)
    responses.where(F.col("response_id") > ids[len(ids) // 2]).coalesce(1).write.mode("append").parquet(source)
    coin_streams.listing_ingest_stream(spark, source, snapshot, lake, ckpt)
    coin_streams.listing_ingest_stream(spark, source, snapshot, lake, ckpt)
    stored = spark.read.schema(schemas.TB_COINS).parquet(snapshot)
    n = stored.count()
    assert [r.id for r in stored.orderBy("id").collect()] == list(range(1, n + 1))
    want = duck(tables).execute(
        "SELECT COUNT(*) FROM (SELECT r.status.error_code AS c, UNNEST(r.data) AS el FROM listing_responses r) "
        "WHERE c = 0 AND map_contains(el.quote, 'USD') AND el.symbol IS NOT NULL "
        "AND el.quote['USD'].price IS NOT NULL AND el.date_added IS NOT NULL"
    ).fetchone()[0]
    assert n == want
    keyed = coin_streams.ingested_listings(spark, lake)
    assert keyed.select("response_id", "position").distinct().count() == n
