import json

from laketrail import schemas
from laketrail.__main__ import main
from laketrail.plans import coins
from laketrail.sources.lake import Lake


def test_ingest_appends_each_response_once(spark, scratch_dir):
    # An invented response with one coin.
    quote = {"price": 2.0, "volume_24h": 1.0}
    coin = {"name": "A", "symbol": "A", "date_added": "2020-01-01T00:00:00.000Z", "last_updated": "2024-01-01T00:00:00.000Z", "quote": {"USD": quote}}
    response = {"response_id": 1, "fetched_at": "2024-01-01T00:00:00.000Z", "status": {"error_code": 0}, "data": [coin]}
    with open(f"{scratch_dir}/response.json", "w", encoding="utf-8") as f:
        json.dump(response, f, indent=1)
    for _ in range(2):
        main(["ingest", f"{scratch_dir}/lake", f"{scratch_dir}/response.json"])
    stored = spark.read.parquet(Lake(f"{scratch_dir}/lake").processed("coin_snapshots")).collect()
    assert [(r.id, r.symbol, r.price) for r in stored] == [(1, "A", 2.0)]


def test_shares_of_a_market_without_value_are_null(spark):
    rows = [(1, "a", "A", None, "2024-01-01T00:00:00Z", 0.0, None, 5.0, None, None, None, None, None)]
    assert coins.market_cap_ranking(spark.createDataFrame(rows, schemas.TB_COINS)).first().share is None
