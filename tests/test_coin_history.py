import pytest
from pyspark.sql import functions as F

from laketrail.plans import coin_history
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["prices_at_failed_runs", "supply_history"])
def test_report_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(coin_history, f"{name}_query")(spark, tables), duck(tables), getattr(coin_history, f"{name.upper()}_SQL"))


def _coins(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, symbol string, last_updated string, price double, total_supply double, max_supply double")


def test_ties_and_runs_at_the_same_time(spark):
    at = "2024-01-01T10:00:00.000Z"
    coins = _coins(spark, [(1, "a", "A", at, 1.0, None, None), (2, "a", "A", at, 2.0, None, None), (3, "a", "A", "2024-01-01T10:00:01Z", 3.0, None, None),
                           (4, "b", "B", "2025-01-01T00:00:00Z", 4.0, None, None), (5, "a", "A", at, None, None, None)])
    runs = spark.createDataFrame([(7, at), (8, at), (9, "2024-01-02T00:00:00Z"), (10, at), (11, "2023-01-01T00:00:00Z")], "run_id long, t string")
    runs = runs.select("run_id", F.col("t").cast("timestamp").alias("started_at"))
    got = coin_history.prices_at_failed_runs(runs, spark.createDataFrame([(1, 10)], "listing_id long, run_id long"), coins)
    assert sorted((r.run_id, r.listing_id, r.price) for r in got.collect()) == [(7, 2, 2.0), (8, 2, 2.0), (9, 3, 3.0)]


def test_periods_give_the_snapshots_back(spark):
    supplies = [(5.0, None), (5.0, None), (6.0, None), (5.0, None), (None, None), (None, 1.0)]
    coins = _coins(spark, [(i, "a", "A", f"2024-01-0{i + 1}T00:00:00Z", 1.0, *s) for i, s in enumerate(supplies)])
    history = coin_history.supply_history(coins)
    assert history.count() == 5
    for i, s in enumerate(supplies):
        assert [tuple(r)[2:] for r in coin_history.supplies_at(history, f"2024-01-0{i + 1}T12:00:00Z").collect()] == [s]
    assert coin_history.supplies_at(history, "2023-12-31").count() == 0
