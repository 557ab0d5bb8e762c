import random

import pytest
from pyspark.sql import functions as F

from laketrail.plans.events import event_sessions
from laketrail.streaming.sessions import read_sessions, session_table_stream, update_sessions

COLUMNS = "id BIGINT, year INT"


def _ids(df):
    return sorted(r.id for r in df.collect())


def _events(rows, spark):
    """Invented events (user, second, action), landed when they happened."""
    df = spark.createDataFrame(rows, "id long, ts long, action string")
    return df.select(
        F.struct(F.col("id"), F.lit("x").alias("name")).alias("user"),
        F.struct(F.col("ts").alias("timestamp"), F.col("action")).alias("event"),
        F.timestamp_seconds(F.coalesce("ts", F.lit(0))).alias("landed_at"),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_session_table_does_not_depend_on_arrival(spark, scratch_dir, seed):
    rng = random.Random(seed)
    rows = [(rng.randint(1, 4), rng.randint(0, 5) * 86400 + rng.randint(-9000, 9000), rng.choice(["view_page", "purchase"])) for _ in range(250)]
    rows += [(1, t, "view_page") for t in range(0, 200_000, 1800)]  # one long session over several days
    rows += [(None, 5, "purchase"), (2, None, "purchase"), (3, 86400, None)] + rows[:40]
    rng.shuffle(rows)
    path = f"{scratch_dir}/s"
    for number, start in enumerate(range(0, len(rows), 120)):
        batch = _events(rows[start : start + 120], spark)
        update_sessions(spark, batch, path, number)
        update_sessions(spark, batch, path, number)  # a replay
    key = lambda r: tuple(r)
    assert sorted(read_sessions(spark, path).collect(), key=key) == sorted(event_sessions(_events(rows, spark)).collect(), key=key)


def test_only_days_with_changed_sessions_are_written(spark, scratch_dir):
    path = f"{scratch_dir}/s"
    update_sessions(spark, _events([(1, d * 86400 + 40_000, "view_page") for d in range(6)], spark), path, 0)
    update_sessions(spark, _events([(1, 3 * 86400 + 40_100, "purchase"), (2, 4 * 86400 + 50, "view_page")], spark), path, 1)
    written = spark.read.parquet(f"{path}/sessions/commits").where("seq = 1")
    assert sorted(r.slice for r in written.collect()) == [3, 4]
    assert read_sessions(spark, path).count() == 7


def _land(spark, source, rows):
    _events(rows, spark).coalesce(1).write.mode("append").parquet(source)


def _writes(spark, path):
    return sorted(r.seq for r in spark.read.parquet(f"{path}/sessions/commits").select("seq").distinct().collect())


def test_a_run_writes_the_session_table_once_however_many_files_arrived(spark, scratch_dir):
    source, path, rows = f"{scratch_dir}/source", f"{scratch_dir}/s", []
    for run in (1, 2):
        for i in range(3):
            arriving = [(1, 1000 * i + run, "view_page"), (None, i, "purchase"), (run, 50_000, "purchase")]
            _land(spark, source, arriving)
            rows += arriving
        for _ in range(2):  # the second time, nothing is new
            session_table_stream(spark, source, path, f"{scratch_dir}/ckpt", max_files_per_trigger=1)
        assert len(_writes(spark, path)) == run
        assert sorted(map(tuple, read_sessions(spark, path).collect())) == sorted(map(tuple, event_sessions(_events(rows, spark)).collect()))
