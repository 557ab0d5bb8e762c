import random

from pyspark.sql import functions as F

from laketrail.operators.positions import with_positions
from laketrail.operators.sessions import sessions


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for u, ts, p in events:
        by_user.setdefault(u, []).append((ts, p))
    for u, evs in by_user.items():
        evs.sort()
        start = prev = evs[0][0]
        n, bought = 0, False
        for ts, p in evs:
            if ts - prev > gap:
                out.append((u, start, prev, n, bought))
                start, n, bought = ts, 0, False
            n += 1
            bought = bought or p
            prev = ts
        out.append((u, start, prev, n, bought))
    return sorted(out)


def test_sessions_match_a_sequential_scan(spark):
    rng = random.Random(5)
    events = []
    # User 1 is active almost all the time across many hour buckets (one long-running
    # session chain), the others are sparse; gaps of exactly 1800 s and same-second events
    # are included on purpose.
    t = 0
    for _ in range(3000):
        t += rng.choice([1, 5, 60, 600, 1800, 1801, 0])
        events.append((1, t, rng.random() < 0.05))
    for u in range(2, 40):
        t = rng.randrange(0, 100000)
        for _ in range(rng.randrange(1, 30)):
            t += rng.choice([0, 30, 1799, 1800, 1801, 5000, 90000])
            events.append((u, t, rng.random() < 0.1))
    df = spark.createDataFrame(events, "user_id long, ts long, is_purchase boolean")
    got = sorted(tuple(r) for r in sessions(df, gap_seconds=1800, bucket_seconds=3600).collect())
    assert got == _brute_sessions(events, 1800)


def test_positions_are_consecutive_in_global_order(spark):
    rng = random.Random(3)
    values = [(rng.randrange(0, 50), rng.random() if rng.random() > 0.1 else None) for _ in range(5000)]
    df = spark.createDataFrame(values, "a long, b double").repartition(7)
    out = with_positions(df, [F.desc_nulls_last("b"), F.asc("a")], name="pos", start=10).collect()
    positions = sorted(r.pos for r in out)
    assert positions == list(range(10, 10 + len(values)))
    ordered = sorted(out, key=lambda r: r.pos)
    keys = [(-(r.b) if r.b is not None else float("inf"), r.a) for r in ordered]
    assert keys == sorted(keys)


def test_group_rank_matches_a_per_group_count(spark):
    from laketrail.operators.positions import with_group_rank

    rng = random.Random(11)
    # One group holds most rows; values repeat; some groups and values are null.
    rows = []
    for i in range(20000):
        grp = "big" if rng.random() < 0.7 else rng.choice(["a", "b", None])
        val = rng.choice([None, *range(50)]) if rng.random() < 0.95 else None
        rows.append((i, grp, float(val) if val is not None else None))
    df = spark.createDataFrame(rows, "id long, grp string, val double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        got = {r.id: r.rank for r in with_group_rank(df, "grp", "val").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    import bisect

    by_group = {}
    for _, g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    for values in by_group.values():
        values.sort()
    for i, grp, val in rows:
        values = by_group.get(grp, [])
        larger = len(values) if val is None else len(values) - bisect.bisect_right(values, val)
        assert got[i] == larger + 1


def test_shared_dir_comes_from_the_session(spark):
    from laketrail.session import run_dir, shared_dir

    folder = shared_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/"))


def test_command_line_runner_stores_a_query_result(spark, data_root, scratch_dir):
    from laketrail.__main__ import main
    from laketrail.session import SCALE_SETTINGS

    out = f"{scratch_dir}/top_supply"
    before = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    try:
        main(["--shuffle-partitions", "8", "query", "plans.coins:top_coins_by_supply_query", f"{data_root}/sf0.001", out])
    finally:
        # The runner tunes the session it runs in; put this shared test session back.
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    stored = spark.read.parquet(out)
    assert stored.columns == ["name", "circulating_supply"]
    assert stored.count() == 10
