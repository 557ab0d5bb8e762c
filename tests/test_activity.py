import random

import pytest
from pyspark.sql import functions as F

from laketrail.plans import activity
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["purchase_funnel_in_order", "peak_concurrent_sessions"])
def test_report_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(activity, f"{name}_query")(spark, tables), duck(tables), getattr(activity, f"{name.upper()}_SQL"))


def _events(spark, rows):
    """Invented events (user, second, action, product, page)."""
    df = spark.createDataFrame(rows, "id long, ts long, action string, product long, page string")
    return df.select(
        F.struct("id").alias("user"),
        F.struct(F.col("ts").alias("timestamp"), "action", F.col("product").alias("product_id"), "page").alias("event"),
    )


def _steps_taken(events, within):
    """How many steps a user completes, by trying every first step."""
    best = 0
    for start, action in events:
        if action != "view_page":
            continue
        at, done = start, 1
        for step in activity.PURCHASE_STEPS[1:]:
            later = [t for t, a in events if a == step and at <= t <= start + within]
            if not later:
                break
            at, done = min(later), done + 1
        best = max(best, done)
    return best


def test_funnel_equals_a_scan_of_each_user(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([1, 1, 1, *range(2, 30)]), rng.randint(0, 400_000), rng.choice([*activity.PURCHASE_STEPS, "other", None]), rng.choice([1, 2, None]), None)
        for _ in range(1500)
    ] + [(50, 7, a, 9, None) for a in activity.PURCHASE_STEPS]  # all in one second
    want = {}
    for product in (1, 2, 9, None):
        levels = [
            _steps_taken([(t, a) for i, t, a, p, _ in rows if i == user and (product is None or p == product)], 86400)
            for user in {r[0] for r in rows}
        ]
        want[product] = tuple(sum(n >= step for n in levels) for step in (1, 2, 3, 4))
    got = {r.product_id: tuple(r)[1:] for r in activity.purchase_funnel_in_order(_events(spark, rows)).collect()}
    assert got == want


def test_estimates_are_near_the_exact_numbers(spark, sf001):
    exact = {(d, n): users for d, n, users in duck(sf001).execute(activity.ACTIVE_USERS_BY_RANGE_SQL).fetchall()}
    got = {(r.last_day, r.days): r.users_estimate for r in activity.active_users_by_range_query(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_summaries_take_late_and_repeated_events_and_answer_for_one_page(spark, scratch_dir):
    table = activity.user_summaries(spark, f"{scratch_dir}/users")
    first = [(i, 86400 * (i % 3), None, None, "home" if i % 2 else "cart") for i in range(60)]
    late = [(1000 + i, 0, None, None, "home") for i in range(5)] + first[:30]
    for rows in (first, late):
        activity.add_user_summaries(_events(spark, rows), table)
    def users(page):
        return {(r.last_day.day, r.days): round(r.users_estimate) for r in activity.active_users(table.read(), [1, 2], page).collect()}
    assert users(None) == {(1, 1): 25, (1, 2): 25, (2, 1): 20, (2, 2): 45, (3, 1): 20, (3, 2): 40}
    assert users("home")[1, 1] == 15
