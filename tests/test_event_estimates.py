from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from laketrail.operators.components import connected_components
from laketrail.plans import events as ev
from laketrail.sources.tables import read_table


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, _ in pairs:
        parent.setdefault(u, u)
    by_ip = defaultdict(list)
    for u, ip in pairs:
        if ip is not None:
            by_ip[ip].append(u)
    for users in by_ip.values():
        for other in users[1:]:
            a, b = find(users[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for u in parent:
        groups[find(u)].add(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ip_components_match_union_find(spark, data_root, folder):
    events = read_table(spark, f"{data_root}/{folder}", "app_events")
    pairs = [
        (r.uid, r.ip)
        for r in events.selectExpr("user.id AS uid", "user.ip AS ip").where("uid IS NOT NULL").collect()
    ]
    want = _union_find_components(pairs)
    got = {r.user_id: (r.component_id, r.component_size) for r in ev.users_sharing_ip_components(events).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path 1-2-3-...-60 needs many rounds of naive label propagation.
    n = 60
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 2)], "node long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 1 for i in range(1, n + 1)}, n + 1: n + 1}


def test_distinct_user_estimates_within_bound(spark, sf001):
    events = read_table(spark, sf001, "app_events")
    exact = {
        r.page: r.n
        for r in events.groupBy(F.col("event.page").alias("page"))
        .agg(F.countDistinct("user.id").alias("n"))
        .collect()
    }
    for r in ev.approx_distinct_users_by_page(events).collect():
        assert abs(r.users_estimate - exact[r.page]) <= 0.05 * exact[r.page]


def test_heavy_hitters_cover_every_product_over_one_percent(spark, data_root):
    events = read_table(spark, f"{data_root}/odd", "app_events")
    counts = Counter(r.pid for r in events.selectExpr("event.product_id AS pid").collect() if r.pid is not None)
    total = sum(counts.values())
    got = {r.product_id: r.events_estimate for r in ev.heavy_hitter_products(events).collect()}
    for pid, n in counts.items():
        if n >= 0.01 * total:
            assert pid in got and abs(got[pid] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert pid not in got
