import json

import pytest

from laketrail.plans import events as ev
from laketrail.sources.tables import read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    (ev.events_dedupe_query, ev.EVENTS_DEDUPE_SQL),
    (ev.event_envelope_query, ev.EVENT_ENVELOPE_SQL),
    (ev.event_epoch_seconds_query, ev.EVENT_EPOCH_SECONDS_SQL),
    (ev.event_object_name_query, ev.EVENT_OBJECT_NAME_SQL),
    (ev.round_money_query, ev.ROUND_MONEY_SQL),
    (ev.event_page_action_counts_query, ev.EVENT_PAGE_ACTION_COUNTS_SQL),
    (ev.event_funnel_by_product_query, ev.EVENT_FUNNEL_BY_PRODUCT_SQL),
    (ev.event_sessions_query, ev.EVENT_SESSIONS_SQL),
    (ev.late_event_report_query, ev.LATE_EVENT_REPORT_SQL),
    (ev.event_revenue_by_state_query, ev.EVENT_REVENUE_BY_STATE_SQL),
    (ev.user_activity_daily_query, ev.USER_ACTIVITY_DAILY_SQL),
    (ev.event_catalog_orphans_query, ev.EVENT_CATALOG_ORPHANS_SQL),
    (ev.customer_app_and_order_activity_query, ev.CUSTOMER_APP_AND_ORDER_ACTIVITY_SQL),
    (ev.product_view_to_order_conversion_query, ev.PRODUCT_VIEW_TO_ORDER_CONVERSION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_query_matches_sql(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_event_json_parses_back_to_the_input(spark, sf001):
    events = read_table(spark, sf001, "app_events")
    out = ev.events_to_json(events).collect()
    src = events.collect()
    assert len(out) == len(src)
    got = sorted(json.dumps(json.loads(r.json), sort_keys=True) for r in out)
    want = sorted(
        json.dumps({"user": r.user.asDict(), "event": r.event.asDict()}, sort_keys=True) for r in src
    )
    assert got == want
    assert all('"price":"' not in r.json for r in out)
