import datetime as dt

import pytest

from laketrail import schemas
from laketrail.plans import order_log
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["monthly_sales_by_category", "order_decision_times"])
def test_report_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(order_log, f"{name}_query")(spark, tables), duck(tables), getattr(order_log, f"{name.upper()}_SQL"))


def test_forecast_beats_repeating_the_last_period(spark, data_root):
    rows = order_log.restock_forecast_query(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) > 100 and all(r.forecast_units >= 0 for r in rows)
    assert sum(abs(r.forecast_units - r.actual_units) for r in rows) < sum(abs(r.previous_units - r.actual_units) for r in rows)


def _changes(spark, rows):
    """Invented log entries (change_id, op, order_id, quantity, day)."""
    full = [(i, op, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), order, 1, 5, n, None, "PENDING") for i, op, order, n, day in rows]
    return spark.createDataFrame(full, schemas.ORDER_CHANGES)


def test_forecast_weighs_periods_since_the_first_order(spark):
    log = _changes(spark, [(1, "I", 1, 4, 0), (2, "I", 2, 2, 28), (3, "I", 3, 9, 56), (4, "I", 4, 1, 83), (5, "U", 4, 7, 83)])
    (row,) = order_log.restock_forecast(log).collect()
    assert (row.previous_units, row.actual_units) == (2, 10)
    assert row.forecast_units == pytest.approx((2 + 0.8 * 4) / 1.8)
    assert order_log.next_restock(log).first().forecast_units == pytest.approx((10 + 0.8 * 2 + 0.64 * 4) / 2.44)
