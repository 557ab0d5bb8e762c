"""The physical plans keep their intended shape: pruned scans, pushed filters, partial
aggregation before the shuffle, top-k without a full sort."""

from laketrail.plans import coins, shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_coin_top_price_reads_three_columns_and_uses_top_k(spark, sf001):
    plan = _plan(coins.top_coins_by_price_query(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<name:string,symbol:string,price:double>" in plan


def test_supply_ranking_aggregates_partially_before_the_exchange(spark, sf001):
    df = coins.supply_by_coin_query(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<name:string,circulating_supply:double>" in plan


def test_join_keys_are_pushed_to_both_scans(spark, sf001):
    plan = _plan(shop.sales_by_customer_query(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert "ReadSchema: struct<customer_id:bigint,total:decimal(10,2)>" in plan
