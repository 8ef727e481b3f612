"""Plan checks: jobs stay inside the JVM (no Python UDF nodes) and read only the columns they use."""

import pytest

from tessera.plans import shop, show

JOBS = [
    (shop, "monthly_best_sellers"), (shop, "line_discounts"), (shop, "price_baskets_compound"),
    (shop, "stock_check"), (shop, "low_stock_products"), (show, "friend_topic_weights"),
    (show, "similar_episodes"), (show, "weighted_similar_episodes"), (show, "cowriter_topic_pairs"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_evaluation(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(shop.monthly_best_sellers(spark, sf0001))
    assert "PushedFilters: [IsNotNull(orderdate), GreaterThanOrEqual(orderdate,2025-12-01)" in plan
    assert "ReadSchema: struct<orderlineid:int,orderid:bigint,prod_id:bigint,quantity:bigint,orderdate:date>" in plan


def test_episode_jobs_read_only_what_they_need(spark, sf0001):
    plan = _plan(show.episode_lookup(spark, sf0001))
    assert "PushedFilters: [In(episode_id, [6,7])]" in plan
    assert "director" not in plan and "rating" not in plan
    assert "ReadSchema: struct<episode_id:bigint>" in _plan(show.episode_count(spark, sf0001))
