"""Plan shape: Python runs only where pages, links or the sequential price
rule need it; scans read only the columns a query uses; windows are
partitioned; filters reach the Parquet scan."""

import re

import pytest

from rentlens.operators.frontier import plan_frontier
from rentlens.plans import campaign, crawl, listings, prices
from rentlens.sources.tables import read_table

PYTHON_NODE = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")

NO_PYTHON = [
    prices.latest_price, prices.price_changes, prices.compact_price_history,
    prices.price_change_events, prices.price_drop_alerts, prices.heavy_hitter_urls,
    prices.observation_lag, prices.price_check_rejects, listings.validate_listings,
    listings.ingest_listings, listings.dedupe_stored_listings, listings.rent_stats_by_canton,
    listings.price_change_rate_by_canton_month, campaign.recode_campaign,
    campaign.campaign_checks, campaign.campaign_quarantine, crawl.latest_page_per_url,
    crawl.gone_listings,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", NO_PYTHON, ids=lambda f: f.__name__)
def test_no_python_and_partitioned_windows(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    assert not PYTHON_NODE.search(plan)
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without partitioning"


def test_scan_prunes_columns_and_pushes_filters(spark, sf01):
    plan = _plan(prices.active_urls(spark, sf01))
    assert "ReadSchema: struct<url:string,date_last_seen:date>" in plan
    assert "GreaterThan(date_last_seen,2024-05-24)" in plan
    plan = _plan(crawl.extract_page_prices(spark, sf01))
    assert "EqualTo(kind,price)" in plan and "EqualTo(status,200)" in plan


def test_python_only_in_page_and_price_steps(spark, sf01):
    # Without hot URLs the price log is one clustered walk; with them the
    # chunks are walked eagerly into a checkpoint that the plan reads.
    assert "MapInPandas" in _plan(prices.replay_price_history(spark, sf01))
    assert not PYTHON_NODE.search(_plan(prices.backfill_price_checks(spark, sf01)))
    spark.conf.set("spark.rentlens.priceLog.chunkRows", "200")
    try:
        assert "ExistingRDD" in _plan(prices.replay_price_history(spark, sf01))
    finally:
        spark.conf.unset("spark.rentlens.priceLog.chunkRows")
    pages, stored = read_table(spark, sf01, "crawl_pages"), read_table(spark, sf01, "listings")
    plan = _plan(plan_frontier(pages, stored))
    assert plan.count("MapInPandas") == 1          # pages tidied once
    assert plan.count("FileScan parquet") == 2     # pages and listings, each read once
