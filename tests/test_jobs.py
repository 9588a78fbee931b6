"""Store-writing jobs: reruns write nothing twice, restarts resume, and the
results equal the one-pass queries."""

import os

from rentlens.operators import history as H
from rentlens.plans import jobs, prices
from rentlens.sources import prices as P
from rentlens.sources import store as S
from rentlens.sources.tables import read_table


def _tables(spark, folder):
    return (read_table(spark, folder, "price_observations"),
            read_table(spark, folder, "listings"), read_table(spark, folder, "price_history"))


def test_check_prices_job_is_idempotent(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    obs, listings, history = _tables(spark, folder)
    for _ in range(2):
        jobs.run_check_prices(spark, obs, listings, history, scratch, 1, "2024-05-31")
    got = P.checked_prices(spark, scratch)
    expected = prices.check_prices(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    rejects = S.read_runs(spark, scratch, "price_rejects", jobs.REJECT_SCHEMA)
    assert rejects.count() == prices.price_check_rejects(spark, folder).count()


def test_backfill_job_equals_one_pass_and_resumes(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    obs, listings, history = _tables(spark, folder)
    span = obs.where("date < date'2024-03-15'")
    ran = jobs.run_backfill(spark, span.where("date < date'2024-03-08'"), listings, history,
                            scratch)
    assert ran
    rest = jobs.run_backfill(spark, span, listings, history, scratch)
    assert rest and set(ran).isdisjoint(rest)
    assert jobs.run_backfill(spark, span, listings, history, scratch) == []
    got = P.checked_prices(spark, scratch)
    expected = H.backfill_changes(span, listings, history)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_plan_frontier_job_applies_sightings_on_read(spark, sf01, scratch):
    from rentlens.plans import crawl
    pages, listings = read_table(spark, sf01, "crawl_pages"), read_table(spark, sf01, "listings")
    for _ in range(2):
        jobs.run_plan_frontier(spark, pages, listings, scratch, 0)
    assert jobs.frontier_view(spark, scratch).count() == crawl.plan_frontier(spark, sf01).count()
    view = sorted(map(tuple, jobs.listings_view(spark, listings, scratch).collect()))
    assert view == sorted(map(tuple, crawl.touch_last_seen(spark, sf01).collect()))
