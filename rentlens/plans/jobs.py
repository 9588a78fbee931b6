"""End-to-end jobs that write to an append store (see :mod:`rentlens.sources.store`).

Each job run has a ``run_id``; a rerun of the same id replaces its own
output and a run becomes visible only after its commit marker, so a job
that stops half-way and is started again writes nothing twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import frontier as U
from rentlens.operators import history as H
from rentlens.operators.extract import extract_prices
from rentlens.sources import prices as P
from rentlens.sources import store as S
from rentlens.streaming.jobs import (FRONTIER_SCHEMA, LISTING_SCHEMA, SIGHTING_SCHEMA,
                                     ingest_batch)

REJECT_SCHEMA = "seq bigint, url string, date date, price_chf string, reason string"
CHECKED_SCHEMA = "seq bigint"
CHECKED_PAGE_SCHEMA = "page_id bigint"
PAGE_PRICE_SCHEMA = "page_id bigint, url string, date date, price_chf bigint"
EPOCH = datetime.date(1970, 1, 1)


def _check(spark: SparkSession, candidates: DataFrame, prices: DataFrame, store: str,
           run: str, note: str) -> None:
    """Log the changes among ``candidates`` and keep the rejects. Observations
    that an earlier finished run has checked are left out."""
    checked = S.read_runs(spark, store, "checked", CHECKED_SCHEMA, run)
    cand = candidates.join(checked, "seq", "left_anti").persist()
    history = P.stored_prices(spark, prices, store, run)
    valid = H.parse_prices(cand).select("url", "date", "price_chf", "seq")
    changes = H.log_price_changes(valid, P.latest_stored(history))
    S.write_run(P.number_changes(changes, history, cand), store, "prices", run)
    S.write_run(H.price_check_rejects(cand, history), store, "price_rejects", run)
    S.write_run(cand.select("seq"), store, "checked", run)
    S.commit_run(spark, store, run, note=note)
    cand.unpersist()


def run_ingest_listings(spark: SparkSession, raw: DataFrame, listings: DataFrame,
                        prices: DataFrame, store: str, run_id: int) -> None:
    """Validate extracted adverts; store new ones with a first price, keep rejects."""
    ingest_batch(spark, raw, listings, prices, store, S.run_name("ingest_listings", run_id))


def run_check_prices(spark: SparkSession, observations: DataFrame, listings: DataFrame,
                     prices: DataFrame, store: str, run_id: int, as_of: str) -> None:
    """The price check of ``as_of``: append changes to the log and write
    rejects ('bad_price', 'no_history'), then commit the run."""
    _check(spark, H.price_check_candidates(observations, listings, as_of), prices, store,
           S.run_name("check_prices", run_id), as_of)


def run_check_price_pages(spark: SparkSession, pages: DataFrame, listings: DataFrame,
                          prices: DataFrame, store: str, run_id: int, as_of: str) -> None:
    """Log the price changes found on fetched price-check pages, in the order of
    their fetches, and write rejects. Pages that an earlier finished run has
    checked are left out. Logged rows also keep their ``page_id``."""
    run = S.run_name("check_price_pages", run_id)
    checked = S.read_runs(spark, store, "checked_pages", CHECKED_PAGE_SCHEMA, run)
    # Kept, because numbering reads its input twice and pages are slow to read.
    found = (H.of_active_urls(extract_prices(pages, "fetched_at"), listings, as_of)
             .join(checked, "page_id", "left_anti").persist())
    history = P.stored_prices(spark, prices, store, run)
    cand = S.with_sequence(found, P.last_number(history), ["fetched_at", "page_id"])
    valid = H.parse_prices(cand).select("url", "date", "price_chf", "seq")
    changes = (H.log_price_changes(valid, P.latest_stored(history))
               .join(cand.select("seq", "page_id"), "seq"))
    S.write_run(changes, store, "prices", run)
    S.write_run(H.price_check_rejects(cand, history), store, "price_rejects", run)
    S.write_run(cand.select("page_id"), store, "checked_pages", run)
    S.commit_run(spark, store, run, note=as_of)
    found.unpersist()


def run_backfill(spark: SparkSession, observations: DataFrame, listings: DataFrame,
                 prices: DataFrame, store: str, days_at_once: int = 100) -> list[str]:
    """Run the daily price check for every observation day in date order.

    Day D checks the observations dated D whose URL is active on D against the
    log including all earlier days. ``days_at_once`` days are settled in one
    ordered pass, which gives the same rows as one job a day, and are then
    recorded as finished. A restart resumes after the last finished day. Returns
    the days that were run; there is one row per date, bounded by the calendar."""
    days = [r.date for r in observations.select("date").distinct().orderBy("date").collect()]
    done = S.last_note(spark, store, "backfill")
    days = [d for d in days if done is None or str(d) > done]
    for at in range(0, len(days), days_at_once):
        span = days[at:at + days_at_once]
        run = S.run_name("backfill", (span[0] - EPOCH).days)
        checked = S.read_runs(spark, store, "checked", CHECKED_SCHEMA, run)
        cand = (H.backfill_candidates(observations.where(F.col("date").between(span[0], span[-1])),
                                      listings).join(checked, "seq", "left_anti").persist())
        history = P.stored_prices(spark, prices, store, run)
        changes = H.log_price_changes(H.parse_prices(cand), P.latest_stored(history),
                                      date_first=True)
        # By day first: a late row of an earlier day was appended on that day.
        read = changes.withColumn("observation_seq", F.col("seq")).drop("seq").persist()
        numbered = S.with_sequence(read, P.last_number(history), ["date", "observation_seq"])
        S.write_run(numbered, store, "prices", run)
        S.write_run(H.price_check_rejects(cand, history), store, "price_rejects", run)
        S.write_run(cand.select("seq"), store, "checked", run)
        S.commit_run(spark, store, run, note=str(span[-1]))
        cand.unpersist()
        read.unpersist()
    return [str(d) for d in days]


def run_plan_frontier(spark: SparkSession, pages: DataFrame, listings: DataFrame,
                      store: str, run_id: int) -> None:
    """One crawl round: write the frontier and the sightings that move
    stored adverts' last-seen dates (applied on read by :func:`listings_view`)."""
    run = S.run_name("plan_frontier", run_id)
    S.write_run(U.plan_frontier(pages, listings), store, "frontier", run)
    S.write_run(U.sightings(pages), store, "sightings", run)
    S.commit_run(spark, store, run)


def listings_view(spark: SparkSession, listings: DataFrame, store: str) -> DataFrame:
    """Listings with every committed sighting applied to date_last_seen."""
    return U.touch_last_seen(listings, S.read_runs(spark, store, "sightings", SIGHTING_SCHEMA))


def frontier_view(spark: SparkSession, store: str) -> DataFrame:
    return S.read_runs(spark, store, "frontier", FRONTIER_SCHEMA)
