"""The whole daily routine on one store: sightings, new adverts, price checks.

``run_days`` brings a store up to date with all days that it has not finished.
It serves a daily job, a catch-up after a stop and a rebuild from the page
archive alike: days are settled in spans, each span is written as one run, and
its last day is recorded with it.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import frontier as U
from rentlens.operators import history as H
from rentlens.operators.daily import replay_days
from rentlens.operators.extract import extract_listings, extract_prices
from rentlens.plans.jobs import EPOCH
from rentlens.session import run_dir
from rentlens.sources import prices as P
from rentlens.sources import store as S
from rentlens.sources.tables import read_table
from rentlens.streaming.jobs import LISTING_SCHEMA, SIGHTING_SCHEMA

JOB = "daily"


def stored_listings(spark: SparkSession, store: str, other_than: str | None = None) -> DataFrame:
    """All stored adverts with their latest sighting."""
    return U.touch_last_seen(S.read_runs(spark, store, "listings", LISTING_SCHEMA, other_than),
                             S.read_runs(spark, store, "sightings", SIGHTING_SCHEMA, other_than))


def whole_store(spark: SparkSession, store: str) -> DataFrame:
    """Every stored advert and price as one table; ``table_name`` tells them apart."""
    listings = stored_listings(spark, store).withColumn("table_name", F.lit("listings"))
    prices = S.read_runs(spark, store, "prices", P.PRICE_SCHEMA).withColumn(
        "table_name", F.lit("price_history"))
    columns = [c.split()[0] for c in LISTING_SCHEMA.split(", ")]
    return listings.unionByName(prices, allowMissingColumns=True).select(
        "table_name", *columns, "date", "seq")


def run_days(spark: SparkSession, seen: DataFrame, raw: DataFrame, observations: DataFrame,
             store: str, days_at_once: int = 100) -> list[str]:
    """Run the routine for every day after the last finished one; return the days.

    ``seen`` (url, date) are adverts linked on result pages, ``raw`` extracted
    adverts, ``observations`` prices read from advert pages; their dates say on
    which day each row comes in. The result does not depend on ``days_at_once``."""
    inputs = (seen.select("date"), raw.select(F.col("date_scraped").alias("date")),
              observations.select("date"))
    dates = reduce(DataFrame.union, inputs).where("date IS NOT NULL").distinct()
    days: list[datetime.date] = sorted(r.date for r in dates.collect())
    done = S.last_note(spark, store, JOB)
    days = [d for d in days if done is None or str(d) > done]
    empty = spark.createDataFrame([], P.PRICE_SCHEMA)
    for at in range(0, len(days), days_at_once):
        first, last = days[at], days[min(at + days_at_once, len(days)) - 1]
        run = S.run_name(JOB, (first - EPOCH).days)
        history = P.stored_prices(spark, empty, store, run).persist()
        stored = stored_listings(spark, store, run).persist()
        span = replay_days(
            seen.where(F.col("date").between(first, last)),
            raw.where(F.col("date_scraped").between(first, last)),
            observations.where(F.col("date").between(first, last)), stored, H.latest_price(history))
        # Every other result builds on the new adverts, and numbering reads twice.
        fresh, new = span.listings.persist(), span.prices.drop("day").persist()
        numbered = S.with_sequence(new, P.last_number(history), ["date", "observation_seq", "url"])
        S.write_run(span.listings.drop("day"), store, "listings", run)
        S.write_run(span.rejects.drop("day"), store, "rejects", run)
        S.write_run(span.sightings.drop("day"), store, "sightings", run)
        S.write_run(numbered, store, "prices", run)
        S.write_run(span.price_rejects.drop("day"), store, "price_rejects", run)
        S.commit_run(spark, store, run, note=str(last))
        for df in (history, stored, fresh, new):
            df.unpersist()
    return [str(d) for d in days]


def run_daily_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Run all days of the crawl on an empty store; return every price that was
    appended, with its observation's ``seq`` (null for an advert's first price)."""
    store = run_dir(spark, "daily-crawl")
    seen = U.sightings(read_table(spark, folder, "crawl_pages")).persist()
    run_days(spark, seen, read_table(spark, folder, "raw_listings"),
             read_table(spark, folder, "price_observations"), store)
    seen.unpersist()
    return S.read_runs(spark, store, "prices", P.LOG_SCHEMA).select(
        "url", "date", "price_chf", "observation_seq")


def rebuild_store(spark: SparkSession, pages: DataFrame, store: str,
                  days_at_once: int = 100) -> list[str]:
    """Rebuild listings, sightings and prices in ``store`` from archived pages.

    Extraction rules that have changed since then apply to all pages. What is read
    from the pages is written to the shared scratch folder first. A second call goes
    on after the last finished day."""
    read = run_dir(spark, "read-pages")
    U.sightings(pages).write.parquet(f"{read}/seen")
    extract_listings(pages).withColumnRenamed("page_id", "item_id").write.parquet(f"{read}/adverts")
    extract_prices(pages, "fetched_at").write.parquet(f"{read}/prices")
    seen, raw, prices = (spark.read.parquet(f"{read}/{t}") for t in ("seen", "adverts", "prices"))
    # Prices of a day count in the order of their fetches.
    observations = S.with_sequence(prices, 0, ["fetched_at", "page_id"])
    return run_days(spark, seen, raw, observations.drop("page_id"), store, days_at_once)


def rebuild_store_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The store as rebuilt from all archived pages: every advert with its dates,
    its first and current price and the number of price changes."""
    store = run_dir(spark, "rebuilt-store")
    rebuild_store(spark, read_table(spark, folder, "crawl_pages"), store)
    at = F.struct("date", "seq", "price_chf")
    course = S.read_runs(spark, store, "prices", P.PRICE_SCHEMA).groupBy("url").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    return stored_listings(spark, store).drop("price_chf").join(course, "url", "left").select(
        "url", "address", "zip", "city", "canton", "rooms", "area_m2", "date_scraped",
        "date_last_seen", F.col("first.price_chf").alias("first_price"),
        F.col("last.price_chf").alias("current_price"), (F.col("n") - 1).alias("price_changes"))
