"""Many days of the crawl routine settled in one ordered pass.

On each day stored adverts seen on result pages are refreshed, then new adverts
are stored with a first price, then the prices read that day are checked. Every
rule looks back only, along one advert, so the days need not run one by one:

* a URL is stored by its first day with a valid row;
* an advert's last-seen date on a day is a running maximum over its days;
* prices of a URL in order of (day, first price before observations, order
  read) are logged where they differ from the one before.

Per-advert windows hold one row per day at most, so an advert with very many
pages or observations is combined before it moves.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.text import int_or_null
from rentlens.functions.urls import strip_query
from rentlens.operators import history as H
from rentlens.operators import listings as L

DAYS_ACTIVE = 7
START = datetime.date(1900, 1, 1)     # of what the store held before
BEFORE_ALL = -(1 << 63)


@dataclass
class Days:
    """What some days add to the store, each row with its ``day``."""

    listings: DataFrame
    rejects: DataFrame
    sightings: DataFrame
    prices: DataFrame           # observation_seq is null for first prices
    price_rejects: DataFrame


def new_adverts(raw: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new listings, rejected rows) of extracted adverts, by the day they came in.
    On its first day with a valid row a URL takes the row fetched first."""
    valid, rejects = L.split_valid(raw)
    cols = [c for c in L.LISTING_COLUMNS if c != "url"]
    first = F.min(F.struct("date_scraped", "fetched_at", "item_id",
                           *[c for c in cols if c != "date_scraped"]))
    fresh = (valid.join(stored.select("url"), "url", "left_anti").groupBy("url")
             .agg(first.alias("w"))
             .select("url", *[F.col(f"w.{c}").alias(c) for c in cols],
                     F.col("w.date_scraped").alias("day")))
    return fresh, rejects.withColumn("day", F.col("date_scraped"))


def seen_adverts(seen: DataFrame, stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Sightings (url, date) of adverts that were stored on an earlier day."""
    since = (stored.select("url").distinct().withColumn("since", F.lit(START))
             .union(fresh.select("url", "day")))
    return (seen.join(since, "url").where(F.col("date") > F.col("since"))
            .select("url", "date", F.col("date").alias("day")))


def active_on(asked: DataFrame, stored: DataFrame, fresh: DataFrame,
              seen: DataFrame) -> DataFrame:
    """The rows of ``asked`` (url, date) whose advert was last seen less than
    seven days before that date, as known at its end. URLs have no query."""
    key = strip_query("url").alias("url")
    marks = (stored.select(key, F.lit(START).alias("date"), F.col("date_last_seen").alias("last"))
             .union(fresh.select(key, "day", "date_last_seen"))
             .union(seen.select(key, "date", "date")))
    days = (marks.withColumn("asked", F.lit(False))
            .unionByName(asked.select("url", "date", F.lit(None).cast("date").alias("last"),
                                      F.lit(True).alias("asked")))
            .groupBy("url", "date").agg(F.max("last").alias("last"), F.max("asked").alias("asked")))
    so_far = Window.partitionBy("url").orderBy("date")
    return (days.withColumn("last", F.max("last").over(so_far))
            .where(F.col("asked") & (F.col("last") > F.date_sub("date", DAYS_ACTIVE)))
            .select("url", "date"))


def checked_prices(candidates: DataFrame, fresh: DataFrame, latest: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """(appended prices, rejected candidates). ``latest`` holds the stored price
    of each URL; new adverts bring their first price, which is appended too."""
    firsts = fresh.select("url", F.col("day").alias("date"), "price_chf")
    known = (latest.select("url", F.lit(START).alias("date"), "price_chf").union(firsts)
             .withColumn("seq", F.lit(BEFORE_ALL)))
    since = known.groupBy("url").agg(F.min("date").alias("since"))
    read = (candidates.withColumn("price", int_or_null("price_chf"))
            .join(since, "url", "left"))
    reason = (F.when(F.col("price").isNull(), F.lit("bad_price"))
              .when(F.col("since").isNull() | (F.col("date") < F.col("since")), F.lit("no_history")))
    read = read.withColumn("reason", reason)
    walk = H.with_previous_price(known.unionByName(read.where("reason IS NULL").select(
        "url", "date", F.col("price").alias("price_chf"), "seq")))
    changes = walk.where((F.col("seq") > BEFORE_ALL) & (F.col("price_chf") != F.col("old_price")))
    appended = (firsts.withColumn("observation_seq", F.lit(None).cast("bigint"))
                .union(changes.select("url", "date", "price_chf", "seq")))
    rejects = read.where("reason IS NOT NULL").select("seq", "url", "date", "price_chf", "reason")
    return (appended.withColumn("day", F.col("date")), rejects.withColumn("day", F.col("date")))


def replay_days(seen: DataFrame, raw: DataFrame, observations: DataFrame, stored: DataFrame,
                latest: DataFrame) -> Days:
    """What the days of the given rows add to a store with the adverts ``stored``
    and the ``latest`` price of each URL.

    ``seen`` (url, date) are adverts linked on result pages, ``raw`` extracted
    adverts and ``observations`` prices read from pages (seq, url, date,
    price_chf), in the order of ``seq`` within a day."""
    fresh, rejects = new_adverts(raw, stored)
    sightings = seen_adverts(seen, stored, fresh)
    read = H.dedupe_by_seq(observations).select("seq", "url", "date", "price_chf")
    active = active_on(read.select("url", "date").distinct(), stored, fresh, sightings)
    prices, price_rejects = checked_prices(read.join(active, ["url", "date"]), fresh, latest)
    return Days(fresh, rejects, sightings, prices, price_rejects)
