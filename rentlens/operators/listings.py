"""Extracted adverts to validated listings, plus listing-store maintenance.

Validation runs in a fixed order and the first failure decides the
``reject_reason``: price, zip, rooms, then address, city and canton.
Valid plus rejected rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.text import (blank_to_null, dmy_date_or_null, int_or_null,
                                     is_four_digits, present)
from rentlens.functions.urls import host
from rentlens.operators.groups import linked_groups

LISTING_COLUMNS = ("url", "address", "zip", "city", "canton", "price_chf", "rooms",
                   "area_m2", "floor", "utilities_chf", "date_available",
                   "date_scraped", "date_last_seen")
RAW_TEXT_FIELDS = ("address", "zip_code", "city", "canton", "rooms", "area_m2",
                   "price_chf", "date_available", "floor", "utilities_chf", "url")
REJECT_REASONS = ("bad_price", "bad_zip", "no_rooms", "no_address", "no_city", "no_canton")


def reject_reason(df: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: the first failed check, null for a valid row."""
    reason = (F.when(int_or_null("price_chf").isNull(), F.lit("bad_price"))
              .when(~is_four_digits("zip_code"), F.lit("bad_zip"))
              .when(~present("rooms"), F.lit("no_rooms"))
              .when(~present("address"), F.lit("no_address"))
              .when(~present("city"), F.lit("no_city"))
              .when(~present("canton"), F.lit("no_canton")))
    return df.withColumn("reject_reason", reason)


def clean_fields(df: DataFrame) -> DataFrame:
    """Typed optional fields: integers or null, '' floor as null, parsed date."""
    return df.withColumns({
        "price_chf": int_or_null("price_chf"),
        "area_m2": int_or_null("area_m2"),
        "utilities_chf": int_or_null("utilities_chf"),
        "floor": blank_to_null("floor"),
        "date_available": dmy_date_or_null("date_available"),
    })


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejected raw rows with reason). Both come from one
    projection; persist ``raw`` first when both sides are written."""
    checked = reject_reason(raw)
    valid = (clean_fields(checked.where(F.col("reject_reason").isNull()))
             .withColumnRenamed("zip_code", "zip")
             .drop("reject_reason"))
    rejects = checked.where(F.col("reject_reason").isNotNull())
    return valid, rejects


def validate_listings(raw: DataFrame) -> DataFrame:
    """Valid rows of ``raw`` in listing form, keeping ``item_id``."""
    valid, _ = split_valid(raw)
    return valid.select("item_id", "url", "address", "zip", "city", "canton", "price_chf",
                        "rooms", "area_m2", "floor", "utilities_chf", "date_available",
                        "date_scraped", "date_last_seen")


def listing_rejects(raw: DataFrame) -> DataFrame:
    _, rejects = split_valid(raw)
    return rejects.select("item_id", "site", "url", "address", "zip_code", "city", "canton",
                          "rooms", "price_chf", "reject_reason")


def outcome_counts(raw: DataFrame) -> DataFrame:
    """Rows per site and outcome ('valid' or the reject reason)."""
    return (reject_reason(raw)
            .groupBy("site", F.coalesce("reject_reason", F.lit("valid")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


def new_urls(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct extracted URLs not yet stored, with their smallest item_id."""
    return (raw.groupBy("url").agg(F.min("item_id").alias("first_item_id"))
            .join(listings.select("url"), "url", "left_anti"))


def new_listings(valid: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per valid URL not in the store: the earliest fetched row,
    ties to the smallest item_id. Written as an aggregate over a struct so
    a URL extracted very often is still combined map-side."""
    fresh = valid.join(listings.select("url"), "url", "left_anti")
    cols = [c for c in LISTING_COLUMNS if c != "url"]
    first = F.min(F.struct("fetched_at", "item_id", *cols)).alias("w")
    return (fresh.groupBy("url").agg(first)
            .select("url", *[F.col(f"w.{c}").alias(c) for c in cols]))


def dedupe_store(listings: DataFrame) -> DataFrame:
    """One row per URL: smallest date_scraped, greatest date_last_seen and the
    number of copies; other columns from the row with the smallest date_scraped."""
    rest = [c for c in LISTING_COLUMNS if c not in ("url", "date_scraped", "date_last_seen")]
    return (listings.groupBy("url")
            .agg(F.min(F.struct("date_scraped", *rest)).alias("w"),
                 F.max("date_last_seen").alias("date_last_seen"),
                 F.count(F.lit(1)).alias("copies"))
            .select("url", *[F.col(f"w.{c}").alias(c) for c in rest],
                    F.col("w.date_scraped").alias("date_scraped"),
                    "date_last_seen", "copies"))


def days_on_market(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("url")
            .agg(F.min("date_scraped").alias("first_seen"),
                 F.max("date_last_seen").alias("last_seen"))
            .withColumn("days", (F.datediff("last_seen", "first_seen") + 1).cast("int")))


def stale_listings(listings: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    as_of_c = F.lit(as_of).cast("date")
    return (listings.groupBy("url").agg(F.max("date_last_seen").alias("date_last_seen"))
            .where(F.col("date_last_seen") <= F.date_sub(as_of_c, days))
            .withColumn("days_unseen", F.datediff(as_of_c, "date_last_seen").cast("int")))


def store_consistency(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """URLs found in only one of the two stores, with their row count there."""
    lc = listings.groupBy("url").agg(F.count(F.lit(1)).alias("l_rows"))
    pc = prices.groupBy("url").agg(F.count(F.lit(1)).alias("p_rows"))
    both = lc.join(pc, "url", "full_outer")
    return (both.where(F.col("l_rows").isNull() | F.col("p_rows").isNull())
            .select("url",
                    F.when(F.col("l_rows").isNull(), F.lit("price_without_listing"))
                    .otherwise(F.lit("listing_without_price")).alias("problem"),
                    F.coalesce("p_rows", "l_rows").alias("rows")))


def rent_stats(listings: DataFrame) -> DataFrame:
    counted = listings.select("canton", "url", "price_chf").distinct()
    return (counted.groupBy("canton")
            .agg(F.countDistinct("url").alias("adverts"),
                 F.min("price_chf").alias("min_rent"),
                 F.max("price_chf").alias("max_rent"),
                 F.avg("price_chf").alias("avg_rent")))


def median_rent(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per canton; rank error at most n / accuracy."""
    counted = listings.select("canton", "url", "price_chf").distinct()
    return (counted.groupBy("canton")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("price_chf", 0.5, accuracy).alias("median_rent")))


def rent_per_m2(listings: DataFrame) -> DataFrame:
    counted = (listings.where((F.col("price_chf") > 0) & (F.col("area_m2") > 0))
               .select("canton", "rooms", "url", "price_chf", "area_m2").distinct())
    return (counted.groupBy("canton", "rooms")
            .agg(F.count(F.lit(1)).alias("adverts"),
                 F.avg(F.col("price_chf") / F.col("area_m2")).alias("chf_per_m2")))


def new_per_day(listings: DataFrame) -> DataFrame:
    first = listings.groupBy("url").agg(F.min("date_scraped").alias("date"))
    return (first.groupBy("date", host("url").alias("host"))
            .agg(F.count(F.lit(1)).alias("adverts")))


def new_listing_rent_index(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Asking rents of adverts first stored each month, per canton: the number
    of new adverts, their approximate median first price (rank error at most
    n / accuracy) and mean. Each URL counts once, in the month of its first
    date_scraped, with the price of that first row; zero prices are left out."""
    first = (listings.groupBy("url")
             .agg(F.min(F.struct("date_scraped", "price_chf", "canton")).alias("f"))
             .select("url", "f.date_scraped", "f.price_chf", "f.canton")
             .where(F.col("price_chf") > 0))
    return (first.groupBy("canton", F.trunc("date_scraped", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("adverts"),
                 F.percentile_approx("price_chf", 0.5, accuracy).alias("median_rent"),
                 F.avg("price_chf").alias("avg_rent")))


def flat_place(address: str = "address") -> Column:
    """An address without white space and case, to compare flats by."""
    return F.regexp_replace(F.lower(address), r"(?U)\s+", "")


def flat_register(listings: DataFrame) -> DataFrame:
    """Every advert (URL without its query) with the flat it offers: the smallest
    advert of that flat, and how many there are. Rows that agree in address, zip
    and rooms offer one flat, and so do adverts connected by such rows. A row
    without one of the three says nothing about its flat."""
    rows = listings.select(F.substring_index("url", "?", 1).alias("name"), F.when(
        F.col("address").isNotNull() & F.col("zip").isNotNull() & F.col("rooms").isNotNull(),
        F.struct(flat_place().alias("place"), "zip", "rooms")).alias("trait"))
    rows = rows.withColumn("trait", F.coalesce("trait", F.struct(
        F.lit("").alias("place"), F.lit("").alias("zip"), F.col("name").alias("rooms")))).distinct()
    flats = linked_groups(rows)
    sizes = flats.groupBy("first").agg(F.count(F.lit(1)).alias("adverts"))
    return flats.join(sizes, "first").select(
        F.col("name").alias("advert"), F.col("first").alias("flat"), "adverts")


def offer_by_day(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per canton and day: adverts on offer, those first seen that day, those with
    a price and the exact median of these prices.

    No advert is repeated for each of its days. Adverts are counted where they
    begin and end to have a price, and running totals per canton and price give
    the days between, so the work after that depends on the calendar and the
    number of different prices only."""
    adverts = listings.groupBy("url").agg(
        F.min("canton").alias("canton"), F.min("date_scraped").alias("first"),
        F.max("date_last_seen").alias("last"))
    log = prices.groupBy("url", "date").agg(F.max_by("price_chf", "seq").alias("price"))
    until = F.lead("date").over(Window.partitionBy("url").orderBy("date"))
    priced = (log.withColumn("until", until).join(adverts, "url").select(
        "canton", "price", F.greatest("date", "first").alias("begin"),
        F.least(F.date_sub("until", 1), "last").alias("end")).where("begin <= end"))

    def daily(spans: DataFrame, *keys: str) -> DataFrame:
        """``n`` spans (begin, end) on each day that has any, by ``keys``."""
        steps = F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("step")),
                        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("step")))
        order = Window.partitionBy(*keys).orderBy("day")
        totals = (spans.select(*keys, F.inline(steps)).groupBy(*keys, "day")
                  .agg(F.sum("step").alias("step"))
                  .select(*keys, "day", F.sum("step").over(order).alias("n"),
                          F.date_sub(F.lead("day").over(order), 1).alias("to")))
        return totals.where("n > 0").select(*keys, "n", F.explode(F.sequence("day", "to")).alias("day"))

    offer = daily(adverts.select("canton", F.col("first").alias("begin"), F.col("last").alias("end"))
                  .where("begin <= end"), "canton")
    new = adverts.groupBy("canton", F.col("first").alias("day")).agg(F.count(F.lit(1)).alias("new"))
    rents = daily(priced, "canton", "price").groupBy("canton", "day").agg(
        F.sum("n").alias("priced"), F.percentile("price", 0.5, F.col("n")).alias("median_price"))
    none = F.lit(0).cast("bigint")
    return (offer.join(new, ["canton", "day"], "left").join(rents, ["canton", "day"], "left").select(
        "canton", "day", F.col("n").alias("adverts"), F.coalesce("new", none).alias("new_adverts"),
        F.coalesce("priced", none).alias("priced"), "median_price"))


def relisted_adverts(listings: DataFrame, gone: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Adverts that disappeared and the first later advert of the same flat.

    An advert disappeared if it was last seen ``days`` or more before ``as_of``
    or its URL, cut at the query, is among ``gone`` (key). Flats are told apart
    by address (case and white space aside), zip and rooms.

    Only the smallest new URL per flat and day can succeed another advert, and
    adverts last seen on one day share their successor, so the ordered pass sees
    at most two rows per flat and day, however many adverts a flat has."""
    key = F.substring_index("url", "?", 1)
    rows = listings.select(key.alias("key"), flat_place().alias("place"), "zip", "rooms",
                           "date_scraped", "date_last_seen")
    adverts = rows.groupBy("key").agg(F.min("date_scraped").alias("first_seen"),
                                      F.max("date_last_seen").alias("last_seen"))
    flat = ["place", "zip", "rooms"]
    offers = rows.select("key", *flat).dropna().distinct().join(adverts, "key")
    old = (adverts.join(gone.select("key", F.lit(True).alias("_gone")), "key", "left")
           .where((F.col("last_seen") <= F.date_sub(F.lit(as_of).cast("date"), days))
                  | F.col("_gone")).select("key"))
    lost = offers.join(old, "key", "left_semi")
    new = F.struct(F.col("first_seen").alias("day"), F.col("key").alias("url"))
    events = (offers.groupBy(*flat, F.col("first_seen").alias("day")).agg(F.min(new).alias("new"))
              .unionByName(lost.select(*flat, F.col("last_seen").alias("day")).distinct()
                           .withColumn("new", F.lit(None)), allowMissingColumns=True))
    later = (Window.partitionBy(*flat).orderBy(-F.unix_date("day"))
             .rangeBetween(Window.unboundedPreceding, -1))
    successors = (events.withColumn("next", F.min("new").over(later))
                  .where("new IS NULL AND next IS NOT NULL")
                  .select(*flat, F.col("day").alias("last_seen"), "next"))
    return (lost.join(successors, [*flat, "last_seen"]).groupBy("key", "last_seen")
            .agg(F.min("next").alias("next"))
            .select(F.col("key").alias("old_url"), "last_seen", F.col("next.url").alias("new_url"),
                    F.col("next.day").alias("relisted_on")))
