"""Named queries over extracted adverts and the listing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions.text import blank_to_null, dmy_date_or_null, int_or_null
from rentlens.operators import history as H
from rentlens.operators import listings as L
from rentlens.plans import jobs
from rentlens.plans.sql import dmy_date, host, int_text
from rentlens.session import run_dir
from rentlens.sources import store as S
from rentlens.sources.tables import read_table


def _raw(spark, folder):
    return read_table(spark, folder, "raw_listings")


def _listings(spark, folder):
    return read_table(spark, folder, "listings")


# Validity of a raw row in SQL, in check order (see operators.listings).
_REASON_SQL = f"""CASE
  WHEN {int_text('price_chf')} IS NULL THEN 'bad_price'
  WHEN zip_code IS NULL OR NOT regexp_matches(zip_code, '^\\p{{Nd}}{{4}}$') THEN 'bad_zip'
  WHEN rooms IS NULL OR rooms = '' THEN 'no_rooms'
  WHEN address IS NULL OR address = '' THEN 'no_address'
  WHEN city IS NULL OR city = '' THEN 'no_city'
  WHEN canton IS NULL OR canton = '' THEN 'no_canton' END"""


# -- validate_listings ----------------------------------------------------
def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid extracted rows, typed like the listing store."""
    return L.validate_listings(_raw(spark, folder))


VALIDATE_LISTINGS_SQL = f"""
SELECT item_id, url, address, zip_code AS zip, city, canton,
  {int_text('price_chf')} AS price_chf, rooms,
  {int_text('area_m2')} AS area_m2, NULLIF(floor, '') AS floor,
  {int_text('utilities_chf')} AS utilities_chf, {dmy_date('date_available')} AS date_available,
  date_scraped, date_last_seen
FROM raw_listings WHERE ({_REASON_SQL}) IS NULL
"""


# -- listing_rejects ------------------------------------------------------
def listing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected extracted rows with the first rule they broke."""
    return L.listing_rejects(_raw(spark, folder))


LISTING_REJECTS_SQL = f"""
SELECT * FROM (SELECT item_id, site, url, address, zip_code, city, canton, rooms, price_chf,
  {_REASON_SQL} AS reject_reason FROM raw_listings) WHERE reject_reason IS NOT NULL
"""


# -- reject_reason_counts -------------------------------------------------
def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per site and validation outcome."""
    return L.outcome_counts(_raw(spark, folder))


REJECT_REASON_COUNTS_SQL = f"""
SELECT site, coalesce({_REASON_SQL}, 'valid') AS outcome, count(*) AS rows
FROM raw_listings GROUP BY ALL
"""


# -- clean_listing_fields -------------------------------------------------
def clean_listing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed optional fields of every extracted row; nothing rejected."""
    return _raw(spark, folder).select(
        "item_id", int_or_null("price_chf").alias("price_chf"),
        int_or_null("area_m2").alias("area_m2"),
        int_or_null("utilities_chf").alias("utilities_chf"),
        blank_to_null("floor").alias("floor"),
        dmy_date_or_null("date_available").alias("date_available"))


CLEAN_LISTING_FIELDS_SQL = f"""
SELECT item_id, {int_text('price_chf')} AS price_chf, {int_text('area_m2')} AS area_m2,
  {int_text('utilities_chf')} AS utilities_chf, NULLIF(floor, '') AS floor,
  {dmy_date('date_available')} AS date_available
FROM raw_listings
"""


# -- new_urls -------------------------------------------------------------
def new_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted URLs the store does not hold yet."""
    return L.new_urls(_raw(spark, folder), _listings(spark, folder))


NEW_URLS_SQL = """
SELECT url, min(item_id) AS first_item_id FROM raw_listings
WHERE url NOT IN (SELECT url FROM listings) GROUP BY url
"""


# -- ingest_listings ------------------------------------------------------
def ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the extracted adverts into a new store; return the new listings,
    one per URL that was not stored yet."""
    store = run_dir(spark, "ingest-listings")
    jobs.run_ingest_listings(spark, _raw(spark, folder), _listings(spark, folder),
                             read_table(spark, folder, "price_history"), store, 1)
    return S.read_runs(spark, store, "listings", jobs.LISTING_SCHEMA)


INGEST_LISTINGS_SQL = f"""
SELECT url, address, zip, city, canton, price_chf, rooms, area_m2, floor, utilities_chf,
       date_available, date_scraped, date_last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, item_id) AS rn FROM (
    SELECT item_id, fetched_at, url, address, zip_code AS zip, city, canton,
      {int_text('price_chf')} AS price_chf, rooms,
      {int_text('area_m2')} AS area_m2, NULLIF(floor, '') AS floor,
      {int_text('utilities_chf')} AS utilities_chf,
      {dmy_date('date_available')} AS date_available, date_scraped, date_last_seen
    FROM raw_listings WHERE ({_REASON_SQL}) IS NULL
      AND url NOT IN (SELECT url FROM listings)))
WHERE rn = 1
"""


# -- dedupe_stored_listings -----------------------------------------------
def dedupe_stored_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The store compacted to one row per URL."""
    return L.dedupe_store(_listings(spark, folder))


# -- days_on_market -------------------------------------------------------
def days_on_market(spark: SparkSession, folder: str) -> DataFrame:
    return L.days_on_market(_listings(spark, folder))


DAYS_ON_MARKET_SQL = """
SELECT url, min(date_scraped) AS first_seen, max(date_last_seen) AS last_seen,
  CAST(datediff('day', min(date_scraped), max(date_last_seen)) + 1 AS INT) AS days
FROM listings GROUP BY url
"""


# -- stale_listings -------------------------------------------------------
def stale_listings(spark: SparkSession, folder: str, as_of: str = "2024-05-31",
                   days: int = 30) -> DataFrame:
    return L.stale_listings(_listings(spark, folder), as_of, days)


STALE_LISTINGS_SQL = """
SELECT url, max(date_last_seen) AS date_last_seen,
  CAST(datediff('day', max(date_last_seen), DATE '2024-05-31') AS INT) AS days_unseen
FROM listings GROUP BY url HAVING max(date_last_seen) <= DATE '2024-05-31' - INTERVAL 30 DAY
"""


# -- store_consistency ----------------------------------------------------
def store_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return L.store_consistency(_listings(spark, folder), read_table(spark, folder, "price_history"))


STORE_CONSISTENCY_SQL = """
SELECT url, 'price_without_listing' AS problem, count(*) AS rows FROM price_history
WHERE url NOT IN (SELECT url FROM listings) GROUP BY url
UNION ALL
SELECT url, 'listing_without_price', count(*) FROM listings
WHERE url NOT IN (SELECT url FROM price_history) GROUP BY url
"""


# -- rent_stats_by_canton -------------------------------------------------
def rent_stats_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    return L.rent_stats(_listings(spark, folder))


RENT_STATS_BY_CANTON_SQL = """
SELECT canton, count(DISTINCT url) AS adverts, min(price_chf) AS min_rent,
  max(price_chf) AS max_rent, avg(price_chf) AS avg_rent
FROM (SELECT DISTINCT canton, url, price_chf FROM listings) GROUP BY canton
"""


# -- median_rent_by_canton ------------------------------------------------
def median_rent_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    return L.median_rent(_listings(spark, folder))


# -- rent_per_m2 ----------------------------------------------------------
def rent_per_m2(spark: SparkSession, folder: str) -> DataFrame:
    return L.rent_per_m2(_listings(spark, folder))


RENT_PER_M2_SQL = """
SELECT canton, rooms, count(*) AS adverts, avg(price_chf / area_m2) AS chf_per_m2
FROM (SELECT DISTINCT canton, rooms, url, price_chf, area_m2 FROM listings
      WHERE price_chf > 0 AND area_m2 > 0) GROUP BY canton, rooms
"""


# -- new_listings_per_day -------------------------------------------------
def new_listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return L.new_per_day(_listings(spark, folder))


NEW_LISTINGS_PER_DAY_SQL = f"""
SELECT date, {host('url')} AS host, count(*) AS adverts
FROM (SELECT url, min(date_scraped) AS date FROM listings GROUP BY url) GROUP BY ALL
"""


# -- price_change_rate_by_canton_month ------------------------------------
def price_change_rate_by_canton_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stored price changes per canton and month, and how many adverts changed."""
    changes = H.change_events(read_table(spark, folder, "price_history"))
    canton = _listings(spark, folder).groupBy("url").agg(F.min("canton").alias("canton"))
    return (changes.join(canton, "url")
            .groupBy("canton", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("url").alias("adverts")))


PRICE_CHANGE_RATE_BY_CANTON_MONTH_SQL = """
WITH ch AS (SELECT url, date FROM (
    SELECT *, lag(price_chf) OVER (PARTITION BY url ORDER BY date, seq) AS prev
    FROM price_history) WHERE prev IS NOT NULL AND prev <> price_chf),
c AS (SELECT url, min(canton) AS canton FROM listings GROUP BY url)
SELECT canton, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS changes,
       count(DISTINCT url) AS adverts
FROM ch JOIN c USING (url) GROUP BY ALL
"""


# -- new_listing_rent_index ---------------------------------------------
def new_listing_rent_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly asking-rent index of newly stored adverts per canton."""
    return L.new_listing_rent_index(_listings(spark, folder))


# -- rent_estimate_model --------------------------------------------------
def rent_estimate_model(spark: SparkSession, folder: str, split_date: str = "2024-04-15"
                        ) -> DataFrame:
    """Rent estimates for adverts stored on or after ``split_date``, from a
    model trained on earlier adverts (see :mod:`rentlens.operators.models`)."""
    from rentlens.operators.models import rent_estimates
    return rent_estimates(_listings(spark, folder), split_date)


# -- rental_study_table ---------------------------------------------------
def rental_study_table(spark: SparkSession, folder: str, as_of: str = "2024-05-31",
                       store: str | None = None) -> DataFrame:
    """Every stored advert once, with its flat, its time online and its price
    course. The table is written to ``store``, where it replaces the earlier one
    for all readers, or to a new scratch folder, and returned from there.

    The price course is the change log's own: a price counts as a change if it
    differs from the one before it in order of (date, seq)."""
    adverts = _listings(spark, folder).groupBy("url").agg(
        F.min("canton").alias("canton"),
        F.min(F.struct(F.isnull("area_m2"), F.isnull("rooms"), "zip", "rooms", "area_m2"))
        .alias("flat"),
        F.min("date_scraped").alias("first_seen"), F.max("date_last_seen").alias("last_seen"))
    log = read_table(spark, folder, "price_history")
    ends = log.groupBy("url").agg(
        F.min(F.struct("date", "seq", "price_chf")).alias("first"),
        F.max(F.struct("date", "seq", "price_chf")).alias("last"))
    changes = H.change_events(log).groupBy("url").agg(F.count(F.lit(1)).alias("price_changes"))
    rooms = F.regexp_replace("flat.rooms", ",", ".")
    table = (adverts.join(ends, "url", "left").join(changes, "url", "left").select(
        "url", "canton", "flat.zip", rooms.try_cast("double").alias("rooms"), "flat.area_m2",
        "first_seen", "last_seen",
        (F.col("last_seen") > F.date_sub(F.lit(as_of).cast("date"), 7)).alias("online"),
        F.col("first.price_chf").alias("first_price"), F.col("last.price_chf").alias("current_price"),
        F.coalesce("price_changes", F.lit(0)).cast("bigint").alias("price_changes")))
    return S.replace_table(table, store or run_dir(spark, "rental-study"), "rental_study")


RENTAL_STUDY_TABLE_SQL = """
WITH a AS (SELECT url, min(canton) AS canton, min({'a': area_m2 IS NULL,
             'b': rooms IS NULL, 'z': zip, 'r': rooms, 'm': area_m2}) AS flat,
             min(date_scraped) AS first_seen, max(date_last_seen) AS last_seen
           FROM listings GROUP BY url),
p AS (SELECT url, arg_min(price_chf, (date, seq)) AS first_price,
        arg_max(price_chf, (date, seq)) AS current_price,
        count(*) FILTER (prev <> price_chf) AS price_changes
      FROM (SELECT *, lag(price_chf) OVER (PARTITION BY url ORDER BY date, seq) AS prev
            FROM price_history) GROUP BY url)
SELECT url, canton, flat.z AS zip, TRY_CAST(replace(flat.r, ',', '.') AS DOUBLE) AS rooms,
  flat.m AS area_m2, first_seen, last_seen,
  last_seen > DATE '2024-05-31' - INTERVAL 7 DAY AS online, first_price, current_price,
  coalesce(price_changes, 0) AS price_changes
FROM a LEFT JOIN p USING (url)
"""


# -- time_to_let ----------------------------------------------------------
def time_to_let(spark: SparkSession, folder: str, as_of: str = "2024-05-31") -> DataFrame:
    """Per canton, the share of adverts still online after each number of days
    (the Kaplan-Meier estimate): adverts that have not ended count as at risk
    for as long as they have been seen, so they do not bias the result."""
    adverts = _listings(spark, folder).groupBy("url").agg(
        F.min("canton").alias("canton"), F.min("date_scraped").alias("start"),
        F.max("date_last_seen").alias("end"))
    per_day = (adverts.withColumn("days", F.datediff("end", "start") + 1)
               .groupBy("canton", "days").agg(
                   F.count(F.lit(1)).alias("adverts"),
                   F.count_if(F.col("end") <= F.date_sub(F.lit(as_of).cast("date"), 7))
                   .alias("ended")))
    # One row per canton and day is left, so these windows stay small.
    later = Window.partitionBy("canton").orderBy(F.desc("days"))
    so_far = Window.partitionBy("canton").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("adverts").over(later)).where("ended > 0")
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)
    return at_risk.select("canton", "days", "at_risk", "ended", share.alias("share_online"))


TIME_TO_LET_SQL = """
WITH a AS (SELECT min(canton) AS canton,
             datediff('day', min(date_scraped), max(date_last_seen)) + 1 AS days,
             max(date_last_seen) <= DATE '2024-05-31' - INTERVAL 7 DAY AS over
           FROM listings GROUP BY url),
d AS (SELECT canton, days, sum(count(*)) OVER (PARTITION BY canton ORDER BY days DESC) AS at_risk,
        count(*) FILTER (over) AS ended FROM a GROUP BY canton, days)
SELECT canton, CAST(days AS INT) AS days, CAST(at_risk AS BIGINT) AS at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY canton ORDER BY days) AS share_online
FROM d WHERE ended > 0
"""


# -- flat_register --------------------------------------------------------
def flat_register(spark: SparkSession, folder: str) -> DataFrame:
    """All adverts of both portals grouped by the flat they offer."""
    columns = ("url", "address", "zip", "rooms")
    return L.flat_register(_listings(spark, folder).select(*columns).union(
        read_table(spark, folder, "june_listings").select(*columns)))


FLAT_REGISTER_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT split_part(url, '?', 1) AS advert, regexp_replace(lower(address), '\\s+', '', 'g') AS p,
    zip, rooms FROM (SELECT url, address, zip, rooms FROM listings
                     UNION ALL SELECT url, address, zip, rooms FROM june_listings)),
e AS (SELECT DISTINCT a.advert AS a, b.advert AS b FROM r a JOIN r b USING (p, zip, rooms)),
walk AS (SELECT advert AS a, advert AS b FROM r
         UNION SELECT walk.a, e.b FROM walk JOIN e ON walk.b = e.a)
SELECT a AS advert, min(b) AS flat, count(DISTINCT b) AS adverts FROM walk GROUP BY a
"""


# -- rental_offer_by_day --------------------------------------------------
def rental_offer_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts on offer and their median rent, per canton and day."""
    return L.offer_by_day(_listings(spark, folder), read_table(spark, folder, "price_history"))


RENTAL_OFFER_BY_DAY_SQL = """
WITH a AS (SELECT url, min(canton) AS canton, min(date_scraped) AS first, max(date_last_seen) AS last
           FROM listings GROUP BY url),
d AS (SELECT url, canton, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
      FROM a),
p AS (SELECT url, date, arg_max(price_chf, seq) AS price FROM price_history GROUP BY url, date)
SELECT d.canton, d.day, count(*) AS adverts, count(*) FILTER (d.day = d.first) AS new_adverts,
  count(p.price) AS priced, quantile_cont(CAST(p.price AS DOUBLE), 0.5) AS median_price
FROM d ASOF LEFT JOIN p ON d.url = p.url AND d.day >= p.date GROUP BY ALL
"""
