"""Named queries over fetched pages: extraction, links, frontier and sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import extract as X
from rentlens.operators import frontier as U
from rentlens.operators import history as H
from rentlens.operators import listings as L
from rentlens.plans import jobs
from rentlens.session import run_dir
from rentlens.sources import store as S
from rentlens.sources.tables import read_table


def _pages(spark, folder):
    return read_table(spark, folder, "crawl_pages")


def _listings(spark, folder):
    return read_table(spark, folder, "listings")


# -- seed_urls ------------------------------------------------------------
def seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Starting requests: the first result page of every canton on both sites."""
    return U.seed_requests(read_table(spark, folder, "canton_seeds"))


SEED_URLS_SQL = """
SELECT url, site, 'results' AS kind, CASE WHEN site = 'gate' THEN canton END AS canton,
  CASE WHEN site = 'scout' THEN url_template END AS url_template FROM canton_seeds
"""


# -- extract_advert_links -------------------------------------------------
def extract_advert_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept advert link on fetched result pages, in page order."""
    return (U.advert_links(U.result_pages(_pages(spark, folder)))
            .select("page_id", "pos", "url", "site", "canton"))


# -- next_page_links ------------------------------------------------------
def next_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """The next result page of each fetched gate result page."""
    pages = _pages(spark, folder).where(F.col("site") == "gate")
    return U.next_links(U.result_pages(pages)).select("page_id", "url", "canton")


# -- expand_result_pages --------------------------------------------------
def expand_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Further result pages announced on scout first pages."""
    pages = _pages(spark, folder).where(F.col("site") == "scout")
    return U.expanded_pages(U.result_pages(pages)).select("page_id", "page_no", "url")


# -- plan_frontier --------------------------------------------------------
def plan_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Run one crawl round into a new store; return the URLs to fetch next."""
    store = run_dir(spark, "plan-frontier")
    jobs.run_plan_frontier(spark, _pages(spark, folder), _listings(spark, folder), store, 1)
    return jobs.frontier_view(spark, store)


# -- touch_last_seen ------------------------------------------------------
def touch_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Record the adverts seen on result pages in a new store; return the
    listings with last-seen dates moved to the latest page linking them."""
    store, run = run_dir(spark, "touch-last-seen"), S.run_name("touch_last_seen", 1)
    S.write_run(U.sightings(_pages(spark, folder)), store, "sightings", run)
    S.commit_run(spark, store, run)
    return jobs.listings_view(spark, _listings(spark, folder), store)


# -- reachable_pages ------------------------------------------------------
def reachable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """URLs reachable from the canton seeds, with their smallest depth."""
    return U.reachable(read_table(spark, folder, "canton_seeds"), _pages(spark, folder))


# -- gate_pagination_depth ------------------------------------------------
def gate_pagination_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How far each gate canton's next-page chain reaches in the fetched pages."""
    return U.pagination_depth(read_table(spark, folder, "canton_seeds"), _pages(spark, folder))


# -- extract_scout_listings / extract_gate_listings -----------------------
def extract_scout_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows (thirteen text fields) from scout detail pages."""
    return X.extract_scout(_pages(spark, folder))


def extract_gate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows from gate detail pages; canton from the page context."""
    return X.extract_gate(_pages(spark, folder))


# -- extract_page_prices --------------------------------------------------
def extract_page_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price text of every fetched price-check page."""
    return X.extract_prices(_pages(spark, folder))


# -- page_labelled_values -------------------------------------------------
def page_labelled_values(spark: SparkSession, folder: str) -> DataFrame:
    """Label and value rows per titled section of detail and price pages."""
    return X.labelled_values(_pages(spark, folder))


# -- ingest_listing_pages -------------------------------------------------
def extracted_listings(pages: DataFrame) -> DataFrame:
    """Raw listing rows of both sites, keyed like extracted rows (item_id is
    the page_id, fetched_at the page's fetch time)."""
    return X.extract_listings(pages).withColumnRenamed("page_id", "item_id")


def ingest_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Detail pages of both sites to new validated listings and rejects, in
    one pass over the pages.

    Each extracted row is checked and cleaned once. Valid rows are grouped
    by URL (earliest fetch wins, ties to the smallest page), rejected rows
    stay one group per page; a flagged left join drops URLs already stored.
    Rows with ``reject_reason`` null are the new listings (their first price
    is ``price_chf`` on ``date_scraped``); the others are rejected pages with
    their typed fields left null."""
    pages = _pages(spark, folder)
    checked = L.clean_fields(L.reject_reason(extracted_listings(pages)))
    cols = [c for c in L.LISTING_COLUMNS if c != "url"]
    checked = checked.withColumnRenamed("zip_code", "zip")
    group = F.when(F.col("reject_reason").isNull(), F.lit(-1)).otherwise(F.col("item_id"))
    first = F.min(F.struct("fetched_at", "item_id", "reject_reason", *cols)).alias("w")
    rows = (checked.groupBy("url", group.alias("_g")).agg(first)
            .select("url", *[F.col(f"w.{c}").alias(c) for c in cols],
                    F.col("w.reject_reason").alias("reject_reason")))
    known = _listings(spark, folder).select("url").distinct().withColumn("_stored", F.lit(True))
    rows = (rows.join(known, "url", "left")
            .where(F.col("reject_reason").isNotNull() | F.col("_stored").isNull()))
    typed = ("price_chf", "area_m2", "utilities_chf", "date_available")
    return rows.select("url", *[F.when(F.col("reject_reason").isNull(), F.col(c)).alias(c)
                                if c in typed else F.col(c) for c in cols], "reject_reason")


# -- latest_page_per_url --------------------------------------------------
def latest_page_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent successful fetch of each URL."""
    return U.latest_pages(_pages(spark, folder))


LATEST_PAGE_PER_URL_SQL = """
SELECT url, page_id, kind, fetch_date, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) rn
  FROM crawl_pages WHERE status = 200) WHERE rn = 1
"""


# -- gone_listings --------------------------------------------------------
def gone_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored adverts whose latest detail or price fetch returned 404."""
    urls = _listings(spark, folder).select("url").distinct().withColumn(
        "key", F.substring_index("url", "?", 1))
    return (urls.join(U.last_status(_pages(spark, folder)), "key").where("status = 404")
            .select("url", F.col("fetched_at").alias("gone_at")))


GONE_LISTINGS_SQL = """
WITH f AS (SELECT split_part(url, '?', 1) AS key, fetched_at, page_id, status FROM crawl_pages
           WHERE kind IN ('detail', 'price') AND status IN (200, 404)),
l AS (SELECT key, status, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, page_id DESC) rn FROM f)
  WHERE rn = 1)
SELECT u.url, l.fetched_at AS gone_at
FROM (SELECT DISTINCT url FROM listings) u JOIN l ON split_part(u.url, '?', 1) = l.key
WHERE l.status = 404
"""



# -- attach_context -------------------------------------------------------
def attach_context(spark: SparkSession, folder: str) -> DataFrame:
    """The request context of every fetched result and detail page, carried from
    the canton seeds through pagination to the advert."""
    return U.attach_context(read_table(spark, folder, "canton_seeds"), _pages(spark, folder))


# -- plan_refetch ---------------------------------------------------------
def plan_refetch(spark: SparkSession, folder: str, as_of: str = "2024-05-31") -> DataFrame:
    """Conditional requests for the next price check, without fresh pages."""
    return U.plan_refetch(H.active_urls(_listings(spark, folder), as_of), _pages(spark, folder),
                          read_table(spark, folder, "page_headers"), as_of)


PLAN_REFETCH_SQL = """
WITH urls AS (SELECT url FROM listings GROUP BY url
              HAVING max(date_last_seen) > DATE '2024-05-31' - 7),
f AS (SELECT url, page_id, fetched_at FROM crawl_pages WHERE status = 200
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1),
said AS (SELECT page_id, trim(lower(unnest(string_split(cache_control, ',')))) AS d
         FROM page_headers),
fresh AS (SELECT url FROM f JOIN said USING (page_id) GROUP BY url, fetched_at
  HAVING NOT bool_or(d IN ('no-cache', 'no-store')) AND epoch(fetched_at) + min(
    CASE WHEN regexp_full_match(d, 'max-age=[0-9]{1,9}') THEN CAST(d[9:] AS BIGINT) END)
    > epoch(TIMESTAMP '2024-06-01'))
SELECT url, etag AS if_none_match, last_modified AS if_modified_since
FROM urls LEFT JOIN f USING (url) LEFT JOIN page_headers USING (page_id)
WHERE url NOT IN (SELECT url FROM fresh)
"""


# -- relisted_adverts -----------------------------------------------------
def relisted_adverts(spark: SparkSession, folder: str, as_of: str = "2024-06-15",
                     days: int = 30) -> DataFrame:
    """Adverts that disappeared and came back under a new URL for the same flat."""
    rows = _listings(spark, folder).unionByName(read_table(spark, folder, "june_listings"),
                                                allowMissingColumns=True)
    gone = U.last_status(_pages(spark, folder)).where("status = 404")
    return L.relisted_adverts(rows, gone, as_of, days)


RELISTED_ADVERTS_SQL = """
WITH r AS (
  SELECT split_part(url, '?', 1) AS key, regexp_replace(lower(address), '\\s+', '', 'g') AS place,
    zip, rooms, date_scraped, date_last_seen
  FROM (SELECT url, address, zip, rooms, date_scraped, date_last_seen FROM listings UNION ALL
        SELECT url, address, zip, rooms, date_scraped, date_last_seen FROM june_listings)),
a AS (SELECT key, min(date_scraped) AS first_seen, max(date_last_seen) AS last_seen
      FROM r GROUP BY key),
f AS (SELECT split_part(url, '?', 1) AS key, status FROM crawl_pages
      WHERE kind IN ('detail', 'price') AND status IN (200, 404)
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, page_id DESC) = 1),
o AS (SELECT * FROM a WHERE last_seen <= DATE '2024-06-15' - 30
      OR key IN (SELECT key FROM f WHERE status = 404))
SELECT o.key AS old_url, o.last_seen, n.key AS new_url, n.first_seen AS relisted_on
FROM o JOIN r x ON x.key = o.key
JOIN r y ON y.place = x.place AND y.zip = x.zip AND y.rooms = x.rooms AND y.key <> x.key
JOIN a n ON n.key = y.key AND n.first_seen > o.last_seen
QUALIFY row_number() OVER (PARTITION BY o.key ORDER BY n.first_seen, n.key) = 1
"""


# -- advert_coverage ------------------------------------------------------
def advert_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How far each advert seen on result pages came through the crawl."""
    raw = read_table(spark, folder, "raw_listings")
    return U.advert_coverage(_pages(spark, folder), raw, L.validate_listings(raw),
                             _listings(spark, folder))
