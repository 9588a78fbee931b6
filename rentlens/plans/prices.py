"""Named queries over the price log and the price observations.

Every query takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables, and returns a DataFrame. Constants ending in ``_SQL`` state the
same result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators import history as H
from rentlens.plans import jobs
from rentlens.plans.sql import int_text
from rentlens.session import run_dir
from rentlens.sources import prices as P
from rentlens.sources import store as S
from rentlens.sources.tables import read_table

DEFAULT_AS_OF = "2024-05-31"


def _obs(spark, folder):
    return read_table(spark, folder, "price_observations")


def _hist(spark, folder):
    return read_table(spark, folder, "price_history")


# -- latest_price ---------------------------------------------------------
def latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Current stored price of every advert URL."""
    return H.latest_price(_hist(spark, folder))


LATEST_PRICE_SQL = """
SELECT url, date, price_chf, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY date DESC, seq DESC) AS rn
  FROM price_history) WHERE rn = 1
"""


# -- dedupe_observations --------------------------------------------------
def dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per arrival (seq); redelivered copies removed."""
    return H.dedupe_by_seq(_obs(spark, folder)).select("seq", "url", "date", "price_chf",
                                                      "fetched_at")


DEDUPE_OBSERVATIONS_SQL = """
SELECT DISTINCT seq, url, date, price_chf, fetched_at FROM price_observations
"""


# -- parse_observed_prices ------------------------------------------------
def parse_observed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with an integer price, one per seq."""
    return (H.parse_prices(H.dedupe_by_seq(_obs(spark, folder)))
            .select("seq", "url", "date", "price_chf"))


PARSE_OBSERVED_PRICES_SQL = f"""
SELECT seq, url, date, {int_text('price_chf')} AS price_chf
FROM (SELECT DISTINCT seq, url, date, price_chf FROM price_observations)
WHERE {int_text('price_chf')} IS NOT NULL
"""


# -- price_changes --------------------------------------------------------
def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Observed prices that differ from the URL's latest stored price."""
    return H.price_changes(_obs(spark, folder), _hist(spark, folder))


PRICE_CHANGES_SQL = f"""
WITH latest AS ({LATEST_PRICE_SQL}),
obs AS (SELECT DISTINCT seq, url, date, price_chf FROM price_observations)
SELECT o.seq, o.url, o.date, {int_text('o.price_chf')} AS price_chf, l.price_chf AS previous_price
FROM obs o JOIN latest l USING (url)
WHERE {int_text('o.price_chf')} IS NOT NULL AND {int_text('o.price_chf')} <> l.price_chf
"""


# -- compact_price_history ------------------------------------------------
def compact_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log reduced to true changes."""
    return H.compact_history(_hist(spark, folder))


COMPACT_PRICE_HISTORY_SQL = """
SELECT seq, url, date, price_chf FROM (
  SELECT *, lag(price_chf) OVER (PARTITION BY url ORDER BY date, seq) AS prev
  FROM price_history) WHERE prev IS NULL OR prev <> price_chf
"""


# -- price_as_of ----------------------------------------------------------
def price_as_of(spark: SparkSession, folder: str, on_date: str = "2024-04-15") -> DataFrame:
    """Price in effect for every advert on ``on_date``, and since when."""
    return (H.price_on(_hist(spark, folder), on_date)
            .select("url", "price_chf", F.col("date").alias("since")))


PRICE_AS_OF_SQL = """
SELECT url, price_chf, date AS since FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY date DESC, seq DESC) AS rn
  FROM price_history WHERE date <= DATE '2024-04-15') WHERE rn = 1
"""


# -- price_change_events --------------------------------------------------
def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored price change with old and new price."""
    return H.change_events(_hist(spark, folder))


PRICE_CHANGE_EVENTS_SQL = """
SELECT seq, url, date, prev AS old_price, price_chf AS new_price,
       CASE WHEN prev <> 0 THEN 100.0 * (price_chf - prev) / prev END AS change_pct
FROM (SELECT *, lag(price_chf) OVER (PARTITION BY url ORDER BY date, seq) AS prev
      FROM price_history)
WHERE prev IS NOT NULL AND prev <> price_chf
"""


# -- price_drop_alerts ----------------------------------------------------
def price_drop_alerts(spark: SparkSession, folder: str, as_of: str = "2024-05-25",
                      days: int = 14) -> DataFrame:
    """Adverts whose price fell between ``as_of - days`` and ``as_of``."""
    return H.drop_alerts(_hist(spark, folder), as_of, days)


PRICE_DROP_ALERTS_SQL = """
WITH t AS (SELECT url, price_chf FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY date DESC, seq DESC) rn
    FROM price_history WHERE date <= DATE '2024-05-25' - INTERVAL 14 DAY) WHERE rn = 1),
n AS (SELECT url, price_chf FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY date DESC, seq DESC) rn
    FROM price_history WHERE date <= DATE '2024-05-25') WHERE rn = 1)
SELECT url, t.price_chf AS price_then, n.price_chf AS price_now,
       CASE WHEN t.price_chf <> 0 THEN 100.0 * (t.price_chf - n.price_chf) / t.price_chf END
         AS drop_pct
FROM t JOIN n USING (url) WHERE n.price_chf < t.price_chf
"""


# -- same_day_price_conflicts ---------------------------------------------
def same_day_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """URL-days with several distinct stored prices, and the one that counts."""
    return H.same_day_conflicts(_hist(spark, folder))


SAME_DAY_PRICE_CONFLICTS_SQL = """
SELECT url, date, count(DISTINCT price_chf) AS prices, arg_max(price_chf, seq) AS winning_price
FROM price_history GROUP BY url, date HAVING count(DISTINCT price_chf) >= 2
"""


# -- top_observed_urls ----------------------------------------------------
def top_observed_urls(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` URLs with most observations (distinct seq), ranked.

    Counts are combined map-side; the ranking is a top-k over one row per
    URL, which Spark plans as a bounded ``TakeOrderedAndProject``."""
    counts = (H.dedupe_by_seq(_obs(spark, folder)).groupBy("url")
              .agg(F.count(F.lit(1)).alias("observations")))
    top = counts.orderBy(F.desc("observations"), F.col("url")).limit(k)
    w = Window.orderBy(F.desc("observations"), F.col("url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "observations")


TOP_OBSERVED_URLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY observations DESC, url) AS INT) AS rank, url, observations
FROM (SELECT url, count(DISTINCT seq) AS observations FROM price_observations GROUP BY url)
ORDER BY observations DESC, url LIMIT 10
"""


# -- heavy_hitter_urls ----------------------------------------------------
TRACKED_URLS = 10_000


def heavy_hitter_urls(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """URLs taking at least ``share`` of all observations.

    One pass over the observations keeps a frequent-items sketch of
    ``TRACKED_URLS`` URLs per partition, so no row per URL is shuffled. Its
    counts are off by less than a thousandth of all observations, and the
    limit is lowered by half of that so that no URL is missed."""
    found = H.dedupe_by_seq(_obs(spark, folder)).agg(
        F.expr(f"approx_top_k(url, {int(1 / share) + 10}, {TRACKED_URLS})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("url"), F.col("t.count").alias("approx_count"),
                    (F.col("t.count") / F.col("n")).alias("share_est"))
            .where(F.col("share_est") >= share - 0.0005))


HEAVY_HITTER_URLS_SQL = """
WITH o AS (SELECT DISTINCT seq, url FROM price_observations),
c AS (SELECT url, count(*) AS approx_count FROM o GROUP BY url),
t AS (SELECT count(*) AS n FROM o)
SELECT url, approx_count, approx_count / n AS share_est FROM c, t WHERE approx_count >= 0.01 * n
"""


# -- distinct_urls_per_day ------------------------------------------------
def distinct_urls_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact observations and HyperLogLog++ distinct URLs (rsd 1%)."""
    return (H.dedupe_by_seq(_obs(spark, folder)).groupBy("date")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.approx_count_distinct("url", rsd).alias("approx_urls")))


DAILY_OBSERVATION_COUNTS_SQL = f"""
SELECT date, count(*) AS observations,
  count(*) FILTER (WHERE {int_text('price_chf')} IS NOT NULL) AS valid
FROM (SELECT DISTINCT seq, date, price_chf FROM price_observations) GROUP BY date
"""


# -- observation_lag ------------------------------------------------------
def observation_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per page date: observations, late arrivals and the largest lag in days."""
    lag = F.datediff(F.to_date("fetched_at"), F.col("date"))
    return (H.dedupe_by_seq(_obs(spark, folder)).withColumn("lag", lag)
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_if(F.col("lag") > 0).alias("late"),
                 F.max("lag").cast("int").alias("max_lag")))


OBSERVATION_LAG_SQL = """
SELECT date, count(*) AS observations, count(*) FILTER (WHERE lag > 0) AS late,
       CAST(max(lag) AS INT) AS max_lag
FROM (SELECT DISTINCT seq, date, fetched_at, datediff('day', date, CAST(fetched_at AS DATE)) AS lag
      FROM price_observations) GROUP BY date
"""


# -- active_urls ----------------------------------------------------------
def active_urls(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored adverts seen within the seven days before ``as_of``."""
    return H.active_urls(read_table(spark, folder, "listings"), as_of)


ACTIVE_URLS_SQL = """
SELECT DISTINCT url FROM listings WHERE date_last_seen > DATE '2024-05-31' - INTERVAL 7 DAY
"""


# -- replay_price_history -------------------------------------------------
def replay_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """All changes successive price checks would log, in one pass."""
    obs = H.parse_prices(H.dedupe_by_seq(_obs(spark, folder)))
    return H.log_price_changes(obs.select("url", "date", "price_chf", "seq"),
                               _hist(spark, folder))


# -- check_prices ---------------------------------------------------------
def check_prices(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the price check of ``as_of`` into a new store; return the logged changes."""
    store = run_dir(spark, "check-prices")
    jobs.run_check_prices(spark, _obs(spark, folder), read_table(spark, folder, "listings"),
                          _hist(spark, folder), store, 1, as_of)
    return P.checked_prices(spark, store)


# -- check_price_pages ----------------------------------------------------
def check_price_pages(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Check the fetched price pages of recently seen adverts into a new store;
    return the logged changes with the page each was found on."""
    store = run_dir(spark, "check-price-pages")
    jobs.run_check_price_pages(spark, read_table(spark, folder, "crawl_pages"),
                               read_table(spark, folder, "listings"), _hist(spark, folder),
                               store, 1, as_of)
    return S.read_runs(spark, store, "prices", jobs.PAGE_PRICE_SCHEMA)


# -- price_check_rejects --------------------------------------------------
def price_check_rejects(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF
                        ) -> DataFrame:
    """Price-check candidates that cannot be logged, with the reason."""
    cand = H.price_check_candidates(_obs(spark, folder),
                                    read_table(spark, folder, "listings"), as_of)
    return H.price_check_rejects(cand, _hist(spark, folder))


PRICE_CHECK_REJECTS_SQL = f"""
WITH active AS (
  SELECT split_part(url, '?', 1) AS url FROM listings GROUP BY 1
  HAVING max(date_last_seen) > DATE '2024-05-31' - INTERVAL 7 DAY),
cand AS (SELECT DISTINCT seq, url, date, price_chf FROM price_observations
         WHERE url IN (SELECT url FROM active))
SELECT seq, url, date, price_chf,
  CASE WHEN {int_text('price_chf')} IS NULL THEN 'bad_price' ELSE 'no_history' END AS reason
FROM cand
WHERE {int_text('price_chf')} IS NULL OR url NOT IN (SELECT url FROM price_history)
"""


# -- backfill_price_checks ------------------------------------------------
def backfill_price_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Append to a new store every row that daily price checks would, in date
    order, and return them."""
    store = run_dir(spark, "backfill")
    jobs.run_backfill(spark, _obs(spark, folder), read_table(spark, folder, "listings"),
                      _hist(spark, folder), store)
    return P.checked_prices(spark, store)
