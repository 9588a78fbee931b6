"""Named streaming queries: each streams a whole table through its job
(``availableNow``) into a fresh folder under the checkpoint root, then
returns the sink's contents as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import frontier as U
from rentlens.session import run_dir
from rentlens.sources import prices as P
from rentlens.sources import store as S
from rentlens.sources.tables import read_table, table_path
from rentlens.streaming import jobs as J


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    return J.stream_source(spark, table_path(folder, name), schema)


def stream_dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation seq delivered once although the source repeats rows."""
    base = run_dir(spark, "stream-dedupe")
    out = J.dedupe_observations(spark, _stream(spark, folder, "price_observations"),
                                f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(out).select("seq", "url", "date", "price_chf", "fetched_at")


def stream_daily_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-date observation counts, late rows included."""
    base = run_dir(spark, "stream-counts")
    out = J.daily_observation_counts(spark, _stream(spark, folder, "price_observations"),
                                     f"{base}/counts", f"{base}/checkpoint")
    return spark.read.parquet(out).select("date", "observations", "valid")


def stream_campaign_clean(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Accepted campaign rows, loaded batch by batch; failing rows quarantined."""
    base = run_dir(spark, "stream-campaign")
    store = J.campaign_clean(spark, _stream(spark, folder, "bank_marketing"),
                             f"{base}/store", f"{base}/checkpoint", year)
    return J.read_campaign_store(spark, store)


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """New listings stored as extracted rows arrive."""
    base = run_dir(spark, "stream-listings")
    store = J.stream_listings(spark, _stream(spark, folder, "raw_listings"),
                              read_table(spark, folder, "listings"),
                              read_table(spark, folder, "price_history"),
                              f"{base}/store", f"{base}/checkpoint")
    return S.read_runs(spark, store, "listings", J.LISTING_SCHEMA)


def stream_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes logged as observations arrive, latest price held as state."""
    base = run_dir(spark, "stream-prices")
    store = J.stream_price_changes(spark, _stream(spark, folder, "price_observations"),
                                   read_table(spark, folder, "price_history"),
                                   f"{base}/store", f"{base}/checkpoint")
    return P.checked_prices(spark, store)


def stream_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with last-seen dates refreshed from streamed result pages."""
    base = run_dir(spark, "stream-last-seen")
    store = J.stream_sightings(spark, _stream(spark, folder, "crawl_pages"),
                               f"{base}/store", f"{base}/checkpoint")
    seen = S.read_runs(spark, store, "sightings", J.SIGHTING_SCHEMA)
    return U.touch_last_seen(read_table(spark, folder, "listings"), seen)


def stream_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier URLs emitted as result pages arrive, each URL once."""
    base = run_dir(spark, "stream-frontier")
    store = J.stream_frontier(spark, _stream(spark, folder, "crawl_pages"),
                              read_table(spark, folder, "listings"),
                              f"{base}/store", f"{base}/checkpoint")
    return S.read_runs(spark, store, "frontier", J.FRONTIER_SCHEMA)


