"""Each query with reference SQL returns the same rows as DuckDB running it,
on the sf0.01 tables and on the small tables with nulls and repeated keys."""

import math
import os

import duckdb
import pytest

from rentlens.plans import campaign, crawl, listings, prices
from rentlens.streaming import queries as streams

TABLES = ("canton_seeds", "listings", "price_history", "price_observations", "crawl_pages",
          "raw_listings", "bank_marketing", "june_listings", "page_headers")

PAIRS = {
    "latest_price": (prices.latest_price, prices.LATEST_PRICE_SQL),
    "dedupe_observations": (prices.dedupe_observations, prices.DEDUPE_OBSERVATIONS_SQL),
    "parse_observed_prices": (prices.parse_observed_prices, prices.PARSE_OBSERVED_PRICES_SQL),
    "price_changes": (prices.price_changes, prices.PRICE_CHANGES_SQL),
    "compact_price_history": (prices.compact_price_history, prices.COMPACT_PRICE_HISTORY_SQL),
    "price_as_of": (prices.price_as_of, prices.PRICE_AS_OF_SQL),
    "price_change_events": (prices.price_change_events, prices.PRICE_CHANGE_EVENTS_SQL),
    "price_drop_alerts": (prices.price_drop_alerts, prices.PRICE_DROP_ALERTS_SQL),
    "same_day_price_conflicts": (prices.same_day_price_conflicts,
                                 prices.SAME_DAY_PRICE_CONFLICTS_SQL),
    "top_observed_urls": (prices.top_observed_urls, prices.TOP_OBSERVED_URLS_SQL),
    "heavy_hitter_urls": (prices.heavy_hitter_urls, prices.HEAVY_HITTER_URLS_SQL),
    "observation_lag": (prices.observation_lag, prices.OBSERVATION_LAG_SQL),
    "active_urls": (prices.active_urls, prices.ACTIVE_URLS_SQL),
    "price_check_rejects": (prices.price_check_rejects, prices.PRICE_CHECK_REJECTS_SQL),
    "validate_listings": (listings.validate_listings, listings.VALIDATE_LISTINGS_SQL),
    "listing_rejects": (listings.listing_rejects, listings.LISTING_REJECTS_SQL),
    "reject_reason_counts": (listings.reject_reason_counts, listings.REJECT_REASON_COUNTS_SQL),
    "clean_listing_fields": (listings.clean_listing_fields, listings.CLEAN_LISTING_FIELDS_SQL),
    "new_urls": (listings.new_urls, listings.NEW_URLS_SQL),
    "ingest_listings": (listings.ingest_listings, listings.INGEST_LISTINGS_SQL),
    "days_on_market": (listings.days_on_market, listings.DAYS_ON_MARKET_SQL),
    "stale_listings": (listings.stale_listings, listings.STALE_LISTINGS_SQL),
    "store_consistency": (listings.store_consistency, listings.STORE_CONSISTENCY_SQL),
    "rent_stats_by_canton": (listings.rent_stats_by_canton, listings.RENT_STATS_BY_CANTON_SQL),
    "rent_per_m2": (listings.rent_per_m2, listings.RENT_PER_M2_SQL),
    "new_listings_per_day": (listings.new_listings_per_day, listings.NEW_LISTINGS_PER_DAY_SQL),
    "price_change_rate_by_canton_month": (listings.price_change_rate_by_canton_month,
                                          listings.PRICE_CHANGE_RATE_BY_CANTON_MONTH_SQL),
    "rental_study_table": (listings.rental_study_table, listings.RENTAL_STUDY_TABLE_SQL),
    "flat_register": (listings.flat_register, listings.FLAT_REGISTER_SQL),
    "rental_offer_by_day": (listings.rental_offer_by_day, listings.RENTAL_OFFER_BY_DAY_SQL),
    "time_to_let": (listings.time_to_let, listings.TIME_TO_LET_SQL),
    "recode_campaign": (campaign.recode_campaign, campaign.RECODE_CAMPAIGN_SQL),
    "campaign_checks": (campaign.campaign_checks, campaign.CAMPAIGN_CHECKS_SQL),
    "campaign_quarantine": (campaign.campaign_quarantine, campaign.CAMPAIGN_QUARANTINE_SQL),
    "campaign_client_duplicates": (campaign.campaign_client_duplicates,
                                   campaign.CAMPAIGN_CLIENT_DUPLICATES_SQL),
    "campaign_conversion_by_segment": (campaign.campaign_conversion_by_segment,
                                       campaign.CAMPAIGN_CONVERSION_BY_SEGMENT_SQL),
    "campaign_monthly_indicators": (campaign.campaign_monthly_indicators,
                                    campaign.CAMPAIGN_MONTHLY_INDICATORS_SQL),
    "seed_urls": (crawl.seed_urls, crawl.SEED_URLS_SQL),
    "latest_page_per_url": (crawl.latest_page_per_url, crawl.LATEST_PAGE_PER_URL_SQL),
    "gone_listings": (crawl.gone_listings, crawl.GONE_LISTINGS_SQL),
    "plan_refetch": (crawl.plan_refetch, crawl.PLAN_REFETCH_SQL),
    "relisted_adverts": (crawl.relisted_adverts, crawl.RELISTED_ADVERTS_SQL),
    "stream_dedupe_observations": (streams.stream_dedupe_observations,
                                   prices.DEDUPE_OBSERVATIONS_SQL),
    "stream_listings": (streams.stream_listings, listings.INGEST_LISTINGS_SQL),
    "stream_daily_observation_counts": (streams.stream_daily_observation_counts,
                                        prices.DAILY_OBSERVATION_COUNTS_SQL),
    "stream_campaign_clean": (streams.stream_campaign_clean, campaign.ACCEPTED_CAMPAIGN_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    fn, sql = PAIRS[name]
    df = fn(spark, folder)
    con = _duck(folder)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(expected)
