"""Queries over a few made-up adverts, prices and fetches, with the rows that
each must return written out by hand."""

from datetime import date, datetime

import pytest

from rentlens.plans import crawl, listings, prices

A, B, C, D = ("https://a.example/1", "https://B.example/2", "https://a.example/3",
              "https://a.example/4")
GONE, NEW = "https://a.example/old", "https://a.example/new"


def day(month, number):
    return date(2024, month, number)


TABLES = {
    "listings": (
        "url string, canton string, price_chf bigint, rooms string, area_m2 bigint, "
        "date_scraped date, date_last_seen date", [
            (A, "ZH", 2000, "3,5", 100, day(4, 1), day(5, 25)),
            (A, "ZH", 2000, "3,5", 100, day(4, 3), day(5, 20)),
            (B, "ZH", 1000, "3,5", 50, day(4, 1), day(5, 24)),
            (C, "BE", 0, "2", None, day(4, 2), day(5, 1)),
            (D, "BE", 900, "2", 30, day(4, 2), day(5, 2))]),
    "price_history": ("url string, date date, price_chf bigint, seq bigint", [
        (A, day(4, 1), 2000, 1), (A, day(5, 20), 1900, 2), (A, day(5, 20), 1800, 3),
        (B, day(4, 20), 1000, 4),
        (GONE, day(4, 10), 500, 5), (GONE, day(4, 12), 500, 6), (GONE, day(5, 24), 600, 7)]),
    "price_observations": (
        "seq bigint, url string, date date, price_chf string, fetched_at timestamp_ntz", [
            (101, A, day(5, 21), "1800", datetime(2024, 5, 21, 10)),
            (101, A, day(5, 21), "1800", datetime(2024, 5, 21, 10)),
            (102, A, day(5, 21), "1850", datetime(2024, 5, 23, 1)),
            (103, B, day(5, 22), "auf Anfrage", datetime(2024, 5, 22, 23)),
            (104, B, day(5, 22), "1100", datetime(2024, 5, 22, 23)),
            (105, NEW, day(5, 22), "5", datetime(2024, 5, 22, 23))]),
    "raw_listings": ("item_id bigint, url string", [
        (7, A), (9, NEW), (8, NEW), (10, A.upper())]),
    "crawl_pages": (
        "page_id bigint, url string, kind string, status int, fetch_date date, "
        "fetched_at timestamp_ntz", [
            (1, A + "?x", "detail", 200, day(5, 1), datetime(2024, 5, 1)),
            (2, A + "?y", "detail", 404, day(5, 2), datetime(2024, 5, 2)),
            (3, A, "price", 0, day(5, 3), datetime(2024, 5, 3)),
            (4, B, "price", 404, day(5, 1), datetime(2024, 5, 1)),
            (6, B, "detail", 200, day(5, 1), datetime(2024, 5, 1)),
            (5, B, "price", 200, day(5, 1), datetime(2024, 5, 1))]),
    "canton_seeds": ("url string, site string, canton string, url_template string", [
        (A, "gate", "ZH", None), (B, "scout", "BE", B + "?p={}")]),
}

EXPECTED = {
    prices.price_changes: [(102, A, day(5, 21), 1850, 1800), (104, B, day(5, 22), 1100, 1000)],
    prices.price_as_of: [(A, 2000, day(4, 1)), (GONE, 500, day(4, 12))],
    prices.price_drop_alerts: [(A, 2000, 1800, 10.0)],
    prices.same_day_price_conflicts: [(A, day(5, 20), 2, 1800)],
    prices.top_observed_urls: [(1, B, 2), (2, A, 2), (3, NEW, 1)],
    prices.observation_lag: [(day(5, 21), 2, 1, 2), (day(5, 22), 3, 0, 0)],
    prices.active_urls: [(A,)],
    listings.new_urls: [(NEW, 8), (A.upper(), 10)],
    listings.days_on_market: [(A, day(4, 1), day(5, 25), 55), (B, day(4, 1), day(5, 24), 54),
                              (C, day(4, 2), day(5, 1), 30), (D, day(4, 2), day(5, 2), 31)],
    listings.stale_listings: [(C, day(5, 1), 30)],
    listings.store_consistency: [(C, "listing_without_price", 1), (D, "listing_without_price", 1),
                                 (GONE, "price_without_listing", 3)],
    listings.rent_stats_by_canton: [("ZH", 2, 1000, 2000, 1500.0), ("BE", 2, 0, 900, 450.0)],
    listings.rent_per_m2: [("ZH", "3,5", 2, 20.0), ("BE", "2", 1, 30.0)],
    listings.new_listings_per_day: [(day(4, 1), "a.example", 1), (day(4, 1), "b.example", 1),
                                    (day(4, 2), "a.example", 2)],
    listings.price_change_rate_by_canton_month: [("ZH", day(5, 1), 2, 1)],
    crawl.seed_urls: [(A, "gate", "results", "ZH", None),
                      (B, "scout", "results", None, B + "?p={}")],
    crawl.latest_page_per_url: [(A + "?x", 1, "detail", day(5, 1), datetime(2024, 5, 1)),
                                (B, 6, "detail", day(5, 1), datetime(2024, 5, 1))],
    crawl.gone_listings: [(A, datetime(2024, 5, 2))],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_rows(spark, folder, query):
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[query], key=repr)
