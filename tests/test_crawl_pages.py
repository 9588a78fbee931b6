"""Walks, request contexts and page-driven jobs on a few pages.

All pages, addresses and hosts below are made up for the tests."""

import datetime as dt
from collections import defaultdict

from test_extract import DAY, GATE_PAGE, PAGE_SCHEMA, RESULT_PAGE, SCOUT_PAGE, TS

from rentlens.functions.text import int_or_null
from rentlens.operators import extract as X
from rentlens.operators import frontier as U
from rentlens.operators import history as H
from rentlens.plans import crawl, jobs, listings
from rentlens.sources import store as S
from rentlens.sources.tables import read_table

GATE, SCOUT = "https://gate.example/", "https://scout.example/"
SEED_SCHEMA = "seed_id bigint, site string, canton string, url string, url_template string"


def page(page_id, url, html, kind="results", status=200, canton=None):
    site = "gate" if url.startswith(GATE) else "scout"
    return (page_id, url, site, kind, canton, None, DAY, TS, status, html)


def gate_results(nxt=None, *adverts):
    links = "".join(f'<a href="{a}">x</a>' for a in adverts)
    more = f'<a aria-label="Zur nächsten Seite" href="{nxt}">next</a>' if nxt else ""
    return f'<div data-test="result-list">{links}</div>{more}'


def test_pagination_ends_at_loops_gaps_and_last_pages(spark):
    chains = {"loop": ["l1", "l2", "l3", "l4", "l2"], "gap": ["g1", "g2", "lost"],
              "last": [f"p{k}" for k in range(11)], "self": ["s", "s"], "none": ["unseen"]}
    pages = [page(100 * i + k, GATE + url, gate_results(GATE + nxt))
             for i, chain in enumerate(chains.values())
             for k, (url, nxt) in enumerate(zip(chain, chain[1:]))]
    pages.append(page(999, GATE + "p10", gate_results()))
    seeds = [(i, "gate", name, GATE + chain[0], None)
             for i, (name, chain) in enumerate(chains.items())]
    got = U.pagination_depth(spark.createDataFrame(seeds, SEED_SCHEMA),
                             spark.createDataFrame(pages, PAGE_SCHEMA)).collect()
    assert {r.canton: (r.pages_reached, r.last_url.removeprefix(GATE)) for r in got} == {
        "loop": (4, "l2"), "gap": (2, "lost"), "last": (11, "p10"), "self": (1, "s"),
        "none": (0, "unseen")}


def test_context_follows_requests(spark):
    template = SCOUT + "list?p={}"
    seeds = [(1, "gate", "ZH", GATE + "zh", None), (2, "gate", "BE", GATE + "be", None),
             (3, "scout", "GR", SCOUT + "list?p=1", template)]
    pages = [page(1, GATE + "zh", gate_results(GATE + "zh2", "/mieten/1")),
             page(2, GATE + "zh2", gate_results(GATE + "zh", "/mieten/2", "/mieten/3"), canton="XX"),
             page(3, GATE + "be", gate_results(None, "/mieten/1", "/mieten/3?ref=top")),
             page(4, SCOUT + "list?p=1", RESULT_PAGE), page(5, SCOUT + "list?p=3", None, status=0),
             page(6, GATE + "mieten/1", "", "detail"), page(7, GATE + "mieten/2?x=1", "", "detail"),
             page(8, GATE + "mieten/3", None, "detail", 404), page(9, SCOUT + "d/2", "", "detail"),
             page(10, SCOUT + "d/9", "", "detail"), page(11, SCOUT + "d/1", "", "price")]
    got = U.attach_context(spark.createDataFrame(seeds, SEED_SCHEMA),
                           spark.createDataFrame(pages, PAGE_SCHEMA)).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {
        1: (0, "ZH", None), 2: (1, "ZH", None), 3: (0, "BE", None), 4: (0, None, template),
        5: (1, None, None), 6: (1, "ZH", None), 7: (2, "ZH", None), 8: (1, "BE", None),
        9: (1, None, None), 10: (None, None, None)}


def test_detail_pages_become_new_listings_and_rejects(spark, tmp_path):
    pages = [page(1, SCOUT + "d/1?s=1", SCOUT_PAGE, "detail"),
             page(2, SCOUT + "d/1", SCOUT_PAGE, "detail"),
             page(3, GATE + "mieten/1", GATE_PAGE, "detail", canton="SG"),
             page(4, GATE + "mieten/2", GATE_PAGE, "detail", canton="SG"),
             page(5, GATE + "mieten/3", "<p>Nothing here</p>", "detail", canton="SG")]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    spark.createDataFrame([(GATE + "mieten/1",)], "url string").write.parquet(
        f"{tmp_path}/listings.parquet")
    found = crawl.ingest_listing_pages(spark, str(tmp_path))
    assert {(r.url, r.price_chf, r.reject_reason) for r in found.collect()} == {
        (SCOUT + "d/1", 1850, None), (GATE + "mieten/2", 2150, None),
        (GATE + "mieten/3", None, "bad_price")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1


def test_price_pages_are_logged_in_fetch_order_once(spark, sf01, scratch):
    pages, listings, history = (read_table(spark, sf01, t)
                                for t in ("crawl_pages", "listings", "price_history"))
    active = {r.url.split("?")[0] for r in H.active_urls(listings, "2024-05-31").collect()}
    latest = defaultdict(lambda: (dt.date.min, -1, None))
    for r in history.collect():
        latest[r.url] = max(latest[r.url], (r.date, r.seq, r.price_chf))
    found = X.extract_prices(pages, "fetched_at").withColumn("price", int_or_null("price_chf"))
    expected = set()
    for n, r in enumerate(found.orderBy("fetched_at", "page_id").collect()):
        if r.url in active and r.price is not None and r.url in latest:
            if r.price != latest[r.url][2]:
                expected.add((r.page_id, r.url, r.date, r.price))
                latest[r.url] = max(latest[r.url], (r.date, 10**12 + n, r.price))
    assert expected
    early = pages.where("fetched_at < '2024-05-01'")
    for run, some in enumerate([early, early, pages, pages]):
        jobs.run_check_price_pages(spark, some, listings, history, scratch, run, "2024-05-31")
    got = S.read_runs(spark, scratch, "prices", jobs.PAGE_PRICE_SCHEMA).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_a_page_fresh_by_half_a_second_is_not_requested(spark):
    at = dt.datetime(2024, 5, 31, 23, 0, 0, 500_000)
    urls = spark.createDataFrame([("u",), ("v",)], "url string")
    pages = spark.createDataFrame(
        [(1, "u", "price", at.date(), at, 200), (2, "v", "price", at.date(), at.replace(microsecond=0), 200)],
        "page_id bigint, url string, kind string, fetch_date date, fetched_at timestamp, status int")
    headers = spark.createDataFrame(
        [(k, None, None, "max-age=3600") for k in (1, 2)],
        "page_id bigint, etag string, last_modified string, cache_control string")
    assert [r.url for r in U.plan_refetch(urls, pages, headers, "2024-05-31").collect()] == ["v"]


def test_the_study_table_replaces_the_earlier_one(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for as_of, online in (("2024-05-31", True), ("2030-01-01", False)):
        table = listings.rental_study_table(spark, folder, as_of, scratch)
        assert (table.where("online").count() > 0) == online
        assert table.count() == table.select("url").distinct().count() > 0
