"""Flats, offers by day and the way of adverts through the crawl, on made-up rows."""

import datetime

from rentlens.operators import frontier as U
from rentlens.operators import listings as L


def day(n):
    return datetime.date(2024, 3, n)


def test_adverts_are_grouped_through_others(spark):
    rows = [("b?x=1", "Am See 1", "1", "2"), ("b", "AM  SEE1", "1", "2"), ("c", "am see 1", "1", "2"),
            ("c", "Weg 2", "1", "3"), ("a", "Weg 2", "1", "3"), ("d", "Weg 2", "1", "4"),
            ("e", None, "1", "3"), ("f", None, "1", "3"), ("a", "Weg 2", "1", "3")]
    rows += [(f"m{k}", f"chain {j}", "1", "1") for k in range(30) for j in (k, k + 1)]
    df = spark.createDataFrame(rows, "url string, address string, zip string, rooms string")
    got = {r.advert: (r.flat, r.adverts) for r in L.flat_register(df).collect()}
    assert {k: v for k, v in got.items() if k[0] != "m"} == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1)}
    assert {v for k, v in got.items() if k[0] == "m"} == {("m0", 30)}


def test_offer_and_median_follow_the_days(spark):
    adverts = spark.createDataFrame(
        [("u", "ZH", day(1), day(3)), ("u", "ZH", day(1), day(2)), ("v", "ZH", day(2), day(5))],
        "url string, canton string, date_scraped date, date_last_seen date")
    log = spark.createDataFrame(
        [("u", day(1), 10, 1), ("u", day(3), 20, 2), ("u", day(3), 30, 3), ("v", day(3), 5, 4),
         ("w", day(1), 9, 5)], "url string, date date, price_chf bigint, seq bigint")
    got = {r.day.day: tuple(r)[2:] for r in L.offer_by_day(adverts, log).collect()}
    assert got == {1: (1, 1, 1, 10.0), 2: (2, 1, 1, 10.0), 3: (2, 0, 2, 17.5), 4: (1, 0, 1, 5.0),
                   5: (1, 0, 1, 5.0)}


def test_coverage_names_the_furthest_stage(spark):
    html = "".join(f'<article><a href="/{u}">x</a></article>' for u in "abcdef")
    pages = [(1, "https://s.example/list", "results", day(2), 200, html),
             (2, "https://s.example/list", "results", day(1), 200, html.replace("/f", "/a?q=1")),
             (3, "https://s.example/b", "detail", day(3), 404, None),
             (4, "https://s.example/c?x", "detail", day(3), 404, None),
             (5, "https://s.example/c", "detail", day(4), 200, "")]
    pages = spark.createDataFrame(
        [(i, u, "scout", k, None, None, d, s, h) for i, u, k, d, s, h in pages],
        "page_id bigint, url string, site string, kind string, canton string, url_template string, "
        "fetch_date date, status int, html string")
    raw, valid, stored = (spark.createDataFrame([(f"https://s.example/{u}",) for u in urls], "url string")
                          for urls in ("de", "e", ["f?ref=top", "unlinked"]))
    got = {r.advert[-1]: (r.first_linked.day, r.stage)
           for r in U.advert_coverage(pages, raw, valid, stored).collect()}
    assert got == {"a": (1, "linked"), "b": (1, "requested"), "c": (1, "fetched"),
                   "d": (1, "extracted"), "e": (1, "valid"), "f": (2, "stored")}
