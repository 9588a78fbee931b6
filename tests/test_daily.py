"""The daily routine: settled in one pass, it equals the days run one by one."""

import datetime
import random

from pyspark.sql import functions as F

from rentlens.operators import frontier as U
from rentlens.operators.extract import extract_listings
from rentlens.plans import daily, jobs
from rentlens.sources import prices as P
from rentlens.sources import store as S
from rentlens.sources.tables import read_table
from rentlens.streaming.jobs import LISTING_SCHEMA, SIGHTING_SCHEMA

START = datetime.date(2024, 3, 1)
RAW = ("item_id bigint, site string, address string, zip_code string, city string, canton string, "
       "price_chf string, rooms string, area_m2 string, floor string, utilities_chf string, "
       "date_available string, url string, date_scraped date, date_last_seen date, "
       "fetched_at timestamp")
OBSERVED = "seq bigint, url string, date date, price_chf string"


def day(n):
    return START + datetime.timedelta(days=n)


def invented_days(rng):
    """Made-up sightings, adverts and prices of five adverts over three weeks."""
    urls = ["a", "b", "c", "d", "d?ref=top"]
    seen = [(rng.choice(urls), day(rng.randrange(22))) for _ in range(12)]
    raw = []
    for k in range(14):
        d = rng.randrange(22)
        raw.append((k, "gate", "Weg 1", rng.choice(["8000", "8000", "x"]), "Ort", "ZH",
                    str(rng.randrange(3)), "3", None, "", None, None, rng.choice(urls), day(d),
                    day(d), datetime.datetime(2024, 3, 1, rng.randrange(24)) +
                    datetime.timedelta(days=d)))
    observed = [(k, rng.choice(urls[:4] + ["e"]), day(rng.randrange(22)),
                 rng.choice(["0", "1", "2", " 2", "soon"])) for k in range(60)]
    return seen, raw, observed + observed[:5]


def one_by_one(seen, raw, observed):
    """The routine in plain Python, day after day."""
    last_seen, latest, log, rejects = {}, {}, [], []
    for d in map(day, range(22)):
        for url, date in seen:
            if date == d and url in last_seen:
                last_seen[url] = max(last_seen[url], d)
        for r in sorted(raw, key=lambda r: (r[15], r[0])):
            if r[13] == d and r[3] == "8000" and r[12] not in last_seen:
                last_seen[r[12]], latest[r[12]] = r[14], int(r[6])
                log.append((r[12], d, int(r[6]), None))
        for seq, url, date, text in sorted(set(observed)):
            known = [s for u, s in last_seen.items() if u.split("?")[0] == url]
            if date != d or not known or max(known) <= d - datetime.timedelta(days=7):
                continue
            if text == "soon" or url not in latest:
                rejects.append((seq, "bad_price" if text == "soon" else "no_history"))
            elif int(text) != latest[url]:
                latest[url] = int(text)
                log.append((url, d, int(text), seq))
    return log, rejects, last_seen


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_days_in_one_pass_equal_days_one_by_one(spark, scratch):
    for seed, at_once in ((1, 100), (2, 100), (3, 9)):
        rows = invented_days(random.Random(seed))
        seen, raw, observed = (spark.createDataFrame(r, s) for r, s in
                               zip(rows, (SIGHTING_SCHEMA, RAW, OBSERVED)))
        store = f"{scratch}/{seed}"
        assert daily.run_days(spark, seen, raw, observed, store, at_once)
        assert daily.run_days(spark, seen, raw, observed, store, at_once) == []
        log, rejects, last_seen = one_by_one(*rows)
        got = S.read_runs(spark, store, "prices", P.LOG_SCHEMA)
        assert by_text(got.select("url", "date", "price_chf", "observation_seq").collect()) \
            == by_text(log)
        assert got.select("seq").distinct().count() == len(log)
        refused = S.read_runs(spark, store, "price_rejects", jobs.REJECT_SCHEMA)
        assert by_text(refused.select("seq", "reason").collect()) == by_text(rejects)
        listed = daily.stored_listings(spark, store).select("url", "date_last_seen")
        assert dict(map(tuple, listed.collect())) == last_seen


def test_rebuilding_from_pages_equals_the_daily_jobs(spark, sf01, scratch):
    pages = read_table(spark, sf01, "crawl_pages")
    days = [r.fetch_date for r in pages.where("kind = 'price'").groupBy("fetch_date").count()
            .orderBy(F.desc("count"), "fetch_date").limit(3).collect()]
    pages = pages.where(F.col("fetch_date").isin(days))
    rebuilt, stepwise = f"{scratch}/rebuilt", f"{scratch}/stepwise"
    daily.rebuild_store(spark, pages, rebuilt)

    none = spark.createDataFrame([], P.PRICE_SCHEMA)
    no_listings = spark.createDataFrame([], LISTING_SCHEMA)
    for n, d in enumerate(sorted(days)):
        today = pages.where(F.col("fetch_date") == d)
        known = S.read_runs(spark, stepwise, "listings", LISTING_SCHEMA).select("url")
        S.write_run(U.sightings(today).join(known, "url", "left_semi"), stepwise, "sightings", f"s-{n}")
        S.commit_run(spark, stepwise, f"s-{n}")
        raw = extract_listings(today).withColumnRenamed("page_id", "item_id")
        jobs.run_ingest_listings(spark, raw, no_listings, none, stepwise, n)
        jobs.run_check_price_pages(spark, today, daily.stored_listings(spark, stepwise), none,
                                   stepwise, n, str(d))
    for read in (daily.stored_listings,
                 lambda s, at: S.read_runs(s, at, "prices", "url string, date date, price_chf bigint")):
        got, expected = (by_text(read(spark, at).collect()) for at in (rebuilt, stepwise))
        assert got == expected and got


def test_jobs_on_one_store_never_repeat_a_number(spark, scratch):
    # Made-up prices: 120 is read on a page, then 110 twice by observations.
    page = "<article><div><h2>CHF 120.—</h2></div></article>"
    at = datetime.datetime(2024, 3, 2, 8)
    pages = spark.createDataFrame(
        [(1, "u", "scout", "price", None, None, day(1), at, 200, page)],
        "page_id bigint, url string, site string, kind string, canton string, url_template string, "
        "fetch_date date, fetched_at timestamp, status int, html string")
    stored = spark.createDataFrame([("u", day(1))], "url string, date_last_seen date")
    log = spark.createDataFrame([("u", START, 100, 1)], P.PRICE_SCHEMA)
    jobs.run_check_price_pages(spark, pages, stored, log, scratch, 1, "2024-03-02")
    observed = spark.createDataFrame([(2, "u", day(2), "110"), (3, "u", day(2), "110")], OBSERVED)
    jobs.run_check_prices(spark, observed, stored, log, scratch, 1, "2024-03-03")
    got = P.stored_prices(spark, log, scratch).orderBy("seq").collect()
    assert [r.price_chf for r in got] == [100, 120, 110]
    assert len({r.seq for r in got}) == 3
