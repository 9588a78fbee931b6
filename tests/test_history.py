"""Price log: the sequential change rule against a plain-Python walk, and the
price-check cases (active window, latest price, same-day ties, no history)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rentlens.operators import history as H
from rentlens.operators import price_log

D = dt.date


def _brute_force(history, observations, date_first=False):
    """The rule as written: take valid observations in order, compare each
    with the latest (date, seq) row among stored and appended rows."""
    latest = {}
    for url, date, price, seq in history:
        if url not in latest or (date, seq) > latest[url][:2]:
            latest[url] = (date, seq, price)
    key = (lambda o: (o[1], o[3])) if date_first else (lambda o: o[3])
    out = []
    seen = set()
    for url, date, price, seq in sorted(observations, key=key):
        if seq in seen:
            continue
        seen.add(seq)
        if url not in latest or price is None:
            continue
        if price != latest[url][2]:
            out.append((url, date, price, seq))
            if (date, seq) > latest[url][:2]:
                latest[url] = (date, seq, price)
    return sorted(out)


def _frames(spark, history, observations):
    h = spark.createDataFrame(history, "url string, date date, price_chf bigint, seq bigint")
    o = spark.createDataFrame(observations, "url string, date date, price_chf bigint, seq bigint")
    return h, o


def test_replay_equals_sequential_walk_on_random_input(spark):
    rnd = random.Random(7)
    urls = [f"u{i}" for i in range(12)]
    history = []
    seq = 0
    for u in urls[:10]:
        for _ in range(rnd.randint(1, 3)):
            seq += 1
            history.append((u, D(2024, 1, rnd.randint(1, 20)), rnd.choice([1000, 1100, 1200]), seq))
    observations = []
    for _ in range(400):
        seq += 1
        day = D(2024, 2, 1) + dt.timedelta(days=seq // 20 - rnd.choice([0, 0, 0, 3]))
        price = rnd.choice([1000, 1100, 1200, None])
        observations.append((rnd.choice(urls), day, price, seq))
    observations += observations[:30]  # redelivered copies
    h, o = _frames(spark, history, observations)
    valid = o.dropDuplicates(["seq"]).where(F.col("price_chf").isNotNull())
    for date_first in (False, True):
        got = sorted(tuple(r) for r in H.log_price_changes(valid, h, date_first).collect())
        assert got == _brute_force(history, observations, date_first)


def test_a_b_a_gives_two_changes_and_a_a_none(spark):
    history = [("x", D(2024, 1, 1), 100, 1), ("y", D(2024, 1, 1), 100, 2)]
    obs = [("x", D(2024, 1, 2), 200, 10), ("x", D(2024, 1, 3), 100, 11),
           ("y", D(2024, 1, 2), 100, 12), ("y", D(2024, 1, 3), 100, 13)]
    h, o = _frames(spark, history, obs)
    got = sorted(r.seq for r in H.log_price_changes(o, h).collect())
    assert got == [10, 11]


def test_late_row_compared_with_latest_by_date(spark):
    # An older-dated arrival is compared with the latest row by (date, seq),
    # and once appended it does not become the latest.
    history = [("x", D(2024, 1, 1), 100, 1)]
    obs = [("x", D(2024, 1, 5), 100, 10),   # same price: nothing
           ("x", D(2024, 1, 3), 200, 11),   # differs from 100: appended, becomes latest
           ("x", D(2024, 1, 2), 200, 12),   # equals latest (200): nothing
           ("x", D(2024, 1, 1), 300, 13)]   # appended, older than latest
    h, o = _frames(spark, history, obs)
    got = [(r.seq, r.price_chf) for r in H.log_price_changes(o, h).orderBy("seq").collect()]
    assert got == _brute_force_pairs(history, obs)
    assert got == [(11, 200), (13, 300)]


def _brute_force_pairs(history, obs):
    return [(r[3], r[2]) for r in sorted(_brute_force(history, obs), key=lambda r: r[3])]


def test_price_check_cases(spark):
    # Made-up listings and prices for the documented price-check cases, as of 2024-04-10.
    listings = spark.createDataFrame([
        ("a", D(2024, 4, 10)), ("b", D(2024, 4, 4)), ("c", D(2024, 4, 3)),
        ("d", D(2024, 4, 9)), ("e", D(2024, 4, 9)), ("f", D(2024, 4, 9)),
        ("g", D(2024, 4, 9))], "url string, date_last_seen date")
    history = spark.createDataFrame([
        ("a", D(2024, 3, 1), 1500, 1), ("b", D(2024, 3, 1), 1500, 2),
        ("c", D(2024, 3, 1), 1500, 3), ("d", D(2024, 3, 1), 1500, 4),
        ("d", D(2024, 3, 5), 1600, 5), ("f", D(2024, 3, 1), 1600, 7),
        ("f", D(2024, 3, 1), 1500, 6), ("g", D(2024, 3, 1), 1500, 8)],
        "url string, date date, price_chf bigint, seq bigint")
    obs = spark.createDataFrame([
        (20, "a", D(2024, 4, 10), "1500"), (21, "b", D(2024, 4, 10), "1450"),
        (22, "c", D(2024, 4, 10), "1400"), (23, "d", D(2024, 4, 10), "1500"),
        (24, "e", D(2024, 4, 10), "1200"), (25, "f", D(2024, 4, 10), "1600"),
        (26, "g", D(2024, 4, 10), "auf Anfrage")],
        "seq bigint, url string, date date, price_chf string")
    cand = H.price_check_candidates(obs, listings, "2024-04-10")
    valid = H.parse_prices(cand).select("url", "date", "price_chf", "seq")
    changes = {r.url: r.price_chf for r in H.log_price_changes(valid, history).collect()}
    assert changes == {"b": 1450, "d": 1500}
    rejects = {r.url: r.reason for r in H.price_check_rejects(cand, history).collect()}
    assert rejects == {"e": "no_history", "g": "bad_price"}


def test_latest_price_tie_on_date_goes_to_higher_seq(spark):
    h = spark.createDataFrame([("f", D(2024, 3, 1), 1600, 7), ("f", D(2024, 3, 1), 1500, 6)],
                              "url string, date date, price_chf bigint, seq bigint")
    assert H.latest_price(h).collect()[0].price_chf == 1600


def test_compact_history_keeps_first_and_changes(spark):
    h = spark.createDataFrame([("x", D(2024, 1, i), p, i) for i, p in
                               enumerate([100, 100, 200, 100], start=1)],
                              "url string, date date, price_chf bigint, seq bigint")
    assert sorted(r.seq for r in H.compact_history(h).collect()) == [1, 3, 4]
    ev = H.change_events(h).orderBy("seq").collect()
    assert [(r.old_price, r.new_price) for r in ev] == [(100, 200), (200, 100)]
    assert ev[1].change_pct == -50.0


def _random_log(rnd, n_urls, n_obs, hot_share, late_share):
    """Made-up history and observations: a few URLs, one of them hot, some
    rows late by a few days, repeated prices and constant-price stretches."""
    urls = [f"u{i}" for i in range(n_urls)]
    history, seq = [], 0
    for u in urls[:-1]:
        for _ in range(rnd.randint(1, 2)):
            seq += 1
            history.append((u, D(2024, 1, rnd.randint(1, 20)), rnd.choice([1000, 1100]), seq))
    obs = []
    for k in range(n_obs):
        seq += 1
        url = "u0" if rnd.random() < hot_share else rnd.choice(urls)
        day = D(2024, 2, 1) + dt.timedelta(days=k // 25)
        if rnd.random() < late_share:
            day -= dt.timedelta(days=rnd.randint(1, 5))
        stretch = (k // 40) % 3 == 0            # constant-price stretches
        price = 1000 if stretch else rnd.choice([1000, 1100, 1200])
        obs.append((url, day, price, seq))
    return history, obs


def test_split_hot_urls_equal_sequential_walk(spark):
    rnd = random.Random(11)
    for trial in range(4):
        history, obs = _random_log(rnd, 6, 600, 0.5, 0.15 if trial % 2 else 0.02)
        h, o = _frames(spark, history, obs)
        expected = _brute_force(history, obs)
        for chunk_rows, probe_rows in ((25, 3), (60, 64), (7, 1)):
            got = sorted(tuple(r) for r in
                         H.log_price_changes(o, h, chunk_rows=chunk_rows,
                                             probe_rows=probe_rows).collect())
            assert got == expected, (trial, chunk_rows, probe_rows)


def test_split_on_sample_tables_equals_sequential_walk(spark, sf01):
    import duckdb
    from rentlens.plans.sql import int_text
    con = duckdb.connect()
    hist = con.execute(f"SELECT url, date, price_chf, seq FROM '{sf01}/price_history.parquet'"
                       ).fetchall()
    obs = con.execute(f"SELECT url, date, {int_text('price_chf')}, seq FROM "
                      f"(SELECT DISTINCT seq, url, date, price_chf "
                      f"FROM '{sf01}/price_observations.parquet')").fetchall()
    expected = _brute_force(hist, obs)
    h = spark.read.parquet(f"{sf01}/price_history.parquet")
    o = H.parse_prices(H.dedupe_by_seq(spark.read.parquet(f"{sf01}/price_observations.parquet")))
    o = o.select("url", "date", "price_chf", "seq")
    for chunk_rows in (200, 50):
        got = sorted(tuple(r) for r in H.log_price_changes(o, h, chunk_rows=chunk_rows).collect())
        assert got == expected


def test_split_with_capped_chunk_count(spark):
    rnd = random.Random(5)
    history, obs = _random_log(rnd, 5, 500, 0.6, 0.1)
    h, o = _frames(spark, history, obs)
    seeds = H.latest_price(h).select(
        "url", F.col("date").alias("seed_date"), F.col("seq").alias("seed_seq"),
        F.col("price_chf").alias("seed_price"))
    got = price_log.log_price_changes_split(o, seeds, chunk_rows=5, probe_rows=4, max_chunks=3)
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(history, obs)


def test_chunks_of_a_burst_hold_equally_many_rows(spark):
    # Made-up numbers: 20 observations far apart, then 4,000 that arrived at once.
    seqs = [k * 10 ** 9 for k in range(20)] + [10 ** 12 + k for k in range(4000)]
    rows = spark.createDataFrame([("u", s) for s in seqs], "url string, seq bigint")
    chunks = (price_log.split_evenly(rows, 8).groupBy("chunk")
              .agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
              .orderBy("chunk").collect())
    assert len(chunks) == 8 and max(r.n for r in chunks) < 1000
    assert all(a.hi < b.lo for a, b in zip(chunks, chunks[1:]))
