"""Streaming jobs equal their batch forms across several micro-batches and a
restart from the checkpoint (half the files first, the rest after)."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlens.operators import campaign as C
from rentlens.operators import frontier as U
from rentlens.operators import history as H
from rentlens.operators import listings as L
from rentlens.sources import prices as P
from rentlens.sources import store as S
from rentlens.sources.tables import read_table, table_path
from rentlens.streaming import jobs as J

PARTS = 4


def _split(folder, name, order, dest):
    """Write the table as PARTS files in ``order``; returns their paths."""
    table = pq.read_table(table_path(folder, name))
    table = table.sort_by([(c, "ascending") for c in order])
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for k in range(PARTS):
        lo, hi = n * k // PARTS, n * (k + 1) // PARTS
        p = os.path.join(dest, f"part-{k}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def _staged(spark, folder, name, order, scratch):
    """Source folder with the first half of the parts; call again to add the rest."""
    src = os.path.join(scratch, "source")
    staging = os.path.join(scratch, "staging")
    parts = _split(folder, name, order, staging)
    os.makedirs(src)
    schema = read_table(spark, folder, name).schema

    def add(ks):
        # The file source takes files in modification-time order: space them out.
        for k in ks:
            target = os.path.join(src, f"part-{k}.parquet")
            with open(parts[k], "rb") as f, open(target, "wb") as g:
                g.write(f.read())
            os.utime(target, (1_700_000_000 + 10 * k, 1_700_000_000 + 10 * k))

    def stream():
        return J.stream_source(spark, src, schema, max_files_per_trigger=1)

    return add, stream


def _run_twice(add, stream, job):
    add(range(PARTS // 2))
    job(stream())
    add(range(PARTS // 2, PARTS))
    job(stream())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_price_changes_equals_replay(spark, sf01, scratch):
    add, stream = _staged(spark, sf01, "price_observations", ["seq"], scratch)
    prices = read_table(spark, sf01, "price_history")
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    _run_twice(add, stream, lambda s: J.stream_price_changes(spark, s, prices, store, ck))
    got = P.checked_prices(spark, store)
    obs = H.parse_prices(H.dedupe_by_seq(read_table(spark, sf01, "price_observations")))
    expected = H.log_price_changes(obs.select("url", "date", "price_chf", "seq"), prices)
    assert _rows(got) == _rows(expected)
    assert S.committed_runs(spark, store).count() == PARTS


def test_stream_dedupe_delivers_each_seq_once(spark, sf01, scratch):
    add, stream = _staged(spark, sf01, "price_observations", ["fetched_at", "url"], scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _run_twice(add, stream, lambda s: J.dedupe_observations(spark, s, out, ck))
    got = spark.read.parquet(out)
    expected = read_table(spark, sf01, "price_observations").distinct()
    assert got.count() == got.select("seq").distinct().count()
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_stream_daily_counts(spark, sf01, scratch):
    add, stream = _staged(spark, sf01, "price_observations", ["fetched_at", "url"], scratch)
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    _run_twice(add, stream, lambda s: J.daily_observation_counts(spark, s, out, ck))
    obs = H.dedupe_by_seq(read_table(spark, sf01, "price_observations"))
    from rentlens.functions.text import is_integer_text
    expected = obs.groupBy("date").agg(F.count(F.lit(1)).alias("observations"),
                                       F.count_if(is_integer_text("price_chf")).alias("valid"))
    assert _rows(spark.read.parquet(out)) == _rows(expected)


def test_stream_listings_equals_batch_ingest(spark, sf01, scratch):
    add, stream = _staged(spark, sf01, "raw_listings", ["fetched_at", "item_id"], scratch)
    listings = read_table(spark, sf01, "listings")
    prices = read_table(spark, sf01, "price_history")
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    _run_twice(add, stream, lambda s: J.stream_listings(spark, s, listings, prices, store, ck))
    got = S.read_runs(spark, store, "listings", J.LISTING_SCHEMA)
    valid, _ = L.split_valid(read_table(spark, sf01, "raw_listings"))
    expected = L.new_listings(valid, listings)
    assert _rows(got) == _rows(expected.select(*got.columns))
    first = S.read_runs(spark, store, "prices", P.PRICE_SCHEMA)
    assert first.count() == got.count() == first.select("url").distinct().count()
    top = prices.agg(F.max("seq")).first()[0]
    assert first.agg(F.min("seq")).first()[0] > top
    assert first.select("seq").distinct().count() == first.count()


def test_stream_listings_knows_what_other_jobs_stored(spark, odd, scratch):
    """One URL is stored before the stream starts, one between two of its batches,
    and one by a run that is then merged into a snapshot."""
    adverts = read_table(spark, odd, "raw_listings")
    valid = [r.url for r in L.split_valid(adverts)[0].where("url IS NOT NULL").select("url")
             .distinct().orderBy("url").limit(4).collect()]
    row = {u: adverts.where(F.col("url") == u) for u in valid}
    listings = read_table(spark, odd, "listings").limit(0)
    prices = read_table(spark, odd, "price_history")
    store, ck, src = f"{scratch}/store", f"{scratch}/ck", f"{scratch}/source"

    def arrive(*urls):
        for u in urls:
            row[u].coalesce(1).write.mode("append").parquet(src)
        J.stream_listings(spark, J.stream_source(spark, src, adverts.schema), listings, prices,
                          store, ck)

    J.ingest_batch(spark, row[valid[0]], listings, prices, store, "other-1")
    arrive(valid[0], valid[1])
    J.ingest_batch(spark, row[valid[2]], listings, prices, store, "other-2")
    S.merge_runs(spark, store)
    arrive(valid[1], valid[2], valid[3])
    got = S.read_runs(spark, store, "listings", J.LISTING_SCHEMA)
    assert sorted(r.url for r in got.collect()) == valid
    numbers = [r.seq for r in S.read_runs(spark, store, "prices", P.PRICE_SCHEMA).collect()]
    assert len(set(numbers)) == 4 and min(numbers) > prices.agg(F.max("seq")).first()[0]
    mine = "stream_listings-"
    assert not S.runs_beyond(spark, store, lambda n: n.startswith((mine, "other-")))
    assert S.runs_beyond(spark, store, lambda n: n.startswith(mine))


def test_stream_frontier_and_last_seen(spark, sf01, scratch):
    add, stream = _staged(spark, sf01, "crawl_pages", ["page_id"], scratch)
    listings = read_table(spark, sf01, "listings")
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    _run_twice(add, stream, lambda s: J.stream_frontier(spark, s, listings, store, ck))
    got = S.read_runs(spark, store, "frontier", J.FRONTIER_SCHEMA)
    pages = read_table(spark, sf01, "crawl_pages")
    expected = U.plan_frontier(pages, listings)
    assert got.count() == got.select("url").distinct().count()
    assert _rows(got) == _rows(expected)

    store2, ck2 = f"{scratch}/store2", f"{scratch}/ck2"
    add2, stream2 = _staged(spark, sf01, "crawl_pages", ["fetch_date", "page_id"],
                            f"{scratch}/again")
    _run_twice(add2, stream2, lambda s: J.stream_sightings(spark, s, store2, ck2))
    seen = S.read_runs(spark, store2, "sightings", J.SIGHTING_SCHEMA)
    assert _rows(U.touch_last_seen(listings, seen)) == \
        _rows(U.touch_last_seen(listings, U.sightings(pages)))


def test_stream_campaign_clean(spark, sf01, scratch):
    add, stream = _staged(spark, sf01, "bank_marketing", ["client_id"], scratch)
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    _run_twice(add, stream, lambda s: J.campaign_clean(spark, s, store, ck))
    raw = read_table(spark, sf01, "bank_marketing")
    assert _rows(J.read_campaign_store(spark, store)) == _rows(C.accepted(raw))
    schema = spark.read.parquet(S.table_dir(store, "quarantine")).schema
    q = S.read_runs(spark, store, "quarantine", schema)
    assert _rows(q.select(*raw.columns, "reason")) == _rows(C.quarantine(raw))


@pytest.mark.parametrize("repeat", [1, 2])
def test_batch_ingest_rerun_writes_nothing_twice(spark, sf01, scratch, repeat):
    raw = read_table(spark, sf01, "raw_listings")
    listings = read_table(spark, sf01, "listings")
    prices = read_table(spark, sf01, "price_history")
    store = f"{scratch}/store"
    for _ in range(repeat):
        J.ingest_batch(spark, raw, listings, prices, store, 0)
    got = S.read_runs(spark, store, "listings", J.LISTING_SCHEMA)
    assert got.count() == got.select("url").distinct().count()
    J.ingest_batch(spark, raw, listings, prices, store, 1)
    assert S.read_runs(spark, store, "listings", J.LISTING_SCHEMA).count() == got.count()
