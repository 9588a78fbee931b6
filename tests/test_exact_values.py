"""Values at the edge of their types: 64-bit prices, odd comments, line breaks."""

import datetime

from pyspark.sql import functions as F

from rentlens.functions.html import with_xml, xpath_values
from rentlens.operators import history as H
from rentlens.sources import prices as P
from rentlens.sources.csv import compare_round_trip, read_csv, write_csv_tables
from rentlens.sources.store import read_runs
from rentlens.streaming import jobs as J

BIG = 1 << 60
DAY = datetime.date(2024, 3, 1)


def test_large_prices_are_exact_in_every_form_of_the_price_log(spark, scratch):
    prices = [BIG + k for k in (1, 1, 2, 3, 3, 2, 4, 5, 5, 6, 7, 7)]
    rows = [("u", DAY + datetime.timedelta(days=k // 3 - (k == 7)), p, 100 + k)
            for k, p in enumerate(prices)]
    log = spark.createDataFrame([("u", datetime.date(2024, 1, 1), BIG, 1)], P.PRICE_SCHEMA)
    cand = spark.createDataFrame(rows, P.PRICE_SCHEMA)
    state, expected = (datetime.date(2024, 1, 1), 1, BIG), []
    for _, day, price, seq in rows:
        if price != state[2]:
            expected.append((seq, price))
            state = max(state, (day, seq, price))
    got = {}
    for rows_per_chunk in ("1000000", "3"):
        spark.conf.set("spark.rentlens.priceLog.chunkRows", rows_per_chunk)
        got[rows_per_chunk] = H.log_price_changes(cand, log).collect()
    spark.conf.unset("spark.rentlens.priceLog.chunkRows")
    # A URL without history and a price that is no number, made up for the test.
    more = spark.createDataFrame([("new", DAY, "7", 300), ("new", DAY, "soon", 301)],
                                 "url string, date date, price_chf string, seq bigint")
    source = f"{scratch}/observations"
    cand.withColumn("price_chf", F.col("price_chf").cast("string")).union(more).coalesce(1) \
        .write.parquet(source)
    J.stream_price_changes(spark, J.stream_source(spark, source, more.schema), log,
                           f"{scratch}/store", f"{scratch}/checkpoint")
    got["stream"] = P.checked_prices(spark, f"{scratch}/store").collect()
    for form, rows in got.items():
        assert sorted((r.seq, r.price_chf) for r in rows) == expected, form
    rejects = read_runs(spark, f"{scratch}/store", "price_rejects", "seq bigint, reason string")
    assert sorted(map(tuple, rejects.collect())) == [(300, "no_history"), (301, "bad_price")]


def test_pages_with_any_comment_are_read(spark):
    page = "<div>a<!-- --- nav --- -->b<!------><p>c</p><!-- x - --></div>"
    got = with_xml(spark.createDataFrame([(page,)], "html string")).select(
        xpath_values("xml", "//div/text()").alias("t")).first().t
    assert got == ["a", "b"]


def test_csv_keeps_line_breaks_and_empty_text(spark, scratch):
    rows = [(1, "a\nb"), (2, ""), (3, None), (4, ' "q", '), (5, "NA"), (6, "c\r\nd")]
    df = spark.createDataFrame(rows, "id bigint, t string")
    paths = write_csv_tables({"t": df}, scratch)
    assert compare_round_trip(spark, {"t": df}, paths).first().same_values
    back = dict(map(tuple, read_csv(spark, paths["t"], df.schema).collect()))
    assert back[1] == "a\nb" and back[2] is None and back[5] is None
