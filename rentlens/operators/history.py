"""Price history: latest prices, change detection and the change-only log.

The store keeps one row per price change per advert URL: ``(url, date,
price_chf, seq)`` where ``seq`` rises with arrival order. Two rows on one
date are ordered by ``seq``: the later arrival wins.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.text import int_or_null
from rentlens.functions.urls import strip_query
from rentlens.session import ensure_on_workers

PRICE_LOG_SCHEMA = "url string, date date, price_chf bigint, seq bigint"


def dedupe_by_seq(observations: DataFrame) -> DataFrame:
    """One row per ``seq``. Rows sharing a seq are redelivered copies, so
    keeping any one of them is exact."""
    return observations.dropDuplicates(["seq"])


def parse_prices(observations: DataFrame) -> DataFrame:
    """Observations whose price text is an integer, with ``price_chf`` as bigint."""
    return (observations
            .withColumn("price_chf", int_or_null("price_chf"))
            .where(F.col("price_chf").isNotNull()))


def latest_price(prices: DataFrame) -> DataFrame:
    """The row with the greatest ``(date, seq)`` per URL.

    Written as a ``max`` over a struct, an aggregate with a map-side partial
    step, so a URL with a huge history never lands whole in one task."""
    latest = F.max(F.struct("date", "seq", "price_chf")).alias("m")
    return (prices.groupBy("url").agg(latest)
            .select("url", "m.date", "m.price_chf", "m.seq"))


def price_on(prices: DataFrame, day: str | Column) -> DataFrame:
    """Price in effect on ``day``: the latest row dated on or before it."""
    day = F.lit(day).cast("date") if isinstance(day, str) else day
    return latest_price(prices.where(F.col("date") <= day))


def price_changes(observations: DataFrame, prices: DataFrame) -> DataFrame:
    """Valid observations whose price differs from their URL's latest stored
    price; each observation is compared with the store only."""
    latest = latest_price(prices).select("url", F.col("price_chf").alias("previous_price"))
    return (parse_prices(dedupe_by_seq(observations))
            .join(latest, "url")
            .where(F.col("price_chf") != F.col("previous_price"))
            .select("seq", "url", "date", "price_chf", "previous_price"))


def with_previous_price(prices: DataFrame, value: str = "price_chf",
                        out: str = "old_price") -> DataFrame:
    """Adds ``out``: the previous row's ``value`` of the same URL by (date, seq).

    Computed in two levels so that a URL with a huge history is not one
    task: a lag inside each (url, date) group, and for each group's first
    row the last price of the URL's previous day, taken from a per-day
    summary (an aggregate combined map-side). The summary holds at most one
    row per URL and calendar day, so its per-URL window is bounded by the
    length of the calendar, not by the data."""
    in_day = Window.partitionBy("url", "date").orderBy("seq")
    rows = prices.withColumn("_prev_in_day", F.lag(value).over(in_day))
    days = (prices.groupBy("url", "date")
            .agg(F.max_by(value, "seq").alias("_last"))
            .withColumn("_prev_day_last",
                        F.lag("_last").over(Window.partitionBy("url").orderBy("date")))
            .select("url", "date", "_prev_day_last"))
    return (rows.join(days, ["url", "date"])
            .withColumn(out, F.coalesce("_prev_in_day", "_prev_day_last"))
            .drop("_prev_in_day", "_prev_day_last"))


def compact_history(prices: DataFrame) -> DataFrame:
    """Keep a URL's first row and every row whose price differs from the
    previous row's: A, A, B, A keeps three rows."""
    return (with_previous_price(prices)
            .where(F.col("old_price").isNull() | (F.col("old_price") != F.col("price_chf")))
            .select("seq", "url", "date", "price_chf"))


def change_events(prices: DataFrame) -> DataFrame:
    """One row per price change with old and new price and the change in percent."""
    return (with_previous_price(prices)
            .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price_chf")))
            .select("seq", "url", "date", "old_price",
                    F.col("price_chf").alias("new_price"),
                    F.when(F.col("old_price") != 0,
                           100.0 * (F.col("price_chf") - F.col("old_price")) / F.col("old_price"))
                    .alias("change_pct")))


def drop_alerts(prices: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """URLs whose price in effect on ``as_of`` is below the one ``days`` earlier."""
    as_of_c = F.lit(as_of).cast("date")
    then = price_on(prices, F.date_sub(as_of_c, days)).select(
        "url", F.col("price_chf").alias("price_then"))
    now = price_on(prices, as_of_c).select("url", F.col("price_chf").alias("price_now"))
    return (then.join(now, "url")
            .where(F.col("price_now") < F.col("price_then"))
            .select("url", "price_then", "price_now",
                    F.when(F.col("price_then") != 0,
                           100.0 * (F.col("price_then") - F.col("price_now")) / F.col("price_then"))
                    .alias("drop_pct")))


def same_day_conflicts(prices: DataFrame) -> DataFrame:
    """URL and date pairs holding several distinct prices, with the winner
    (the price of the greatest seq that day)."""
    return (prices.groupBy("url", "date")
            .agg(F.countDistinct("price_chf").alias("prices"),
                 F.max_by("price_chf", "seq").alias("winning_price"))
            .where(F.col("prices") >= 2))


def _log_changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk candidate rows sorted by (url, order) and emit the appended ones.

    Each row carries its URL's latest stored price (``seed_*``), which starts
    the state when the URL changes. A row is appended when its price differs
    from the state's price; the state then moves to it if its (date, seq) is
    greater. Only the current URL's state is held, and the input is consumed
    batch by batch, so memory does not grow with a URL's observations."""
    cur_url = None
    state = None          # (date, seq, price) of the latest stored or appended row
    for pdf in batches:
        urls = pdf["url"].to_numpy()
        dates = pdf["date"].to_numpy()
        seqs = pdf["seq"].to_numpy()
        prices = pdf["price_chf"].to_numpy()
        seed_dates = pdf["seed_date"].to_numpy()
        seed_seqs = pdf["seed_seq"].to_numpy()
        seed_prices = pdf["seed_price"].to_numpy()
        keep = []
        for i in range(len(pdf)):
            if urls[i] != cur_url:
                cur_url = urls[i]
                state = (seed_dates[i], seed_seqs[i], seed_prices[i])
            if prices[i] != state[2]:
                keep.append(i)
                if (dates[i], seqs[i]) > (state[0], state[1]):
                    state = (dates[i], seqs[i], prices[i])
        if keep:
            yield pdf.iloc[keep][["url", "date", "price_chf", "seq"]]


def log_price_changes(candidates: DataFrame, prices: DataFrame,
                      date_first: bool = False, chunk_rows: int | None = None,
                      probe_rows: int | None = None) -> DataFrame:
    """The rows successive price checks would append to the change-only log.

    ``candidates`` are valid observations ``(url, date, price_chf, seq)``,
    taken in ``seq`` order (``(date, seq)`` order when ``date_first``, as
    daily runs do); each is compared with the URL's latest row among stored
    and already appended rows, "latest" meaning greatest (date, seq). URLs
    without stored prices produce nothing. A, B, A gives two rows; A, A none.

    The rule is sequential within a URL. Each candidate carries its URL's
    latest stored price (an equi-join), rows are hash-partitioned on the URL
    with a fixed partition count (an explicit exchange that neither the
    optimizer nor AQE may split or merge), sorted externally, and walked in
    one pass per partition over Arrow batches.

    In seq order, URLs with more than ``chunk_rows`` candidates (default
    from :func:`rentlens.operators.price_log.default_chunk_rows`) are split
    into chunks walked in parallel and repaired exactly at the chunk
    boundaries (see :mod:`rentlens.operators.price_log`)."""
    spark = candidates.sparkSession
    ensure_on_workers(spark)
    seeds = latest_price(prices).select(
        "url", F.col("date").alias("seed_date"), F.col("seq").alias("seed_seq"),
        F.col("price_chf").alias("seed_price"))
    order = ["url", "date", "seq"] if date_first else ["url", "seq"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def clustered(with_seeds: DataFrame) -> DataFrame:
        return (with_seeds.repartition(n, F.xxhash64("url"))
                .sortWithinPartitions(*order)
                .mapInPandas(_log_changes, PRICE_LOG_SCHEMA))

    if not date_first:
        from rentlens.operators import price_log
        return price_log.log_price_changes_split(
            candidates, seeds, chunk_rows or price_log.default_chunk_rows(spark),
            probe_rows or price_log.DEFAULT_PROBE_ROWS, unsplit=clustered)
    return _log_changes_in_key_order(
        candidates.select("url", "date", "price_chf", "seq").join(seeds, "url"))


def _log_changes_in_key_order(rows: DataFrame) -> DataFrame:
    """The sequential rule when candidates are taken in (date, seq) order.

    Every candidate keyed after the stored latest price (the seed) is then
    greater than all before it, so it becomes the latest whenever it is
    appended, and the latest price after it is its own price. The rule
    reduces to a lag: a candidate keyed before the seed is compared with the
    seed's price; a later one with the previous later candidate (the seed's
    price for the first). The lag runs in two levels (see
    :func:`with_previous_price`), so no URL is one task and no Python runs."""
    after = F.struct("date", "seq") > F.struct(F.col("seed_date"), F.col("seed_seq"))
    # Candidates keyed before the seed all come first and stand for the
    # seed's price in the lag, so the first later candidate sees it as its
    # predecessor; one pass, no branches.
    rows = (rows.withColumn("_after", after)
            .withColumn("_v", F.when(F.col("_after"), F.col("price_chf"))
                        .otherwise(F.col("seed_price"))))
    lagged = with_previous_price(rows, value="_v", out="_prev")
    compare = F.when(F.col("_after"), F.coalesce("_prev", "seed_price")) \
        .otherwise(F.col("seed_price"))
    return (lagged.where(F.col("price_chf") != compare)
            .select("url", "date", "price_chf", "seq"))


def active_urls(listings: DataFrame, as_of: str | Column, days: int = 7) -> DataFrame:
    """Distinct listing URLs whose greatest ``date_last_seen`` is strictly
    after ``as_of`` minus ``days``."""
    as_of = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    return (listings.where(F.col("date_last_seen") > F.date_sub(as_of, days))
            .select("url").distinct())


def last_seen_by_cut_url(listings: DataFrame) -> DataFrame:
    """Greatest ``date_last_seen`` per listing URL cut at its first '?'."""
    return (listings.groupBy(strip_query("url").alias("url"))
            .agg(F.max("date_last_seen").alias("last_seen")))


def price_check_candidates(observations: DataFrame, listings: DataFrame,
                           as_of: str, days: int = 7) -> DataFrame:
    """Observations (one per seq) of URLs active on ``as_of``."""
    return of_active_urls(dedupe_by_seq(observations), listings, as_of, days)


def of_active_urls(rows: DataFrame, listings: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """``rows`` whose URL equals that of an advert active on ``as_of``, cut at
    its first '?'."""
    active = (last_seen_by_cut_url(listings)
              .where(F.col("last_seen") > F.date_sub(F.lit(as_of).cast("date"), days))
              .select("url"))
    return rows.join(active, "url", "left_semi")


def price_check_rejects(candidates: DataFrame, prices: DataFrame) -> DataFrame:
    """Candidates that cannot be logged: 'bad_price' when the price text is
    not an integer, else 'no_history' when the URL has no stored price."""
    known = prices.select("url").distinct().withColumn("known", F.lit(True))
    parsed = candidates.withColumn("price_int", int_or_null("price_chf"))
    return (parsed.join(known, "url", "left")
            .withColumn("reason",
                        F.when(F.col("price_int").isNull(), F.lit("bad_price"))
                        .when(F.col("known").isNull(), F.lit("no_history")))
            .where(F.col("reason").isNotNull())
            .select("seq", "url", "date", "price_chf", "reason"))


def backfill_candidates(observations: DataFrame, listings: DataFrame,
                        days: int = 7) -> DataFrame:
    """What daily price checks would read: the observations of each day (one per
    seq) whose URL is active on that day."""
    return (dedupe_by_seq(observations).join(last_seen_by_cut_url(listings), "url")
            .where(F.col("last_seen") > F.date_sub(F.col("date"), days))
            .select("url", "date", "price_chf", "seq"))


def backfill_changes(observations: DataFrame, listings: DataFrame, prices: DataFrame,
                     days: int = 7) -> DataFrame:
    """What daily price checks over the whole observation span would append.

    Days run in order and each sees the rows appended before it, so the span is
    one ordered pass by (date, seq) over all days' candidates."""
    cand = backfill_candidates(observations, listings, days)
    return log_price_changes(parse_prices(cand), prices, date_first=True)
