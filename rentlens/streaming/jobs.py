"""Structured Streaming forms of the ingest, price-check, crawl and cleaning jobs.

Every job reads its input as a file stream and writes through
``foreachBatch`` into an append store whose partitions are keyed by the
micro-batch id (see :mod:`rentlens.sources.store`). A batch that is retried
after a failure overwrites its own partitions, and its commit marker is
written last, so a restart from the checkpoint neither loses nor doubles
rows. State that must outlive a batch (seen seq numbers, the latest price
per advert) lives in Spark's state store.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from rentlens.functions.text import int_or_null, is_integer_text
from rentlens.operators import campaign as C
from rentlens.operators import frontier as U
from rentlens.operators import history as H
from rentlens.operators import listings as L
from rentlens.session import checkpoint_root, ensure_on_workers
from rentlens.sources import prices as P
from rentlens.sources import store as S

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files at ``path`` (a folder, or one file)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A file stream lists a folder; a one-file glob keeps the folder as base.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _use_rocksdb(spark: SparkSession) -> None:
    """Large keyed state (one entry per seq or URL) belongs in RocksDB."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    ensure_on_workers(SparkSession.getActiveSession())
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# -- observations ---------------------------------------------------------
def dedupe_observations(spark: SparkSession, source: DataFrame, out_dir: str,
                        checkpoint: str) -> str:
    """Write each seq once to a Parquet sink; seen seqs are kept as state with
    no expiry, so a copy arriving any time later is still dropped."""
    _use_rocksdb(spark)
    writer = (source.dropDuplicates(["seq"]).writeStream.format("parquet")
              .outputMode("append").option("path", out_dir))
    _run(writer, checkpoint)
    return out_dir


def daily_observation_counts(spark: SparkSession, source: DataFrame, out_dir: str,
                             checkpoint: str) -> str:
    """Running per-date counts (distinct seq, and those with a valid price).
    No watermark: a row days late still lands in its own date. The counts
    table is replaced by each batch's complete result."""
    _use_rocksdb(spark)
    counts = (source.dropDuplicates(["seq"])
              .groupBy("date")
              .agg(F.count(F.lit(1)).alias("observations"),
                   F.count_if(is_integer_text("price_chf")).alias("valid")))

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return out_dir


# -- campaign -------------------------------------------------------------
CAMPAIGN_TABLES = ("client", "campaign", "economics")


def campaign_clean(spark: SparkSession, source: DataFrame, store: str, checkpoint: str,
                   year: int = 2022) -> str:
    """Per batch: recode, load passing rows into client, campaign and economics
    (sharing a row_id), and quarantine failing rows with their first reason."""

    def write(batch: DataFrame, batch_id: int) -> None:
        run = S.run_name("campaign_clean", batch_id)
        tagged = (batch.withColumn("reason", C.first_failure(batch, year))
                  .withColumn("row_id", F.concat_ws(":", F.lit(batch_id).cast("string"),
                                                    F.monotonically_increasing_id()
                                                    .cast("string"))))
        tagged = tagged.persist()
        good = tagged.where(F.col("reason").isNull())
        recoded = good.withColumns(C.recode_columns(year))
        for name in CAMPAIGN_TABLES:
            S.write_run(recoded.select("row_id", *C.TABLE_COLUMNS[name]), store, name, run)
        S.write_run(tagged.where(F.col("reason").isNotNull()).drop("row_id"), store,
                    "quarantine", run)
        S.commit_run(spark, store, run)
        tagged.unpersist()

    _run(source.writeStream.foreachBatch(write), checkpoint)
    return store


def read_campaign_store(spark: SparkSession, store: str) -> DataFrame:
    """Accepted rows, the three tables joined back by row_id."""
    parts = {}
    for name in CAMPAIGN_TABLES:
        cols = ("row_id",) + C.TABLE_COLUMNS[name]
        parts[name] = S.read_runs(spark, store, name, _schema_of(spark, store, name, cols))
    joined = (parts["client"]
              .join(parts["campaign"].drop("client_id"), "row_id")
              .join(parts["economics"].drop("client_id"), "row_id"))
    return joined.select(*C.RECODED_COLUMNS)


def _schema_of(spark, store, table, cols) -> StructType:
    schema = spark.read.parquet(S.table_dir(store, table)).schema
    return StructType([schema[c] for c in cols])


# -- listings -------------------------------------------------------------
LISTING_SCHEMA = ("url string, address string, zip string, city string, canton string, price_chf bigint, "
    "rooms string, area_m2 bigint, floor string, utilities_chf bigint, date_available date, "
    "date_scraped date, date_last_seen date")


def ingest_batch(spark: SparkSession, raw: DataFrame, listings: DataFrame, prices: DataFrame,
                 store: str, run: str) -> None:
    """One ingest run: new valid adverts become listings and first prices.

    Known URLs are the store at start plus every committed earlier run. New
    first prices get seq numbers after the greatest stored or appended seq,
    in date_scraped order. Listings, prices and rejects are written as ``run``
    and then committed together."""
    earlier = S.read_runs(spark, store, "listings", "url string", other_than=run)
    _store_new(spark, raw, listings.select("url").union(earlier),
               P.last_number(P.stored_prices(spark, prices, store, run)), store, run)


def _store_new(spark: SparkSession, raw: DataFrame, known: DataFrame, last: DataFrame | int,
               store: str, run: str) -> None:
    raw = raw.persist()
    valid, rejects = L.split_valid(raw)
    fresh = L.new_listings(valid, known)
    first = fresh.select("url", F.col("date_scraped").alias("date"), "price_chf")
    first = S.with_sequence(first, last, ["date", "url"])
    S.write_run(fresh, store, "listings", run)
    S.write_run(first.select("url", "date", "price_chf", "seq"), store, "prices", run)
    S.write_run(rejects, store, "rejects", run)
    S.commit_run(spark, store, run)
    raw.unpersist()


class UnseenAdverts(StatefulProcessor):
    """Lets through rejected rows, and valid rows whose URL no earlier micro-batch
    and not the store at start had. One call handles one bucket of URLs."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.urls = handle.getMapState("urls", "url string", "known boolean")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        for url in initialState["url"]:
            self.urls.updateValue((url,), (True,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known: dict[str | None, bool] = {}
        for frame in rows:
            for url in set(frame["url"][frame["valid"]]) - known.keys():
                known[url] = self.urls.containsKey((url,))
                if not known[url]:
                    self.urls.updateValue((url,), (True,))
            stays = [not valid or not known[url]
                     for url, valid in zip(frame["url"], frame["valid"])]
            yield frame.loc[stays, ["advert"]]

    def close(self) -> None:
        pass


def stream_listings(spark: SparkSession, source: DataFrame, listings: DataFrame,
                    prices: DataFrame, store: str, checkpoint: str) -> str:
    """Ingest extracted adverts as they arrive, with the batch ingest's rules.
    A URL stored by an earlier micro-batch is never stored again.

    ``listings`` and the store's runs are read into the stream's state when it
    first starts, so a micro-batch costs the same however large the store is. What
    other jobs add to the store later is looked up there, run by run; a later
    change of ``listings`` itself is not noticed."""
    ensure_on_workers(spark)
    _use_rocksdb(spark)
    job = "stream_listings"
    # Written by the first start only; what it names is in the state.
    at_start = f"{checkpoint.rstrip('/')}/runs-at-start"
    names = [(r,) for r in sorted(S.recorded_names(spark, store))]
    spark.createDataFrame(names, "run string").coalesce(1).write.mode("ignore").parquet(at_start)
    loaded = {r.run for r in spark.read.schema("run string").parquet(at_start).collect()}

    bucket = F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int").alias("bucket")
    stored = (listings.select("url")
              .union(S.read_named(spark, store, "listings", "url string", loaded))
              .where("url IS NOT NULL").distinct().select(bucket, "url"))
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    rows = L.reject_reason(source).select(
        bucket, "url", F.col("reject_reason").isNull().alias("valid"),
        F.to_json(F.struct(*source.columns), exact).alias("advert"))
    unseen = rows.groupBy("bucket").transformWithStateInPandas(
        UnseenAdverts(), "advert string", "Append", "None", stored.groupBy("bucket"))
    last = P.LastNumber(spark, prices, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        run = S.run_name(job, batch_id)
        others = S.runs_beyond(spark, store,
                               lambda name: name in loaded or name.startswith(f"{job}-"))
        raw = batch.select(F.from_json("advert", source.schema, exact).alias("r")).select("r.*")
        _store_new(spark, raw, S.read_named(spark, store, "listings", "url string", others),
                   last.before(run), store, run)

    _run(unseen.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return store


# -- price changes --------------------------------------------------------
CHANGE_OUT = ("url string, day int, price_chf bigint, seq bigint, outcome string")
CHANGE_STATE = ("day int, seq bigint, price bigint, max_seq bigint")
BUCKETS = 256
ROWS_AT_ONCE = 10_000


class PriceLog(StatefulProcessor):
    """The price rule for one bucket of adverts.

    The state maps each URL to its latest price with day and order, and to the
    greatest ``seq`` applied. One call handles all rows of a bucket, so the
    number of calls does not grow with the adverts. A URL without stored prices
    has no latest price, and its rows are rejected.

    Rows reach a bucket in any order, so a micro-batch's are kept until they can
    be sorted: as plain numbers, 25 bytes each, since one advert may have most of
    them. They are then walked, and results handed on, a part at a time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.urls = handle.getMapState("urls", "url string", CHANGE_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        numbers, seeds = {}, []
        kept = {"url": [], "seq": [], "day": [], "price_int": [], "valid": []}
        types = {"seq": "int64", "day": "int32", "price_int": "int64", "valid": "bool"}
        for frame in rows:
            for first in frame.drop_duplicates("url").itertuples():
                if first.url not in numbers:
                    numbers[first.url] = len(numbers)
                    seeds.append((first.seed_day, P.BEFORE_ALL, first.seed_price)
                                 if first.has_seed else None)
            kept["url"].append(np.array([numbers[u] for u in frame["url"]], "int32"))
            for name, dtype in types.items():
                # A copy, as a view would hold the whole frame.
                kept[name].append(frame[name].astype(dtype).to_numpy(copy=True))
        columns = [np.concatenate(kept.pop(name)) for name in ("url", *types)]
        order = np.lexsort((columns[1], columns[0]))
        urls, number = list(numbers), None
        for start in range(0, len(order), ROWS_AT_ONCE):
            part, out = order[start:start + ROWS_AT_ONCE], []
            for n, s, d, p, valid in zip(*[c[part].tolist() for c in columns]):
                if n != number:
                    if number is not None:
                        self._keep(urls[number], latest, max_seq)
                    number, found = n, self.urls.getValue((urls[n],))
                    if found is None:
                        latest, max_seq = seeds[n], None
                    else:
                        latest = None if found[1] is None else tuple(found[:3])
                        max_seq = found[3]
                if max_seq is not None and s <= max_seq:
                    continue
                max_seq = s
                if latest is None or not valid:
                    out.append((urls[n], d, None, s, "no_history" if valid else "bad_price"))
                elif p != latest[2]:
                    out.append((urls[n], d, p, s, "change"))
                    if (d, s) > latest[:2]:
                        latest = (d, s, p)
            if out:
                frame = pd.DataFrame(out, columns=["url", "day", "price_chf", "seq", "outcome"],
                                     dtype=object)
                yield frame.astype({"price_chf": "Int64", "seq": "int64", "day": "int32"})
        self._keep(urls[number], latest, max_seq)

    def _keep(self, url, latest, max_seq) -> None:
        self.urls.updateValue((url,), (*(latest or (None, None, None)), max_seq))

    def close(self) -> None:
        pass


def stream_price_changes(spark: SparkSession, source: DataFrame, prices: DataFrame,
                         store: str, checkpoint: str) -> str:
    """Log price changes as observations arrive. The latest stored price per
    URL seeds the state through a stream-static join; state never expires."""
    ensure_on_workers(spark)
    _use_rocksdb(spark)
    epoch = F.lit("1970-01-01").cast("date")
    # Materialised once at start (a reliable checkpoint), so each micro-batch
    # joins one row per URL instead of re-aggregating the whole price log.
    checkpoint_root(spark)
    seeds = H.latest_price(P.stored_prices(spark, prices, store)).select(
        "url", F.datediff("date", epoch).alias("seed_day"),
        F.col("price_chf").alias("seed_price")).checkpoint(eager=True)
    rows = (source.select("url", "seq", F.datediff("date", epoch).alias("day"),
                          int_or_null("price_chf").alias("price_int"))
            .join(seeds, "url", "left")
            .withColumns({"valid": F.col("price_int").isNotNull(),
                          "has_seed": F.col("seed_price").isNotNull(),
                          "bucket": F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int")})
            # Without nulls these columns stay integers in pandas, exact to 64 bits.
            .na.fill(0, ["price_int", "seed_day", "seed_price"]))
    changes = rows.groupBy("bucket").transformWithStateInPandas(
        PriceLog(), CHANGE_OUT, "Append", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        run = S.run_name("stream_price_changes", batch_id)
        batch = batch.withColumn("date", F.date_add(epoch, F.col("day"))).persist()
        found = batch.where(F.col("outcome") == "change")
        history = P.stored_prices(spark, prices, store, run)
        S.write_run(P.number_changes(found, history, found), store, "prices", run)
        S.write_run(batch.where(F.col("outcome") != "change")
                    .select("url", "date", "seq", F.col("outcome").alias("reason")),
                    store, "price_rejects", run)
        S.commit_run(spark, store, run)
        batch.unpersist()

    _run(changes.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return store


# -- crawl ------------------------------------------------------------------
SIGHTING_SCHEMA = ("url string, date date")
FRONTIER_SCHEMA = ("url string, site string, kind string, canton string, url_template string")


def stream_sightings(spark: SparkSession, source: DataFrame, store: str,
                     checkpoint: str) -> str:
    """Record (url, date) sightings of advert links per batch of result pages."""

    def write(batch: DataFrame, batch_id: int) -> None:
        run = S.run_name("stream_sightings", batch_id)
        S.write_run(U.sightings(batch), store, "sightings", run)
        S.commit_run(spark, store, run)

    _run(source.writeStream.foreachBatch(write), checkpoint)
    return store


def stream_frontier(spark: SparkSession, source: DataFrame, listings: DataFrame,
                    store: str, checkpoint: str) -> str:
    """Emit each batch's frontier URLs not emitted by an earlier batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        run = S.run_name("stream_frontier", batch_id)
        plan = U.plan_frontier(batch, listings)
        earlier = S.read_runs(spark, store, "frontier", FRONTIER_SCHEMA, other_than=run)
        S.write_run(plan.join(earlier.select("url"), "url", "left_anti"), store, "frontier",
                    run)
        S.commit_run(spark, store, run)

    _run(source.writeStream.foreachBatch(write), checkpoint)
    return store
