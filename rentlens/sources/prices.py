"""The stored price log, shared by all jobs that append to it.

A row's ``seq`` is its place in the order of arrival at the store. It does not
come from the observation: observation numbers start anywhere, and a page or a
new advert has none. Every job numbers its rows after all that are stored, so no
two rows share a number and the last price appended on a date is the latest.
``observation_seq`` and ``page_id`` say where a price was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.history import latest_price
from rentlens.sources import store as S

PRICE_SCHEMA = "url string, date date, price_chf bigint, seq bigint"
LOG_SCHEMA = PRICE_SCHEMA + ", observation_seq bigint, page_id bigint"
BEFORE_ALL = -(1 << 63)


def stored_prices(spark: SparkSession, prices: DataFrame, store: str,
                  other_than: str | None = None) -> DataFrame:
    """The price log: the base table and every finished run."""
    appended = S.read_runs(spark, store, "prices", PRICE_SCHEMA, other_than)
    return prices.select("url", "date", "price_chf", "seq").unionByName(appended)


def latest_stored(history: DataFrame) -> DataFrame:
    """The latest stored price of each URL, numbered before everything that is
    still to be read, whatever numbers observations have."""
    return latest_price(history).withColumn("seq", F.lit(BEFORE_ALL))


def last_number(history: DataFrame) -> DataFrame:
    """The greatest number given so far, in one row."""
    return history.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("seq"))


class LastNumber:
    """The greatest number given so far, for a job that asks again and again:
    the base table and every finished run are read once, not for each answer."""

    def __init__(self, spark: SparkSession, prices: DataFrame, store: str) -> None:
        self.spark, self.store = spark, store
        self.value = last_number(prices).first()[0]
        self.read: set[str] = set()

    def before(self, run: str) -> int:
        """The greatest number in the log without ``run``."""
        finished = S.run_names(self.spark, self.store) - {run}
        if new := finished - self.read:
            rows = S.read_named(self.spark, self.store, "prices", PRICE_SCHEMA, new)
            self.value = max(self.value, last_number(rows).first()[0])
        self.read |= new
        return self.value


def number_changes(changes: DataFrame, history: DataFrame, read: DataFrame) -> DataFrame:
    """``changes`` numbered after ``history`` in the order of their observations.

    ``read`` holds the ``seq`` of all observations of this run. Their distances
    are kept, so nothing has to be sorted; gaps in the numbers do no harm."""
    ends = (history.select(F.col("seq").alias("last"), F.lit(None).cast("bigint").alias("first"))
            .union(read.select(F.lit(None).cast("bigint"), "seq"))
            .agg(F.max("last").alias("last"), F.min("first").alias("first")).first())
    moved = F.col("seq") - F.lit(ends["first"] or 0) + F.lit((ends["last"] or 0) + 1)
    return changes.select("url", "date", "price_chf", moved.cast("bigint").alias("seq"),
                          F.col("seq").alias("observation_seq"))


def checked_prices(spark: SparkSession, store: str) -> DataFrame:
    """Logged prices of observations, each with its observation's ``seq``."""
    log = S.read_runs(spark, store, "prices", LOG_SCHEMA)
    return log.where("observation_seq IS NOT NULL").select(
        "url", "date", "price_chf", F.col("observation_seq").alias("seq"))
