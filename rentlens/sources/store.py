"""Append-only store of Parquet tables with idempotent, all-or-nothing runs.

Plain Parquet has no transactions across tables, so each table is
partitioned by ``run``, the name of a job and the number of its run or stream
batch. Jobs may share a store and number their runs as they like:

* a run writes its partitions with dynamic partition overwrite, so a retry
  of the same run replaces its own output and never doubles it;
* after all its tables are written, the run is recorded in the ``runs``
  table; readers only see partitions of recorded runs, so the rows of one
  run (for example new listings and their first prices) appear together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.session import checkpoint_root

RUNS = "runs"
RECORD = "note string, merged string"
SNAPSHOT = "snapshot"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def table_dir(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def run_name(job: str, number: int) -> str:
    return f"{job}-{number}"


def write_run(df: DataFrame, store: str, table: str, run: str) -> None:
    """Write ``df`` as ``run`` of ``table``, replacing an earlier attempt."""
    (df.withColumn("run", F.lit(run))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(table_dir(store, table)))


def commit_run(spark: SparkSession, store: str, run: str, note: str = "") -> None:
    """Record ``run`` as finished; its partitions become visible."""
    write_run(spark.createDataFrame([(note, None)], RECORD), store, RUNS, run)


def _records(spark: SparkSession, store: str) -> DataFrame:
    path = table_dir(store, RUNS)
    schema = RECORD + ", run string"
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed_runs(spark: SparkSession, store: str) -> DataFrame:
    """Names of the finished runs, without those that a snapshot stands for."""
    records = _records(spark, store)
    merged = records.select(F.col("merged").alias("run"))
    return records.select("run").distinct().join(merged, "run", "left_anti")


def recorded_names(spark: SparkSession, store: str) -> set[str]:
    """All runs that ever finished, also those that a snapshot stands for."""
    rows = _records(spark, store).select("run", "merged").distinct().collect()
    return {name for row in rows for name in row if name}


def runs_beyond(spark: SparkSession, store: str, known: Callable[[str], bool]) -> set[str]:
    """Finished runs that may hold rows of a run that is not ``known``. A snapshot
    holds the rows of the runs merged in it."""
    parts: dict[str, set[str]] = {}
    for r in _records(spark, store).select("run", "merged").distinct().collect():
        parts.setdefault(r.run, set()).update([r.merged] if r.merged else [])
    merged = set().union(*parts.values())
    return {run for run, inside in parts.items() if run not in merged and not known(run)
            and not (run.startswith(SNAPSHOT) and all(
                known(m) for m in inside if not m.startswith(SNAPSHOT)))}


def last_note(spark: SparkSession, store: str, job: str) -> str | None:
    """The greatest note among the finished runs of ``job``, such as its last day."""
    run = F.coalesce("merged", "run")
    return (_records(spark, store).where(F.substring_index(run, "-", 1) == job)
            .agg(F.max("note")).first()[0])


def replace_table(df: DataFrame, store: str, table: str) -> DataFrame:
    """Write ``df`` as the whole content of a store that holds only ``table``.

    The new run's record names the runs before it, so readers switch at once. As
    after a merge, their folders are left for the operator to remove."""
    spark = df.sparkSession
    earlier = [(None, r.run) for r in committed_runs(spark, store).collect()]
    run = f"{table}-{uuid.uuid4().hex[:12]}"
    write_run(df, store, table, run)
    write_run(spark.createDataFrame([("", None), *earlier], RECORD).coalesce(1), store, RUNS, run)
    return read_runs(spark, store, table, df.schema)


def merge_runs(spark: SparkSession, store: str) -> list[str]:
    """Merge all finished runs into one snapshot; return the runs it stands for.

    The snapshot is a run of its own. Its record names the merged runs, and
    writing that record is what makes readers switch, in all tables at once. A
    merge that stops before leaves the runs as they are, and runs that finish
    meanwhile are not named, so they stay readable. The folders of the runs
    returned, ``<table>/run=<name>``, may be removed once no reader that started
    earlier is left; this function removes nothing."""
    runs = sorted(r.run for r in committed_runs(spark, store).collect())
    if len(runs) < 2:
        return []
    snapshot = f"{SNAPSHOT}-{uuid.uuid4().hex[:12]}"
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    named = spark.createDataFrame([(r,) for r in runs], "run string")
    for status in fs.listStatus(root):
        table = status.getPath().getName()
        if table == RUNS or not status.isDirectory():
            continue
        # Jobs may add columns of their own to a shared table.
        reader = spark.read.option("mergeSchema", "true")
        try:
            rows = reader.parquet(table_dir(store, table))
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            continue        # no run has written a row
        rows = rows.withColumn("run", F.col("run").cast("string"))
        write_run(rows.join(named, "run", "left_semi"), store, table, snapshot)
    earlier = _records(spark, store).join(named, "run", "left_semi").select("note", F.coalesce(
        "merged", "run").alias("merged"))
    also = named.select(F.lit(None).cast("string").alias("note"), F.col("run").alias("merged"))
    write_run(earlier.union(also).distinct().coalesce(1), store, RUNS, snapshot)
    return runs


def run_names(spark: SparkSession, store: str) -> set[str]:
    """The names in :func:`committed_runs`; few, as runs are merged from time to time."""
    return {r.run for r in committed_runs(spark, store).collect()}


def read_named(spark: SparkSession, store: str, table: str, schema: StructType | str,
               names: set[str]) -> DataFrame:
    """Rows of the named runs of ``table``. Files of other runs are not opened."""
    return _stored_rows(spark, store, table, schema).where(
        F.col("run").isin(sorted(names))).drop("run")


def _stored_rows(spark: SparkSession, store: str, table: str,
                 schema: StructType | str) -> DataFrame:
    # The schema is given, because a run without rows leaves no file to infer it from.
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    stored = StructType([f for f in schema.fields]).add("run", "string")
    path = table_dir(store, table)
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path)


def read_runs(spark: SparkSession, store: str, table: str, schema: StructType | str,
              other_than: str | None = None) -> DataFrame:
    """Rows of all committed runs of ``table``, or of all but one: a run that is
    repeated must not see what its first attempt wrote. The frame is empty
    when nothing was written yet."""
    runs = committed_runs(spark, store)
    if other_than is not None:
        runs = runs.where(F.col("run") != other_than)
    return _stored_rows(spark, store, table, schema).join(runs, "run", "left_semi").drop("run")


def with_sequence(df: DataFrame, start: DataFrame | int, order: list[str],
                  name: str = "seq") -> DataFrame:
    """Adds ``name``: consecutive integers from ``start`` + 1 following ``order``.

    A distributed zip-with-index: rows are range-partitioned and sorted on
    ``order`` (ties broken by all columns), each partition's row count is
    taken (one small row per partition), running offsets are computed over
    that small table and joined back. ``df`` should be deterministic (read
    from storage or checkpointed), because it is evaluated twice."""
    checkpoint_root(df.sparkSession)
    start_c = F.lit(start) if isinstance(start, int) else None
    keyed = df.repartitionByRange(*order, *[c for c in df.columns if c not in order]) \
        .sortWithinPartitions(*order, *[c for c in df.columns if c not in order]) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    keyed = keyed.checkpoint(eager=True)
    sizes = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                      F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = keyed.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    base = start_c if start_c is not None else F.lit(None)
    if start_c is None:
        out = out.crossJoin(F.broadcast(start.select(F.col(start.columns[0]).alias("_base"))))
        base = F.col("_base")
    out = out.withColumn(name, (base + F.col("_off") + (F.col("_mid") - F.col("_first")) + 1)
                         .cast("bigint"))
    return out.drop("_pid", "_mid", "_first", "_off", "_base")
