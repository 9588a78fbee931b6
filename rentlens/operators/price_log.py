"""The change-only price log with hot URLs split across tasks.

The rule is sequential per URL: a candidate is appended when its price
differs from the latest (by (date, seq)) stored or appended row, and it
becomes the latest only if its key is greater. Walking every URL in one
task is exact but puts a URL that holds a large share of all observations
on one core. This module splits such URLs into ranges of seq that hold about
equally many rows and walks all these chunks in parallel:

* the first chunk of a URL starts from the true latest stored price, so its walk is
  exact; a later chunk starts from a guess, the row with the greatest key
  among the seed and all earlier chunks (it carries the true state's price
  unless a late row replaced it);
* each later chunk reports its first ``probe_rows`` rows with the guessed
  state after each, plus a summary (final state, smallest key after the
  probes, index of the last state change);
* the driver replays the probes of each URL's chunks in order from the true
  incoming state until the two walks provably agree: the states are equal,
  or the prices are equal and every remaining key is above both state keys,
  after which both walks append the same rows and are replaced by the same
  row. The probes and summaries hold a bounded number of rows per chunk;
* a chunk whose walk does not agree within its probes is walked again from
  the true state in its own job;
* the few decisions that differ are applied to the parallel output.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import checkpoint_root

OUT_SCHEMA = ("kind string, url string, chunk bigint, i bigint, date date, seq bigint, "
              "price_chf bigint, appended boolean, s_date date, s_seq bigint, s_price bigint, "
              "in_date date, in_seq bigint, in_price bigint, m_date date, m_seq bigint, "
              "last_change bigint")
_COLS = [c.split()[0] for c in OUT_SCHEMA.split(", ")]
DEFAULT_PROBE_ROWS = 64
DEFAULT_MAX_CHUNKS = 8192


def _walker(probe_rows: int):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        out = []
        run = {}

        def close():
            if key is not None and run["hot"]:
                m = run["min_after"]
                out.append(("S", key[0], key[1], run["i"], None, None, None, None,
                            run["state"][0], run["state"][1], run["state"][2],
                            run["incoming"][0], run["incoming"][1], run["incoming"][2],
                            None if m is None else m[0], None if m is None else m[1],
                            run["last_change"]))

        for pdf in batches:
            cols = {c: pdf[c].to_numpy() for c in
                    ("url", "chunk", "hot", "probe", "date", "seq", "price_chf",
                     "in_date", "in_seq", "in_price")}
            for r in range(len(pdf)):
                k = (cols["url"][r], int(cols["chunk"][r]))
                if k != key:
                    close()
                    key = k
                    incoming = (cols["in_date"][r], int(cols["in_seq"][r]),
                                int(cols["in_price"][r]))
                    run = {"hot": bool(cols["hot"][r]), "probe": bool(cols["probe"][r]),
                           "state": incoming, "incoming": incoming, "i": 0,
                           "min_after": None, "last_change": -1}
                d, s, p = cols["date"][r], int(cols["seq"][r]), int(cols["price_chf"][r])
                state = run["state"]
                appended = p != state[2]
                if appended and (d, s) > (state[0], state[1]):
                    run["state"] = (d, s, p)
                    run["last_change"] = run["i"]
                if appended:
                    out.append(("A", key[0], key[1], run["i"], d, s, p, True) + (None,) * 9)
                if run["probe"] and run["i"] < probe_rows:
                    st = run["state"]
                    out.append(("P", key[0], key[1], run["i"], d, s, p, appended,
                                st[0], st[1], st[2]) + (None,) * 6)
                elif run["hot"] and run["i"] >= probe_rows:
                    if run["min_after"] is None or (d, s) < run["min_after"]:
                        run["min_after"] = (d, s)
                run["i"] += 1
            if out:
                yield pd.DataFrame(out, columns=_COLS, dtype=object)
                out = []
        close()
        if out:
            yield pd.DataFrame(out, columns=_COLS, dtype=object)

    return walk


def _replay(probes: list, summary, true_in: tuple, probe_rows: int):
    """Replay a chunk's start from its true incoming state.

    Returns (final true state, corrections, agreed). Corrections are
    (seq, date, price, appended) for probe rows whose decision differs;
    ``agreed`` is False when the walks never agreed and the chunk must be
    walked again."""
    n = int(summary["i"])
    keys = [(r["date"], r["seq"]) for r in probes]
    tail_min = None if summary["m_seq"] is None else (summary["m_date"], summary["m_seq"])
    suffix = [None] * (len(probes) + 1)
    suffix[len(probes)] = tail_min
    for i in range(len(probes) - 1, -1, -1):
        nxt = suffix[i + 1]
        suffix[i] = keys[i] if nxt is None or keys[i] < nxt else nxt
    spec = (summary["in_date"], summary["in_seq"], summary["in_price"])
    spec_final = (summary["s_date"], summary["s_seq"], summary["s_price"])
    t = true_in
    fixes = []
    for i, r in enumerate(probes):
        if t == spec:
            return spec_final, fixes, True
        if t[2] == spec[2] and (suffix[i] is None or suffix[i] > max(t[:2], spec[:2])):
            return (spec_final if summary["last_change"] >= i else t), fixes, True
        appended = r["price_chf"] != t[2]
        if appended and keys[i] > t[:2]:
            t = (r["date"], r["seq"], r["price_chf"])
        if appended != r["appended"]:
            fixes.append((r["seq"], r["date"], r["price_chf"], appended))
        spec = (r["s_date"], r["s_seq"], r["s_price"])
    if n <= probe_rows:
        return t, fixes, True
    if t == spec or (t[2] == spec[2] and (tail_min is None or tail_min > max(t[:2], spec[:2]))):
        return (spec_final if summary["last_change"] >= len(probes) else t), fixes, True
    return None, [], False


def split_evenly(rows: DataFrame, chunks: int) -> DataFrame:
    """``rows`` with their ``chunk``, one of ``chunks`` ranges of (url, seq).

    The ranges hold about equally many rows, however unevenly observations
    arrived. Spark draws their limits from a sample, so the rows are kept."""
    return (rows.repartitionByRange(chunks, "url", "seq")
            .withColumn("chunk", F.spark_partition_id().cast("bigint")).checkpoint(eager=True))


def log_price_changes_split(candidates: DataFrame, seeds: DataFrame, chunk_rows: int,
                            probe_rows: int = DEFAULT_PROBE_ROWS,
                            unsplit=None, max_chunks: int = DEFAULT_MAX_CHUNKS) -> DataFrame:
    """The appended rows for seq-ordered ``candidates`` (url, date, price_chf,
    seq), with ``seeds`` (url, seed_date, seed_seq, seed_price) the latest
    stored price per URL. URLs with more than ``chunk_rows`` candidates are
    split into chunks of about that many rows. When no URL is that large,
    ``unsplit(candidates joined with seeds)`` gives the result instead."""
    spark = candidates.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cand = candidates.select("url", "date", "price_chf", "seq").join(seeds, "url")
    if unsplit is not None and _estimated_rows(cand) <= chunk_rows:
        # Too small for any URL to pass chunk_rows: skip the counting pass.
        # Both paths give the same rows; this only picks the cheaper plan.
        return unsplit(cand)
    # A URL is split when it has more than chunk_rows candidates and more than
    # 1/max_chunks of all of them; so at most max_chunks rows come back, a
    # proven bound for collecting and broadcasting. Evenly spread URLs are
    # never split: hashing already balances them.
    counts = cand.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    hot = (counts.crossJoin(F.broadcast(total))
           .where((F.col("n") > chunk_rows) & (F.col("n") * max_chunks > F.col("total")))
           .select("url", "n")).collect()
    if not hot and unsplit is not None:
        return unsplit(cand)
    # Cap the number of chunks, so the probes the driver replays stay bounded
    # (at most max_chunks * (probe_rows + 1) rows): a larger share of data
    # makes chunks longer, not more numerous.
    held = sum(r["n"] for r in hot)
    size = max(chunk_rows, -(-held // max_chunks))
    urls = F.broadcast(spark.createDataFrame([(r["url"],) for r in hot], "url string"))
    rows = (split_evenly(cand.join(urls, "url", "left_semi"), max(1, -(-held // size)))
            .withColumn("hot", F.lit(True))
            .unionByName(cand.join(urls, "url", "left_anti")
                         .withColumns({"chunk": F.lit(0).cast("bigint"), "hot": F.lit(False)})))
    # Guess for a chunk's incoming state: the greatest key so far (the seed
    # and every earlier chunk's rows). That row's price is the true state's
    # price unless a late row replaced it, and when it is the seed it is the
    # true state. One row per chunk: a bounded table.
    tops = (rows.where("hot").groupBy("url", "chunk")
            .agg(F.max(F.struct("date", "seq", "price_chf")).alias("m")))
    before = Window.partitionBy("url").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    guesses = (tops.withColumn("g", F.max("m").over(before))
               .where(F.col("g").isNotNull())
               .select("url", "chunk", "g"))
    seed = F.struct(F.col("seed_date").alias("date"), F.col("seed_seq").alias("seq"),
                    F.col("seed_price").alias("price_chf"))
    incoming = F.when(F.col("g").isNull() | (seed > F.col("g")), seed).otherwise(F.col("g"))
    rows = (rows.join(F.broadcast(guesses), ["url", "chunk"], "left")
            .withColumn("_in", incoming)
            .select("url", "chunk", "hot", F.col("g").isNotNull().alias("probe"),
                    "date", "seq", "price_chf",
                    F.col("_in.date").alias("in_date"), F.col("_in.seq").alias("in_seq"),
                    F.col("_in.price_chf").alias("in_price")))

    def walk(df: DataFrame) -> DataFrame:
        return (df.repartition(n_parts, F.xxhash64("url", "chunk"))
                .sortWithinPartitions("url", "chunk", "seq")
                .mapInPandas(_walker(probe_rows), OUT_SCHEMA))

    first = walk(rows).checkpoint(eager=True)
    info = first.where(F.col("kind").isin("P", "S")).collect()
    by_run = {}
    for r in info:
        by_run.setdefault((r["url"], r["chunk"]), {"P": [], "S": None})
        if r["kind"] == "P":
            by_run[(r["url"], r["chunk"])]["P"].append(r.asDict())
        else:
            by_run[(r["url"], r["chunk"])]["S"] = r.asDict()
    fixes, redo = [], []
    chunks_of = {}
    for u, c in by_run:
        chunks_of.setdefault(u, []).append(c)
    for url in sorted(chunks_of):
        chunks = sorted(chunks_of[url])
        s0 = by_run[(url, chunks[0])]["S"]
        true_state = (s0["s_date"], s0["s_seq"], s0["s_price"])
        for c in chunks[1:]:
            run = by_run[(url, c)]
            probes = sorted(run["P"], key=lambda p: p["i"])
            final, run_fixes, agreed = _replay(probes, run["S"], true_state, probe_rows)
            if not agreed:
                again = walk(rows.where((F.col("url") == url) & (F.col("chunk") == c))
                             .withColumns({"probe": F.lit(False),
                                           "in_date": F.lit(true_state[0]).cast("date"),
                                           "in_seq": F.lit(true_state[1]).cast("bigint"),
                                           "in_price": F.lit(true_state[2]).cast("bigint")})
                             ).checkpoint(eager=True)
                s = again.where(F.col("kind") == "S").first()
                final = (s["s_date"], s["s_seq"], s["s_price"])
                redo.append((url, c, again))
            else:
                fixes += [(url, c) + f for f in run_fixes]
            true_state = final
    out = first.where(F.col("kind") == "A")
    if redo:
        redone = spark.createDataFrame([(u, c) for u, c, _ in redo], "url string, chunk bigint")
        out = out.join(F.broadcast(redone), ["url", "chunk"], "left_anti")
        for _, _, again in redo:
            out = out.unionByName(again.where(F.col("kind") == "A"))
    result = out.select("url", "date", "price_chf", "seq")
    if fixes:
        fx = spark.createDataFrame(
            fixes, "url string, chunk bigint, seq bigint, date date, price_chf bigint, "
                   "appended boolean")
        result = (result.join(F.broadcast(fx.select("seq")), "seq", "left_anti")
                  .unionByName(fx.where("appended").select("url", "date", "price_chf", "seq")))
    return result.select("url", "date", "price_chf", "seq")


def _estimated_rows(df: DataFrame, min_row_bytes: int = 8) -> int:
    """Rows ``df`` may hold, from the optimizer's estimate: its row count
    when known, else its size over a deliberately small row size (the size
    estimate of compressed files runs low)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    rows = stats.rowCount()
    if rows is not None and rows.isDefined():
        return int(str(rows.get()))
    return int(str(stats.sizeInBytes())) // min_row_bytes


def default_chunk_rows(spark) -> int:
    """Candidates per URL above which a URL is split: the session setting
    ``spark.rentlens.priceLog.chunkRows``, else one million."""
    value = spark.conf.get("spark.rentlens.priceLog.chunkRows", None)
    return int(value) if value else 1_000_000

