"""The run-partitioned store: jobs share it, and runs may be empty."""

import datetime

from rentlens.plans import jobs
from rentlens.sources import prices as P
from rentlens.sources import store as S

DAY = datetime.date(2024, 5, 30)


def test_a_first_run_without_rows_can_be_read(spark, scratch):
    none = spark.createDataFrame([], P.PRICE_SCHEMA)
    S.write_run(none, scratch, "prices", "a-1")
    S.commit_run(spark, scratch, "a-1")
    got = S.read_runs(spark, scratch, "prices", P.PRICE_SCHEMA)
    assert got.columns == ["url", "date", "price_chf", "seq"] and got.count() == 0


def test_jobs_with_the_same_number_keep_their_own_rows(spark, scratch):
    row = "url string, price_chf bigint"
    for job, price in (("one", 1), ("two", 2)):
        S.write_run(spark.createDataFrame([("u", price)], row), scratch, "prices",
                    S.run_name(job, 7))
    S.commit_run(spark, scratch, S.run_name("one", 7))
    assert [r.price_chf for r in S.read_runs(spark, scratch, "prices", row).collect()] == [1]
    S.commit_run(spark, scratch, S.run_name("two", 7))
    assert S.read_runs(spark, scratch, "prices", row).count() == 2
    assert S.read_runs(spark, scratch, "prices", row, other_than="two-7").count() == 1


def test_a_backfill_after_a_price_check_logs_nothing_twice(spark, scratch):
    obs = spark.createDataFrame(
        [(s, "u", DAY, str(p), None) for s, p in ((10, 5), (11, 6), (12, 5))],
        "seq bigint, url string, date date, price_chf string, fetched_at timestamp")
    stored = spark.createDataFrame([("u", DAY)], "url string, date_last_seen date")
    log = spark.createDataFrame([("u", datetime.date(2024, 1, 1), 4, 1)], P.PRICE_SCHEMA)
    jobs.run_check_prices(spark, obs, stored, log, scratch, 1, "2024-05-31")
    jobs.run_backfill(spark, obs, stored, log, scratch)
    jobs.run_check_prices(spark, obs, stored, log, scratch, 2, "2024-05-31")
    seqs = [r.seq for r in P.checked_prices(spark, scratch).collect()]
    assert sorted(seqs) == [10, 11, 12]


def test_a_snapshot_replaces_its_runs_at_once(spark, scratch):
    """Jobs write different columns; one run is empty and one never finished."""
    def write(run, rows, schema="url string, seq bigint"):
        S.write_run(spark.createDataFrame(rows, schema), scratch, "prices", run)

    def read():
        rows = S.read_runs(spark, scratch, "prices", "url string, seq bigint, page_id bigint")
        return sorted(map(tuple, rows.collect()), key=repr)

    write("a-1", [("u", 1), ("u", 1)])
    write("a-2", [("v", 2, 7)], "url string, seq bigint, page_id bigint")
    write("a-3", [])
    write("stopped-1", [("w", 9)])
    for run, note in (("a-1", "x"), ("a-2", "z"), ("a-3", "y")):
        S.commit_run(spark, scratch, run, note)
    before = read()
    assert before == [("u", 1, None), ("u", 1, None), ("v", 2, 7)]
    assert S.merge_runs(spark, scratch) == ["a-1", "a-2", "a-3"]
    assert read() == before and S.merge_runs(spark, scratch) == []
    write("a-4", [("x", 3)])
    S.commit_run(spark, scratch, "a-4", "w")
    assert len(S.merge_runs(spark, scratch)) == 2
    assert read() == sorted([*before, ("x", 3, None)], key=repr)
    assert S.last_note(spark, scratch, "a") == "z" and S.last_note(spark, scratch, "b") is None
