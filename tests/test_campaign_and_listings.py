"""Campaign cleaning, CSV round trips and listing validation on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rentlens.operators import campaign as C
from rentlens.operators import listings as L
from rentlens.plans.campaign import CampaignCheckError, clean_campaign, run_clean_campaign
from rentlens.sources.csv import read_csv, write_csv

BANK = ("client_id bigint, age bigint, job string, marital string, education string, "
        "credit_default string, mortgage string, month string, day bigint, "
        "contact_duration bigint, number_contacts bigint, previous_campaign_contacts bigint, "
        "previous_outcome string, cons_price_idx double, euribor_three_months double, "
        "campaign_outcome string")
GOOD = [
    (0, 41, "admin.", "married", "basic.4y", "no", "yes", "may", 13, 261, 1, 0, "nonexistent",
     93.5, 4.85, "no"),
    (1, 29, "unknown", "unknown", "unknown", "unknown", "unknown", "dec", 31, 90, 2, 1,
     "success", 92.25, 1.3, "yes"),
    (2, 57, "blue-collar", "single", "a.b.c", "yes", "no", "feb", 28, 15, 3, 2, "failure",
     94.0, 0.75, "no"),
]


def _bank(spark, rows):
    return spark.createDataFrame(rows, BANK)


def test_clean_campaign_values(spark):
    out = {r.client_id: r for r in clean_campaign(_bank(spark, GOOD)).collect()}
    assert (out[0].job, out[0].education, out[0].credit_default, out[0].mortgage) == \
        ("admin_", "basic_4y", False, True)
    assert (out[1].job, out[1].education, out[1].previous_outcome, out[1].campaign_outcome) == \
        ("unknown", None, True, True)
    assert out[1].last_contact_date == dt.date(2022, 12, 31)
    assert (out[2].education, out[2].credit_default, out[2].last_contact_date) == \
        ("a_b_c", True, dt.date(2022, 2, 28))


@pytest.mark.parametrize("change, check", [
    ({4: "unknown.x"}, "education_unknown"),
    ({6: "maybe"}, "mortgage_unmapped"),
    ({6: None}, "mortgage_unmapped"),
    ({15: "unknown"}, "campaign_outcome_unmapped"),
    ({7: "feb", 8: 29}, "bad_date"),
    ({5: "Yes"}, "credit_default_unmapped"),
])
def test_bad_input_fails_and_writes_nothing(spark, scratch, change, check):
    rows = [list(r) for r in GOOD]
    for i, v in change.items():
        rows[2][i] = v
    with pytest.raises(CampaignCheckError) as err:
        run_clean_campaign(_bank(spark, [tuple(r) for r in rows]), scratch)
    assert err.value.counts[check] == 1
    assert not os.listdir(scratch)


def test_clean_job_writes_three_tables_that_read_back(spark, scratch):
    paths = run_clean_campaign(_bank(spark, GOOD), scratch)
    recoded = C.recode(_bank(spark, GOOD))
    for name, cols in C.TABLE_COLUMNS.items():
        expected = recoded.select(*cols)
        back = read_csv(spark, paths[name], expected.schema, null_tokens=("",))
        assert back.columns == list(cols)
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    # a second run replaces the first
    run_clean_campaign(_bank(spark, GOOD), scratch)
    assert read_csv(spark, paths["client"], "client_id bigint").count() == 3


def test_csv_reader_null_tokens_and_spaces(spark, scratch):
    # Made-up text values: null tokens, padding, quotes and separators.
    rows = [(1, "NA", " padded ", 'say "hi", ok'), (2, "null", "", "N/A"),
            (3, "nan", "x", None), (4, "NaN", "NULL", "keep")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = write_csv(df, f"{scratch}/t")
    back = {r.id: (r.a, r.b, r.c) for r in
            read_csv(spark, path, "id bigint, a string, b string, c string").collect()}
    assert back[1] == (None, " padded ", 'say "hi", ok')
    assert back[2] == (None, None, None)
    assert back[3] == (None, "x", None)
    assert back[4] == (None, None, "keep")


def test_recode_never_fails_and_quarantine_reasons(spark):
    rows = [list(r) for r in GOOD] + [list(GOOD[0]), list(GOOD[0])]
    rows[3][5], rows[4][7] = " no", "Jun"
    raw = _bank(spark, [tuple(r) for r in rows])
    assert C.recode(raw).count() == 5
    reasons = sorted(r.reason for r in C.quarantine(raw).collect())
    assert reasons == ["bad_date", "credit_default_unmapped"]
    counts = {r.check: r.violations for r in C.check_counts(raw).collect()}
    assert len(counts) == 7 and counts["bad_date"] == 1 and counts["dot_left"] == 0
    assert C.accepted(raw).count() == 3


RAW = ("item_id bigint, site string, address string, zip_code string, city string, "
       "canton string, rooms string, area_m2 string, price_chf string, date_scraped date, "
       "date_available string, date_last_seen date, floor string, utilities_chf string, "
       "url string, fetched_at timestamp")


def _raw_row(item, **kw):
    base = dict(site="scout", address="Musterweg 7", zip_code="7000", city="Chur", canton="GR",
                rooms="3,5", area_m2="85", price_chf="1850", date_scraped=dt.date(2024, 4, 1),
                date_available="1.4.2021", date_last_seen=dt.date(2024, 4, 1), floor="",
                utilities_chf="200", url=f"https://www.example.com/d/{item}",
                fetched_at=dt.datetime(2024, 4, 1, 8))
    base.update(kw)
    return (item, base["site"], base["address"], base["zip_code"], base["city"],
            base["canton"], base["rooms"], base["area_m2"], base["price_chf"],
            base["date_scraped"], base["date_available"], base["date_last_seen"],
            base["floor"], base["utilities_chf"], base["url"], base["fetched_at"])


def test_validation_edge_cases(spark):
    cases = {
        1: ({"price_chf": "0"}, None), 2: ({"price_chf": "1850.50"}, "bad_price"),
        3: ({"price_chf": "auf Anfrage"}, "bad_price"), 4: ({"price_chf": None}, "bad_price"),
        5: ({"price_chf": "1’850"}, "bad_price"), 6: ({"zip_code": "0123"}, None),
        7: ({"zip_code": "800"}, "bad_zip"), 8: ({"zip_code": "CH-8000"}, "bad_zip"),
        9: ({"zip_code": "8000 "}, "bad_zip"), 10: ({"zip_code": None}, "bad_zip"),
        11: ({"rooms": ""}, "no_rooms"), 12: ({"city": None}, "no_city"),
        13: ({"address": ""}, "no_address"), 14: ({"canton": None}, "no_canton"),
        15: ({"zip_code": "８０００"}, None), 16: ({"price_chf": " -5 "}, None),
        17: ({"price_chf": "99999999999999999999"}, "bad_price"),
    }
    raw = spark.createDataFrame([_raw_row(i, **kw) for i, (kw, _) in cases.items()], RAW)
    valid, rejects = L.split_valid(raw)
    got = {r.item_id: r.reject_reason for r in rejects.collect()}
    got.update({r.item_id: None for r in valid.collect()})
    assert got == {i: reason for i, (_, reason) in cases.items()}
    assert valid.count() + rejects.count() == raw.count()


def test_optional_fields(spark):
    cases = {1: dict(utilities_chf="1’050.–"), 2: dict(area_m2="85.5"),
             3: dict(date_available="31.02.2021"), 4: dict(date_available="01.04.21"),
             5: dict(date_available=" 1.04.2024"), 6: dict(date_available="sofort"),
             7: dict(floor="EG", area_m2=" 85 ")}
    raw = spark.createDataFrame([_raw_row(i, **kw) for i, kw in cases.items()], RAW)
    rows = {r.item_id: r for r in L.validate_listings(raw).collect()}
    assert rows[1].utilities_chf is None and rows[2].area_m2 is None
    assert rows[3].date_available is None and rows[4].date_available is None
    assert rows[5].date_available == dt.date(2024, 4, 1) and rows[6].date_available is None
    assert rows[7].floor == "EG" and rows[7].area_m2 == 85 and rows[1].floor is None


def test_new_listing_picks_earliest_fetch(spark):
    t = dt.datetime
    raw = spark.createDataFrame([
        _raw_row(5, url="u", price_chf="900", fetched_at=t(2024, 4, 2)),
        _raw_row(3, url="u", price_chf="800", fetched_at=t(2024, 4, 1)),
        _raw_row(4, url="u", price_chf="700", fetched_at=t(2024, 4, 1)),
        _raw_row(6, url="stored", fetched_at=t(2024, 4, 1))], RAW)
    valid, _ = L.split_valid(raw)
    listings = spark.createDataFrame([("stored",)], "url string")
    got = [(r.url, r.price_chf) for r in L.new_listings(valid, listings).collect()]
    assert got == [("u", 800)]
    again = L.new_listings(valid, listings.unionByName(L.new_listings(valid, listings)
                                                       .select("url")))
    assert again.count() == 0


def test_dedupe_store_takes_extremes(spark):
    d = dt.date
    rows = spark.createDataFrame(
        [("u", d(2024, 1, 5), d(2024, 2, 1)), ("u", d(2024, 1, 1), d(2024, 1, 20))],
        "url string, date_scraped date, date_last_seen date")
    cols = {c: F.lit(None).cast(t) for c, t in [
        ("address", "string"), ("zip", "string"), ("city", "string"), ("canton", "string"),
        ("price_chf", "bigint"), ("rooms", "string"), ("area_m2", "bigint"),
        ("floor", "string"), ("utilities_chf", "bigint"), ("date_available", "date")]}
    r = L.dedupe_store(rows.withColumns(cols)).collect()[0]
    assert (r.date_scraped, r.date_last_seen, r.copies) == (d(2024, 1, 1), d(2024, 2, 1), 2)
