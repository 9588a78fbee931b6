"""Reports of the campaign export and of rejected adverts on a few written-out rows."""

from rentlens.operators import campaign as C
from rentlens.operators import listings as L

COLUMNS = ("client_id bigint, job string, month string, campaign_outcome string, "
           "cons_price_idx double, euribor_three_months double, contact_duration bigint")
# Made-up clients: 1 has equal rows with a null, 2 has differing ones, 3 is alone.
ROWS = [(1, "admin.", "may", "yes", 90.0, None, 100),
        (1, "admin.", "may", "yes", 90.0, None, 100),
        (2, "admin.", "may", "no", 93.0, 4.0, 400),
        (2, "admin.", "jun", "no", 93.0, 4.0, 300),
        (3, None, "jun", None, None, 2.0, None)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_client_duplicates(spark):
    got = C.client_duplicates(spark.createDataFrame(ROWS, COLUMNS))
    assert _rows(got) == [(1, 2, False), (2, 2, True)]


def test_conversion_leaves_out_unknown_outcomes(spark):
    got = C.conversion_by_segment(spark.createDataFrame(ROWS, COLUMNS))
    assert _rows(got) == [("admin.", "jun", 1, 0, 0.0), ("admin.", "may", 3, 2, 2 / 3)]


def test_monthly_indicators_average_known_values(spark):
    got = C.monthly_indicators(spark.createDataFrame(ROWS, COLUMNS))
    assert _rows(got) == [("jun", 2, 0.0, 93.0, 3.0, 300.0), ("may", 3, 2 / 3, 91.0, 4.0, 200.0)]


def test_first_failed_check_names_the_reason(spark):
    good = {"site": "gate", "price_chf": "1500", "zip_code": "8000", "rooms": "3.5",
            "address": "Weg 1", "city": "Ort", "canton": "zh"}
    changes = [{}, {}, {"price_chf": "on request", "zip_code": "1"}, {"zip_code": "80001"},
               {"zip_code": None, "site": "scout"}, {"rooms": "", "city": None},
               {"address": None}, {"city": ""}, {"canton": None}]
    raw = spark.createDataFrame([tuple((good | c).values()) for c in changes],
                                ", ".join(f"{name} string" for name in good))
    assert _rows(L.outcome_counts(raw)) == [
        ("gate", "bad_price", 1), ("gate", "bad_zip", 1), ("gate", "no_address", 1),
        ("gate", "no_canton", 1), ("gate", "no_city", 1), ("gate", "no_rooms", 1),
        ("gate", "valid", 2), ("scout", "bad_zip", 1)]
