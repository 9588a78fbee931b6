"""Named queries and the cleaning job for the bank-campaign export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import campaign as C
from rentlens.sources.tables import read_table


class CampaignCheckError(ValueError):
    """A cleaning check failed; ``counts`` maps each check to its violations."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        failed = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"campaign cleaning checks failed: {failed}")


def _raw(spark, folder):
    return read_table(spark, folder, "bank_marketing")


# Recoding in SQL, column by column (see operators.campaign).
_MONTH_SQL = ("CASE month " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(
        ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], 1))
    + " END")
_DATE_SQL = (f"CASE WHEN day BETWEEN 1 AND 31 AND ({_MONTH_SQL}) IS NOT NULL THEN "
             f"TRY_CAST(printf('2022-%02d-%02d', {_MONTH_SQL}, day) AS DATE) END")
RECODED_SELECT_SQL = f"""
  client_id, age, replace(job, '.', '_') AS job, marital,
  CASE WHEN replace(education, '.', '_') <> 'unknown' THEN replace(education, '.', '_') END
    AS education,
  CASE WHEN credit_default = 'yes' THEN true WHEN credit_default IN ('no', 'unknown') THEN false END
    AS credit_default,
  CASE WHEN mortgage = 'yes' THEN true WHEN mortgage IN ('no', 'unknown') THEN false END
    AS mortgage,
  number_contacts, contact_duration, previous_campaign_contacts,
  CASE WHEN previous_outcome = 'success' THEN true
       WHEN previous_outcome IN ('failure', 'nonexistent') THEN false END AS previous_outcome,
  CASE WHEN campaign_outcome = 'yes' THEN true WHEN campaign_outcome = 'no' THEN false END
    AS campaign_outcome,
  {_DATE_SQL} AS last_contact_date, cons_price_idx, euribor_three_months"""


# -- recode_campaign ------------------------------------------------------
def recode_campaign(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Every campaign row recoded to clean types; unmappable values null."""
    return C.recode(_raw(spark, folder), year)


RECODE_CAMPAIGN_SQL = f"SELECT {RECODED_SELECT_SQL} FROM bank_marketing"


# -- campaign_checks ------------------------------------------------------
def campaign_checks(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Violations per cleaning check, all seven, in one pass."""
    return C.check_counts(_raw(spark, folder), year)


RAW_WITH_RECODED_SQL = f"""SELECT *,
  replace(job, '.', '_') AS r_job,
  CASE WHEN replace(education, '.', '_') <> 'unknown' THEN replace(education, '.', '_') END
    AS r_education,
  CASE WHEN credit_default = 'yes' THEN true WHEN credit_default IN ('no', 'unknown') THEN false END
    AS r_credit_default,
  CASE WHEN mortgage = 'yes' THEN true WHEN mortgage IN ('no', 'unknown') THEN false END
    AS r_mortgage,
  CASE WHEN previous_outcome = 'success' THEN true
       WHEN previous_outcome IN ('failure', 'nonexistent') THEN false END AS r_previous_outcome,
  CASE WHEN campaign_outcome = 'yes' THEN true WHEN campaign_outcome = 'no' THEN false END
    AS r_campaign_outcome,
  {_DATE_SQL} AS r_last_contact_date
FROM bank_marketing"""

CAMPAIGN_CHECKS_SQL = f"""
WITH r AS (SELECT {RECODED_SELECT_SQL} FROM bank_marketing)
SELECT * FROM (VALUES
  ('education_unknown', (SELECT count(*) FROM r WHERE contains(education, 'unknown'))),
  ('credit_default_unmapped', (SELECT count(*) FROM r WHERE credit_default IS NULL)),
  ('mortgage_unmapped', (SELECT count(*) FROM r WHERE mortgage IS NULL)),
  ('previous_outcome_unmapped', (SELECT count(*) FROM r WHERE previous_outcome IS NULL)),
  ('campaign_outcome_unmapped', (SELECT count(*) FROM r WHERE campaign_outcome IS NULL)),
  ('bad_date', (SELECT count(*) FROM r WHERE last_contact_date IS NULL)),
  ('dot_left', (SELECT count(*) FROM r WHERE contains(job, '.') OR contains(education, '.')))
) AS t("check", violations)
"""


REASON_CASE_SQL = """CASE
      WHEN coalesce(contains(r_education, 'unknown'), false) THEN 'education_unknown'
      WHEN r_credit_default IS NULL THEN 'credit_default_unmapped'
      WHEN r_mortgage IS NULL THEN 'mortgage_unmapped'
      WHEN r_previous_outcome IS NULL THEN 'previous_outcome_unmapped'
      WHEN r_campaign_outcome IS NULL THEN 'campaign_outcome_unmapped'
      WHEN r_last_contact_date IS NULL THEN 'bad_date'
      WHEN coalesce(contains(r_job, '.') OR contains(r_education, '.'), false) THEN 'dot_left'
    END"""


# -- campaign_quarantine --------------------------------------------------
def campaign_quarantine(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Rows that would fail cleaning, unchanged, with the first reason."""
    return C.quarantine(_raw(spark, folder), year).select(
        "client_id", "job", "education", "credit_default", "mortgage", "previous_outcome",
        "campaign_outcome", "month", "day", "reason")


CAMPAIGN_QUARANTINE_SQL = f"""
SELECT client_id, job, education, credit_default, mortgage, previous_outcome, campaign_outcome,
  month, day, reason FROM (
  SELECT client_id, job, education, credit_default, mortgage, previous_outcome,
    campaign_outcome, month, day,
    {REASON_CASE_SQL} AS reason
  FROM ({RAW_WITH_RECODED_SQL})) WHERE reason IS NOT NULL
"""


ACCEPTED_CAMPAIGN_SQL = (f"SELECT {RECODED_SELECT_SQL} FROM ({RAW_WITH_RECODED_SQL}) "
                         f"WHERE ({REASON_CASE_SQL}) IS NULL")


# -- campaign_client_duplicates -------------------------------------------
def campaign_client_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return C.client_duplicates(_raw(spark, folder))


CAMPAIGN_CLIENT_DUPLICATES_SQL = """
SELECT client_id, count(*) AS copies,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_marketing b2
                         WHERE b2.client_id = b.client_id)) > 1 AS conflicting
FROM bank_marketing b GROUP BY client_id HAVING count(*) >= 2
"""


# -- campaign_conversion_by_segment ---------------------------------------
def campaign_conversion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return C.conversion_by_segment(_raw(spark, folder))


CAMPAIGN_CONVERSION_BY_SEGMENT_SQL = """
SELECT job, month, count(*) AS contacts, count(*) FILTER (WHERE campaign_outcome = 'yes')
  AS successes,
  count(*) FILTER (WHERE campaign_outcome = 'yes') / count(*) AS rate
FROM bank_marketing WHERE campaign_outcome IN ('yes', 'no') GROUP BY job, month
"""


# -- campaign_monthly_indicators ------------------------------------------
def campaign_monthly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return C.monthly_indicators(_raw(spark, folder))


CAMPAIGN_MONTHLY_INDICATORS_SQL = """
SELECT month, count(*) AS contacts,
  avg(CASE WHEN campaign_outcome = 'yes' THEN 1.0 ELSE 0.0 END) AS success_rate,
  avg(cons_price_idx) AS avg_cons_price_idx, avg(euribor_three_months) AS avg_euribor,
  avg(contact_duration) AS avg_duration
FROM bank_marketing GROUP BY month
"""


# -- clean_campaign -------------------------------------------------------
def clean_campaign_tables(raw: DataFrame, year: int = 2022) -> dict[str, DataFrame]:
    """Check every row, then split the recoded rows into the three tables.

    One aggregate pass counts all violations; if any check fails,
    :class:`CampaignCheckError` carries the counts and nothing is returned
    for writing."""
    counts = {r["check"]: r["violations"] for r in C.check_counts(raw, year).collect()}
    if any(counts.values()):
        raise CampaignCheckError(counts)
    return C.split_tables(C.recode(raw, year))


def clean_campaign(raw: DataFrame, year: int = 2022) -> DataFrame:
    """The cleaned rows (all three tables' columns, row by row) after every
    check passed; raises :class:`CampaignCheckError` otherwise."""
    clean_campaign_tables(raw, year)
    return C.recode(raw, year)


def run_clean_campaign(raw: DataFrame, out_dir: str, year: int = 2022) -> dict[str, str]:
    """The cleaning job: check all rows, then write client, campaign and
    economics as header CSV folders, each replacing earlier output."""
    from rentlens.sources.csv import write_csv_tables
    tables = clean_campaign_tables(raw, year)
    return write_csv_tables(tables, out_dir)


# -- write_campaign_csv ---------------------------------------------------
def write_campaign_csv(spark: SparkSession, folder: str, out_dir: str | None = None,
                       year: int = 2022) -> DataFrame:
    """Write the three cleaned tables of the accepted rows as CSV, read them
    back, and report rows and whether every value survived."""
    from rentlens.session import run_dir
    from rentlens.sources.csv import compare_round_trip, write_csv_tables
    raw = _raw(spark, folder)
    tables = C.split_tables(C.accepted(raw, year))
    out_dir = out_dir or run_dir(spark, "campaign-csv")
    paths = write_csv_tables(tables, out_dir)
    return compare_round_trip(spark, tables, paths)


# -- campaign_response_model ----------------------------------------------
def campaign_response_model(spark: SparkSession, folder: str) -> DataFrame:
    """p_yes for held-out clients (client_id divisible by 5)."""
    from rentlens.operators.models import campaign_scores
    return campaign_scores(_raw(spark, folder))

