"""Bank-campaign export: recoding, checks, quarantine and the three-table split.

Recoding is exact: case and white space count, so 'Yes' or ' no' are not
mapped. Values outside a mapping become null, and the checks count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import make_date_or_null, month_number, sentinel_to_null, to_boolean

# Flag recodings: (column, values meaning true, values meaning false).
FLAGS = (
    ("credit_default", ("yes",), ("no", "unknown")),
    ("mortgage", ("yes",), ("no", "unknown")),
    ("previous_outcome", ("success",), ("failure", "nonexistent")),
    ("campaign_outcome", ("yes",), ("no",)),
)

TABLE_COLUMNS = {
    "client": ("client_id", "age", "job", "marital", "education", "credit_default", "mortgage"),
    "campaign": ("client_id", "number_contacts", "contact_duration",
                 "previous_campaign_contacts", "previous_outcome", "campaign_outcome",
                 "last_contact_date"),
    "economics": ("client_id", "cons_price_idx", "euribor_three_months"),
}
RECODED_COLUMNS = (
    "client_id", "age", "job", "marital", "education", "credit_default", "mortgage",
    "number_contacts", "contact_duration", "previous_campaign_contacts", "previous_outcome",
    "campaign_outcome", "last_contact_date", "cons_price_idx", "euribor_three_months")

# Checks in the order a row's first failure is reported.
CHECK_ORDER = ("education_unknown", "credit_default_unmapped", "mortgage_unmapped",
               "previous_outcome_unmapped", "campaign_outcome_unmapped", "bad_date", "dot_left")


def replace_literal(col: str, old: str, new: str) -> Column:
    """Every literal occurrence of ``old`` becomes ``new`` (no regex)."""
    return F.replace(F.col(col), F.lit(old), F.lit(new))


def recode_columns(year: int = 2022) -> dict[str, Column]:
    """The recoded value of every changed column, as expressions over raw columns."""
    education = replace_literal("education", ".", "_")
    cols = {
        "job": replace_literal("job", ".", "_"),
        "education": sentinel_to_null(education, "unknown"),
        "last_contact_date": make_date_or_null(F.lit(year), month_number("month"), F.col("day")),
    }
    for name, yes, no in FLAGS:
        cols[name] = to_boolean(name, yes, no)
    return cols


def recode(raw: DataFrame, year: int = 2022) -> DataFrame:
    """Every row recoded; unmappable values become null, nothing fails."""
    return raw.withColumns(recode_columns(year)).select(*RECODED_COLUMNS)


def check_flags(raw: DataFrame, year: int = 2022) -> dict[str, Column]:
    """Per check, a boolean column that is true when the row violates it,
    computed from the raw row."""
    rc = recode_columns(year)
    checks = {
        "education_unknown": F.coalesce(rc["education"].contains("unknown"), F.lit(False)),
        "bad_date": rc["last_contact_date"].isNull(),
        "dot_left": F.coalesce(rc["job"].contains(".") | rc["education"].contains("."),
                               F.lit(False)),
    }
    for name, _, _ in FLAGS:
        checks[f"{name}_unmapped"] = rc[name].isNull()
    return {k: checks[k] for k in CHECK_ORDER}


def check_counts(raw: DataFrame, year: int = 2022) -> DataFrame:
    """One row per check with its number of violating rows: one aggregate
    pass, combined map-side, whatever the input size."""
    flags = check_flags(raw, year)
    counts = raw.agg(*[F.count_if(c).alias(k) for k, c in flags.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in CHECK_ORDER)
    return counts.selectExpr(f"stack({len(CHECK_ORDER)}, {stack}) AS (check, violations)")


def first_failure(raw: DataFrame, year: int = 2022) -> Column:
    """The first violated check of a row in :data:`CHECK_ORDER`, else null."""
    expr = None
    for name, cond in check_flags(raw, year).items():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def quarantine(raw: DataFrame, year: int = 2022) -> DataFrame:
    """Raw rows that fail a check, unchanged, with the first reason."""
    return (raw.withColumn("reason", first_failure(raw, year))
            .where(F.col("reason").isNotNull()))


def accepted(raw: DataFrame, year: int = 2022) -> DataFrame:
    """Recoded rows that pass every check."""
    return (raw.withColumn("_reason", first_failure(raw, year))
            .where(F.col("_reason").isNull())
            .transform(lambda d: recode(d, year)))


def split_tables(df: DataFrame, tables: dict[str, tuple[str, ...]] = TABLE_COLUMNS
                 ) -> dict[str, DataFrame]:
    """One projection per output table; every row is kept."""
    return {name: df.select(*cols) for name, cols in tables.items()}


def client_duplicates(raw: DataFrame) -> DataFrame:
    """Client ids with two or more rows and whether those rows differ.

    Distinct rows are counted per client id with nulls equal to nulls, the
    way ``DISTINCT`` compares them."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("client_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") >= 2)
            .select("client_id", "copies", (F.col("variants") > 1).alias("conflicting")))


def conversion_by_segment(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("campaign_outcome").isin("yes", "no"))
    return (rows.groupBy("job", "month")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_if(F.col("campaign_outcome") == "yes").alias("successes"))
            .withColumn("rate", F.col("successes") / F.col("contacts")))


def monthly_indicators(raw: DataFrame) -> DataFrame:
    return (raw.groupBy("month")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.avg(F.coalesce(F.col("campaign_outcome") == "yes", F.lit(False)).cast("double"))
                 .alias("success_rate"),
                 F.avg("cons_price_idx").alias("avg_cons_price_idx"),
                 F.avg("euribor_three_months").alias("avg_euribor"),
                 F.avg("contact_duration").alias("avg_duration")))
