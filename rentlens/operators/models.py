"""Spark ML models: rent estimates for listings, campaign response scores.

Both pipelines are fitted with distributed MLlib estimators; features are
built with built-in expressions, and the same input gives the same output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import checkpoint_root


def _one_row_per(df: DataFrame, key: str) -> DataFrame:
    """One deterministic row per key: the smallest row by all columns."""
    rest = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.min(F.struct(*rest)).alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in rest]))


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh",
                                    handleInvalid="keep", dropLast=False))
    return stages


def rent_estimates(listings: DataFrame, split_date: str = "2024-04-15") -> DataFrame:
    """Estimated rent for adverts stored on or after ``split_date``.

    One row per URL; training rows are those stored before the split with a
    floor area and a positive price. The model is a linear regression of log
    rent on log area, rooms and canton, so the canton acts as a price level
    per square metre."""
    rows = (_one_row_per(listings, "url")
            .where(F.col("area_m2").isNotNull() & (F.col("price_chf") > 0))
            .withColumn("rooms_num",
                        F.coalesce(F.translate("rooms", ",", ".").try_cast("double"), F.lit(0.0)))
            .withColumn("log_area", F.log(F.greatest(F.col("area_m2"), F.lit(1)).cast("double")))
            .withColumn("label", F.log(F.col("price_chf").cast("double")))
            .withColumn("canton_key", F.coalesce("canton", F.lit("(none)"))))
    checkpoint_root(listings.sparkSession)
    rows = rows.checkpoint(eager=True)
    split = F.lit(split_date).cast("date")
    train = rows.where(F.col("date_scraped") < split)
    score = rows.where(~(F.col("date_scraped") < split) | F.col("date_scraped").isNull())
    pipe = Pipeline(stages=_categorical(["canton_key"]) + [
        VectorAssembler(inputCols=["log_area", "rooms_num", "canton_key_oh"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.001,
                         elasticNetParam=0.0)])
    model = pipe.fit(train)
    return (model.transform(score)
            .select("url", F.exp("prediction").alias("estimated_rent")))


# Features with a visible effect on the response; call length dominates.
# Job, education, marital status and contact day carry no signal and only
# add variance on small exports.
CAMPAIGN_NUMERIC = ("age", "contact_duration", "number_contacts", "previous_campaign_contacts",
                    "cons_price_idx", "euribor_three_months")
CAMPAIGN_CATEGORICAL = ("month", "previous_outcome", "credit_default")


def campaign_scores(raw: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """p_yes for held-out clients (client_id divisible by ``holdout_mod``).

    One row per client (the smallest row by all columns); rows whose outcome
    is not exactly 'yes' or 'no' are left out. Numeric features get a
    missing-value flag and are standardised; categories are one-hot coded
    with a bucket for unseen values. Logistic regression gives p_yes."""
    rows = (_one_row_per(raw, "client_id")
            .where(F.col("campaign_outcome").isin("yes", "no"))
            .withColumn("label", (F.col("campaign_outcome") == "yes").cast("double")))
    num_cols = []
    for c in CAMPAIGN_NUMERIC:
        rows = rows.withColumns({f"{c}_v": F.coalesce(F.col(c).cast("double"), F.lit(0.0)),
                                 f"{c}_na": F.col(c).isNull().cast("double")})
        num_cols += [f"{c}_v", f"{c}_na"]
    # The response rises steeply with call length: add its log and square.
    rows = rows.withColumns({
        "duration_log": F.log1p(F.greatest(F.col("contact_duration_v"), F.lit(0.0))),
        "duration_sq": F.pow(F.col("contact_duration_v") / 1000.0, 2)})
    num_cols += ["duration_log", "duration_sq"]
    for c in CAMPAIGN_CATEGORICAL:
        rows = rows.withColumn(f"{c}_k", F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("(none)")))
    cats = [f"{c}_k" for c in CAMPAIGN_CATEGORICAL]
    # Every pipeline stage reads the prepared rows; materialise them once
    # (a reliable checkpoint) instead of re-aggregating the export per stage.
    checkpoint_root(raw.sparkSession)
    rows = rows.checkpoint(eager=True)
    held = (F.col("client_id") % holdout_mod) == 0
    pipe = Pipeline(stages=_categorical(cats) + [
        VectorAssembler(inputCols=num_cols, outputCol="num"),
        StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["num_s"] + [f"{c}_oh" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=50)])
    model = pipe.fit(rows.where(~held))
    return (model.transform(rows.where(held))
            .select("client_id", vector_to_array("probability")[1].alias("p_yes")))
