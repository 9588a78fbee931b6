"""Approximate answers stay within their bounds, models meet their quality
bars and are repeatable, and the CSV export reads back unchanged."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rentlens.plans import campaign, listings, prices
from rentlens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_rank_error_bounded(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.canton: (r.n, r.median_rent) for r in
           listings.median_rent_by_canton(spark, folder).collect()}
    rows = read_table(spark, folder, "listings").select("canton", "url", "price_chf").distinct()
    by_canton = {}
    for r in rows.collect():
        by_canton.setdefault(r.canton, []).append(r.price_chf)
    assert set(got) == set(by_canton)
    for canton, values in by_canton.items():
        values.sort()
        n, median = got[canton]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks, (canton, median)
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_distinct_urls_within_five_percent(spark, sf01):
    got = {r.date: r for r in prices.distinct_urls_per_day(spark, sf01).collect()}
    obs = read_table(spark, sf01, "price_observations").dropDuplicates(["seq"])
    exact = obs.groupBy("date").agg(F.count(F.lit(1)).alias("n"),
                                    F.countDistinct("url").alias("urls")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.date].observations == r.n
        assert abs(got[r.date].approx_urls - r.urls) <= 0.05 * r.urls


def test_heavy_hitters_bounds(spark, odd):
    got = {r.url: r for r in prices.heavy_hitter_urls(spark, odd).collect()}
    obs = read_table(spark, odd, "price_observations").dropDuplicates(["seq"])
    n = obs.count()
    counts = {r.url: r["count"] for r in obs.groupBy("url").count().collect()}
    for url, c in counts.items():
        if c >= 0.01 * n:
            assert url in got
        if c < 0.009 * n:
            assert url not in got
    for url, r in got.items():
        assert abs(r.approx_count - counts[url]) <= 0.001 * n


def test_campaign_model_auc_and_repeatable(spark, sf01):
    scores = campaign.campaign_response_model(spark, sf01)
    raw = read_table(spark, sf01, "bank_marketing")
    labels = (raw.where(F.col("campaign_outcome").isin("yes", "no"))
              .groupBy("client_id").agg(F.max((F.col("campaign_outcome") == "yes")
                                              .cast("double")).alias("label")))
    joined = scores.join(labels, "client_id")
    assert scores.where((F.col("p_yes") < 0) | (F.col("p_yes") > 1)).count() == 0
    assert scores.where(F.col("client_id") % 5 != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_yes", labelCol="label") \
        .evaluate(joined)
    assert auc >= 0.75
    again = campaign.campaign_response_model(spark, sf01)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scores.collect()))


def test_rent_model_error_and_repeatable(spark, sf01):
    est = listings.rent_estimate_model(spark, sf01)
    stored = read_table(spark, sf01, "listings")
    one = stored.groupBy("url").agg(F.min("date_scraped").alias("d"),
                                    F.min("price_chf").alias("p"))
    scored = est.join(one, "url")
    assert scored.where(F.col("d") < F.lit("2024-04-15").cast("date")).count() == 0
    ape = scored.select((F.abs(F.col("estimated_rent") - F.col("p")) / F.col("p")).alias("e"))
    assert ape.agg(F.percentile("e", 0.5)).first()[0] <= 0.2
    again = listings.rent_estimate_model(spark, sf01)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, est.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_campaign_csv_round_trip(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    out = {r.table_name: (r.rows, r.same_values)
           for r in campaign.write_campaign_csv(spark, folder).collect()}
    raw = read_table(spark, folder, "bank_marketing")
    from rentlens.operators import campaign as C
    n = C.accepted(raw).count()
    assert out == {"client": (n, True), "campaign": (n, True), "economics": (n, True)}


def test_new_listing_rent_index(spark, odd):
    got = {(r.canton, r.month): r for r in listings.new_listing_rent_index(spark, odd).collect()}
    stored = read_table(spark, odd, "listings").collect()
    first = {}
    for r in stored:
        key = (r.date_scraped, r.price_chf, r.canton)
        if r.url not in first or key < first[r.url]:
            first[r.url] = key
    groups = {}
    for d, p, c in first.values():
        if p > 0:
            groups.setdefault((c, d.replace(day=1)), []).append(p)
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].adverts == n
        assert abs(got[k].avg_rent - sum(values) / n) < 1e-6
        ranks = [i + 1 for i, v in enumerate(values) if v == got[k].median_rent]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
