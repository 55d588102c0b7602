"""Approximate answers checked against exact ones on the generated tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reelrank import jobs
from reelrank.operators.sketches import heavy_credit_holders


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_credited_people_estimate_within_five_percent(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    exact = jobs.person_credit_counts(spark, folder).count()
    estimate = jobs.credited_people_estimate(spark, folder).first().people
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_deciles_are_population_values_near_their_rank(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    values = sorted(
        r.rankingValue
        for r in jobs.movie_ranking(spark, folder).where(F.col("rankingValue").isNotNull()).collect()
    )
    n = len(values)
    deciles = jobs.ranking_score_deciles(spark, folder).collect()
    assert [round(r.quantile, 10) for r in deciles] == [round(0.1 * k, 10) for k in range(1, 10)]
    for r in deciles:
        target = math.ceil(r.quantile * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.rankingValue]
        assert positions, r
        assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_heavy_holders_bounds(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    principals = spark.read.parquet(os.path.join(folder, "principals.parquet"))
    exact = {
        r.principalId: r.n
        for r in principals.where(F.col("principalId").isNotNull())
        .groupBy("principalId")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    total = sum(exact.values())
    reported = {r.personId: r.credits for r in heavy_credit_holders(principals).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * total:
            assert pid in reported
    for pid, est in reported.items():
        assert exact[pid] >= 0.005 * total
        assert exact[pid] <= est <= exact[pid] + 0.001 * total
    assert "nm0000000007" in reported


def test_heavy_holders_on_made_up_skew(spark):
    rows = [("hot",)] * 400 + [(f"p{i}",) for i in range(600)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "principalId string").withColumn("titleId", F.lit("t"))
    got = {r.personId: r.credits for r in heavy_credit_holders(df).collect()}
    assert got == {"hot": 400}
