"""Bounded-error summaries: heavy hitters, distinct people and score deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.credits import credit_rows

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def heavy_credit_holders(principals: DataFrame, share: float = 0.01) -> DataFrame:
    """People billed on at least ``share`` of all principals rows.

    Counts are exact: one aggregation over the principals table, whose
    partial aggregates pre-sum the catch-all id in every map task.  The total
    ``N`` is the sum of those counts, read from the same aggregate as a
    scalar subquery, so the raw table is scanned once.
    """
    counts = (
        principals.where(F.col("principalId").isNotNull())
        .groupBy(F.col("principalId").alias("personId"))
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    total = counts.agg(F.sum("credits")).scalar()
    return counts.where(F.col("credits") >= F.lit(share) * total)


def credited_people_estimate(
    ranked: DataFrame, crew: DataFrame, principals: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate number of distinct people with a credit on ranked rows.

    HyperLogLog++ with relative standard deviation ``rsd``; each task keeps a
    fixed-size register array instead of a set of ids.
    """
    ids = credit_rows(ranked, crew, principals).where(F.col("personId").isNotNull())
    return ids.agg(F.approx_count_distinct("personId", rsd).cast("long").alias("people"))


def score_deciles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of ``rankingValue`` (NULLs ignored).

    One row per quantile 0.1 .. 0.9; each value is taken from the
    population and its rank is within ``n / accuracy`` of the exact one.
    No rows when there is no score.
    """
    qs = F.array(*[F.lit(q) for q in DECILES])
    summary = scored.agg(
        F.percentile_approx("rankingValue", qs, accuracy).alias("v")
    )
    return summary.select(
        F.posexplode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("rankingValue")))
    ).select("col.quantile", "col.rankingValue")
