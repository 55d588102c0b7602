"""The two reports on the golden and edge tables, in order, exact doubles."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.operators.ranking import rank_titles
from reelrank.plans.reports import build_reports
from tests import fixtures


def _ranking(df):
    return [(r.titleId, r.rankingValue, r.rank) for r in df.orderBy("rank").collect()]


def _credits(df):
    return [tuple(r) for r in df.collect()]


def test_golden_ranking(spark):
    reports = build_reports(fixtures.golden_tables(spark))
    assert _ranking(reports.ranking) == fixtures.GOLDEN_RANKING
    assert reports.ranking.columns == [
        "titleId",
        "averageRating",
        "numberOfVotes",
        "primaryTitle",
        "rankingValue",
        "rank",
    ]


def test_golden_ranking_with_supplied_mean(spark):
    ratings = fixtures.golden_tables(spark).ratings
    ranked = rank_titles(ratings, mean=60.0)
    assert _ranking(ranked) == fixtures.GOLDEN_RANKING_MEAN_60


def test_golden_credits(spark):
    reports = build_reports(fixtures.golden_tables(spark))
    assert _credits(reports.credits) == fixtures.GOLDEN_CREDITS
    assert reports.credits.columns == [
        "name",
        "totalCredits",
        "directorCredits",
        "writerCredits",
        "principalCredits",
    ]


def test_edge_ranking(spark):
    reports = build_reports(fixtures.edge_tables(spark))
    assert _ranking(reports.ranking) == fixtures.EDGE_RANKING
    top2 = build_reports(fixtures.edge_tables(spark), top_n=2)
    assert _ranking(top2.ranking) == fixtures.EDGE_RANKING[:2]


def test_edge_credits(spark):
    assert _credits(build_reports(fixtures.edge_tables(spark)).credits) == fixtures.EDGE_CREDITS
    top2 = build_reports(fixtures.edge_tables(spark), top_n=2)
    assert _credits(top2.credits) == fixtures.EDGE_CREDITS_TOP2


def test_empty_input_gives_empty_reports(spark):
    tables = fixtures.golden_tables(spark)
    empty = tables.__class__(
        titles=tables.titles.where(F.lit(False)),
        ratings=tables.ratings,
        crew=tables.crew,
        principals=tables.principals,
        people=tables.people,
    )
    reports = build_reports(empty)
    assert reports.ranking.count() == 0
    assert reports.credits.count() == 0
