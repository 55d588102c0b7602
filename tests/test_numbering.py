"""Distributed row numbers against a brute-force sort, and plan checks."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators.numbering import number_rows
from reelrank.operators.ranking import ORDER_NAMES, rank_titles, ranking_order
from reelrank.plans.reports import build_reports
from reelrank.schemas import RATINGS
from tests import fixtures

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["t1", "t2", "t3", "t4", "t5", "t6"]),
        st.one_of(st.none(), st.sampled_from([1.0, 2.5, 7.0, 9.9])),
        st.sampled_from([49, 50, 51, 100, 1000]),
    ),
    max_size=60,
)


def _brute_force(rows, mean):
    scored = []
    for t, r, v in rows:
        if v is None or v < 50:
            continue
        score = None if r is None else (v / mean) * r
        scored.append((t, r, v, score))
    # score desc, NULL last; votes desc; id asc; rating asc, NULL first
    scored.sort(key=lambda x: (x[3] is None, -(x[3] or 0.0), -x[2], x[0], x[1] is not None, x[1] or 0.0))
    return [(t, r, v, s, i + 1) for i, (t, r, v, s) in enumerate(scored)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(min_value=1, max_value=7))
def test_ranks_match_a_sort(spark, rows, partitions):
    df = spark.createDataFrame(rows, RATINGS)
    ranked = rank_titles(df, mean=60.0, partitions=partitions)
    got = sorted((tuple(r) for r in ranked.collect()), key=lambda x: x[4])
    assert got == _brute_force(rows, 60.0)
    assert [r[4] for r in got] == list(range(1, len(got) + 1))


def test_numbering_within_skewed_groups(spark):
    # One group holds most rows; it must still be numbered 1..n.
    rows = [("big", f"t{i:04d}", float(i % 7)) for i in range(500)] + [
        ("small", f"s{i}", float(i)) for i in range(5)
    ]
    df = spark.createDataFrame(rows, "g string, titleId string, rankingValue double")
    numbered = number_rows(
        df.withColumn("numberOfVotes", F.lit(1)),
        ranking_order(),
        ORDER_NAMES,
        within=["g"],
        partitions=6,
    )
    by_group = {}
    for r in numbered.collect():
        by_group.setdefault(r.g, []).append((r.rank, -r.rankingValue, r.titleId))
    for g, items in by_group.items():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        assert [i[1:] for i in items] == sorted(i[1:] for i in items)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_ranking_has_no_single_partition_window(spark):
    reports = build_reports(fixtures.golden_tables(spark))
    reports.ranking.collect()
    plan = _plan(reports.ranking)
    assert "rangepartitioning" in plan
    assert "ReusedExchange" in plan
    # Only the per-partition offsets (one row per partition) go through a window.
    assert "row_number" not in plan


def test_top_n_is_a_distributed_top_k(spark):
    top = build_reports(fixtures.golden_tables(spark), top_n=2).ranking
    top.collect()
    assert "TakeOrderedAndProject" in _plan(top)


def test_credits_plan_has_no_window_and_no_python(spark):
    credits = build_reports(fixtures.golden_tables(spark)).credits
    credits.collect()
    plan = _plan(credits)
    assert "Window" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hot_group_of_copies(spark):
    # One row repeated 3000 times next to a few others; small expansion
    # chunks and small Arrow batches exercise the carried running sums.
    rows = [("g1", "hot", 5.0)] * 3000 + [("g1", f"t{i}", float(i)) for i in range(40)]
    rows += [("g2", "hot", 5.0)] * 50 + [(None, "n", 1.0)] * 3
    df = spark.createDataFrame(rows, "g string, titleId string, rankingValue double").withColumn(
        "numberOfVotes", F.lit(1)
    )
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for within in ([], ["g"]):
            numbered = number_rows(
                df, ranking_order(), ORDER_NAMES, within=within, partitions=5, chunk=64
            ).collect()
            groups = {}
            for r in numbered:
                groups.setdefault(r.g if within else None, []).append(r)
            for items in groups.values():
                items.sort(key=lambda r: r.rank)
                assert [r.rank for r in items] == list(range(1, len(items) + 1))
                keys = [(-r.rankingValue, r.titleId) for r in items]
                assert keys == sorted(keys)
            assert len(numbered) == len(rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def _scored(spark, n=400):
    rows = [(f"t{i * 37 % n:04d}", float(i % 11), i % 5 + 50, ["a"] * (i % 3)) for i in range(n)]
    return spark.createDataFrame(rows, "titleId string, rankingValue double, numberOfVotes long, roles array<string>").repartition(5)


def _right_ranks(numbered):
    order = sorted(numbered, key=lambda r: (-r.rankingValue, -r.numberOfVotes, r.titleId))
    return [r.rank for r in order] == list(range(1, len(order) + 1))


def test_rows_with_a_list_column_are_all_numbered(spark):
    df = _scored(spark)
    numbered = number_rows(df, ranking_order(), ORDER_NAMES, partitions=6).collect()
    assert len(numbered) == 400 and _right_ranks(numbered)
    grouped = number_rows(df, ranking_order(), ORDER_NAMES, within=["numberOfVotes"], partitions=6).collect()
    assert len(grouped) == 400
    for votes in range(50, 55):
        assert _right_ranks([r for r in grouped if r.numberOfVotes == votes])


def test_ranks_hold_under_filters_joins_and_without_exchange_reuse(spark):
    df = _scored(spark).drop("roles")
    expected = {r.titleId: r.rank for r in number_rows(df, ranking_order(), ORDER_NAMES, partitions=6).collect()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranking = number_rows(df, ranking_order(), ORDER_NAMES, partitions=6)
            few = {r.titleId: r.rank for r in ranking.where("titleId < 't0050' AND numberOfVotes > 51").collect()}
            assert few and few.items() <= expected.items()
            lowest = ranking.agg(F.max("rank")).scalar()
            assert [r.titleId for r in ranking.where(F.col("rank") == lowest).collect()] == [max(expected, key=expected.get)]
            both = ranking.select("titleId", "rank").join(ranking.select("titleId", F.col("rank").alias("again")), "titleId")
            assert both.where("rank <> again").count() == 0 and both.count() == 400
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_numbers_in_groups_move_the_rows_once(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS g", "id AS v", "id % 2 + 1 AS n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_rows(rows, [F.col("v").asc()], ["v"], within=["g"], partitions=7, copies="n")
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, numbered.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    copied = {g: [v for v in range(g, 1000, 3) for _ in range(v % 2 + 1)] for g in range(3)}
    assert got == [(g, v, i) for g in range(3) for i, v in enumerate(copied[g], 1)]
