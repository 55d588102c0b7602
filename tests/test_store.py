"""Stored tables: a rerun replaces, a failed job leaves nothing visible."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelrank.plans.tables import store_dumps, stored_dump_table, stored_ratings, upsert_ratings
from reelrank.plans import store
from reelrank.plans.job import store_reports, stored_credits, stored_ranking, store_sink
from reelrank.plans.reports import build_reports
from reelrank.schemas import DUMP_LINES, RATING_UPDATES, Reports
from tests import fixtures


def test_rerun_replaces_and_never_duplicates(spark, scratch_dir):
    tables = fixtures.golden_tables(spark)
    first = store_reports(tables, scratch_dir).count()
    second = store_reports(tables, scratch_dir).count()
    assert first == second == 4
    assert stored_credits(spark, scratch_dir).count() == len(fixtures.GOLDEN_CREDITS)


def test_failed_job_keeps_previous_reports(spark, scratch_dir):
    store_reports(fixtures.golden_tables(spark), scratch_dir)
    edge = build_reports(fixtures.edge_tables(spark))
    failing = Reports(
        ranking=edge.ranking,
        credits=edge.credits.withColumn("name", F.raise_error(F.lit("credits failed"))),
    )
    with pytest.raises(Exception, match="credits failed"):
        store_sink(scratch_dir)(failing)
    ranking = stored_ranking(spark, scratch_dir).orderBy("rank").collect()
    assert [(r.titleId, r.rank) for r in ranking] == [(t, k) for t, _, k in fixtures.GOLDEN_RANKING]


def _dump(spark, dump, rating):
    rows = [
        (0, dump, "ratings", 0, "h"),
        (1, dump, "ratings", 1, f"t-{dump}\t{rating}\t10"),
    ]
    return spark.createDataFrame(rows, DUMP_LINES)


def test_dump_slices_are_replaced_per_dump(spark, scratch_dir):
    root = os.path.join(scratch_dir, "dumps")
    store_dumps(_dump(spark, "a", "1.0").unionByName(_dump(spark, "b", "2.0")), root)
    stored = store_dumps(_dump(spark, "a", "3.0"), root)
    got = sorted((r.dump, r.titleId, r.averageRating) for r in stored.collect())
    assert got == [("a", "t-a", 3.0), ("b", "t-b", 2.0)]
    titles = stored_dump_table(spark, root, "titles")
    assert titles.count() == 0


def test_uncommitted_run_is_invisible(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    store.write_run(df, scratch_dir, "t", "r1")
    store.commit(spark, scratch_dir, "r1", ["t"])
    store.write_run(df.union(df), scratch_dir, "t", "r2")
    assert store.read_table(spark, scratch_dir, "t", df.schema).count() == 1


def test_upsert_rerun_publishes_the_same_rows(spark, scratch_dir):
    ratings = fixtures.golden_tables(spark).ratings
    # A feed row made up for the test: new votes for one title.
    updates = spark.createDataFrame(
        [(1, "movie-id-2", 3.0, 500, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))], RATING_UPDATES
    )
    first = sorted(tuple(r) for r in upsert_ratings(ratings, updates, scratch_dir).collect())
    second = sorted(tuple(r) for r in upsert_ratings(ratings, updates, scratch_dir).collect())
    assert first == second == sorted(tuple(r) for r in stored_ratings(spark, scratch_dir).collect())
    assert ("movie-id-2", 3.0, 500) in first and len(first) == 5
