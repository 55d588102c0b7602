"""The rating feed: batch operators and the streaming jobs, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from reelrank.operators.unions import union_by_key
from reelrank.operators import feed
from reelrank.schemas import RATING_UPDATES
from reelrank.streaming import feed as streams
from tests import fixtures


def _t(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


# Feed rows made up for the test (update_id, titleId, rating, votes,
# snapshot_at, received_at), with a redelivery, late rows and a conflict.
UPDATES = [
    (1, "movie-id-1", 5.0, 100, _t(1), _t(1, 0, 5)),
    (1, "movie-id-1", 5.0, 100, _t(1), _t(1, 0, 5)),  # redelivered copy
    (2, "movie-id-1", 6.0, 200, _t(3), _t(3, 0, 1)),
    (3, "movie-id-1", 9.9, 150, _t(2), _t(9)),  # late, but older snapshot: loses
    (4, "movie-id-3", 9.0, 500, _t(2), _t(2, 1)),
    (5, "movie-id-3", 8.0, 700, _t(4), _t(8)),  # late and newest: wins
    (6, "new-title", None, 80, _t(5), _t(5)),  # NULL rating kept
    (7, "movie-id-3", 8.5, 650, _t(4), _t(8, 1)),  # same snapshot, later arrival
]


def _updates(spark, rows=UPDATES):
    return spark.createDataFrame(rows, RATING_UPDATES)


def test_latest_and_merge(spark):
    latest = {r.titleId: r for r in feed.latest_rating_per_title(_updates(spark)).collect()}
    assert latest["movie-id-1"].update_id == 2
    assert latest["movie-id-3"].update_id == 7
    assert latest["new-title"].averageRating is None
    merged = feed.merge_latest(fixtures.golden_tables(spark).ratings, feed.latest_rating_per_title(_updates(spark)))
    got = sorted((r.titleId, r.averageRating, r.numberOfVotes) for r in merged.collect())
    assert got == sorted(
        [
            ("movie-id-1", 6.0, 200),
            ("movie-id-2", 2.1, 110),
            ("movie-id-3", 8.5, 650),
            ("movie-id-4", 4.6, 65),
            ("movie-id-5", 9.6, 65),
            ("new-title", None, 80),
        ]
    )


def test_late_report_conflicts_and_growth(spark):
    report = {r.day: r for r in feed.late_update_report(_updates(spark)).collect()}
    assert report[dt.date(2026, 1, 2)].deliveries == 2
    assert report[dt.date(2026, 1, 2)].late == 1
    assert report[dt.date(2026, 1, 2)].max_lag_seconds == 7 * 86400
    assert report[dt.date(2026, 1, 1)].deliveries == 1
    conflicts = [(r.titleId, r.versions, r.deliveries) for r in feed.conflicting_snapshots(_updates(spark)).collect()]
    assert conflicts == [("movie-id-3", 2, 2)]
    growth = {r.titleId: r for r in feed.vote_growth(_updates(spark)).collect()}
    assert (growth["movie-id-1"].first_votes, growth["movie-id-1"].last_votes) == (100, 200)
    assert growth["movie-id-1"].snapshots == 3
    assert growth["movie-id-3"].gained == 150


def _write_feed_in_parts(spark, folder, parts):
    for part in parts:
        spark.createDataFrame(part, RATING_UPDATES).coalesce(1).write.mode("append").parquet(folder)


def test_latest_stream_survives_restart(spark, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    root = os.path.join(scratch_dir, "latest")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    by_arrival = sorted(UPDATES, key=lambda r: r[5])
    for chunk in (by_arrival[:3], by_arrival[3:]):
        _write_feed_in_parts(spark, feed_dir, [[r] for r in chunk])
        q = streams.start_latest_ratings(streams.feed_stream(spark, feed_dir, 1), root, checkpoint)
        q.awaitTermination()
    # A third start with nothing new must change nothing.
    streams.start_latest_ratings(streams.feed_stream(spark, feed_dir, 1), root, checkpoint).awaitTermination()
    streamed = sorted(tuple(r) for r in streams.latest_ratings(spark, root).collect())
    batch = sorted(tuple(r) for r in feed.latest_rating_per_title(_updates(spark)).collect())
    assert streamed == batch


def test_latest_stream_with_compaction(spark, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    root = os.path.join(scratch_dir, "latest")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    by_arrival = sorted(UPDATES, key=lambda r: r[5])
    for chunk in (by_arrival[:5], by_arrival[5:]):
        _write_feed_in_parts(spark, feed_dir, [[r] for r in chunk])
        q = streams.start_latest_ratings(
            streams.feed_stream(spark, feed_dir, 1), root, checkpoint, compact_every=2
        )
        q.awaitTermination()
    streamed = sorted(tuple(r) for r in streams.latest_ratings(spark, root).collect())
    batch = sorted(tuple(r) for r in feed.latest_rating_per_title(_updates(spark)).collect())
    assert streamed == batch


def test_top_movies_stream(spark, scratch_dir):
    tables = fixtures.golden_tables(spark)
    feed_dir = os.path.join(scratch_dir, "feed")
    root = os.path.join(scratch_dir, "top")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _write_feed_in_parts(spark, feed_dir, [[r] for r in sorted(UPDATES, key=lambda r: r[5])])
    q = streams.start_top_movies(
        streams.feed_stream(spark, feed_dir, 2), tables.titles, tables.ratings, root, checkpoint, top_n=2
    )
    q.awaitTermination()
    published = [(r.titleId, r.rank) for r in streams.published_top_movies(spark, root).orderBy("rank").collect()]
    expected = streams.top_movies(
        tables.titles, tables.ratings, feed.latest_rating_per_title(_updates(spark)), top_n=2
    )
    assert published == [(r.titleId, r.rank) for r in expected.orderBy("rank").collect()]


def test_daily_counts_drop_rows_behind_the_watermark(spark, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    out = os.path.join(scratch_dir, "daily")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    rows = [
        (1, "a", 5.0, 1, _t(1, 1), _t(1, 2)),
        (2, "a", 5.0, 2, _t(1, 5), _t(1, 6)),
        (3, "a", 5.0, 3, _t(6, 1), _t(6, 2)),  # moves the watermark to day 4
        (5, "a", 5.0, 5, _t(9, 1), _t(9, 2)),  # moves it to day 7: closes days 1 and 6
        (4, "a", 5.0, 4, _t(1, 9), _t(9, 3)),  # behind the watermark: dropped
    ]
    _write_feed_in_parts(spark, feed_dir, [[r] for r in rows])
    streams.start_daily_counts(streams.feed_stream(spark, feed_dir, 1), out, checkpoint).awaitTermination()
    got = sorted((r.titleId, r.day, r.snapshots) for r in spark.read.parquet(out).collect())
    assert got == [("a", dt.date(2026, 1, 1), 2), ("a", dt.date(2026, 1, 6), 1)]


def test_daily_counts_keep_their_partitions(spark, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    out = os.path.join(scratch_dir, "daily")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    usual = spark.conf.get(streams.SHUFFLE_PARTITIONS)
    for day, partitions in ((1, 2), (9, 3)):  # the second start goes on with the state of the first
        _write_feed_in_parts(spark, feed_dir, [[(day, "a", 5.0, 1, _t(day), _t(day))]])
        stream = streams.feed_stream(spark, feed_dir, 1)
        q = streams.start_daily_counts(stream, out, checkpoint, partitions=partitions)
        q.awaitTermination()
        state = [o.numShufflePartitions for p in q.recentProgress for o in p.stateOperators]
        assert state and set(state) == {2}
        assert spark.conf.get(streams.SHUFFLE_PARTITIONS) == usual
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("a", dt.date(2026, 1, 1), 1)]


def test_a_union_is_shuffled_by_the_join_after_it(spark):
    # Both sides are grouped by the key, so Spark would take their union as partitioned.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long").groupBy("k").count()
        joined = union_by_key(rows, rows, "k").join(rows.withColumnRenamed("count", "m"), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        above = plan[: plan.index("Union")]
        assert "Exchange" in above
        assert joined.count() == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
