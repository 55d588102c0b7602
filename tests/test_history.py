"""The daily ranking history, on late, repeated and missing snapshots."""

from __future__ import annotations

from datetime import datetime

from reelrank.operators.feed import latest_rating_per_title, merge_latest
from reelrank.operators.history import ranking_history
from reelrank.operators.ranking import movie_ranking


def _tables(spark):
    titles = [("t1", "movie", "One"), ("t2", "movie", "Two"), ("t3", "movie", "Three"), ("t4", "short", "Four")]
    ratings = [("t1", 7.0, 100), ("t2", 5.0, 300), ("t2", 5.0, 300), ("t4", 9.0, 900)]
    at = datetime
    updates = [
        (1, "t1", 8.0, 400, at(2026, 1, 2, 10), at(2026, 1, 2, 11)),
        (1, "t1", 8.0, 400, at(2026, 1, 2, 10), at(2026, 1, 2, 11)),  # delivered again
        (2, "t1", 6.0, 200, at(2026, 1, 1, 10), at(2026, 1, 9, 11)),  # late
        (3, "t3", None, 80, at(2026, 1, 4, 10), at(2026, 1, 4, 11)),
    ]
    return (
        spark.createDataFrame(titles, "titleId string, titleType string, primaryTitle string"),
        spark.createDataFrame(ratings, "titleId string, averageRating double, numberOfVotes long"),
        spark.createDataFrame(
            updates,
            "update_id long, titleId string, averageRating double, numberOfVotes long, "
            "snapshot_at timestamp, received_at timestamp",
        ),
    )


def test_each_day_ranks_what_was_known_of_it(spark):
    got = ranking_history(*_tables(spark)).collect()
    votes = {}
    for r in got:
        votes.setdefault(str(r.day), []).append((r["rank"], r.titleId, r.numberOfVotes))
    assert {d: sorted(v) for d, v in votes.items()} == {
        "2026-01-01": [(1, "t2", 300), (2, "t2", 300), (3, "t1", 200)],
        "2026-01-02": [(1, "t1", 400), (2, "t2", 300), (3, "t2", 300)],
        "2026-01-04": [(1, "t1", 400), (2, "t2", 300), (3, "t2", 300), (4, "t3", 80)],
    }


def test_last_day_is_the_ranking_after_all_updates(spark):
    titles, ratings, updates = _tables(spark)
    history = ranking_history(titles, ratings, updates).collect()
    last = [tuple(r)[1:] for r in history if r.day == max(r.day for r in history)]
    now = movie_ranking(titles, merge_latest(ratings, latest_rating_per_title(updates)))
    columns = ["titleId", "averageRating", "numberOfVotes", "primaryTitle", "rankingValue", "rank"]
    assert sorted(last, key=lambda r: r[-1]) == sorted(map(tuple, now.select(*columns).collect()), key=lambda r: r[-1])
