"""The rating feed: snapshots of a title's rating and votes over time.

Deliveries can repeat (same ``update_id``, identical row) and arrive late.
The current value of a title is its snapshot with the greatest
``snapshot_at``, then ``received_at``, then ``update_id`` -- a maximum over
a struct, which Spark aggregates partially, so a title with very many
snapshots is reduced in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.unions import union_by_key

LATEST_COLUMNS = ("titleId", "averageRating", "numberOfVotes", "snapshot_at", "update_id")
_MICROS_PER_DAY = 86_400_000_000


def dedup_rating_updates(updates: DataFrame) -> DataFrame:
    """One row per delivery: redelivered copies of an ``update_id`` collapse."""
    return updates.dropDuplicates(["update_id"])


def _newest(*extra: str) -> Column:
    return F.max(
        F.struct("snapshot_at", "received_at", "update_id", "averageRating", "numberOfVotes", *extra)
    )


def newest_snapshots(updates: DataFrame) -> DataFrame:
    """The newest feed row of every title, all six columns.

    Taking newest rows is associative: the newest of partial results is the
    newest overall, so it can be applied per batch and again over batches.
    """
    newest = updates.groupBy("titleId").agg(_newest().alias("s"))
    return newest.select(
        "s.update_id", "titleId", "s.averageRating", "s.numberOfVotes", "s.snapshot_at", "s.received_at"
    )


def latest_rating_per_title(updates: DataFrame) -> DataFrame:
    """The newest snapshot of every title, wherever it arrived in the feed."""
    return newest_snapshots(updates).select(*LATEST_COLUMNS)


def merge_latest(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Ratings with every feed title replaced by (or given) its newest values.

    All ratings rows of a feed title give way to one row; titles new to the
    ratings are inserted; other rows stay exactly as they were, repeats
    included.  The result depends only on the inputs, so reapplying the same
    feed gives the same rows.
    """
    fresh = latest.select("titleId", "averageRating", "numberOfVotes")
    kept = ratings.select("titleId", "averageRating", "numberOfVotes").join(
        fresh.select("titleId"), "titleId", "left_anti"
    )
    return union_by_key(kept, fresh, "titleId")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def late_update_report(updates: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per snapshot day: deliveries, late deliveries and the largest lag."""
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("snapshot_at"))
    rows = dedup_rating_updates(updates).select(utc_day(F.col("snapshot_at")).alias("day"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("lag") > late_after_hours * 3_600_000_000).alias("late"),
        F.floor(F.max("lag") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def conflicting_snapshots(updates: DataFrame) -> DataFrame:
    """(title, snapshot time) groups whose deliveries disagree on the values.

    ``versions`` counts distinct (rating, votes) pairs, NULL equal to NULL;
    ``deliveries`` counts distinct update ids.
    """
    deliveries = dedup_rating_updates(updates)
    grouped = deliveries.groupBy("titleId", "snapshot_at").agg(
        F.count_distinct(F.struct("averageRating", "numberOfVotes")).alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return grouped.where(F.col("versions") >= 2)


def vote_growth(updates: DataFrame) -> DataFrame:
    """Votes each title gained between its first and last snapshot.

    Only rows with a vote count take part.  Both ends break ties on
    snapshot time by the later arrival, then the greater update id.
    """
    rows = dedup_rating_updates(updates).where(F.col("numberOfVotes").isNotNull())
    first = F.min(
        F.struct(
            F.col("snapshot_at"),
            (-F.unix_micros(F.col("received_at"))).alias("r"),
            (-F.col("update_id")).alias("u"),
            F.col("numberOfVotes").alias("v"),
        )
    )
    last = F.max(F.struct("snapshot_at", "received_at", "update_id", F.col("numberOfVotes").alias("v")))
    grown = rows.groupBy("titleId").agg(
        first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("snapshots")
    )
    return grown.select(
        "titleId",
        F.col("first.v").alias("first_votes"),
        F.col("last.v").alias("last_votes"),
        (F.col("last.v") - F.col("first.v")).alias("gained"),
        "snapshots",
    )


def rating_periods(updates: DataFrame) -> DataFrame:
    """``(titleId, averageRating, numberOfVotes, valid_from, valid_to)``: from when to when each rating stood.

    Of several rows for one snapshot time the last received counts.  Neighbouring
    snapshots with the same values are one period; the last period of a title
    has no end.
    """
    newest = F.max(F.struct("received_at", "update_id", "averageRating", "numberOfVotes")).alias("s")
    rows = updates.groupBy("titleId", "snapshot_at").agg(newest)
    value = F.struct("s.averageRating", "s.numberOfVotes")
    in_time = Window.partitionBy("titleId").orderBy("snapshot_at")
    rows = rows.select("titleId", "snapshot_at", value.alias("value"), F.lag(value).over(in_time).alias("before"))
    starts = rows.where(F.col("before").isNull() | ~F.col("value").eqNullSafe(F.col("before")))
    until = F.lead("snapshot_at").over(in_time).alias("valid_to")
    return starts.select("titleId", "value.*", F.col("snapshot_at").alias("valid_from"), until)
