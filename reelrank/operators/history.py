"""The movie ranking as it stood at the end of each day of the rating feed, and how long movies led it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.feed import utc_day
from reelrank.operators.numbering import expand_copies, number_rows
from reelrank.operators.ranking import MIN_VOTES, MOVIE, ORDER_NAMES, ranking_order, weighted_score
from reelrank.operators.unions import union_by_key
from reelrank.workspace import stored

TOP = 20  # places that count as the top of a day's ranking


def ranking_history(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame, *, min_votes: int = MIN_VOTES, title_type: str = MOVIE
) -> DataFrame:
    """One ranking per feed day, ``day`` first, however late snapshots arrived."""
    scored = _counted_days(titles, ratings, updates, min_votes, title_type)
    return number_rows(scored, ranking_order(), ORDER_NAMES, within=["day"], copies="copies")


def scored_days(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame, *, min_votes: int = MIN_VOTES, title_type: str = MOVIE
) -> DataFrame:
    """The rows of every feed day's ranking with their score, before they are numbered."""
    return expand_copies(_counted_days(titles, ratings, updates, min_votes, title_type), "copies", "copy").drop("copy")


def _counted_days(titles: DataFrame, ratings: DataFrame, updates: DataFrame, min_votes: int, title_type: str) -> DataFrame:
    """``scored_days`` with equal rows as one row and their number in ``copies``.

    A title's rating holds from the day of its snapshot to the day before its
    next one; until its first snapshot the ratings table holds.  Each of these
    spells is turned into its days, so no day is computed on its own.  The
    spells are stored, as they are far fewer than the days' rows that the means
    and the scores make of them.
    """
    newest = F.max(F.struct("snapshot_at", "received_at", "update_id", "averageRating", "numberOfVotes"))
    daily = updates.groupBy("titleId", utc_day("snapshot_at").alias("since")).agg(newest.alias("s"))
    later = F.lead("since").over(Window.partitionBy("titleId").orderBy("since"))
    from_feed = daily.select("titleId", "s.averageRating", "s.numberOfVotes", "since", later.alias("until"))
    first = daily.groupBy("titleId").agg(F.min("since").alias("until"))
    before = ratings.select("titleId", "averageRating", "numberOfVotes").join(first, "titleId", "left")
    spells = union_by_key(before.withColumn("since", F.lit(None).cast("date")), from_feed, "titleId")
    movies = titles.where(F.col("titleType") == title_type).select("titleId", "primaryTitle")
    # One row: the feed days in order.
    days = updates.select(utc_day("snapshot_at").alias("day")).distinct().agg(F.collect_list("day").alias("days"))
    values = ["titleId", "averageRating", "numberOfVotes", "primaryTitle"]
    counted = spells.join(movies, "titleId").groupBy(*values, "since", "until").agg(F.count("*").alias("copies"))
    tasks = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the files are small, the days' rows many
    rated = (
        stored(counted, "rated-spells")
        .repartition(tasks, "titleId")
        .join(F.broadcast(days))
        .select(*values, "copies", F.explode(F.filter("days", _within)).alias("day"))
    )
    votes, copies = F.col("numberOfVotes"), F.col("copies")
    counts = F.sum(F.when(votes.isNotNull(), copies))
    mean = F.try_divide(F.sum(votes * copies).cast("double"), counts.cast("double"))
    means = rated.groupBy("day").agg(mean.alias("mean"))
    # One row per feed day, as in ``days``.
    return rated.where(votes >= min_votes).join(F.broadcast(means), "day").select(
        "day",
        "titleId",
        "averageRating",
        "numberOfVotes",
        "primaryTitle",
        weighted_score(votes, F.col("mean"), F.col("averageRating")).alias("rankingValue"),
        "copies",
    )


def top_spells(scored: DataFrame, updates: DataFrame, top: int = TOP) -> DataFrame:
    """``(titleId, first_day, last_day, days, best_rank)``: each unbroken stay in the daily top ``top``.

    ``scored`` comes from ``scored_days``.  Every task keeps only its own best
    rows of each day, so the whole history is neither numbered nor moved.  A
    date without any snapshot is no feed day and breaks nothing.
    """
    order = Window.partitionBy("day").orderBy(*ranking_order())
    best = scored.select("day", *ORDER_NAMES).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    daily = best.groupBy("titleId", "day").agg(F.min("rank").alias("rank"))  # a title can hold two places
    days = updates.select(utc_day("snapshot_at").alias("day")).distinct()
    days = days.withColumn("number", F.row_number().over(Window.orderBy("day")))  # one row per feed day
    # Days in a row have numbers that rise with the title's own count of days.
    spell = F.col("number") - F.row_number().over(Window.partitionBy("titleId").orderBy("day"))
    spells = daily.join(F.broadcast(days), "day").withColumn("spell", spell).groupBy("titleId", "spell")
    return spells.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"), F.min("rank").alias("best_rank")
    ).drop("spell")


def _within(day: Column) -> Column:
    since, until = F.col("since"), F.col("until")
    return (since.isNull() | (day >= since)) & (until.isNull() | (day < until))
