r"""What the movie ranking holds and what it leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.idlist import MISSING
from reelrank.operators.ranking import MIN_VOTES, MOVIE


def genre_list(genres: str) -> Column:
    """The distinct genres of a comma-separated column, as written; NULL and ``\\N`` hold none."""
    tokens = F.array_distinct(F.filter(F.split(genres, ","), lambda g: g != ""))
    return F.when(F.col(genres) != MISSING, tokens)


def decade(year: str) -> Column:
    """A year written as four digits, rounded down to ten; NULL for anything else."""
    return F.when(F.col(year).rlike(r"\A[0-9]{4}\z"), F.col(year).substr(1, 3).cast("int") * 10)


def genre_decade_report(scored: DataFrame) -> DataFrame:
    """``(genre, decade, movies, votes, meanRating, bestTitleId)`` of the ranked rows.

    ``scored`` has the columns of the ranking without ``rank``, and ``genres``
    and ``startYear``.  A row counts once for each of its genres, and for genre NULL
    if it has none.  The best title is the first in the order of the ranking,
    which takes no numbering.
    """
    value = F.col("rankingValue")
    standing = F.struct(value.isNull().alias("unscored"), (-value).alias("value"), (-F.col("numberOfVotes")).alias("votes"), "titleId")
    rows = scored.select("*", decade("startYear").alias("decade"), F.explode_outer(genre_list("genres")).alias("genre"))
    return rows.groupBy("genre", "decade").agg(
        F.count("*").alias("movies"),
        F.sum("numberOfVotes").alias("votes"),
        F.avg("averageRating").alias("meanRating"),
        F.min(standing)["titleId"].alias("bestTitleId"),
    )


def ranking_exclusions(
    titles: DataFrame, ratings: DataFrame, *, min_votes: int = MIN_VOTES, title_type: str = MOVIE
) -> DataFrame:
    """``(titleId, reason)`` for every title id that isn't in the ranking.

    The first reason that holds: ``not_movie``, ``unrated``, ``no_votes`` (no
    vote count is known) or ``few_votes``.  Both tables are reduced to a row
    per title before they are joined.
    """
    is_movie = F.coalesce(F.max(F.col("titleType") == title_type), F.lit(False))
    kinds = titles.groupBy("titleId").agg(is_movie.alias("is_movie"))
    votes = ratings.groupBy("titleId").agg(F.lit(True).alias("rated"), F.max("numberOfVotes").alias("most"))
    reason = (
        F.when(~F.col("is_movie"), "not_movie")
        .when(F.col("rated").isNull(), "unrated")
        .when(F.col("most").isNull(), "no_votes")
        .when(F.col("most") < min_votes, "few_votes")
    )
    return kinds.join(votes, "titleId", "left").select("titleId", reason.alias("reason")).where("reason IS NOT NULL")
