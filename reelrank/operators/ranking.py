"""The vote-weighted movie ranking.

score = (numberOfVotes / mean votes) * averageRating, divided first and kept
unrounded in doubles.  The mean is taken over *all* rated movies, before the
vote threshold, so titles under the threshold still set the scale.  Ranks
follow the score (NULL last), then votes, then title id, and are numbered
1..n without gaps by ``reelrank.operators.numbering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.numbering import first_rows, number_rows
from reelrank.operators.skew import join_split_hot, join_unique_side
from reelrank.workspace import stored

MOVIE = "movie"  # the titleType value that makes a title a movie
MIN_VOTES = 50  # the least number of votes a ranked title needs

ORDER_NAMES = ("rankingValue", "numberOfVotes", "titleId")


def ranking_order() -> list[Column]:
    """Score descending (NULL last), votes descending, title id ascending."""
    return [
        F.col("rankingValue").desc_nulls_last(),
        F.col("numberOfVotes").desc_nulls_last(),
        F.col("titleId").asc_nulls_first(),
    ]


def rated_titles(
    titles: DataFrame,
    ratings: DataFrame,
    title_type: str = MOVIE,
    *,
    split_hot: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every (title, rating) pair of a title whose type equals ``title_type``.

    The comparison is exact: ``'Movie'``, ``'movie '`` and NULL do not match.
    Repeated title ids on either side multiply pairs; nothing is filtered on
    votes or rating.  The catalogue holds one row per title, so this is a
    plain join; for tables where one title id holds a large share of either
    side (``repeated_title_ids`` shows it), ``split_hot=True`` joins such ids
    in place with ``reelrank.operators.skew.join_split_hot``, at the price
    of a key count over both sides and extra scans.  Columns of ``titles``
    named in ``keep`` are carried along.
    """
    kept = titles.where(F.col("titleType") == F.lit(title_type)).select("titleId", "primaryTitle", *keep)
    scores = ratings.select("titleId", "averageRating", "numberOfVotes")
    joined = join_split_hot(kept, scores, "titleId") if split_hot else kept.join(scores, "titleId")
    return joined.select("titleId", "averageRating", "numberOfVotes", "primaryTitle", *keep)


def mean_votes(rated: DataFrame) -> DataFrame:
    """One row: ``averageNumberOfVotes`` over the non-NULL vote counts.

    The sum is an exact long and the division one IEEE double operation, so
    the value is the correctly rounded quotient while the sum stays under
    2**53.  NULL when no vote count is present.
    """
    votes = F.col("numberOfVotes")
    return rated.agg(
        F.try_divide(F.sum(votes).cast("double"), F.count(votes).cast("double")).alias(
            "averageNumberOfVotes"
        )
    )


def mean_votes_value(rated: DataFrame) -> Column:
    """The mean of ``mean_votes`` as a lazy scalar subquery."""
    return mean_votes(rated).scalar()


def weighted_score(votes: Column, mean: Column | float, rating: Column) -> Column:
    """``(votes / mean) * rating`` in doubles; NULL when the mean is 0 or NULL."""
    m = mean if isinstance(mean, Column) else F.lit(float(mean))
    return F.try_divide(votes.cast("double"), m) * rating


def weighted_scores(rated: DataFrame, mean: Column | float | None = None) -> DataFrame:
    """The score of every rated pair, before any threshold or rank."""
    m = mean_votes_value(rated) if mean is None else mean
    return rated.select(
        "titleId",
        "numberOfVotes",
        "averageRating",
        weighted_score(F.col("numberOfVotes"), m, F.col("averageRating")).alias("rankingValue"),
    )


def qualifying_titles(
    rated: DataFrame, mean: Column | float | None = None, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Rated rows with at least ``min_votes`` votes and their score, unranked.

    This is the ranking without its ``rank`` column; the credits and the
    score statistics read it, so they never pay for the numbering.
    """
    m = mean_votes_value(rated) if mean is None else mean
    kept = rated.where(F.col("numberOfVotes") >= min_votes)
    return kept.withColumn(
        "rankingValue", weighted_score(F.col("numberOfVotes"), m, F.col("averageRating"))
    )


def rank_scored(
    scored: DataFrame, top_n: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Number scored rows 1..n in ranking order; only the first ``top_n`` if set."""
    if top_n is not None:
        return first_rows(scored, ranking_order(), ORDER_NAMES, top_n)
    return number_rows(scored, ranking_order(), ORDER_NAMES, partitions=partitions)


def rank_titles(
    rated: DataFrame,
    mean: Column | float | None = None,
    min_votes: int = MIN_VOTES,
    top_n: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Threshold, score and rank rated rows.

    ``mean=None`` computes the mean over ``rated`` before the threshold;
    a number uses that mean instead, which also ranks a bare ratings table.
    Every input column is kept, followed by ``rankingValue`` and ``rank``.
    """
    scored = qualifying_titles(rated, mean=mean, min_votes=min_votes)
    return rank_scored(scored, top_n=top_n, partitions=partitions)


def movie_ranking(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    min_votes: int = MIN_VOTES,
    top_n: int | None = None,
    title_type: str = MOVIE,
    partitions: int | None = None,
    split_hot: bool = False,
) -> DataFrame:
    """The ranking report: rated movies with enough votes, scored and ranked.

    ``split_hot`` is passed to ``rated_titles``.
    """
    rated = rated_titles(titles, ratings, title_type, split_hot=split_hot)
    return rank_titles(rated, min_votes=min_votes, top_n=top_n, partitions=partitions)


def ranking_per_title_type(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    min_votes: int = MIN_VOTES,
    partitions: int | None = None,
    spread: int | None = None,
) -> DataFrame:
    """The same ranking for every non-NULL title type, each with its own mean.

    Types compare as written, so ``'movie'`` and ``'Movie'`` are separate
    groups.  A type holding most titles is spread over many range partitions
    rather than held by one window task, and joined with its mean in place (see
    ``join_unique_side``, which takes ``spread``).
    """
    typed = titles.where(F.col("titleType").isNotNull()).select(
        "titleType", "titleId", "primaryTitle"
    )
    rated = typed.join(ratings.select("titleId", "averageRating", "numberOfVotes"), "titleId")
    rated = stored(rated, "typed-ratings")  # the means, the large types and the scores all read it
    votes = F.col("numberOfVotes")
    means = rated.groupBy("titleType").agg(
        F.try_divide(F.sum(votes).cast("double"), F.count(votes).cast("double")).alias("__mean")
    )
    scored = (
        join_unique_side(rated.where(votes >= min_votes), means, "titleType", spread=spread)
        .select(
            "titleType",
            "titleId",
            "averageRating",
            "numberOfVotes",
            "primaryTitle",
            weighted_score(votes, F.col("__mean"), F.col("averageRating")).alias("rankingValue"),
        )
    )
    return number_rows(
        scored,
        ranking_order(),
        ORDER_NAMES,
        within=["titleType"],
        partitions=partitions,
    )
