"""Both reports from the five tables.

The ranking and the credits are two lazy plans.  The credits read the
*unranked* qualifying rows (or the top ``n`` when a cut is asked for), so
their plan never carries the ranking's numbering.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelrank.operators.credits import credit_leaderboard
from reelrank.operators.ranking import (
    MIN_VOTES,
    MOVIE,
    qualifying_titles,
    rank_scored,
    rated_titles,
)
from reelrank.schemas import Reports, Tables


def ranked_rows(
    tables: Tables,
    *,
    min_votes: int = MIN_VOTES,
    top_n: int | None = None,
    title_type: str = MOVIE,
) -> DataFrame:
    """The rows the credits are counted on: all qualifying rows, or the top ``n``."""
    rated = rated_titles(tables.titles, tables.ratings, title_type)
    scored = qualifying_titles(rated, min_votes=min_votes)
    if top_n is None:
        return scored
    return rank_scored(scored, top_n=top_n)


def build_reports(
    tables: Tables,
    *,
    min_votes: int = MIN_VOTES,
    top_n: int | None = None,
    title_type: str = MOVIE,
    partitions: int | None = None,
    keep: Callable[[DataFrame, str], DataFrame] = lambda rows, purpose: rows,
) -> Reports:
    """The ranking and the credit leaderboard.

    ``top_n=None`` ranks every qualifying movie and counts credits on all of
    them; ``top_n=20`` keeps the twenty best and counts credits on those.
    ``keep`` may store the rated titles and the ranking (``workspace.stored``),
    so that the mean and the credits read them instead of the tables.
    """
    rated = keep(rated_titles(tables.titles, tables.ratings, title_type), "rated-titles")
    scored = qualifying_titles(rated, min_votes=min_votes)
    numbered = rank_scored(scored, top_n=top_n, partitions=partitions)
    ranking = keep(numbered, "ranking")
    basis = scored if top_n is None and ranking is numbered else ranking
    credits = credit_leaderboard(
        basis, tables.crew, tables.principals, tables.people, ranked_bound=top_n
    )
    return Reports(ranking=ranking, credits=credits)
