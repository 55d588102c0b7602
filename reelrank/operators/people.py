r"""What people did on the ranked movies: rankings by role, and filmographies.

Unlike the credit counts, which count rows, everything here counts a title
once for a person, however often its rows repeat.  A role is ``director`` or
``writer`` from the crew lists, or the billed category.  People without a row
in the people table are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.credits import crew_person_rows
from reelrank.operators.numbering import number_rows
from reelrank.operators.ranking import ranking_order
from reelrank.operators.skew import join_unique_side
from reelrank.workspace import stored


def title_places(scored: DataFrame) -> DataFrame:
    """``(titleId, place, rankingValue)``: each title once, by its best-ranked row.

    ``place`` rises in the order of the ranking, with gaps.  It takes a sort
    but no numbering, and is a smaller key than the title id.  Store the result before it is used
    twice, so that every use sees the same places.
    """
    best = scored.groupBy("titleId").agg(F.max(F.struct("rankingValue", "numberOfVotes")).alias("best"))
    ordered = best.select("titleId", "best.*").orderBy(*ranking_order())
    return ordered.select("titleId", F.monotonically_increasing_id().alias("place"), "rankingValue")


def title_credits(titles: DataFrame, crew: DataFrame, principals: DataFrame) -> DataFrame:
    """``(titleId, personId, role)`` and the other columns of ``titles`` for every credit on them.

    ``titles`` holds each ``titleId`` once.  A billing without a category has
    a NULL role.
    """
    columns = [c for c in titles.columns if c != "titleId"]
    lists = join_unique_side(crew.select("titleId", "directorIds", "writerIds"), titles, "titleId")
    billed = join_unique_side(principals.select("titleId", "principalId", "category"), titles, "titleId")
    billed = billed.withColumnsRenamed({"principalId": "personId", "category": "role"}).where("personId IS NOT NULL")
    return crew_person_rows(lists, keep=tuple(columns)).unionByName(billed)


def known_people(people: DataFrame) -> DataFrame:
    """``(personId, name)`` with every id once; of several names, the first in binary order."""
    return people.groupBy("personId").agg(F.min("primaryName").alias("name"))


def people_ranking(titles: DataFrame, crew: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """How highly each person's films rank, role by role.

    ``titles`` comes from ``title_places``.  Returns ``(role, personId, name,
    movies, totalValue, meanValue, bestTitleId)``, by role and then by the
    total of the films' ranking values.
    """
    rows = title_credits(titles, crew, principals).where("role IS NOT NULL")
    once = rows.groupBy("role", "personId", "place").agg(F.first("rankingValue").alias("value"))
    totals = once.groupBy("role", "personId").agg(
        F.count("*").alias("movies"),
        F.sum("value").alias("totalValue"),
        F.avg("value").alias("meanValue"),
        F.min("place").alias("place"),
    )
    best = titles.select("place", F.col("titleId").alias("bestTitleId"))
    named = totals.join(known_people(people), "personId").join(best, "place")
    return named.select("role", "personId", "name", "movies", "totalValue", "meanValue", "bestTitleId").orderBy(
        "role", F.col("totalValue").desc_nulls_last(), "personId"
    )


def filmographies(ranking: DataFrame, crew: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """Every person's ranked movies, best first, with all roles on each.

    Returns ``(personId, name, position, titleId, primaryTitle, rank, roles)``.
    The positions are numbered in ranges of rows, so a person who is credited
    on a large share of all films isn't one task's work.
    """
    best = ranking.groupBy("titleId").agg(F.min(F.struct("rank", "primaryTitle")).alias("best"))
    titles = stored(best.select("titleId", "best.rank", "best.primaryTitle"), "ranked-titles")
    roles = F.array_sort(F.collect_set("role")).alias("roles")
    films = title_credits(titles.select("titleId", "rank"), crew, principals).groupBy("personId", "titleId", "rank").agg(roles)
    named = join_unique_side(stored(films, "films"), known_people(people), "personId")
    placed = number_rows(stored(named, "named-films"), [F.col("rank")], ["rank"], within=["personId"], name="position")
    return placed.join(titles.select("titleId", "primaryTitle"), "titleId").select(
        "personId", "name", F.col("position").cast("long"), "titleId", "primaryTitle", "rank", "roles"
    )
