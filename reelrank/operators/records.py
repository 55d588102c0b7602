r"""One self-contained record per title, for loading into a search service.

Every list in a record holds distinct values as written, in binary order,
without NULL, ``''`` and ``\N``.  Repeated input rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.idlist import MISSING
from reelrank.operators.credits import crew_person_rows
from reelrank.schemas import Tables
from reelrank.workspace import stored

PERSON = "array<struct<personId:string,names:array<string>,roles:array<string>,characters:array<string>>>"


def _present(value: Column) -> Column:
    return value.isNotNull() & (value != "") & (value != MISSING)


def _listed(values: Column) -> Column:
    """The distinct values that are present, in binary order; an empty list for NULL."""
    kept = F.sort_array(F.array_distinct(F.filter(values, _present)))
    return F.coalesce(kept, F.array().cast("array<string>"))


def json_strings(text: Column) -> Column:
    """The strings of a JSON list; NULL for any other text.  Items that aren't strings give NULL items."""
    parsed = F.when(text.contains("["), F.try_parse_json(text))  # most texts hold no list
    items = F.try_variant_get(parsed, "$", "array<variant>")
    return F.transform(items, lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")))


def title_people(crew: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """``(titleId, people)``: everyone credited on each title, with names, roles and characters.

    Names are joined to one row per title and person.  Both sides of that join
    are stored tables, so adaptive execution can split a person who is
    credited on a large share of all titles.
    """
    billed = principals.select("titleId", F.col("principalId").alias("personId"), F.col("category").alias("role"), "characters")
    rows = crew_person_rows(crew).unionByName(billed, allowMissingColumns=True).where(_present(F.col("personId")))
    credits = rows.groupBy("titleId", "personId").agg(F.collect_set(F.struct("role", "characters")).alias("credits"))
    named = people.groupBy("personId").agg(F.collect_set("primaryName").alias("names"))
    joined = stored(credits, "title-credits").join(stored(named, "names"), "personId", "left")
    characters = F.flatten(F.filter(F.transform("credits.characters", json_strings), lambda c: c.isNotNull()))
    person = F.struct(
        "personId",
        _listed(F.col("names")).alias("names"),
        _listed(F.col("credits.role")).alias("roles"),
        _listed(characters).alias("characters"),
    )
    # Lists of so few people don't shrink before the shuffle, so they are made after it.
    by_title = joined.select("titleId", person.alias("person")).repartition("titleId")
    return by_title.groupBy("titleId").agg(F.sort_array(F.collect_list("person")).alias("people"))


def title_search_records(tables: Tables) -> DataFrame:
    """``(titleId, names, types, years, genres, votes, rating, people)`` for every title id, rated or not.

    ``votes`` and ``rating`` come from the title's ratings row with the most
    votes, then the highest rating.
    """
    row = F.struct("primaryTitle", "originalTitle", "titleType", "startYear", "genres")
    titles = tables.titles.groupBy("titleId").agg(F.collect_set(row).alias("rows"))
    genres = F.filter("rows.genres", lambda g: g.isNotNull())
    rated = tables.ratings.groupBy("titleId").agg(F.max(F.struct("numberOfVotes", "averageRating")).alias("best"))
    people = title_people(tables.crew, tables.principals, tables.people)
    return titles.join(rated, "titleId", "left").join(people, "titleId", "left").select(
        "titleId",
        _listed(F.concat("rows.primaryTitle", "rows.originalTitle")).alias("names"),
        _listed(F.col("rows.titleType")).alias("types"),
        _listed(F.col("rows.startYear")).alias("years"),
        _listed(F.flatten(F.transform(genres, lambda g: F.split(g, ",", -1)))).alias("genres"),
        F.col("best.numberOfVotes").alias("votes"),
        F.col("best.averageRating").alias("rating"),
        F.coalesce("people", F.array().cast(PERSON)).alias("people"),
    )
