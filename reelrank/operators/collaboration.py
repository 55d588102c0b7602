"""Who worked with whom on the ranked movies.

All operators here take ``credits``, a stored table of distinct ``(place,
personId)`` pairs, where ``place`` stands for a title and rises in the order
of the ranking (see ``reelrank.operators.people.title_places``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.people import known_people, title_credits
from reelrank.operators.skew import join_unique_side
from reelrank.workspace import new_folder, stored

BLOCK = 256  # people of one title that meet as many others in one group


def film_people(titles: DataFrame, crew: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """``(place, personId)``: everyone with a people row who is credited on a title, once, in whatever role."""
    pairs = stored(title_credits(titles.select("titleId", "place"), crew, principals).select("place", "personId").distinct(), "credits")
    return stored(join_unique_side(pairs, known_people(people).select("personId"), "personId").select("place", "personId"), "known-credits")


def frequent_collaborators(credits: DataFrame, fewest: int = 2, block: int = BLOCK) -> DataFrame:
    """``(personA, personB, titles, place)``: pairs of people who share at least ``fewest`` titles.

    ``place`` is that of their best-ranked shared title.  Only people with so
    many titles are paired.  A long list of people is cut into blocks of about
    ``block``, and every two blocks meet in a group of their own, so no title
    is paired in one task.
    """
    busy = credits.groupBy("personId").agg(F.count("*").alias("n")).where(F.col("n") >= fewest).select("personId")
    rows = stored(join_unique_side(credits, busy, "personId"), "busy-people")
    blocks = rows.groupBy("place").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("personId"), F.col("blocks")).cast("int")
    placed = stored(join_unique_side(rows, blocks, "place").withColumn("own", own), "blocks-of-people")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("place", F.col("personId").alias("personA"), F.col("own").alias("a"), others.alias("b"))
    second = placed.select("place", F.col("personId").alias("personB"), others.alias("a"), F.col("own").alias("b"))
    pairs = first.join(second, ["place", "a", "b"]).where("personA < personB")
    shared = pairs.groupBy("personA", "personB").agg(F.count("*").alias("titles"), F.min("place").alias("place"))
    return shared.where(F.col("titles") >= fewest)


def collaboration_distance(credits: DataFrame, start: DataFrame) -> DataFrame:
    """``(personId, distance)``: how many shared titles lie between a person and the people of ``start``.

    ``start`` has the ``place`` of the titles to start from.
    A search in rounds: from titles to their people, and from these to their
    other titles.  Pairs of people are never built, and a credit that has been
    followed leaves the table, so each round reads less than the one before.
    People who can't be reached are left out.
    """
    spark, folder = credits.sparkSession, new_folder(credits.sparkSession, "distances")
    schema = credits.select("personId").schema
    titles, left, distance = stored(start, "titles"), credits, 0
    while True:
        people, left = _follow(left, titles, "place", "personId")
        path = os.path.join(folder, f"distance={distance}")
        people.write.parquet(path)
        people = spark.read.schema(schema).parquet(path)
        if people.isEmpty():
            return spark.read.schema("personId string, distance int").parquet(folder)
        titles, left = _follow(left, people, "personId", "place")
        titles, distance = stored(titles, "titles"), distance + 1


def _follow(links: DataFrame, reached: DataFrame, by: str, to: str) -> tuple[DataFrame, DataFrame]:
    """What the ``reached`` values of ``by`` lead to, and the links that remain.

    Both sides of the join are stored tables, so adaptive execution can split
    a person or title that holds a large share of the links.
    """
    marked = stored(links.join(reached.withColumn("followed", F.lit(True)), by, "left"), "links")
    rest = marked.where("followed IS NULL").select("place", "personId")
    return marked.where("followed").select(to).distinct(), rest
