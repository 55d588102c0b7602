"""Titles made by most nearly the same people.

The similarity of two titles is the number of people they share divided by
the number of people on either.  A catch-all person is credited on so many
titles that these can't all be paired, yet two titles that share only this
person are similar too.  So pairs are found in two ways that together miss
none that can be among a title's closest:

* Every title sets apart its *busiest* person, the one with the most titles.
  Two titles that share two people or more also share one who isn't the
  busiest of both.  They meet through that person, and a person who is the
  busiest wherever credited pairs nothing.
* Titles that share only the busiest person of both are the less similar the
  more people they have.  Of all titles with the same busiest person, the
  few with the fewest people are therefore enough for each of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.skew import join_unique_side
from reelrank.workspace import stored

CLOSEST = 10  # similar titles listed for each title


def similar_titles(credits: DataFrame, closest: int = CLOSEST) -> DataFrame:
    """``(place, position, similar, shared, similarity)``: the ``closest`` other titles of each title.

    ``credits`` is a stored table of distinct ``(place, personId)`` pairs, where
    ``place`` stands for a title; among equally similar titles the lowest comes first.
    """
    counts = credits.groupBy("personId").agg(F.count("*").alias("titles"))
    people = join_unique_side(credits, counts, "personId")
    films = people.groupBy("place").agg(
        F.count("*").alias("size"), F.max(F.struct("titles", "personId")).getField("personId").alias("busiest")
    )
    films = stored(films, "film-sizes")
    pairs = _sharing_others(stored(join_unique_side(credits, films, "place"), "film-people"))
    pairs = pairs.unionByName(_sharing_busiest(films, closest + 1))
    same_busiest = (F.col("a.busiest") == F.col("b.busiest")).cast("long")
    found = pairs.groupBy("a", "b").agg(F.sum("met").alias("met")).withColumn("shared", F.col("met") + same_busiest)
    found = found.withColumn("similarity", F.col("shared") / (F.col("a.size") + F.col("b.size") - F.col("shared")))
    both = F.explode(F.array(F.struct("a.place", F.col("b.place").alias("similar")), F.struct("b.place", F.col("a.place").alias("similar"))))
    order = Window.partitionBy("place").orderBy(F.desc("similarity"), "similar")
    placed = found.select(both.alias("pair"), "shared", "similarity").select("pair.*", "shared", "similarity")
    placed = placed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= closest)
    return placed.select("place", "position", "similar", "shared", "similarity")


def _film(name: str):
    return F.struct("place", "size", "busiest").alias(name)


def _sharing_others(rows: DataFrame) -> DataFrame:
    """``(a, b, met)``: one row for each person two titles share, unless it is the busiest of both."""
    other = F.col("personId") != F.col("busiest")
    first = rows.where(other).select("personId", _film("one"))
    second = rows.select("personId", _film("two"), (~other).alias("last"))
    met = first.join(second, "personId").where("last OR one.place < two.place")
    return met.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"), F.lit(1).alias("met"))


def _sharing_busiest(films: DataFrame, few: int) -> DataFrame:
    """``(a, b, 0)``: every title with the ``few`` smallest titles that have the same busiest person."""
    order = Window.partitionBy("busiest").orderBy("size", "place")
    smallest = films.withColumn("n", F.row_number().over(order)).where(F.col("n") <= few)
    smallest = smallest.groupBy("busiest").agg(F.collect_list(_film("two")).alias("small"))
    met = join_unique_side(films, smallest, "busiest").select(_film("one"), F.explode("small").alias("two"))
    met = met.where("one.place != two.place")
    return met.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"), F.lit(0).alias("met"))
