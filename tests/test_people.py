"""Who works with whom, on made-up catalogues with a catch-all person and a very long crew list."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from reelrank.operators import collaboration, people


def _credits(spark, rows):
    path_rows = spark.createDataFrame(sorted(set(rows)), "place long, personId string")
    return path_rows.repartition(4)


def _random_credits():
    pick = random.Random(4)
    rows = [(t, f"p{pick.randint(0, 60)}") for t in range(120) for _ in range(pick.randint(0, 4))]
    rows += [(t, "anyone") for t in range(0, 120, 3)]
    return rows + [(7, f"p{i}") for i in range(90)]  # a very long list


def test_frequent_collaborators(spark):
    rows = _random_credits()
    films = defaultdict(set)
    for place, person in rows:
        films[place].add(person)
    shared = defaultdict(list)
    for place in sorted(films):
        for pair in combinations(sorted(films[place]), 2):
            shared[pair].append(place)
    for fewest in (2, 3):
        expected = {(*pair, len(places), places[0]) for pair, places in shared.items() if len(places) >= fewest}
        for block in (4, 256):
            got = collaboration.frequent_collaborators(_credits(spark, rows), fewest, block)
            assert {tuple(r) for r in got.select("personA", "personB", "titles", "place").collect()} == expected


def test_distances_along_a_chain(spark):
    rows = [(i, f"p{i}") for i in range(9)] + [(i, f"p{i + 1}") for i in range(9)]
    rows += [(50, "alone"), (50, "together"), (3, "guest")]
    start = spark.createDataFrame([(0,)], "place long")
    got = {tuple(r) for r in collaboration.collaboration_distance(_credits(spark, rows), start).collect()}
    assert got == {("p0", 0), *((f"p{i + 1}", i) for i in range(9)), ("guest", 3)}


def test_nobody_on_the_first_title(spark):
    start = spark.createDataFrame([(0,)], "place long")
    assert collaboration.collaboration_distance(_credits(spark, [(1, "p")]), start).count() == 0


def test_repeated_rows_change_nothing(spark):
    scored = spark.createDataFrame(
        [("t1", 9.0, 100), ("t1", 2.0, 60), ("t2", 5.0, 100), ("t3", None, 80)],
        "titleId string, rankingValue double, numberOfVotes long",
    )
    crew = spark.createDataFrame([("t1", "a,b,a", "a"), ("t2", "a", "\\N"), ("t3", "b", None)], "titleId string, directorIds string, writerIds string")
    billed = spark.createDataFrame(
        [("t1", "a", "director"), ("t2", "c", None), ("t2", None, "actor"), ("t3", "lost", "actor")],
        "titleId string, principalId string, category string",
    )
    names = spark.createDataFrame([("a", "Ann"), ("b", None), ("c", "Cy")], "personId string, primaryName string")
    places = people.title_places(scored)
    once = people.people_ranking(places, crew, billed, names).collect()
    twice = people.people_ranking(places, crew.union(crew), billed.union(billed), names.union(names)).collect()
    assert once == twice
    assert [tuple(r) for r in once] == [
        ("director", "a", "Ann", 2, 14.0, 7.0, "t1"),
        ("director", "b", None, 2, 9.0, 9.0, "t1"),
        ("writer", "a", "Ann", 1, 9.0, 9.0, "t1"),
    ]
