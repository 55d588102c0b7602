"""Small hand-built tables: the golden example and an edge-case set.

The golden rows are the worked example of both reports, with their expected results;
the edge cases are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelrank import schemas
from reelrank.schemas import Tables

N = "\\N"  # the dump's missing-value marker


def golden_tables(spark: SparkSession) -> Tables:
    ratings = [
        ("movie-id-1", 5.0, 60),
        ("movie-id-2", 2.1, 110),
        ("movie-id-3", 9.2, 30),
        ("movie-id-4", 4.6, 65),
        ("movie-id-5", 9.6, 65),
    ]
    titles = [
        (tid, ttype, title, "a", "b", "c", "d", "e", "f")
        for tid, ttype, title in [
            ("movie-id-1", "movie", "some-title"),
            ("movie-id-2", "movie", "some-title2"),
            ("movie-id-3", "short", "some-title3"),
            ("movie-id-4", "movie", "some-title4"),
            ("movie-id-5", "movie", "some-title5"),
        ]
    ]
    crew = [
        ("movie-id-1", "director1,director2,director3", "writer1"),
        ("movie-id-2", "director2,director3,writer1", N),
        ("movie-id-3", "director1,director2,director3", "writer3"),
        ("movie-id-4", N, "writer1,writer2"),
        ("movie-id-5", N, "writer2"),
    ]
    principals = [
        (tid, order, pid, "a", "b", "c")
        for tid, order, pid in [
            ("movie-id-1", 1, "principal1"),
            ("movie-id-1", 2, "principal2"),
            ("movie-id-1", 3, "principal3"),
            ("movie-id-1", 4, "principal4"),
            ("movie-id-2", 1, "principal2"),
            ("movie-id-2", 2, "principal3"),
            ("movie-id-3", 1, "principal4"),
            ("movie-id-5", 1, "principal1"),
            ("movie-id-5", 2, "principal2"),
            ("movie-id-5", 2, "writer1"),
        ]
    ]
    people = [
        (pid, name, "", "", "", "")
        for pid, name in [
            ("principal1", "first principal"),
            ("principal2", "second principal"),
            ("principal3", "third principal"),
            ("principal4", "fourth principal"),
            ("writer1", "first writer"),
            ("writer2", "second writer"),
            ("writer3", "third writer"),
            ("director1", "first director"),
            ("director2", "second director"),
            ("director3", "third director"),
        ]
    ]
    return Tables(
        titles=spark.createDataFrame(titles, schemas.TITLES),
        ratings=spark.createDataFrame(ratings, schemas.RATINGS),
        crew=spark.createDataFrame(crew, schemas.CREW),
        principals=spark.createDataFrame(principals, schemas.PRINCIPALS),
        people=spark.createDataFrame(people, schemas.PEOPLE),
    )


GOLDEN_RANKING = [
    ("movie-id-5", 8.32, 1),
    ("movie-id-1", 4.0, 2),
    ("movie-id-4", 3.9866666666666664, 3),
    ("movie-id-2", 3.08, 4),
]

GOLDEN_RANKING_MEAN_60 = [
    ("movie-id-5", 10.399999999999999, 1),
    ("movie-id-1", 5.0, 2),
    ("movie-id-4", 4.9833333333333325, 3),
    ("movie-id-2", 3.85, 4),
]

GOLDEN_CREDITS = [
    ("first writer", 4, 1, 2, 1),
    ("second principal", 3, 0, 0, 3),
    ("first principal", 2, 0, 0, 2),
    ("second director", 2, 2, 0, 0),
    ("second writer", 2, 0, 2, 0),
    ("third director", 2, 2, 0, 0),
    ("third principal", 2, 0, 0, 2),
    ("first director", 1, 1, 0, 0),
    ("fourth principal", 1, 0, 0, 1),
]


def edge_tables(spark: SparkSession) -> Tables:
    """Ties, the vote boundary, NULLs, odd lists, shared and missing names."""
    ratings = [
        ("e1", 8.0, 50),  # on the threshold; ties e3 on score with fewer votes
        ("e2", 9.9, 49),  # not ranked, but counted in the mean
        ("e3", 4.0, 100),  # wins the tie with e4 on id
        ("e4", 4.0, 100),
        ("e5", None, 101),  # null score, ranked last
        ("e6", 7.0, None),  # in neither the mean nor the ranking
        ("e7", 9.0, 1000),  # title type has the wrong case
        ("e9", 9.0, 5000),  # no title row
    ]
    titles = [
        (tid, ttype, title, None, None, None, None, None, None)
        for tid, ttype, title in [
            ("e1", "movie", "One"),
            ("e2", "movie", "Two"),
            ("e3", "movie", "Three"),
            ("e4", "movie", "Four"),
            ("e5", "movie", "Five"),
            ("e6", "movie", "Six"),
            ("e7", "Movie", "Seven"),
            ("e8", "movie", "Unrated"),
        ]
    ]
    crew = [
        ("e1", "p1,p1", N),  # a repeated id counts twice
        ("e2", "p2", "p2"),  # title is not ranked
        ("e3", "p2,", "p1,,p3"),  # trailing and inner empty tokens
        ("e4", None, ""),
        ("e5", "p9", "p4"),  # p9 has no people row
    ]
    principals = [
        ("e1", 1, "p5", "actor", None, None),  # person whose name is null
        ("e3", 1, "p2", "director", None, None),  # also in this title's crew
        ("e4", 1, "p4", "actor", None, None),  # shares a name with p2
        ("e4", 2, None, "actor", None, None),  # a null id never reaches the result
        ("e7", 1, "p1", "actor", None, None),  # title is not ranked
    ]
    people = [
        (pid, name, None, None, None, None)
        for pid, name in [("p1", "Ann"), ("p2", "Bo"), ("p3", "Cy"), ("p4", "Bo"), ("p5", None)]
    ]
    return Tables(
        titles=spark.createDataFrame(titles, schemas.TITLES),
        ratings=spark.createDataFrame(ratings, schemas.RATINGS),
        crew=spark.createDataFrame(crew, schemas.CREW),
        principals=spark.createDataFrame(principals, schemas.PRINCIPALS),
        people=spark.createDataFrame(people, schemas.PEOPLE),
    )


EDGE_RANKING = [("e3", 5.0, 1), ("e4", 5.0, 2), ("e1", 5.0, 3), ("e5", None, 4)]

EDGE_CREDITS = [
    ("Ann", 3, 2, 1, 0),
    ("Bo", 2, 1, 0, 1),
    ("Bo", 2, 0, 1, 1),
    (None, 1, 0, 0, 1),
    ("Cy", 1, 0, 1, 0),
]

EDGE_CREDITS_TOP2 = [
    ("Bo", 2, 1, 0, 1),
    ("Ann", 1, 0, 1, 0),
    ("Bo", 1, 0, 0, 1),
    ("Cy", 1, 0, 1, 0),
]
