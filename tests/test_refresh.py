"""Dumps applied to a small made-up catalogue."""

from __future__ import annotations

import pytest

from reelrank.plans import store
from reelrank.plans.refresh import REJECTED, refresh_catalogue
from reelrank.schemas import CREW, DUMP_LINES, PEOPLE, PRINCIPALS, RATINGS, TITLES, Tables
from reelrank.workspace import new_folder

LINES = [  # dump, file, line
    ("d1", "ratings", "id\trating\tvotes"),
    ("d1", "ratings", "t1\t1.0\t1"),
    ("d1", "ratings", "t4\t4.0\t4\r"),
    ("d2", "ratings", "id\trating\tvotes"),
    ("d2", "ratings", "t1\t7.0\t70"),
    ("d2", "ratings", "t1\t7.0\t70"),
    ("d2", "ratings", "t2\t7,5\t70"),
    ("d2", "ratings", "\t7.5\t70"),
    ("d2", "names", "header"),
    ("d2", "names", "a\tAnn\t\\N\t\t\\N\t\\N"),
]


@pytest.fixture()
def lines(spark):
    rows, numbers = [], {}
    for i, (dump, file, line) in enumerate(LINES):
        numbers[dump, file] = numbers.get((dump, file), -1) + 1
        rows.append((i, dump, file, numbers[dump, file], line))
    return spark.createDataFrame(rows, DUMP_LINES)


def test_newest_dump_replaces_the_rows_of_its_ids(spark, lines):
    ratings = [("t1", 3.0, 30), ("t1", 3.5, 30), ("t2", 2.0, 20), ("t2", 2.0, 20)]
    tables = Tables(
        titles=spark.createDataFrame([], TITLES),
        ratings=spark.createDataFrame(ratings, RATINGS),
        crew=spark.createDataFrame([], CREW),
        principals=spark.createDataFrame([], PRINCIPALS),
        people=spark.createDataFrame([("a", "Old", *[None] * 4), ("A", "Other", *[None] * 4)], PEOPLE),
    )
    root = new_folder(spark, "catalogue")
    first = refresh_catalogue(tables, lines, root)
    expected = [("t1", 7.0, 70), ("t1", 7.0, 70), ("t2", 2.0, 20), ("t2", 2.0, 20), ("t4", 4.0, 4)]
    assert sorted(map(tuple, first.ratings.collect())) == expected
    assert {(r.personId, r.primaryName, r.deathYear) for r in first.people.collect()} == {("a", "Ann", None), ("A", "Other", None)}
    rejected = spark.read.parquet(f"{root}/{REJECTED}").select("line_id", "reasons").collect()
    assert sorted(map(tuple, rejected)) == [(6, ["bad_number"]), (7, ["no_id"])]
    again = refresh_catalogue(first, lines, root)
    assert sorted(map(tuple, again.ratings.collect())) == expected
    assert store.read_table(spark, root, "people", PEOPLE).count() == 2
