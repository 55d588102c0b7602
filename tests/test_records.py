"""Search records of a small made-up catalogue with odd values."""

from __future__ import annotations

from reelrank.operators.records import title_people, title_search_records
from reelrank.schemas import CREW, PEOPLE, PRINCIPALS, RATINGS, TITLES, Tables


def _tables(spark, times):
    titles = [
        ("t1", "movie", "One", "Uno", "0", "1999", None, "90", "War,Drama,,\\N"),
        ("t1", "Movie", "One", "\\N", "0", "2000", None, "90", None),
        ("t2", None, None, "", None, None, None, None, None),
    ]
    ratings = [("t1", 5.0, 10), ("t1", 6.0, 10), ("t1", 9.0, None), ("t3", 1.0, 1)]
    crew = [("t1", "a,,b", "\\N"), ("t3", "a", "a")]
    billed = [
        ("t1", 1, "a", "actor", None, '["Zed", "Amy"]'),
        ("t1", 2, "a", None, None, '["Amy", 7, ["Bo"], null, ""]'),
        ("t1", 3, "lost", "\\N", None, '{"Amy": 1}'),
        ("t1", 4, None, "actor", None, '["Nobody"]'),
        ("t1", 5, "lost", "self", None, '["open'),
    ]
    people = [("a", "Ann", *[None] * 4), ("a", "Al", *[None] * 4), ("b", None, *[None] * 4)]
    frames = [(titles, TITLES), (ratings, RATINGS), (crew, CREW), (billed, PRINCIPALS), (people, PEOPLE)]
    return Tables(*[spark.createDataFrame(rows * times, schema) for rows, schema in frames])


def test_records(spark):
    got = {r.titleId: r.asDict(recursive=True) for r in title_search_records(_tables(spark, 1)).collect()}
    assert got == {
        "t1": {
            "titleId": "t1",
            "names": ["One", "Uno"],
            "types": ["Movie", "movie"],
            "years": ["1999", "2000"],
            "genres": ["Drama", "War"],
            "votes": 10,
            "rating": 6.0,
            "people": [
                {"personId": "a", "names": ["Al", "Ann"], "roles": ["actor", "director"], "characters": ["Amy", "Zed"]},
                {"personId": "b", "names": [], "roles": ["director"], "characters": []},
                {"personId": "lost", "names": [], "roles": ["self"], "characters": []},
            ],
        },
        "t2": {"titleId": "t2", "names": [], "types": [], "years": [], "genres": [], "votes": None, "rating": None, "people": []},
    }


def test_repeated_rows_change_nothing(spark):
    once, twice = (sorted(title_search_records(_tables(spark, n)).collect()) for n in (1, 2))
    assert once == twice


def test_people_are_listed_after_their_shuffle(spark):
    # Lists made before it would be sorted, written and merged without getting shorter.
    t = _tables(spark, 1)
    plan = title_people(t.crew, t.principals, t.people)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_collect_list") < plan.index("Exchange")
