"""Joins and counts stay exact when one title and one person hold most rows.

The join of ranked titles with principals is keyed by title id, so a title
with a large share of the billings would make one join task much larger
than the rest.  ``join_unique_side`` joins such a title in place against a
broadcast table; these tests check which keys it calls hot, that it gives
the rows of a plain join, and that the credit counts built on it match a
direct count in Python.
"""

from __future__ import annotations

from collections import Counter

import pytest

from reelrank.operators.credits import billed_pairs, count_by_person, listed_lists, person_credit_counts
from reelrank.operators.ranking import movie_ranking
from reelrank.operators.skew import hot_keys, join_split_hot, join_unique_side

HOT_TITLE = "t0"
HOT_PERSON = "p-hot"

# Keep the non-hot rows on a shuffle join even though the tables are tiny.
SKEW_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _ids(text):
    """Crew-list tokens as dumps write them: nothing for NULL, '' and \\N."""
    if text is None or text in ("", "\\N"):
        return []
    kept = text.rstrip(",")
    return kept.split(",") if kept else []


def _tables():
    ranked = [(f"t{i}",) for i in range(60)] + [(HOT_TITLE,)]  # the hot title is ranked twice
    crew = [(f"t{i}", f"p{i % 7},{HOT_PERSON}", "\\N" if i % 3 else f"p{i % 5},,") for i in range(60)]
    crew += [("t-unranked", HOT_PERSON, HOT_PERSON), (HOT_TITLE, None, "")]
    principals = [(HOT_TITLE, f"p{i % 11}") for i in range(3000)]
    principals += [(f"t{i % 60}", HOT_PERSON) for i in range(3000)]
    principals += [(f"t{i % 60}", f"p{i % 13}") for i in range(3000)]
    principals += [(f"t{i % 60}", None) for i in range(40)] + [("t-unranked", "p1")] * 30
    return ranked, crew, principals


def _expected(ranked, crew, principals):
    weight = Counter(t for (t,) in ranked)
    counts: dict[str, list[int]] = {}
    for title, directors, writers in crew:
        for role, text in ((0, directors), (1, writers)):
            for person in _ids(text):
                counts.setdefault(person, [0, 0, 0])[role] += weight[title]
    for title, person in principals:
        if person is not None:
            counts.setdefault(person, [0, 0, 0])[2] += weight[title]
    return {
        p: (d + w + b, d, w, b) for p, (d, w, b) in counts.items() if d + w + b > 0
    }


def test_person_counts_exact_under_split_join(spark, skew_settings):
    ranked, crew, principals = _tables()
    got_df = person_credit_counts(
        spark.createDataFrame(ranked, "titleId string"),
        spark.createDataFrame(crew, "titleId string, directorIds string, writerIds string"),
        spark.createDataFrame(principals, "titleId string, principalId string").repartition(6),
    )
    got = {r.personId: tuple(r)[1:] for r in got_df.collect()}
    assert got == _expected(ranked, crew, principals)
    assert got[HOT_PERSON][3] == 3000 + 3000 // 60  # the hot title carries weight 2


def test_hot_keys_are_the_large_shares(spark):
    _, _, principals = _tables()
    df = spark.createDataFrame(principals, "titleId string, principalId string")
    assert {r.titleId for r in hot_keys(df, "titleId", 32).collect()} == {HOT_TITLE}
    assert {r.principalId for r in hot_keys(df, "principalId", 4).collect()} == {HOT_PERSON}
    everything = {r.titleId for r in hot_keys(df, "titleId", 10_000).collect()}
    assert everything == {t for t, _ in principals}


def test_join_unique_side_equals_plain_join(spark, skew_settings):
    _, _, principals = _tables()
    big = spark.createDataFrame(principals + [(None, "p1")] * 5, "titleId string, principalId string")
    weights = [(f"t{i}", i % 3 + 1) for i in range(0, 60, 2)] + [("t-unranked", 9), (None, 4)]
    small = spark.createDataFrame(weights, "titleId string, weight long")
    got = join_unique_side(big.repartition(5), small, "titleId", spread=32)
    assert got.columns == ["titleId", "principalId", "weight"]
    plain = big.join(small, "titleId")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_count_by_person_exact_on_hot_person(spark, skew_settings):
    _, _, principals = _tables()
    df = spark.createDataFrame(principals, "titleId string, principalId string").repartition(6)
    got = {r.personId: r.credits for r in count_by_person(df).collect()}
    want = Counter(p for _, p in principals if p is not None)
    assert {k: v for k, v in got.items() if k is not None} == dict(want)
    assert got[None] == 0


def test_pairs_and_lists_equal_plain_joins(spark, skew_settings):
    ranked, crew, principals = _tables()
    ranked_df = spark.createDataFrame(ranked, "titleId string")
    crew_df = spark.createDataFrame(crew, "titleId string, directorIds string, writerIds string")
    principals_df = spark.createDataFrame(principals, "titleId string, principalId string")
    pairs = billed_pairs(ranked_df, principals_df)
    plain = ranked_df.join(principals_df, "titleId").selectExpr("titleId", "principalId AS personId")
    assert pairs.columns == ["titleId", "personId"]
    assert sorted(map(tuple, pairs.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    lists = listed_lists(ranked_df, crew_df)
    plain_lists = ranked_df.join(crew_df, "titleId")
    assert sorted(map(tuple, lists.collect()), key=repr) == sorted(map(tuple, plain_lists.collect()), key=repr)


def test_join_split_hot_equals_plain_join(spark, skew_settings):
    # A hot key on the left with one partner, a hot key on the right with two,
    # a key hot on both sides, plain keys, repeated rows and NULL keys.
    left = [("hot-a", f"x{i % 7}") for i in range(900)] + [("both", "y")] * 300
    left += [(f"k{i}", "z") for i in range(200)] + [("k1", "z")] * 3 + [(None, "n")] * 20 + [("hot-b", "w")]
    right = [("hot-a", 1.0), ("hot-b", 2.0), ("hot-b", 3.0)] + [("hot-b", 4.0)] * 800 + [("both", 5.0)] * 300
    right += [(f"k{i}", float(i)) for i in range(0, 200, 3)] + [(None, 0.0)] * 9 + [("k3", 9.0)]
    a = spark.createDataFrame(left, "id string, left_value string").repartition(4)
    b = spark.createDataFrame(right, "id string, right_value double").repartition(3)
    got = join_split_hot(a, b, "id", spread=8)
    assert got.columns == ["id", "left_value", "right_value"]
    plain = a.join(b, "id")
    want = sorted(map(tuple, plain.collect()), key=repr)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert len(want) == 900 + 802 + 300 * 300 + len(range(0, 200, 3)) + 1


def test_ranking_with_split_hot_titles_equals_plain(spark, skew_settings):
    # Made-up catalogue: one title id repeated over a third of the titles rows.
    titles = [(f"t{i}" if i % 3 else "t0", "movie", f"name {i}") for i in range(300)] + [("t1", None, "x")]
    ratings = [(f"t{i}", float(i % 10), i % 120 + 1) for i in range(300)] + [("t0", 7.0, 80), (None, 1.0, 5)]
    t = spark.createDataFrame(titles, "titleId string, titleType string, primaryTitle string")
    r = spark.createDataFrame(ratings, "titleId string, averageRating double, numberOfVotes long")
    plain = [tuple(x) for x in movie_ranking(t, r).orderBy("rank").collect()]
    split = [tuple(x) for x in movie_ranking(t, r, split_hot=True).orderBy("rank").collect()]
    assert split == plain
    assert sum(1 for x in plain if x[0] == "t0") == 100  # one of its two ratings has 50 votes or more
