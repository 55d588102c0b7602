"""Randomised small catalogues against a plain-Python computation of both reports.

The catalogues are made up by Hypothesis, with malformed id lists on purpose.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank import schemas
from reelrank.operators.ranking import MIN_VOTES
from reelrank.plans.reports import build_reports
from reelrank.schemas import Tables

N = "\\N"
TITLE_IDS = ["t1", "t2", "t3", "t4", "t5"]
PEOPLE_IDS = ["p1", "p2", "p3", "", " p1"]

ids_list = st.one_of(
    st.none(),
    st.sampled_from(["", N, ",", "p1,,p2", "p1,p1", "p2,", " p1,p3", "p4"]),
    st.lists(st.sampled_from(PEOPLE_IDS), max_size=3).map(",".join),
)

catalogue = st.fixed_dictionaries(
    {
        "titles": st.lists(
            st.tuples(st.sampled_from(TITLE_IDS), st.sampled_from(["movie", "Movie", "short", None])),
            max_size=8,
        ),
        "ratings": st.lists(
            st.tuples(
                st.sampled_from(TITLE_IDS),
                st.one_of(st.none(), st.sampled_from([1.0, 4.5, 8.0])),
                st.one_of(st.none(), st.sampled_from([10, 49, 50, 75, 300])),
            ),
            max_size=8,
        ),
        "crew": st.lists(st.tuples(st.sampled_from(TITLE_IDS), ids_list, ids_list), max_size=6),
        "principals": st.lists(
            st.tuples(st.sampled_from(TITLE_IDS), st.one_of(st.none(), st.sampled_from(PEOPLE_IDS))),
            max_size=8,
        ),
        "people": st.lists(
            st.tuples(st.sampled_from(PEOPLE_IDS), st.sampled_from(["Ann", "Bo", None])), max_size=6
        ),
    }
)


def _tokens(value):
    if value is None or value in ("", N):
        return []
    stripped = value.rstrip(",")
    return [] if stripped == "" else stripped.split(",")


def brute_force(data):
    rated = [
        (tid, r, v)
        for tid, ttype in data["titles"]
        if ttype == "movie"
        for rid, r, v in data["ratings"]
        if rid == tid
    ]
    votes = [v for _, _, v in rated if v is not None]
    mean = sum(votes) / len(votes) if votes else None
    kept = [(tid, r, v) for tid, r, v in rated if v is not None and v >= MIN_VOTES]
    credits = Counter()
    for tid, _, _ in kept:
        for ctid, d, w in data["crew"]:
            if ctid == tid:
                for p in _tokens(d):
                    credits[(p, "d")] += 1
                for p in _tokens(w):
                    credits[(p, "w")] += 1
        for ptid, pid in data["principals"]:
            if ptid == tid and pid is not None:
                credits[(pid, "p")] += 1
    people_ids = {p for p, _ in credits}
    rows = []
    for pid, name in data["people"]:
        if pid in people_ids:
            d, w, p = credits[(pid, "d")], credits[(pid, "w")], credits[(pid, "p")]
            rows.append((name, d + w + p, d, w, p))
    return mean, kept, sorted(rows, key=repr)


def _tables(spark, data):
    return Tables(
        titles=spark.createDataFrame(
            [(t, ty, t.upper(), None, None, None, None, None, None) for t, ty in data["titles"]], schemas.TITLES
        ),
        ratings=spark.createDataFrame(data["ratings"], schemas.RATINGS),
        crew=spark.createDataFrame(data["crew"], schemas.CREW),
        principals=spark.createDataFrame(
            [(t, i, p, "actor", None, None) for i, (t, p) in enumerate(data["principals"])], schemas.PRINCIPALS
        ),
        people=spark.createDataFrame([(p, n, None, None, None, None) for p, n in data["people"]], schemas.PEOPLE),
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=catalogue)
def test_reports_match_brute_force(spark, data):
    mean, kept, expected_credits = brute_force(data)
    reports = build_reports(_tables(spark, data), partitions=3)
    ranking = reports.ranking.orderBy("rank").collect()
    assert [r.rank for r in ranking] == list(range(1, len(kept) + 1))
    assert sorted((r.titleId, r.numberOfVotes) for r in ranking) == sorted((t, v) for t, _, v in kept)
    for r in ranking:
        expected = None if r.averageRating is None or not mean else (r.numberOfVotes / mean) * r.averageRating
        assert r.rankingValue == expected
    credits = reports.credits.collect()
    assert sorted((tuple(r) for r in credits), key=repr) == expected_credits
    for r in credits:
        assert r.totalCredits == r.directorCredits + r.writerCredits + r.principalCredits
    totals = [r.totalCredits for r in credits]
    assert totals == sorted(totals, reverse=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=catalogue, top=st.integers(min_value=1, max_value=4))
def test_top_n_is_a_prefix_and_partitioning_does_not_matter(spark, data, top):
    tables = _tables(spark, data)
    full = [tuple(r) for r in build_reports(tables, partitions=2).ranking.orderBy("rank").collect()]
    again = [tuple(r) for r in build_reports(tables, partitions=5).ranking.orderBy("rank").collect()]
    head = [tuple(r) for r in build_reports(tables, top_n=top).ranking.orderBy("rank").collect()]
    assert full == again
    assert head == full[:top]
