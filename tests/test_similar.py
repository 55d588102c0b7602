"""Similar titles against brute force, with two catch-all people and groups of equal casts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from reelrank.operators.similar import similar_titles


@pytest.mark.parametrize("closest", [2, 10])
def test_matches_brute_force(spark, closest):
    pick = random.Random(8)
    rows = {(t, f"p{pick.randint(0, 70)}") for t in range(150) for _ in range(pick.randint(0, 4))}
    rows |= {(t, "anyone") for t in range(0, 150, 2)} | {(t, "someone") for t in range(0, 150, 3)}
    rows |= {(t, person) for t in range(200, 215) for person in ("x", "y", "z")}  # the same people each time
    rows |= {(7, f"p{i}") for i in range(60)} | {(300, "alone")}
    people = defaultdict(set)
    for place, person in rows:
        people[place].add(person)
    expected = set()
    for a in people:
        found = []
        for b in people:
            shared = len(people[a] & people[b])
            if a != b and shared:
                found.append((-shared / len(people[a] | people[b]), b, shared))
        expected |= {(a, i + 1, b, shared, -alike) for i, (alike, b, shared) in enumerate(sorted(found)[:closest])}
    credits = spark.createDataFrame(sorted(rows), "place long, personId string").repartition(4)
    assert {tuple(r) for r in similar_titles(credits, closest).collect()} == expected


def test_no_credits(spark):
    assert similar_titles(spark.createDataFrame([], "place long, personId string")).count() == 0
