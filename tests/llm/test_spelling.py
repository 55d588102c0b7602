"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from reelrank.llm.spelling import spelling_variants


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(words, shortest, fewest, ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= fewest}
    forms, rows = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if _near(w, v))
        if near and -near[0][0] >= ratio * n:
            forms[w] = near[0][1]
        rows[w] = len(near)
    found = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        form = forms.get(w)
        found.add((w, form, root, n, rows[w], counts.get(form)))
    return found


def test_variants_of_short_alphabets(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("aabé", k=pick.randint(3, 7))) for _ in range(300)]
    rows = [w for w in words for _ in range(pick.choice([1, 2, 3, 7, 20, 90]))] + [None] * 5 + [""] * 5 + ["z" * 5000, "z" * 5001] * 4
    table = spark.createDataFrame([(w, 1) for w in rows], "word string, n int").repartition(7)
    for shortest, fewest, ratio in ((4, 2, 3), (1, 1, 2)):
        got = {tuple(r) for r in spelling_variants(table, shortest=shortest, fewest=fewest, ratio=ratio).collect()}
        assert got == _expected(rows, shortest, fewest, ratio)


def test_forms_are_followed_to_the_last(spark):
    counts = {"colouur": 2, "colour": 20, "color": 200, "colors": 2000, "colored": 1}
    table = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    got = {r.word: (r.form, r.root) for r in spelling_variants(table, shortest=3, fewest=1, ratio=10).collect()}
    assert got["colouur"] == ("colour", "colors") and got["colors"] == (None, "colors") and got["colored"] == (None, "colored")


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
