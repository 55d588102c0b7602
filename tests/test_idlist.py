"""Splitting comma-separated id lists, and flagging odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.functions.idlist import id_list, list_flags

N = "\\N"

CASES = [
    ("a,b,c", ["a", "b", "c"]),
    ("", []),
    (N, []),
    (None, []),
    ("a,b,", ["a", "b"]),
    (",", []),
    ("a,,b", ["a", "", "b"]),
    (",a", ["", "a"]),
    ("a, b", ["a", " b"]),
    ("a,a", ["a", "a"]),
    ("a," + N, ["a", N]),
    ("a,,,", ["a"]),
]


def test_id_list_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, v string")
    got = {r.i: r.l for r in df.select("i", id_list("v").alias("l")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


@pytest.mark.parametrize(
    "value, flags",
    [
        ("a,b,", (True, False, False, False)),
        ("a,,b", (False, True, False, False)),
        (",a", (False, True, False, False)),
        ("a,b,a", (False, False, True, False)),
        ("a, b", (False, False, False, True)),
        ("a,a,", (True, False, True, False)),
        ("a,b", (False, False, False, False)),
        (",,", (True, True, False, False)),
    ],
)
def test_list_flags(spark, value, flags):
    row = spark.createDataFrame([(value,)], "v string").select(list_flags("v").alias("f")).first()
    assert tuple(row.f) == flags


def test_id_list_never_null_in_sql_plan(spark):
    df = spark.createDataFrame([(None,)], "v string").select(F.size(id_list("v")).alias("n"))
    assert df.first().n == 0
