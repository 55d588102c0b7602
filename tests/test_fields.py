"""How single fields are read from dumps and shown, and credits from any list column."""

from __future__ import annotations

import os

import pytest

from reelrank import schemas
from reelrank.functions.display import cell_text
from reelrank.operators.credits import count_people, listed_credits
from reelrank.operators.ranking import ranking_per_title_type
from reelrank.sources.dumps import parse_lines, validate_lines
from reelrank.sources.tsv import read_tsv


def test_both_parsers_read_numbers_alike(spark, scratch_dir):
    values = ["7.5d", "1e1", " 7.0", "NaN", "7.5", "-1.", "\\N", ""]
    lines = ["id\trating\tvotes", *(f"t{i}\t{v}\t9" for i, v in enumerate(values))]
    with open(os.path.join(scratch_dir, "ratings.tsv"), "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    from_file = read_tsv(spark, scratch_dir, schemas.RATINGS)
    rows = [(i, "d", "ratings", i, line) for i, line in enumerate(lines)]
    from_lines = parse_lines(
        spark.createDataFrame(rows, "line_id long, dump string, file string, line_no long, line string"), "ratings"
    )
    assert sorted(from_file.collect()) == sorted(from_lines.collect())
    assert [r[1] for r in sorted(from_file.collect())] == [None, None, None, None, 7.5, -1.0, None, None]


def test_lone_quote_and_second_carriage_return(spark):
    rows = [(1, "d", "ratings", 1, '"\t1\t2'), (2, "d", "ratings", 2, '"a\t1\t2'), (3, "d", "ratings", 3, "a\t1\t2\r\r")]
    lines = spark.createDataFrame(rows, "line_id long, dump string, file string, line_no long, line string")
    reasons = {(r.line_id, r.reason) for r in validate_lines(lines).collect()}
    assert reasons == {(2, "open_quote"), (3, "bad_number")}  # the second '\r' is part of the number


def test_small_doubles_are_written_out(spark):
    df = spark.createDataFrame([(0.0005, "5.0E-4"), (-1.25e-7, None), (0.5, "x")], "d double, s string")
    got = [tuple(r) for r in df.select(cell_text("d"), cell_text("s")).collect()]
    assert got == [("0.0005", "5.0E-4"), ("-0.000000125", "null"), ("0.5", "x")]


@pytest.mark.parametrize("kind", ["array<string>", "string"])
def test_credits_from_any_list_column(spark, kind):
    ranked = spark.createDataFrame([("t1",), ("t1",), ("t2",)], "titleId string")
    lists = [["a", "b", "a"], None, ["b"]] if kind != "string" else ["a,b,a", None, "b"]
    rows = spark.createDataFrame([("t1", lists[0]), ("t2", lists[1]), ("t3", lists[2])], f"titleId string, cast {kind}")
    got = {tuple(r) for r in listed_credits(ranked, rows, "cast", "parts").collect()}
    assert got == {("a", 4), ("b", 2)}
    people = spark.createDataFrame([("a",), ("a",), (None,)], "personId string")
    assert {tuple(r) for r in count_people(people, "n").collect()} == {("a", 2), (None, 0)}


def test_ranking_per_type_with_one_dominant_type(spark):
    titles = [(f"t{i}", "movie" if i % 5 else f"type{i}", "x") for i in range(40)]
    titles = spark.createDataFrame(titles, "titleId string, titleType string, primaryTitle string")
    ratings = spark.createDataFrame([(f"t{i}", 5.0, 100 + i) for i in range(40)], "titleId string, averageRating double, numberOfVotes long")
    few, many = (sorted(ranking_per_title_type(titles, ratings, spread=s).collect()) for s in (2, 1000))
    assert few == many and len(few) == 40
    assert sorted(r["rank"] for r in few if r.titleType == "movie") == list(range(1, 33))
