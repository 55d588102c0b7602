"""Parsing and validating raw dump lines built by the test."""

from __future__ import annotations

from reelrank.schemas import DUMP_LINES
from reelrank.sources.dumps import parse_lines, quarantine_counts, validate_lines

N = "\\N"


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, "d1", f, n, line) for i, (f, n, line) in enumerate(rows)], DUMP_LINES
    )


# Dump lines made up for the test, malformed on purpose: bad numbers, missing
# and extra fields, blank lines and carriage returns.
RATINGS_LINES = [
    ("ratings", 0, "title_id\taverage_rating\tvote_count"),
    ("ratings", 1, "t1\t7.0\t12"),
    ("ratings", 2, "t2\tn/a\t5"),
    ("ratings", 3, "t3\t7,5\t12x"),
    ("ratings", 4, ""),
    ("ratings", 5, "t5\t6.1\t9\r"),
    ("ratings", 6, "t6\t" + N + "\t"),
    ("ratings", 7, "t7\t4.2"),
    ("ratings", 8, "t8\t4.2\t3\textra"),
    ("ratings", 9, "\r"),
    ("ratings", 10, "t1\t7.0\t12"),
]


def test_parse_ratings(spark):
    rows = parse_lines(_lines(spark, RATINGS_LINES), "ratings").collect()
    got = sorted((r.titleId, r.averageRating, r.numberOfVotes) for r in rows)
    assert got == sorted(
        [
            ("t1", 7.0, 12),
            ("t1", 7.0, 12),
            ("t2", None, 5),
            ("t3", None, None),
            ("t5", 6.1, 9),
            ("t6", None, None),
            ("t7", 4.2, None),
            ("t8", 4.2, 3),
        ]
    )


def test_parse_keeps_text_as_written(spark):
    lines = _lines(
        spark,
        [
            ("names", 0, "id\tname\tb\td\tp\tk"),
            ("names", 1, "p1\t  Ann  Lee \t" + N + "\t\tactor\t" + N),
            ("principals", 0, "h"),
            ("principals", 1, 't1\t2\tp1\tactor\t' + N + '\t["Self"]'),
            ("principals", 2, "t1\tx\tp2"),
        ],
    )
    people = parse_lines(lines, "names").first()
    assert people.primaryName == "  Ann  Lee "
    assert people.birthYear == N
    assert people.deathYear is None
    billed = sorted(parse_lines(lines, "principals").collect(), key=lambda r: r.principalId)
    assert billed[0].ordering == 2 and billed[0].characters == '["Self"]'
    assert billed[1].ordering is None and billed[1].category is None


def test_validate_lines(spark):
    lines = _lines(
        spark,
        RATINGS_LINES
        + [
            ("titles", 0, "header"),
            ("titles", 1, 't9\tmovie\t"Open\t"Open\t0\t1990\t' + N + "\t90\t" + N),
            ("titles", 2, 't10\tmovie\t"Closed"\t"Closed"\t0\t1990\t' + N + "\t90\t" + N),
        ],
    )
    got = sorted((r.line_no, r.file, r.reason) for r in validate_lines(lines).collect())
    assert got == [
        (1, "titles", "open_quote"),
        (2, "ratings", "bad_number"),
        (3, "ratings", "bad_number"),
        (7, "ratings", "field_count"),
        (8, "ratings", "field_count"),
    ]
    counts = {(r.file, r.reason): r.lines for r in quarantine_counts(validate_lines(lines)).collect()}
    assert counts == {
        ("ratings", "bad_number"): 2,
        ("ratings", "field_count"): 2,
        ("titles", "open_quote"): 1,
    }
