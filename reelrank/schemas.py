"""Declared schemas of the five catalogue tables and the two reports.

Every field is nullable: raw dumps promise nothing.  Columns bind by
position when text files are read, so the field order here is the file
order.  The two crew lists are comma-separated strings; they are split by
``reelrank.functions.idlist.id_list`` when credits are counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


RATINGS = T.StructType(
    [
        T.StructField("titleId", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numberOfVotes", T.LongType()),
    ]
)

TITLES = T.StructType(
    _strings(
        "titleId",
        "titleType",
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "startYear",
        "endYear",
        "runtimeMinutes",
        "genres",
    )
)

CREW = T.StructType(_strings("titleId", "directorIds", "writerIds"))

PRINCIPALS = T.StructType(
    [
        T.StructField("titleId", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        *_strings("principalId", "category", "job", "characters"),
    ]
)

PEOPLE = T.StructType(
    _strings(
        "personId",
        "primaryName",
        "birthYear",
        "deathYear",
        "primaryProfession",
        "knownForTitles",
    )
)

RANKING = T.StructType(
    [
        T.StructField("titleId", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numberOfVotes", T.LongType()),
        T.StructField("primaryTitle", T.StringType()),
        T.StructField("rankingValue", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

CREDITS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("totalCredits", T.LongType()),
        T.StructField("directorCredits", T.LongType()),
        T.StructField("writerCredits", T.LongType()),
        T.StructField("principalCredits", T.LongType()),
    ]
)

RATING_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("titleId", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numberOfVotes", T.LongType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dump", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Stored table name -> declared schema.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "titles": TITLES,
    "ratings": RATINGS,
    "crew": CREW,
    "principals": PRINCIPALS,
    "people": PEOPLE,
    "rating_updates": RATING_UPDATES,
    "dump_lines": DUMP_LINES,
}

# Dump file kind -> declared schema.  A "names" file holds people rows.
FILE_SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "titles": TITLES,
    "crew": CREW,
    "principals": PRINCIPALS,
    "names": PEOPLE,
}


@dataclass(frozen=True)
class Tables:
    """The five input tables of the reports, as any Spark DataFrames."""

    titles: DataFrame
    ratings: DataFrame
    crew: DataFrame
    principals: DataFrame
    people: DataFrame


@dataclass(frozen=True)
class Reports:
    """The two results of the job: the movie ranking and the credits."""

    ranking: DataFrame
    credits: DataFrame
