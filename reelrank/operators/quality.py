"""Data-quality reports on the raw catalogue tables.

Each report points at rows the ranking or the credits silently drop or
misread, so a data team can see what the exact rules leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.idlist import MISSING, list_flags
from reelrank.operators.ranking import MOVIE

LIST_COLUMNS = ("directorIds", "writerIds")
FLAG_NAMES = ("trailing_comma", "empty_token", "repeated_id", "blank")


def crew_list_anomalies(crew: DataFrame) -> DataFrame:
    """Crew lists written in a way a plain comma split mishandles.

    One row per crew row (repeats kept) and list column whose value is not
    NULL, ``''`` or ``\\N`` and has at least one flag of ``list_flags``.
    """
    lists = F.array(
        *[F.struct(F.lit(c).alias("list"), F.col(c).alias("value")) for c in LIST_COLUMNS]
    )
    rows = crew.select("titleId", F.explode(lists).alias("l")).select("titleId", "l.list", "l.value")
    present = F.col("value").isNotNull() & (F.col("value") != "") & (F.col("value") != MISSING)
    flagged = rows.where(present).withColumn("f", list_flags("value"))
    any_flag = F.col("f.trailing_comma")
    for name in FLAG_NAMES[1:]:
        any_flag = any_flag | F.col(f"f.{name}")
    return flagged.where(any_flag).select(
        "titleId", "list", "value", *[F.col(f"f.{n}").alias(n) for n in FLAG_NAMES]
    )


def shared_names(people: DataFrame) -> DataFrame:
    """Names held by two or more distinct person ids, compared exactly."""
    pairs = people.where(F.col("primaryName").isNotNull()).select(
        F.col("primaryName").alias("name"), "personId"
    ).distinct()
    return pairs.groupBy("name").agg(F.count(F.lit(1)).alias("persons")).where(F.col("persons") >= 2)


def movie_type_variants(titles: DataFrame, ratings: DataFrame, title_type: str = MOVIE) -> DataFrame:
    """Title types that mean ``title_type`` but miss the exact filter.

    A variant equals ``title_type`` once trimmed of blanks and lower-cased
    but differs as written.  ``titles_rows`` counts its titles rows;
    ``rated_rows`` counts their pairs with ratings rows.
    """
    t = F.col("titleType")
    variants = titles.where(
        (F.lower(F.trim(t)) == title_type) & (t != title_type)
    ).select("titleType", "titleId")
    counted = variants.groupBy("titleType").agg(F.count(F.lit(1)).alias("titles_rows"))
    rated = (
        variants.join(ratings.select("titleId"), "titleId")
        .groupBy("titleType")
        .agg(F.count(F.lit(1)).alias("rated_rows"))
    )
    return counted.join(rated, "titleType", "left").select(
        "titleType", "titles_rows", F.coalesce("rated_rows", F.lit(0)).cast("long").alias("rated_rows")
    )


def unmatched_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings rows whose title id has no titles row; repeats stay."""
    return ratings.join(titles.select("titleId"), "titleId", "left_anti")


def repeated_ids(df: DataFrame, source: str, key: str = "titleId") -> DataFrame:
    """Ids of ``df`` that occur in more than one row, with the repeat's size.

    ``rows`` counts rows with the id; ``distinct_rows`` counts different
    whole rows among them, NULLs equal.  Whole rows are grouped first, so
    the per-id step sees one row per distinct row.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = whole.groupBy(key).agg(
        F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("rows") > 1).select(
        F.lit(source).alias("source"), F.col(key).alias(key), "rows", "distinct_rows"
    )


def repeated_title_ids(titles: DataFrame, ratings: DataFrame, crew: DataFrame) -> DataFrame:
    """``repeated_ids`` over titles, ratings and crew, named by ``source``."""
    return (
        repeated_ids(titles, "titles")
        .unionByName(repeated_ids(ratings, "ratings"))
        .unionByName(repeated_ids(crew, "crew"))
    )
