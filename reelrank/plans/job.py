"""The files-to-reports batch job and its sinks.

``run_job`` declares five TSV scans, builds both reports and hands them to
a sink: the console preview by default, or ``store_sink`` to keep both as
stored tables.  Spark errors (a missing path among them) propagate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelrank import schemas
from reelrank.functions.display import CELL_WIDTH, cell_text
from reelrank.operators.credits import COUNT_COLUMNS, leaderboard_order, name_counts, person_credit_counts
from reelrank.operators.numbering import first_rows
from reelrank.operators.ranking import MIN_VOTES
from reelrank.plans import store
from reelrank.plans.reports import build_reports
from reelrank.schemas import Reports, Tables
from reelrank.sources.tsv import TablePaths, load_tables
from reelrank.workspace import stored

PREVIEW_ROWS = 20  # rows the console view shows


def preview_text(df: DataFrame, width: int = CELL_WIDTH) -> DataFrame:
    """Every column of ``df`` as its console text (see ``cell_text``)."""
    return df.select(*[cell_text(c, width).alias(c) for c in df.columns])


def ranking_preview(ranking_top: DataFrame, width: int = CELL_WIDTH) -> DataFrame:
    """The console view of the first ranking rows, in rank order."""
    return preview_text(ranking_top.orderBy("rank"), width)


def credits_preview(
    ranked: DataFrame, tables: Tables, rows: int = PREVIEW_ROWS, width: int = CELL_WIDTH
) -> DataFrame:
    """The console view of the first ``rows`` leaderboard rows with a position."""
    named = name_counts(person_credit_counts(ranked, tables.crew, tables.principals), tables.people)
    numbered = first_rows(
        named.select("personId", "name", *COUNT_COLUMNS),
        leaderboard_order(),
        ("totalCredits", "name", "personId"),
        rows,
        name="position",
    )
    texts = [cell_text(c, width).alias(c) for c in ("name", *COUNT_COLUMNS)]
    return numbered.select("position", *texts).orderBy("position")


def console_sink(reports: Reports) -> None:
    """Print the first rows of the ranking, then of the credits."""
    reports.ranking.orderBy("rank").show(PREVIEW_ROWS, truncate=True)
    reports.credits.show(PREVIEW_ROWS, truncate=True)


def store_sink(root: str) -> Callable[[Reports], str]:
    """A sink that stores the ranking, then the credits, then commits both.

    Returns the run id.  If either write fails nothing is committed, so the
    previously stored reports stay visible.  The order of the credits is
    stored as their ``position``.
    """

    def write(reports: Reports) -> str:
        run = store.new_run_id()
        store.write_run(reports.ranking, root, "ranking", run)
        placed = reports.credits.withColumn("position", F.monotonically_increasing_id())
        store.write_run(placed, root, "credits", run)
        store.commit(reports.ranking.sparkSession, root, run, ["ranking", "credits"])
        return run

    return write


def stored_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The committed ranking table."""
    return store.read_table(spark, root, "ranking", schemas.RANKING)


def stored_credits(spark: SparkSession, root: str) -> DataFrame:
    """The committed credits table, in the order of the report."""
    placed = StructType([*schemas.CREDITS.fields, StructField("position", LongType())])
    return store.read_table(spark, root, "credits", placed).orderBy("position").drop("position")


def store_reports(tables: Tables, root: str, *, top_n: int | None = None, min_votes: int = MIN_VOTES) -> DataFrame:
    """Compute both reports, store them, and return the stored ranking."""
    reports = build_reports(tables, top_n=top_n, min_votes=min_votes, keep=stored)
    store_sink(root)(reports)
    return stored_ranking(tables.titles.sparkSession, root)


# The columns of each table that the reports read.
READ = {
    "titles": ("titleId", "titleType", "primaryTitle"),
    "ratings": ("titleId", "averageRating", "numberOfVotes"),
    "crew": ("titleId", "directorIds", "writerIds"),
    "principals": ("titleId", "principalId"),
    "people": ("personId", "primaryName"),
}


def run_job(
    spark: SparkSession,
    paths: TablePaths,
    sink: Callable[[Reports], object] = console_sink,
    *,
    top_n: int | None = None,
    min_votes: int = MIN_VOTES,
    raw_dump: bool = False,
) -> Reports:
    """Read the five dump files, build both reports and pass them to ``sink``.

    Every text file is parsed once, and only the columns that the reports read
    are typed and stored.
    """
    parsed = load_tables(spark, paths, raw_dump=raw_dump)
    tables = Tables(**{name: stored(getattr(parsed, name).select(*columns), name) for name, columns in READ.items()})
    reports = build_reports(tables, top_n=top_n, min_votes=min_votes, keep=stored)
    sink(reports)
    return reports
