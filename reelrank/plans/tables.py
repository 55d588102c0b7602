"""Stored tables built from the feed and from raw dump lines.

Both use ``reelrank.plans.store``: rows are appended as a new run and made
visible by one commit, so a failed job publishes nothing and a rerun
replaces rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.feed import latest_rating_per_title, merge_latest
from reelrank.plans import store
from reelrank.schemas import FILE_SCHEMAS, RATINGS
from reelrank.sources.dumps import parse_lines

MERGED_RATINGS = "ratings"


def upsert_ratings(ratings: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Merge the feed's newest value per title into ratings and store the result.

    The merged table depends only on ``ratings`` and ``updates``, so running
    it again with the same feed publishes the same rows.  Returns the stored
    table.
    """
    merged = merge_latest(ratings, latest_rating_per_title(updates))
    run = store.new_run_id()
    store.write_run(merged, root, MERGED_RATINGS, run)
    store.commit(ratings.sparkSession, root, run, [MERGED_RATINGS])
    return stored_ratings(ratings.sparkSession, root)


def stored_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The committed merged ratings table."""
    return store.read_table(spark, root, MERGED_RATINGS, RATINGS)


def store_dumps(lines: DataFrame, root: str) -> DataFrame:
    """Parse and store the five files of every dump in ``lines``.

    Each table (``ratings``, ``titles``, ``crew``, ``principals``, ``names``)
    is sliced by ``dump``: a dump stored again replaces its own slice, other
    dumps are untouched.  Returns the stored ratings table.
    """
    run = store.new_run_id()
    for file in FILE_SCHEMAS:
        store.write_run(parse_lines(lines, file, keep=("dump",)), root, file, run, slice_column="dump")
    store.commit_slices(lines.select("dump"), root, list(FILE_SCHEMAS), run)
    return stored_dump_table(lines.sparkSession, root, "ratings")


def stored_dump_table(spark: SparkSession, root: str, file: str) -> DataFrame:
    """One stored dump table with its ``dump`` column first."""
    schema = FILE_SCHEMAS[file]
    return store.read_table(spark, root, file, schema, slice_column="dump").select(
        "dump", *schema.fieldNames()
    )
