"""Newly delivered dumps applied to the stored catalogue tables.

The lines that a dump holds for an id replace all rows of this id.  Of several
dumps the last one by name wins, so all of them are applied in one pass: only
the lines of the newest dump that names an id are kept.  Applying the same
dumps again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import join_unique_side
from reelrank.plans import store
from reelrank.schemas import TABLE_SCHEMAS, Tables
from reelrank.sources.dumps import check_updates, parse_lines
from reelrank.workspace import stored

UPDATES = {"titles": "titles", "ratings": "ratings", "crew": "crew", "principals": "principals", "people": "names"}  # table: file
REJECTED = "rejected_lines"


def refresh_catalogue(tables: Tables, lines: DataFrame, root: str) -> Tables:
    """Apply the dumps in ``lines`` to ``tables`` and store the five results under ``root``.

    Lines that don't fit their file, or have no id, are stored apart as
    ``rejected_lines`` with their ``reasons``.  One commit publishes all six
    tables.  Returns the stored tables.
    """
    spark, run = lines.sparkSession, store.new_run_id()
    checked = stored(check_updates(lines), "checked-lines")
    store.write_run(checked.where(F.size("reasons") > 0), root, REJECTED, run)
    accepted = checked.where(F.size("reasons") == 0)
    for name, file in UPDATES.items():
        rows = stored(parse_lines(accepted, file, keep=("dump",)), "parsed-lines")
        store.write_run(replace_rows(getattr(tables, name), rows), root, name, run)
    store.commit(spark, root, run, [REJECTED, *UPDATES])
    return Tables(**{name: store.read_table(spark, root, name, TABLE_SCHEMAS[name]) for name in UPDATES})


def replace_rows(table: DataFrame, updates: DataFrame) -> DataFrame:
    """``table`` with the rows of every id in ``updates`` replaced by those of its newest ``dump``.

    The id is the first column of ``table``; ``updates`` has its columns and ``dump``.
    """
    key = table.columns[0]
    newest = stored(updates.groupBy(key).agg(F.max("dump").alias("newest")), "newest-dumps")
    current = join_unique_side(updates, newest, key).where(F.col("dump") == F.col("newest"))
    return table.join(newest, key, "left_anti").unionByName(current.select(*table.columns))
