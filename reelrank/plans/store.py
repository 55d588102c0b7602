"""Stored tables that are replaced whole or not at all.

Plain Parquet folders cannot swap their contents atomically, so a stored
table here is a folder of immutable *runs* plus a small commit log:

* every write appends its rows under ``<root>/<table>/run_id=<id>/...``
  (and ``<slice column>=<value>`` when the table is sliced, for example by
  dump);
* after every write of a job has succeeded, one commit row per (table,
  slice) is appended to ``<root>/_commits``;
* readers take, for every slice, the rows of its most recently committed
  run.

A job that fails before its commit leaves no visible trace; a rerun
replaces what it rewrites and never duplicates rows; older runs are kept
and never deleted by this module.  A transactional table format (Delta
Lake, Iceberg) gives the same guarantees where one is installed.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
RUN = "run_id"
WHOLE = ""  # the slice value of an unsliced table

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("slice", T.StringType()),
        T.StructField(RUN, T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_run(df: DataFrame, root: str, table: str, run_id: str, slice_column: str | None = None) -> None:
    """Append ``df`` as run ``run_id`` of ``table``; invisible until committed."""
    parts = [RUN] if slice_column is None else [slice_column, RUN]
    (
        df.withColumn(RUN, F.lit(run_id))
        .write.mode("append")
        .partitionBy(*parts)
        .parquet(os.path.join(root, table))
    )


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str]) -> None:
    """Publish run ``run_id`` of whole (unsliced) ``tables`` in one commit file."""
    rows = [(t, WHOLE, run_id) for t in tables]
    spark.createDataFrame(rows, "table string, slice string, run_id string").withColumn(
        "committed_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(os.path.join(root, COMMITS))


def commit_slices(slices: DataFrame, root: str, tables: list[str], run_id: str) -> None:
    """Publish run ``run_id`` of every table in ``tables`` for every value in
    ``slices``' one column, in one commit file."""
    col = slices.columns[0]
    names = F.array(*[F.lit(t) for t in tables])
    (
        slices.select(F.col(col).cast("string").alias("slice"))
        .distinct()
        .select(
            F.explode(names).alias("table"),
            "slice",
            F.lit(run_id).alias(RUN),
            F.current_timestamp().alias("committed_at"),
        )
        .coalesce(1)
        .write.mode("append")
        .parquet(os.path.join(root, COMMITS))
    )


def _latest_commits(spark: SparkSession, root: str, table: str) -> DataFrame:
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(root, COMMITS))
    newest = commits.where(F.col("table") == table).groupBy("slice").agg(
        F.max(F.struct("committed_at", RUN)).alias("c")
    )
    return newest.select("slice", F.col("c.run_id").alias(RUN))


def read_table(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType,
    slice_column: str | None = None,
) -> DataFrame:
    """The committed rows of ``table`` (newest run of each slice).

    ``schema`` is the table's data schema; partition columns are declared
    as strings so no type is inferred from folder names.
    """
    fields = list(schema.fields)
    if slice_column is not None:
        fields.append(T.StructField(slice_column, T.StringType()))
    fields.append(T.StructField(RUN, T.StringType()))
    data = spark.read.schema(T.StructType(fields)).parquet(os.path.join(root, table))
    latest = _latest_commits(spark, root, table)
    if slice_column is None:
        cond: Column = data[RUN] == latest[RUN]
    else:
        cond = (data[RUN] == latest[RUN]) & (data[slice_column] == latest["slice"])
    kept = data.join(latest, cond, "left_semi")
    return kept.select(*[f.name for f in schema.fields] + ([slice_column] if slice_column else []))
