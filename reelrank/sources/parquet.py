"""The catalogue tables stored as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import TABLE_SCHEMAS, Tables


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` under its declared schema.

    The schema is given, not inferred, so declaring the scan reads no file
    footer; filters and projections still reach the Parquet reader.
    """
    path = os.path.join(folder, f"{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def load_catalogue(spark: SparkSession, folder: str) -> Tables:
    """The five input tables from a folder of Parquet tables."""
    return Tables(
        titles=read_table(spark, folder, "titles"),
        ratings=read_table(spark, folder, "ratings"),
        crew=read_table(spark, folder, "crew"),
        principals=read_table(spark, folder, "principals"),
        people=read_table(spark, folder, "people"),
    )
