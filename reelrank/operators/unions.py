"""Unions that the next join or aggregation shuffles anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_key(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """The rows of both tables, by column name; ``key`` is text that a later step joins or groups by.

    Spark takes the union of two tables partitioned alike to be partitioned as
    well.  If adaptive execution then plans one of them in another way, the
    step that relied on it fails with "Can't zip RDDs with unequal numbers of
    partitions".  A computed key hides the partitioning, so the step shuffles
    the union itself.
    """
    return first.unionByName(second.withColumn(key, F.concat(key, F.lit(""))), allowMissingColumns=True)
