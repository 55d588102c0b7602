"""Equi-joins that stay balanced when one key holds a large share of rows.

A shuffle join sends every row of a key to one task, so a title that holds
a third of all billings makes one task do a third of the work.  Adaptive
execution splits such partitions only when both join inputs come straight
from a shuffle, which is not the case when one side is an aggregate (the
ranked titles with their weights).  ``join_unique_side`` splits them in the
plan itself:

1. count the rows of every key of the large side -- a partial aggregate, so
   a hot key reaches the reducer as one row per map task;
2. call a key hot when it holds at least ``1 / spread`` of all rows.  At most
   ``spread`` keys can be hot, and the other side holds each key at most
   once, so its rows for hot keys form a table of at most ``spread`` rows
   whatever the data size: that table is broadcast;
3. join the hot rows with it where they lie (no shuffle), and the remaining
   rows -- none of whose keys holds more than ``1 / spread`` of the data --
   with an ordinary join that adaptive execution plans.

The hot-key table is computed exactly, so both branches see the same keys
even when a stage is recomputed, and every row lands in exactly one branch.

``join_split_hot`` does the same when neither side is known to hold a key
once: it counts both sides in one aggregation and broadcasts the other
side's rows only for hot keys where that side holds at most ``per_key``
rows, which bounds the broadcast by ``spread * per_key`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD_PER_PARTITION = 4  # hot-key share threshold: 1 / (this * shuffle partitions)

_ROWS = "__rows"


def default_spread(df: DataFrame) -> int:
    """``SPREAD_PER_PARTITION`` times the session's shuffle partition count."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)
    return SPREAD_PER_PARTITION * partitions


def hot_keys(df: DataFrame, key: str, spread: int) -> DataFrame:
    """Non-NULL keys of ``df`` holding at least ``1 / spread`` of its rows.

    Never more than ``spread`` rows, since the shares of the keys add up to
    one.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(_ROWS))
    total = counts.agg(F.sum(_ROWS)).scalar()
    return counts.where(F.col(_ROWS) * F.lit(spread) >= total).select(key)


def join_unique_side(
    big: DataFrame, small: DataFrame, key: str, *, spread: int | None = None
) -> DataFrame:
    """``big.join(small, key)`` (inner), balanced when keys of ``big`` are skewed.

    ``small`` must hold every key at most once; that is what bounds the
    broadcast table.  Columns come out as the plain join gives them: the
    key, then ``big``'s columns, then ``small``'s.
    """
    s = spread or default_spread(big)
    hot = F.broadcast(hot_keys(big, key, s))
    hot_small = F.broadcast(small.join(hot, key))
    rows = big.where(F.col(key).isNotNull())
    in_place = rows.join(hot_small, key)
    shuffled = rows.join(hot, key, "left_anti").join(small, key)
    return in_place.unionByName(shuffled)


PER_KEY = 16  # most rows of the other side broadcast for one hot key


def _side_counts(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """``(key, __a, __b)``: rows per key on each side, in one aggregation."""
    tagged = a.select(key, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        b.select(key, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    return tagged.groupBy(key).agg(F.sum("__a").alias("__a"), F.sum("__b").alias("__b"))


def join_split_hot(
    a: DataFrame, b: DataFrame, key: str, *, spread: int | None = None, per_key: int = PER_KEY
) -> DataFrame:
    """``a.join(b, key)`` (inner) when neither side is known to hold a key once.

    A key holding at least ``1 / spread`` of either side's rows, while the
    other side holds at most ``per_key`` rows of it, is joined in place: the
    other side's rows of such keys (at most ``spread * per_key`` of them) are
    broadcast.  A key that is large on both sides produces the product of its
    rows and keeps the ordinary join.  Columns come out as the plain join
    gives them: the key, then ``a``'s columns, then ``b``'s.
    """
    s = spread or default_spread(a)
    a = a.where(F.col(key).isNotNull())
    b = b.where(F.col(key).isNotNull())
    counts = _side_counts(a, b, key)
    total_a = counts.agg(F.sum("__a")).scalar()
    total_b = counts.agg(F.sum("__b")).scalar()
    hot_a = (F.col("__a") * F.lit(s) >= total_a) & (F.col("__b") <= per_key)
    hot_b = (F.col("__b") * F.lit(s) >= total_b) & (F.col("__a") <= per_key) & ~hot_a
    # At most ``spread`` keys pass each test, since shares add up to one.
    hot = F.broadcast(counts.where(hot_a | hot_b).select(key, hot_a.alias("__in_a")))
    columns = [key, *[c for c in a.columns if c != key], *[c for c in b.columns if c != key]]
    b_rows = b.join(hot.where("__in_a"), key).drop("__in_a")
    a_rows = a.join(hot.where("NOT __in_a"), key).drop("__in_a")
    in_a = a.join(F.broadcast(b_rows), key)
    in_b = b.join(F.broadcast(a_rows), key).select(*columns)
    rest = a.join(hot, key, "left_anti").join(b.join(hot, key, "left_anti"), key)
    return in_a.unionByName(in_b).unionByName(rest)
