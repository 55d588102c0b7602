"""Row numbers over a total order, without funnelling rows into one task.

``Window.orderBy(...)`` with no partition moves every row into a single
task.  ``number_rows`` gives the same numbers with a distributed plan:

1. collapse identical rows into one row with a ``copies`` count; the
   partial aggregate runs before the shuffle, so even a group of copies
   holding a large share of the data reaches the next step as one row per
   map task;
2. range-partition the distinct rows on the group columns and the order
   into a fixed number of partitions and sort each partition;
3. in one Arrow-batched pass over each sorted partition -- which ships
   only the copy counts and group keys to Python -- give every row the
   number of copies before it in its (partition, group) block, a running
   sum that no built-in expression computes without another shuffle;
4. total the copies of every (partition, group) block -- at most
   ``partitions + groups`` small rows -- and add up the blocks that precede
   it in the same group;
5. join those offsets back, which only a partition's first group can have, so
   they are few enough to broadcast, and expand every distinct row into its copies,
   numbered offset + running sum + 1 .. + copies, in chunks of at most
   ``chunk`` rows so no row expands into one huge array.

Steps 3 and 4 read the same range shuffle; Spark reuses one exchange for
both (or the placed rows are checkpointed where it can't), and
the explicit partition count keeps adaptive execution from coalescing the
two reads differently.  The sort adds every remaining column as a final
tie-break, so a recomputed partition yields the same numbering.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.workspace import checkpoint_root

_COPIES = "__copies"
_PART = "__part"
_LOCAL = "__local"
_BEFORE = "__before"
_COUNT = "__n"
_CHUNK = "__chunk"
_FIRST = "__first"

CHUNK = 1_000_000  # most numbers one expanded row produces at a time

_ORDERABLE = (T.AtomicType,)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)


def _reuses_exchanges(df: DataFrame) -> bool:
    return (df.sparkSession.conf.get("spark.sql.exchange.reuse", "true") or "true").lower() == "true"


def tie_break_columns(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Ascending keys on every orderable column not already in ``used``."""
    return [
        F.col(f.name).asc_nulls_first()
        for f in df.schema.fields
        if f.name not in used and isinstance(f.dataType, _ORDERABLE)
    ]


def _running_copies(grouped: bool) -> Column:
    """An Arrow-batched function giving each sorted row its copies-before count.

    It sees only the ``copies`` column (and a struct of the group columns),
    one partition's batches in order, and returns the number of copies
    before each row inside its (partition, group) block.  It refers only to
    numpy, pandas and its own closure, so executors can run it without this
    package installed.
    """
    if not grouped:

        def running(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            carry = 0  # copies seen so far in this partition
            for copies in batches:
                c = copies.to_numpy(dtype=np.int64)
                before = np.cumsum(c) - c + carry
                if len(c):
                    carry = int(before[-1] + c[-1])
                yield pd.Series(before)

        return F.pandas_udf(running, T.LongType())

    def running_in_groups(
        batches: Iterator[tuple[pd.Series, pd.DataFrame]],
    ) -> Iterator[pd.Series]:
        def same(a, b):
            if pd.isna(a) and pd.isna(b):
                return True
            return bool(a == b)

        carry = 0  # copies seen so far in this partition
        block_base = 0  # value of ``carry`` where the current block began
        last = None  # group values of the previous row
        for copies, groups in batches:
            n = len(copies)
            if n == 0:
                yield pd.Series([], dtype="int64")
                continue
            c = copies.to_numpy(dtype=np.int64)
            before = np.cumsum(c) - c + carry
            new = np.zeros(n, dtype=bool)
            for col in groups.columns:
                codes, _ = pd.factorize(groups[col], use_na_sentinel=False)
                new[1:] |= codes[1:] != codes[:-1]
            first = groups.iloc[0]
            new[0] = last is None or not all(same(first[col], last[col]) for col in groups.columns)
            marker = np.where(new, np.arange(n), -1)
            latest = np.maximum.accumulate(marker)
            base = np.where(latest >= 0, before[np.maximum(latest, 0)], block_base)
            block_base = int(base[-1])
            last = groups.iloc[-1]
            carry = int(before[-1] + c[-1])
            yield pd.Series(before - base)

    return F.pandas_udf(running_in_groups, T.LongType())


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    order_names: Sequence[str],
    *,
    within: Sequence[str] = (),
    name: str = "rank",
    partitions: int | None = None,
    chunk: int = CHUNK,
    copies: str | None = None,
) -> DataFrame:
    """Append ``name`` = 1..n in ``order``, restarting in every ``within`` group.

    ``order_names`` lists the columns ``order`` sorts on, so that the other
    columns can serve as the deterministic tie-break.  Rows equal in every
    column take consecutive numbers.  If equal rows have been collapsed already,
    ``copies`` names the column with their number; it is dropped.
    """
    n = _partitions(df, partitions)
    counted = df
    df = df.drop(copies) if copies else df
    cols = df.columns
    flat = all(isinstance(f.dataType, _ORDERABLE) for f in df.schema.fields)
    if copies:
        distinct = counted.withColumnRenamed(copies, _COPIES)
    elif flat:
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    else:
        # Rows with map or nested columns cannot be grouped; number them as they are.
        distinct = df.withColumn(_COPIES, F.lit(1).cast("long"))
    groups = [F.col(c).asc_nulls_first() for c in within]
    keys = [*groups, *order, *tie_break_columns(df, [*within, *order_names])]
    placed = distinct.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    if not (flat and _reuses_exchanges(df)):
        # Both branches below must see the same partitioning.  Spark shuffles
        # twice without exchange reuse, or when only one branch reads a column
        # that isn't among the keys; then materialise it once in the checkpoint folder.
        checkpoint_root(df.sparkSession)
        placed = placed.checkpoint(eager=True)

    counter = _running_copies(bool(within))
    inputs = [F.col(_COPIES)] + ([F.struct(*within)] if within else [])
    running = placed.select(
        "*", F.spark_partition_id().alias(_PART), counter(*inputs).alias(_LOCAL)
    )

    blocks = (
        placed.withColumn(_PART, F.spark_partition_id())
        .groupBy(_PART, *within)
        .agg(F.sum(_COPIES).alias(_COUNT))
    )
    earlier = Window.partitionBy(*within).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col(_PART).alias("__bpart"),
        *[F.col(c).alias(f"__g_{c}") for c in within],
        F.sum(_COUNT).over(earlier).alias(_BEFORE),
    ).where(F.col(_BEFORE).isNotNull())
    cond = running[_PART] == blocks["__bpart"]
    for c in within:
        cond = cond & running[c].eqNullSafe(blocks[f"__g_{c}"])
    # A group's rows lie in neighbouring partitions, so only the first group of a
    # partition has rows in earlier ones: at most one row per range partition.
    joined = running.join(F.broadcast(blocks), cond, "left")

    start = F.coalesce(F.col(_BEFORE), F.lit(0)) + F.col(_LOCAL)  # rows before this one in its group
    expanded = expand_copies(joined.select(*cols, start.alias(_FIRST), _COPIES), _COPIES, name, chunk)
    numbered = expanded.select(*cols, (F.col(_FIRST) + F.col(name)).alias(name))
    return numbered.withColumn(name, F.col(name).cast("int"))


def expand_copies(df: DataFrame, copies: str, index: str, chunk: int = CHUNK) -> DataFrame:
    """Turn every row into ``copies`` rows carrying ``index`` = 1..copies.

    Rows are produced in place (the order of ``df`` is kept) and in chunks of
    at most ``chunk``, so a row with very many copies never becomes one huge
    array.  The ``copies`` column is dropped.
    """
    keep = [c for c in df.columns if c != copies]
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / chunk).cast("long"))
    by_chunk = df.select(*keep, F.col(copies), F.explode(chunks).alias(_CHUNK))
    lo = F.col(_CHUNK) * chunk + 1
    hi = F.least(F.col(copies).cast("long"), lo + (chunk - 1))
    return by_chunk.select(*keep, F.explode(F.sequence(lo, hi)).alias(index))


def first_rows(
    df: DataFrame,
    order: Sequence[Column],
    order_names: Sequence[str],
    limit: int,
    *,
    name: str = "rank",
) -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered 1..limit.

    The limit runs first (a distributed top-k), so the numbering window only
    ever sees ``limit`` rows.
    """
    keys = [*order, *tie_break_columns(df, order_names)]
    top = df.orderBy(*keys).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("int"))
