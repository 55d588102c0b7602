"""Context-triggered piecewise hashing: fingerprints that stay alike when texts do.

A rolling hash of the last few bytes decides where a text is cut, so an edit
moves only the cuts near it.  Each chunk becomes one character of the
signature.  Signatures are made for a block size and its double; two
fingerprints are compared where their block sizes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.documents import slices

WINDOW = 7  # neighbouring pairs of bytes that decide about a cut
SMALLEST = 4  # smallest block size; the others are its doubles
DOUBLINGS = 22  # after so many, every bit of the rolling hash has been used
LONGEST = 64  # characters of a signature
COMMON_RUN = 4  # chunks in a row that two signatures must share to be alike at all
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_PAIRS = np.random.default_rng(11).integers(0, 1 << 32, 1 << 16, np.uint32)  # a number for each pair of bytes
_MIX = np.uint32(0x9E3779B1)


def fingerprint(text: str) -> str:
    """``block size:signature:signature at the double block size``.

    The block size is the smallest that gives less than ``LONGEST`` cuts.  A
    context that repeats through a text may be a cut at every size; then the
    first cuts count and the rest of the text is one chunk.
    """
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
    data[1:] |= data[:-1] << 8
    # Sums over any stretch of the text are differences of this one.
    sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(_PAIRS[data], dtype=np.uint32, out=sums[1:])
    rolling = (sums[WINDOW:] - sums[:-WINDOW]) * _MIX >> np.uint32(8)
    at = np.flatnonzero(rolling & np.uint32(SMALLEST - 1) == 0)
    level, at, doublings = rolling[at] // np.uint32(SMALLEST), at + WINDOW, 0
    while len(at) >= LONGEST and doublings < DOUBLINGS:
        keep = level & np.uint32(1) == 0  # a cut at the double block size is one at this size too
        at, level, doublings = at[keep], level[keep] >> np.uint32(1), doublings + 1
    at, level = at[: LONGEST - 1], level[: LONGEST - 1]  # the last character stands for all the rest
    signatures = [_signature(sums, at), _signature(sums, at[level & np.uint32(1) == 0])]
    return ":".join([str(SMALLEST << doublings), *signatures])


def _signature(sums: np.ndarray, cuts: np.ndarray) -> str:
    """A character for each chunk, from the sum over all its bytes."""
    if len(sums) == 1:
        return ""
    ends = cuts if len(cuts) and cuts[-1] == len(sums) - 1 else np.append(cuts, len(sums) - 1)
    chunks = np.diff(sums[ends], prepend=np.uint32(0))
    return _LETTERS[chunks * _MIX >> np.uint32(26)].tobytes().decode()


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, 0 to 1, by edit distance of their signatures."""
    if a == b:
        return 1.0
    (n, *one), (m, *other) = a.split(":"), b.split(":")
    sizes = {int(n): one[0], 2 * int(n): one[1]}, {int(m): other[0], 2 * int(m): other[1]}
    return max((_alike(sizes[0][s], sizes[1][s]) for s in sizes[0].keys() & sizes[1].keys()), default=0.0)


def _alike(a: str, b: str) -> float:
    """One less the share of characters to delete or insert; 0 without a common run."""
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    # The longest common subsequence, a whole row of the table at a time as the bits of a number.
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    everything = row = (1 << len(a)) - 1
    for c in b:
        match = row & where.get(c, 0)
        row = (row + match | row - match) & everything
    common = len(a) - row.bit_count()
    return 2 * common / (len(a) + len(b))


def with_next(docs: DataFrame, compute: Callable, schema: str) -> DataFrame:
    """``compute(doc_id, text, text of the next document)`` for every document.

    The next document is the one with the next smaller ``doc_id``; after the
    last comes the first.  Ids are cut into ranges and each text goes to its
    range, once.  Only the first text of a range goes to the range before as
    well, where it is the next of the last.  Rows with a NULL id come last,
    and rows that repeat an id follow each other by text.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions") or 200)
    ranges = 4 * partitions  # several for each partition, so that hashing spreads them evenly
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.select(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    into = _lower(cuts, F.col("place"))
    # One row per range comes to the driver.
    tops = {r["into"]: r["top"] for r in rows.groupBy(into.alias("into")).agg(F.max("place").alias("top")).collect()}
    order = sorted(tops)
    guests = [(tops[lower], upper) for lower, upper in zip([order[-1], *order], order)] if order else []
    guests = spark.createDataFrame(guests, "place long, host int").groupBy("place").agg(F.collect_list("host").alias("hosts"))
    visits = F.transform(F.coalesce("hosts", F.array().cast("array<int>")), lambda h: F.struct(h.alias("into"), F.lit(True).alias("guest")))
    home = F.array(F.struct(into.alias("into"), F.lit(False).alias("guest")))
    sent = rows.join(F.broadcast(guests), "place", "left").select("place", "text", F.explode(F.concat(home, visits)).alias("to"))

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in slices(batches):
            out = []
            for into, guest, place, text in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting:
                    out.append(compute(None if waiting[0] == -(2**63) else waiting[0], waiting[1], text))
                waiting = None if guest else (place, text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    names = [field.split()[0] for field in schema.split(", ")]
    return (
        sent.select("to.into", "to.guest", "place", "text")
        .repartition(partitions, "into")
        .sortWithinPartitions("into", "guest", F.col("place").desc(), "text")
        .mapInArrow(follow, schema)
    )


def _lower(cuts: list[int], value: Column) -> Column:
    """How many of the sorted ``cuts`` are lower than ``value``, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.lit(steps), F.lit(0), lambda found, step: F.when(F.get(F.lit(cuts), found + step - 1) < value, found + step).otherwise(found)
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, and its likeness to a half-edited text and to the next document.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``.  The edit puts the first
    characters of the next document in place of the second half.  NULL texts
    count as empty, and two empty texts are alike.
    """

    def compare(doc_id: int | None, text: str, following: str) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, changed = fingerprint(text), fingerprint(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        near = likeness(own, changed), likeness(own, fingerprint(following))
        return doc_id, len(text), digest, own, changed, *near

    return with_next(
        docs,
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )
