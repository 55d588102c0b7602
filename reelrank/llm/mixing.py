"""Mixing sources to target weights.

Every source gets a number of words to give.  A source that must give more
than it has repeats all its documents; for the rest of its target it gives
some documents once more.  Documents of one length are alike to the target,
so the choice is made on the number of documents of each length: most of the
rest is taken evenly from all lengths, and a bounded-knapsack programme picks
lengths that sum up to what remains.  Seeded hashes pick the documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.numbering import number_rows
from reelrank.workspace import stored

SLOTS = 1024  # parts of a (source, length) group, so that a huge group isn't ranked as a whole
EXACT_WORDS = 1 << 16  # the least rest of a target that the knapsack programme fits
LONGEST_LEFT = 16  # that rest holds so many of the longest documents, so there are many ways to fit it
LARGEST_TABLE = 1 << 24  # sums that the programme holds at a time


def word_count(column: str = "text") -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float, most: int = 2, seed: int = 42
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)`` for every document.

    The sources in code-point order, NULL last, have the ``weights`` in turn.
    They share ``share`` times the words of all documents; no source gives
    more than ``most`` times its words, and what it can't give the others
    share by weight.  ``copies`` is how often the mix holds the document and
    ``taken`` the words that makes.

    A NULL or empty text has no words; it is in the mix as often as its whole
    source repeats.  Rows that repeat a ``doc_id`` are picked on their own.
    A source of few very long documents gets as near its target from below as
    whole documents allow.  An empty table gives an empty result.
    """
    sized = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        word_count().alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS)).alias("slot"),
    )
    # How many documents there are in each slot; all later planning works on these counts.
    counts = stored(sized.groupBy("source", "size", "slot").agg(F.count("size").alias("n")), "lengths")
    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(lengths, weights, share, most)
    picked = (
        lengths.join(targets, lengths["source"].eqNullSafe(targets["name"]))
        .groupBy("name")
        .applyInPandas(_fit_budget, "name string, size long, source_size long, target double, repeats int, more long")
    )
    before = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    slots = slots.withColumnsRenamed({"source": "s", "size": "l", "slot": "k"})
    plan = slots.join(picked, F.col("s").eqNullSafe(F.col("name")) & (F.col("l") == picked["size"])).select(
        "s", "l", "k", "source_size", "target", "repeats", (F.col("more") - F.col("earlier")).alias("more")
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = sized.withColumn("rank", rank).join(
        plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l")) & (F.col("slot") == F.col("k"))
    )
    copies = F.col("repeats") + F.when(F.col("rank") <= F.col("more"), 1).otherwise(0)
    return chosen.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")
    )


def source_targets(lengths: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """``(name, source_size, target)``: the words each source is to give, from a row per source.

    A source is full when its part by weight passes ``most`` times its words;
    what it can't give goes to the others by weight.
    """
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    placed = number_rows(sources, [F.col("source").asc_nulls_last()], ["source"], name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    rows = placed.select(F.col("source").alias("name"), "source_size", weight.alias("weight"), limit.alias("limit"))
    rows = stored(rows, "sources")
    target = F.least("limit", F.col("weight") * _words_by_weight(rows, share))
    return rows.select("name", "source_size", target.alias("target"))


def _words_by_weight(sources: DataFrame, share: float) -> float:
    """How many words a source that isn't full gives for a weight of one.

    Each round finds the sources that the last round's rate fills and shares
    what they leave among the others, until no more fill up.
    """
    rate, filled = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * rate
        total, given, left, n = sources.agg(
            F.sum("source_size") * share, F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if not left:
            return math.inf
        if n == filled:
            return rate
        rate, filled = (total - (given or 0.0)) / left, n


def _fit_budget(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source, the whole repeats and the documents of each length that come once more."""
    size, n = lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64)
    words, target = int(lengths["source_size"].iloc[0]), round(lengths["target"].iloc[0])
    repeats, rest = divmod(target, words) if words else (0, 0)
    more = fit_words(size, n, rest)
    return lengths[["name", "size", "source_size", "target"]].assign(repeats=repeats, more=more)


def fit_words(size: np.ndarray, n: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``n`` documents of each ``size`` to take for ``budget`` words.

    The sum is the budget, or the nearest one below it that the last choice
    can reach.  The order in which the lengths come makes no difference, so
    every run takes the same documents.
    """
    order = np.argsort(size, kind="stable")
    taken = np.empty(len(size), np.int64)
    taken[order] = _fit_sorted(size[order], n[order], budget)
    return taken


def _fit_sorted(size: np.ndarray, n: np.ndarray, budget: int) -> np.ndarray:
    """``fit_words`` for lengths in ascending order."""
    total = int((size * n).sum())
    taken = np.zeros(len(size), np.int64)
    if budget <= 0 or not total:
        return taken
    # An even part of every length, leaving a rest of many documents for the knapsack to fit.
    exact = max(EXACT_WORDS, LONGEST_LEFT * int(size[-1]))
    even = max(0, budget - exact) / total
    taken = np.minimum(n, np.floor(n * even).astype(np.int64))
    rest = budget - int((size * taken).sum())
    for i in np.argsort(-size, kind="stable"):  # rounding down may have left many words
        if rest <= 2 * exact:
            break
        if size[i]:
            extra = min(int(n[i] - taken[i]), (rest - exact) // int(size[i]))
            taken[i] += max(0, extra)
            rest -= max(0, extra) * int(size[i])
    while rest:
        # Very long documents are fitted in larger units first, rounded up, and then what that leaves.
        unit = -(-rest // LARGEST_TABLE)
        more = _knapsack(-(-size // unit), n - taken, rest // unit)
        taken += more
        rest -= int((size * more).sum())
        if unit == 1 or not more.any():
            break
    return taken


def _knapsack(size: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the counts whose sum is the largest reachable one up to ``budget``.

    Bit s of ``reached`` says that some choice sums up to s.  Each sum keeps
    the part that reached it first, from which the choice is read back.
    """
    reached, everything = 1, (1 << (budget + 1)) - 1
    parts: list[tuple[int, int]] = []  # lengths and how many copies of them
    first = np.zeros(budget + 1, np.int32)  # the part that reached each sum
    for i in np.flatnonzero((size > 0) & (size <= budget) & (free > 0)):
        left, part = min(int(free[i]), budget // int(size[i])), 1
        while left and not reached >> budget & 1:
            part = min(part, left)  # parts of 1, 2, 4 ... copies give every count
            new = (reached << part * int(size[i])) & everything
            new ^= new & reached
            if new:
                bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8)
                first[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(parts)
                parts.append((int(i), part))
                reached |= new
            left, part = left - part, 2 * part
        if reached >> budget & 1:
            break
    taken, at = np.zeros(len(size), np.int64), reached.bit_length() - 1
    while at:
        i, part = parts[first[at]]
        taken[i] += part
        at -= part * int(size[i])
    return taken
