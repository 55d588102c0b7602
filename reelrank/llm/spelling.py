"""Grouping of spelling variants by a dictionary of trie-node pairs.

All words stand in two tries, one read forwards and one backwards.  A place in
a word is then a pair of numbers: the node of what comes before it and the
reversed node of what comes after it.  Words that give the same pair when they
skip a letter differ in that letter; a word that gives it without skipping
one lacks the letter.  So a join on number pairs finds all words one letter
apart, and no two words are ever compared.

A node's number is computed from its parent's number and its letter, so tasks
number the tries alike without seeing each other's words.  Two of a billion
nodes share a 64-bit number with a chance of about 3 %, and only matter if the
other halves of their pairs are equal as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.documents import slices
from reelrank.workspace import stored

_LONGS = (1 << 64) - 1
WHOLE, SKIPS, SKIPS_LAST = 0, 1, 2  # no letter skipped, one skipped, the last of its run skipped


def _child(node: int, letter: int) -> int:
    """The number of a node's child: a thorough mix of both, without collisions among siblings."""
    mixed = (node ^ letter) * 0x9E3779B97F4A7C15 & _LONGS
    mixed = (mixed ^ mixed >> 32) * 0xD6E8FEB86659FD93 & _LONGS
    return mixed ^ mixed >> 32


def node_pairs(word: str) -> Iterator[tuple[int, int, int]]:
    """``(node before, reversed node after, kind)`` for every place in a word.

    Skipping any letter of a run like ``ll`` leaves the same word, so only the
    last one is marked as such.
    """
    letters = [ord(c) for c in word]
    before = list(accumulate(letters, _child, initial=1))
    after = list(accumulate(reversed(letters), _child, initial=2))[::-1]
    yield from ((a, b, WHOLE) for a, b in zip(before, after))
    for a, b, letter, following in zip(before, after[1:], letters, [*letters[1:], None]):
        yield a, b, SKIPS if letter == following else SKIPS_LAST


def spelling_variants(words: DataFrame, *, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct ``word`` of a table of occurrences.

    Words of at least ``shortest`` characters and ``fewest`` occurrences take
    part.  Two are near if one inserted, deleted or replaced character makes
    them equal.  A word's ``form`` is its most frequent near word (of equally
    frequent ones the first in code-point order) if that is at least ``ratio``
    times as frequent, else NULL.  ``root`` is where the forms lead in the end.

    NULL words don't count; an empty table gives an empty result; a very long
    word gives rows in proportion to its length.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= fewest), "words")
    # Numbered in code-point order, so that later steps carry numbers and not words.
    in_order = counted.repartitionByRange("word").sortWithinPartitions("word")
    words = stored(in_order.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "numbered-words")

    near = _near(words)
    linked = words.join(near, "id", "left").withColumn("form_id", F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.minus_id")))
    linked = stored(linked.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_id"), "forms")
    roots = _roots(linked, ratio)
    return (
        linked.join(roots, "id", "left")
        .join(words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n")), "form_id", "left")
        .join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )


def _near(words: DataFrame) -> DataFrame:
    """``(id, n_near, best)`` for the words that have near ones."""

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(*p, i, n) for i, w, n in zip(*(c.to_pylist() for c in batch.columns)) for p in node_pairs(w)]
            before, after, kind, word, n = zip(*rows)
            nodes = [pa.array(c, pa.uint64()).view(pa.int64()) for c in (before, after)]
            yield pa.RecordBatch.from_arrays([*nodes, pa.array(kind, pa.int8()), pa.array(word), pa.array(n)], names)

    names = ["before", "after", "kind", "id", "n"]
    places = words.mapInArrow(pairs, "before long, after long, kind byte, id long, n long")
    # A pair holds at most one whole word, and one word for each letter of the alphabet.
    member = F.struct("n", (-F.col("id")).alias("minus_id"), "kind")
    groups = places.groupBy("before", "after").agg(F.sort_array(F.collect_list(member), asc=False).alias("words")).where("size(words) > 1")
    skipping = F.filter("words", lambda w: w["kind"] != WHOLE)
    lacking = F.filter("words", lambda w: w["kind"] == WHOLE)
    last = F.filter("words", lambda w: w["kind"] == SKIPS_LAST)
    groups = groups.select("words", skipping.alias("skipping"), lacking.alias("lacking"), last.alias("last"))

    def best_of(some: str, word: F.Column) -> F.Column:
        """The first of a sorted list that isn't the word itself."""
        first = F.get(some, F.lit(0))
        return F.when(first["minus_id"] == word["minus_id"], F.get(some, F.lit(1))).otherwise(first)

    def found(word: F.Column) -> F.Column:
        others, one_less = F.size("skipping") - 1, F.size("lacking")
        n_near = F.when(word["kind"] == WHOLE, F.size("last")).when(word["kind"] == SKIPS, others).otherwise(others + one_less)
        best = (
            F.when(word["kind"] == WHOLE, F.get("last", F.lit(0)))
            .when(word["kind"] == SKIPS, best_of("skipping", word))
            .otherwise(F.greatest(best_of("skipping", word), F.get("lacking", F.lit(0))))
        )
        return F.struct((-word["minus_id"]).alias("id"), n_near.alias("n_near"), best.alias("best"))

    each = groups.select(F.explode(F.transform("words", found)).alias("f")).select("f.*").where("n_near > 0")
    return each.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _roots(linked: DataFrame, ratio: int) -> DataFrame:
    """``(id, root_id)`` for the words that have a form, following the forms to the last.

    Each form is ``ratio`` times as frequent as the word before it, which
    bounds the steps.  Every round doubles how many have been taken.
    """
    roots = linked.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id"))
    most = linked.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio) + 1)))):
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        roots = roots.join(further, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"))
        roots = stored(roots, "roots")
    return roots
