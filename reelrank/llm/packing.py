"""Best-fit packing of documents into training sequences.

Pieces of equal length are alike to the packer, so it works on the number of
pieces of each length in the whole corpus.  Best-fit decreasing then runs
once over the lengths, puts many equal pieces at a time into the tightest
open sequences, and its plan stays small however many documents there are.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.bpe import Vocabulary
from reelrank.llm.documents import slices
from reelrank.workspace import stored

_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, a row per piece.

    A document is its token ids (``tokenizer`` is the content of a tokenizers
    ``.json`` file) and ``end_id``.  Longer ones than ``capacity`` are cut into
    pieces of that length, of which the first may be shorter.  The pieces fill
    sequences without gaps.  A NULL text counts as empty and gives a piece of
    one id; repeated rows are packed each; an empty table gives an empty result.
    """
    pieces = stored(_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("length").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # One row per length, so at most ``capacity`` rows come to the driver.
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = best_fit(totals, capacity)

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = (batch["earlier"] + batch["rank"]).to_numpy()
            placed = np.empty((2, len(batch)), np.int64)
            for length, rows in batch.groupby("length").indices.items():
                own = runs[length]
                run = own[np.searchsorted(own[:, 0], number[rows], "right") - 1]
                placed[:, rows] = run[:, 1] + number[rows] - run[:, 0], run[:, 2]
            kept = batch[["doc_id", "piece", "start", "length", "ids_crc32"]]
            yield kept.assign(sequence_id=placed[0], offset=placed[1])

    return pieces.join(earlier, ["length", "task"]).mapInPandas(place, _PLACED)


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces, each with its task and its number among the task's pieces of that length."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, task = Vocabulary(tokenizer), TaskContext.get().partitionId()
        so_far: Counter[int] = Counter()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(vocabulary.ids(text or ""), np.uint32(end_id))
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    length = stop - start
                    crc = zlib.crc32(ids[start:stop].astype("<u4").tobytes())
                    rows.append((doc_id, piece, start, length, crc, task, so_far[length]))
                    so_far[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Returns for each length rows ``(from, sequence, offset)``: the pieces from
    number ``from`` on lie in the sequences from ``sequence`` on, one in each,
    at ``offset``.  A segment tree over the remaining capacities finds the
    tightest open sequences that a piece fits.
    """
    tree = _OpenCapacities(capacity)
    open_: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # capacity left: ranges of sequences
    runs: dict[int, np.ndarray] = {}
    sequences = 0

    for length in sorted(counts, reverse=True):
        own, placed = [], 0
        while rest := counts[length] - placed:
            left = tree.tightest(length)
            if left is None:
                left, first, found = capacity, sequences, rest  # new sequences
            else:
                first, found = open_[left].popleft()
                tree.add(left, -found)
            # The sequence that took a piece is the tightest for the next one, until it is full.
            each = min(left // length, rest)
            n = min(found, rest // each)
            for layer in range(each):
                own.append((placed, first, capacity - left + layer * length))
                placed += n
            if first == sequences:
                sequences += n
            elif n < found:
                open_[left].appendleft((first + n, found - n))
                tree.add(left, found - n)
            if left := left - each * length:
                open_[left].append((first, n))
                tree.add(left, n)
        runs[length] = np.array(own, np.int64)
    return runs


class _OpenCapacities:
    """How many sequences are open at each remaining capacity, as a segment tree of sums."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._sums = [0] * (2 * self._leaves)

    def add(self, capacity: int, sequences: int) -> None:
        at = capacity + self._leaves
        while at:
            self._sums[at] += sequences
            at //= 2

    def tightest(self, least: int) -> int | None:
        """The smallest capacity of at least ``least`` at which a sequence is open."""
        at = least + self._leaves
        if self._sums[at]:
            return least
        while at > 1 and (at % 2 or not self._sums[at + 1]):
            at //= 2
        if at <= 1:
            return None
        at += 1
        while at < self._leaves:
            at = 2 * at + (not self._sums[2 * at])
        return at - self._leaves
