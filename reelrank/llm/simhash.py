"""Near duplicates by SimHash fingerprints.

A document's fingerprint has a bit for every bit position that is set in over
half of its shingles' hashes.  Fingerprints that differ in few bits are
linked.  They are cut into more blocks than they may differ in, so two close
ones agree on all the other blocks: only fingerprints that share such blocks
meet, and their distance is then counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.documents import slices
from reelrank.workspace import stored

SEED = 42
SCANNED = 2000  # fingerprints of a bucket that are held against each other
FREE_BLOCKS = 3  # blocks beyond the distance: two close fingerprints agree on this many


def simhash(text: str | None, words: int) -> int:
    """The 64-bit fingerprint of a text's shingles of ``words`` words, repeats included.

    A-Z count as a-z, and words end at ASCII white space.  A shorter text is
    one shingle; a text without words has the fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(min(words, len(found)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every whole text as a signed long."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([simhash(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": pa.array(bits.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``distance`` differing bits.  A NULL text counts as empty;
    repeated rows each give a row; an empty table gives an empty result.
    Copies are linked once, by their common fingerprint, whatever their number.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = components(close_pairs(nodes, distance))
    named = nodes.join(found, F.col("first") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def close_pairs(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between the ``first`` ids of distinct fingerprints.

    They connect all fingerprints at most ``distance`` bits apart, directly or
    over others: within a bucket of equal blocks a tree of links stands for
    all pairs, so a large bucket doesn't give the square of its size.
    """
    bounds = [64 * i // (distance + FREE_BLOCKS) for i in range(distance + FREE_BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    masks = np.array([sum(c) for c in combinations(blocks, FREE_BLOCKS)], np.uint64).view(np.int64).tolist()
    buckets = F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)]))
    keyed = nodes.select("first", "bits", buckets.alias("bucket")).select("bucket.blocks", "bucket.shared", "bits", "first")

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_buckets(batches):
            bits, first = group["bits"].to_numpy().view(np.uint64), group["first"].to_numpy()
            pairs = list(_links(bits, np.arange(len(bits)), distance))
            if pairs:
                a, b = np.array(pairs).T
                yield pd.DataFrame({"a": first[a], "b": first[b]})

    return (
        keyed.where(F.col("first").isNotNull())
        .repartition("blocks", "shared")
        .sortWithinPartitions("blocks", "shared")
        .mapInPandas(link, "a long, b long")
    )


def _whole_buckets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each bucket with two or more fingerprints; batches are sorted by bucket."""
    parts: list[pd.DataFrame] = []  # of the bucket that the last batch ended in
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[["blocks", "shared"]].to_numpy()
        bounds = np.array([0, *np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(batch)])
        if tuple(keys[0]) != last:
            yield from _several(parts)
            parts = []
        parts.append(batch.iloc[: bounds[1]])
        if len(bounds) > 2:
            yield from _several(parts)
            inner = np.flatnonzero(np.diff(bounds[1:-1]) > 1) + 1
            yield from (batch.iloc[bounds[k] : bounds[k + 1]] for k in inner)
            parts = [batch.iloc[bounds[-2] :]]
        last = tuple(keys[-1])
    yield from _several(parts)


def _several(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if sum(map(len, parts)) > 1:
        yield pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]


def _links(bits: np.ndarray, places: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Pairs of ``places`` that connect all of their fingerprints at most ``distance`` apart.

    A large bucket is cut once more by blocks of the bits in which its
    fingerprints differ.  Close ones agree on one of these blocks at least, so
    no more than ``SCANNED`` are held against each other, unless they are all close.
    """
    own = bits[places]
    different = int(np.bitwise_or.reduce(own ^ own[0]))
    positions = [1 << b for b in range(64) if different >> b & 1]
    if len(places) <= SCANNED or len(positions) <= distance:
        yield from ((places[a], places[b]) for a, b in _tree(own, distance))
        return
    for part in range(distance + 1):
        shared = own & np.uint64(sum(positions[part :: distance + 1]))
        order = np.argsort(shared, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(shared[order])) + 1):
            if len(group) > 1:
                yield from _links(bits, places[group], distance)


def _tree(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Pairs of places that connect all fingerprints at most ``distance`` apart."""
    left = np.arange(len(bits))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(bits[left] ^ bits[reached.pop()]) <= distance
            yield from ((root, other) for other in left[near])
            reached.extend(left[near])
            left = left[~near]
