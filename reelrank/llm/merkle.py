"""Merkle trees over a dataset: one root that proves every row.

The tree is worked out in the order of its nodes' labels, children before
parents.  Digests wait for their parent in a priority queue ordered by label,
and a sweep in the reverse order hands each node the rest of its proof.  On a
cluster the queue is Spark's sorted shuffle: it brings each block of
neighbouring nodes to a task, whose own queue takes them a few levels up, and
the blocks' tops are sent on as the nodes of the next pass.  No task holds more
than a block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.workspace import stored

CHILDREN = 8
LEVELS = 3  # levels that one pass climbs, so a block has 8 ** 3 nodes

_NODE = "tree string, place long, total long, digest string, key string, claimed string"
_PROVEN = "tree string, place long, digest string, key string, claimed string, subroot string, proof array<struct<before:string,after:string>>"


def record_digest(*columns: str) -> Column:
    """SHA-256 of a row's values, each with its length in bytes; NULL has a mark of its own."""

    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)


def prove(leaves: DataFrame) -> DataFrame:
    """``(doc_id, leaf, claimed, subroot, root, proof)`` for every row of ``leaves``.

    ``leaves`` has a ``doc_id``, the ``tree`` it belongs to (NULL is a tree
    too), its digest ``leaf``, and ``claimed``, a digest to hold against the
    proof.  A tree's leaves are ordered by ``doc_id``, NULL first, and equal ids
    by digest; eight neighbours become their parent until one node is left.
    The trees' roots, ordered by name, make the last tree in the same way.

    ``proof`` holds, for each level from the leaf up, the digests before and
    after the node among its siblings.  ``fold`` turns it into a root.  An empty table gives an
    empty result; repeated rows each have a leaf.
    """
    named = F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-"))  # in the order of the names, NULL first
    rows = leaves.select(
        named.alias("tree"), F.col("doc_id").cast("long").alias("order"), F.col("leaf").alias("digest"), "claimed"
    )
    trees = _climb(_numbered(stored(rows, "leaves"), F.col("order").cast("string")))
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.lit(None).cast("string").alias("claimed"))
    top = _climb(_numbered(roots, F.col("order")))
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    proven = _descend(top, top[-1].select("tree", "place", F.col("digest").alias("subroot"), no_proof.alias("proof")))
    # The last tree's leaves are the other trees' roots; its root goes with them as part of their proofs.
    heads = proven.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    root = top[-1].select("digest").agg(F.max("digest")).scalar()
    return _descend(trees, heads).select(
        F.col("key").cast("long").alias("doc_id"), F.col("digest").alias("leaf"), "claimed", "subroot", root.alias("root"), "proof"
    )


def fold(digest: str, proof: str = "proof") -> Column:
    """The root that a leaf's ``digest`` and its ``proof`` (both column names) lead to."""
    return F.aggregate(proof, F.col(digest), lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]).cast("binary"), 256))


def siblings(proof: str = "proof") -> Column:
    """All digests of a ``proof`` in a row, from the leaf's siblings to the root's children."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def _numbered(rows: DataFrame, key: Column) -> DataFrame:
    """The nodes of ``rows``, each with its place in its tree and the tree's size.

    The rows are sorted in ranges.  A table of one row for each tree in each
    range tells how many nodes come before it.
    """
    keys = ["tree", F.col("order").asc_nulls_first(), "digest"]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = stored(ranges.select("*", F.monotonically_increasing_id().alias("label")), "ordered-nodes")
    part = F.shiftright("label", 33).alias("part")
    counts = ranges.groupBy("tree", part).agg(F.min("label").alias("first"), F.count("*").alias("n"))
    whole, before = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("part")
    earlier = F.sum("n").over(before) - F.col("n")
    counts = counts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    return ranges.select("*", part).join(counts, ["tree", "part"]).select(
        "tree", (F.col("label") + F.col("shift")).alias("place"), "total", "digest", key.alias("key"), "claimed"
    )


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every pass: the leaves first, each tree's root last."""

    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, block), own in groupby(_rows(batches), lambda row: row[:2]):
            own = list(own)
            total = own[0][3]
            levels = _levels(total)
            *_, (_, _, top) = sweep([row[4] for row in own], levels)
            left = -(-total // CHILDREN**levels)
            columns = [tree], [block], [left], [top], [None], [None]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["tree", "place", "total", "digest", "key", "claimed"]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3]

    passes = [stored(nodes, "nodes")]
    while (passes[-1].agg(F.max("total")).first()[0] or 0) > 1:
        blocks = _blocks(passes[-1].select("tree", _block(), "place", "total", "digest"))
        passes.append(stored(blocks.mapInArrow(climb, _NODE), "nodes"))
    return passes


def _descend(passes: list[DataFrame], heads: DataFrame) -> DataFrame:
    """The first pass's nodes with their proofs; ``heads`` has those of the last one's."""

    def deliver(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, _), own in groupby(_rows(batches), lambda row: row[:2]):
            head, *own = own  # what the block's top was told comes before the block's nodes
            digests = [row[4] for row in own]
            proofs = proofs_below(digests, _levels(own[0][3]), head[8])
            columns = [[tree] * len(own), [r[2] for r in own], digests, [r[5] for r in own], [r[6] for r in own], [head[7]] * len(own), proofs]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    names = ["tree", "place", "digest", "key", "claimed", "subroot", "proof"]
    types = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.list_(step)]
    for nodes in reversed(passes[:-1] or passes):
        own = nodes.select("tree", _block(), "place", "total", "digest", "key", "claimed")
        told = heads.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "subroot", "proof")
        heads = _blocks(own.unionByName(told, allowMissingColumns=True)).mapInArrow(deliver, _PROVEN)
    return heads


def _block() -> Column:
    return F.expr(f"place div {CHILDREN**LEVELS}").alias("block")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _levels(total: int) -> int:
    """How far a pass takes the nodes of a tree that has ``total`` of them left."""
    return next((n for n in range(LEVELS) if CHILDREN**n >= total), LEVELS)


def sweep(digests: list[str], levels: int) -> Iterator[tuple[tuple[int, int], list[str], str]]:
    """``(label, children, digest)`` of a block's nodes, in the order of their labels.

    A label is a node's level and its place there.  Each digest is put into the
    queue under its own label; a parent takes its children off the front.
    """
    queue = [(0, place, digest) for place, digest in enumerate(digests)]  # in order, so it is a heap
    if not levels:
        yield (0, 0), [], digests[0]
    while queue[0][0] < levels:
        level, place, _ = queue[0]
        label, children = (level + 1, place // CHILDREN), []
        while queue and (queue[0][0] + 1, queue[0][1] // CHILDREN) == label:
            children.append(heapq.heappop(queue)[2])
        digest = sha256("".join(children).encode()).hexdigest()
        heapq.heappush(queue, (*label, digest))
        yield label, children, digest


def proofs_below(digests: list[str], levels: int, rest: list[dict]) -> list[list[dict]]:
    """The proof of each of a block's nodes, where ``rest`` is that of the block's top."""
    known = {(levels, 0): rest}
    for (level, place), children, _ in reversed(list(sweep(digests, levels))):
        if children:
            above = known.pop((level, place))
            for i in range(len(children)):
                step = {"before": "".join(children[:i]), "after": "".join(children[i + 1 :])}
                known[level - 1, place * CHILDREN + i] = [step, *above]
    return [known[0, place] for place in range(len(digests))]
