"""Exact duplicates by compressed tries of whole texts.

Every task first enters the texts it reads into a radix trie whose terminal
nodes keep the smallest document id and the number of copies.  So a text that
a third of all documents share leaves each task as one row.  These rows are
dealt out by length and content hash, and a second trie in each partition
compares them byte by byte and merges them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.documents import slices

TRIE_BYTES = 64 << 20  # text that one task's trie holds before subtrees leave it

_SCHEMA = "text string, text_sha256 string, n_bytes long, keep_id long, group_size long"


def normalised(column: str = "text") -> F.Column:
    """The text with each run of ASCII white space as one space; NULL as an empty text."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Of equal texts the row with the smallest ``doc_id`` stays.  NULL texts
    equal empty ones.  Rows that repeat a ``doc_id`` with its text count as
    copies and are kept with it.
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalised().alias("text"))
    hashed = texts.withColumn("text_sha256", F.sha2("text", 256))
    rows = hashed.select(
        "text", "text_sha256", F.octet_length("text").cast("long").alias("n_bytes"),
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    )
    per_task = rows.mapInArrow(_merge, _SCHEMA)
    owners = (
        per_task.repartition("n_bytes", "text_sha256")
        .sortWithinPartitions("text")  # equal texts are neighbours, so finished subtrees can leave
        .mapInArrow(_merge, _SCHEMA)
        .select("text_sha256", "keep_id", "group_size")
    )
    return hashed.select("doc_id", "text_sha256").join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: smallest id and number of copies.

    A text comes out more than once only if its rows are far apart.
    """
    trie = OwnerTrie()
    for batch in slices(batches):
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(row[0].encode(), *row[1:])
        if trie.held > TRIE_BYTES:
            yield from _rows(trie.spill(keep=row[0].encode()))
    yield from _rows(trie.spill())


def _rows(owners: Iterator[tuple], size: int = 256) -> Iterator[pa.RecordBatch]:
    names = ["text", "text_sha256", "n_bytes", "keep_id", "group_size"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for row in owners:
        rows.append(row)
        if len(rows) == size:
            yield batch()
            rows = []
    if rows:
        yield batch()


@dataclass(slots=True)
class _Node:
    label: bytes
    below: dict[int, _Node] = field(default_factory=dict)
    owner: tuple | None = None  # (hash, length, smallest id, copies) where a text ends


class OwnerTrie:
    """A Patricia trie of byte strings; ``held`` is the bytes in its labels."""

    def __init__(self):
        self._root = _Node(b"")
        self.held = 0

    def insert(self, text: bytes, sha256: str, n_bytes: int, doc_id: int | None, copies: int) -> None:
        node, at = self._root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = _Node(text[at:])
                self.held += len(text) - at
            elif not text.startswith(child.label, at):
                child = self._split(node, child, text, at)
            node, at = child, at + len(child.label)
        if node.owner:
            _, _, known, more = node.owner
            doc_id = min((i for i in (doc_id, known) if i is not None), default=None)
            copies += more
        node.owner = (sha256, n_bytes, doc_id, copies)

    def _split(self, parent: _Node, child: _Node, text: bytes, at: int) -> _Node:
        """Cut ``child`` where its label and the text part; the node above the cut."""
        low, high = 1, min(len(child.label), len(text) - at)
        while low < high:
            middle = (low + high + 1) // 2
            same = text.startswith(child.label[:middle], at)
            low, high = (middle, high) if same else (low, middle - 1)
        upper = _Node(child.label[:low], {child.label[low]: child})
        child.label = child.label[low:]
        parent.below[text[at]] = upper
        return upper

    def spill(self, keep: bytes | None = None) -> Iterator[tuple]:
        """Take out ``(text, hash, length, smallest id, copies)`` of all texts, subtree by subtree.

        The text ``keep`` stays, for rows like it may follow.
        """
        node, at = self._root, 0
        while True:
            on_path = keep[at] if keep is not None and at < len(keep) else None
            for first in [b for b in node.below if b != on_path]:
                yield from self._take(node.below.pop(first), (keep or b"")[:at])
            if node.owner and (keep is None or at < len(keep)):
                yield (keep or b"")[:at].decode(), *node.owner
                node.owner = None
            if on_path is None:
                break
            node = node.below[on_path]
            at += len(node.label)
        self.held = len(keep or b"")

    def _take(self, node: _Node, before: bytes) -> Iterator[tuple]:
        stack = [(node, before)]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.owner:
                yield text.decode(), *node.owner
            stack += [(child, text) for child in node.below.values()]
