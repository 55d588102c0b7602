"""Byte-level BPE encoding and decoding, with long texts cut into overlapping chunks.

BPE never merges across the pieces that a split pattern makes of a text, and
the pattern only looks ahead.  So once two chunks' pieces start at the same
place, they agree from there on.  A long text is cut into chunks that overlap,
which are split in parallel.  Neighbours are stitched where their pieces first
start together, and the stretches between these places are encoded on their
own.  Where neighbours don't agree within the overlap, as in one endless word,
they stay one stretch.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.bpe import PIECES
from reelrank.llm.documents import slices

CHUNK, OVERLAP = 1 << 16, 256  # characters

_pieces = regex.compile(PIECES)


def read_ranks(file_content: str) -> dict[bytes, int]:
    """Token bytes and their ids, from the content of a ``.tiktoken`` file."""
    lines = (line.split() for line in file_content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(2)
def _encoding(file_content: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=read_ranks(file_content), special_tokens={})


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= CHUNK + OVERLAP:
        return encoding.encode_ordinary(text)
    # The library's own splitting fails on a million blanks in a row.
    return [i for piece in _pieces.findall(text) for i in encoding._encode_single_piece(piece)]


def encode_documents(docs: DataFrame, ranks: str, *, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(doc_id, ids)`` for every document: the token ids of its whole text.

    ``ranks`` is the content of a ``.tiktoken`` file; special tokens are
    ordinary text.  Texts of up to ``chunk`` characters are encoded where they
    are read; only chunks of longer ones move between tasks, so one very long
    text is the work of many tasks.  ``overlap`` is how far a chunk reaches
    into the next one; it changes the speed, not the ids.

    A NULL text counts as empty and has no ids; repeated rows each give a row;
    an empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).select("doc_id", "text")
    stretches = _stretches(texts.where(F.length("text") > chunk), chunk, overlap)
    parts = _encoded(stretches, ranks, "row long, doc_id long, place long")
    in_order = F.array_sort(F.collect_list(F.struct("place", "ids")))
    long = parts.groupBy("row", "doc_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))
    return _encoded(short, ranks, "doc_id long").unionByName(long.select("doc_id", "ids"))


def _encoded(texts: DataFrame, ranks: str, kept: str) -> DataFrame:
    """The ``kept`` columns, and the ids of ``text``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in slices(batches):
            ids = [_encode(encoding, text.as_py()) for text in batch.column("text")]
            yield batch.drop_columns("text").append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    return texts.mapInArrow(encode, kept + ", ids array<int>")


def _stretches(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``(row, doc_id, place, text)``: long texts cut where pieces begin, in any order.

    ``row`` tells the texts apart and ``place`` orders the stretches of each.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row, doc_id, text = (c[0].as_py() for c in batch.columns)
            for start in range(0, len(text), chunk):
                columns = [row], [doc_id], [start], [text[start : start + chunk + overlap]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = piece_starts(batch.column("text")[0].as_py())
            head = [s for s in found if s <= overlap]
            tail = [s - chunk for s in found if s >= chunk]
            for name, starts in (("head", head), ("tail", tail)):
                batch = batch.append_column(name, pa.array([starts], pa.list_(pa.int32())))
            yield batch

    names, types = ["row", "doc_id", "place", "text"], [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    schema = "row long, doc_id long, place long, text string"
    chunks = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(cut, schema)
    pieces = chunks.repartition("row", "place").mapInArrow(split, schema + ", head array<int>, tail array<int>")

    in_text = Window.partitionBy("row").orderBy("place")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    stitched = pieces.withColumn("start", F.when(F.col("place") == 0, 0).otherwise(common))
    # Where a chunk has no place to begin, it goes on with the stretch before it.
    first, after = F.coalesce("start", F.lit(0)), F.coalesce(F.lead("start").over(in_text), F.lit(0)) + chunk
    last = F.lead("place").over(in_text).isNull()
    own = F.when(last, F.col("text").substr(first + 1, F.length("text"))).otherwise(F.col("text").substr(first + 1, after - first))
    stretch = F.max(F.when(F.col("start").isNotNull(), F.col("place"))).over(in_text)
    ordered = F.array_sort(F.collect_list(F.struct("place", "own")))
    return (
        stitched.select("row", "doc_id", "place", own.alias("own"), stretch.alias("stretch"))
        .groupBy("row", "doc_id", "stretch")
        .agg(F.array_join(F.transform(ordered, lambda c: c["own"]), "").alias("text"))
        .withColumnRenamed("stretch", "place")
    )


def piece_starts(text: str) -> list[int]:
    """Where a piece starts whatever text follows, and may be cut off from the one before it.

    White space at the end of a text is split differently from white space
    within it, so only pieces after another character count.  The pattern looks
    up to two characters past the end of a piece.
    """
    starts = [m.start() for m in _pieces.finditer(text)]
    return [s for s in starts if s <= len(text) - 2 and (s == 0 or not text[s - 1].isspace())]


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``ids`` one after another."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {i: data for data, i in read_ranks(ranks).items()}.__getitem__
        for batch in slices(batches):
            texts = [b"".join(map(token, ids.as_py())) for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(decode, ", ".join([*fields, "decoded binary"]))
