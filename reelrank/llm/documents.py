"""Folds, training samples, and texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 512  # documents that a Python step holds as strings at a time


def fold(key: str, folds: int) -> Column:
    """The document's fold, 0 to ``folds`` - 1: crc32 of its id written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows, to bound the memory of one step."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents as ``(doc_id, text, label)``.

    Only rows of ``labels`` where ``allowed`` (a condition on ``doc_id``) holds
    and the label is not NULL take part.  The sample is the same on every run:
    ids are taken in the order of a hash.  A repeated label row counts once.
    """
    chosen = (
        labels.where(allowed & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    # The sample's size is bounded by the limit, so its ids can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
