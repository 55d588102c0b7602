"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before kept and ``folder`` holds the tables, and returns a DataFrame.  All
but the last return documents with their columns and a key of their own, which the
first stage gives every row.  Document ids can be NULL or repeat, so rows are
dropped and repeated by their key; the packed pieces carry the document id.  ``run`` stores each stage
and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from reelrank.llm.documents import fold
from reelrank.sources.parquet import read_table
from reelrank.workspace import stored


KEY = "__document_row"  # a column name that no table of documents has


def _by_key(docs: DataFrame) -> DataFrame:
    """The documents with their row key as ``doc_id``."""
    return docs.drop("doc_id").withColumnRenamed(KEY, "doc_id")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row keys aren't the ``doc_id`` of a row in ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels, fold("doc_id", 3) != 1)
    # Stored, because a row that is computed again could get another key.
    docs = stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "row-keys")
    return _without(docs, toxicity.score_toxicity(_by_key(docs), model).where(F.col("score") >= queries.SURE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(_by_key(docs)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = simhash.near_duplicates(_by_key(docs), queries.SIMHASH_WORDS, queries.SIMHASH_BITS)
    return _without(docs, groups.where("doc_id <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix by source weights; a document that it takes twice comes twice."""
    taken = mixing.mix_sources(_by_key(docs), queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_REPEATS)
    copies = taken.where("copies > 0").select(
        F.col("doc_id").alias(KEY), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    )
    return docs.join(copies.select(KEY), KEY).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of equal length."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
