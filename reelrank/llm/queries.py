"""Ready jobs: each applies one operator to the tables in a folder.

The folder holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``,
``source``) and, for the learned scores, ``labels.parquet`` (``doc_id``,
``toxic``, ``quality``).  The tokenizer is ``byte_bpe_50k.json`` in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import byte_encoding, exact_dedup, fingerprints, language, mixing, packing, quality, simhash, token_counts, toxicity
from reelrank.llm.documents import fold
from reelrank.sources.parquet import read_table

SURE = 0.7  # scores from here on count as label 1
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SIMHASH_WORDS, SIMHASH_BITS = 3, 2
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2


def tokenizer_file() -> str:
    """The content of the tokenizer's file, so that executors need no file of their own."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _judged(scores: DataFrame, held_out: F.Column) -> DataFrame:
    predicted = (F.col("score") >= SURE).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of the ids is held out of the training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    return _judged(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, ~held_out)), held_out)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the ids is held out of the training."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    found = language.predict_languages(docs, language.fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and how much of it fits a context of 512 tokens."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.prefix_token_counts(docs, tokenizer_file(), TOKEN_LIMIT)
    over = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over, "fitting_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a quarter of the ids is held out of the training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 4) == 2
    return _judged(quality.score_quality(docs, quality.fit_quality(docs, labels, ~held_out)), held_out)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS).drop("copies")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, held against its neighbour's and against an edited version.

    The edited version has the first part of the next document in place of
    its own second half, so the two likenesses show what the fingerprints
    make of a half-changed and of an unrelated text.
    """
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_BITS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    encoded = byte_encoding.encode_documents(read_table(spark, folder, "documents"), ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_encoding.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
