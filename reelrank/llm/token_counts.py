"""Token counts of every prefix of a document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bpe import PrefixCounts, Vocabulary
from reelrank.llm.documents import slices


def prefix_token_counts(
    docs: DataFrame, tokenizer: str, limit: int, *, keep_steps: bool = False
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, fitting_chars[, steps])`` for every document.

    ``tokenizer`` is the content of a tokenizers ``.json`` file.  The count of
    every prefix is found by dynamic programming (see ``PrefixCounts``);
    ``n_tokens`` is the count of the whole text and ``fitting_chars`` the
    length of the longest prefix of at most ``limit`` tokens.  With
    ``keep_steps`` the counts of all prefixes are returned too, as one signed
    byte per character, for ``tokens_in_prefix`` and ``longest_prefix``.

    A NULL text counts as empty: no bytes, no tokens.  Repeated rows each give
    a row; an empty table gives an empty result.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, fitting_chars long" + ", steps binary" * keep_steps

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PrefixCounts(Vocabulary(tokenizer))
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                steps = counts.steps(text or "")
                so_far = np.frombuffer(steps, "i1").cumsum(dtype=np.int64)
                fitting = np.flatnonzero(so_far <= limit)
                rows.append(
                    (
                        len((text or "").encode()),
                        int(so_far[-1]) if steps else 0,
                        int(fitting[-1]) + 1 if len(fitting) else 0,
                        steps,
                    )
                )
            columns = list(zip(*rows))[: 3 + keep_steps]
            names = ["n_bytes", "n_tokens", "fitting_chars", "steps"]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")} | dict(zip(names, map(pa.array, columns)))
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def tokens_in_prefix(steps: str, length: str) -> Column:
    """The token count of the first ``length`` characters, from the kept ``steps`` (both column names)."""

    @F.pandas_udf("long")
    def answer(kept: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, "i1", max(0, min(k, len(s)))).sum(dtype=np.int64)) for s, k in zip(kept, n)])

    return answer(steps, length)


def longest_prefix(steps: str, budget: int) -> Column:
    """The length of the longest prefix of at most ``budget`` tokens, from the kept ``steps``."""

    @F.pandas_udf("long")
    def answer(kept: pd.Series) -> pd.Series:
        fitting = (np.flatnonzero(np.frombuffer(s, "i1").cumsum(dtype=np.int64) <= budget) for s in kept)
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fitting])

    return answer(steps)
