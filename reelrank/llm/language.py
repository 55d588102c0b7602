"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of letters is bound
into one vector: each letter's vector is rotated by its place in the run, and
the vectors are multiplied.  The sum over all runs of a text is its profile;
the sum over the training texts of a language is that language's prototype.
A document gets the language whose prototype has the largest cosine with its
profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.documents import slices, training_sample

RUN = 3  # letters bound together; the gap between words counts as one
WIDTH = 512  # numbers in a vector
LETTERS = 256  # letters fall into so many classes by code point; common alphabets don't collide
UNDETERMINED = "und"
_AT_ONCE = 8192  # different runs bound at a time, to bound memory
_FOLDED = 0x3000  # code points below this are told apart as lower-case letters


def _letter_classes() -> np.ndarray:
    """For each code point below ``_FOLDED`` its letter's class; 0 for what is no letter."""
    out = np.zeros(_FOLDED, np.int32)
    for c in range(_FOLDED):
        if chr(c).isalpha():
            out[c] = ord(chr(c).lower()[0]) % (LETTERS - 1) + 1
    return out


class Profiles:
    """Turns texts into profiles."""

    def __init__(self):
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, WIDTH))
        self._rotated = [np.roll(letters, place, axis=1) for place in range(RUN)]
        self._class = _letter_classes()

    def runs(self, text: str | None) -> np.ndarray:
        """A number for each run of ``RUN`` letters, with one gap between words."""
        points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        far = points >= _FOLDED
        classes = self._class[np.where(far, 0, points)]
        if far.any():  # scripts beyond the table: their letters, by code point
            letter = np.fromiter((chr(c).isalpha() for c in points[far]), bool)
            classes[far] = np.where(letter, points[far] % (LETTERS - 1) + 1, 0)
        if not classes.any():
            return np.empty(0, np.int32)
        classes = np.pad(classes, 1)
        classes = classes[np.concatenate([[True], (classes[1:] > 0) | (classes[:-1] > 0)])]
        count = len(classes) - RUN + 1
        return sum(classes[i : i + count] * np.int32(LETTERS**i) for i in range(RUN))

    def of(self, texts: Iterable[str | None]) -> np.ndarray:
        """A row per text: the sum of its bound runs; zeros if it has no letter."""
        runs = [self.runs(t) for t in texts]
        known, places = np.unique(np.concatenate([*runs, np.empty(0, np.int32)]), return_inverse=True)
        rows = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        out = np.zeros((len(runs), WIDTH), np.float32)
        for start in range(0, len(known), _AT_ONCE):
            part = known[start : start + _AT_ONCE]
            bound = np.ones((len(part), WIDTH), np.int8)
            for place, letters in enumerate(self._rotated):
                bound *= letters[part // LETTERS**place % LETTERS]
            here = (places >= start) & (places < start + len(part)) if len(known) > _AT_ONCE else slice(None)
            cells = rows[here] * len(part) + places[here] - start
            counts = np.bincount(cells, minlength=len(runs) * len(part)).reshape(len(runs), len(part))
            out += counts.astype(np.float32) @ bound.astype(np.float32)
        return out


@dataclass(frozen=True)
class LanguageModel:
    """Prototypes of the languages, as rows of length one."""

    languages: list[str]
    prototypes: np.ndarray


def fit_languages(docs: DataFrame, allowed: Column, *, sample: int = 8000) -> LanguageModel:
    """Learn a prototype per language from at most ``sample`` documents for which ``allowed`` holds.

    Documents without a language take no part.  Each text counts the same in
    its prototype, whatever its length.
    """
    rows = training_sample(docs, docs.select("doc_id", F.col("lang").alias("language")), "language", allowed, sample)

    def bundle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            found = profiles.of(batch["text"])
            found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
            for language, places in batch.groupby("label").indices.items():
                sums[language] = sums.get(language, 0) + found[places].sum(0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"language": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    parts = rows.mapInPandas(bundle, "language string, bundle array<double>").toPandas()
    sums = {name: np.sum(part.tolist(), axis=0) for name, part in parts.groupby("language")["bundle"]}
    languages = sorted(name for name, total in sums.items() if total.any())
    rows_ = [sums[name] / np.linalg.norm(sums[name]) for name in languages]
    return LanguageModel(languages, np.array(rows_, np.float32).reshape(-1, WIDTH))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document, from its whole text.

    ``score`` is the share of the best language when cosines are weighed
    against each other, 0 to 1.  A NULL text and one without a letter are
    ``und`` with score 0, and so is every text if no language was learned.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles()
        for batch in slices(batches, 256):
            found = profiles.of(batch.column("text").to_pandas())
            norms = np.linalg.norm(found, axis=1)
            names, scores = np.full(len(found), UNDETERMINED, object), np.zeros(len(found))
            if model.languages:
                cosines = found @ model.prototypes.T / np.maximum(norms, 1e-9)[:, None]
                weights = np.exp(20 * (cosines - cosines.max(1, keepdims=True)))
                known = norms > 0
                names[known] = np.array(model.languages, object)[cosines.argmax(1)][known]
                scores[known] = (1 / weights.sum(1))[known]
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
