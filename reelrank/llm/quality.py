"""Quality scores by a generalised additive model with pairwise interactions.

Each measure of a text (how it is written, not what it says) has a table of
points by value, and some pairs of measures have a table of their own.  The
tables are learned by boosting: trees of one or two cuts on one measure after
another, in many small steps.  A document's score is the sum of its entries.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.documents import slices, training_sample

MEASURES = (
    "words", "characters", "word_length", "upper", "digits", "punctuation", "symbols", "lines",
    "distinct_words", "commonest_word", "repeated_neighbours", "repeated_lines", "compressed",
)
BINS = 32  # values of a measure that are told apart
COARSE = 4  # neighbouring bins that pair tables join
STEP = 0.1
_TABLE = 0x3000  # code points below this are classed by table, the others count as letters


def _character_classes() -> np.ndarray:
    """0 letter, 1 upper-case letter, 2 digit, 3 punctuation of sentences, 4 white space, 5 symbol."""
    out = np.zeros(_TABLE, np.int64)
    for c in map(chr, range(_TABLE)):
        if not c.isalpha():
            out[ord(c)] = 2 if c.isdigit() else 3 if c in ".,;:?!'\"()-" else 4 if c.isspace() else 5
        elif c.isupper():
            out[ord(c)] = 1
    return out


_CLASSES = _character_classes()


def measures(text: str | None) -> list[float]:
    """The ``MEASURES`` of a whole text; an empty one has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kinds = np.bincount(_CLASSES[np.where(points < _TABLE, points, 0x61)], minlength=6) / len(points)
    counts, lines = Counter(words), [line for line in text.split("\n") if line]
    n, data = len(words), text.encode()
    return [
        np.log(n), np.log(len(text)), sum(map(len, words)) / n, kinds[1], kinds[2], kinds[3], kinds[5],
        len(lines) / n, len(counts) / n**0.8, max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
        len(zlib.compress(data, 1)) / len(data),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges and points of each measure, and the tables of pairs."""

    edges: list[np.ndarray]
    points: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]
    bias: float

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of measures."""
        at = self.bins(values)
        total = self.bias + self.points[np.arange(len(self.edges)), at].sum(1)
        for (i, j), table in self.pairs.items():
            total += table[at[:, i] // COARSE, at[:, j] // COARSE]
        return 1 / (1 + np.exp(-total))


def fit_quality(
    docs: DataFrame, labels: DataFrame, allowed: Column, *, sample: int = 15000, rounds: int = 150, pairs: int = 8
) -> QualityModel:
    """Train on at most ``sample`` labelled documents for which ``allowed`` holds.

    Only their measures come to the driver.  Without any label every text
    scores one half.
    """
    rows = training_sample(docs, labels, "quality", allowed, sample)

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].astype(float), "x": [measures(t) for t in batch["text"]]})

    got = rows.mapInPandas(measure, "label double, x array<double>").toPandas()
    x = np.array(got["x"].tolist(), float).reshape(-1, len(MEASURES))
    return boost(x, got["label"].to_numpy(), rounds, pairs)


def boost(x: np.ndarray, y: np.ndarray, rounds: int, pairs: int) -> QualityModel:
    """Learn the tables of ``x`` (rows of measures) for the labels ``y`` (0 or 1)."""
    width = x.shape[1]
    if not len(x):
        return QualityModel([np.empty(0)] * width, np.zeros((width, BINS)), {}, 0.0)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in x.T]
    share = y.mean().clip(0.01, 0.99)
    model = QualityModel(edges, np.zeros((width, BINS)), {}, float(np.log(share / (1 - share))))
    at, total = model.bins(x), np.full(len(y), model.bias)
    for _ in range(rounds):
        for i in range(width):
            step = STEP * _tree(*_sums(at[:, i], y, total, BINS))
            model.points[i] += step
            total += step[at[:, i]]
    coarse, side = at // COARSE, BINS // COARSE
    cells = {(i, j): coarse[:, i] * side + coarse[:, j] for i, j in combinations(range(width), 2)}
    gains = {pair: _gain(*_sums(cell, y, total, side * side)) for pair, cell in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs.update({pair: np.zeros((side, side)) for pair in chosen})
    for _ in range(rounds // 3):
        for pair in chosen:
            slope, weight = (s.reshape(side, side) for s in _sums(cells[pair], y, total, side * side))
            step = STEP * _quadrants(slope, weight)
            model.pairs[pair][:] += step
            total += step.ravel()[cells[pair]]
    return model


def _sums(cell: np.ndarray, y: np.ndarray, total: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log-likelihood by cell."""
    p = 1 / (1 + np.exp(-total))
    return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)


def _gain(slope: np.ndarray, weight: np.ndarray) -> float:
    return float((slope**2 / (weight + 1)).sum())


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of the best tree with two cuts on one measure, by bin."""
    out, parts = np.zeros(len(slope)), [(0, len(slope))]
    for _ in range(2):
        options = []
        for a, b in parts:
            s, w = slope[a:b].cumsum(), weight[a:b].cumsum()
            gains = s[:-1] ** 2 / (w[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - s[-1] ** 2 / (w[-1] + 1)
            if len(gains):
                options.append((gains.max(), a, a + 1 + int(gains.argmax()), b))
        _, a, cut, b = max(options)
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    for a, b in parts:
        out[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of the best tree that cuts each of two measures once, by cell."""
    side, best = len(slope), (-1.0, 1, 1)
    s, w = (np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (slope, weight))
    quarters = lambda v, i, j: (v[i, j], v[i, side] - v[i, j], v[side, j] - v[i, j], v[side, side] - v[i, side] - v[side, j] + v[i, j])
    for i in range(1, side):
        for j in range(1, side):
            best = max(best, (sum(a * a / (b + 1) for a, b in zip(quarters(s, i, j), quarters(w, i, j))), i, j))
    _, i, j = best
    a, b, c, d = (a / (b + 1) for a, b in zip(quarters(s, i, j), quarters(w, i, j)))
    out = np.empty_like(slope)
    out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:] = a, b, c, d
    return out


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every document, from the measures of its whole text.

    NULL texts count as empty.  Repeated rows each give a row; an empty table
    gives an empty result.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([measures(text.as_py()) for text in batch.column("text")]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
