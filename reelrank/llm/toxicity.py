"""Toxicity by weak supervision.

Many weak voters look at each training document: stems that are frequent in
documents marked toxic, and patterns of shouting.  A generative model estimates from their votes how accurate each
voter is and which voters repeat each other, and gives each document the
probability of being toxic.  A linear classifier on word stems is trained on
those probabilities and scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.documents import slices, training_sample

# Patterns that may go with abuse; the label model finds out whether they do.
PATTERNS = {
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"),
    "exclamations": re.compile(r"!{2,}"),
    "addressed": re.compile(r"(?i)\byou(?:'re| are)\b"),
}
MISSED, FALSELY_MARKED = 0.05, 0.01  # annotators' error rates
CANDIDATES = 1500  # stems considered for the lexicon
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 12)  # letters of a word's beginning; 12 stands for most whole words
RIDGE = 0.01  # how strongly the classifier's weights are held back
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word stems, and the weight of a document without any."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = stems_in(text or "", self.weights)
        return float(1 / (1 + np.exp(-(self.bias + sum(map(self.weights.__getitem__, found))))))


def stems_in(text: str, known: dict[str, float] | set[str]) -> set[str]:
    """The known stems that begin a word of the text, in either case."""
    words = set(_WORD.findall(" ".join(set(text.lower().split()))))
    return {w[:n] for n in STEM_LENGTHS for w in words if w[:n] in known}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, allowed: Column, *, sample: int = 8000, stems: int = 100
) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents for which ``allowed`` holds.

    ``sample`` bounds the work on the driver and ``stems`` the number of
    lexicon voters and of features; neither depends on the size of the
    corpus.  Without any label nothing counts as toxic.
    """
    rows = training_sample(docs, labels, "toxic", allowed, sample).withColumn("label", F.col("label").cast("int"))
    lexicon = _telling_stems(rows, CANDIDATES)

    def votes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {s: i for i, s in enumerate(lexicon)}
        for batch in batches:
            texts = batch["text"].fillna("")
            yield pd.DataFrame(
                {
                    "label": batch["label"],
                    "stems": [sorted(place[s] for s in stems_in(t, place.keys())) for t in texts],
                    "patterns": [[i for i, p in enumerate(PATTERNS.values()) if p.search(t)] for t in texts],
                }
            )

    got = rows.mapInPandas(votes, "label int, stems array<int>, patterns array<int>").toPandas()
    if got.empty:
        return ToxicityModel({}, -3.0)
    lexical = _indicator(got["stems"], len(lexicon))
    chosen = _covering(lexical, got["label"].to_numpy(bool), stems)
    lexical, lexicon = lexical[:, chosen], [lexicon[i] for i in chosen]
    ballots = np.hstack([lexical, _indicator(got["patterns"], len(PATTERNS))])
    posterior = label_model(ballots, got["label"].to_numpy(bool))
    bias, weights = _logistic(lexical.astype(float), posterior)
    return ToxicityModel(dict(zip(lexicon, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every document, from its whole text.

    NULL and empty texts get the score of a text without telling stems, which
    is low.  Repeated rows each give a row; an empty table gives an empty result.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array([model.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def _telling_stems(rows: DataFrame, limit: int) -> list[str]:
    """The stems that set toxic training documents apart most surely, best first."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LENGTHS])))
    counts = rows.select("label", F.explode(F.array_distinct(stems)).alias("stem")).where(F.length("stem") >= 3)
    total = rows.agg(F.count("label").alias("all"), F.sum("label").alias("toxic")).first()
    if not total["toxic"]:
        return []
    share = total["toxic"] / total["all"]
    expected = F.col("n") * share
    surprise = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 0.5)
    best = (
        counts.groupBy("stem")
        .agg(F.count("label").alias("n"), F.sum("label").alias("toxic"))
        .where((F.col("toxic") >= 2) & (surprise > 3))
        .orderBy(surprise.desc(), "stem")
        .limit(limit)
    )
    return [r["stem"] for r in best.collect()]


def _covering(present: np.ndarray, toxic: np.ndarray, limit: int) -> list[int]:
    """Up to ``limit`` stems that together reach as many toxic documents as they can.

    A stem counts most for documents that no chosen stem is in yet, so words
    that only the copies of one document share don't crowd out the others.
    """
    chosen: list[int] = []
    clean = present[~toxic].sum(0)
    hits = present[toxic].astype(float)
    reached = np.zeros(len(hits))
    for _ in range(min(limit, present.shape[1])):
        gain = (0.3**reached) @ hits - clean
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] < 0.5 or hits[:, best].sum() < 2:
            break
        chosen.append(best)
        reached += hits[:, best]
    return chosen


def _indicator(lists: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(lists), width), bool)
    for row, found in zip(out, lists):
        row[list(found)] = True
    return out


def label_model(votes: np.ndarray, marked: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Each document's probability of being toxic, from all votes on it.

    Expectation-maximisation of a two-class model.  A voter's accuracy is how
    often it votes in either class.  Its correlation with the other voters
    within a class says how much of its vote they have already cast, and its
    weight is divided accordingly.  The annotators (``marked``) are one more
    voter, whose error rate is given: that keeps the classes what they mean.
    """
    annotators = np.where(marked, np.log((1 - MISSED) / FALSELY_MARKED), np.log(MISSED / (1 - FALSELY_MARKED)))
    x, p = votes.astype(float), marked.clip(0.02, 0.98)
    for _ in range(rounds):
        share = p.mean().clip(0.001, 0.999)
        rate = [(x.T @ q + 0.1) / (q.sum() + 1) for q in (1 - p, p)]
        residual = x - np.outer(1 - p, rate[0]) - np.outer(p, rate[1])
        spread = np.sqrt((residual**2).mean(0)) + 1e-3
        correlation = np.abs(residual.T @ residual / len(x)) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1)
        weight = 1 / np.where(correlation > 0.1, correlation, 0).sum(0)
        yes, no = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        odds = annotators + np.log(share / (1 - share)) + x @ (weight * yes) + (1 - x) @ (weight * no)
        p = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return p


def _logistic(x: np.ndarray, target: np.ndarray, ridge: float = RIDGE) -> tuple[float, np.ndarray]:
    """Bias and weights of a ridge-penalised logistic regression on soft labels, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        slope = x.T @ (target - p) - penalty * w
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-4)) @ x + np.diag(penalty), slope)
    return float(w[0]), w[1:]
