"""Document quality by a naive Bayes support vector machine.

A text is the set of its byte n-grams. Each n-gram's indicator is scaled by
the log ratio of how often good and poor documents have it, and a linear
model with hinge loss is fitted on the scaled indicators by dual coordinate
descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import ngram_slots, sample_by_class, sampled_texts

SLOT_BITS = 15
#: Slots that stand for the share of words equal to the word before them, one for each 64th.
REPEAT_SLOTS = 64
#: Documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 2500


def indicators(text: str) -> np.ndarray:
    """Which hashed 1- to 3-byte windows a text has, and how much of it is a word said again and again."""
    data = f" {text} ".encode("utf-8", "replace")
    seen = np.zeros(1 << SLOT_BITS, bool)
    for n in (1, 2, 3):
        seen[ngram_slots(data, n, SLOT_BITS)] = True
    words = data.split()
    again = sum(map(eq, words, words[1:])) / max(len(words), 1)
    seen[-REPEAT_SLOTS:] = np.arange(REPEAT_SLOTS) < int(again * REPEAT_SLOTS)
    return seen


def hinge_fit(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights minimising |w|^2 / 2 + sum(cost * hinge loss), by dual coordinate descent over unit-length rows.

    rows holds each document's set slots and scale the value that a set slot has.
    """
    rng = np.random.default_rng(3)
    w, dual = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            slots, v = rows[i], values[i]
            step = 1 - y[i] * (w[slots] @ v)
            new = min(max(dual[i] + step, 0.0), cost[i])
            if new != dual[i]:
                w[slots] += (new - dual[i]) * y[i] * v
                dual[i] = new
    return w


@dataclass
class QualityModel:
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, seen: np.ndarray) -> float:
        margin = seen @ (self.scale * self.weights) / max(float(np.sqrt(seen @ self.scale**2)), 1e-9)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def calibrate(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of label 1, by Newton steps."""
    x = np.stack([margin, np.ones(len(margin))], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (weight * (label - p)) - 1e-2 * beta)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """Fit on up to SAMPLE_PER_CLASS labelled documents of each class among the labels where learn_from holds.

    Only bit sets of fixed size reach the driver. With fewer than two classes the result is None.
    """
    sample = sampled_texts(docs, sample_by_class(labels.where(learn_from), id_col, label_col, SAMPLE_PER_CLASS), id_col, text_col)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(indicators(t)).tobytes())

    found = sample.where("text is not null").select("id", "label", packed("text").alias("seen")).toPandas().sort_values("id")
    if found["label"].nunique() < 2:
        return None
    label = found["label"].to_numpy().astype(float)
    y = 2 * label - 1
    seen = np.stack([np.frombuffer(b, np.uint8) for b in found["seen"]])
    good, poor = (1 + sum(np.unpackbits(r).astype(np.int64) for r in seen[label == k]) for k in (1, 0))
    scale = np.log(good / np.abs(good).sum()) - np.log(poor / np.abs(poor).sum())
    rows = [np.flatnonzero(np.unpackbits(r)) for r in seen]
    share = np.where(label == 1, label.mean(), 1 - label.mean())
    weights = hinge_fit(rows, scale, y, 0.5 / share)
    margin = np.array([scale[r] @ weights[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows])
    return QualityModel(scale, weights, *calibrate(margin, label, 0.5 / share))


def score(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> Column:
    """Chance from 0 to 1 that a text is of good quality; 0 for null and blank texts, 0.5 for others without a model."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = held.value
        for texts in batches:
            yield pd.Series([0.0 if not t or t.isspace() else fitted.score(indicators(t)) if fitted else 0.5 for t in texts], dtype=float)

    return scored(F.col(text_col))
