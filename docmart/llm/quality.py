"""Rank documents by quality, learned from preferences between pairs.

A Bradley-Terry model: every document has a linear score over features of its
text, and the chance that one document is preferred to another is the logistic
function of their scores' difference. Pairs of a good and a bad labelled
document teach it. A quantile of the labelled scores then separates the two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.tables import bounded_sample

# Score at which a document is taken as good.
ACCEPT = 0.7

# Byte groups whose share of a text is a feature.
GROUPS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",", b"!?",
    b"#$%&*", b"|\\/_~^=+<>@`", b"'\"-:;()[]{}", bytes(range(128, 256)), bytes(range(9)) + b"\x7f",
]


def features(text: str | None) -> np.ndarray:
    """Make-up, word shape and repetition of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = np.array([counts[list(group)].sum() for group in GROUPS]) / max(1, len(raw))
    words, lines = raw.split(), raw.splitlines()
    n = max(1, len(words))
    shape = [
        np.log1p(len(words)),
        np.log1p(len(raw) / n),
        len(set(words)) / n ** 0.9,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
    ]
    # Rare characters tell more than their share says: spread small shares out.
    return np.concatenate([shares, np.log1p(200 * shares), shape])


@dataclass
class QualityModel:
    """Weights over scaled features; ``cut`` is the score that divides good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def rank(self, rows: np.ndarray) -> np.ndarray:
        """The Bradley-Terry score of each feature row."""
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 in the same order, ``ACCEPT`` at the cut."""
        shift = np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip((self.rank(rows) - self.cut) / self.spread + shift, -30, 30)))


def fit_ranking(rows: np.ndarray, good: np.ndarray, steps: int = 3000, pairs: int = 256, seed: int = 7) -> QualityModel:
    """Descend the logistic loss on feature differences of random (good, bad) pairs.

    Without documents of both kinds there is no preference to learn: all then
    score alike and are accepted.
    """
    width = len(features(""))
    if not good.any() or good.all():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    mean, scale = rows.mean(0), rows.std(0) + 1e-3
    scaled = np.clip((rows - mean) / scale, -8, 8)
    better, worse, rng = scaled[good], scaled[~good], np.random.default_rng(seed)
    weights = np.zeros(width)
    for step in range(steps):
        gap = better[rng.integers(len(better), size=pairs)] - worse[rng.integers(len(worse), size=pairs)]
        surprise = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
        weights += 0.3 / (1 + step / 300) * ((surprise[:, None] * gap).mean(0) - 1e-3 * weights)
    ranks = scaled @ weights
    cut = float(np.quantile(ranks, (~good).mean()))
    return QualityModel(mean, scale, weights, cut, float(ranks.std()) / 4 + 1e-9)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Labels other than 0 and 1, and labels without a document, are passed over.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
    chosen = bounded_sample(marked.where(F.col("id").isNotNull()), "id", max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most max_rows pairs of an id and a label are broadcast.
    sample = texts.join(F.broadcast(chosen), "id").select("id", "good", _features_udf()("text").alias("features"))
    rows = sample.toPandas().sort_values("id")
    matrix = np.array(rows["features"].tolist()) if len(rows) else np.zeros((0, len(features(""))))
    return fit_ranking(matrix, rows["good"].to_numpy() == 1)


def _features_udf():
    @F.pandas_udf("array<double>")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: features(text), na_action=None)

    return of_texts


def quality_score(model: QualityModel, text: F.Column) -> F.Column:
    """Score of a text between 0 and 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        return pd.Series(model.score(np.array([features(text) for text in texts])))

    return of_texts(text)
