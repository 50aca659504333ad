"""Name the language of a text.

A text is the average of the learned vectors of its subwords (byte pairs and
triples, hashed into buckets), and a linear softmax turns the average into a
chance for each language. Both layers are trained by stochastic gradient
descent. A temperature fitted on documents set aside makes the chances honest,
and those documents also say below which chance a prediction is unsafe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.tables import column_type, map_rows

BUCKETS = 4096
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")


def subwords(raw: np.ndarray) -> np.ndarray:
    """Buckets of all pairs and triples of bytes."""
    codes = raw.astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(31) + codes[2:] * np.uint32(0xC2B2AE35)
    return np.concatenate([pairs, triples]) >> np.uint32(20)


def profile(text: str | None, table: np.ndarray | None = None, chunk: int = 1 << 20) -> np.ndarray:
    """How a text's subwords fall into the buckets, as shares; with ``table``,
    the average of the table's rows over them. Reads the whole text by chunks."""
    raw = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace") + b" ", np.uint8)
    total, n = np.zeros(BUCKETS if table is None else table.shape[1]), 0
    for start in range(0, len(raw) - 1, chunk):
        hashed = subwords(raw[start:start + chunk + 2])
        n += len(hashed)
        total += np.bincount(hashed, minlength=BUCKETS) if table is None else table[hashed].sum(0, dtype=np.float64)
    return total / max(1, n)


@dataclass
class LanguageModel:
    """``table`` holds, for each bucket, its vector carried through the softmax
    layer, which gives the same sums as averaging the vectors first."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    min_score: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its chance; ``und`` for a text without letters."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        chances = softmax((profile(text, self.table) + self.bias)[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_languages(
    shares: np.ndarray, langs: list[str], width: int = 16, epochs: int = 60, batch: int = 32, error: float = 0.01,
    seed: int = 7,
) -> LanguageModel:
    """Train on bucket shares; one row in five is set aside for calibration.

    ``min_score`` is the least score above which at most ``error`` of the rows
    set aside are wrong.
    """
    names = sorted(set(langs))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    target, rng = np.array([names.index(x) for x in langs]), np.random.default_rng(seed)
    order = rng.permutation(len(langs))
    aside, learn = order[:len(langs) // 5], order[len(langs) // 5:]
    vectors = rng.normal(0, 0.1, (BUCKETS, width))
    layer, bias = rng.normal(0, 0.1, (width, len(names))), np.zeros(len(names))
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        rng.shuffle(learn)
        for start in range(0, len(learn), batch):
            rows = learn[start:start + batch]
            x = shares[rows] * 10
            hidden = x @ vectors
            wrong = softmax(hidden @ layer + bias)
            wrong[np.arange(len(rows)), target[rows]] -= 1
            wrong /= len(rows)
            back = x.T @ (wrong @ layer.T)
            layer -= rate * (hidden.T @ wrong)
            bias -= rate * wrong.sum(0)
            vectors -= rate * 10 * back
    table = vectors @ layer * 10
    temperature, min_score = 1.0, 0.0
    if len(aside):
        logits = shares[aside] @ table + bias
        held = np.arange(len(aside)), target[aside]
        # One more row, counted as wrong, keeps chances below certainty when all rows are right.
        doubt = 1 / (len(aside) + 2)

        def loss(t: float) -> float:
            logs = np.log(softmax(logits / t) + 1e-12)
            return -((1 - doubt) * logs[held] + doubt * logs.mean(1)).mean()

        temperature = float(min(np.geomspace(0.05, 50, 80), key=loss))
        chances = softmax(logits / temperature)
        best, right = chances.max(1), chances.argmax(1) == target[aside]
        falling = np.argsort(-best)
        wrong_share = np.cumsum(~right[falling]) / np.arange(1, len(falling) + 1)
        safe = np.flatnonzero(wrong_share <= error)
        min_score = float(best[falling[safe[-1]]]) if len(safe) else 1.0
    return LanguageModel(names, table.astype(np.float32), bias, temperature, min_score)


def train_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 3000
) -> LanguageModel:
    """Fit on at most ``max_rows`` documents with a language and a letter; their whole
    texts are read. A hash of the id chooses them, as many of each language as there
    are while the others have enough, so that a rare one is learned, too. Rows that repeat
    an id are learned from together; rows without one are not, nor are other columns read.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    ids = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("id IS NOT NULL")
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    placed = ids.withColumn("place", F.row_number().over(by_language)).where(F.col("place") <= max_rows)
    chosen = placed.orderBy("place", "lang").limit(max_rows).select("id")
    texts = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    @F.pandas_udf("binary")
    def shares_of(column: pd.Series) -> pd.Series:
        return column.map(lambda text: profile(text).astype(np.float32).tobytes())

    # At most max_rows ids are broadcast.
    sample = texts.join(F.broadcast(chosen.distinct()), "id").select("id", "lang", shares_of("text").alias("shares"))
    rows = sample.toPandas().sort_values(["id", "lang"])
    shares = np.array([np.frombuffer(x, np.float32) for x in rows["shares"]]).reshape(-1, BUCKETS)
    return fit_languages(shares, rows["lang"].tolist())


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``id_col, lang_pred, score, confident``.

    A null text, or one without a letter, is ``und`` with score 0. ``confident``
    is false where the score lies below what calibration found safe; a caller
    that wants no guesses keeps the others only. Repeated rows are each
    predicted; other columns are not read.
    """

    def make() -> Callable[[pd.DataFrame], pd.DataFrame]:
        def predict(batch: pd.DataFrame) -> pd.DataFrame:
            found = [model.predict(text) for text in batch["text"]]
            return pd.DataFrame({
                "id": batch["id"],
                "lang_pred": [f[0] for f in found],
                "score": [f[1] for f in found],
                "confident": [f[0] != UNKNOWN and f[1] >= model.min_score for f in found],
            })

        return predict

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {column_type(docs, id_col)}, lang_pred string, score double, confident boolean"
    return map_rows(source, make, schema).withColumnRenamed("id", id_col)
