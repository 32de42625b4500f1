"""Text classifier on n-gram indicators scaled by naive Bayes log-count ratios.

Features are the words of a text and runs of one to three word shapes (case, closing
symbol, length, repetition of the word before), hashed into ``SIZE`` columns. Each
indicator is scaled by the logarithm of how much more often the feature occurs in good
texts than in bad ones, and a linear model with hinge loss is fitted by dual coordinate
descent. Its margins are mapped to 0..1 by a logistic curve.

The model is fitted on at most ``max_rows`` labelled rows, those with the smallest hash
of their id; every text is scored in full. Rows with null ids or labels teach nothing.
Null and empty texts have no features and get the score of the bias. Without labels of both
classes every score is 0.5. Repeated labels count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.llm.words import byte_table, mix, sliced, split_words, text_bytes

SIZE = 1 << 18
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"


@dataclass
class Model:
    scale: np.ndarray   # log-count ratio of each feature
    weight: np.ndarray  # of each scaled indicator, the bias last
    slope: float        # of the logistic curve through the margins
    offset: float

    def scores(self, row: np.ndarray, feature: np.ndarray, n_rows: int) -> np.ndarray:
        """Scores of ``n_rows`` texts given as (row, feature) pairs."""
        scaled = self.scale[feature]
        total = np.bincount(row, weights=scaled * self.weight[feature], minlength=n_rows) + self.weight[-1]
        margin = total / np.sqrt(np.bincount(row, weights=scaled ** 2, minlength=n_rows) + 1)
        return 1 / (1 + np.exp(-(self.slope * margin + self.offset)))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (row, feature) pairs without repeats."""
    w = split_words(texts, byte_table(SEPARATORS), lower=False)
    if not len(w.row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, _ = text_bytes(texts)
    first, last = data[w.start], data[w.end - 1]
    upper = lambda b: (b >= 65) & (b <= 90)
    letter = lambda b: upper(b) | ((b >= 97) & (b <= 122)) | (b >= 128)
    repeat = np.zeros(len(w.row), bool)
    repeat[1:] = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    shape = (upper(first) * 1 + upper(last) * 2 + repeat * 4 + np.minimum((w.end - w.start) // 4, 7) * 8
             + np.where(letter(last), 0, last).astype(np.int64) * 64).astype(np.uint64)
    keys, rows = [w.hash], [w.row]
    run = mix(shape + np.uint64(1))
    for size in (1, 2, 3):
        keys.append(run[:len(w.row) - size + 1])
        rows.append(w.row[:len(w.row) - size + 1])
        if size < 3:
            run = mix(run[:len(w.row) - size] * np.uint64(31) + shape[size:])
    same = [np.ones(len(r), bool) for r in rows]
    for size in (2, 3):
        same[size] = w.row[:len(rows[size])] == w.row[size - 1:]
    pairs = np.concatenate([r[s] * SIZE + (k[s] % np.uint64(SIZE)).astype(np.int64) for k, r, s in zip(keys, rows, same)])
    pairs = np.unique(pairs)
    return pairs // SIZE, pairs % SIZE


def _feature_lists(texts: pa.Array) -> pa.Array:
    out = []
    for part in sliced(texts):
        rows, features = _features(part)
        out += np.split(features.astype(np.int32), np.searchsorted(rows, np.arange(1, len(part))))
    return pa.array(out, pa.list_(pa.int32()))


def _descend(rows: list[np.ndarray], scales: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; stops when no coordinate wants to move."""
    weights, alpha = np.zeros(SIZE + 1), np.zeros(len(rows))
    values = []
    for r in rows:
        v = np.append(scales[r], 1.0)
        values.append(v / np.sqrt((v * v).sum()))
    index = [np.append(r, SIZE) for r in rows]
    order = np.random.default_rng(0)
    while True:
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[index[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope, 0.0), cost[i])  # rows have length 1
            if new != alpha[i]:
                weights[index[i]] += (new - alpha[i]) * signs[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 0.02 * cost.min():
            return weights


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> Model:
    """A model from docs (doc_id, text) and labels (doc_id, label of 0 or 1)."""
    chosen = labels.where("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    table = (docs.join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "label", F.arrow_udf(_feature_lists, "array<int>")("text").alias("features")).toPandas()
             .sort_values(["doc_id", "label"], kind="stable"))
    rows, good = [np.asarray(x, np.int64) for x in table["features"]], table["label"].to_numpy() == 1
    if good.all() or not good.any():
        return Model(np.zeros(SIZE), np.zeros(SIZE + 1), 0.0, 0.0)
    counts = [1.0 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=SIZE) for side in (True, False)]
    scale = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    cost = np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    model = Model(scale, _descend(rows, scale, np.where(good, 1.0, -1.0), cost), 1.0, 0.0)
    margin = model.scores(np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows), len(rows))
    margin = np.log(margin / (1 - margin))
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(20):  # Newton steps of the logistic curve through the margins
        p = 1 / (1 + np.exp(-(model.slope * margin + model.offset)))
        x, curve = np.stack([margin, np.ones(len(margin))]), p * (1 - p) + 1e-6
        step = np.linalg.solve((x * curve) @ x.T + np.eye(2) * 1e-3, x @ (p - target))
        model.slope, model.offset = model.slope - step[0], model.offset - step[1]
    return model


def score_texts(text: Column, model: Model, spark: SparkSession) -> Column:
    """How likely the label is 1, from 0 to 1."""
    shared = spark.sparkContext.broadcast((model.scale, model.weight, model.slope, model.offset))

    def score(texts: pa.Array) -> pa.Array:
        fitted = Model(*shared.value)
        parts = [fitted.scores(*_features(part), len(part)) for part in sliced(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return F.arrow_udf(score, "double")(text)


ship_by_value(__name__)
