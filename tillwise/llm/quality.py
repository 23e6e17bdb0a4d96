"""Text quality from a naive Bayes support vector machine.

Each 0/1 feature is scaled by its log-count ratio between good and poor texts, as naive
Bayes would weigh it. A linear model with hinge loss, fitted by dual coordinate descent,
then corrects for features that come together. A logistic curve fitted on held-back rows
turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tillwise.llm.features import DIMENSIONS, Sample, labelled_sample, linear_scores


@dataclass
class QualityModel:
    """weights: of the features, with the log-count ratios multiplied in."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        margin = sums / np.sqrt(np.maximum(counts, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def log_count_ratios(sample: Sample, rows: np.ndarray, smooth: float = 1.0, least_texts: int = 5, most: int = 20_000) -> np.ndarray:
    """log of each feature's share among good texts over its share among poor ones.

    Only the `most` frequent features of at least `least_texts` texts take part in the model;
    all others get 0."""
    of_row = sample.rows
    use = rows[of_row]
    good = np.bincount(sample.slots[use], sample.labels[of_row[use]] > 0, DIMENSIONS)
    poor = np.bincount(sample.slots[use], sample.labels[of_row[use]] <= 0, DIMENSIONS)
    ratio = np.log((good + smooth) / (good + smooth).sum()) - np.log((poor + smooth) / (poor + smooth).sum())
    rare = np.argsort(-(good + poor), kind="stable")[most:]
    ratio[rare] = 0
    ratio[good + poor < least_texts] = 0
    return ratio


def dual_coordinate_descent(sample: Sample, rows: np.ndarray, ratio: np.ndarray, cost: float = 1.0, passes: int = 10) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with squared hinge loss over scaled features.

    Texts are scaled to unit length in their number of features, and each class costs as
    much as the other in all, however few its rows are."""
    order = np.random.default_rng(11)
    sign = np.where(sample.labels > 0, 1.0, -1.0)
    per_class = {s: rows.sum() / 2 / max(1, (rows & (sign == s)).sum()) for s in (1.0, -1.0)}
    texts = []
    used = ratio != 0
    for i in np.flatnonzero(rows):
        slots = sample.slots[sample.bounds[i] : sample.bounds[i + 1]]
        slots = slots[used[slots]]
        values = ratio[slots] / np.sqrt(max(1, len(slots)))
        loose = 0.5 / (cost * per_class[sign[i]])
        texts.append((sign[i], slots, values, loose, values @ values + 1 + loose))
    weights, bias, alpha = np.zeros(DIMENSIONS), 0.0, np.zeros(len(texts))
    for _ in range(passes):
        for j in order.permutation(len(texts)):
            s, slots, values, loose, norm = texts[j]
            slope = s * (weights[slots] @ values + bias) - 1 + loose * alpha[j]
            new = max(0.0, alpha[j] - slope / norm)
            if new != alpha[j]:
                weights[slots] += (new - alpha[j]) * s * values
                bias += (new - alpha[j]) * s
                alpha[j] = new
    return weights, bias


def fit_curve(margin: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic curve from margin to the chance of a good text, by Newton's method."""
    slope, offset = 1.0, 0.0
    # Targets a little inside 0 and 1 keep the curve finite when the classes part cleanly.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -40, 40)))
        w = p * (1 - p) + 1e-9
        a, b, c = (w * margin * margin).sum() + 1e-6, (w * margin).sum(), w.sum() + 1e-6
        g, h = ((target - p) * margin).sum(), (target - p).sum()
        det = a * c - b * b
        slope, offset = slope + np.clip((c * g - b * h) / det, -2, 2), offset + np.clip((a * h - b * g) / det, -2, 2)
    return max(slope, 1e-6), offset


def fit_quality(documents: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> QualityModel:
    """Fit on at most `most_rows` rows of labels(doc_id, quality) that have a document.

    With one class only, every text gets the share of that class as its score."""
    sample = labelled_sample(documents, labels, "quality", most_rows)
    good = sample.labels > 0
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(DIMENSIONS), 0.0, 1.0, float(np.log(share / (1 - share))))
    held_back = np.random.default_rng(5).random(len(good)) < 0.25
    ratio = log_count_ratios(sample, ~held_back)
    weights, bias = dual_coordinate_descent(sample, ~held_back, ratio)
    weights = weights * ratio
    sums = np.bincount(sample.rows, weights[sample.slots], len(good))
    counts = np.bincount(sample.rows, weights[sample.slots] != 0, len(good))
    margin = sums / np.sqrt(np.maximum(counts, 1)) + bias
    return QualityModel(weights, bias, *fit_curve(margin[held_back], good[held_back]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality` (0 to 1, higher is better) to documents(text, ...).

    Every text counts whole; only the text is read. Null and empty texts have no features and
    get the score of the model's bias alone. Rows, repeated or not, are scored one by one;
    other columns pass through, except that an existing column `quality` is replaced."""
    weights = model.weights.astype(np.float32)
    curve = QualityModel(np.zeros(0), model.bias, model.slope, model.offset)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(curve.score(*linear_scores(text, weights)))

    return documents.withColumn("quality", score("text"))
