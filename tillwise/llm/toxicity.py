"""Toxicity grades from an ordinal regression with cumulative logits.

The model has one weight per text feature, shared by all grades, and one ascending threshold
between each pair of neighbouring grades: P(grade <= k) = sigmoid(threshold_k - score). So a
text's score orders it on one severity scale, and the thresholds cut the scale into grades.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tillwise.llm.features import DIMENSIONS, Sample, labelled_sample, linear_scores
from tillwise.llm.links import keep


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def telling_slots(sample: Sample, positive: np.ndarray, most: int, least_texts: int = 5) -> np.ndarray:
    """Log odds of the features that tell positive texts from others best; 0 for all others.

    Features are ranked by the G statistic of their 2 x 2 table, the usual measure of how
    unlikely a difference in frequency is by chance."""
    rows = sample.rows
    hits = np.bincount(sample.slots, positive[rows], DIMENSIONS)
    misses = np.bincount(sample.slots, ~positive[rows], DIMENSIONS)
    n_pos, n_neg = max(1, positive.sum()), max(1, (~positive).sum())
    share = (hits + misses) / (n_pos + n_neg)
    gain = hits * np.log(np.maximum(hits, 1e-9) / n_pos / np.maximum(share, 1e-12))
    gain += misses * np.log(np.maximum(misses, 1e-9) / n_neg / np.maximum(share, 1e-12))
    gain[hits + misses < least_texts] = 0
    odds = np.log((hits + 0.5) / (n_pos + 1)) - np.log((misses + 0.5) / (n_neg + 1))
    chosen = np.argsort(-gain, kind="stable")[:most]
    out = np.zeros(DIMENSIONS)
    out[chosen] = np.where(gain[chosen] > 6, odds[chosen], 0)
    return out


def severity_grades(sample: Sample, grades: int = 3) -> np.ndarray:
    """Ordered grades for texts that are only labelled toxic (1) or not (0).

    Clean texts have grade 0. Toxic ones are cut into equal groups, from 1 upwards, by how
    many features they have that are typical of toxic texts."""
    toxic = sample.labels > 0
    typical = telling_slots(sample, toxic, 500) > 2
    count = np.bincount(sample.rows, typical[sample.slots], len(toxic))
    order = np.argsort(np.argsort(count[toxic], kind="stable"), kind="stable")
    out = np.zeros(len(toxic), np.int64)
    out[toxic] = 1 + order * (grades - 1) // max(1, toxic.sum())
    return out


def fit_ordinal(sample: Sample, grades: np.ndarray, most_features: int = 2000, ridge: float = 1e-3, steps: int = 400) -> OrdinalModel:
    """Maximum likelihood fit with an L2 penalty, by Adam over the whole sample."""
    levels = int(grades.max(initial=0)) + 1
    if levels < 2:
        return OrdinalModel(np.zeros(DIMENSIONS), np.full(1, 50.0))
    telling = np.flatnonzero(telling_slots(sample, grades > 0, most_features))
    column = np.full(DIMENSIONS, -1)
    column[telling] = np.arange(len(telling))
    known = column[sample.slots] >= 0
    rows, cols = sample.rows[known], column[sample.slots[known]]
    n = len(grades)
    below = np.array([np.clip((grades <= k).mean(), 1e-4, 1 - 1e-4) for k in range(levels - 1)])
    first = np.log(below / (1 - below))
    # Thresholds ascend by construction: the first one, then logs of the gaps.
    params = np.concatenate((np.zeros(len(telling)), first[:1], np.log(np.maximum(np.diff(first), 0.05))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    f = len(telling)
    for step in range(1, steps + 1):
        gaps = np.exp(params[f + 1 :])
        cuts = np.concatenate(([-np.inf], params[f] + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(rows, params[:f][cols], n)
        upper = 1 / (1 + np.exp(-np.clip(cuts[grades + 1] - score, -40, 40)))
        lower = 1 / (1 + np.exp(-np.clip(cuts[grades] - score, -40, 40)))
        inside = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / inside, lower * (1 - lower) / inside
        slope = np.zeros_like(params)
        slope[:f] = np.bincount(cols, (d_upper - d_lower)[rows], f) / n + ridge * params[:f]
        by_cut = np.bincount(grades + 1, -d_upper, levels + 1) + np.bincount(grades, d_lower, levels + 1)
        slope[f] = by_cut[1:levels].sum() / n
        slope[f + 1 :] = [by_cut[k + 2 : levels].sum() / n * gap for k, gap in enumerate(gaps)]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(DIMENSIONS)
    weights[telling] = params[:f]
    return OrdinalModel(weights, params[f] + np.concatenate(([0.0], np.cumsum(np.exp(params[f + 1 :])))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> OrdinalModel:
    """Fit on at most `most_rows` rows of labels(doc_id, toxic) that have a document."""
    sample = labelled_sample(documents, labels, "toxic", most_rows)
    return fit_ordinal(sample, severity_grades(sample))


def score_toxicity(documents: DataFrame, model: OrdinalModel, reject_from: float = 0.5) -> DataFrame:
    """Add `toxicity` to documents(text, ...): a struct of the expected severity (`severity`),
    the likeliest chance of any toxicity (`chance`) and whether that reaches `reject_from`
    (`rejected`).

    Every text counts whole. Null and empty texts have no features and get the severity of
    an unremarkable text. Rows, repeated or not, are scored one by one; other columns pass
    through, except that an existing column `toxicity` is replaced."""
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    @F.arrow_udf("struct<severity:double,chance:double>")
    def grade(text: pa.Array) -> pa.Array:
        above = OrdinalModel(weights, thresholds).exceedance(linear_scores(text, weights)[0])
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["severity", "chance"])

    graded = documents.withColumn("toxicity", grade("text"))
    rejected = F.col("toxicity.chance") >= reject_from
    return graded.withColumn("toxicity", F.struct("toxicity.severity", "toxicity.chance", rejected.alias("rejected")))


def without_toxic(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents(doc_id, text, ...) that the model does not reject, with all their columns.

    Texts are judged first and by themselves, so that no task holds both the model's features
    and whole rows to write. Rows are told apart by id and text, nulls included."""
    text = F.xxhash64("text")
    judged = score_toxicity(documents.select("doc_id", "text"), model).where("toxicity.rejected")
    rejected = keep(judged.select(F.col("doc_id").alias("_rejected"), text.alias("_text")).distinct(), "rejected")
    return documents.join(rejected, F.col("doc_id").eqNullSafe(F.col("_rejected")) & (text == F.col("_text")), "left_anti")
