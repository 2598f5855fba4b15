"""Quality classifier: ordinal (cumulative-link) regression on graded ratings."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import labelled_sample, table

BUCKETS = 1 << 18
SYMBOLS = "#*$%&|<>{}=~^!"
GRADES = "expected_grade double, p_top double, kept boolean"


def text_features(text: str | None) -> list[int]:
    """Hash buckets of the distinct words of ``text``, without case and outer
    punctuation, and of rough shares (in tenths) of symbols, capitals, repeated
    neighbours and repeated words."""
    words = (text or "").split()
    n = len(words)
    found = {w.strip(".,;:!?\"'()") for w in set((text or "").lower().split())}
    found.discard("")
    shares = (("symbols", sum(map(text.count, SYMBOLS)) / n), ("capitals", sum(map(str.isupper, words)) / n),
              ("echo", sum(a == b for a, b in pairwise(words)) / n)) if n else ()
    found |= {f"\n{name} {min(10, int(10 * share + 0.5))}" for name, share in shares}
    return sorted({zlib.crc32(w.encode()) % BUCKETS for w in found})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class OrdinalModel:
    """P(grade <= k) = sigmoid(cut[k] - score), with one weight per hash bucket
    for all grades; the score is the sum of a text's weights."""

    def __init__(self, weights: np.ndarray, cuts: np.ndarray) -> None:
        self.weights, self.cuts = weights, cuts

    @classmethod
    def fit(cls, texts: list[list[int]], grades: list[int], n_grades: int, rounds: int = 400,
            decay: float = 1e-5, telling: float = 40.0) -> OrdinalModel:
        """Accelerated gradient ascent on the mean log-likelihood less a ridge
        penalty; the step follows from the largest singular value of the data.
        Each grade counts alike, however rare. Only buckets
        whose texts' grades differ from the sample's by a chi-square of
        ``telling`` or more carry weight; others would be learnt by heart."""
        y = np.array(grades)
        below = np.clip(np.array([(y <= k).mean() if len(y) else (k + 1) / n_grades for k in range(n_grades - 1)]), 1e-3, 1 - 1e-3)
        cuts = np.log(below / (1 - below))
        weights = np.zeros(BUCKETS, np.float64)
        if len(set(grades)) < 2:
            return cls(weights, np.maximum.accumulate(cuts))
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        bucket = np.concatenate([np.array(t, np.int64) for t in texts])
        held = np.stack([np.bincount(bucket[y[owner] == k], minlength=BUCKETS) for k in range(n_grades)])
        expected = held.sum(0) * np.bincount(y, minlength=n_grades)[:, None] / len(y)
        chi = ((held - expected) ** 2 / np.maximum(expected, 1e-9)).sum(0)
        owner, bucket = owner[chi[bucket] >= telling], bucket[chi[bucket] >= telling]
        if not len(bucket):
            return cls(weights, cuts)
        used, place = np.unique(bucket, return_inverse=True)
        share = 1 / np.bincount(y, minlength=n_grades)[y]
        share /= share.sum()
        scale = np.bincount(place, minlength=len(used)) ** -0.25
        strongest = np.ones(len(used))
        for _ in range(20):
            strongest = scale * np.bincount(place, (share * np.bincount(owner, (scale * strongest)[place], len(texts)))[owner], len(used))
            size = np.linalg.norm(strongest)
            strongest /= size
        step = 2 / size
        w = ahead_w = np.zeros(len(used))
        ahead_cuts = cuts
        for r in range(rounds):
            score = np.bincount(owner, (scale * ahead_w)[place], len(texts))
            edges = np.concatenate([[-np.inf], ahead_cuts, [np.inf]])
            upper, lower = _sigmoid(edges[y + 1] - score), _sigmoid(edges[y] - score)
            band = np.maximum(upper - lower, 1e-9)
            up, low = upper * (1 - upper) / band, lower * (1 - lower) / band
            slope = scale * np.bincount(place, (share * (low - up))[owner], len(used)) - decay * ahead_w
            slope_cuts = np.array([(share * up)[y == k].sum() - (share * low)[y == k + 1].sum() for k in range(n_grades - 1)])
            new_w, new_cuts = ahead_w + step * slope, np.maximum.accumulate(ahead_cuts + min(step, 1.0) * slope_cuts)
            ahead_w, ahead_cuts = new_w + r / (r + 3) * (new_w - w), np.maximum.accumulate(new_cuts + r / (r + 3) * (new_cuts - cuts))
            w, cuts = new_w, new_cuts
        weights[used] = scale * w
        return cls(weights, cuts)

    def grade(self, features: list[int]) -> tuple[float, float]:
        """(expected grade, probability of the top grade)."""
        above = _sigmoid(self.weights[features].sum() - self.cuts)
        return float(above.sum()), float(above[-1])


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, sample_docs: int = 10_000) -> OrdinalModel:
    """Train on at most ``sample_docs`` rows of ``ratings`` (doc_id, grade from 0).
    Repeated ratings of a document count once, the lowest."""
    @F.pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    sample = (labelled_sample(docs, ratings, sample_docs, "grade")
              .select("doc_id", "grade", features("text").alias("features")).collect())
    sample.sort(key=lambda r: (r["doc_id"], r["features"]))
    return OrdinalModel.fit([r["features"] for r in sample], [r["grade"] for r in sample], n_grades)


def grade_text(text: Column, model: OrdinalModel, min_top: float = 0.5) -> Column:
    """Struct of GRADES: expected grade, probability of the top grade, and
    whether that reaches ``min_top``. Null and empty texts have no words and
    are never kept."""
    @F.pandas_udf(GRADES)
    def rate(texts: pd.Series) -> pd.DataFrame:
        rated = [model.grade(text_features(t)) for t in texts]
        kept = [p >= min_top and bool(t and t.strip()) for (_, p), t in zip(rated, texts)]
        return pd.DataFrame({"expected_grade": [e for e, _ in rated], "p_top": [p for _, p in rated], "kept": kept})

    return rate(text)


def label_grades(labels: DataFrame) -> DataFrame:
    """Three grades from the two labels: 0 toxic, 1 poor, 2 good. A missing
    label counts as the better value unless both are missing."""
    return labels.where("quality IS NOT NULL OR toxic IS NOT NULL").selectExpr(
        "doc_id", "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END AS grade")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is fit for training."""
    docs = table(spark, data_dir, "documents")
    model = fit_grades(docs, label_grades(table(spark, data_dir, "labels")), 3)
    return docs.select("doc_id", grade_text(docs["text"], model).alias("g")).select("doc_id", "g.*")
