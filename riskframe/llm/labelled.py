"""What the trained text scorers share: a labelled sample and a logistic calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir


def fold(doc_id: Column, folds: int) -> Column:
    """Number of the fold, 0 to ``folds - 1``, that a document's id puts it in."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)).cast("int")


class Sample(NamedTuple):
    """Texts for training (``text, label``, and ``half``: 0 or 1) and how many labelled rows each of them stands for."""

    texts: DataFrame
    weights: dict[int, float]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> Sample | None:
    """At most ``per_class`` documents with label 0 and as many with 1, chosen by a hash of their id.

    ``labels`` holds doc_id and the column ``label`` (0, 1, or NULL for rows to
    leave out), already without the rows that are held out. The bound makes
    the id list small enough to broadcast. A repeated id counts once, with its
    smallest text. Each class is dealt to both halves in turn. None if a class
    has no text.
    """
    checkpoint_dir(docs.sparkSession)
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for value in (0, 1)]
    texts = (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("text"), "doc_id"))
    texts = texts.select("text", "label", (turn % 2).alias("half")).checkpoint()
    all_rows = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    taken = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(taken) < 2:
        return None
    return Sample(texts, {value: all_rows[value] / taken[value] for value in taken})


class Logistic(NamedTuple):
    """Probability of label 1 from a few features."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    slopes: tuple[float, ...]
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - np.array(self.means)) / np.array(self.scales)
        return 1 / (1 + np.exp(-np.clip(scaled @ np.array(self.slopes) + self.intercept, -35, 35)))


def fit_logistic(features: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> Logistic:
    """Weighted logistic regression with a small ridge penalty, by Newton's method."""
    means, scales = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - means) / scales, np.ones(len(features))])
    beta, penalty = np.zeros(x.shape[1]), np.diag([ridge] * features.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -35, 35)))
        slope = x.T @ (weight * (label - p)) - penalty @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return Logistic(tuple(means), tuple(scales), tuple(beta[:-1]), float(beta[-1]))
