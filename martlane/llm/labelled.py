"""Bounded training samples and the probability scale for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled rows of either class, with their texts.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; null labels are
    skipped and a repeated ``doc_id`` counts once. Which rows are taken depends
    on a hash of ``doc_id`` alone. Only the chosen ids are broadcast, at most
    twice ``per_class``. Returns ``doc_id``, the columns of ``docs`` and
    ``target``, which takes the place of a column of that name.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("target")))
    order = F.xxhash64("doc_id", F.lit("training"))
    chosen = (known.where("target = 1").orderBy(order, "doc_id").limit(per_class)
              .union(known.where("target = 0").orderBy(order, "doc_id").limit(per_class)))
    return docs.drop("target").join(F.broadcast(chosen), "doc_id")


def class_share(labels: DataFrame, label: str) -> float:
    """The share of 1 among all labels, kept off the ends for tiny tables."""
    row = labels.where(F.col(label).isin(0, 1)).agg(F.count("*").alias("n"), F.sum(label).alias("ones")).first()
    return ((row.ones or 0) + 1) / (row.n + 2)


def logistic_fit(features: np.ndarray, target: np.ndarray, weight: np.ndarray,
                 penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the intercept comes last."""
    x = np.column_stack([features, np.ones(len(features))])
    beta = np.zeros(x.shape[1])
    ridge = penalty * max(1.0, weight.sum()) * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (target - p)) - ridge @ beta
        beta = beta + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return beta


def class_weights(target: np.ndarray, share: float) -> np.ndarray:
    """Weights that give a balanced sample the corpus's ``share`` of class 1."""
    ones = max(1, int(target.sum()))
    zeros = max(1, len(target) - int(target.sum()))
    return len(target) * np.where(target == 1, share / ones, (1 - share) / zeros)
