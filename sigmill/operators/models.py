"""Classifiers behind the signals: a small feed-forward network and a stacked logistic
regression from MLlib, boosted trees and a random forest grown in many tasks, plus
scoring.

Models are fitted on one distributed DataFrame holding the rows of every
symbol passed in; labels, encodings, splits, scaling and metrics stay per
symbol. Passing one symbol's rows gives a model of that symbol alone.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.functions.columns import argmax_class, class_name
from sigmill.operators.boosting import BoostedTrees
from sigmill.operators.forest import ScaledForest

log = logging.getLogger(__name__)


def with_vector(rows: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    return rows.withColumn(out, array_to_vector(F.col(features)))


def has_null_feature(features: str = "features"):
    """True when the feature array is missing or holds a null or NaN."""
    return F.coalesce(F.exists(F.col(features), lambda x: x.isNull() | F.isnan(x)), F.lit(True))


def boosted_trees(rounds: int = 100, depth: int = 6, rate: float = 0.3, n_classes: int = 2):
    return BoostedTrees(rounds, depth, rate, n_classes)


def random_forest(trees: int = 100, depth: int = 43, seed: int = 42, n_classes: int = 2):
    return ScaledForest(trees, depth, seed, n_classes)


def network(n_features: int, n_classes: int = 2, iterations: int = 50, seed: int = 42):
    return MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label_code",
                                          layers=[n_features, 64, 32, n_classes],
                                          maxIter=iterations, seed=seed, blockSize=128)


def meta_logistic(n_rows: int):
    """L2-penalised logistic regression equal to an inverse strength C = 1.

    With C = 1 the penalty is half the squared weights against the *summed*
    log loss; MLlib averages the loss, so its strength is ``1 / n``.
    """
    return LogisticRegression(featuresCol="meta_vec", labelCol="label_code",
                              regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0,
                              standardization=False, maxIter=100)


def _timed_fit(name, est, df):
    if df.isEmpty():
        log.info("no rows to fit %s on", name)
        return None
    start = time.time()
    model = est.fit(df)
    log.info("fitted %s in %.1fs", name, time.time() - start)
    return model


def sized_for_fitting(rows: DataFrame, n_rows: int, rows_per_partition: int = 50_000
                      ) -> DataFrame:
    """Repartition training rows to about ``rows_per_partition`` rows a task.

    Iterative learners run several Spark jobs per round; a few well-filled
    partitions keep small inputs from paying per-task overhead in every job,
    while large inputs still spread over many tasks.
    """
    return rows.repartition(max(1, -(-n_rows // rows_per_partition)))


def fit_all(jobs: dict, parallelism: int = 4) -> dict:
    """Fit several estimators concurrently; each fit runs its own Spark jobs.

    An estimator without training rows gives None, which ``score`` accepts.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        futures = {k: pool.submit(_timed_fit, k, est, df) for k, (est, df) in jobs.items()}
        return {k: f.result() for k, f in futures.items()}


def padded(prob, n_classes: int):
    """Probability array padded with zeros to ``n_classes`` entries.

    A forest that saw one class returns a one-entry vector; the absent class
    gets probability 0.
    """
    return F.when(F.size(prob) < n_classes,
                  F.concat(prob, F.array_repeat(F.lit(0.0), F.lit(n_classes) - F.size(prob))))\
        .otherwise(F.slice(prob, 1, n_classes))


def class_shares(train: DataFrame, n_classes: int) -> list[float]:
    """Share of each class among the training rows; equal shares where there are none."""
    counts = {int(r["label_code"]): r["count"] for r in train.groupBy("label_code").count().collect()}
    total = sum(counts.values())
    return [counts.get(c, 0) / total if total else 1 / n_classes for c in range(n_classes)]


def score(model, rows: DataFrame, n_classes: int = 2, shares: list[float] | None = None) -> DataFrame:
    """Rows with ``probability`` (array) and ``prediction`` (class name).

    The prediction is the most probable class, the first class winning a tie.
    Without a model every row gets ``shares``, the class shares of the training rows.
    """
    if model is None:
        known = shares or [1 / n_classes] * n_classes
        return (rows.drop("vec").withColumn("probability", F.array(*[F.lit(float(x)) for x in known]))
                .withColumn("prediction", class_name(argmax_class("probability"))))
    out = model.transform(rows)
    keep = [c for c in rows.columns if c != "vec"]
    return (out.select(*keep, padded(vector_to_array("probability"), n_classes).alias("probability"))
            .withColumn("prediction", class_name(argmax_class("probability"))))
