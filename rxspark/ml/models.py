"""Classifiers for the fatal-outcome model, each fitted on a ``features``/``label`` frame.

Spark ML estimators are used where Spark has one that scales; boosted trees are in :mod:`rxspark.ml.boosting`, forests in
:mod:`rxspark.ml.forest`. Three are composed from its API:
an RBF-kernel SVM (random Fourier features, Rahimi and Recht 2007, then a linear SVM),
discrete AdaBoost over histogram-searched stumps (Freund and Schapire 1997) and exact k-nearest
neighbours (:mod:`rxspark.ml.neighbors`). Every fitted model's ``predict`` returns
``(key, prediction int, probability double)``, the probability of class 1 being NULL when
the model has none; with a probability, prediction is 1 exactly when it is at least 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression,
    MultilayerPerceptronClassifier, NaiveBayes,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxspark.ml import boosting, forest, neighbors
from rxspark.session import run_folder

#: Most bins of a feature for tree splits. Up to as many different values, every midpoint is a candidate.
SPLIT_BINS = 10_000
#: Most rows that one task of AdaBoost holds.
STUMP_ROWS = 200_000


def fatal_probability() -> Column:
    """Probability of class 1; zero from a model that was fitted on class 0 alone."""
    return F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))


def _predict_spark(model, df: DataFrame, key: str, has_probability: bool) -> DataFrame:
    out = model.transform(df)
    if has_probability:
        p = fatal_probability()
        return out.select(key, (p >= 0.5).cast("int").alias("prediction"), p.alias("probability"))
    return out.select(key, F.col("prediction").cast("int").alias("prediction"),
                      F.lit(None).cast("double").alias("probability"))


def fit_spark(estimator, train: DataFrame):
    """Fits a Spark ML estimator and returns the model without its training summary.

    A summary holds the session, and scoring sends the model with its summary to the tasks. That
    fails ("Task not serializable") once the session has observed any metric. A model read back
    from storage has no summary.
    """
    model = estimator.fit(train)
    if not getattr(model, "hasSummary", False):
        return model
    path = run_folder(train.sparkSession, "fitted_model")
    model.write().save(path)
    return type(model).load(path)


@dataclass
class SparkModel:
    """A fitted Spark ML model with the uniform ``predict``."""
    name: str
    model: object
    has_probability: bool = True

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        return _predict_spark(self.model, df, key, self.has_probability)


def logistic_regression(n_train: int, c: float = 1.0):
    """L2 logistic regression: 1/2 |w|^2 + C * summed log-loss, as Spark's mean-loss form."""
    return LogisticRegression(regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                              standardization=False, maxIter=200, featuresCol="features", labelCol="label")


def linear_svm(n_train: int, c: float = 1.0):
    """Hinge loss with an L2 penalty; C = 1 in summed-loss form."""
    return LinearSVC(regParam=1.0 / (c * max(n_train, 1)), standardization=False, maxIter=100,
                     featuresCol="features", labelCol="label")


def decision_tree(seed: int = 0):
    """Gini tree grown to purity, capped at Spark's maximum depth of 30."""
    return DecisionTreeClassifier(impurity="gini", maxDepth=30, minInstancesPerNode=1, maxBins=SPLIT_BINS, seed=seed,
                                  featuresCol="features", labelCol="label")


def random_forest(train: DataFrame, trees: int = 100, seed: int = 0, to: str | None = None) -> forest.Forest:
    """Gini trees on bootstrap samples with sqrt(d) features per split, written to the folder ``to`` if given."""
    return forest.grow_forest(train, trees, SPLIT_BINS, seed, to)


def neural_net(n_features: int, seed: int = 0):
    """One hidden layer of 100 units with a softmax output (Spark's MLP has no L2 term)."""
    return MultilayerPerceptronClassifier(layers=[n_features, 100, 2], maxIter=200, seed=seed,
                                          featuresCol="features", labelCol="label")


def naive_bayes():
    return NaiveBayes(modelType="gaussian", featuresCol="features", labelCol="label")


@dataclass
class RbfSvm:
    """RBF-kernel SVM approximated by random Fourier features and a linear SVM."""
    gamma: float
    components: int = 300
    seed: int = 0
    w: np.ndarray | None = None
    b: np.ndarray | None = None
    svm: object = None

    def _project(self, df: DataFrame) -> DataFrame:
        w, b, d = self.w, self.b, self.components
        scale = math.sqrt(2.0 / d)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def rff(x: pd.Series) -> pd.Series:
            m = np.stack(x.to_numpy()).astype(float)
            z = scale * np.cos(m @ w.T + b)
            return pd.Series(list(z))

        return df.withColumn("features", array_to_vector(rff(vector_to_array("features"))))

    def fit(self, train: DataFrame, n_features: int):
        rng = np.random.default_rng(self.seed)
        self.w = rng.normal(0.0, math.sqrt(2.0 * self.gamma), size=(self.components, n_features))
        self.b = rng.uniform(0.0, 2 * math.pi, size=self.components)
        projected = self._project(train.select("features", "label")).cache()
        n = projected.count()
        try:
            self.svm = fit_spark(linear_svm(n), projected)
        finally:
            projected.unpersist()
        return self

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        return _predict_spark(self.svm, self._project(df), key, False)


@dataclass
class AdaBoost:
    """Discrete AdaBoost (SAMME, two classes) over weighted Gini stumps.

    Split candidates are up to ``bins`` approximate quantiles per feature, found once. All rounds
    run in one job: each task keeps its rows as bins with their weights, the tasks add up their weighted
    label sums per (feature, bin), and all choose the same stump of least weighted Gini impurity. More than
    ``STUMP_ROWS`` rows take several tasks, which must run at the same time. A perfect stump gets
    weight 1 and ends the boosting; a stump no better than chance ends it unused. The probability is the
    alpha-weighted share of votes for class 1.
    """
    rounds: int = 50
    bins: int = 64
    stumps: list = field(default_factory=list)
    alphas: list = field(default_factory=list)

    def fit(self, train: DataFrame, tasks: int | None = None):
        base = train.select(vector_to_array("features").alias("x"), F.col("label").cast("int").alias("y"))
        probs = [i / self.bins for i in range(1, self.bins)]
        cuts = (base.select(F.posexplode("x").alias("j", "v")).groupBy("j")
                .agg(F.percentile_approx("v", probs, 10000).alias("q"), F.max("v").alias("hi"), F.count("*").alias("n")).collect())
        if not cuts:
            return self
        thresholds = [np.unique([t for t in r["q"] if t < r["hi"]]) for r in sorted(cuts, key=lambda r: r["j"])]
        n, rounds, width = cuts[0]["n"], self.rounds, self.bins
        tasks = tasks or min(train.sparkSession.sparkContext.defaultParallelism, 1 + n // STUMP_ROWS)

        def boost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            binned, y = binned_rows(batches, thresholds)
            missed, log_s, chosen = np.zeros(len(y)), math.log(n), []
            for _ in range(rounds):
                w = np.exp(missed - log_s)
                own = np.stack([np.bincount(2 * column.astype(np.int64) + y, w, 2 * width) for column in binned])
                best = best_stump(boosting.sum_over_tasks(own.ravel(), tasks).reshape(len(binned), width, 2), thresholds)
                if best is None or best[0] >= 0.5:
                    break
                err, j, k, left, right = best
                alpha = math.log((1.0 - err) / err) if err > 0.0 else 1.0
                chosen.append((j, float(thresholds[j][k]), left, right, alpha))
                if err <= 0.0:
                    break
                missed += alpha * (np.where(binned[j] <= k, left, right) != y)
                log_s += math.log(2.0 * (1.0 - err))
            if chosen and (tasks == 1 or BarrierTaskContext.get().partitionId() == 0):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(chosen)), pa.int32()), *[pa.array(c) for c in zip(*chosen)]],
                                                 ["round", "j", "t", "left", "right", "alpha"])

        found = base.repartition(tasks).mapInArrow(boost, "round int, j long, t double, left long, right long, alpha double", barrier=tasks > 1)
        for r in sorted(found.collect(), key=lambda r: r["round"]):
            self.stumps.append((r["j"], r["t"], r["left"], r["right"]))
            self.alphas.append(r["alpha"])
        return self

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        total = sum(self.alphas) or 1.0
        out = df.select(key, vector_to_array("features").alias("_x"))
        vote = F.lit(0.0)
        for (j, t, left, right), alpha in zip(self.stumps, self.alphas):
            vote = vote + F.when(F.col("_x")[j] <= t, F.lit(left)).otherwise(F.lit(right)) * alpha
        p = vote / F.lit(total)
        return out.select(key, (p >= 0.5).cast("int").alias("prediction"), p.alias("probability"))


def binned_rows(batches: Iterator[pa.RecordBatch], thresholds: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A task's rows: per feature, how many thresholds lie below each row's value; and the labels."""
    bins, labels = [np.zeros((len(thresholds), 0), np.uint16)], [np.zeros(0, np.int64)]
    for b in batches:
        x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(thresholds))
        bins.append(np.stack([np.searchsorted(t, x[:, j], side="left") for j, t in enumerate(thresholds)]).astype(np.uint16))
        labels.append(b.column("y").to_numpy(zero_copy_only=False).astype(np.int64))
    return np.concatenate(bins, axis=1), np.concatenate(labels)


def best_stump(sums: np.ndarray, thresholds: list[np.ndarray]) -> tuple | None:
    """Least weighted-Gini split from weight sums by feature, bin and label, with its error.

    Splits leaving a side empty are skipped; ties keep the lower feature and threshold.
    Returns ``(weighted error, feature, bin, left class, right class)``.
    """
    left = np.cumsum(sums, axis=1)
    total = left[:, -1:]
    right = total - left
    lt, rt = left.sum(2), right.sum(2)
    splits = np.arange(sums.shape[1]) < np.array([len(t) for t in thresholds])[:, None]
    splits &= (lt > 0) & (rt > 0)
    if not splits.any():
        return None
    score = np.full(lt.shape, -math.inf)
    score[splits] = ((left ** 2).sum(2)[splits] / lt[splits] + (right ** 2).sum(2)[splits] / rt[splits])
    # equal splits differ by rounding; the first of them counts
    j, k = np.unravel_index(np.argmax(score >= score.max() * (1 - 1e-12)), score.shape)
    sides = int(left[j, k, 1] > left[j, k, 0]), int(right[j, k, 1] > right[j, k, 0])
    miss = left[j, k, 1 - sides[0]] + right[j, k, 1 - sides[1]]
    return float(miss / total[j].sum()), int(j), int(k), *sides


@dataclass
class KnnClassifier:
    """Majority vote of the k nearest training rows (Euclidean, ties by smaller key)."""
    k: int = 5
    key: str = "caseid"
    train: DataFrame | None = None
    approximate: bool = False

    def fit(self, train: DataFrame):
        self.train = train.select(self.key, vector_to_array("features").alias("x"), "label")
        return self

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        q = df.select(key, vector_to_array("features").alias("x"))
        search = neighbors.approx_knn_join if self.approximate else neighbors.knn_join
        nb = search(q, self.train, key, self.key, "x", "x", self.k, extra=("label",))
        p = F.aggregate(F.col("neighbors"), F.lit(0.0), lambda acc, s: acc + s["label"]) / F.size("neighbors")
        return nb.select(key, (p >= 0.5).cast("int").alias("prediction"), p.alias("probability"))
