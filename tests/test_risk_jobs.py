"""Model scoring in a used session, figures of the leaderboard, backtests and untrained deskewing."""

from __future__ import annotations

import math
import os
from threading import Barrier

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rxspark.operators import clean
from rxspark.operators.relational import rows_with_nulls
from rxspark.plans import modeling


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i, Vectors.dense([float(i % 7), i / 3.0]), float(i % 5 == 0)) for i in range(60)]
    return spark.createDataFrame(data, ["caseid", "features", "label"])


@pytest.mark.parametrize("name", ["logistic_regression", "linear_svm", "rbf_svm", "random_forest", "neural_net",
                                  "gradient_boosting", "decision_tree", "naive_bayes"])
def test_models_score_after_the_session_observed_a_metric(spark, rows, name):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    fitted = modeling.fit_model(name, rows, 2, gbt_rounds=2, forest_trees=3)
    assert fitted.predict(rows, "caseid").where("prediction in (0, 1)").count() == 60


def test_trees_split_between_any_two_values(spark):
    data = [(i, Vectors.dense([float(i)]), float(i in (5, 77, 151, 222, 290))) for i in range(300)]
    table = spark.createDataFrame(data, ["caseid", "features", "label"])
    fitted = modeling.fit_model("decision_tree", table, 1)
    assert modeling.score_model(fitted, table, table)[0]["accuracy"] == 1.0


def test_cross_validation_means(spark, medium):
    """Ten folds of a thousand rounds each."""
    table = modeling.training_table(spark, medium)
    (row,) = modeling.cross_validate(table, ["gradient_boosting"])
    assert row[:2] == ("gradient_boosting", 10) and 0.5 < row[2] <= 1


def test_balanced_rows_are_scored_once_each(spark, medium):
    p = modeling.prepare(spark, medium)
    balanced = modeling.oversampled_train(p)
    n = balanced.count()
    assert balanced.select("caseid").distinct().count() == n
    labels = {r["label"]: r["count"] for r in balanced.groupBy("label").count().collect()}
    assert len(set(labels.values())) == 1
    for name in ("decision_tree", "knn_classifier"):
        fitted = modeling.fit_model(name, balanced, p.n_features)
        predicted = {r["caseid"]: r["prediction"] for r in fitted.predict(balanced, "caseid").collect()}
        right = sum(predicted[r["caseid"]] == r["label"] for r in balanced.collect())
        assert len(predicted) == n
        assert modeling.score_model(fitted, balanced, p.test)[0]["accuracy"] == pytest.approx(right / n)


def test_backtest_never_looks_ahead(spark, tmp_path):
    def cases(future_label):
        data = [(i, "maker", float(20 + i % 50), "F", 150.0, "US", "PREDNISONE", "Oral", "U", "U", float(i % 9),
                 int(i % 3 == 0) if i < 60 else future_label, 2020, 1 + i // 30) for i in range(90)]
        names = "caseid mfr_sndr age_in_yrs sex wt_in_lbs occr_country drugname route dechal rechal dose_amt outc_cod_DE year quarter"
        return spark.createDataFrame(data, names.split()).withColumns(
            {c: F.col(c).cast("int") for c in ("outc_cod_DE", "year", "quarter")}).repartition(1).sortWithinPartitions("caseid")
    scored = []
    for label in (0, 1):
        out = os.path.join(tmp_path, str(label))
        scored.append({r.caseid: (r.quarter, r.train_cases, r.probability) for r in modeling.backtest(cases(label), out, 5).collect()})
        assert spark.read.parquet(os.path.join(out, "metrics")).count() == 2
    assert scored[0] == scored[1]
    assert {v[:2] for v in scored[0].values()} == {(2, 30), (3, 60)} and len(scored[0]) == 60


def test_quarters_are_fitted_side_by_side(spark, tmp_path, monkeypatch):
    """Each fit waits for the other one, so fits in turn would end in a broken barrier."""
    both, fit = Barrier(2, timeout=120), modeling.models.random_forest
    monkeypatch.setattr(modeling.models, "random_forest", lambda *a: (both.wait(), fit(*a))[1])
    data = [(i, "maker", float(20 + i % 9), "F", 150.0, "US", "PREDNISONE", "Oral", "U", "U", 1.0, int(i % 3 == 0), 2020, 1 + i // 10) for i in range(30)]
    cases = spark.createDataFrame(data, "caseid bigint, mfr_sndr string, age_in_yrs double, sex string, wt_in_lbs double, occr_country string, "
                                  "drugname string, route string, dechal string, rechal string, dose_amt double, outc_cod_DE int, year int, quarter int")
    scored = modeling.backtest(cases, str(tmp_path / "out"), 3).collect()
    assert sorted((r.caseid, r.quarter, r.train_cases) for r in scored) == [(i, 1 + i // 10, i // 10 * 10) for i in range(10, 30)]


def test_deskew_by_log_or_power(spark):
    right = [0.0] + [1.0] * 20 + [50.0]
    df = spark.createDataFrame([(i, v, -v, float(i)) for i, v in enumerate(right)] + [(99, None, 1.0, 1.0)],
                               "caseid bigint, long_right double, long_left double, even double")
    got = {(r.caseid, r.column_name): (r.transform, r.value)
           for r in clean.deskew_by_log_or_power(df, "caseid", ["long_right", "long_left", "even"]).collect()}
    assert {c for _, c in got} == {"long_right", "long_left"} and len(got) == 46
    assert got[(99, "long_right")] == ("log", None)
    assert got[(21, "long_right")] == ("log", pytest.approx(math.log(50.01)))
    assert got[(0, "long_left")] == ("power", pytest.approx(50.01 ** 10))


def test_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None, None), (2, 5, None), (3, 5, 6)], "id int, a int, b int")
    assert [r.id for r in rows_with_nulls(df, ["a"]).collect()] == [1]
    assert sorted(r.id for r in rows_with_nulls(df, ["a", "b"]).collect()) == [1, 2]
