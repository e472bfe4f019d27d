"""Forests: the same trees for any order and sharing of the rows, readable by Spark, right on separable rows."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from rxspark.ml import forest


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i, Vectors.dense([float(i * 37 % 101), i / 7.0]), float((i * 37 % 101 > 60) != (i % 11 == 0))) for i in range(400)]
    return spark.createDataFrame(data, ["caseid", "features", "label"]).cache()


def chances(model, rows):
    scored = model.transform(rows).select("caseid", vector_to_array("probability")[1].alias("p"))
    return {r.caseid: round(r.p, 9) for r in scored.collect()}


def test_forest_does_not_depend_on_row_order(rows):
    one = forest.fit_forest(rows.repartition(1), 6, 10_000)
    other = forest.fit_forest(rows.orderBy("features").repartition(5, "label", "caseid"), 6, 10_000)
    assert chances(one, rows) == chances(other, rows)


def test_large_nodes_are_split_as_small_ones(rows, monkeypatch):
    """With two features every split tries both, so only the way of counting differs."""
    whole = forest.fit_forest(rows, 4, 10_000)
    monkeypatch.setattr(forest, "TASK_ROWS", 30)
    shared = forest.fit_forest(rows, 4, 10_000)
    assert shared.totalNumNodes == whole.totalNumNodes
    assert chances(shared, rows) == chances(whole, rows)
    assert shared.featureImportances.toArray() == pytest.approx(whole.featureImportances.toArray())


def test_forest_learns_and_is_saved_as_a_spark_model(rows, tmp_path):
    model = forest.fit_forest(rows, 30, 10_000)
    model.write().save(str(tmp_path / "model"))
    again = RandomForestClassificationModel.load(str(tmp_path / "model"))
    assert chances(again, rows) == chances(model, rows)
    right = model.transform(rows).where("prediction = label").count()
    assert right > 380 and model.getNumTrees == 30


def test_tiny_and_one_sided_samples(spark):
    two = spark.createDataFrame([(1, Vectors.dense([0.0]), 0.0), (2, Vectors.dense([1.0]), 0.0)], ["caseid", "features", "label"])
    assert set(chances(forest.fit_forest(two, 20, 10_000), two).values()) == {0.0}


def test_many_values_are_cut_at_quantiles(rows):
    wide = rows.select(vector_to_array("features").alias("x"))
    assert [len(c) for c in forest.feature_cuts(wide, 10_000)] == [100, 399]
    assert all(15 <= len(c) <= 20 for c in forest.feature_cuts(wide, 20))


def test_stored_forest_scores_as_spark_does(rows, monkeypatch):
    stored = forest.grow_forest(rows, 12, 10_000)
    monkeypatch.setattr(forest, "SCORED_ROWS", 150)
    again = rows.unionByName(rows.where("caseid < 5")).unionByName(rows.where("caseid = 7").selectExpr("CAST(NULL AS BIGINT) caseid", "features", "label"))
    found = stored.predict(again, "caseid").collect()
    model = stored.spark_model()
    expected = chances(model, again)
    assert len(found) == 406
    assert all(r.probability == pytest.approx(expected[r.caseid]) and r.prediction == (r.probability >= 0.5) for r in found)
    assert stored.importances(2) == pytest.approx(model.featureImportances.toArray())


def test_scoring_does_not_send_the_forest_with_its_tasks(rows):
    """Nodes reach the tasks as stored columns, so the plan of a scored table holds no model."""
    plan = forest.grow_forest(rows, 3, 10_000).predict(rows, "caseid")._jdf.queryExecution().executedPlan().toString()
    assert "UDF" not in plan
