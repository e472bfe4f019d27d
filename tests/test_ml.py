"""Neighbour search, oversampling, splits and folds against brute force on invented rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rxspark.ml import neighbors, split
from rxspark.plans.modeling import impute_knn_of


def points(spark, n=60, d=3, seed=0, dup=True):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 4, size=(n, d)).astype(float)
    if dup:
        x[5] = x[6]
    rows = [(int(i), [float(v) for v in x[i]], int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "k long, x array<double>, y int"), x


def brute_knn(qx, cx, ck, k, self_key=None):
    d = np.sqrt(((cx - qx) ** 2).sum(axis=1))
    order = sorted((d[j], ck[j]) for j in range(len(ck)) if ck[j] != self_key)
    return order[:k]


def test_knn_join_matches_brute_force_with_ties(spark):
    df, x = points(spark)
    got = {r.k: [(n.dist, n.key) for n in r.neighbors]
           for r in neighbors.knn_join(df, df, "k", "k", "x", "x", 5, exclude_self=True, rows_per_block=16).collect()}
    keys = np.arange(len(x))
    for i in range(len(x)):
        want = brute_knn(x[i], x, keys, 5, self_key=i)
        assert [(round(a, 9), b) for a, b in got[i]] == [(round(a, 9), b) for a, b in want]


def test_knn_join_visits_few_blocks_of_grouped_points_and_stays_exact(spark):
    rng = np.random.default_rng(8)
    centres = rng.uniform(0, 100, size=(40, 3))
    x = centres[np.arange(1200) % 40] + rng.normal(0, 0.5, size=(1200, 3))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "k long, x array<double>")
    got = {r.k: [n.key for n in r.neighbors]
           for r in neighbors.knn_join(df, df, "k", "k", "x", "x", 5, exclude_self=True, rows_per_block=60).collect()}
    distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.fill_diagonal(distance, np.inf)
    assert got == {i: np.argsort(row)[:5].tolist() for i, row in enumerate(distance)}

    points = df.selectExpr("0L as _search", "k as _ck", "x as _cx")
    trees = neighbors._grow_trees(points, "_cx", 60, 10_000)
    placed = neighbors._in_blocks(points, trees, "_cx", False)
    reach = np.sort(distance, axis=1)[:, 4]
    bounds = spark.createDataFrame(list(enumerate(reach.tolist())), "_ck long, _reach double")
    boxes = neighbors.bounding_boxes(placed)
    visits = neighbors.blocks_in_reach(placed.join(bounds, "_ck").withColumnRenamed("_cx", "_qx"), boxes).count()
    assert len(boxes[0][0]) >= 16
    assert visits < 0.1 * len(x) * len(boxes[0][0])


def test_impute_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 40
    vals = rng.integers(1, 20, size=(n, 3)).astype(float)
    mask = rng.random((n, 3)) < 0.2
    mask[0] = [True, True, False]
    rows = [(i + 100, *[None if mask[i, j] else float(vals[i, j]) for j in range(3)]) for i in range(n)]
    df = spark.createDataFrame(rows, "caseid long, a double, b double, c double")
    got = {r.caseid: (r.a, r.b, r.c) for r in impute_knn_of(df, ["a", "b", "c"], 5).collect()}
    arr = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows])
    lo, hi = np.nanmin(arr, axis=0), np.nanmax(arr, axis=0)
    scaled = (arr - lo) / np.where(hi > lo, hi - lo, 1)
    means = np.nanmean(arr, axis=0)
    for i in range(n):
        for f in range(3):
            if not np.isnan(arr[i, f]):
                assert got[rows[i][0]][f] == arr[i, f]
                continue
            cands = []
            for j in range(n):
                if j == i or np.isnan(arr[j, f]):
                    continue
                both = ~np.isnan(scaled[i]) & ~np.isnan(scaled[j])
                m = both.sum()
                if m == 0:
                    continue
                d = math.sqrt(3 / m * ((scaled[i][both] - scaled[j][both]) ** 2).sum())
                cands.append((d, rows[j][0], arr[j, f]))
            cands.sort()
            want = np.mean([c[2] for c in cands[:5]]) if cands else means[f]
            assert math.isclose(got[rows[i][0]][f], want, rel_tol=1e-12)


def test_stratified_folds_balanced_and_stable(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    folds = split.stratified_folds(df, "k", "y", 10, 4)
    sizes = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        s = [r["count"] for r in sizes if r.y == y]
        assert len(s) == 10 and max(s) - min(s) <= 1
    a = {r.k: r.fold for r in folds.collect()}
    b = {r.k: r.fold for r in split.stratified_folds(df.repartition(3), "k", "y", 10, 4).collect()}
    assert a == b


def test_holdout_share_and_determinism(spark):
    df = spark.range(3000).select(F.col("id").alias("caseid"))
    s = split.holdout_split(df, "caseid", 0.33, 0)
    share = s.where("split = 'test'").count() / 3000
    assert abs(share - 0.33) < 0.02
    again = split.holdout_split(df.repartition(5), "caseid", 0.33, 0)
    assert sorted(s.collect()) == sorted(again.collect())


def test_approx_knn_recall_with_small_blocks(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    df = spark.createDataFrame([(int(i), [float(v) for v in x[i]]) for i in range(len(x))], "k long, x array<double>")
    exact = {r.k: {n.key for n in r.neighbors} for r in neighbors.knn_join(df, df, "k", "k", "x", "x", 5, exclude_self=True).collect()}
    approx = {r.k: {n.key for n in r.neighbors}
              for r in neighbors.approx_knn_join(df, df, "k", "k", "x", "x", 5, exclude_self=True, rows_per_block=40).collect()}
    recall = sum(len(exact[k] & approx.get(k, set())) for k in exact) / (5 * len(exact))
    assert recall >= 0.9


def test_approx_search_agrees_over_many_blocks(spark):
    """Rows with missing values get the exact donors, and rows with many equal one-hot features the exact class."""
    rng = np.random.default_rng(0)
    n = 3000
    x = np.column_stack([rng.integers(0, 90, n) / 90, np.round(rng.normal(0.5, 0.12, n), 2), rng.integers(0, 50, n) / 50])
    x[rng.random((n, 3)) < 0.2] = np.nan
    x[:600] = [0.5, 0.5, np.nan]
    df = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)], "k long, x array<double>")

    def filled(donors):
        return {(r.k, r.f): np.mean([x[d.key, r.f] for d in r.donors]) for r in donors.collect()}

    exact = filled(neighbors.impute_neighbors(df, "k", "x"))
    approx = filled(neighbors.approx_impute_neighbors(df, "k", "x", rows_per_block=100))
    assert exact.keys() == approx.keys()
    assert np.mean([abs(exact[c] - approx[c]) < 1e-9 for c in exact]) >= 0.9

    hot = np.column_stack([np.eye(8)[rng.integers(0, 8, n)], np.eye(5)[rng.integers(0, 5, n)], rng.integers(0, 30, n) / 30])
    label = (hot[:, 0] + hot[:, 8] + hot[:, -1] + rng.normal(0, 0.2, n) > 0.8) * 1.0
    df = spark.createDataFrame([(i, [float(v) for v in r], float(y)) for i, (r, y) in enumerate(zip(hot, label))],
                               "k long, x array<double>, y double")
    asked, known = df.where("k % 4 = 0").select("k", "x"), df.where("k % 4 > 0")

    def voted(found):
        return {r.k: sum(m.y for m in r.neighbors) > 2.5 for r in found.collect()}

    exact = voted(neighbors.knn_join(asked, known, "k", "k", "x", "x", 5, ("y",)))
    approx = voted(neighbors.approx_knn_join(asked, known, "k", "k", "x", "x", 5, ("y",), rows_per_block=75))
    assert exact.keys() == approx.keys()
    assert np.mean([exact[c] == approx[c] for c in exact]) >= 0.9


def brute_adaboost(x, y, rounds):
    """SAMME with exhaustive weighted-Gini stumps (x <= a distinct value), lowest feature and value on ties."""
    n, d = x.shape
    w = np.full(n, 1.0 / n)
    stumps = []
    for _ in range(rounds):
        best, best_score = None, -math.inf
        for j in range(d):
            for t in np.unique(x[:, j])[:-1]:
                left = x[:, j] <= t
                parts = []
                for side in (left, ~left):
                    w1, wt = w[side & (y == 1)].sum(), w[side].sum()
                    parts.append((wt - w1, w1, wt))
                score = sum((a * a + b * b) / c for a, b, c in parts)
                if score > best_score * (1 + 1e-12) + 1e-300:
                    best, best_score = (j, t, int(parts[0][1] > parts[0][0]), int(parts[1][1] > parts[1][0])), score
        j, t, lc, rc = best
        pred = np.where(x[:, j] <= t, lc, rc)
        err = w[pred != y].sum() / w.sum()
        if err >= 0.5:
            break
        if err <= 0:
            stumps.append((best, 1.0))
            break
        alpha = math.log((1 - err) / err)
        stumps.append((best, alpha))
        w = w * np.exp(alpha * (pred != y))
        w = w / w.sum()
    vote = sum(a * np.where(x[:, j] <= t, lc, rc) for (j, t, lc, rc), a in stumps)
    return vote / sum(a for _, a in stumps)


def test_adaboost_matches_exhaustive_stumps(spark):
    from pyspark.ml.functions import array_to_vector

    from rxspark.ml.models import AdaBoost

    rng = np.random.default_rng(3)
    n = 240
    x = rng.integers(0, 4, size=(n, 3)).astype(float)
    noise = rng.random(n) < 0.2
    y = (((x[:, 0] >= 2) & (x[:, 1] <= 1)) | (x[:, 2] == 3)).astype(int)
    y = np.where(noise, 1 - y, y)
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, x array<double>, label double") \
        .select("k", array_to_vector("x").alias("features"), "label")
    got = {r.k: r.probability for r in AdaBoost(12).fit(df).predict(df, "k").collect()}
    want = brute_adaboost(x, y, 12)
    assert max(abs(got[i] - want[i]) for i in range(n)) < 1e-9


def test_adaboost_rounds_share_a_few_jobs_and_any_number_of_tasks(spark):
    from pyspark.ml.functions import array_to_vector

    from rxspark.ml.models import AdaBoost

    rng = np.random.default_rng(4)
    x = rng.integers(0, 9, size=(300, 3)).astype(float)
    y = np.where(rng.random(300) < 0.2, 1 - (x[:, 0] > x[:, 1]), x[:, 0] > x[:, 1])
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, label double") \
        .select(array_to_vector("x").alias("features"), "label")
    spark.sparkContext.setJobGroup("adaboost", "")
    one = AdaBoost(30).fit(df)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("adaboost")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    three = AdaBoost(30).fit(df, tasks=3)
    assert len(one.stumps) == 30 and 0 < len(jobs) < 10
    assert three.stumps == one.stumps and np.allclose(three.alphas, one.alphas)


def test_rows_of_one_small_file_are_fitted_by_several_tasks(spark, tmp_path, monkeypatch):
    from rxspark.plans import modeling

    monkeypatch.setattr(modeling, "PART_ROWS", 100)
    spark.range(250).coalesce(1).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    parts = modeling.cached_in_parts(rows)
    assert parts.rdd.getNumPartitions() == 3 and sorted(r.id for r in parts.collect()) == list(range(250))
    assert modeling.cached_in_parts(rows.where("id < 90")).rdd.getNumPartitions() == 1
