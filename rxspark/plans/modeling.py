"""Fatal-outcome risk modelling on the training table.

Split, features fitted on training rows only, classifiers, evaluation, oversampling,
cross-validation and the final saved model. Test rows never reach a fit: the feature
statistics, the oversampling and every model see training rows alone.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.ml import boosting, evaluate, features, models, split
from rxspark.ml import neighbors
from rxspark.ml.forest import Forest
from rxspark.ml.oversample import smote
from rxspark.operators import clean
from rxspark.plans.cohort import KEY, LABEL, NUMERIC_FEATURES, TEXT_FEATURES, training_table
from rxspark.plans.reports import latest_case_versions
from rxspark.session import run_folder, work_root

MODEL_NAMES = ("logistic_regression", "knn_classifier", "linear_svm", "rbf_svm", "gradient_boosting",
               "decision_tree", "random_forest", "neural_net", "naive_bayes", "adaboost")
#: Rows that one task passes over in a few hundredths of a second, about what starting it costs.
PART_ROWS = 5_000
PREDICTION_SCHEMA = "caseid bigint, prediction int, probability double"


def split_table(table: DataFrame, test_size: float = 0.33, seed: int = 0) -> DataFrame:
    return split.holdout_split(table, KEY, test_size, seed)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Each case's hold-out side: 'test' for a third of the cases, by a seeded hash."""
    return split_table(training_table(spark, root)).select(KEY, "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Ten shuffled folds keeping class shares."""
    return split.stratified_folds(training_table(spark, root), KEY, LABEL, 10, 4).select(KEY, "fold")


def baseline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    s = split_table(training_table(spark, root))
    rows = evaluate.baseline_accuracy(s.where("split = 'train'"), s.where("split = 'test'"), LABEL)
    return evaluate.baseline_table(spark, rows)


class Prepared:
    """Training and test rows with a fitted feature model and assembled features."""

    def __init__(self, train: DataFrame, test: DataFrame, numeric=NUMERIC_FEATURES, text=TEXT_FEATURES):
        self.stages, self.names = features.fit_feature_stages(train, numeric, text)
        self.feature_model = PipelineModel(stages=self.stages)
        self.train = self.encode(train)
        self.test = self.encode(test)
        self.n_features = len(self.names)

    def encode(self, df: DataFrame) -> DataFrame:
        return self.feature_model.transform(df).select(KEY, "features", F.col(LABEL).cast("double").alias("label"))


def prepare(spark: SparkSession, root: str) -> Prepared:
    s = split_table(training_table(spark, root))
    return Prepared(s.where("split = 'train'"), s.where("split = 'test'"))


def rbf_gamma(train: DataFrame, n_features: int) -> float:
    """gamma = 1 / (features x variance of all feature values)."""
    v = train.select(F.explode(vector_to_array("features")).alias("v")).agg(F.var_pop("v")).first()[0]
    return 1.0 / (n_features * v) if v else 1.0


def fit_boosted(trains: dict[int, DataFrame], rounds: int = 1000) -> dict[int, boosting.BoostedTrees]:
    """Boosted trees for several training sets at once; their rows are written first, as boosting reads them often."""
    spark = next(iter(trains.values())).sparkSession
    path = os.path.join(run_folder(spark, "boosting_rows"), "rows")
    rows = [t.select(F.lit(k).alias("model"), vector_to_array("features").alias("x"), "label") for k, t in trains.items()]
    reduce(DataFrame.unionByName, rows).write.parquet(path)
    return boosting.fit_boosted_trees(spark.read.parquet(path), rounds)


def fit_model(name: str, train: DataFrame, n_features: int, gbt_rounds: int = 1000, forest_trees: int = 100,
              seed: int = 0):
    """Fits the named classifier on ``features``/``label`` rows."""
    n = train.count()
    if name == "logistic_regression":
        return models.SparkModel(name, models.fit_spark(models.logistic_regression(n), train))
    if name == "linear_svm":
        return models.SparkModel(name, models.fit_spark(models.linear_svm(n), train), has_probability=False)
    if name == "gradient_boosting":
        return fit_boosted({0: train}, gbt_rounds)[0]
    if name == "decision_tree":
        return models.SparkModel(name, models.fit_spark(models.decision_tree(seed), train))
    if name == "random_forest":
        return models.random_forest(train, forest_trees, seed)
    if name == "neural_net":
        return models.SparkModel(name, models.fit_spark(models.neural_net(n_features, seed), train))
    if name == "naive_bayes":
        return models.SparkModel(name, models.fit_spark(models.naive_bayes(), train))
    if name == "rbf_svm":
        return models.RbfSvm(rbf_gamma(train, n_features), seed=seed).fit(train, n_features)
    if name == "adaboost":
        return models.AdaBoost(50).fit(train)
    if name == "knn_classifier":
        return models.KnnClassifier(5, KEY).fit(train)
    if name == "approx_knn_classifier":
        return models.KnnClassifier(5, KEY, approximate=True).fit(train)
    raise ValueError(f"unknown model {name!r}")


def predict_with(name: str):
    """A job returning test-case predictions of the named model."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        p = prepare(spark, root)
        return fit_model(name, p.train, p.n_features).predict(p.test, KEY)
    job.__name__ = name
    job.__doc__ = f"Test-case predictions (class and probability of death) of the {name.replace('_', ' ')} model."
    return job


logistic_regression = predict_with("logistic_regression")
knn_classifier = predict_with("knn_classifier")
linear_svm = predict_with("linear_svm")
rbf_svm = predict_with("rbf_svm")
gradient_boosting = predict_with("gradient_boosting")
decision_tree = predict_with("decision_tree")
random_forest = predict_with("random_forest")
neural_net = predict_with("neural_net")
naive_bayes = predict_with("naive_bayes")
adaboost = predict_with("adaboost")
approx_knn_classifier = predict_with("approx_knn_classifier")

LEADERBOARD_SCHEMA = ("model string, train_accuracy double, test_accuracy double, precision double, recall double, "
                      "f1 double, f_beta double, seconds double")


def score_model(fitted, train: DataFrame, test: DataFrame) -> tuple:
    tr = fitted.predict(train, KEY).join(train.select(KEY, "label"), KEY)
    te = fitted.predict(test, KEY).join(test.select(KEY, "label"), KEY)
    m_tr = evaluate.metrics_from_counts(evaluate.confusion_counts(tr, "label", "prediction"))
    m_te = evaluate.metrics_from_counts(evaluate.confusion_counts(te, "label", "prediction"))
    return m_tr, m_te


def cached_in_parts(rows: DataFrame) -> DataFrame:
    """Cached rows, dealt over more tasks the more there are: small files hold many rows, and fits pass over them hundreds of times."""
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PART_ROWS))
    return (rows.repartition(tasks) if tasks > 1 else rows).cache()


def leaderboard_rows(train: DataFrame, test: DataFrame, n_features: int, names: Sequence[str] = MODEL_NAMES,
                     **fit_args) -> list[tuple]:
    """Fits each model and measures train and test accuracy, class-1 metrics and time."""
    train, test = cached_in_parts(train), cached_in_parts(test)
    rows = []
    try:
        for name in names:
            t0 = time.perf_counter()
            fitted = fit_model(name, train, n_features, **fit_args)
            m_tr, m_te = score_model(fitted, train, test)
            rows.append((name, m_tr["accuracy"], m_te["accuracy"], m_te["precision"], m_te["recall"],
                         m_te["f1"], m_te["f_beta"], time.perf_counter() - t0))
    finally:
        train.unpersist()
        test.unpersist()
    return sorted(rows, key=lambda r: -r[2])


def model_leaderboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every classifier fitted on the training split, ranked by test accuracy; written as Parquet."""
    out = out or run_folder(spark, "model_leaderboard")
    p = prepare(spark, root)
    board = spark.createDataFrame(leaderboard_rows(p.train, p.test, p.n_features), LEADERBOARD_SCHEMA)
    path = os.path.join(out, "leaderboard")
    board.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy(F.col("test_accuracy").desc())


def cross_validate(table: DataFrame, names: Sequence[str] = MODEL_NAMES, k: int = 10, seed: int = 4,
                   parallel: int = 8, folds_at_once: int = 2) -> list[tuple]:
    """Stratified k-fold scores per model; features refitted on each fold's training part.

    The boosted trees of all folds are fitted together (:mod:`rxspark.ml.boosting`), before the other models.
    ``folds_at_once`` folds are encoded and cached together, and all their model fits run
    concurrently from ``parallel`` driver threads (Spark runs jobs from several threads
    side by side), the iterative models first since they take longest. Only those folds'
    rows are cached at a time, and each model's scores are kept apart from the others'.
    """
    folded = split.stratified_folds(table, KEY, LABEL, k, seed).cache()
    per_model = {n: [None] * k for n in names}
    slow_first = sorted(names, key=lambda n: n not in ("neural_net", "knn_classifier", "random_forest", "rbf_svm", "linear_svm"))

    def run(name, f, tr, te, n_features):
        fitted = boosted[f] if name == "gradient_boosting" else fit_model(name, tr, n_features)
        scored = fitted.predict(te, KEY).join(te.select(KEY, "label"), KEY)
        per_model[name][f] = evaluate.metrics_from_counts(evaluate.confusion_counts(scored, "label"))

    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            folds = list(pool.map(lambda f: Prepared(folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)), range(k)))
            boosted = fit_boosted({f: p.train for f, p in enumerate(folds)}) if "gradient_boosting" in names else {}
            for first in range(0, k, folds_at_once):
                held, jobs = [], []
                for f in range(first, min(first + folds_at_once, k)):
                    tr, te = cached_in_parts(folds[f].train), folds[f].test.cache()
                    held += [tr, te]
                    jobs += [(name, f, tr, te, folds[f].n_features) for name in slow_first]
                jobs.sort(key=lambda j: slow_first.index(j[0]))
                for fut in [pool.submit(run, *j) for j in jobs]:
                    fut.result()
                for h in held:
                    h.unpersist()
    finally:
        folded.unpersist()
    rows = []
    for name, ms in per_model.items():
        rows.append((name, len(ms), *[sum(m[x] for m in ms) / len(ms) for x in ("accuracy", "precision", "recall", "f1")]))
    return rows


def cross_validate_models(spark: SparkSession, root: str) -> DataFrame:
    rows = cross_validate(training_table(spark, root))
    return spark.createDataFrame(rows, "model string, folds int, accuracy double, precision double, recall double, f1 double")


def fixed_rows(rows: DataFrame) -> DataFrame:
    """Writes ``(key, x, label)`` rows in an order set by their values alone, and numbers them.

    Forests draw their samples by row position, so without this an equal input could give another
    forest. The number replaces the key: synthetic rows belong to no case, and predictions are
    matched to labels by it.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = os.path.join(run_folder(spark, "fitted_rows"), "rows")
    (rows.repartition(parts, KEY, "x").sortWithinPartitions(KEY, "x", "label")
     .select(F.monotonically_increasing_id().alias(KEY), array_to_vector("x").alias("features"), "label").write.parquet(path))
    return spark.read.parquet(path)


def feature_arrays(rows: DataFrame) -> DataFrame:
    return rows.select(KEY, vector_to_array("features").alias("x"), "label")


def oversampled_train(p: Prepared, seed: int = 20) -> DataFrame:
    """Training rows balanced with SMOTE in feature space (test rows untouched)."""
    return fixed_rows(smote(feature_arrays(p.train), KEY, "label", "x", 5, seed).select(KEY, "x", "label"))


def final_forest(p: Prepared, trees: int = 1000, seed: int = 0, to: str | None = None):
    """The final forest, the balanced rows it was fitted on and the seconds the fit took."""
    balanced = oversampled_train(p)
    t0 = time.perf_counter()
    forest = models.random_forest(balanced, trees, seed, to)
    return forest, balanced, time.perf_counter() - t0


def feature_importances(rf: Forest, names: Sequence[str], k: int = 20) -> list[tuple]:
    imp = rf.importances(len(names))
    pairs = sorted(((names[i], float(imp[i])) for i in range(len(names))), key=lambda t: (-t[1], t[0]))
    return [(n, v, r + 1) for r, (n, v) in enumerate(pairs[:k])]


def feature_importance(spark: SparkSession, root: str, trees: int = 1000) -> DataFrame:
    """Top-20 impurity importances of the final forest by encoded feature name."""
    p = prepare(spark, root)
    rf, _, _ = final_forest(p, trees)
    return spark.createDataFrame(feature_importances(rf, p.names), "feature string, importance double, rank int")


RUN_SCHEMA = ("run_id string, experiment string, model string, accuracy double, precision double, recall double, "
              "f1 double, tn bigint, fp bigint, fn bigint, tp bigint, model_path string")


def log_run(spark: SparkSession, runs_table: str, experiment: str, model_name: str, counts: dict, model_path: str) -> DataFrame:
    """Appends one run row (metrics follow from the confusion counts) to a Parquet runs table."""
    m = evaluate.metrics_from_counts(counts)
    row = (uuid.uuid4().hex, experiment, model_name, m["accuracy"], m["precision"], m["recall"], m["f1"],
           counts["tn"], counts["fp"], counts["fn"], counts["tp"], model_path)
    df = spark.createDataFrame([row], RUN_SCHEMA)
    df.write.mode("append").parquet(runs_table)
    return df


def final_stages(model_path: str) -> tuple[str, str]:
    """Where a saved final model keeps its feature stages and its forest."""
    return os.path.join(model_path, "stages", "0_features"), os.path.join(model_path, "stages", "1_forest")


def train_final(spark: SparkSession, root: str, out: str, trees: int = 1000):
    """Fits and saves the final pipeline (feature stages and forest); returns pieces.

    ``PipelineModel.load`` reads it. The forest is grown into its place there, as Spark would write it node by node.
    """
    p = prepare(spark, root)
    model_path = os.path.join(out, "final_model")
    feature_path, forest_path = final_stages(model_path)
    rf, balanced, seconds = final_forest(p, trees, to=forest_path)
    p.feature_model.write().overwrite().save(feature_path)
    described = {"class": "org.apache.spark.ml.PipelineModel", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                 "uid": f"PipelineModel_{uuid.uuid4().hex[:12]}", "paramMap": {"stageUids": ["features", "forest"]}, "defaultParamMap": {}}
    spark.createDataFrame([(json.dumps(described),)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(model_path, "metadata"))
    return p, rf, balanced, model_path, seconds


def runs_table(spark: SparkSession) -> str:
    """The one table that collects the runs of all training jobs."""
    return os.path.join(work_root(spark), "model_runs")


def log_model_run(spark: SparkSession, root: str, out: str | None = None, trees: int = 1000) -> DataFrame:
    """Fits the final model, saves it with its feature stages and logs the run in :func:`runs_table`."""
    out = out or run_folder(spark, "log_model_run")
    p, rf, _, model_path, _ = train_final(spark, root, out, trees)
    scored = rf.predict(p.test, KEY).join(p.test.select(KEY, "label"), KEY)
    counts = evaluate.confusion_counts(scored, "label")
    return log_run(spark, runs_table(spark), "fatal_outcome", "final_random_forest", counts, model_path)


def score_with(model_path: str, table: DataFrame, spark: SparkSession) -> DataFrame:
    """Scores rows with a saved pipeline: class and probability of death per case."""
    feature_path, forest_path = final_stages(model_path)
    return Forest(spark, forest_path).predict(PipelineModel.load(feature_path).transform(table), KEY)


def score_cases(spark: SparkSession, root: str, out: str | None = None, trees: int = 1000) -> DataFrame:
    """Every training-table case scored by the saved final model, reloaded from storage."""
    out = out or run_folder(spark, "score_cases")
    model_path = train_final(spark, root, out, trees)[3]
    return score_with(model_path, training_table(spark, root), spark)


def train_risk_model(spark: SparkSession, root: str, out: str | None = None, trees: int = 1000,
                     names: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Whole modelling job; returns the leaderboard with the final forest.

    Writes the feature table, the leaderboard, the final model, its confusion matrix,
    classification report, precision-recall curve, feature importances and the run row.
    """
    out = out or run_folder(spark, "train_risk_model")
    p, rf, balanced, model_path, fit_seconds = train_final(spark, root, out, trees)
    p.train.unionByName(p.test).write.mode("overwrite").parquet(os.path.join(out, "feature_table"))
    rows = leaderboard_rows(balanced, p.test, p.n_features, names)
    t0 = time.perf_counter()
    m_tr, m_te = score_model(rf, balanced, p.test)
    rows.append(("final_random_forest", m_tr["accuracy"], m_te["accuracy"], m_te["precision"], m_te["recall"],
                 m_te["f1"], m_te["f_beta"], fit_seconds + time.perf_counter() - t0))
    scored = rf.predict(p.test, KEY).join(p.test.select(KEY, "label"), KEY).cache()
    evaluate.confusion_matrix(scored, "label").write.mode("overwrite").parquet(os.path.join(out, "confusion_matrix"))
    evaluate.classification_report(scored, "label").write.mode("overwrite").parquet(os.path.join(out, "classification_report"))
    evaluate.pr_curve(scored, "label", "probability").write.mode("overwrite").parquet(os.path.join(out, "pr_curve"))
    spark.createDataFrame(feature_importances(rf, p.names), "feature string, importance double, rank int") \
        .write.mode("overwrite").parquet(os.path.join(out, "feature_importance"))
    log_run(spark, runs_table(spark), "fatal_outcome", "final_random_forest",
            evaluate.confusion_counts(scored, "label"), model_path)
    scored.unpersist()
    board = spark.createDataFrame(sorted(rows, key=lambda r: -r[2]), LEADERBOARD_SCHEMA)
    path = os.path.join(out, "leaderboard")
    board.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BACKTEST_SCHEMA = "year int, quarter int, train_cases bigint, accuracy double, precision double, recall double, roc_auc double"


def backtest(cases: DataFrame, out: str, trees: int = 1000, at_once: int = 4) -> DataFrame:
    """Scores every quarter's cases with a forest fitted on the cases of earlier quarters only.

    ``cases`` are training-table rows with ``year`` and ``quarter``. Features, balancing and forest are
    fitted anew for each quarter; with a single fatal or non-fatal earlier case there is no neighbour to
    balance with, and the rows are used as they are. A quarter whose earlier cases lack a label gives
    no rows. ``at_once`` quarters are fitted side by side, those with the most earlier cases first.
    Writes ``scores`` and, per quarter, ``metrics`` under ``out`` and returns the scores.
    """
    spark = cases.sparkSession
    period = F.struct("year", "quarter")
    counts = {(r["year"], r["quarter"]): (r["n"], r["fatal"]) for r in
              cases.groupBy("year", "quarter").agg(F.count("*").alias("n"), F.sum(LABEL).alias("fatal")).collect()}
    scores, n, fatal = os.path.join(out, "scores"), 0, 0
    schema = f"{KEY} bigint, year int, quarter int, train_cases bigint, {LABEL} int, probability double"
    spark.createDataFrame([], schema).write.parquet(scores)
    writing = Lock()

    def score_quarter(year: int, quarter: int, n: int, fatal: int, both_labels: bool) -> tuple:
        now = F.struct(F.lit(year).alias("year"), F.lit(quarter).alias("quarter"))
        p = Prepared(cases.where(period < now), cases.where(period == now))
        rows = oversampled_train(p) if min(fatal, n - fatal) > 1 else fixed_rows(feature_arrays(p.train))
        scored = models.random_forest(rows, trees).predict(p.test, KEY).join(p.test.select(KEY, "label"), KEY).cache()
        with writing:  # appends to one folder would remove each other's unfinished files
            scored.select(KEY, F.lit(year).alias("year"), F.lit(quarter).alias("quarter"),
                          F.lit(n).cast("bigint").alias("train_cases"), F.col("label").cast("int").alias(LABEL),
                          "probability").write.mode("append").parquet(scores)
        m = evaluate.metrics_from_counts(evaluate.confusion_counts(scored, "label"))
        auc = evaluate.roc_auc(scored, "label", "probability") if both_labels else None
        scored.unpersist()
        return year, quarter, n, m["accuracy"], m["precision"], m["recall"], auc

    quarters = []
    for (year, quarter), (new, new_fatal) in sorted(counts.items()):
        if 0 < fatal < n:
            quarters.append((year, quarter, n, fatal, 0 < new_fatal < new))
        n, fatal = n + new, fatal + new_fatal
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        metrics = list(pool.map(lambda q: score_quarter(*q), reversed(quarters)))[::-1]
    spark.createDataFrame(metrics, BACKTEST_SCHEMA).write.parquet(os.path.join(out, "metrics"))
    return spark.read.schema(schema).parquet(scores)


def backtest_risk_model(spark: SparkSession, root: str, out: str | None = None, trees: int = 1000) -> DataFrame:
    """How the fatal-outcome model holds up over time: each quarter predicted from earlier quarters."""
    received = latest_case_versions(spark, root).groupBy(KEY).agg(F.min("fda_dt").alias("_first"))
    month = F.floor(F.col("_first") / 100).cast("int") % 100
    cases = (training_table(spark, root).join(received, KEY)
             .withColumn("year", F.floor(F.col("_first") / 10000).cast("int"))
             .withColumn("quarter", F.ceil(month / 3).cast("int")).drop("_first"))
    out = out or run_folder(spark, "backtest_risk_model")
    path = os.path.join(out, "cases")
    cases.write.parquet(path)
    return backtest(spark.read.parquet(path), out, trees)


def smote_oversample(spark: SparkSession, root: str, k: int = 5, seed: int = 20) -> DataFrame:
    """Complete training rows plus synthetic fatal cases until both labels are equal."""
    t = training_table(spark, root).dropna(subset=list(NUMERIC_FEATURES))
    arr = t.select(KEY, F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]).alias("x"), LABEL)
    bal = smote(arr, KEY, LABEL, "x", k, seed)
    return bal.select(KEY, "synthetic", *[F.col("x")[i].alias(c) for i, c in enumerate(NUMERIC_FEATURES)], LABEL)


def impute_knn_of(table: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, k: int = 5,
                  approximate: bool = False) -> DataFrame:
    """Fills each missing value with the mean of its k nearest donors that have it.

    Features are scaled to [0, 1] over the input for the distance; donors are ranked by
    the NaN-aware distance of :func:`rxspark.ml.neighbors.impute_neighbors`. A value with
    no donor takes the column mean.
    """
    cols = list(cols)
    rng = clean.min_max(table, cols)
    scaled = table.select(KEY, *cols, F.array(*[
        F.coalesce(clean.min_max_expr(c, *rng[c]), F.lit(float("nan"))) for c in cols]).alias("_s"))
    search = neighbors.approx_impute_neighbors if approximate else neighbors.impute_neighbors
    donors = search(scaled, KEY, "_s", k)
    vals = table.select(F.col(KEY).alias("_dk"), F.array(*[F.col(c).cast("double") for c in cols]).alias("_v"))
    exploded = donors.select(KEY, "f", F.explode("donors").alias("d")).select(KEY, "f", F.col("d.key").alias("_dk"))
    filled = (exploded.join(vals, "_dk")
              .select(KEY, "f", F.element_at("_v", F.col("f") + 1).alias("v"))
              .groupBy(KEY).pivot("f", list(range(len(cols)))).agg(F.avg("v")))
    means = table.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    out = table.select(KEY, *cols).join(filled, KEY, "left")
    return out.select(KEY, *[F.coalesce(F.col(c), F.col(f"`{i}`"), F.lit(means[c])).alias(c)
                             for i, c in enumerate(cols)])


def impute_knn(spark: SparkSession, root: str) -> DataFrame:
    return impute_knn_of(training_table(spark, root))


def approx_impute_knn(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-neighbour imputation with donors from projection blocks (linear work)."""
    return impute_knn_of(training_table(spark, root), approximate=True)
