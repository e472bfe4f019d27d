"""Random forests whose trees grow beside each other, each part of a tree on the rows that reach it.

Spark's own forest counts every node's rows by feature value, so deep trees on features with thousands of
values cost far more than their rows. Here a node costs only the rows in it: they are sorted once per
feature tried. Nodes with more than ``TASK_ROWS`` rows are split by counts added up over all tasks; below
them, each branch is grown to its leaves by the task that receives its rows. The trees are stored as an ordinary
``RandomForestClassificationModel`` and scored where they lie: Spark's model sends all its nodes, object by object,
with every job that scores, which takes longer than growing them.
"""

from __future__ import annotations

import json
import math
import os
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.session import run_folder

MAX_DEPTH = 30
#: Most rows that one task grows a branch from.
TASK_ROWS = 200_000
#: Most rows, and about as many nodes, that one task scores together.
SCORED_ROWS, SCORED_NODES = 100_000, 2_000_000
#: Bits that hold a feature's bin, and a row's weight with its label, in a sort key.
BIN_BITS, ROW_BITS = 14, 5
#: Chances of being drawn up to 0, 1, 2... times into a bootstrap sample.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
NODE_SCHEMA = ("tree int, branch int, id int, feature int, threshold double, left int, negative double, positive double, gain double")


def feature_cuts(rows: DataFrame, most: int) -> list[np.ndarray]:
    """Per feature, the values half-way between neighbouring values, or between ``most`` quantiles if it has more values."""
    values = rows.select(F.posexplode("x").alias("j", "v"))
    different = {r.j: r.n for r in values.distinct().groupBy("j").agg(F.count("v").alias("n")).collect()}
    few, many = [j for j, n in different.items() if n <= most], [j for j, n in different.items() if n > most]
    found = values.where(F.col("j").isin(few)).groupBy("j").agg(F.collect_set("v").alias("q")).collect()
    if many:
        shares = [i / most for i in range(most + 1)]
        found += values.where(F.col("j").isin(many)).groupBy("j").agg(F.percentile_approx("v", shares, 10 * most).alias("q")).collect()
    points = [np.unique(r.q) for r in sorted(found, key=lambda r: r.j)]
    return [(q[1:] + q[:-1]) / 2 for q in points]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def times_drawn(row: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is in the tree's bootstrap sample; depends on the row's hash alone."""
    salt = mixed(np.array([seed * 1_000_003 + tree + 1], np.uint64))
    return np.searchsorted(DRAWN[:-1], (mixed(row + salt) >> np.uint64(11)) / 2.0 ** 53, side="right")


def tried_features(seed: list[int], nodes: int, features: int) -> np.ndarray:
    """For each node, sqrt(features) different features in ascending order."""
    n = math.ceil(math.sqrt(features))
    return np.sort(np.argpartition(np.random.default_rng(seed).random((nodes, features)), n - 1, axis=1)[:, :n], axis=1)


def split_gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Decrease of Gini impurity; ``left`` and ``total`` hold the negative and positive rows."""
    right = total - left
    n = total.sum(0)
    return ((left ** 2).sum(0) / left.sum(0) + (right ** 2).sum(0) / right.sum(0) - (total ** 2).sum(0) / n) / n


def best_splits(node: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Position of each node's best candidate, the first of equal ones; candidates come in node order."""
    if not len(node):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(node, prepend=-1))
    top = np.repeat(np.maximum.reduceat(gain, first), np.diff(np.append(first, len(node))))
    good = np.flatnonzero((gain >= top - 1e-12) & (top > 1e-12))
    return good[np.unique(node[good], return_index=True)[1]]


def grow_branch(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, seed: list[int], depth: int) -> dict[str, np.ndarray]:
    """Grows a branch to pure leaves, level by level. Its nodes are numbered so; a right child follows its left one."""
    levels, row, node, nodes, made = [], np.arange(len(label)), np.zeros(len(label), np.int64), 1, 1
    while nodes:
        w, y = weight[row], label[row]
        total = np.stack([np.bincount(node, w * (1 - y), nodes), np.bincount(node, w * y, nodes)])
        level = {"feature": np.full(nodes, -1), "bin": np.full(nodes, -1), "left": np.full(nodes, -1), "negative": total[0],
                 "positive": total[1], "gain": np.full(nodes, -1.0)}
        levels.append(level)
        mixed_node = (total > 0).all(0)
        if depth >= MAX_DEPTH or not mixed_node.any():
            break
        keep = mixed_node[node]
        row, node, w, y = row[keep], node[keep], w[keep], y[keep]
        tried = tried_features([*seed, depth], nodes, bins.shape[1])
        n = tried.shape[1]
        place = node[:, None] * n + np.arange(n)
        key = (((place << BIN_BITS) | bins[row[:, None], tried[node]]) << ROW_BITS | (2 * w + y)[:, None]).ravel()
        key.sort()
        w, y, value = (key & (1 << ROW_BITS) - 1) >> 1, key & 1, key >> ROW_BITS
        place = value >> BIN_BITS
        running = np.stack([np.cumsum(w * (1 - y)), np.cumsum(w * y)]).astype(float)
        begin = np.flatnonzero(np.diff(place, prepend=-1))
        before = np.zeros((2, nodes * n))
        before[:, place[begin]] = np.where(begin > 0, running[:, begin - 1], 0)
        at = np.flatnonzero((value[1:] != value[:-1]) & (place[1:] == place[:-1]))
        owner = place[at] // n
        gain = split_gain(running[:, at] - before[:, place[at]], total[:, owner])
        best = best_splits(owner, gain)
        if not len(best):
            break
        parent, at, gain = owner[best], at[best], gain[best]
        level["feature"][parent] = tried[parent, place[at] % n]
        level["bin"][parent] = value[at] & (1 << BIN_BITS) - 1
        level["gain"][parent] = gain
        level["left"][parent] = made + 2 * np.arange(len(parent))
        keep = level["left"][node] >= 0
        row, node = row[keep], node[keep]
        node = level["left"][node] - made + (bins[row, level["feature"][node]] > level["bin"][node])
        nodes, depth = 2 * len(parent), depth + 1
        made += nodes
    return {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}


@dataclass
class Crown:
    """The upper nodes of one tree, whose rows are too many for one task. A node is split, a leaf, or begins a branch."""

    feature: list[int] = field(default_factory=lambda: [-1])
    bin: list[int] = field(default_factory=lambda: [-1])
    left: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    total: list[tuple[float, float]] = field(default_factory=lambda: [(0.0, 0.0)])
    gain: list[float] = field(default_factory=lambda: [-1.0])
    open: set[int] = field(default_factory=set)
    leaves: set[int] = field(default_factory=set)

    def reached(self, bins: np.ndarray) -> np.ndarray:
        feature, cut, left = np.array(self.feature), np.array(self.bin), np.array(self.left)
        node = np.zeros(len(bins), np.int64)
        while len(row := np.flatnonzero(left[node] >= 0)):
            at = node[row]
            node[row] = left[at] + (bins[row, feature[at]] > cut[at])
        return node

    def split(self, node: int, feature: int, cut: int, gain: float, left: tuple, total: tuple) -> None:
        self.feature[node], self.bin[node], self.left[node], self.gain[node] = feature, cut, len(self.left), gain
        self.total[node] = total
        for side in (left, (total[0] - left[0], total[1] - left[1])):
            child = len(self.left)
            if min(side) == 0 or self.depth[node] + 1 >= MAX_DEPTH:
                self.leaves.add(child)
            elif sum(side) > TASK_ROWS:
                self.open.add(child)
            for column, value in ((self.feature, -1), (self.bin, -1), (self.left, -1), (self.depth, self.depth[node] + 1),
                                  (self.total, side), (self.gain, -1.0)):
                column.append(value)


def task_rows(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A task's rows: bins of their features, labels and hashes."""
    bins, labels, rows = [np.zeros((0, len(cuts)), np.uint16)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for b in batches:
        x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
        bins.append(np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1).astype(np.uint16))
        labels.append(b.column("label").to_numpy(zero_copy_only=False).astype(np.int64))
        rows.append(b.column("row").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
    return np.concatenate(bins), np.concatenate(labels), np.concatenate(rows)


def grow_crowns(rows: DataFrame, cuts: list[np.ndarray], crowns: list[Crown], seed: int) -> None:
    """Splits all nodes with more than ``TASK_ROWS`` rows, a level of every tree per job; only the chosen splits are collected."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, label, row = task_rows(batches, cuts)
        for tree, crown in enumerate(crowns):
            if not crown.open:
                continue
            weight, reached = times_drawn(row, seed, tree), crown.reached(bins)
            found = []
            for node in sorted(crown.open):
                mine = np.flatnonzero(reached == node)
                for f in tried_features([seed, tree, node], 1, len(cuts))[0]:
                    counts = np.bincount(2 * bins[mine, f].astype(np.int64) + label[mine], weight[mine], 2 * len(cuts[f]) + 2)
                    found.append((tree, node, int(f), counts.astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                                             ["tree", "node", "feature", "counts"])

    def best(group: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_py(), np.int64) for c in group["counts"]).reshape(-1, 2).T.astype(float)
        total, left = counts.sum(1), np.cumsum(counts, axis=1)
        at = np.flatnonzero((counts.sum(0) > 0) & (left.sum(0) < total.sum()))
        gain = split_gain(left[:, at], total[:, None])
        chosen = best_splits(np.zeros(len(at), np.int64), gain)
        cut, one = (int(at[chosen[0]]), left[:, at[chosen[0]]]) if len(chosen) else (-1, total)
        values = [group["tree"][0].as_py(), group["node"][0].as_py(), group["feature"][0].as_py(), cut,
                  float(gain[chosen[0]]) if len(chosen) else -1.0, *one.tolist(), *total.tolist()]
        return pa.table({c: [v] for c, v in zip(("tree", "node", "feature", "bin", "gain", "l0", "l1", "t0", "t1"), values)}).cast(
            pa.schema([(c, pa.int32()) for c in ("tree", "node", "feature", "bin")] + [(c, pa.float64()) for c in ("gain", "l0", "l1", "t0", "t1")]))

    while any(c.open for c in crowns):
        candidates = (rows.mapInArrow(count, "tree int, node int, feature int, counts binary").groupBy("tree", "node", "feature")
                      .applyInArrow(best, "tree int, node int, feature int, bin int, gain double, l0 double, l1 double, t0 double, t1 double"))
        order = F.struct(F.round("gain", 12), -F.col("feature"))
        for r in candidates.groupBy("tree", "node").agg(F.max_by(F.struct("*"), order).alias("s")).select("s.*").collect():
            crown = crowns[r.tree]
            crown.open.remove(r.node)
            if r.bin < 0:
                crown.leaves.add(r.node)
                crown.total[r.node] = (r.t0, r.t1)
            else:
                crown.split(r.node, r.feature, r.bin, r.gain, (r.l0, r.l1), (r.t0, r.t1))


def grow_branches(rows: DataFrame, cuts: list[np.ndarray], crowns: list[Crown], seed: int) -> DataFrame:
    """Sends each branch's rows to one task, packed, and grows it there; one row per node."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, label, row = task_rows(batches, cuts)
        for tree, crown in enumerate(crowns):
            weight = times_drawn(row, seed, tree)
            drawn = np.flatnonzero(weight)
            reached = crown.reached(bins[drawn])
            branches = [b for b, left in enumerate(crown.left) if left < 0 and b not in crown.leaves]
            parts = [drawn[reached == b] for b in branches]
            if branches:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(branches), pa.int32()), pa.array(branches, pa.int32()),
                     pa.array([bins[p].tobytes() for p in parts], pa.binary()),
                     pa.array([(2 * weight[p] + label[p]).astype(np.uint8).tobytes() for p in parts], pa.binary())],
                    ["tree", "branch", "bins", "drawn"])

    def grow(group: pa.Table) -> pa.Table:
        tree, branch = group["tree"][0].as_py(), group["branch"][0].as_py()
        bins = np.concatenate([np.frombuffer(b.as_py(), np.uint16) for b in group["bins"]]).reshape(-1, len(cuts))
        drawn = np.concatenate([np.frombuffer(b.as_py(), np.uint8) for b in group["drawn"]]).astype(np.int64)
        nodes = grow_branch(bins, drawn >> 1, drawn & 1, [seed, tree, branch], crowns[tree].depth[branch])
        n = len(nodes["left"])
        threshold = [cuts[f][b] if f >= 0 else 0.0 for f, b in zip(nodes["feature"], nodes["bin"])]
        return pa.table([pa.array(np.full(n, tree), pa.int32()), pa.array(np.full(n, branch), pa.int32()), pa.array(np.arange(n), pa.int32()),
                         pa.array(nodes["feature"], pa.int32()), pa.array(threshold, pa.float64()), pa.array(nodes["left"], pa.int32()),
                         *[pa.array(nodes[c], pa.float64()) for c in ("negative", "positive", "gain")]],
                        ["tree", "branch", "id", "feature", "threshold", "left", "negative", "positive", "gain"])

    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    return (rows.mapInArrow(deal, "tree int, branch int, bins binary, drawn binary").repartition(tasks, "tree", "branch")
            .groupBy("tree", "branch").applyInArrow(grow, NODE_SCHEMA))


def whole_trees(grown: DataFrame, cuts: list[np.ndarray], crowns: list[Crown]) -> DataFrame:
    """Numbers the nodes of each tree through, its upper nodes first."""
    if all(len(c.left) == 1 and not c.leaves for c in crowns):
        return grown
    after, starts = {t: len(c.left) for t, c in enumerate(crowns)}, []
    for r in grown.groupBy("tree", "branch").count().orderBy("tree", "branch").collect():
        starts.append((r.tree, r.branch, after[r.tree]))
        after[r.tree] += r["count"] - 1
    spark = grown.sparkSession
    moved = grown.join(F.broadcast(spark.createDataFrame(starts, "tree int, branch int, start int")), ["tree", "branch"])
    moved = moved.withColumns({"id": F.when(F.col("id") == 0, F.col("branch")).otherwise(F.col("start") + F.col("id") - 1),
                               "left": F.when(F.col("left") < 0, -1).otherwise(F.col("start") + F.col("left") - 1)}).drop("start")
    upper = [(t, i, i, c.feature[i], float(cuts[c.feature[i]][c.bin[i]]) if left >= 0 else 0.0, left, *c.total[i], c.gain[i])
             for t, c in enumerate(crowns) for i, left in enumerate(c.left) if left >= 0 or i in c.leaves]
    return moved.unionByName(spark.createDataFrame(upper, NODE_SCHEMA))


def save_forest(spark: SparkSession, path: str, nodes: DataFrame, trees: int, features: int, params: dict) -> None:
    """Writes the nodes as Spark saves a forest."""
    def described(kind: str, own: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}ClassificationModel", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": f"{kind}_{uuid.uuid4().hex[:12]}",
                           "paramMap": {"featuresCol": "features", "labelCol": "label", "impurity": "gini", "maxDepth": MAX_DEPTH, **params, **own},
                           "defaultParamMap": {}, **more})

    n, p = F.col("negative") + F.col("positive"), F.col("positive")
    share = F.coalesce(F.try_divide(p, n), F.lit(0.0))
    split = F.col("left") >= 0
    node = F.struct(
        "id", (p > F.col("negative")).cast("double").alias("prediction"), (2 * share * (1 - share)).alias("impurity"),
        F.array("negative", "positive").alias("impurityStats"), n.cast("bigint").alias("rawCount"), "gain", F.col("left").alias("leftChild"),
        F.when(split, F.col("left") + 1).otherwise(-1).alias("rightChild"),
        F.struct(F.col("feature").alias("featureIndex"), F.when(split, F.array("threshold")).otherwise(F.array().cast("array<double>"))
                 .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"))
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.mode("overwrite").parquet(os.path.join(path, "data"))
    spark.createDataFrame([(t, described("DecisionTree", {}), 1.0) for t in range(trees)], "_1 int, _2 string, _3 double") \
        .write.mode("overwrite").parquet(os.path.join(path, "treesMetadata"))
    whole = described("RandomForest", {"numTrees": trees, "featureSubsetStrategy": "sqrt", "bootstrap": True},
                      numFeatures=features, numClasses=2, numTrees=trees)
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "metadata"))


def tree_votes(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each row's vote for class 0 and for class 1: the shares of its leaf, or nothing from a leaf without rows."""
    node, row = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(row := row[left[node[row]] >= 0]):
        at = node[row]
        node[row] = left[at] + ~(x[row, feature[at]] <= threshold[at])
    return (counts / np.maximum(counts.sum(1), 1)[:, None])[node]


@dataclass
class Forest:
    """A forest in storage, in the layout of Spark's own."""

    spark: SparkSession
    path: str

    def nodes(self) -> DataFrame:
        split = F.col("nodeData.split")
        return self.spark.read.parquet(os.path.join(self.path, "data")).select(
            F.col("treeID").alias("tree"), "nodeData.id", split["featureIndex"].alias("feature"),
            F.coalesce(F.get(split["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"), F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.impurityStats")[0].alias("negative"), F.col("nodeData.impurityStats")[1].alias("positive"), "nodeData.gain")

    def spark_model(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.path)

    def importances(self, features: int) -> np.ndarray:
        """Impurity importances as Spark defines them: each tree's gains sum to 1, and so does the whole."""
        gains = self.nodes().where("left >= 0").groupBy("tree", "feature").agg(F.sum(F.col("gain") * (F.col("negative") + F.col("positive"))).alias("v"))
        shares = gains.join(gains.groupBy("tree").agg(F.sum("v").alias("whole")), "tree")
        found = np.zeros(features)
        for r in shares.groupBy("feature").agg(F.sum(F.col("v") / F.col("whole")).alias("v")).collect():
            found[r.feature] = r.v
        return found / (found.sum() or 1.0)

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Class and probability of class 1 per row. Packs of trees meet slices of the rows, and their votes are added up."""
        path = os.path.join(run_folder(self.spark, "scored_rows"), "rows")
        df.select(F.col(key).alias("key"), vector_to_array("features").alias("x"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
        rows, nodes = self.spark.read.parquet(path), self.nodes()
        tasks = self.spark.sparkContext.defaultParallelism
        slices, packs = -(-rows.count() // SCORED_ROWS) or 1, max(tasks, -(-nodes.count() // SCORED_NODES))

        def votes(trees: pa.Table, some: pa.Table) -> pa.Table:
            tree, at = trees["tree"].to_numpy(), trees["id"].to_numpy()
            order = np.lexsort((at, tree))
            columns = [trees[c].to_numpy()[order] for c in ("feature", "threshold", "left")]
            counts = np.stack([trees["negative"].to_numpy(), trees["positive"].to_numpy()], axis=1)[order]
            total = np.zeros((len(some), 2))
            if len(some) and len(order):
                x = some["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)
                first = np.flatnonzero(np.diff(tree[order], prepend=-1))
                for a, b in zip(first, np.append(first[1:], len(order))):
                    total += tree_votes(x, *[c[a:b] for c in columns], counts[a:b])
            return pa.table({"row": some["row"], "negative": total[:, 0], "positive": total[:, 1]})

        def dealt(part: DataFrame) -> DataFrame:
            return part.repartition(max(4 * tasks, slices * packs), "pack", "slice").groupBy("pack", "slice")

        each = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (slices, packs)]
        added = (dealt(nodes.withColumns({"pack": F.col("tree") % packs, "slice": each[0]}).drop("gain"))
                 .cogroup(dealt(rows.select("row", "x", (F.xxhash64("row") % slices + slices).cast("int") % slices).toDF("row", "x", "slice").withColumn("pack", each[1])))
                 .applyInArrow(votes, "row long, negative double, positive double")
                 .groupBy("row").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive")))
        # rounded, as votes are added in any order and one half decides the class
        p = F.round(F.coalesce(F.try_divide(F.col("positive"), F.col("negative") + F.col("positive")), F.lit(0.0)), 12)
        scored = os.path.join(os.path.dirname(path), "scores")
        (rows.select("row", "key").join(added, "row").select(F.col("key").alias(key), (p >= 0.5).cast("int").alias("prediction"), p.alias("probability"))
         .write.parquet(scored))
        return self.spark.read.parquet(scored)


def fit_forest(train: DataFrame, trees: int, bins: int, seed: int = 0) -> RandomForestClassificationModel:
    """The forest of :func:`grow_forest` as Spark's model, all of it in the driver."""
    return grow_forest(train, trees, bins, seed).spark_model()


def grow_forest(train: DataFrame, trees: int, bins: int, seed: int = 0, to: str | None = None) -> Forest:
    """Gini trees on bootstrap samples with sqrt(d) features per split, from ``features`` and ``label`` (0 or 1).

    Features are split between any two values, or between ``bins`` quantiles if they have more. Samples and tried
    features are drawn from hashes of the rows and the seed, so equal rows give an equal forest in any order.
    The forest is written to the folder ``to``, or else to one of its own.
    """
    spark = train.sparkSession
    wide = train.withColumns({"x": vector_to_array("features"), "label": F.col("label").cast("double")}).drop("features")
    path = os.path.join(run_folder(spark, "forest_rows"), "rows")
    wide.select("x", "label", F.xxhash64(*wide.columns).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    n = rows.count()
    cuts = feature_cuts(rows, bins)
    if not cuts:
        raise ValueError("a forest needs training rows with features")
    tasks = max(spark.sparkContext.defaultParallelism, -(-n // TASK_ROWS))
    rows = rows.repartition(tasks)
    crowns = [Crown(open={0} if n > TASK_ROWS else set()) for _ in range(trees)]
    grow_crowns(rows, cuts, crowns, seed)
    grown = os.path.join(os.path.dirname(path), "branches")
    grow_branches(rows, cuts, crowns, seed).write.parquet(grown)
    nodes = whole_trees(spark.read.parquet(grown), cuts, crowns)
    to = to or run_folder(spark, "fitted_forest")
    save_forest(spark, to, nodes, trees, len(cuts), {"maxBins": bins, "seed": seed})
    return Forest(spark, to)
