"""k-nearest-neighbour search in blocks of near points, exact or approximate.

Candidates are cut into blocks by a :class:`SpillTree`, and every query first meets the candidates of its own
block. The exact search goes on from there: the k-th distance found so far bounds how far a nearer candidate can
be, so a query only visits those other blocks whose bounding box comes that close. On points that form groups this
leaves out most blocks; on points without any structure, in many dimensions, it visits them all. The approximate
search stops after the first block, and lets blocks overlap to make up for it.

Query and candidate rows meet in co-groups of bounded size. Of candidates with equal vectors only those that could
be chosen take part. The driver sees a bounded sample, and one bounding box per block.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxspark.session import run_folder


CELLS = 1 << 22


def _topk_rows(qk, qx, ck, cx, cextra, k):
    """The k nearest candidates of every query with their squared distance, ties by smaller key.

    Distances come from a matrix product for as many queries at a time as keep the matrix at
    ``CELLS`` numbers. Everything within rounding of the k-th distance is then measured exactly.
    """
    out = []
    if len(ck) == 0:
        return out
    norms = (cx ** 2).sum(axis=1)
    nth = min(k, len(ck)) - 1
    step = max(1, CELLS // len(ck))
    for s in range(0, len(qk), step):
        q = qx[s:s + step]
        own = (q ** 2).sum(axis=1)
        rough = norms - 2 * (q @ cx.T) + own[:, None]
        limit = np.partition(rough, nth, axis=1)[:, nth] + 1e-9 * (1 + own + norms.max())
        for i in range(len(q)):
            near = np.flatnonzero(rough[i] <= limit[i])
            exact = ((q[i] - cx[near]) ** 2).sum(axis=1)
            for j in np.lexsort((ck[near], exact))[:k]:
                out.append((qk[s + i], float(exact[j]), ck[near[j]], *[e[near[j]] for e in cextra]))
    return out


@dataclass
class SpillTree:
    """Cuts points into blocks of similar size, with overlaps at the cuts.

    Each node is cut at the median along the direction in which its points vary most. A candidate close
    to a cut belongs to both sides, so that a query, which goes to one side only, still
    finds its neighbours. The overlap narrows as nodes grow, so copies stay below about three per point.
    """

    direction: np.ndarray | None = None
    cut: float = 0.0
    margin: float = 0.0
    sides: tuple = ()

    @classmethod
    def grow(cls, points: np.ndarray, leaf: float) -> SpillTree:
        """``leaf``: how many of these (sampled) points a block should have at most."""
        if len(points) <= leaf:
            return cls()
        direction = np.linalg.eigh(np.cov(points.T).reshape(points.shape[1], -1))[1][:, -1]
        along = points @ direction
        cut = float(np.median(along))
        right = along > cut
        if not right.any():
            right = along >= cut
        if right.all():
            return cls()
        share = min(0.3, 0.2 * (leaf / len(points)) ** 0.5)
        margin = float(np.quantile(np.abs(along - cut), 2 * share))
        return cls(direction, cut, margin, (cls.grow(points[~right], leaf), cls.grow(points[right], leaf)))

    def blocks(self, x: np.ndarray, spill: bool) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and their block names; with ``spill`` a row may have several."""
        todo, rows, names = [(self, np.arange(len(x)), 1)], [], []
        while todo:
            node, at, name = todo.pop()
            if not node.sides:
                rows.append(at)
                names.append(np.full(len(at), name & (1 << 62) - 1, np.int64))
                continue
            along = x[at] @ node.direction - node.cut
            margin = node.margin + 1e-12 if spill else 0.0
            todo.append((node.sides[0], at[along <= margin], 2 * name))
            todo.append((node.sides[1], at[along > -margin], 2 * name + 1))
        return np.concatenate(rows), np.concatenate(names)


def _smallest_keys(df: DataFrame, same: list[str], key: str, k: int) -> DataFrame:
    """Of rows that are equal in ``same``, the k with the smallest keys. Spark drops the others before
    the shuffle, so any number of equal rows is harmless."""
    place = F.row_number().over(Window.partitionBy(*same).orderBy(key))
    return df.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def _in_blocks(df: DataFrame, trees: dict, vec: str, spill: bool) -> DataFrame:
    """``df`` (with a ``_search`` column naming the tree) with the ``_block`` of every row."""
    def place(batches):
        for batch in batches:
            for search, part in batch.groupby("_search"):
                rows, names = trees[search].blocks(np.nan_to_num(np.stack(part[vec].to_numpy()).astype(float)), spill)
                yield part.iloc[rows].assign(_block=names)

    return df.mapInPandas(place, T.StructType([*df.schema.fields, T.StructField("_block", T.LongType())]))


def _grow_trees(candidates: DataFrame, vec: str, rows_per_block: int, sample: int) -> dict:
    """A tree per ``_search``, from about ``sample`` rows of each, drawn by a hash of their key."""
    sizes = {r["_search"]: r["count"] for r in candidates.groupBy("_search").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(v) for s, n in sizes.items() for v in (s, min(1.0, sample / n))])
    drawn = candidates.where(F.pmod(F.xxhash64("_ck"), F.lit(1 << 20)) < share[F.col("_search")] * (1 << 20)) \
        .select("_search", vec).toPandas()
    trees = dict.fromkeys(sizes, SpillTree())
    for search, part in drawn.groupby("_search"):
        points = np.nan_to_num(np.stack(part[vec].to_numpy()).astype(float))
        trees[search] = SpillTree.grow(points, max(8.0, rows_per_block * len(points) / sizes[search]))
    return trees


def _compare(queries: DataFrame, candidates: DataFrame, k: int, extra: int, schema: str, rows_per_block: int) -> DataFrame:
    """The k nearest candidates of every query among those of the same block, as rows of ``schema``.

    A block that many queries visit is compared in several tasks, each with a part of the queries.
    """
    def fn(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["rep", "dist", "ck", *[f"e{i}" for i in range(extra)]]
        rows = [] if qpdf.empty or cpdf.empty else _topk_rows(
            qpdf["_rep"].to_numpy(), np.nan_to_num(np.stack(qpdf["_qx"].to_numpy()).astype(float)), cpdf["_ck"].to_numpy(),
            np.nan_to_num(np.stack(cpdf["_cx"].to_numpy()).astype(float)), [cpdf[f"_e{i}"].to_numpy() for i in range(extra)], k)
        found = pd.DataFrame(rows, columns=cols)
        return found.assign(search=qpdf["_search"].iloc[0] if len(qpdf) else 0)

    at = ["_search", "_block"]
    parts = queries.groupBy(*at).agg(F.ceil(F.count(F.lit(1)) / rows_per_block).cast("long").alias("_parts"))
    copies = parts.toDF(*at, "_copies").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
    q = queries.join(parts, at).withColumn("_part", F.pmod(F.xxhash64("_rep"), "_parts")).drop("_parts")
    c = candidates.join(copies.drop("_copies"), at)
    return q.groupBy(*at, "_part").cogroup(c.groupBy(*at, "_part")).applyInPandas(fn, schema)


def bounding_boxes(candidates: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per search, the names of its blocks and the least and greatest value of their rows in each dimension."""
    first = candidates.select(F.size("_cx")).first()
    sides = {f.__name__: F.array(*[f(F.get("_cx", F.lit(j))) for j in range(first[0] if first else 0)]) for f in (F.min, F.max)}
    found = candidates.groupBy("_search", "_block").agg(*[e.alias(n) for n, e in sides.items()]).toPandas()
    return {search: (part["_block"].to_numpy(), np.stack(part["min"].to_numpy()), np.stack(part["max"].to_numpy()))
            for search, part in found.groupby("_search")}


def blocks_in_reach(queries: DataFrame, boxes: dict) -> DataFrame:
    """Every query once for each block, other than its own, that may hold a candidate within ``_reach`` (squared)."""
    def visits(batches):
        for batch in batches:
            for search, part in batch.groupby("_search"):
                names, low, high = boxes[search]
                x = np.stack(part["_qx"].to_numpy()).astype(float)
                reach = part["_reach"].to_numpy() * (1 + 1e-9) + 1e-12  # ties are decided by key, so rounding must not hide one
                step = max(1, CELLS // max(1, low.size))
                for s in range(0, len(x), step):
                    q = x[s:s + step, None]
                    gap = (np.maximum(np.maximum(low - q, q - high), 0) ** 2).sum(axis=2)
                    near = (gap <= reach[s:s + step, None]) & (names != part["_block"].to_numpy()[s:s + step, None])
                    row, block = np.nonzero(near)
                    yield part.iloc[s + row].assign(_block=names[block])

    return queries.mapInPandas(visits, queries.schema).drop("_reach")


def _search_blocks(queries: DataFrame, candidates: DataFrame, trees: dict, k: int, extra: int, schema: str,
                   rows_per_block: int, exact: bool) -> DataFrame:
    """The k nearest candidates of every query, in its own block or (``exact``) in all, as rows of ``schema``; maybe some more.

    Queries with equal vectors are searched once and then joined to the result, so that they don't fill one block.
    """
    known = queries.where(F.col("_search").isin(list(trees)))
    different = known.groupBy("_search", "_qx").agg(F.min("_qk").alias("_rep"))
    own = _in_blocks(different, trees, "_qx", False)
    placed = _in_blocks(candidates, trees, "_cx", not exact)
    if exact and any(tree.sides for tree in trees.values()):
        folder = run_folder(queries.sparkSession, "neighbor_search")

        def written(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(os.path.join(folder, name))
            return df.sparkSession.read.parquet(os.path.join(folder, name))

        placed = written(placed, "candidates")
        near = written(_compare(own, placed, k, extra, schema, rows_per_block), "own_block")
        reach = near.groupBy(F.col("search").alias("_search"), F.col("rep").alias("_rep")).agg(
            F.when(F.count(F.lit(1)) >= k, F.max("dist")).alias("_reach"))
        bounded = own.join(reach, ["_search", "_rep"], "left").fillna(float("inf"), subset=["_reach"])
        far = written(blocks_in_reach(bounded, bounding_boxes(placed)), "visits")
        found = near.unionByName(_compare(far, placed, k, extra, schema, rows_per_block))
    else:
        found = _compare(own, placed, k, extra, schema, rows_per_block)
    asked = known.join(different, ["_search", "_qx"]).select(
        F.col("_search").alias("search"), F.col("_qk").alias("qk"), F.col("_rep").alias("rep"))
    return asked.join(found, ["search", "rep"]).drop("rep")


def knn_join(queries: DataFrame, candidates: DataFrame, q_key: str, c_key: str, q_vec: str, c_vec: str,
             k: int = 5, extra: tuple[str, ...] = (), exclude_self: bool = False, rows_per_block: int = 4_000,
             sample: int = 100_000, exact: bool = True) -> DataFrame:
    """For each query row, its ``k`` nearest candidates by Euclidean distance.

    ``q_vec`` and ``c_vec`` are ``array<double>`` columns of equal length. Returns
    ``(q_key, neighbors)`` with ``neighbors`` an array of ``struct(dist, key, extra...)``
    sorted by (distance, key). With ``exclude_self`` a candidate with the query's key is
    skipped (self-join). ``sample`` bounds the rows from which the driver grows the tree of blocks.
    """
    ctypes = dict(candidates.dtypes)
    types = [ctypes[e] for e in extra]
    schema = f"rep {dict(queries.dtypes)[q_key]}, dist double, ck {ctypes[c_key]}" + "".join(
        f", e{i} {t}" for i, t in enumerate(types)) + ", search long"
    q = queries.select(F.lit(0).cast("long").alias("_search"), F.col(q_key).alias("_qk"), F.col(q_vec).alias("_qx"))
    c = _smallest_keys(candidates.select(F.lit(0).cast("long").alias("_search"), F.col(c_key).alias("_ck"), F.col(c_vec).alias("_cx"),
                                         *[F.col(e).alias(f"_e{i}") for i, e in enumerate(extra)]), ["_cx"], "_ck", k + 1)
    part = _search_blocks(q, c, _grow_trees(c, "_cx", rows_per_block, sample), k + exclude_self, len(extra), schema,
                          rows_per_block, exact)
    if exclude_self:
        part = part.where("ck <> qk")
    nb = F.struct(F.sqrt("dist").alias("dist"), F.col("ck").alias("key"), *[F.col(f"e{i}").alias(e) for i, e in enumerate(extra)])
    return part.groupBy("qk").agg(F.slice(F.array_sort(F.collect_list(nb)), 1, k).alias("neighbors")).withColumnRenamed("qk", q_key)


def approx_knn_join(*args, **options) -> DataFrame:
    """Like :func:`knn_join`, but each query only meets the candidates of one block: work grows with the number of rows."""
    return knn_join(*args, **options, exact=False)


def impute_neighbors(df: DataFrame, key: str, scaled: str, k: int = 5, rows_per_block: int = 4_000,
                     sample: int = 100_000, exact: bool = True) -> DataFrame:
    """Donor search for imputation: ``(key, f, donors)`` for each missing feature index f.

    ``scaled`` is an ``array<double>`` column with NaN for missing values. Donors have f,
    share at least one other present feature with the query, and are ranked by
    sqrt(d / m * sum of squared differences over the m shared features), ties by key.

    A row can only be compared with a donor on the features that both have. So there is one search for
    each set of present features, missing feature and set of shared features that occurs, and its tree
    is grown on the shared features alone.
    """
    n_feat = len(df.select(scaled).first()[0])
    has = F.aggregate(F.transform(scaled, lambda v, i: F.when(F.isnan(v), 0).otherwise(F.pow(F.lit(2.0), i)).cast("long")),
                      F.lit(0).cast("long"), lambda a, b: a + b)
    rows = df.select(F.col(key).alias("_ck"), F.col(scaled).alias("_cx"), has.alias("_has"))
    held = [r["_has"] for r in rows.select("_has").distinct().collect()]
    searches = sorted({(q, f, q & d) for q in held for d in held for f in range(n_feat)
                       if not q >> f & 1 and d >> f & 1 and q & d})
    schema = f"rep {dict(df.dtypes)[key]}, dist double, ck {dict(df.dtypes)[key]}, search long"
    if not searches:
        return df.sparkSession.createDataFrame([], f"`{key}` {dict(df.dtypes)[key]}, f int, donors array<struct<dist:double,key:{dict(df.dtypes)[key]}>>")
    listed = F.array(*[F.struct(F.lit(i).cast("long").alias("id"), F.lit(q).cast("long").alias("q"), F.lit(f).alias("f"),
                                F.lit(m).cast("long").alias("shared")) for i, (q, f, m) in enumerate(searches)])
    shared = lambda x: F.transform(x, lambda v, i: F.when(F.col("s.shared").bitwiseAND(F.pow(F.lit(2.0), i).cast("long")) > 0, v)
                                   .otherwise(F.lit(0.0)))
    asked = rows.select("*", F.explode(F.filter(listed, lambda s: s["q"] == F.col("_has"))).alias("s")).select(
        F.col("s.id").alias("_search"), F.col("_ck").alias("_qk"), shared("_cx").alias("_qx"))
    fits = lambda s: (s["q"].bitwiseAND(F.col("_has")) == s["shared"]) & ~F.isnan(F.get("_cx", s["f"]))
    donors = _smallest_keys(rows.select("*", F.explode(F.filter(listed, fits)).alias("s")).select(
        F.col("s.id").alias("_search"), "_ck", shared("_cx").alias("_cx")), ["_search", "_cx"], "_ck", k)
    part = _search_blocks(asked, donors, _grow_trees(donors, "_cx", rows_per_block, sample), k, 0, schema, rows_per_block, exact)
    searched = F.element_at(listed, (F.col("search") + 1).cast("int"))
    scale = F.lit(float(n_feat)) / F.bit_count(searched["shared"])
    nb = F.struct(F.sqrt(scale * F.col("dist")).alias("dist"), F.col("ck").alias("key"))
    return (part.select("qk", searched["f"].alias("f"), nb.alias("nb")).groupBy("qk", "f")
            .agg(F.slice(F.array_sort(F.collect_list("nb")), 1, k).alias("donors")).withColumnRenamed("qk", key))


def approx_impute_neighbors(*args, **options) -> DataFrame:
    """Like :func:`impute_neighbors`, with donors from one block of near rows only."""
    return impute_neighbors(*args, **options, exact=False)
