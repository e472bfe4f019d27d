"""Mixing sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed hash. A source's share is the documents whose hash lies below its
threshold. The threshold comes from histograms of words by source and hash bucket: the bucket
in which the budget runs out is split into finer buckets, and only that one, until a bucket is
a single hash value. If the documents there are too large for what is left of the budget, they are
passed over and the search goes on behind them among documents that still fit. A source that must
give more than it has repeats its documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxspark.llm.store import saved
from rxspark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS, LEVELS = 12, 4
WEIGHT_CYCLE = (1.0, 2.0, 3.0)
#: Share of a target that may be missing without a search for more documents.
TOLERANCE = 0.005


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Split the sum of ``sizes`` by weight, no share above ``most`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left = max(0.0, left - sum(targets[i] for i in full))
        open_ -= set(full)
    return targets


def _key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _edges(sizes: DataFrame, todo: dict[str, tuple[int, float, float]]) -> dict[str, tuple[int, float, int]]:
    """Per source, the hash at which its budget runs out, the words before it and those at it.

    ``todo`` has the first hash to look at, the words wanted and the size of the largest document to
    count. One small row per source reaches the driver.
    """
    at = {k: (0, 0.0, 0) for k in todo}
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        bounds = sizes.sparkSession.createDataFrame(
            [(k, *todo[k], inside, before) for k, (inside, before, _) in at.items()],
            "source_key string, first long, rest double, largest double, inside long, before double")
        counts = (sizes.join(F.broadcast(bounds), "source_key")
                  .where((F.shiftright("hash", shift + LEVEL_BITS) == F.col("inside")) & F.expr("hash >= first and size <= largest"))
                  .groupBy("source_key", "before", "rest", F.shiftright("hash", shift).alias("bucket"))
                  .agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket"))
        edge = (counts.withColumn("start", F.col("before") + running - F.col("words"))
                .where("start <= rest").groupBy("source_key")
                .agg(F.max(F.struct("bucket", "start", "words")).alias("e")).select("source_key", "e.*").collect())
        at = {r.source_key: (r.bucket, r.start, r.words) for r in edge}
        if not at:
            break
    return at


def _ranges(sizes: DataFrame, wanted: dict[str, float], slack: dict[str, float]) -> dict[str, list[tuple[int, int, float]]]:
    """Per source, the documents to take: from a hash, to below another, and up to a size.

    The search ends where no more than ``slack`` words are missing or no other document fits.
    """
    taken: dict[str, list[tuple[int, int, float]]] = {k: [] for k in wanted}
    passed: dict[str, list[tuple[int, int]]] = {k: [] for k in wanted}
    missing = dict(wanted)
    todo = {k: (0, w, math.inf) for k, w in wanted.items() if w > 0}
    while todo:
        following = {}
        for k, (edge, before, words) in _edges(sizes, todo).items():
            first, rest, largest = todo[k]
            fits = before + words <= rest  # then nothing is left behind it
            taken[k].append((first, edge + fits, largest))
            missing[k] = rest - before - words * fits
            if not fits:
                passed[k].append((words, edge))
                if missing[k] > slack[k]:
                    following[k] = (edge + 1, missing[k], missing[k])
        todo = following
    for k, edges in passed.items():
        words, edge = min(edges, default=(0, 0))
        if edges and words < 2 * missing[k]:  # one too many is nearer than one too few
            taken[k].append((edge, edge + 1, math.inf))
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, most: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``size`` is the text's word count (null: 0). Sources in code-point order, null last, get
    ``weights`` in turn, repeated as needed. ``copies`` says how often the mix repeats a document
    (0: left out, at most ``most``) and ``taken`` is ``copies`` times ``size``. The choice depends
    only on id and text, so reruns agree; rows repeated whole share one fate. Columns of these
    names are replaced. Totals, weights and thresholds are one driver row per source.
    """
    spark = docs.sparkSession
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - LEVEL_BITS * LEVELS)
    sizes = saved(docs.select(_key(source_col).alias("source_key"), word_count(F.col(text_col)).alias("size"),
                              place.alias("hash")), "mix-sizes")
    totals = {r.source_key: r.words for r in
              sizes.groupBy("source_key").agg(F.sum("size").alias("words")).collect()}
    order = sorted(totals, key=lambda k: (k == "", k))
    targets = dict(zip(order, share_targets([totals[k] for k in order],
                                            [weights[i % len(weights)] for i in range(len(order))], most)))
    whole = {k: min(most, int(targets[k] / totals[k])) if totals[k] else 0 for k in order}
    ranges = _ranges(sizes, {k: max(0.0, targets[k] - whole[k] * totals[k]) if whole[k] < most else 0.0 for k in order},
                     {k: TOLERANCE * targets[k] for k in order})
    table = spark.createDataFrame(
        [(k, totals[k], float(targets[k]), whole[k], ranges[k]) for k in order],
        "source_key string, source_size long, target double, whole int, "
        "ranges array<struct<first:long,below:long,largest:double>>")
    more = F.exists("ranges", lambda r: (F.col("place") >= r["first"]) & (F.col("place") < r["below"]) & (F.col("size") <= r["largest"]))
    copies = F.col("whole") + more.cast("int")
    return (docs.drop("size", "source_size", "target", "copies", "taken")
            .select(F.struct("*").alias("row"), _key(source_col).alias("source_key"), place.alias("place"),
                    word_count(F.col(text_col)).alias("size"))
            .join(F.broadcast(table), "source_key")
            .select("row.*", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``; a column of that name is replaced."""
    rows = docs.drop("copies").select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                                      F.col(source_col).alias("source"))
    return mix_sources(rows).where("copies > 0").select("row.*", "copies")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document of the table folder ``root``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
