"""Reproducible splits and folds from hashed draws.

Draws come from ``md5(seed, key)``, so membership depends only on the seed and the key,
never on partitioning, row order or cluster size (unlike ``rand`` or ``randomSplit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxspark.functions.columns import unit_draw


def holdout_split(df: DataFrame, key: str, test_size: float = 0.33, seed: int = 0) -> DataFrame:
    """Adds ``split`` = 'test' for a draw below ``test_size``, else 'train' (unstratified)."""
    return df.withColumn("split", F.when(unit_draw(seed, key) < F.lit(test_size), "test").otherwise("train"))


def ranks_within(df: DataFrame, group: str, key: str, seed: int, rows_per_bucket: int = 200_000) -> DataFrame:
    """Adds ``_rank``: 0-based position of each row in its group, ordered by a hashed draw.

    A window over a whole group would sort it in one task. Instead rows fall into buckets
    by their draw (so bucket order is draw order), bucket sizes are counted (a table of
    groups x buckets, small), their running offsets are joined back, and rows are numbered
    inside each bucket only.
    """
    spark = df.sparkSession
    n = df.count()
    buckets = max(1, -(-n // rows_per_bucket))
    drawn = df.withColumn("_u", unit_draw(seed, key)).withColumn(
        "_b", F.least(F.floor(F.col("_u") * buckets).cast("int"), F.lit(buckets - 1)))
    sizes = drawn.groupBy(group, "_b").agg(F.count("*").alias("_n")).collect()
    acc: dict = {}
    offsets = []
    for r in sorted(sizes, key=lambda r: (str(r[group]), r["_b"])):
        g = r[group]
        offsets.append((g, r["_b"], acc.get(g, 0)))
        acc[g] = acc.get(g, 0) + r["_n"]
    off_schema = f"{group} {dict(df.dtypes)[group]}, _b int, _off bigint"
    off = spark.createDataFrame(offsets, off_schema)
    w = Window.partitionBy(group, "_b").orderBy("_u", key)
    return (drawn.join(F.broadcast(off), [group, "_b"])
            .withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1)
            .drop("_u", "_b", "_off"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10, seed: int = 4) -> DataFrame:
    """Adds ``fold`` in 0..k-1: within each label class, consecutive shuffled ranks cycle
    through the folds, so fold sizes per class differ by at most one."""
    ranked = ranks_within(df, label, key, seed)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")
