"""Generic relational building blocks: sums, top-k, latest rows, de-duplication, unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "n", counted=None) -> DataFrame:
    """Row count per group (``count(*)``), or non-NULL count of ``counted``."""
    agg = F.count("*") if counted is None else F.count(counted)
    return df.groupBy(*keys).agg(agg.alias(alias))


def count_join_pairs(left: DataFrame, right: DataFrame, on: str, left_keys: Sequence[str],
                     right_keys: Sequence[str], alias: str = "n") -> DataFrame:
    """Rows of ``left JOIN right USING (on)`` per group of left and right keys, never forming the pairs.

    Each side is first counted per join key and its own group keys (partial aggregates,
    so a join key holding a third of all rows shrinks to one row per group before any
    shuffle); the counts are joined and their products summed. The result equals
    grouping the inner join and counting its rows, NULL join keys matching nothing.
    """
    lc = left.groupBy(on, *left_keys).agg(F.count("*").alias("_left_n"))
    rc = right.groupBy(on, *right_keys).agg(F.count("*").alias("_right_n"))
    return (lc.join(rc, on).groupBy(*left_keys, *right_keys)
            .agg(F.sum(F.col("_left_n") * F.col("_right_n")).alias(alias)))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition keeps its own k
    best rows and only those are merged, so nothing but k rows per partition moves. The
    numbering runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def latest_version(df: DataFrame, key: str, version: str,
                   alias: str = "last_case_version") -> DataFrame:
    """Rows at the largest non-NULL ``version`` of their ``key``; ties all stay.

    The maxima come from an aggregate (partial per partition, so a key holding a third of
    all rows still ships one row per partition) joined back on the key. A key with only
    NULL versions disappears; repeated rows stay.
    """
    maxima = (df.where(F.col(version).isNotNull())
              .groupBy(key).agg(F.max(version).alias(alias)))
    joined = df.join(maxima, key)
    return (joined.where(F.col(version) == F.col(alias))
            .select(*df.columns, alias))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stacks frames by position, keeping duplicates."""
    return reduce(DataFrame.union, frames)


def union_drifted(frames: Sequence[DataFrame], as_text: bool = True) -> DataFrame:
    """Stacks frames by column name across differing schemas; a missing column is NULL.

    With ``as_text`` every column is cast to string first, so that conflicting types never
    widen or fail.
    """
    if as_text:
        frames = [f.select(*[F.col(c).cast("string").alias(c) for c in f.columns]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with at least one NULL among ``cols``."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
