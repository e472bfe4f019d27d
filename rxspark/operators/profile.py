"""Column profiles: missing and zero counts, distinct counts, value frequencies, histograms,
kernel densities and box-plot figures. Each is one or two aggregates; only per-column
figures reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxspark.operators import stats

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns of integer, floating or decimal type, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count and share per column, from one aggregate."""
    cols = list(cols or df.columns)
    row = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first().asDict()
    n = row["_rows"]
    rows = [(c, int(row[c]), (row[c] / n) if n else 0.0) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, nulls bigint, share double")


def sparse_columns(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Each column's NULL share and whether it stays (share strictly below ``threshold``)."""
    prof = null_profile(df)
    return prof.select("column_name", F.col("share").alias("null_share"),
                       (F.col("share") < threshold).alias("kept"))


def zero_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Zero count per numeric column and its share of all rows (NULL rows included)."""
    cols = list(cols or numeric_columns(df))
    row = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(F.col(c) == 0).alias(c) for c in cols]).first().asDict()
    n = row["_rows"]
    rows = [(c, int(row[c]), (row[c] / n) if n else 0.0) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, zeros bigint, share double")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column.

    Values go to long form ``(column, text)``; the distinct pairs are reduced map-side, then
    shuffled and counted per column. This avoids one ``count(DISTINCT)`` copy of the table
    per column.
    """
    cols = list(cols or df.columns)
    pairs = stats.long_text(df, cols).distinct()
    counted = pairs.groupBy("column_name").agg(F.count("*").alias("distinct"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _pos int")
    return (names.join(F.broadcast(counted), "column_name", "left")
            .select("column_name", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct")))


def null_patterns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per pattern of missing values: one character per column, '1' for NULL."""
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return df.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count("*").alias("n"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, value) with NULL as its own value, and the value's share."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv")).select("kv.*")
    total = df.count()
    counts = stacked.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.lit(float(total)) if total else F.lit(0.0))


def label_balance(df: DataFrame, label: str) -> DataFrame:
    total = df.count()
    return (df.groupBy(label).agg(F.count("*").alias("n"))
            .withColumn("share", F.col("n") / F.lit(float(total) if total else 1.0)))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's min and max; the last bin is closed."""
    spark = df.sparkSession
    vals = stats.long_values(df, cols)
    rng = vals.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = vals.join(F.broadcast(rng), "column_name").select(
        "column_name",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / w).cast("int") + 1, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count("*").alias("n"))
    grid = (rng.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                    F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper")))
    del spark
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max; bandwidth s * n^(-1/5).

    Every value contributes to every grid point: the values are expanded by the (fixed,
    small) grid and summed per point with map-side partial aggregation.
    """
    vals = stats.long_values(df, cols)
    par = (vals.groupBy("column_name")
           .agg(F.count("value").alias("n"), F.stddev_samp("value").alias("s"),
                F.min("value").alias("lo"), F.max("value").alias("hi"))
           .where((F.col("n") >= 2) & (F.col("s") > 0))
           .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = par.select("column_name", "n", "h",
                      F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                      "lo", "hi")
    grid = grid.withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    grid_small = grid.select("column_name", "point", "x", "n", "h")
    contrib = (vals.join(F.broadcast(grid_small), "column_name")
               .select("column_name", "point", "x", "n", "h",
                       F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * F.pow(F.col("h"), 2))).alias("k")))
    dens = contrib.groupBy("column_name", "point", "x", "n", "h").agg(F.sum("k").alias("ksum"))
    return dens.select("column_name", F.col("point").cast("int"), "x",
                       (F.col("ksum") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact quartiles, 1.5 IQR fences, whiskers inside the fences and the outlier count."""
    spark = df.sparkSession
    probs = (0.25, 0.5, 0.75)
    q = stats.exact_quantiles(df, cols, probs)
    present = [c for c in cols if q[c][0.5] is not None]
    if not present:
        return spark.createDataFrame([], BOX_SCHEMA)
    fences = {c: (q[c][0.25] - 1.5 * (q[c][0.75] - q[c][0.25]), q[c][0.75] + 1.5 * (q[c][0.75] - q[c][0.25]))
              for c in present}
    measured = []
    for i, c in enumerate(present):
        x = stats.number(c)
        inside = x.between(*fences[c])
        measured.append(F.struct(F.min(F.when(inside, x)).alias("low"), F.max(F.when(inside, x)).alias("high"),
                                 F.count_if(~inside).alias("outliers")).alias(f"c{i}"))
    return spark.createDataFrame(
        [(c, *q[c].values(), q[c][0.75] - q[c][0.25], *fences[c], *m) for c, m in zip(present, df.agg(*measured).first())],
        BOX_SCHEMA)


BOX_SCHEMA = ("column_name string, q1 double, median double, q3 double, iqr double, "
              "lower_fence double, upper_fence double, whisker_low double, whisker_high double, "
              "outliers bigint")


def quality_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: NULLs, zeros (numbers only), distinct values, mean and skewness (numbers)."""
    spark = df.sparkSession
    numeric = set(numeric_columns(df))
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
                 *[F.count_if(F.col(c) == 0).alias(f"z_{c}") for c in cols if c in numeric]).first().asDict()
    dist = {r["column_name"]: r["distinct"] for r in distinct_counts(df, cols).collect()}
    mom = {r["column_name"]: r for r in stats.moments(df, [c for c in cols if c in numeric]).collect()} \
        if numeric & set(cols) else {}
    out = []
    for c in cols:
        m = mom.get(c)
        out.append((c, int(row[f"n_{c}"]), int(row[f"z_{c}"]) if c in numeric else None, int(dist.get(c, 0)),
                    (m["mean"] if m else None) if c in numeric else None,
                    (m["skewness"] if m else None) if c in numeric else None))
    return spark.createDataFrame(out, "column_name string, nulls bigint, zeros bigint, distinct bigint, "
                                      "mean double, skewness double")
