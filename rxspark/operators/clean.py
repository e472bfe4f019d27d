"""Cleaning and shape-fixing transforms: row collapse, imputation, scaling, outlier and
skew handling. Statistics are fitted with aggregates; only per-column numbers reach the
driver, and the transform is one projection over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.operators import stats


def nulls_last_key(c: str) -> Column:
    """Sort key ordering non-NULL values ascending, then NULLs."""
    return F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("v"))


def collapse_by_min(df: DataFrame, key: str, order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` struct is smallest.

    Implemented as ``min(struct(order..., row))`` per key, which aggregates map-side:
    a key holding a third of all rows still sends one partial row per partition, unlike a
    window that would sort the whole group in one task.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in cols]).alias("_row"))
    best = df.groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best._row.{c}").alias(c) for c in cols if c != key])


def drop_sparse_columns(df: DataFrame, threshold: float = 0.95) -> tuple[DataFrame, list[str]]:
    """Keeps columns whose NULL share is strictly below ``threshold``; returns the dropped."""
    n_and_nulls = df.agg(F.count("*").alias("_rows"),
                         *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first().asDict()
    n = n_and_nulls["_rows"]
    dropped = [c for c in df.columns if n and n_and_nulls[c] / n >= threshold]
    return df.drop(*dropped), dropped


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fills NULLs with the exact (interpolated) median of each column."""
    q = stats.exact_quantiles(df, cols, (0.5,))
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(q[c][0.5]).cast("double")) for c in cols})


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-NULL value per column; ties go to the smallest value (binary order)."""
    counts = stats.long_text(df, cols).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"))
    return {r["column_name"]: r["b"]["value"] for r in best.collect()}


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fills NULLs of text columns with the column's mode."""
    modes = column_modes(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c)).cast("string")) for c in cols})


def min_max(df: DataFrame, cols: Sequence[str]) -> dict:
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                 *[F.max(c).alias(f"hi_{c}") for c in cols]).first().asDict()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def min_max_expr(c: str, lo, hi) -> Column:
    """(x - min) / (max - min); a constant column gives 0, NULL stays NULL."""
    if lo is None or hi is None:
        return F.col(c).cast("double")
    if hi == lo:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def min_max_scale(df: DataFrame, cols: Sequence[str], ranges: dict | None = None) -> DataFrame:
    """Scales each column to [0, 1] with ranges fitted here or passed in."""
    ranges = ranges or min_max(df, cols)
    return df.withColumns({c: min_max_expr(c, *ranges[c]) for c in cols})


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / population deviation; zero deviation gives 0."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first().asDict()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if m is None:
            out[c] = F.col(c).cast("double")
        elif not s:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def filter_zscore(df: DataFrame, cols: Sequence[str], limit: float = 3.0) -> DataFrame:
    """Complete rows whose every |z| (population deviation, over those rows) is below ``limit``."""
    complete = df.dropna(subset=list(cols))
    row = complete.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first().asDict()
    cond = F.lit(True)
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if m is None:
            continue
        z = F.lit(0.0) if not s else F.abs((F.col(c) - F.lit(m)) / F.lit(s))
        cond = cond & (z < limit)
    return complete.where(cond)


def drop_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Removes rows whose ``col`` equals one of ``values``; NULLs stay."""
    cond = F.lit(False)
    for v in values:
        cond = cond | F.col(col).eqNullSafe(F.lit(v))
    return df.where(~cond)


def skew_report(df: DataFrame, cols: Sequence[str], skew_limit: float = 2.0, kurt_limit: float = 2.0,
                zero_share: float = 0.02) -> list[dict]:
    """Flags columns with |skewness| > limit and |kurtosis| > limit and picks log or log1p.

    ``log`` is chosen when zeros are at most ``zero_share`` of all rows, else ``log1p``; the
    shape after the transform is measured over the values it accepts (x > 0 or x >= 0).
    """
    spark = df.sparkSession
    total = df.count()
    zeros = df.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in cols]).first().asDict()
    before = {r["column_name"]: r for r in stats.moments(df, cols).collect()}
    logged = df.select(*[F.when(F.col(c) > 0, F.log(c)).alias(f"{c}|log") for c in cols],
                       *[F.when(F.col(c) >= 0, F.log1p(c)).alias(f"{c}|log1p") for c in cols])
    after = {r["column_name"]: r for r in stats.moments(logged, logged.columns).collect()}
    out = []
    for c in cols:
        b = before.get(c)
        sk = b["skewness"] if b else None
        ku = b["kurtosis"] if b else None
        flagged = bool(sk is not None and ku is not None and abs(sk) > skew_limit and abs(ku) > kurt_limit)
        transform = None
        a = None
        if flagged:
            transform = "log" if (total and zeros[c] / total <= zero_share) else "log1p"
            a = after.get(f"{c}|{transform}")
        out.append(dict(column_name=c, skewness=sk, kurtosis=ku, stddev=b["stddev"] if b else None,
                        flagged=flagged, transform=transform,
                        skewness_after=a["skewness"] if a else None,
                        kurtosis_after=a["kurtosis"] if a else None,
                        stddev_after=a["stddev"] if a else None))
    del spark
    return out


def log_transform(df: DataFrame, key: str, report: list[dict]) -> DataFrame:
    """Long rows ``(key, column_name, transform, value)`` for every flagged column.

    Only rows valid for every applied transform are kept (x > 0 for log, x >= 0 for log1p).
    """
    flagged = [r for r in report if r["flagged"]]
    if not flagged:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column_name string, transform string, value double")
    cond = F.lit(True)
    for r in flagged:
        c = F.col(r["column_name"])
        cond = cond & ((c > 0) if r["transform"] == "log" else (c >= 0))
    kept = df.where(cond)
    parts = F.array(*[F.struct(F.lit(r["column_name"]).alias("column_name"), F.lit(r["transform"]).alias("transform"),
                               (F.log(r["column_name"]) if r["transform"] == "log" else F.log1p(r["column_name"])).alias("value"))
                      for r in flagged])
    return kept.select(key, F.explode(parts).alias("t")).select(key, "t.column_name", "t.transform", "t.value")


def _box_cox_expr(x: Column, lam: Column) -> Column:
    return F.when(F.abs(lam) < 1e-12, F.log(x)).otherwise((F.pow(x, lam) - 1) / lam)


def box_cox_lambdas(df: DataFrame, cols: Sequence[str], lo: float = -5.0, hi: float = 5.0,
                    grid: int = 101, rounds: int = 4, shifts: dict | None = None) -> dict:
    """Maximum-likelihood Box-Cox lambda per column over [lo, hi].

    Log-likelihood: (lambda - 1) * sum(ln x) - n / 2 * ln(var_pop(boxcox(x, lambda))).
    Each round evaluates a grid of lambdas in one aggregate (values x grid, reduced
    map-side; ``var_pop`` is Spark's stable streaming variance), then narrows the grid
    around the best point. Returns ``{column: (n, lambda, llf)}`` for columns with at least
    two positive values and nonzero variance.
    """
    shifts = shifts or {}
    vals = stats.long_values(df.select(*[(F.col(c) + F.lit(float(shifts.get(c, 0.0)))).alias(c) for c in cols]), cols)
    vals = vals.where(F.col("value") > 0)
    spark = df.sparkSession
    bounds = {c: (lo, hi) for c in cols}
    best: dict = {}
    for _ in range(rounds):
        lam_rows = []
        for c, (a, b) in bounds.items():
            step = (b - a) / (grid - 1)
            lam_rows += [(c, a + i * step) for i in range(grid)]
        lams = spark.createDataFrame(lam_rows, "column_name string, lam double")
        ev = (vals.join(F.broadcast(lams), "column_name")
              .groupBy("column_name", "lam")
              .agg(F.count("value").alias("n"), F.sum(F.log("value")).alias("slog"),
                   F.var_pop(_box_cox_expr(F.col("value"), F.col("lam"))).alias("v"))
              .where(F.col("v") > 0)
              .select("column_name", "lam", "n",
                      ((F.col("lam") - 1) * F.col("slog") - F.col("n") / 2 * F.log("v")).alias("llf")))
        top = ev.groupBy("column_name").agg(F.max(F.struct("llf", "lam", "n")).alias("b")).collect()
        for r in top:
            c = r["column_name"]
            if r["b"]["n"] < 2:
                continue
            best[c] = (int(r["b"]["n"]), float(r["b"]["lam"]), float(r["b"]["llf"]))
            a, b = bounds[c]
            step = (b - a) / (grid - 1)
            lam = r["b"]["lam"]
            bounds[c] = (max(lo, lam - step), min(hi, lam + step))
        bounds = {c: bounds[c] for c in best}
        if not bounds:
            break
    return best


def box_cox_column(c: str, lam: float, shift: float = 0.0) -> Column:
    x = F.col(c) + F.lit(float(shift))
    if abs(lam) < 1e-12:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)


def auto_deskew(df: DataFrame, key: str, cols: Sequence[str], threshold: float = 1.0) -> DataFrame:
    """Box-Cox every column with |corrected skewness| > threshold, shifted positive first.

    A column whose minimum is <= 0 is shifted by |min| + 0.01. Output is long:
    ``(key, column_name, lambda, value)``; NULL stays NULL.
    """
    mom = {r["column_name"]: r for r in stats.moments(df, cols).collect()}
    treated = [c for c in cols if mom.get(c) and mom[c]["skewness"] is not None and abs(mom[c]["skewness"]) > threshold]
    if not treated:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column_name string, lambda double, value double")
    mins = df.agg(*[F.min(c).alias(c) for c in treated]).first().asDict()
    shifts = {c: (abs(mins[c]) + 0.01) if mins[c] <= 0 else 0.0 for c in treated}
    lams = box_cox_lambdas(df, treated, shifts=shifts)
    treated = [c for c in treated if c in lams]
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(lams[c][1]).alias("lambda"),
                               box_cox_column(c, lams[c][1], shifts[c]).alias("value")) for c in treated])
    return df.select(key, F.explode(parts).alias("t")).select(key, "t.column_name", "t.lambda", "t.value")


def deskew_by_log_or_power(df: DataFrame, key: str, cols: Sequence[str], threshold: float = 1.0,
                           power: int = 10) -> DataFrame:
    """Logarithm of right-skewed columns and a high power of left-skewed ones; no fitted parameter.

    A column is treated when its corrected skewness lies beyond the threshold, and shifted by
    |min| + 0.01 first when its minimum is not positive. Output is long:
    ``(key, column_name, transform, value)``; NULL stays NULL.
    """
    skewness = {r["column_name"]: r["skewness"] for r in stats.moments(df, cols).collect()}
    treated = [c for c in cols if skewness.get(c) is not None and abs(skewness[c]) > threshold]
    if not treated:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column_name string, transform string, value double")
    lowest = df.agg(*[F.min(c).alias(c) for c in treated]).first()
    values = []
    for c in treated:
        x = F.col(c) + F.lit(abs(lowest[c]) + 0.01 if lowest[c] <= 0 else 0.0)
        name, value = ("log", F.log(x)) if skewness[c] > 0 else ("power", F.pow(x, F.lit(power)))
        values.append(F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("transform"), value.alias("value")))
    return df.select(key, F.inline(F.array(*values)))


def log_likelihood_box_cox(values: Sequence[float], lam: float) -> float:
    """Box-Cox log-likelihood of a small list, for checking the distributed search."""
    y = [math.log(v) if abs(lam) < 1e-12 else (v ** lam - 1) / lam for v in values]
    n = len(y)
    m = sum(y) / n
    var = sum((t - m) ** 2 for t in y) / n
    return (lam - 1) * sum(math.log(v) for v in values) - n / 2 * math.log(var)
