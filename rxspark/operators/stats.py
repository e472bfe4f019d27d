"""Distributed summary statistics: exact quantiles, moments, describe.

Exact quantiles never sort a column. One aggregate sketches it, which brackets each wanted order
statistic between two values. The next one counts exactly what lies below the bracket and gathers or
sketches what lies inside, so each pass over the data leaves about 0.3 % of the values of the one
before. Two passes do for millions of rows, four for a trillion. Nothing is shuffled but sketches,
counts and the few values of the last brackets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quantiles by which a sketched bracket is narrowed, and how many values of a bracket are gathered.
STEPS = 1000
GATHERED = 10_000


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value double)`` rows for every non-NULL value of ``cols``."""
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in cols
        ])).alias("kv")
    ).select("kv.column_name", "kv.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def long_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value string)`` rows for every non-NULL value of ``cols``."""
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols
        ])).alias("kv")
    ).select("kv.column_name", "kv.value")
    return stacked.where(F.col("value").isNotNull())


def number(c: str) -> F.Column:
    """Column ``c`` as a double, NaN taken as NULL."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


@dataclass(frozen=True)
class Bracket:
    """Values strictly between ``low`` and ``high`` (None: no bound); ``few`` if a task can hold them."""

    column: str
    low: float | None = None
    high: float | None = None
    few: bool = False

    def inner(self) -> F.Column:
        """The column's values inside the bracket, others as NULL."""
        x, inside = F.col(self.column), F.lit(True)
        if self.low is not None:
            inside = inside & (x > self.low)
        if self.high is not None:
            inside = inside & (x < self.high)
        return F.when(inside, x)

    def measures(self, inner: str, steps: F.Column) -> list[F.Column]:
        """Values below ``low``, at ``low``, inside and at ``high``, then the inner values or quantiles of them."""
        x = F.col(self.column)
        return [F.lit(0) if self.low is None else F.count_if(x < self.low),
                F.lit(0) if self.low is None else F.count_if(x == self.low),
                F.count(inner),
                F.lit(0) if self.high is None else F.count_if(x == self.high),
                F.sort_array(F.collect_list(inner)) if self.few else F.percentile_approx(inner, steps, 10 * STEPS)]

    def locate(self, rank: int, below: int, at_low: int, inside: int, at_high: int,
               values: list[float] | None) -> float | Bracket:
        """The value of this rank among the column's values (from 0), or a narrower bracket around it."""
        at = rank - below - at_low
        if at < 0:
            return self.low if rank >= below else Bracket(self.column, None, self.low)
        if at >= inside:
            return self.high if at < inside + at_high else Bracket(self.column, self.high, None)
        if self.few:
            return values[at]
        step = at * STEPS // inside  # the sketch is off by a tenth of a step at most
        return Bracket(self.column, values[step - 1] if step else self.low,
                       values[step + 2] if step + 2 <= STEPS else self.high, inside * 4 // STEPS <= GATHERED)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles with linear interpolation between order statistics.

    Returns ``{column: {p: value}}``; NULL and NaN are skipped, and a column without values maps every
    p to None. ``df`` is read once per pass, so it should be cheap to read again.
    """
    numbers = df.select(*[number(c).alias(c) for c in dict.fromkeys(cols)])
    steps = F.expr(f"array({', '.join(f'{k / STEPS}D' for k in range(STEPS + 1))})")
    sizes: dict[str, int] = {}
    found: dict[tuple[str, int], float] = {}
    wanted: dict[Bracket, set[int]] = {Bracket(c): set() for c in cols}
    while wanted:
        brackets = list(wanted)
        inner = numbers.select("*", *[b.inner().alias(f"inside {k}") for k, b in enumerate(brackets)])
        row = inner.agg(*[F.struct(*b.measures(f"inside {k}", steps)) for k, b in enumerate(brackets)]).first()
        narrower: dict[Bracket, set[int]] = {}
        for bracket, measured in zip(brackets, row):
            c = bracket.column
            if c not in sizes:
                sizes[c] = measured[2]
                wanted[bracket] = {r for p in probs for r in _ranks(sizes[c], p)} if sizes[c] else set()
            for rank in wanted[bracket]:
                place = bracket.locate(rank, *measured)
                if isinstance(place, Bracket):
                    narrower.setdefault(place, set()).add(rank)
                else:
                    found[c, rank] = place
        wanted = narrower
    result: dict[str, dict[float, float | None]] = {c: {float(p): None for p in probs} for c in cols}
    for c in [c for c in cols if sizes[c]]:
        for p in probs:
            low, high = (found[c, r] for r in _ranks(sizes[c], p))
            share = (sizes[c] - 1) * float(p) % 1
            result[c][float(p)] = low if low == high else low + share * (high - low)
    return result


def _ranks(n: int, p: float) -> tuple[int, int]:
    return math.floor((n - 1) * float(p)), math.ceil((n - 1) * float(p))


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column with values: n, mean, sample deviation, corrected skewness and kurtosis.

    One aggregate over all columns; NULL and NaN are skipped.
    """
    parts = {"n": F.count, "mean": F.avg, "stddev": F.stddev_samp, "m2": F.var_pop, "g1": F.skewness, "g2": F.kurtosis}
    rows = df.agg(*[F.struct(F.lit(c).alias("column_name"), *[f(number(c)).alias(k) for k, f in parts.items()]).alias(f"c{i}")
                    for i, c in enumerate(cols)])
    n = F.col("n").cast("double")
    return rows.select(F.inline(F.array(*rows.columns))).where("n > 0").select(
        "column_name", "n", "mean", "stddev",
        F.when((n >= 3) & (F.col("m2") > 0), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
        F.when((n >= 4) & (F.col("m2") > 0),
               ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurtosis"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    quartiles = exact_quantiles(df, cols, (0.25, 0.5, 0.75))
    parts = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    row = df.agg(*[F.struct(*[f(number(c)).alias(f.__name__) for f in parts]).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    return df.sparkSession.createDataFrame(
        [(c, n, mean, stddev, low, *quartiles[c].values(), high) for c, (n, mean, stddev, low, high) in zip(cols, row)],
        "column_name string, n bigint, mean double, stddev double, min double, q1 double, median double, q3 double, max double")
