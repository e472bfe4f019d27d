"""Distributed statistics against NumPy and pandas on small invented columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from rxspark.operators import clean, profile, stats


def frame(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, 997)] + [None, None]
    q = stats.exact_quantiles(frame(spark, vals), ["x"], (0.0, 0.25, 0.5, 0.75, 1.0))
    arr = np.array([v for v in vals if v is not None])
    for p in (0.0, 0.25, 0.5, 0.75, 1.0):
        assert math.isclose(q["x"][p], float(np.quantile(arr, p)), rel_tol=1e-12)


@pytest.mark.parametrize("gathered", [0, 40, 10_000])
def test_exact_quantiles_with_several_passes(spark, monkeypatch, gathered):
    """Few values may be gathered, so brackets are narrowed again and again; ties, infinities and NaN included."""
    monkeypatch.setattr(stats, "GATHERED", gathered)
    rng = np.random.default_rng(5)
    columns = {"wide": rng.normal(0, 1e6, 30_000), "ties": rng.choice([1.0, 2.0, 7.5], 30_000, p=[0.5, 0.499, 0.001]),
               "ends": np.concatenate([[-np.inf, np.inf, np.nan], rng.exponential(3, 29_997)])}
    df = spark.createDataFrame(pd.DataFrame(columns))
    probs = (0.0, 0.1, 0.5, 0.75, 0.9995, 1.0)
    got = stats.exact_quantiles(df, list(columns), probs)
    for c, values in columns.items():
        ordered = np.sort(values[~np.isnan(values)])
        for p in probs:
            at = (len(ordered) - 1) * p
            low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
            assert got[c][p] == (low if low == high else pytest.approx(low + at % 1 * (high - low), rel=1e-12))


def test_median_of_reference_list(spark):
    q = stats.exact_quantiles(frame(spark, [1, 2, 3, 4, 10, 50]), ["x"], (0.5,))
    assert q["x"][0.5] == 3.5


def test_quantiles_of_empty_column(spark):
    q = stats.exact_quantiles(frame(spark, [None, None]), ["x"], (0.5,))
    assert q["x"][0.5] is None


def test_corrected_moments_match_pandas(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0, 50.0]
    r = stats.moments(frame(spark, vals), ["x"]).first()
    s = pd.Series(vals)
    assert math.isclose(r.stddev, 19.043809, rel_tol=1e-6)
    assert math.isclose(r.skewness, s.skew(), rel_tol=1e-9)
    assert math.isclose(r.kurtosis, s.kurt(), rel_tol=1e-9)
    assert math.isclose(r.skewness, 2.306746, rel_tol=1e-6)


def test_moments_small_n_are_null(spark):
    r = stats.moments(frame(spark, [1.0, 2.0]), ["x"]).first()
    assert r.skewness is None and r.kurtosis is None and r.n == 2


def test_histogram_last_bin_closed_and_all_bins_present(spark):
    rows = profile.histogram(frame(spark, [0.0, 1.0, 5.0, 10.0, None]), ["x"], 10).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, 11))
    assert sum(r.n for r in rows) == 4
    assert {r.bin: r.n for r in rows if r.n} == {1: 1, 2: 1, 6: 1, 10: 1}


def test_histogram_constant_column(spark):
    rows = profile.histogram(frame(spark, [3.0, 3.0]), ["x"], 10).orderBy("bin").collect()
    assert rows[0].n == 2 and all(r.lower == 3.0 and r.upper == 3.0 for r in rows)


def test_box_stats_fences(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0, 50.0]
    r = profile.box_stats(frame(spark, vals), ["x"]).first()
    q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    iqr = q3 - q1
    assert math.isclose(r.q1, q1) and math.isclose(r.q3, q3)
    assert r.outliers == sum(1 for v in vals if v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr)
    assert r.whisker_high == max(v for v in vals if v <= q3 + 1.5 * iqr)


def test_kernel_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.5, 4.0, 7.0]
    rows = {r.point: r for r in profile.kernel_density(frame(spark, vals), ["x"], 50).collect()}
    n, s = len(vals), float(np.std(vals, ddof=1))
    h = s * n ** -0.2
    x = rows[10].x
    want = sum(math.exp(-(x - v) ** 2 / (2 * h * h)) for v in vals) / (n * h * math.sqrt(2 * math.pi))
    assert math.isclose(rows[10].density, want, rel_tol=1e-9)


def test_box_cox_finds_likelihood_maximum(spark):
    rng = np.random.default_rng(1)
    vals = [float(v) for v in np.exp(rng.normal(1.0, 0.5, 300))]
    lams = clean.box_cox_lambdas(frame(spark, vals), ["x"])
    n, lam, llf = lams["x"]
    assert n == 300 and -5 <= lam <= 5
    for d in (-0.01, 0.01):
        assert clean.log_likelihood_box_cox(vals, lam + d) <= llf + 1e-9
    assert math.isclose(clean.log_likelihood_box_cox(vals, lam), llf, rel_tol=1e-9)


def test_collapse_by_min_prefers_label_then_values_nulls_last(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, None, 1), (1, "b", 1), (1, "a", 0), (2, None, 0), (2, "z", 0)],
                               "k int, v string, y int")
    order = [(-F.col("y")).alias("ny"), clean.nulls_last_key("v")]
    got = {r.k: (r.v, r.y) for r in clean.collapse_by_min(df, "k", order, ["k", "v", "y"]).collect()}
    assert got == {1: ("b", 1), 2: ("z", 0)}
