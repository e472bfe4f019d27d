"""Cohort cleaning and profiling jobs.

The training table turns the corticosteroid cohort (one row per report x drug x therapy x
reaction x outcome) into one labelled row per case: sparse columns dropped, ages in years,
weights in pounds, zeros as missing and death (``outc_cod = 'DE'``) as the label.
Profiling jobs describe the cohort or the training table column by column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.functions.columns import age_in_years, binary_label, weight_in_lbs, zero_to_null
from rxspark.operators import clean, profile, stats
from rxspark.operators import relational as rel
from rxspark.plans.reports import (
    AGE_IN_YEARS_SQL, BUILD_COHORT_SQL, COHORT_COLUMNS, WEIGHT_IN_LBS_SQL, cohort_rows,
)
from rxspark.session import run_folder

LABEL = "outc_cod_DE"
KEY = "caseid"
NUMERIC_FEATURES = ("age_in_yrs", "wt_in_lbs", "dose_amt")
TEXT_FEATURES = ("mfr_sndr", "sex", "occr_country", "drugname", "route", "dechal", "rechal")
TRAINING_COLUMNS = ("caseid", "mfr_sndr", "age_in_yrs", "sex", "wt_in_lbs", "occr_country",
                    "drugname", "route", "dechal", "rechal", "dose_amt", "outc_cod_DE")
# Training columns derived from a cohort column of another name.
DERIVED_FROM = {"age_in_yrs": "age", "wt_in_lbs": "wt", "outc_cod_DE": "outc_cod"}


def training_table_of(cohort: DataFrame, sparse_threshold: float = 0.95) -> DataFrame:
    """One labelled row per case from cohort rows (see module docstring).

    Per case the label is its largest; among the rows with that label the one whose output
    values, in column order, are smallest (NULLs last) is kept. The pick is a ``min`` over a
    struct, aggregated map-side, so a case with very many rows is never sorted in one task.
    """
    kept, dropped = clean.drop_sparse_columns(cohort, sparse_threshold)
    present = set(kept.columns)
    cols = [c for c in TRAINING_COLUMNS if DERIVED_FROM.get(c, c) in present or c == LABEL]
    measured = [c for c in ("age", "wt", "dose_amt") if c in present]
    if measured:
        kept = kept.dropna(how="all", subset=measured)
    conv = {}
    if "age_in_yrs" in cols:
        conv["age_in_yrs"] = zero_to_null(age_in_years("age", "age_cod"))
    if "wt_in_lbs" in cols:
        conv["wt_in_lbs"] = zero_to_null(weight_in_lbs("wt", "wt_cod"))
    if "dose_amt" in cols:
        conv["dose_amt"] = zero_to_null(F.col("dose_amt"))
    conv[LABEL] = binary_label("outc_cod", "DE") if "outc_cod" in present else F.lit(0)
    rows = kept.withColumns(conv).select(*cols)
    order = [(-F.col(LABEL)).alias("neg_label")] + [profile_key(c) for c in cols if c != KEY]
    del dropped
    return clean.collapse_by_min(rows, KEY, order, cols).select(*cols)


def profile_key(c: str):
    return clean.nulls_last_key(c)


def training_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds the training table from the cohort, writes it as Parquet and reads it back.

    The cohort join runs once and is written first; the sparsity check and the collapse
    then scan the written cohort instead of repeating the join.
    """
    out = out or run_folder(spark, "training_table")
    cohort_path = os.path.join(out, "cohort")
    cohort_rows(spark, root).write.mode("overwrite").parquet(cohort_path)
    path = os.path.join(out, "training_table")
    training_table_of(spark.read.parquet(cohort_path)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def missing_values(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL in any column: their key, the names of those columns in table order, and how many."""
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns]))
    return rel.rows_with_nulls(df, df.columns).select(
        key, F.array_join(lacking, ",").alias("missing"), F.size(lacking).alias("n"))


def incomplete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Training cases that lack a value, with what they lack, to be completed or left out."""
    return missing_values(training_table(spark, root), KEY)


def complete_case_table_of(cohort: DataFrame) -> DataFrame:
    """Earlier cleaning variant: complete rows only, ages given in years only.

    Per case one row with the case's largest label is kept, preferring a row that has age,
    sex, weight, route and dose and an age unit of ``YR``; the case stays only if that row
    passes those tests. Weight is converted to pounds; age stays as given.
    """
    complete = (F.col("age").isNotNull() & F.col("sex").isNotNull() & F.col("wt").isNotNull()
                & F.col("route").isNotNull() & F.col("dose_amt").isNotNull()
                & F.coalesce(F.col("age_cod") == "YR", F.lit(False)))
    rows = cohort.select(
        KEY, "age", weight_in_lbs("wt", "wt_cod").alias("wt_in_lbs"), "dose_amt",
        binary_label("outc_cod", "DE").alias(LABEL), complete.alias("_ok"))
    order = [(-F.col(LABEL)).alias("neg_label"), (~F.col("_ok")).alias("fails"),
             clean.nulls_last_key("age"), clean.nulls_last_key("wt_in_lbs"),
             clean.nulls_last_key("dose_amt")]
    cols = [KEY, "age", "wt_in_lbs", "dose_amt", LABEL, "_ok"]
    best = clean.collapse_by_min(rows, KEY, order, cols)
    return best.where(F.col("_ok")).select(KEY, "age", "wt_in_lbs", "dose_amt", LABEL)


def complete_case_table(spark: SparkSession, root: str) -> DataFrame:
    return complete_case_table_of(cohort_rows(spark, root))


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort column's NULL share and whether it survives the 95% sparsity cut."""
    return profile.sparse_columns(cohort_rows(spark, root), 0.95)


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL values per cohort column."""
    return profile.distinct_counts(cohort_rows(spark, root), COHORT_COLUMNS)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share per cohort column."""
    return profile.null_profile(cohort_rows(spark, root), COHORT_COLUMNS)


def zero_profile(spark: SparkSession, root: str) -> DataFrame:
    """Zero count and share per numeric cohort column."""
    cohort = cohort_rows(spark, root)
    return profile.zero_profile(cohort, profile.numeric_columns(cohort))


def null_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Cases per pattern of missing training-table columns."""
    t = training_table(spark, root)
    return profile.null_patterns(t, [c for c in t.columns if c != KEY])


def feature_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.histogram(training_table(spark, root), NUMERIC_FEATURES, 10)


def feature_density(spark: SparkSession, root: str) -> DataFrame:
    return profile.kernel_density(training_table(spark, root), NUMERIC_FEATURES, 50)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.box_stats(training_table(spark, root), NUMERIC_FEATURES)


def feature_moments(spark: SparkSession, root: str) -> DataFrame:
    return stats.moments(training_table(spark, root), NUMERIC_FEATURES)


def cohort_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root)
    return profile.quality_report(t, [c for c in t.columns if c != KEY])


def feature_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(training_table(spark, root), TEXT_FEATURES)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    return profile.label_balance(training_table(spark, root), LABEL)


def filter_zscore(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root).select(KEY, *NUMERIC_FEATURES, LABEL)
    return clean.filter_zscore(t, NUMERIC_FEATURES, 3.0)


def drop_dose_errors(spark: SparkSession, root: str) -> DataFrame:
    """Removes doses of exactly 30000 (known entry errors); missing doses stay."""
    return clean.drop_values(training_table(spark, root), "dose_amt", [30000.0])


SKEW_SCHEMA = ("column_name string, skewness double, kurtosis double, stddev double, flagged boolean, "
               "transform string, skewness_after double, kurtosis_after double, stddev_after double")


def skew_report(spark: SparkSession, root: str) -> DataFrame:
    rep = clean.skew_report(training_table(spark, root), NUMERIC_FEATURES)
    cols = [f.split()[0] for f in SKEW_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rep], SKEW_SCHEMA)


def log_transform(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root)
    return clean.log_transform(t, KEY, clean.skew_report(t, NUMERIC_FEATURES))


def box_cox(spark: SparkSession, root: str) -> DataFrame:
    lams = clean.box_cox_lambdas(training_table(spark, root), NUMERIC_FEATURES)
    rows = [(c, *lams[c]) for c in NUMERIC_FEATURES if c in lams]
    return spark.createDataFrame(rows, "column_name string, n bigint, lambda double, llf double")


def auto_deskew(spark: SparkSession, root: str) -> DataFrame:
    return clean.auto_deskew(training_table(spark, root), KEY, NUMERIC_FEATURES, 1.0)


def deskew_by_log_or_power(spark: SparkSession, root: str) -> DataFrame:
    """Skewed numeric features of the training table as logarithm or tenth power, one row per case and feature."""
    table = training_table(spark, root)
    return clean.deskew_by_log_or_power(table, KEY, [c for c in NUMERIC_FEATURES if c in table.columns])


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root).select(KEY, *NUMERIC_FEATURES)
    return clean.impute_median(t, NUMERIC_FEATURES)


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root).select(KEY, *TEXT_FEATURES)
    return clean.impute_mode(t, TEXT_FEATURES)


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root).select(KEY, *NUMERIC_FEATURES)
    return clean.min_max_scale(t, NUMERIC_FEATURES)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root).select(KEY, *NUMERIC_FEATURES)
    return clean.standardize(t, NUMERIC_FEATURES)


def one_hot_long(df: DataFrame, key: str, cols, vocab: dict | None = None) -> DataFrame:
    """Long one-hot rows ``(key, feature, column_name, indicator)`` over each vocabulary.

    The vocabulary (distinct non-NULL values per feature) is computed once and broadcast;
    its size is the number of distinct values, not rows.
    """
    spark = df.sparkSession
    if vocab is None:
        pairs = stats.long_text(df, cols).distinct()
        voc = pairs.select(F.col("column_name").alias("feature"), F.col("value"))
    else:
        voc = spark.createDataFrame([(f, v) for f, vs in vocab.items() for v in vs], "feature string, value string")
    vals = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("have")) for c in cols])).alias("kv")
    ).select(key, "kv.feature", "kv.have")
    joined = vals.join(voc, "feature")
    return joined.select(key, "feature", F.concat(F.col("feature"), F.lit("_"), F.col("value")).alias("column_name"),
                         F.coalesce((F.col("have") == F.col("value")).cast("int"), F.lit(0)).alias("indicator"))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    t = training_table(spark, root)
    return one_hot_long(t, KEY, TEXT_FEATURES)


def _sql_list(cols) -> str:
    return ", ".join(cols)

TRAINING_TABLE_SQL = f"""
WITH c AS ({BUILD_COHORT_SQL}),
r AS (
  SELECT caseid, mfr_sndr, nullif({AGE_IN_YEARS_SQL}, 0.0) AS age_in_yrs, sex,
         nullif({WEIGHT_IN_LBS_SQL}, 0.0) AS wt_in_lbs, occr_country, drugname, route, dechal,
         rechal, nullif(dose_amt, 0.0) AS dose_amt,
         CAST(CASE WHEN outc_cod = 'DE' THEN 1 ELSE 0 END AS INTEGER) AS outc_cod_DE
  FROM c WHERE NOT (age IS NULL AND wt IS NULL AND dose_amt IS NULL))
SELECT {_sql_list(TRAINING_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY caseid ORDER BY outc_cod_DE DESC,
    {", ".join(f"{c} ASC NULLS LAST" for c in TRAINING_COLUMNS[1:])}) AS rn FROM r)
WHERE rn = 1
"""

_NUMERIC_COHORT = ("primaryid", "caseid", "caseversion", "event_dt", "mfr_dt", "init_fda_dt", "fda_dt",
                   "age", "wt", "rept_dt", "last_case_version", "drug_seq", "val_vbm", "cum_dose_chr",
                   "dose_amt", "dsg_drug_seq", "start_dt", "end_dt", "dur")


def _over_cohort(select: str, cols) -> str:
    parts = " UNION ALL ".join(select.format(c=c) for c in cols)
    return f"WITH c AS ({BUILD_COHORT_SQL}) {parts}"


def _over_training(body: str) -> str:
    return f"WITH t AS ({TRAINING_TABLE_SQL}) {body}"


NULL_PROFILE_SQL = _over_cohort(
    "SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, "
    "CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count({c})) / count(*) END AS share FROM c",
    COHORT_COLUMNS)
DROP_SPARSE_COLUMNS_SQL = _over_cohort(
    "SELECT '{c}' AS column_name, (count(*) - count({c})) / count(*) AS null_share, "
    "(count(*) - count({c})) / count(*) < 0.95 AS kept FROM c", COHORT_COLUMNS)
COLUMN_CARDINALITY_SQL = _over_cohort(
    "SELECT '{c}' AS column_name, count(DISTINCT {c}) AS \"distinct\" FROM c", COHORT_COLUMNS)
ZERO_PROFILE_SQL = _over_cohort(
    "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS zeros, "
    "CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE {c} = 0) / count(*) END AS share FROM c",
    _NUMERIC_COHORT)
LABEL_BALANCE_SQL = _over_training(
    "SELECT outc_cod_DE, count(*) AS n, count(*) / (SELECT count(*) FROM t) AS share FROM t GROUP BY outc_cod_DE")
FEATURE_VALUE_COUNTS_SQL = _over_training(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, count(*) / (SELECT count(*) FROM t) AS share "
    f"FROM t GROUP BY {c}" for c in TEXT_FEATURES))
NULL_PATTERNS_SQL = _over_training(
    "SELECT " + " || ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in TRAINING_COLUMNS[1:])
    + " AS pattern, count(*) AS n FROM t GROUP BY pattern")
FEATURE_MOMENTS_SQL = _over_training(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"skewness({c}) AS skewness, kurtosis({c}) AS kurtosis FROM t" for c in NUMERIC_FEATURES))
MIN_MAX_SCALE_SQL = _over_training(
    "SELECT caseid, " + ", ".join(
        f"CASE WHEN (SELECT max({c}) - min({c}) FROM t) = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
        f"ELSE ({c} - (SELECT min({c}) FROM t)) / (SELECT max({c}) - min({c}) FROM t) END AS {c}"
        for c in NUMERIC_FEATURES) + " FROM t")
STANDARDIZE_SQL = _over_training(
    "SELECT caseid, " + ", ".join(
        f"CASE WHEN (SELECT stddev_pop({c}) FROM t) = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
        f"ELSE ({c} - (SELECT avg({c}) FROM t)) / (SELECT stddev_pop({c}) FROM t) END AS {c}"
        for c in NUMERIC_FEATURES) + " FROM t")
IMPUTE_MEDIAN_SQL = _over_training(
    "SELECT caseid, " + ", ".join(
        f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM t)) AS {c}" for c in NUMERIC_FEATURES) + " FROM t")
IMPUTE_MODE_SQL = _over_training(
    "SELECT caseid, " + ", ".join(
        f"coalesce({c}, (SELECT {c} FROM t WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)) AS {c}" for c in TEXT_FEATURES) + " FROM t")
FILTER_ZSCORE_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
k AS (SELECT caseid, age_in_yrs, wt_in_lbs, dose_amt, outc_cod_DE FROM t
      WHERE age_in_yrs IS NOT NULL AND wt_in_lbs IS NOT NULL AND dose_amt IS NOT NULL),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_FEATURES)} FROM k)
SELECT caseid, age_in_yrs, wt_in_lbs, dose_amt, outc_cod_DE FROM k, s
WHERE {" AND ".join(f"(CASE WHEN s_{c} = 0 THEN 0.0 ELSE abs(({c} - m_{c}) / s_{c}) END) < 3" for c in NUMERIC_FEATURES)}
"""
DROP_DOSE_ERRORS_SQL = _over_training(
    f"SELECT {_sql_list(TRAINING_COLUMNS)} FROM t WHERE dose_amt IS NULL OR dose_amt <> 30000")
BOX_STATS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
l AS (UNPIVOT (SELECT age_in_yrs, wt_in_lbs, dose_amt FROM t) ON age_in_yrs, wt_in_lbs, dose_amt
      INTO NAME column_name VALUE value),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, median, q3, iqr, lower_fence, upper_fence,
       min(value) FILTER (WHERE value BETWEEN lower_fence AND upper_fence) AS whisker_low,
       max(value) FILTER (WHERE value BETWEEN lower_fence AND upper_fence) AS whisker_high,
       count(*) FILTER (WHERE NOT (value BETWEEN lower_fence AND upper_fence)) AS outliers
FROM f JOIN l ON f.column_name = l.column_name
GROUP BY f.column_name, q1, median, q3, iqr, lower_fence, upper_fence
"""
FEATURE_HISTOGRAM_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
l AS (UNPIVOT (SELECT age_in_yrs, wt_in_lbs, dose_amt FROM t) ON age_in_yrs, wt_in_lbs, dose_amt
      INTO NAME column_name VALUE value),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY column_name),
b AS (SELECT l.column_name, CASE WHEN hi = lo THEN 1
             ELSE least(CAST(floor((value - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS bin
      FROM l JOIN r ON l.column_name = r.column_name),
g AS (SELECT column_name, CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower,
             CASE WHEN i = 10 THEN hi ELSE lo + i * (hi - lo) / 10 END AS upper
      FROM r, range(1, 11) AS s(i))
SELECT g.column_name, g.bin, lower, upper, count(b.bin) AS n
FROM g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin
GROUP BY g.column_name, g.bin, lower, upper
"""
ONE_HOT_ENCODE_SQL = _over_training(" UNION ALL ".join(
    f"SELECT t.caseid, '{c}' AS feature, '{c}_' || v.value AS column_name, "
    f"CAST(coalesce(t.{c} = v.value, false) AS INTEGER) AS indicator "
    f"FROM t, (SELECT DISTINCT {c} AS value FROM t WHERE {c} IS NOT NULL) v" for c in TEXT_FEATURES))
INCOMPLETE_CASES_SQL = f"""
SELECT * FROM (SELECT caseid, concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in TRAINING_COLUMNS)}) AS missing,
                      ({" + ".join(f"({c} IS NULL)::INT" for c in TRAINING_COLUMNS)}) AS n FROM ({TRAINING_TABLE_SQL})) WHERE n > 0
"""
