"""Utilization loading jobs: curation of yearly files, typed loads with rejects, partitioned
layouts with pruning, partition manifests and SQL over files in place.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxspark.functions.columns import FULL_NAME_RULES, canonicalize, parse_count, parse_strict_int
from rxspark.plans.utilization import CANONICAL_NAME_SQL, PRESCRIPTIONS_SQL
from rxspark.session import run_folder
from rxspark.sources import files
from rxspark.sources.tables import read_table

UTILIZATION_SCHEMA = T.StructType([
    T.StructField("utilization_type", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("ndc", T.StringType()), T.StructField("labeler_code", T.StringType()),
    T.StructField("product_code", T.StringType()), T.StructField("package_size", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("suppression_used", T.BooleanType()), T.StructField("product_name", T.StringType()),
    T.StructField("units_reimbursed", T.DecimalType(18, 3)),
    T.StructField("number_of_prescriptions", T.IntegerType()),
    T.StructField("total_amount_reimbursed", T.DecimalType(18, 2)),
    T.StructField("medicaid_amount_reimbursed", T.DecimalType(18, 2)),
    T.StructField("non_medicaid_amount_reimbursed", T.DecimalType(18, 2)),
])
# Other spellings of column names seen across yearly layouts, mapped to the canonical name.
COLUMN_ALIASES = {"supression_used": "suppression_used", "suppression": "suppression_used",
                  "units_reimbursed_": "units_reimbursed"}


def normalize_layout(df: DataFrame, aliases: dict = COLUMN_ALIASES) -> DataFrame:
    """Lower-cases names, applies aliases; columns outside the target layout are dropped."""
    renamed = df.toDF(*[aliases.get(c.strip().lower(), c.strip().lower()) for c in df.columns])
    return renamed


def typed_utilization(df: DataFrame, rules=FULL_NAME_RULES) -> DataFrame:
    """Text columns to the curated types; counts parsed leniently, names canonicalized."""
    present = set(df.columns)
    out = []
    for f in UTILIZATION_SCHEMA.fields:
        if f.name not in present:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name == "number_of_prescriptions":
            out.append(parse_count(f.name).alias(f.name))
        elif f.name == "product_name":
            out.append(canonicalize(F.col(f.name), rules).alias(f.name))
        else:
            out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*out)


def curate_utilization_files(spark: SparkSession, paths: Sequence[str], dest: str,
                             table: str = "utilization_curated", null_value: str = "NA") -> DataFrame:
    """Yearly headered files to one typed, canonical table partitioned by year.

    Each file is read as text with its own header (so layouts may differ), normalised,
    then the files are stacked by column name. The result is written partitioned by
    ``year`` and registered as an external table for SQL.
    """
    frames = [normalize_layout(files.read_csv(spark, p, header=True, null_value=null_value)) for p in paths]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    curated = typed_utilization(stacked)
    curated.write.mode("overwrite").partitionBy("year").parquet(dest)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=dest, source="parquet")
    spark.catalog.recoverPartitions(table)
    cols = [f.name for f in UTILIZATION_SCHEMA.fields]
    return spark.table(table).select(*cols)


@dataclass
class LoadResult:
    accepted: DataFrame
    rejected: DataFrame
    rejected_count: int
    written: bool
    message: str


def load_typed(df: DataFrame, schema: T.StructType, target: str, error_dir: str,
               max_errors: int = 0) -> LoadResult:
    """Loads rows by column position into ``schema``, diverting rows that fail a type.

    A row is rejected when any non-NULL value fails its type (integers must be an optional
    sign and digits). Rejects, few by nature, are written first with their original text
    and a reason, and counted from that folder; above ``max_errors`` the target is not
    written. Otherwise a second, column-pruned pass over the source writes the typed rows.
    Nothing but the rejects and the target is written.
    """
    spark = df.sparkSession
    text = df.select(*[F.col(c).cast("string").alias(f"_t{i}") for i, c in enumerate(df.columns)])
    typed, bad = [], []
    for i, f in enumerate(schema.fields):
        src = F.col(f"_t{i}")
        if isinstance(f.dataType, T.IntegerType):
            v = parse_strict_int(src)
        else:
            v = src.try_cast(f.dataType)
        typed.append(v.alias(f.name))
        bad.append(F.when(src.isNotNull() & v.isNull(), F.lit(f.name)))
    failed = F.concat_ws(",", *bad)
    text.where(failed != "").select(
        *[F.col(f"_t{i}").alias(c) for i, c in enumerate(df.columns)],
        F.concat(F.lit("type mismatch: "), failed).alias("reason")).write.mode("overwrite").parquet(error_dir)
    rejected = spark.read.parquet(error_dir)
    n_bad = rejected.count()
    accepted = text.where(failed == "").select(*typed)
    if n_bad > max_errors:
        return LoadResult(accepted, rejected, n_bad, False,
                          f"{n_bad} rejected rows exceed the limit of {max_errors}; target not written")
    accepted.write.mode("overwrite").parquet(target)
    return LoadResult(spark.read.parquet(target), rejected, n_bad, True, "loaded")


def load_typed_utilization(spark: SparkSession, root: str, max_errors: int = 0,
                           out: str | None = None) -> DataFrame:
    """Typed load of the utilization lines; returns the accepted rows.

    With the default limit of zero errors the load fails when any row is rejected: the
    target table is not written, the rejects are in the error folder, and the accepted
    rows are still returned for inspection.
    """
    out = out or run_folder(spark, "load_typed_utilization")
    res = load_typed(read_table(spark, root, "utilization"), UTILIZATION_SCHEMA,
                     os.path.join(out, "typed"), os.path.join(out, "errors"), max_errors)
    return res.accepted


def read_utilization_partition(spark: SparkSession, root: str, year: int = 2020, quarter: int = 2,
                               out: str | None = None) -> DataFrame:
    """Writes utilization under year=/quarter= folders and reads one quarter back.

    The filter is on partition columns only, so the scan lists and opens just that folder
    (``PartitionFilters`` in the plan).
    """
    out = out or run_folder(spark, "read_utilization_partition")
    src = read_table(spark, root, "utilization")
    path = files.write_partitioned(src, os.path.join(out, "utilization"), ["year", "quarter"])
    back = files.read_partitioned(spark, path, (F.col("year") == year) & (F.col("quarter") == quarter))
    return back.select(*src.columns)


def partition_manifest(spark: SparkSession, path: str, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected partitions with whether data files exist, their row counts and a status.

    Files are listed by ``binaryFile`` (content never read); row counts come from the table
    with only partition columns selected, which Parquet answers from footers.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
               .select("path", *keys).groupBy(*keys).agg(F.count("*").alias("files")))
    rows = spark.read.parquet(path).groupBy(*keys).agg(F.count("*").alias("rows"))
    return (expected.join(listing, list(keys), "left").join(rows, list(keys), "left")
            .select(*keys, F.coalesce(F.col("files") > 0, F.lit(False)).alias("present"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .withColumn("status", F.when(F.col("present"), "ok").otherwise("missing")))


def check_utilization_manifest(spark: SparkSession, root: str, years=range(2018, 2022),
                               quarters=range(1, 5), out: str | None = None) -> DataFrame:
    """Writes utilization partitioned by year and quarter and checks all 16 partitions."""
    out = out or run_folder(spark, "check_utilization_manifest")
    path = files.write_partitioned(read_table(spark, root, "utilization"), os.path.join(out, "utilization"),
                                   ["year", "quarter"])
    expected = spark.createDataFrame([(y, q) for y in years for q in quarters], "year int, quarter int")
    return partition_manifest(spark, path, expected, ["year", "quarter"])


def external_view(spark: SparkSession, name: str, path: str, fmt: str = "csv", options: dict | None = None) -> str:
    """A temporary view that reads files in place (no copy), like an external table."""
    opts = {"path": path, **(options or {})}
    rendered = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING {fmt} OPTIONS ({rendered})")
    return name


def lines_per_year_in_place(spark: SparkSession, path: str, view: str = "utilization_files") -> DataFrame:
    """Per year: line count and distinct NDC texts, queried over the CSV files where they lie."""
    external_view(spark, view, path, "csv", {"header": "true"})
    return spark.sql(f"SELECT CAST(year AS INT) AS year, count(*) AS lines, count(DISTINCT ndc) AS distinct_ndc "
                     f"FROM {view} GROUP BY year")


CURATE_UTILIZATION_SQL = """
SELECT utilization_type, state, ndc, labeler_code, product_code, package_size, year, quarter,
  suppression_used, {canon} AS product_name, units_reimbursed, {presc} AS number_of_prescriptions,
  total_amount_reimbursed, medicaid_amount_reimbursed, non_medicaid_amount_reimbursed
FROM utilization
""".format(canon=CANONICAL_NAME_SQL, presc=PRESCRIPTIONS_SQL)
LOAD_TYPED_UTILIZATION_SQL = """
SELECT utilization_type, state, ndc, labeler_code, product_code, package_size, year, quarter,
  suppression_used, product_name, units_reimbursed,
  CAST(trim(number_of_prescriptions) AS INTEGER) AS number_of_prescriptions,
  total_amount_reimbursed, medicaid_amount_reimbursed, non_medicaid_amount_reimbursed
FROM utilization
WHERE number_of_prescriptions IS NULL OR regexp_full_match(trim(number_of_prescriptions), '[+-]?[0-9]+')
"""
READ_UTILIZATION_PARTITION_SQL = "SELECT * FROM utilization WHERE year = 2020 AND quarter = 2"
CHECK_UTILIZATION_MANIFEST_SQL = """
SELECT CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, count(u.year) > 0 AS present,
       count(u.year) AS rows, CASE WHEN count(u.year) > 0 THEN 'ok' ELSE 'missing' END AS status
FROM range(2018, 2022) AS ys(y) CROSS JOIN range(1, 5) AS qs(q)
LEFT JOIN utilization u ON u.year = y AND u.quarter = q
GROUP BY y, q
"""
QUERY_FILES_IN_PLACE_SQL = ("SELECT year, count(*) AS lines, count(DISTINCT ndc) AS distinct_ndc "
                            "FROM utilization GROUP BY year")
