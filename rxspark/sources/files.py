"""Delimited-text, JSON and partitioned-Parquet readers and writers, and file listings."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, paths, header: bool = True, null_value: str | None = None,
             schema: T.StructType | str | None = None, sep: str = ",", quote: str | None = '"',
             escape: str | None = None, infer: bool = False, **options) -> DataFrame:
    """Delimited text. Without a schema every column is text unless ``infer`` is set.

    ``quote=''`` takes quotes literally, so a stray double quote cannot swallow delimiters.
    Leading and trailing blanks are kept as data.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if quote is not None:
        reader = reader.option("quote", quote)
    if escape is not None:
        reader = reader.option("escape", escape)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(paths if isinstance(paths, (str, list)) else list(paths))


def read_headerless(spark: SparkSession, path: str, sep: str = ",", quote: str | None = '"',
                    escape: str | None = None, line_sep: str | None = None,
                    encoding: str | None = None) -> DataFrame:
    """Delimited text without a header; columns come back as ``_c0, _c1, ...`` text."""
    extra = {}
    if line_sep:
        extra["lineSep"] = line_sep
    if encoding:
        extra["encoding"] = encoding
    return read_csv(spark, path, header=False, sep=sep, quote=quote, escape=escape, **extra)


def write_csv(df: DataFrame, path: str, header: bool = True, quote_all: bool = False,
              escape: str = "\\", null_value: str | None = None, sep: str = ",",
              mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Delimited sink; blanks are written as they are. Returns ``path``."""
    w = (df.write.mode(mode).option("header", header).option("sep", sep)
         .option("quoteAll", quote_all).option("escape", escape)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        w = w.option("nullValue", null_value)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_single_csv(df: DataFrame, folder: str, name: str, header: bool = True,
                     quote_all: bool = False) -> str:
    """Exactly one named CSV file ``folder/name``.

    One file means one writer task, so this is for bounded exports (a filtered cohort, a
    joined extract); the rows stream through that task without being sorted or held.
    The part file is written into a staging folder this call creates, then renamed.
    """
    spark = df.sparkSession
    staging = os.path.join(folder, f"_staging_{name}")
    write_csv(df.coalesce(1), staging, header=header, quote_all=quote_all)
    fs, hstaging, jvm = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(hstaging) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name))
    if fs.exists(target):
        fs.delete(target, False)
    fs.rename(parts[0], target)
    fs.delete(hstaging, True)
    return os.path.join(folder, name)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> str:
    """Parquet under ``key=value`` folders, one folder level per key."""
    df.write.mode(mode).partitionBy(*keys).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, where=None, columns: Sequence[str] | None = None) -> DataFrame:
    """Partitioned Parquet; a filter on partition keys prunes folders before any file opens."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_json_docs(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One multi-line JSON document per file."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
