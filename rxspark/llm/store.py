"""Intermediate tables in the shared work folder, and picking rows by the decisions in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from the written rows: nothing upstream runs twice, and an
    executor that is lost takes no part of the result with it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_digest(text: str) -> Column:
    """SHA-256 of a text column; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def keep_rows(docs: DataFrame, fates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``fates`` keeps, with all their columns.

    ``fates`` has ``doc_id``, ``text_sha256`` and ``kept``, one row per row of ``docs``. Where whole
    rows are repeated and one of them is kept, one stays. The columns may have any names.
    """
    lost = (fates.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows"))
            .where("not stays or rows > 1")
            .select("doc_id", "text_sha256", "stays"))
    marked = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(text_col).alias("sha")).join(
        lost, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256")), "left")
    repeated = marked.where("stays").dropDuplicates(["doc_id", "text_sha256"])
    return marked.where("text_sha256 is null").unionByName(repeated).select("row.*")
