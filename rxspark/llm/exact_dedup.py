"""Exact duplicates found by comparing short recipes instead of long texts.

Each text is cut into chunks where its own content says so (a line end at least
``MIN_CHUNK`` characters after the last cut), so equal stretches give equal chunks wherever
they stand. A chunk is named by a 64-bit identifier, which is verified against the chunk's
SHA-256: identifiers that stand for more than one digest are replaced by the digest. Texts
are equal when their ordered identifier lists are. Only the lists are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.store import keep_rows, saved, text_digest
from rxspark.sources.tables import read_table

MIN_CHUNK = 512
MAX_CHUNK = 8192
CHUNK_PATTERN = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?\n|.{{1,{MAX_CHUNK}}}"


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` and ``recipe``, the ordered chunk names.

    A null text counts as empty and has an empty recipe. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pieces = saved(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256"),
                    F.transform(F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0)),
                                lambda c: F.struct(F.xxhash64(c).alias("id"),
                                                   F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks")),
        "chunk-recipes")
    clashes = [r.id for r in
               pieces.select(F.explode("chunks").alias("c")).groupBy("c.id")
               .agg(F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
               .where("low <> high").select("id").collect()]
    name = lambda c: F.hex(c["id"])
    if clashes:
        known = F.array(*[F.lit(i) for i in clashes])
        name = lambda c: F.when(F.array_contains(known, c["id"]), F.hex(c["digest"])).otherwise(F.hex(c["id"]))
    return pieces.select("doc_id", "text_sha256", F.transform("chunks", name).alias("recipe"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with identical text; the one with the largest id stays.

    One row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows with this text),
    ``kept``, ``text_sha256``. Null and empty texts are equal to each other. When a whole row
    is repeated, exactly one of the repeats is kept. A null id loses to any other id.
    """
    rows = chunk_recipes(docs, id_col, text_col).groupBy("recipe", "doc_id", "text_sha256") \
        .agg(F.count(F.lit(1)).alias("repeats"))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size"))
    return (rows.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", "text_sha256",
                    F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("repeat"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    return keep_rows(docs, saved(exact_copies(docs, id_col, text_col), "exact-copies"), id_col, text_col)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents of the table folder ``root``."""
    return exact_copies(read_table(spark, root, "documents"))
