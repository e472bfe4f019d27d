"""Structured Streaming jobs over arriving report files.

Both jobs use ``foreachBatch`` with an output folder per micro-batch id. Spark's file
source records in the checkpoint which files each batch took, so after a stop or a crash
a batch is either replayed with the same id (and overwrites its own folder) or never
repeated: a restart adds no duplicates and an archive already processed is not read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxspark.operators import relational as rel
from rxspark.plans.archives import FAMILY_SCHEMAS
from rxspark.sources import archives as arc

BATCH_DIR = "batch"
VERSION_DIR = "v"


def ingest_new_archives(spark: SparkSession, watch: str, dest: str, checkpoint: str,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Expands each newly landed archive's family files into one Parquet sink per family.

    Runs with an ``availableNow`` trigger: it processes what has landed since the last run
    and stops, which suits a scheduled job; a continuous trigger works the same way.
    """
    stream = (spark.readStream.format("binaryFile").schema(arc.BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.zip").option("maxFilesPerTrigger", files_per_batch).load(watch))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        lines = arc.archive_lines(df).persist()
        try:
            for fam, schema in FAMILY_SCHEMAS.items():
                rows = arc.parse_family_lines(lines, fam, schema)
                rows.write.mode("overwrite").parquet(os.path.join(dest, fam, f"{BATCH_DIR}={batch_id}"))
        finally:
            lines.unpersist()

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def family_sink(spark: SparkSession, dest: str, family: str) -> DataFrame:
    """All rows written so far to one family sink, in the family's columns."""
    cols = [f.name for f in FAMILY_SCHEMAS[family].fields]
    return spark.read.parquet(os.path.join(dest, family)).select(*cols)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def completed_versions(spark: SparkSession, state: str) -> list[int]:
    """Batch ids whose state version was fully written (has a ``_SUCCESS`` marker)."""
    fs, hpath, jvm = _fs(spark, state)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{VERSION_DIR}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_latest(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    versions = [v for v in completed_versions(spark, state) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(os.path.join(state, f"{VERSION_DIR}={versions[-1]}"))


def merge_latest(prev: DataFrame | None, incoming: DataFrame, key: str = "caseid", version: str = "caseversion",
                 alias: str = "last_case_version") -> DataFrame:
    """New state: cases untouched by ``incoming`` keep their rows; touched cases are
    re-decided over their current latest rows plus the new rows.

    Rows below a case's current maximum can never become latest again, so the state only
    keeps rows at the maximum and the result equals the latest versions over all rows seen.
    """
    if prev is None:
        return rel.latest_version(incoming, key, version, alias)
    touched = incoming.select(key).distinct()
    unchanged = prev.join(touched, key, "left_anti").select(*prev.columns)
    affected = prev.join(touched, key, "left_semi").select(*prev.columns).drop(alias)
    merged = rel.latest_version(affected.unionByName(incoming.select(*affected.columns)), key, version, alias)
    return unchanged.unionByName(merged).select(*prev.columns)


def streaming_latest_versions(spark: SparkSession, source: str, schema: T.StructType, state: str,
                              checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Maintains the latest version of every case as report files arrive.

    Each micro-batch writes a new state version ``v=<batch id>`` from the newest completed
    version before it, so a replayed batch rebuilds exactly the same version.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        prev = current_latest(spark, state, before=batch_id)
        out = merge_latest(prev, df)
        out.write.mode("overwrite").parquet(os.path.join(state, f"{VERSION_DIR}={batch_id}"))

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
