"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

UTILIZATION_TABLES = ("utilization",)
REPORT_TABLES = ("ae_demo", "ae_drug", "ae_reac", "ae_outc", "ae_ther", "ae_indi")
CLINICAL_TABLES = ("encounters", "encounter_locations", "payer_members", "patients", "admissions")
ALL_TABLES = UTILIZATION_TABLES + REPORT_TABLES + CLINICAL_TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))
