"""Yearly delivery tables and the merged table built from them.

Tables are external: their rows lie under a folder of the caller, and dropping a table
definition leaves its rows in place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def create_if_absent(spark: SparkSession, table: str, path: str, like: DataFrame) -> None:
    """An empty Parquet table with the columns of ``like``, unless the table exists."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=like.schema)


def load_deliveries(spark: SparkSession, table: str, path: str, deliveries: Sequence[DataFrame]) -> None:
    """Replaces a table's rows with the first delivery and appends the others, so a rerun doubles nothing."""
    create_if_absent(spark, table, path, deliveries[0])
    for i, delivery in enumerate(deliveries):
        delivery.write.insertInto(table, overwrite=i == 0)


def create_table_as(spark: SparkSession, table: str, folder: str, query: str) -> DataFrame:
    """Creates a table anew from a query; each run writes a folder of its own under ``folder``."""
    path = os.path.join(folder, uuid.uuid4().hex[:12])
    spark.sql(query).write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.catalog.createTable(table, path=path, source="parquet")


def merge_yearly_tables(spark: SparkSession, deliveries: dict[int, Sequence[DataFrame]], folder: str,
                        name: str = "utilization") -> DataFrame:
    """Loads each year's deliveries into ``<name>_<year>`` and builds ``<name>_merged`` from all of them."""
    tables = []
    for year, frames in sorted(deliveries.items()):
        tables.append(f"{name}_{year}")
        load_deliveries(spark, tables[-1], os.path.join(folder, str(year)), frames)
    query = " UNION ALL ".join(f"SELECT * FROM {t}" for t in tables)
    return create_table_as(spark, f"{name}_merged", os.path.join(folder, "merged"), query)
