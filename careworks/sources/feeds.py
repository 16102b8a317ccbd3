"""Read raw feeds and reference tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from careworks.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored Parquet table under ``root`` with its declared schema.

    The schema is given, not inferred, so a missing column reads as NULL and
    timestamps keep their zone-less type; filters and projections reach the
    Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
