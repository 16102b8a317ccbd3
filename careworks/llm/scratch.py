"""Intermediate tables in the cluster's shared folder, and columns by their exact names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from careworks.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return the written table.

    What follows reads the table instead of planning the work again, and a
    lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm") + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def named(df: DataFrame, column: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return df["`" + column.replace("`", "``") + "`"]
