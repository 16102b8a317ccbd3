"""Stored tables with atomic replacement on plain Parquet.

Overwriting a path that a plan still reads deletes its files first, so a
table is never rewritten in place: each write goes to a new version folder
and a table's current version is the newest one with a ``_SUCCESS`` marker.
This assumes one writer per table, which the warehouse jobs guarantee.
Listing goes through Hadoop's FileSystem, so the root may be any shared
store the cluster can write (HDFS, object stores, a network folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        table_dir = self._table_dir(name)
        return [v for v in list_children(self.spark, table_dir)
                if path_exists(self.spark, f"{table_dir}/{v}/_SUCCESS")]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def version_path(self, name: str, version: str) -> str:
        return f"{self._table_dir(name)}/{version}"

    def write(self, df: DataFrame, name: str, version: str | None = None) -> str:
        """Write ``df`` as a new version and return its path.

        A version that is already committed is left as it is, so repeating a
        write under the same version (a retried micro-batch) changes nothing.
        Zstandard stores hashed keys in half their text, which Snappy does not.
        """
        existing = self.versions(name)
        if version is None:
            number = len(existing)
            version = f"v{number:010d}"
            while version in existing:
                number += 1
                version = f"v{number:010d}"
        path = self.version_path(name, version)
        if version not in existing:
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path

    def read(self, name: str, version: str | None = None) -> DataFrame:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        chosen = version if version is not None else versions[-1]
        return self.spark.read.parquet(self.version_path(name, chosen))

    def read_all(self, name: str, schema=None) -> DataFrame | None:
        """Every committed version together: an append-only table made of loads."""
        paths = [self.version_path(name, v) for v in self.versions(name)]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)
