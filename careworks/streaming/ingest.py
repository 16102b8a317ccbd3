"""Append arriving feed files to a bronze table, each row exactly once.

The file source remembers which files it has read and the Parquet sink
commits each micro-batch in its metadata log, both under the checkpoint,
so stopping and restarting the query neither loses nor repeats a row.
The bronze table is partitioned by load date (``ingestion_date``), so an
incremental staging run reads only partitions from its high-water mark on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careworks.operators.changes import LOAD_DATE


def file_or_folder(path: str) -> str:
    """The path as a pattern: Spark's file stream takes a single file only from one, a folder either way."""
    return path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]"


def start_ingest(spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str, checkpoint_dir: str,
                 file_glob: str | None = None, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the bronze append stream; returns the StreamingQuery.

    Rows are brought together by load date first. Otherwise every task would
    write a small file for every date, thousands in all.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(file_or_folder(source_dir)).withColumn(LOAD_DATE, F.to_date("ingestion_timestamp"))
    writer = (stream.hint("rebalance", LOAD_DATE).writeStream.format("parquet").outputMode("append").partitionBy(LOAD_DATE)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def ingest_to_bronze(spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str,
                     checkpoint_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file available now, then read the bronze table.

    The result keeps the ``ingestion_date`` partition column; drop it to get
    the feed's own columns.
    """
    query = start_ingest(spark, source_dir, schema, sink_dir, checkpoint_dir, file_glob, True,
                         max_files_per_trigger)
    query.awaitTermination()
    return read_bronze(spark, sink_dir, schema)


def read_bronze(spark: SparkSession, sink_dir: str, schema: StructType) -> DataFrame:
    """The bronze table written by the stream: the feed's columns and its load-date partition."""
    return spark.read.parquet(sink_dir).select(*schema.fieldNames(), LOAD_DATE)
