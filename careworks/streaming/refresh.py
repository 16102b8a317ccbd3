"""Keep a staged table and its history current from a streamed feed.

Each micro-batch is one staging run (newest row per key among what arrived
and what is staged) followed by one history run. How the rows are cut into
micro-batches changes nothing in staging. Outputs are named after
the batch id and a committed batch is skipped, so a micro-batch repeated
after a failure leaves the tables unchanged. Every batch reads the previous
batch's stored tables, so lineage never grows across batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careworks.operators.history import scd2_apply
from careworks.plans.staging import Entity, stage_arrivals
from careworks.sources.store import TableStore
from careworks.streaming.ingest import file_or_folder


def _version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _before(store: TableStore, name: str, version: str) -> DataFrame | None:
    earlier = [v for v in store.versions(name) if v < version]
    return store.read(name, earlier[-1]) if earlier else None


def apply_batch(store: TableStore, entity: Entity, batch: DataFrame, batch_id: int,
                batch_time: dt.datetime | str, keep_history: bool = True) -> None:
    """One micro-batch: stage into ``stg_<entity>``, then advance ``<entity>_snapshot``."""
    version = _version(batch_id)
    staged_name, history_name = f"stg_{entity.name}", f"{entity.name}_snapshot"
    rows = batch.where(F.col("ingestion_timestamp").isNotNull())
    if version not in store.versions(staged_name):
        target = _before(store, staged_name, version)
        store.write(stage_arrivals(entity, rows, batch_time, target), staged_name, version=version)
    if keep_history and version not in store.versions(history_name):
        history = _before(store, history_name, version)
        staged = store.read(staged_name, version)
        store.write(scd2_apply(history, staged, entity.key), history_name, version=version)


def start_refresh(spark: SparkSession, source_dir: str, schema: StructType, entity: Entity, store: TableStore,
                  checkpoint_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the micro-batch staging stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(file_or_folder(source_dir))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, entity, batch, batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_from_stream(spark: SparkSession, source_dir: str, schema: StructType, entity: Entity,
                        store: TableStore, checkpoint_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now and return the current staged table."""
    query = start_refresh(spark, source_dir, schema, entity, store, checkpoint_dir, file_glob,
                          max_files_per_trigger)
    query.awaitTermination()
    return store.read(f"stg_{entity.name}")
