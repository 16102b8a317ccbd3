"""Streams: bronze ingestion exactly once across restarts; micro-batch staging."""

import os

from pyspark.sql import functions as F

from careworks.plans.staging import VISIT, stage
from careworks.session import work_dir
from careworks.sources.feeds import read_table
from careworks.sources.schemas import VISIT as VISIT_SCHEMA
from careworks.sources.store import TableStore
from careworks.streaming.ingest import ingest_to_bronze
from careworks.streaming.refresh import refresh_from_stream


def _split_by_month(spark, feed, folder):
    """Write the feed as one file per load month, to arrive in load order."""
    months = sorted(r.m for r in feed.select(F.date_format("ingestion_timestamp", "yyyy-MM").alias("m"))
                    .where("m IS NOT NULL").distinct().collect())
    for i, m in enumerate(months):
        (feed.where(F.date_format("ingestion_timestamp", "yyyy-MM") == m).coalesce(1)
         .write.parquet(os.path.join(folder, f"part_{i:03d}")))
    return months


def test_ingest_restarts_add_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, root, "visit_feed")
    base = work_dir(spark, "test-stream-ingest")
    source = os.path.join(base, "incoming")
    rows = feed.collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], VISIT_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "batch_1"))
    sink, checkpoint = os.path.join(base, "bronze"), os.path.join(base, "_checkpoint")
    first = ingest_to_bronze(spark, source + "/*", VISIT_SCHEMA, sink, checkpoint)
    assert first.count() == half
    spark.createDataFrame(rows[half:], VISIT_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "batch_2"))
    ingest_to_bronze(spark, source + "/*", VISIT_SCHEMA, sink, checkpoint)
    final = ingest_to_bronze(spark, source + "/*", VISIT_SCHEMA, sink, checkpoint)
    assert sorted(map(repr, final.drop("ingestion_date").collect())) == sorted(map(repr, rows))


def test_many_tasks_write_one_bronze_file_for_a_small_date(spark, data_dir):
    feed = read_table(spark, os.path.join(data_dir, "sf0.001"), "visit_feed")
    base = work_dir(spark, "test-bronze-files")
    feed.repartition(6).write.parquet(os.path.join(base, "incoming"))
    bronze = ingest_to_bronze(spark, os.path.join(base, "incoming"), VISIT_SCHEMA, os.path.join(base, "bronze"),
                              os.path.join(base, "_checkpoint"))
    assert bronze.count() == feed.count()
    assert len(bronze.inputFiles()) == bronze.select("ingestion_date").distinct().count()


def test_micro_batches_equal_one_staging_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, root, "visit_feed")
    base = work_dir(spark, "test-stream-refresh")
    source = os.path.join(base, "incoming")
    months = _split_by_month(spark, feed, source)
    store = TableStore(spark, os.path.join(base, "tables"))
    staged = refresh_from_stream(spark, source + "/*", VISIT_SCHEMA, VISIT, store,
                                 os.path.join(base, "_checkpoint"), max_files_per_trigger=1)
    assert len(store.versions("stg_visit")) == len(months)
    full = stage(VISIT, feed.where("ingestion_timestamp IS NOT NULL"), "2026-01-01 00:00:00")
    def rows(df):
        return sorted(map(repr, df.where("visit_id IS NOT NULL").drop("processed_at").collect()))
    assert rows(staged) == rows(full)
    history = store.read("visit_snapshot")
    assert history.where("valid_to IS NULL").count() == full.where("visit_id IS NOT NULL").count()


def test_incremental_staging_prunes_bronze_partitions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, root, "visit_feed")
    base = work_dir(spark, "test-stream-prune")
    source = os.path.join(base, "incoming")
    feed.coalesce(1).write.parquet(os.path.join(source, "all"))
    bronze = ingest_to_bronze(spark, source + "/*", VISIT_SCHEMA, os.path.join(base, "bronze"),
                              os.path.join(base, "_checkpoint"))
    first = stage(VISIT, bronze.where("ingestion_timestamp < timestamp_ntz'2025-06-01 00:00:00'"), "2025-06-01")
    first = spark.createDataFrame(first.collect(), first.schema)
    second = stage(VISIT, bronze, "2026-01-01", target=first)
    plan = second._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert "ingestion_date" not in second.columns
    # Incremental runs never take rows without a load time; a full refresh of the rest is the same.
    full = stage(VISIT, feed.where("ingestion_timestamp IS NOT NULL"), "2026-01-01")
    def rows(df):
        return sorted(map(repr, df.where("visit_id IS NOT NULL").drop("processed_at").collect()))
    assert rows(second) == rows(full)
