"""Refresh the whole warehouse, layer by layer, into a table store.

Order: landing loads -> staging (incremental after the first run) -> history
(one snapshot run per refresh after the first) -> dimensions -> facts ->
marts -> quality report. Each layer is written and the next one reads the
stored result, so lineage is cut at every layer and a lost executor only
recomputes from the last written table.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careworks.plans import checks, marts
from careworks.plans.snapshots import HISTORY_ENTITIES, advance_history, build_history
from careworks.plans.staging import ENTITIES, LANDING_SOURCE, stage
from careworks.plans.warehouse import Warehouse
from careworks.sources.feeds import read_table
from careworks.sources.landing import LandingLoader, scan_landing
from careworks.sources.schemas import BRONZE_NAMES
from careworks.sources.store import TableStore

LOG = logging.getLogger(__name__)

DIMENSIONS = ("dim_patient", "dim_insurance", "dim_doctor", "dim_department")
FACTS = ("fact_visit", "fact_diagnosis", "fact_medication", "fact_lab_result", "fact_billing",
         "fact_billing_one_policy", "fact_billing_history", "fact_billing_current", "fact_medication_history",
         "fact_medication_versions")

# Feeds behind each mart.
CLINICAL_FEEDS = ("patient_feed", "visit_feed", "diagnosis_feed", "lab_feed")
BILLING_FEEDS = ("billing_feed", "policy_feed")
MART_FEEDS = {
    "patient_360": (*CLINICAL_FEEDS, "medication_feed", *BILLING_FEEDS),
    "patient_health_summary": (*CLINICAL_FEEDS, "medication_feed"),
    "revenue_analytics": ("patient_feed", *BILLING_FEEDS),
    "claims_analytics": ("patient_feed", *BILLING_FEEDS),
    "doctors_performance": (*CLINICAL_FEEDS, *BILLING_FEEDS),
    "department_performance": (*CLINICAL_FEEDS, *BILLING_FEEDS),
    "executive_dashboard": (*CLINICAL_FEEDS, *BILLING_FEEDS),
    "readmission_analytics": CLINICAL_FEEDS,
    "patient_risk_score": (*CLINICAL_FEEDS, "medication_feed"),
    "medication_adherence": (*CLINICAL_FEEDS, "medication_feed"),
    "lab_trend_analytics": CLINICAL_FEEDS,
}

# Bronze tables that landing loads append to, by staged entity.
LANDING_BRONZE = {"lab_result": "bronze_lab_result", "diagnosis": "bronze_diagnosis"}


def landing_rows(feed: DataFrame, store: TableStore, entity: str) -> DataFrame | None:
    """Rows loaded from landing extracts for an entity, with its feed's columns; None if there are none.

    Loaded rows carry the load's time and sequence; they have no creation
    time and come from the landing area as their source system.
    """
    table = LANDING_BRONZE.get(entity)
    loaded = store.read_all(table) if table else None
    if loaded is None:
        return None
    return loaded.select(*[
        F.lit(LANDING_SOURCE).alias(c) if c == "source_system"
        else F.lit(None).cast(t.dataType).alias(c) if c not in loaded.columns
        else F.col(c).cast(t.dataType).alias(c)
        for c, t in ((f.name, f) for f in feed.schema.fields)])


def mart_builders(wh: Warehouse, as_of) -> dict:
    return {
        "patient_360": lambda: marts.patient_360(
            wh.dim_patient_current, wh.dim_insurance_current, wh.fact_visit, wh.fact_diagnosis,
            wh.fact_medication, wh.fact_lab_result, wh.fact_billing, as_of),
        "patient_health_summary": lambda: marts.patient_health_summary(
            wh.dim_patient_current, wh.fact_visit, wh.fact_diagnosis, wh.fact_medication, wh.fact_lab_result,
            as_of),
        "revenue_analytics": lambda: marts.revenue_analytics(wh.fact_billing, wh.dim_date, as_of),
        "claims_analytics": lambda: marts.claims_analytics(
            wh.fact_billing_history, wh.dim_patient_current, wh.dim_insurance_current, wh.dim_date, as_of),
        "doctors_performance": lambda: marts.doctors_performance(
            wh.fact_visit, wh.fact_diagnosis, wh.fact_billing_history, wh.dim_doctor, wh.dim_date, as_of),
        "department_performance": lambda: marts.department_performance(
            wh.fact_visit, wh.fact_diagnosis, wh.fact_billing_history, wh.dim_date, as_of),
        "executive_dashboard": lambda: marts.executive_dashboard(wh.fact_visit, wh.fact_billing_current),
        "readmission_analytics": lambda: marts.readmission_analytics(wh.fact_visit),
        "patient_risk_score": lambda: marts.patient_risk_score(
            wh.dim_patient, wh.fact_visit, wh.fact_diagnosis, wh.fact_medication, wh.fact_lab_result, as_of),
        "medication_adherence": lambda: marts.medication_adherence(wh.fact_medication, as_of),
        "lab_trend_analytics": lambda: marts.lab_trend_analytics(wh.fact_lab_result, as_of),
    }


def refresh(spark: SparkSession, root: str, store_root: str, as_of: dt.datetime | str | None = None,
            parallel_writes: int = 8, landing_folder: str | None = None,
            load_landing: bool = True, held_marts: frozenset[str] = frozenset()) -> DataFrame:
    """Run every layer from the feeds under ``root`` into tables under ``store_root``.

    Tables of one layer do not depend on each other, so up to
    ``parallel_writes`` of them are written at once (Spark runs jobs
    submitted from several threads side by side); a layer starts only when
    the one it reads is fully written. Landing extracts come from the stored
    listing ``landing_files``, or from ``landing_folder`` if it is given.
    ``as_of`` is the run time that rows are stamped with, by default now.
    Without ``load_landing`` no new extracts are loaded. Marts in ``held_marts`` are not rebuilt: their last published table stays.
    Returns one row per table written: layer, table_name, version path and
    row count (read from the files).
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store = TableStore(spark, store_root)
    written: list[tuple[str, str, str]] = []
    pending: list[tuple[str, str, callable]] = []

    def save(layer: str, name: str, build) -> None:
        pending.append((layer, name, build))

    def flush() -> None:
        def run(item):
            layer, name, build = item
            return layer, name, store.write(build() if callable(build) else build, name)
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            written.extend(pool.map(run, pending))
        pending.clear()

    if load_landing:
        loader = LandingLoader(store, as_of)
        landing = scan_landing(spark, landing_folder) if landing_folder else read_table(spark, root, "landing_files")
        loader.load_lab_files(landing)
        loader.load_diagnosis_files(landing)

    for name, entity in ENTITIES.items():
        bronze = read_table(spark, root, entity.feed)
        target = store.read(f"stg_{name}") if store.exists(f"stg_{name}") else None
        save("staging", f"stg_{name}", stage(entity, bronze, as_of, target, landing_rows(bronze, store, name)))
    flush()

    for name in HISTORY_ENTITIES:
        entity = ENTITIES[name]
        history_name = f"{name}_snapshot"
        if store.exists(history_name):
            history = advance_history(entity, store.read(history_name), store.read(f"stg_{name}"))
        else:
            history = build_history(entity, read_table(spark, root, entity.feed), as_of)
        save("history", history_name, history)
    flush()

    reuse = frozenset([f"stg_{n}" for n in ENTITIES] + [f"{n}_snapshot" for n in HISTORY_ENTITIES])
    wh = Warehouse(spark, root, as_of, store, reuse)
    for name in DIMENSIONS:
        save("dimension", name, getattr(wh, name))
    flush()
    reuse = reuse | frozenset(DIMENSIONS)
    wh = Warehouse(spark, root, as_of, store, reuse)
    for name in FACTS:
        save("fact", name, getattr(wh, name))
    flush()
    wh = Warehouse(spark, root, as_of, store, reuse | frozenset(FACTS))
    for name, build in mart_builders(wh, as_of).items():
        if name not in held_marts:
            save("mart", name, build)
    save("quality", "quality_test_report", lambda: checks.quality_test_report(wh, as_of))
    flush()

    # One small aggregate per written table, evaluated together when the
    # manifest is read.
    counts = [spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
        F.lit(i).alias("_order"), F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
        F.lit(path).alias("path"), "row_count") for i, (layer, name, path) in enumerate(written)]
    manifest = counts[0]
    for frame in counts[1:]:
        manifest = manifest.unionByName(frame)
    return manifest.orderBy("_order").drop("_order")


def checked_refresh(spark: SparkSession, root: str, store_root: str, as_of: dt.datetime | str | None = None,
                    **options) -> DataFrame:
    """Refresh the warehouse with its checks in force; one row per mart.

    Freshness is checked first: a mart on a stale feed keeps its last
    published table. The declared staging tests run last, on all feeds, and
    mark the marts behind which they fail. The rows are stored as
    ``refresh_checks``, and ``refresh_status`` says whether the run FAILED (a
    stale feed or a failed test) or SUCCEEDED; a failed run is also logged.
    ``options`` are those of ``refresh``.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    feed_of = {table: feed for feed, table in BRONZE_NAMES.items()}
    grades = {feed_of[row["table_name"]]: row["status"]
              for row in checks.freshness_report(Warehouse(spark, root, as_of), as_of).collect()}
    stale = {feed for feed, status in grades.items() if status == "ERROR"}
    held = frozenset(mart for mart, feeds in MART_FEEDS.items() if stale & set(feeds))
    refresh(spark, root, store_root, as_of, held_marts=held, **options)

    failed = [ENTITIES[row["model"].removeprefix("stg_")].feed for row in checks.failed_staging_tests(
        Warehouse.from_store(spark, root, store_root, as_of)).collect()]
    rows = [(mart, len(stale & set(feeds)), sum(grades[feed] == "WARN" for feed in feeds), mart not in held,
             sum(feed in feeds for feed in failed)) for mart, feeds in MART_FEEDS.items()]
    store = TableStore(spark, store_root)
    store.write(spark.createDataFrame(
        rows, "mart string, stale_feeds long, late_feeds long, rebuilt boolean, failed_tests long"), "refresh_checks")
    status = "FAILED" if stale or failed else "SUCCEEDED"
    store.write(spark.createDataFrame([(status, len(stale), len(failed))],
                                      "status string, stale_feeds long, failed_tests long"), "refresh_status")
    if status == "FAILED":
        LOG.error("refresh failed its checks: %d stale feeds, %d failed tests", len(stale), len(failed))
    return store.read("refresh_checks")


def refresh_from_folder(spark: SparkSession, folder: str, feeds: dict[str, DataFrame], store: TableStore,
                        as_of: dt.datetime | str) -> None:
    """Load new extracts under ``folder`` and stage them beside newly delivered feed rows.

    ``feeds`` maps the entities ``lab_result`` and ``diagnosis`` to their feeds.
    """
    loader = LandingLoader(store, as_of)
    landing = scan_landing(spark, folder)
    loader.load_lab_files(landing)
    loader.load_diagnosis_files(landing)
    for name, feed in feeds.items():
        target = store.read(f"stg_{name}") if store.exists(f"stg_{name}") else None
        store.write(stage(ENTITIES[name], feed, as_of, target, landing_rows(feed, store, name)), f"stg_{name}")


def staged_with_files(store: TableStore, name: str) -> DataFrame:
    """Staged rows of an entity with the landing file each came from, NULL for feed rows."""
    staged, loaded = store.read(f"stg_{name}"), store.read_all(LANDING_BRONZE[name])
    if loaded is None:
        return staged.withColumn("file_path", F.lit(None).cast("string"))
    files = loaded.select(F.col("sequence").alias("_sequence"), "file_path")
    return staged.join(files, (F.col("source_system") == LANDING_SOURCE) & (F.col("sequence") == F.col("_sequence")),
                       "left").drop("_sequence")
