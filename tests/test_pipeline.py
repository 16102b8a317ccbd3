"""The full refresh, and a second (incremental) refresh over the same feeds."""

import os

from pyspark.sql import functions as F

from careworks import AS_OF
from careworks.plans.pipeline import refresh
from careworks.session import work_dir
from careworks.sources.store import TableStore

COMPARED = ["stg_patient", "stg_billing", "patient_snapshot", "billing_snapshot", "dim_patient", "fact_visit",
            "fact_billing_history", "patient_360", "doctors_performance", "lab_trend_analytics"]


def _rows(df):
    return sorted(map(repr, df.drop(*[c for c in ("processed_at",) if c in df.columns]).collect()))


def test_refresh_then_rerun_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store_root = work_dir(spark, "test-pipeline")
    manifest = refresh(spark, root, store_root, AS_OF).collect()
    written = {r.table_name: r.row_count for r in manifest}
    assert {"stg_visit", "visit_snapshot", "fact_visit", "patient_risk_score", "quality_test_report"} <= set(written)
    store = TableStore(spark, store_root)
    # Landing extracts reach the facts: their lab rows are staged with the feed's.
    landed = store.read("fact_lab_result").where("source_system = 'LANDING_FILE'").count()
    assert landed == store.read_all("bronze_lab_result").select("lab_id").distinct().count() > 0
    first = {name: _rows(store.read(name)) for name in COMPARED}
    refresh(spark, root, store_root, AS_OF)
    for name in COMPARED:
        assert len(store.versions(name)) == 2, name
        assert _rows(store.read(name)) == first[name], name
    # Landing files were loaded once, on the first refresh only.
    assert len(store.versions("bronze_lab_result")) == 1


def test_surrogate_keys_are_stored_in_little_more_than_half_their_text(spark):
    path = TableStore(spark, work_dir(spark, "test-stored-size")).write(
        spark.range(20_000).coalesce(1).select(F.md5(F.col("id").cast("string")).alias("key")), "keys")
    size = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path) if name.endswith(".parquet"))
    assert size < 20_000 * 32 * 0.7
