"""A refresh with checks in force: marts on stale feeds keep their last table."""

import os

from pyspark.sql import functions as F

from careworks import AS_OF, jobs
from careworks.plans.pipeline import MART_FEEDS, checked_refresh
from careworks.session import work_dir
from careworks.sources.store import TableStore


def test_stale_feed_holds_its_marts_back(spark, data_dir):
    root, store_root = os.path.join(data_dir, "sf0.001"), work_dir(spark, "test-checked")
    store = TableStore(spark, store_root)
    # At the time of the last load of the feed that stopped first, no feed is stale.
    in_time = str(min(r.latest_ingestion for r in jobs.freshness_report(spark, root).collect()))
    first = {r.mart: r for r in checked_refresh(spark, root, store_root, in_time, load_landing=False).collect()}
    assert set(first) == set(MART_FEEDS)
    assert all(r.rebuilt and r.stale_feeds == 0 for r in first.values())

    second = {r.mart: r for r in checked_refresh(spark, root, store_root, AS_OF, load_landing=False).collect()}
    stale = {r.table_name for r in jobs.freshness_report(spark, root).collect() if r.status == "ERROR"}
    assert "BRONZE_DIAGNOSIS" in stale
    for mart, row in second.items():
        assert row.rebuilt == (row.stale_feeds == 0)
        assert len(store.versions(mart)) == 1 + row.rebuilt, mart
    assert not second["lab_trend_analytics"].rebuilt
    failing = (jobs.not_null_violations(spark, root).where("failures > 0").count()
               + jobs.unique_violations(spark, root).select("model").distinct().count()
               + min(1, jobs.accepted_values_violations(spark, root).count()))
    assert second["patient_360"].failed_tests == failing
    assert store.read("refresh_status").select(F.first("status")).first()[0] == "FAILED"
