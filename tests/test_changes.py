"""Change capture: high-water marks, newest row per key, upserts, incremental staging."""

from hypothesis import given, settings
from hypothesis import strategies as st

from careworks.operators.changes import high_water_mark, latest_per_key, rows_after_mark, upsert
from careworks.plans.staging import BILLING, VISIT, stage
from careworks.sources.schemas import BILLING as BILLING_SCHEMA
from careworks.sources.schemas import VISIT as VISIT_SCHEMA
from tests.rows import frame, ts

T1, T2, T3 = ts("2025-01-01 00:00:00"), ts("2025-01-02 00:00:00"), ts("2025-01-03 00:00:00")


def test_rows_after_mark(spark):
    target = frame(spark, BILLING_SCHEMA, [{"billing_id": "a", "ingestion_timestamp": T1, "sequence": 99},
                                           {"billing_id": "b", "ingestion_timestamp": T2, "sequence": 5}])
    source = frame(spark, BILLING_SCHEMA, [
        {"billing_id": "c", "ingestion_timestamp": T1, "sequence": 100},
        {"billing_id": "d", "ingestion_timestamp": T2, "sequence": 5},
        {"billing_id": "e", "ingestion_timestamp": T2, "sequence": 6},
        {"billing_id": "f", "ingestion_timestamp": T2, "sequence": None},
        {"billing_id": "g", "ingestion_timestamp": T3, "sequence": 1},
        {"billing_id": "h", "ingestion_timestamp": None, "sequence": 7}])
    assert high_water_mark(target) == (T2, 5)
    assert sorted(r.billing_id for r in rows_after_mark(source, target).collect()) == ["e", "g"]


def test_empty_target_mark(spark):
    empty = frame(spark, BILLING_SCHEMA, [])
    mark_time, mark_sequence = high_water_mark(empty)
    assert mark_time.year == 1900 and mark_sequence == 0


def test_null_sequence_ranks_newest(spark):
    rows = frame(spark, BILLING_SCHEMA, [
        {"billing_id": "k", "ingestion_timestamp": T1, "sequence": 9, "billing_status": "A"},
        {"billing_id": "k", "ingestion_timestamp": T2, "sequence": 1, "billing_status": "B"},
        {"billing_id": "k", "ingestion_timestamp": T2, "sequence": None, "billing_status": "C"}])
    assert [r.billing_status for r in latest_per_key(rows, "billing_id").collect()] == ["C"]


def test_null_keys_pile_up_across_runs(spark):
    first = frame(spark, BILLING_SCHEMA, [{"billing_id": None, "ingestion_timestamp": T1, "sequence": 1},
                                          {"billing_id": None, "ingestion_timestamp": T1, "sequence": 2}])
    second = frame(spark, BILLING_SCHEMA, [{"billing_id": None, "ingestion_timestamp": T2, "sequence": 1},
                                           {"billing_id": None, "ingestion_timestamp": T2, "sequence": 2}])
    staged = stage(BILLING, first, T1)
    staged = stage(BILLING, second, T2, target=staged)
    assert staged.filter("billing_id IS NULL").count() == 2


def test_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    delta = spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in upsert(target, delta, "k").collect())
    assert got == [("", 1), ("", 2), ("a", 1), ("b", 2), ("c", 2)]


visit_rows = st.lists(st.fixed_dictionaries({
    "visit_id": st.sampled_from(["V1", "V2", "V3", None]),
    "visit_status": st.sampled_from([" completed", "CANCELLED ", None, ""]),
    "day": st.integers(0, 5), "sequence": st.integers(0, 3)}), min_size=1, max_size=14)


@settings(max_examples=6, deadline=None)
@given(visit_rows)
def test_incremental_runs_in_load_order_equal_full_refresh(spark, rows):
    feed_rows = [{"visit_id": r["visit_id"], "visit_status": r["visit_status"], "sequence": r["sequence"] * 10 + i,
                  "ingestion_timestamp": ts(f"2025-03-0{r['day'] + 1} 00:00:00")} for i, r in enumerate(rows)]
    feed = frame(spark, VISIT_SCHEMA, feed_rows)
    full = stage(VISIT, feed, T3)
    staged = None
    for day in range(6):
        batch = feed.filter(f"day(ingestion_timestamp) = {day + 1}")
        staged = stage(VISIT, batch, T3, target=staged) if staged is not None else stage(VISIT, batch, T3)
        staged = spark.createDataFrame(staged.collect(), staged.schema)
    def keyed(df):
        return sorted((r.visit_id, r.visit_status, r.sequence) for r in df.filter("visit_id IS NOT NULL").collect())
    assert keyed(staged) == keyed(full)
    # A repeated run changes nothing.
    again = stage(VISIT, feed, T3, target=staged)
    assert keyed(again) == keyed(staged)
