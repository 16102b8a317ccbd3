"""Type-2 history: per-run application, replay from the log, and point-in-time reads."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careworks.operators.history import scd2_apply, state_at
from careworks.plans.snapshots import build_history
from careworks.plans.staging import BILLING, stage
from careworks.sources.schemas import BILLING as BILLING_SCHEMA
from tests.rows import frame, money, ts

T1, T2 = ts("2025-05-01 10:00:00"), ts("2025-05-02 10:00:00")


def _bill(status, when, seq=1):
    return {"billing_id": "BIL-7", "patient_id": "PAT-3", "billing_status": status, "amount": money("73.20"),
            "ingestion_timestamp": when, "sequence": seq}


def test_two_runs_close_and_open(spark):
    run1 = stage(BILLING, frame(spark, BILLING_SCHEMA, [_bill("PENDING", T1)]), T1)
    hist = scd2_apply(None, run1, "billing_id")
    run2 = stage(BILLING, frame(spark, BILLING_SCHEMA, [_bill("PENDING", T1), _bill("PAID", T2)]), T2)
    hist = scd2_apply(hist, run2, "billing_id")
    got = sorted((r.billing_status, r.valid_from, r.valid_to) for r in hist.collect())
    assert got == [("PAID", T2, None), ("PENDING", T1, T2)]
    assert [r.billing_status for r in state_at(hist, T2).collect()] == ["PAID"]
    # Repeating the second run changes nothing.
    assert sorted(map(tuple, scd2_apply(hist, run2, "billing_id").collect())) == sorted(map(tuple, hist.collect()))


def test_single_run_keeps_only_latest(spark):
    feed = frame(spark, BILLING_SCHEMA, [_bill("PENDING", T1), _bill("PAID", T1.replace(hour=11))])
    hist = build_history(BILLING, feed, T2)
    assert [(r.billing_status, r.valid_to) for r in hist.collect()] == [("PAID", None)]


changes = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 4), st.integers(0, 23),
                             st.sampled_from(["PAID", "PENDING", "void"])), min_size=1, max_size=12)


@settings(max_examples=5, deadline=None)
@given(changes)
def test_replay_equals_one_run_per_day(spark, rows):
    feed_rows = [{"billing_id": k, "billing_status": s, "sequence": i,
                  "ingestion_timestamp": ts(f"2025-06-0{day + 1} {hour:02d}:00:00")}
                 for i, (k, day, hour, s) in enumerate(rows)]
    feed = frame(spark, BILLING_SCHEMA, feed_rows)
    replayed = build_history(BILLING, feed, T2)
    hist, staged = None, None
    for day in range(5):
        batch = feed.filter(F.dayofmonth("ingestion_timestamp") == day + 1)
        staged = stage(BILLING, batch, T2, target=staged) if staged is not None else stage(BILLING, batch, T2)
        staged = spark.createDataFrame(staged.collect(), staged.schema)
        hist = scd2_apply(hist, staged, "billing_id")
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    def versions(df):
        return sorted((r.billing_id, r.billing_status, r.valid_from, r.valid_to) for r in df.collect())
    assert versions(hist) == versions(replayed)
    # Laws: exactly one open version per key, and no overlaps.
    by_key = {}
    for key, _, start, end in versions(replayed):
        by_key.setdefault(key, []).append((start, end))
    for spans in by_key.values():
        assert sum(1 for _, end in spans if end is None) == 1
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2
