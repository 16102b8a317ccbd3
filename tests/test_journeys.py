"""Claim settlement, patient timelines and landing reconciliation against plain Python."""

import os
from collections import defaultdict

import pytest

from careworks import jobs
from careworks.plans import journeys
from careworks.plans.warehouse import Warehouse
from careworks.sources.schemas import FEEDS
from tests.rows import ts


def test_settlement_of_reopened_and_unsettled_bills(spark):
    day = [ts(f"2025-03-0{k} 23:00:00") for k in range(1, 6)]
    rows = [("A", "PENDING", day[0], 1), ("A", "PAID", day[2], 1), ("A", "PENDING", day[3], 2), ("A", None, day[4], 3),
            ("B", "DENIED", day[1], 4), ("C", None, day[0], 5), ("C", None, day[1], 5), ("C", "void", day[2], 6)]
    history = spark.createDataFrame(rows, "billing_id string, billing_status string, valid_from timestamp_ntz, amount int")
    found = [tuple(r) for r in journeys.claim_settlement_time(history).orderBy("billing_id").collect()]
    assert found == [("A", day[0], day[2], "PAID", 2, True, 3, None, 3),
                     ("B", day[1], day[1], "DENIED", 0, False, 0, "DENIED", 4),
                     ("C", day[0], None, None, None, False, 1, "void", 6)]


def test_timeline_is_numbered_over_written_events_not_over_five_staging_plans(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    staged = {table: wh.stg(table) for table, *_ in journeys.TIMELINE_EVENTS.values()}
    read = journeys.patient_timeline(staged, wh.dim_patient_current).inputFiles()
    assert {name for name in FEEDS if any(f"/{name}.parquet" in path for path in read)} == {"patient_feed"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timeline_equals_sorted_events(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    known = {r.patient_id for r in jobs.dim_patient_current(spark, root).select("patient_id").collect()}
    events = defaultdict(list)
    for kind, (table, key, date, detail) in journeys.TIMELINE_EVENTS.items():
        for r in getattr(jobs, f"stg_{table}")(spark, root).select("patient_id", date, key, detail).collect():
            if r[0] in known and r[1] is not None and r[2] is not None:
                events[r[0]].append((r[1], kind, r[2], r[3]))
    want = set()
    for patient, own in events.items():
        before = None
        for n, event in enumerate(sorted(own, key=lambda e: e[:3]), 1):
            want.add((patient, n, *event, None if before is None else (event[0] - before).days))
            before = event[0]
    assert {tuple(r) for r in jobs.patient_timeline(spark, root).collect()} == want


def test_reconciliation_counts_lines_of_partial_and_repeated_loads(spark):
    lines = [("f", 2, "a"), ("f", 3, "b"), ("f", 4, None), ("f", 5, "c"), ("g", 2, "a"), ("g", 3, "z")]
    extract = spark.createDataFrame([(*line, None) for line in lines],
                                    "file_path string, line_number int, lab_id string, test_date date")
    when = ts("2025-01-01 00:00:00")
    loads = spark.createDataFrame([("f", when, 3), ("f", when, 2), ("gone", when, None)],
                                  "file_path string, loaded_at timestamp_ntz, records_read long")
    feed = spark.createDataFrame([("c",), (None,)], "lab_id string")
    found = journeys.lab_landing_reconciliation(extract, loads, feed).orderBy("file_path").collect()
    assert [tuple(r) for r in found] == [("f", None, 4, 3, 1, 3, 0, when), ("g", None, 2, 0, 0, 1, 1, None)]


def test_streamed_feeds_equal_staging(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = {(r.feed, r.record_id): r for r in jobs.stream_refresh_feeds(spark, root).collect()}
    staged = jobs.stg_billing(spark, root).where("billing_id is not null and ingestion_timestamp is not null")
    want = {("BILLING", r.billing_id): r for r in staged.collect()}
    bills = {key: r for key, r in found.items() if key[0] == "BILLING"}
    assert set(want) <= set(bills)
    assert {key[0] for key in found} == {"PATIENT", "VISIT", "MEDICATION", "BILLING", "INSURANCE"}
    assert all(bills[key].status == r.billing_status and bills[key].bronze_rows > 0 for key, r in want.items())
