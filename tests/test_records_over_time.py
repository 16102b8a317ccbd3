"""Late versions, follow-up alerts and matched people against plain Python, in any order of arrival."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from careworks import jobs
from careworks.operators.history import insert_versions
from careworks.operators.matching import match_people, similar_names
from careworks.session import work_dir
from careworks.sources.schemas import TABLES
from careworks.sources.store import TableStore
from careworks.streaming.follow_ups import missed_follow_ups
from tests.rows import d, frame, ts

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_and_portions_give_the_same_history(spark, seed):
    draw = random.Random(seed)
    start = ts("2025-01-01 00:00:00")
    rows = [(draw.choice("AB"), start + DAY * draw.randrange(4), draw.choice([1, 2, None]), start + DAY * draw.randrange(9), k)
            for k in range(14)] + [(None, start, 1, start, 20), ("A", start, 1, None, 21), ("A", None, 1, start, 22)]
    schema = "key string, changed timestamp_ntz, sequence long, ingestion_timestamp timestamp_ntz, value int"
    newest = {}
    for key, changed, sequence, loaded, value in rows:
        if None not in (key, changed, loaded):
            order = (loaded, sequence is None, sequence or 0, -value)
            newest[key, changed] = max(newest.get((key, changed), (order, loaded, value)), (order, loaded, value))
    expected = []
    for (key, changed), (_, loaded, value) in newest.items():
        later = {c: v[1] for (k, c), v in newest.items() if k == key and c > changed}
        expected.append((key, value, changed, min(later, default=None), any(v < loaded for v in later.values())))
    draw.shuffle(rows)
    store, history = TableStore(spark, work_dir(spark, "test-late")), None
    for first, last in [(0, 6), (6, 7), (4, 17)]:  # some rows come twice
        arrivals = spark.createDataFrame(rows[first:last], schema)
        store.write(insert_versions(history, arrivals, "key", "changed"), "history")
        history = store.read("history")
    found = history.select("key", "value", "valid_from", "valid_to", "arrived_late").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_follow_ups_may_come_before_or_after_the_alert(spark):
    """Each feed arrives row by row, in two orders; the last visit withdraws an alert."""
    labs = [{"lab_id": lab, "patient_id": patient, "test_date": d(date), "result_status": " abnormal "}
            for lab, patient, date in [("L1", "P1", "2025-03-01"), ("L2", "P1", "2025-05-01"), ("L3", "P2", "2025-03-01"),
                                       ("L3", "P2", "2025-03-01"), ("L4", "P3", "2025-12-30"), ("L5", None, "2025-03-01")]]
    labs += [{"lab_id": "L6", "patient_id": "P2", "test_date": d("2025-03-01"), "result_status": "NORMAL"}]
    visits = [{"visit_id": f"V{k}", "patient_id": "P1", "appointment_date": d(date), "visit_status": status}
              for k, (date, status) in enumerate([("2025-05-09", "Completed"), ("2025-06-01", "COMPLETED"),
                                                  ("2025-05-02", "CANCELLED"), ("2025-03-08", "COMPLETED")])]
    for turn, step in enumerate((1, -1)):
        base = work_dir(spark, "test-follow-ups")
        for feed, rows in (("lab_feed", labs), ("visit_feed", visits)):
            for k, pair in enumerate(itertools.batched(rows[::step], 2 + turn)):
                frame(spark, TABLES[feed], list(pair)).coalesce(1).write.parquet(os.path.join(base, feed, f"part_{k}"))
        store = TableStore(spark, f"{base}/tables")
        for _ in range(2):  # a restart adds nothing
            found = missed_follow_ups(spark, f"{base}/lab_feed/*", f"{base}/visit_feed/*", store, f"{base}/_checkpoint",
                                      "2026-01-01 00:00:00", max_files_per_trigger=1)
        assert len(store.versions("follow_up_alerts")) > 1
        assert sorted(map(tuple, found.collect())) == [("L2", "P1", d("2025-05-01"), d("2025-05-09")),
                                                       ("L3", "P2", d("2025-03-01"), None)]


def test_misspelled_names_are_one_person(spark):
    """Names made up for the test, with up to two edits between them."""
    rows = [("P5", "2000-01-01", "ANNA", "MEIER"), ("P2", "2000-01-01", "ANA", "MEYER"), ("P3", "2000-01-01", "AN", "MEYER"),
            ("P4", "2001-01-01", "ANNA", "MEIER"), ("P6", "2000-01-01", "BERND", "MEIER"), ("P7", None, "ANNA", "MEIER"),
            ("P8", "2000-01-01", "", "MEIER"), ("P9", "2000-01-01", None, "MEIER"), ("P1", "2000-01-01", "BERND", "MEIER")]
    people = spark.createDataFrame(rows, "id string, born string, first string, last string").withColumn("born", F.to_date("born"))
    found = match_people(people, "id", "born", "first", "last").select("id", "person_id", "registrations").collect()
    assert {row.id: (row.person_id, row.registrations) for row in found} == {
        "P5": ("P2", 3), "P2": ("P2", 3), "P3": ("P2", 3), "P4": ("P4", 1), "P6": ("P1", 2), "P1": ("P1", 2), "P7": ("P7", 1),
        "P8": ("P8", 1), "P9": ("P9", 1)}
    assert match_people(people.limit(0), "id", "born", "first", "last").count() == 0


def test_similar_names_equal_a_comparison_of_all_pairs_and_are_not_broadcast(spark):
    def edits(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))

    draw = random.Random(0)
    names = sorted({"".join(draw.choices("ab ", k=draw.randrange(3, 8))) for _ in range(60)})
    people = spark.createDataFrame([(name, "2000-01-01", name) for name in names], "id string, born string, name string")
    found = similar_names(people)
    pairs = [tuple(sorted(row)) for row in found.collect()]
    assert sorted(pairs) == [(a, b) for a, b in itertools.combinations(names, 2) if edits(a, b) <= 2]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_rolling_patients_are_near_the_exact_numbers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    visits = [tuple(row) for row in jobs.fact_visit(spark, root).select("patient_id", "appointment_date", "department_name")
              .where("appointment_date IS NOT NULL").collect()]
    rows = jobs.rolling_unique_patients(spark, root).collect()
    found = {(r.month_end, r.window_days, r.all_departments, r.department_name): r.approx_unique_patients for r in rows}
    assert len(found) == len(rows)
    exact = {}
    for year, month in itertools.product((2024, 2025), range(1, 13)):
        end = dt.date(year + month // 12, month % 12 + 1, 1) - DAY
        for days in (30, 90, 365):
            for patient, day, department in visits:
                if end - days * DAY < day <= end:
                    for key in ((end, days, False, department), (end, days, True, None)):
                        exact.setdefault(key, set()).add(patient)
    assert set(found) == set(exact)
    for key, patients in exact.items():
        assert abs(found[key] - len(patients - {None})) <= 0.05 * len(patients - {None}), key
