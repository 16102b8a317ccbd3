"""Jobs without an SQL statement, checked against brute-force computations."""

import csv
import datetime as dt
import io
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from careworks import jobs
from careworks.sources.feeds import read_table

LAB_COLUMNS = ["lab_id", "patient_id", "lab_category", "test_name", "result_value", "unit", "reference_range",
               "result_status", "lab_location", "test_date", "ordering_doctor_id"]
DIAGNOSIS_COLUMNS = ["diagnosis_id", "patient_id", "visit_id", "icd10_code", "diagnosis_name", "severity",
                     "diagnosis_date", "doctor_id"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _date_or_bad(text):
    if text is None:
        return None, False
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None, True
    try:
        return dt.date.fromisoformat(text), False
    except ValueError:
        return None, True


def test_approx_unique_patients_within_five_percent(spark, folder):
    approx = {r.month_start: r.approx_unique_patients
              for r in jobs.approx_unique_patients_monthly(spark, folder).collect()}
    exact = {r.m: r.n for r in jobs.fact_visit(spark, folder)
             .groupBy(F.trunc("appointment_date", "month").alias("m"))
             .agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert (approx[month] == 0) if n == 0 else abs(approx[month] - n) <= 0.05 * n, month


def test_lab_extracts_match_a_plain_csv_reader(spark, folder):
    expected = []
    for f in read_table(spark, folder, "landing_files").collect():
        if not re.fullmatch(r".*lab_result.*\.csv", f.file_name):
            continue
        for number, line in enumerate(f.content.split("\n"), start=1):
            line = line.rstrip("\r")
            if number == 1 or not line.strip():
                continue
            fields = next(csv.reader(io.StringIO(line)))
            fields = (fields + [None] * 11)[:11]
            values = [None if v == "" else v for v in fields]
            test_date, bad = _date_or_bad(values[9])
            if bad:
                continue
            values[9] = test_date
            expected.append(tuple(values) + (f.file_path, number))
    got = [tuple(r) for r in jobs.ingest_lab_csv_files(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_diagnosis_extracts_match_a_plain_json_reader(spark, folder):
    expected = []
    for f in read_table(spark, folder, "landing_files").collect():
        if not re.fullmatch(r".*diagnosis.*\.json", f.file_name):
            continue
        try:
            items = json.loads(f.content)
        except ValueError:
            continue
        for index, item in enumerate(items):
            item = item or {}
            values = [item.get(c) for c in DIAGNOSIS_COLUMNS]
            values = [v if v is None or isinstance(v, str) else json.dumps(v) for v in values]
            diagnosis_date, bad = _date_or_bad(values[6])
            if bad:
                continue
            values[6] = diagnosis_date
            expected.append(tuple(values) + (f.file_path, index))
    got = [tuple(r) for r in jobs.ingest_diagnosis_json_files(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_quality_report_counts_match_direct_counts(spark, folder):
    report = {r.test_name: r for r in jobs.quality_test_report(spark, folder).collect()}
    declared = [n for n in report if n.endswith((".not_null", ".unique", ".accepted_values"))]
    assert len(declared) == 48
    staged = jobs.stg_patient(spark, folder)
    assert int(report["stg_patient.email.not_null"].actual) == staged.where("email IS NULL").count()
    keys = staged.where("patient_id IS NOT NULL")
    assert int(report["stg_patient.patient_id.unique"].actual) == keys.count() - keys.distinct().count() == 0
    feed = read_table(spark, folder, "medication_feed")
    ids = feed.where("medication_id IS NOT NULL").select("medication_id")
    assert int(report["bronze_medication.medication_id.unique"].actual) == ids.count() - ids.distinct().count()
    assert report["dim_date.date_sk.unique"].status == "PASS"
    for line in report.values():
        assert line.status in ("PASS", "FAIL")


def test_load_report_matches_ingestion(spark, folder):
    report = {r.file_path: r for r in jobs.landing_load_report(spark, folder).collect()}
    labs = jobs.ingest_lab_csv_files(spark, folder).groupBy("file_path").count().collect()
    diagnoses = jobs.ingest_diagnosis_json_files(spark, folder).groupBy("file_path").count().collect()
    loaded = {r.file_path: r["count"] for r in labs + diagnoses}
    for path, line in report.items():
        assert line.records_loaded == loaded.get(path, 0), path
        if line.feed is None:
            assert (line.records_loaded, line.records_quarantined, line.rejected) == (0, 0, False)
    assert set(loaded) <= set(report)
