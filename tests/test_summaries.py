"""Summary marts planned from a few made-up feed rows, with results worked out by hand."""

from hashlib import md5

import pytest

from careworks import jobs
from careworks.session import work_dir
from careworks.sources import schemas
from tests.rows import d, frame, money, ts

FIRST, SECOND = ts("2025-06-01 08:00:00"), ts("2025-06-02 08:00:00")
ROWS = {
    "patient_feed": [{"patient_id": "P1", "first_name": "old"}, {"patient_id": "P2", "first_name": "bo"},
                     {"patient_id": "P1", "first_name": " ann ", "ingestion_timestamp": SECOND}],
    "policy_feed": [{"insurance_id": f"I{k}", "patient_id": "P1", "insurance_number": f"N{k}"} for k in (1, 2)],
    "visit_feed": [
        {"visit_id": "V1", "patient_id": "P1", "appointment_date": d("2025-03-05"), "visit_status": " completed ",
         "department": "cardio", "doctor_id": "DOC1"},
        {"visit_id": "V2", "patient_id": "P1", "appointment_date": d("2025-03-20"), "visit_status": "Cancelled",
         "department": " Cardio"},
        {"visit_id": "V3", "patient_id": "P2", "appointment_date": d("2025-04-02"), "visit_status": "NO_SHOW",
         "department": "er"},
        {"visit_id": "V4", "patient_id": "P2", "visit_status": "COMPLETED", "department": "ER"}],
    "diagnosis_feed": [{"diagnosis_id": "D1", "patient_id": "P1", "visit_id": "V1", "diagnosis_date": d("2025-03-05"),
                        "severity": "severe", "doctor_id": "DOC1"},
                       {"diagnosis_id": "D2", "patient_id": "unknown"}],
    "medication_feed": [{"medication_id": "M1", "patient_id": "P1", "status": " active "},
                        {"medication_id": "M2", "patient_id": "P1", "status": "STOPPED"}],
    "lab_feed": [{"lab_id": "L1", "patient_id": "P1", "result_status": "abnormal", "test_date": d("2025-03-06")},
                 {"lab_id": "L2", "patient_id": "P1", "result_status": "NORMAL", "test_date": d("2025-03-07")}],
    "billing_feed": [
        {"billing_id": "B1", "patient_id": "P1", "amount": money("100.00"), "billing_status": "pending",
         "billing_date": ts("2025-03-10 12:00:00")},
        {"billing_id": "B1", "patient_id": "P1", "amount": money("100.00"), "billing_status": "paid",
         "billing_date": ts("2025-03-10 12:00:00"), "ingestion_timestamp": SECOND},
        {"billing_id": "B2", "patient_id": "P2", "amount": money("40.00"), "billing_status": "VOID",
         "billing_date": ts("2025-03-11 00:00:00")},
        {"billing_id": "B3", "patient_id": "P2", "amount": money("30.00"), "billing_status": "DENIED",
         "billing_date": ts("2025-04-01 00:00:00")},
        {"billing_id": "B4", "patient_id": "P2", "amount": money("7.00"), "billing_status": "SUBMITTED",
         "billing_date": ts("2025-05-01 00:00:00")}],
}


@pytest.fixture(scope="module")
def feeds(spark):
    folder = work_dir(spark, "test-summaries")
    for name, schema in schemas.FEEDS.items():
        rows = [{"ingestion_timestamp": FIRST, "sequence": k} | row for k, row in enumerate(ROWS[name])]
        frame(spark, schema, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_health_summary_counts_every_patient_once(spark, feeds):
    rows = jobs.patient_health_summary(spark, feeds).orderBy("patient_id").collect()
    assert [(r.patient_id, r.first_name, r.total_visits, r.first_visit_date, r.last_visit_date, r.total_diagnoses,
             r.total_medications, r.active_medications, r.total_lab_results, r.abnormal_lab_results, r.last_lab_date)
            for r in rows] == [
        ("P1", "ANN", 2, d("2025-03-05"), d("2025-03-20"), 1, 2, 1, 2, 1, d("2025-03-07")),
        ("P2", "BO", 2, d("2025-04-02"), d("2025-04-02"), 0, 0, 0, 0, 0, None)]


def test_dashboard_has_visit_months_with_their_revenue(spark, feeds):
    """B1 counts once per pair of its patient's two policies; a void bill and a month without visits do not show."""
    rows = jobs.executive_dashboard(spark, feeds).collect()
    found = {r.month_start: tuple(r)[1:] for r in rows}
    assert found == {d("2025-03-01"): (2, 1, 1, 0, 1, money("400.00"), 1, 200.0),
                     d("2025-04-01"): (1, 0, 0, 1, 1, money("30.00"), 1, 30.0),
                     None: (1, 1, 0, 0, 1, money("0.00"), 0, 0.0)}


def test_claims_show_every_version_and_the_current_one(spark, feeds):
    split = lambda r: (r.paid_amount, r.denied_amount, r.pending_amount)
    versions = sorted((r.billing_id, r.is_current, r.insurance_number or "", r.payment_type, *split(r))
                      for r in jobs.claims_analytics(spark, feeds).collect())
    assert versions == [
        ("B1", False, "N1", "INSURED", 0, 0, 100), ("B1", False, "N2", "INSURED", 0, 0, 100),
        ("B1", True, "N1", "INSURED", 100, 0, 0), ("B1", True, "N2", "INSURED", 100, 0, 0),
        ("B2", True, "", "SELF_PAY", 0, 0, 0), ("B3", True, "", "SELF_PAY", 0, 30, 0),
        ("B4", True, "", "SELF_PAY", 0, 0, 7)]
    current = sorted((r.billing_id, r.patient_id, r.payment_type, *split(r))
                     for r in jobs.claims_current_only(spark, feeds).collect())
    assert current == [("B1", "P1", "INSURED", 100, 0, 0), ("B2", "P2", "SELF_PAY", 0, 0, 0),
                       ("B3", "P2", "SELF_PAY", 0, 30, 0), ("B4", "P2", "SELF_PAY", 0, 0, 7)]


def test_profile_has_a_row_per_policy_and_counts_bills_once_per_policy(spark, feeds):
    found = sorted((r.patient_id, r.insurance_number or "", r.has_insurance, r.total_visits, r.total_diagnoses,
                    r.total_billing_records, r.total_billed_amount, r.last_billing_date)
                   for r in jobs.patient_360(spark, feeds).collect())
    assert found == [("P1", "N1", True, 2, 1, 2, 200, d("2025-03-10")), ("P1", "N2", True, 2, 1, 2, 200, d("2025-03-10")),
                     ("P2", "", False, 2, 0, 3, 77, d("2025-05-01"))]


def test_risk_has_a_row_per_patient_version(spark, feeds):
    """P1 has a severe diagnosis (20) and an abnormal result (15); one readmission is too few to count."""
    found = sorted((r.patient_id, r.total_visits, r.readmissions_30_day, r.active_medications, r.risk_score, r.risk_category)
                   for r in jobs.patient_risk_score(spark, feeds).collect())
    assert found == [("P1", 1, 1, 1, 35, "MEDIUM")] * 2 + [("P2", 1, 0, 0, 0, "LOW")]


def test_visits_without_a_date_do_not_reconcile(spark, feeds):
    found = {tuple(r) for r in jobs.mart_reconciliation(spark, feeds).collect()}
    assert found == {("CARDIO", 2, 2, True), ("ER", 1, 2, False)}


def test_facts_look_up_their_keys(spark, feeds):
    sk = lambda text: md5(text.encode()).hexdigest()
    visits = {r.visit_id: r for r in jobs.fact_visit(spark, feeds).collect()}
    assert len(visits) == 4
    first, undated = visits["V1"], visits["V4"]
    assert (first.visit_sk, first.patient_id, first.doctor_id, first.department_name, first.date_sk) == (
        sk("V1"), "P1", "DOC1", "CARDIO", sk("2025-03-05"))
    assert (undated.patient_id, undated.doctor_id, undated.department_name, undated.date_sk) == ("P2", None, "ER", None)
    assert first.patient_sk and first.patient_sk != undated.patient_sk
    diagnoses = {r.diagnosis_id: (r.patient_sk, r.patient_id, r.doctor_sk, r.severity, r.date_sk)
                 for r in jobs.fact_diagnosis(spark, feeds).collect()}
    assert diagnoses == {"D1": (first.patient_sk, "P1", first.doctor_sk, "SEVERE", sk("2025-03-05")),
                         "D2": (None, None, None, None, None)}
