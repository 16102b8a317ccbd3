"""Hand-worked mart cases and a brute-force check of the pre-aggregated doctor mart."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from careworks.plans import dimensions as dims
from careworks.plans import facts, marts
from tests.rows import d

AS_OF = "2026-01-01 00:00:00"


def _visits(spark, rows):
    """rows: (visit_id, patient_id, date, status[, department]) -> a fact_visit-shaped frame."""
    data = [(v, p, p and f"sk_{p}", "DOC1", "sk_doc", (r[4] if len(r) > 4 else "CARDIOLOGY"), s,
             dt.date.fromisoformat(day) if day else None, day and f"ds_{day}")
            for r in rows for v, p, day, s in [r[:4]]]
    return spark.createDataFrame(data, "visit_id string, patient_id string, patient_sk string, doctor_id string, "
                                       "doctor_sk string, department_name string, visit_status string, "
                                       "appointment_date date, date_sk string")


def test_readmission_example(spark):
    fv = _visits(spark, [("V1", "P1", "2025-01-01", "COMPLETED"), ("V2", "P1", "2025-01-31", "CANCELLED"),
                         ("V3", "P1", "2025-03-03", "NO_SHOW"), ("V4", "P1", "2025-03-03", "COMPLETED")])
    got = sorted((r.visit_id, r.days_since_previous_visit, r.is_readmission)
                 for r in marts.readmission_analytics(fv).collect())
    assert got == [("V1", None, False), ("V2", 30, True), ("V3", 31, False), ("V4", 0, True)]


def test_unknown_patients_share_one_sequence_unless_dropped(spark):
    fv = _visits(spark, [("V1", None, "2025-01-01", "COMPLETED"), ("V2", None, "2025-01-06", "COMPLETED")])
    flags = {r.visit_id: r.is_readmission for r in marts.readmission_analytics(fv).collect()}
    assert flags == {"V1": False, "V2": True}
    assert marts.readmission_analytics(fv, known_patients_only=True).count() == 0


def test_medication_adherence_example(spark):
    fm = spark.createDataFrame([("P1", "M1", "ACTIVE", d("2025-01-01")), ("P1", "M2", "STOPPED", d("2025-01-01")),
                                ("P1", "M3", None, d("2025-01-01")), ("P1", "M4", "ACTIVE", None)],
                               "patient_id string, medication_id string, status string, start_date date")
    r = marts.medication_adherence(fm, AS_OF).first()
    assert (r.total_medications, r.active_medications, r.inactive_medications, r.active_medication_rate,
            r.adherence_category) == (3, 1, 2, 33.33, "AT_RISK")


def test_lab_trend_example(spark):
    values = ["5.4", "5.5", "POSITIVE", "0", "3"]
    fl = spark.createDataFrame(
        [(f"L{i}", "P1", "CHEM", "GLUCOSE", v, "MG", "1-2", "NORMAL", "LAB", d(f"2025-01-0{i + 1}"), "DOC1")
         for i, v in enumerate(values)],
        "lab_id string, patient_id string, lab_category string, test_name string, result_value string, "
        "result_unit string, reference_range string, result_status string, lab_location string, test_date date, "
        "doctor_id string")
    got = sorted((r.lab_id, r.numeric_result, r.trend, r.percent_change)
                 for r in marts.lab_trend_analytics(fl, AS_OF).collect())
    assert got == [("L0", Decimal(5), "FIRST_RESULT", None), ("L1", Decimal(6), "INCREASED", 20.0),
                   ("L2", None, "NO_CHANGE", None), ("L3", Decimal(0), "FIRST_RESULT", None),
                   ("L4", Decimal(3), "INCREASED", None)]


def _policy_fanout(spark):
    bill = spark.createDataFrame(
        [("B1", "P1", None, "CLM-1", "LAB", Decimal("100.00"), "PAID", d("2025-02-01"), None, 1, "S",
          dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1), None)],
        "billing_id string, patient_id string, insurance_number string, claim_number string, service_type string, "
        "amount decimal(18,2), billing_status string, billing_date date, created_timestamp timestamp_ntz, "
        "sequence bigint, source_system string, ingestion_timestamp timestamp_ntz, updated_at timestamp_ntz, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz")
    pats = spark.createDataFrame([("skP1", "P1")], "patient_sk string, patient_id string")
    pols = spark.createDataFrame([("I1", "P1", "N1", d("2024-01-01"), "ID1"), ("I2", "P1", "N2", d("2025-01-01"), "ID2")],
                                 "insurance_sk string, patient_id string, insurance_number string, "
                                 "effective_date date, insurance_id string")
    return bill, pats, pols


def test_policy_fan_out_and_one_policy(spark):
    bill, pats, pols = _policy_fanout(spark)
    cal = dims.dim_date(spark)
    fb = facts.fact_billing(bill.drop("updated_at", "valid_from", "valid_to"), pats, pols, cal, AS_OF)
    assert fb.count() == 2
    fbh = facts.fact_billing_history(bill, pats, pols, cal, AS_OF)
    assert facts.fact_billing_current(fbh, pols, AS_OF).count() == 4
    one = facts.fact_billing_one_policy(bill.drop("updated_at", "valid_from", "valid_to"), pats, pols, cal, AS_OF)
    assert [r.insurance_sk for r in one.collect()] == ["I2"]
    revenue = marts.revenue_analytics(fb, cal, AS_OF).first()
    assert revenue.total_revenue == Decimal("200.00") and revenue.paid_revenue == Decimal("200.00")


def test_doctor_and_department_billing_example(spark):
    cal = dims.dim_date(spark)
    day_sk = cal.filter(F.col("full_date") == d("2025-03-10")).first().date_sk
    fv = spark.createDataFrame([("V1", "skP1", "P1", "skD", "DOC1", "CARDIO", "COMPLETED", d("2025-03-10"), day_sk)],
                               "visit_id string, patient_sk string, patient_id string, doctor_sk string, "
                               "doctor_id string, department_name string, visit_status string, "
                               "appointment_date date, date_sk string")
    fd = spark.createDataFrame([(f"D{i}", "V1") for i in range(3)], "diagnosis_id string, visit_id string")
    fbh = spark.createDataFrame([("B1", "skP1", day_sk, "CLM-1", Decimal("100.00"), "PENDING"),
                                 ("B1", "skP1", day_sk, "CLM-1", Decimal("100.00"), "PAID")],
                                "billing_id string, patient_sk string, date_sk string, claim_number string, "
                                "amount decimal(18,2), billing_status string")
    doctors = spark.createDataFrame([("skD", "DOC1")], "doctor_sk string, doctor_id string")
    g5 = marts.doctors_performance(fv, fd, fbh, doctors, cal, AS_OF).first()
    assert (g5.total_billed_amount, g5.total_paid_amount, g5.total_diagnoses, g5.total_claims) == \
        (Decimal("600.00"), Decimal("300.00"), 3, 1)
    g6 = marts.department_performance(fv, fd, fbh, cal, AS_OF).first()
    assert (g6.total_billed_amount, g6.total_paid_amount, g6.total_diagnoses) == (Decimal("200.00"),
                                                                                  Decimal("100.00"), 3)


def test_doctor_mart_equals_the_literal_join(spark):
    rng = random.Random(5)
    cal = dims.dim_date(spark)
    days = [r.date_sk for r in cal.orderBy("full_date").limit(4).collect()] + [None]
    visits = [(f"V{i}", rng.choice(["p1", "p2", "p3", None]), rng.choice(["d1", "d2", None]), rng.choice(days),
               rng.choice(["COMPLETED", "CANCELLED", "NO_SHOW", None])) for i in range(60)]
    fv = spark.createDataFrame(visits, "visit_id string, patient_sk string, doctor_sk string, date_sk string, "
                                       "visit_status string")
    fd = spark.createDataFrame([(f"X{i}", rng.choice([v[0] for v in visits] + [None])) for i in range(50)],
                               "diagnosis_id string, visit_id string")
    fbh = spark.createDataFrame([(rng.choice(["p1", "p2", None]), rng.choice(days), rng.choice(["C1", "C2", None]),
                                  Decimal(rng.randrange(-500, 5000)) / 100,
                                  rng.choice(["PAID", "DENIED", "REJECTED", "PENDING"])) for _ in range(40)],
                                "patient_sk string, date_sk string, claim_number string, amount decimal(18,2), "
                                "billing_status string")
    doctors = spark.createDataFrame([("d1", "DOC1"), ("d2", "DOC2")], "doctor_sk string, doctor_id string")
    got = marts.doctors_performance(fv, fd, fbh, doctors, cal, AS_OF)
    joined = (fv.join(fd, "visit_id", "left")
              .join(fbh, ["patient_sk", "date_sk"], "left"))
    want = joined.groupBy("doctor_sk", "date_sk").agg(
        F.count_distinct("diagnosis_id").alias("dx"), F.count_distinct("claim_number").alias("claims"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("billed"),
        F.coalesce(F.sum(F.when(F.col("billing_status") == "PAID", F.col("amount"))), F.lit(0)).alias("paid"),
        F.coalesce(F.sum(F.when(F.col("billing_status").isin("DENIED", "REJECTED"), F.col("amount"))), F.lit(0))
        .alias("denied"))
    def rows(records, fields):
        return sorted(tuple("" if v is None else (float(v) if isinstance(v, Decimal) else v) for v in
                            (getattr(r, f) for f in fields)) for r in records)
    a = rows(got.collect(), ["doctor_sk", "date_sk", "total_diagnoses", "total_claims", "total_billed_amount",
                             "total_paid_amount", "total_denied_amount"])
    b = rows(want.collect(), ["doctor_sk", "date_sk", "dx", "claims", "billed", "paid", "denied"])
    assert a == b


def test_calendar(spark):
    cal = dims.dim_date(spark)
    assert cal.count() == 3650
    last = cal.orderBy(F.col("full_date").desc()).first()
    assert last.full_date == d("2029-12-28")
    sunday = cal.filter(F.col("full_date") == d("2025-01-05")).first()
    assert (sunday.day_name, sunday.month_name, sunday.is_weekend, sunday.week_of_year) == ("Sun", "Jan", True, 1)


def test_policy_coverage_gaps(spark):
    bills = spark.createDataFrame(
        [("B1", "P1", d("2025-03-01"), Decimal("10.00"), "PAID"), ("B2", "P1", d("2026-03-01"), Decimal("5.00"), "PAID"),
         ("B3", "P2", d("2025-03-01"), Decimal("7.00"), "PENDING"), ("B4", "P3", d("2025-03-01"), Decimal("1.00"), None),
         ("B5", "P4", None, Decimal("2.00"), "PAID"), ("B6", "P5", d("2025-03-01"), Decimal("3.00"), "PAID")],
        "billing_id string, patient_id string, billing_date date, amount decimal(18,2), billing_status string")
    # P1 is covered in 2025 only; P3's policy expires before it starts; P5's policy has no end.
    policies = spark.createDataFrame(
        [("P1", d("2025-01-01"), d("2025-12-31")), ("P3", d("2025-06-01"), d("2025-01-01")), ("P5", d("2024-01-01"), None)],
        "patient_id string, effective_date date, expiration_date date")
    got = sorted((r.billing_id, r.current_policies, r.reason)
                 for r in marts.policy_coverage_gaps(bills, policies).collect())
    assert got == [("B2", 1, "OUTSIDE_COVERAGE"), ("B3", 0, "NO_POLICY"), ("B4", 1, "OUTSIDE_COVERAGE")]
