"""Fixed schemas of the raw feeds. Every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

S, D, TS = StringType(), DateType(), TimestampNTZType()

# Load columns that end every feed: made at the source, loader order, source
# system, load time. Change order of a key is (ingestion_timestamp, sequence).
LOAD_COLUMNS = [("created_timestamp", TS), ("sequence", LongType()), ("source_system", S),
                ("ingestion_timestamp", TS)]


def _feed(*business) -> StructType:
    return StructType([StructField(n, t, True) for n, t in list(business) + LOAD_COLUMNS])


PATIENT = _feed(("patient_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", D),
                ("gender", S), ("ssn", S), ("email", S), ("phone", S), ("address", S),
                ("insurance_number", S), ("insurance_company", S),
                ("medical_history", ArrayType(S)))
VISIT = _feed(("visit_id", S), ("patient_id", S), ("appointment_date", D), ("doctor_id", S),
              ("department", S), ("diagnosis", S), ("visit_reason", S), ("visit_status", S))
DIAGNOSIS = _feed(("diagnosis_id", S), ("patient_id", S), ("visit_id", S), ("icd10_code", S),
                  ("diagnosis_name", S), ("severity", S), ("diagnosis_date", D), ("doctor_id", S))
MEDICATION = _feed(("medication_id", S), ("patient_id", S), ("medication_name", S), ("dosage", S),
                   ("frequency", S), ("prescribed_by", S), ("start_date", D), ("status", S))
LAB_RESULT = _feed(("lab_id", S), ("patient_id", S), ("lab_category", S), ("test_name", S),
                   ("result_value", S), ("unit", S), ("reference_range", S), ("result_status", S),
                   ("lab_location", S), ("test_date", D), ("ordering_doctor_id", S))
BILLING = _feed(("billing_id", S), ("patient_id", S), ("insurance_number", S), ("claim_number", S),
                ("service_type", S), ("amount", DecimalType(10, 2)), ("billing_status", S),
                ("billing_date", TS))
INSURANCE = _feed(("insurance_id", S), ("patient_id", S), ("insurance_number", S),
                  ("insurance_company", S), ("plan_name", S), ("coverage_amount", DecimalType(12, 2)),
                  ("effective_date", D), ("expiration_date", D), ("status", S))

DOCTOR_ACCESS = StructType([
    StructField("user_name", S, False), StructField("doctor_id", S, False),
    StructField("access_active", BooleanType(), True), StructField("created_at", TS, True),
    StructField("updated_at", TS, True)])

LANDING_FILES = StructType([
    StructField("file_path", S, True), StructField("file_name", S, True),
    StructField("file_size", LongType(), True), StructField("modified_at", TS, True),
    StructField("content", S, True)])

# Stored name of each feed and its schema.
FEEDS = {
    "patient_feed": PATIENT,
    "visit_feed": VISIT,
    "diagnosis_feed": DIAGNOSIS,
    "medication_feed": MEDICATION,
    "lab_feed": LAB_RESULT,
    "billing_feed": BILLING,
    "policy_feed": INSURANCE,
}
TABLES = dict(FEEDS, doctor_access=DOCTOR_ACCESS, landing_files=LANDING_FILES)

# Report names of the seven feeds, in reporting order.
BRONZE_NAMES = {
    "patient_feed": "BRONZE_PATIENT",
    "visit_feed": "BRONZE_VISIT",
    "diagnosis_feed": "BRONZE_DIAGNOSIS",
    "medication_feed": "BRONZE_MEDICATION",
    "lab_feed": "BRONZE_LAB_RESULT",
    "billing_feed": "BRONZE_BILLING",
    "policy_feed": "BRONZE_INSURANCE",
}
