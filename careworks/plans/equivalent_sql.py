"""The jobs' results stated as plain SQL (DuckDB dialect), for checking.

Each constant is one SELECT over the raw feeds registered as views under
their stored names (patient_feed, visit_feed, ...). The statements are
written independently of the DataFrame code, straight from what each job
is meant to return, and the test suite compares the two. Shared pieces
(staging, history, dimensions, facts) are common table expressions that
are composed into each statement.
"""

from __future__ import annotations

RUN = "TIMESTAMP '2026-01-01 00:00:00'"


def _clean(c: str) -> str:
    # Upper-casing folds the sharp s to SS, as Java's rules do.
    return f"replace(upper(trim({c}, ' ')), 'ẞ', 'SS')"


def _ratio2(hundredths_num: str, den: str) -> str:
    """round(num/den, 2) half away from zero, given num already in hundredths (integer)."""
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({hundredths_num}) * ((2 * abs({hundredths_num}) + ({den})) // (2 * ({den}))) AS DOUBLE) / 100.0 END")


# Staged column lists, in feed order, with their cleansing.
_STAGED = {
    "patient": ("patient_feed", "patient_id", [
        "patient_id", _clean("first_name") + " AS first_name", _clean("last_name") + " AS last_name",
        "date_of_birth", _clean("gender") + " AS gender", _clean("ssn") + " AS ssn", _clean("email") + " AS email",
        _clean("phone") + " AS phone", _clean("address") + " AS address",
        _clean("insurance_number") + " AS insurance_number", _clean("insurance_company") + " AS insurance_company",
        "medical_history"]),
    "visit": ("visit_feed", "visit_id", [
        "visit_id", "patient_id", "appointment_date", "doctor_id", _clean("department") + " AS department",
        _clean("diagnosis") + " AS diagnosis", _clean("visit_reason") + " AS visit_reason",
        _clean("visit_status") + " AS visit_status"]),
    "diagnosis": ("diagnosis_feed", "diagnosis_id", [
        "diagnosis_id", "patient_id", "visit_id", _clean("icd10_code") + " AS icd10_code",
        _clean("diagnosis_name") + " AS diagnosis_name", _clean("severity") + " AS severity", "diagnosis_date",
        "doctor_id"]),
    "medication": ("medication_feed", "medication_id", [
        "medication_id", "patient_id", _clean("medication_name") + " AS medication_name",
        _clean("dosage") + " AS dosage", _clean("frequency") + " AS frequency", "prescribed_by", "start_date",
        _clean("status") + " AS status"]),
    "lab_result": ("lab_feed", "lab_id", [
        "lab_id", "patient_id", _clean("lab_category") + " AS lab_category", _clean("test_name") + " AS test_name",
        _clean("result_value") + " AS result_value", _clean("unit") + " AS result_unit",
        _clean("reference_range") + " AS reference_range", _clean("result_status") + " AS result_status",
        _clean("lab_location") + " AS lab_location", "test_date", "ordering_doctor_id"]),
    "billing": ("billing_feed", "billing_id", [
        "billing_id", "patient_id", "nullif(trim(insurance_number, ' '), '') AS insurance_number",
        "nullif(trim(claim_number, ' '), '') AS claim_number", _clean("service_type") + " AS service_type",
        "CAST(amount AS DECIMAL(18,2)) AS amount", _clean("billing_status") + " AS billing_status",
        "CAST(billing_date AS DATE) AS billing_date"]),
    "insurance": ("policy_feed", "insurance_id", [
        "insurance_id", "patient_id", _clean("insurance_number") + " AS insurance_number",
        _clean("insurance_company") + " AS insurance_company", _clean("plan_name") + " AS plan_name",
        "CAST(round(coverage_amount, 0) AS BIGINT) AS coverage_amount", "effective_date", "expiration_date",
        _clean("status") + " AS status"]),
}
_LOAD_COLS = ["created_timestamp", "sequence", _clean("source_system") + " AS source_system", "ingestion_timestamp"]


# Raw feed columns after the key, in order: rows tied on the change order are
# told apart by these, ascending with NULL first.
_PAYLOAD = {
    "patient": "first_name, last_name, date_of_birth, gender, ssn, email, phone, address, insurance_number, "
               "insurance_company, medical_history, created_timestamp, source_system",
    "visit": "patient_id, appointment_date, doctor_id, department, diagnosis, visit_reason, visit_status, "
             "created_timestamp, source_system",
    "diagnosis": "patient_id, visit_id, icd10_code, diagnosis_name, severity, diagnosis_date, doctor_id, "
                 "created_timestamp, source_system",
    "medication": "patient_id, medication_name, dosage, frequency, prescribed_by, start_date, status, "
                  "created_timestamp, source_system",
    "lab_result": "patient_id, lab_category, test_name, result_value, unit, reference_range, result_status, "
                  "lab_location, test_date, ordering_doctor_id, created_timestamp, source_system",
    "billing": "patient_id, insurance_number, claim_number, service_type, amount, billing_status, billing_date, "
               "created_timestamp, source_system",
    "insurance": "patient_id, insurance_number, insurance_company, plan_name, coverage_amount, effective_date, "
                 "expiration_date, status, created_timestamp, source_system",
}


def _tie_break(entity: str) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in _PAYLOAD[entity].split(", "))


def _stg_cte(entity: str, source: str | None = None) -> str:
    feed, key, cols = _STAGED[entity]
    select = ", ".join(cols + _LOAD_COLS + [f"{RUN} AS processed_at"])
    return (f"stg_{entity} AS (SELECT {select} FROM (SELECT * FROM {source or feed} QUALIFY row_number() OVER ("
            f"PARTITION BY {key} ORDER BY ingestion_timestamp DESC NULLS FIRST, sequence DESC NULLS FIRST, "
            f"{_tie_break(entity)}) = 1))")


def _history_cte(entity: str) -> str:
    feed, key, cols = _STAGED[entity]
    select = ", ".join(cols + _LOAD_COLS + [f"{RUN} AS processed_at", "ingestion_timestamp AS updated_at",
                                            "ingestion_timestamp AS valid_from",
                                            f"lead(ingestion_timestamp) OVER (PARTITION BY {key} "
                                            f"ORDER BY ingestion_timestamp) AS valid_to"])
    return (f"{entity}_daily AS (SELECT * FROM {feed} WHERE {key} IS NOT NULL AND ingestion_timestamp IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key}, CAST(ingestion_timestamp AS DATE) "
            f"ORDER BY ingestion_timestamp DESC, sequence DESC NULLS FIRST, {_tie_break(entity)}) = 1), "
            f"{entity}_snapshot AS (SELECT {select} FROM {entity}_daily)")


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


DIM_DATE_CTE = (
    "dim_date AS (SELECT md5(CAST(d AS VARCHAR)) AS date_sk, d AS full_date, CAST(year(d) AS INTEGER) AS year, "
    "CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name "
    "FROM (SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(3650) t(i)))")

DIM_PATIENT_CTE = (
    "dim_patient AS (SELECT md5(patient_id || '-' || " + _ts("valid_from") + ") AS patient_sk, patient_id, "
    "first_name, last_name, date_of_birth, gender, ssn, email, phone, address, insurance_number, "
    "insurance_company, medical_history, valid_from AS effective_start_date, valid_to AS effective_end_date, "
    f"valid_to IS NULL AS is_current, source_system, created_timestamp, {RUN} AS load_timestamp "
    "FROM patient_snapshot), "
    "dim_patient_current AS (SELECT * EXCLUDE (ssn) FROM dim_patient WHERE is_current)")

DIM_INSURANCE_CTE = (
    "dim_insurance AS (SELECT md5(insurance_id || '-' || " + _ts("valid_from") + ") AS insurance_sk, "
    "insurance_id, patient_id, insurance_number, insurance_company, plan_name, coverage_amount, effective_date, "
    "expiration_date, status, valid_from AS effective_start_date, valid_to AS effective_end_date, "
    f"valid_to IS NULL AS is_current, source_system, created_timestamp, {RUN} AS load_timestamp "
    "FROM insurance_snapshot), "
    "dim_insurance_current AS (SELECT * FROM dim_insurance WHERE is_current)")

DIM_DOCTOR_CTE = (
    "dim_doctor AS (SELECT md5(doctor_id) AS doctor_sk, doctor_id, " + RUN + " AS load_timestamp FROM ("
    "SELECT doctor_id FROM stg_visit UNION SELECT doctor_id FROM stg_diagnosis "
    "UNION SELECT ordering_doctor_id FROM stg_lab_result) WHERE doctor_id IS NOT NULL)")

DIM_DEPARTMENT_CTE = (
    "dim_department AS (SELECT md5(department_name) AS department_sk, department_name, " + RUN +
    " AS load_timestamp FROM (SELECT DISTINCT upper(trim(department, ' ')) AS department_name FROM stg_visit "
    "WHERE department IS NOT NULL))")

FACT_VISIT_CTE = (
    "fact_visit AS (SELECT md5(v.visit_id) AS visit_sk, v.visit_id, p.patient_sk, p.patient_id, d.doctor_sk, "
    "d.doctor_id, dep.department_sk, dep.department_name, v.diagnosis, v.visit_reason, v.visit_status, "
    "v.appointment_date, dd.date_sk, v.created_timestamp, v.source_system, v.ingestion_timestamp, "
    f"{RUN} AS load_timestamp FROM stg_visit v "
    "LEFT JOIN dim_patient_current p ON v.patient_id = p.patient_id "
    "LEFT JOIN dim_doctor d ON v.doctor_id = d.doctor_id "
    "LEFT JOIN dim_department dep ON upper(v.department) = dep.department_name "
    "LEFT JOIN dim_date dd ON v.appointment_date = dd.full_date)")

FACT_DIAGNOSIS_CTE = (
    "fact_diagnosis AS (SELECT md5(x.diagnosis_id) AS diagnosis_sk, x.diagnosis_id, p.patient_sk, p.patient_id, "
    "x.visit_id, d.doctor_sk, x.icd10_code, x.diagnosis_name, x.severity, x.diagnosis_date, dd.date_sk, "
    f"x.created_timestamp, x.source_system, x.ingestion_timestamp, {RUN} AS load_timestamp FROM stg_diagnosis x "
    "LEFT JOIN dim_patient_current p ON x.patient_id = p.patient_id "
    "LEFT JOIN dim_doctor d ON x.doctor_id = d.doctor_id "
    "LEFT JOIN dim_date dd ON x.diagnosis_date = dd.full_date)")

FACT_MEDICATION_CTE = (
    "fact_medication AS (SELECT md5(m.medication_id) AS medication_sk, m.medication_id, p.patient_sk, "
    "p.patient_id, d.doctor_sk, d.doctor_id, m.medication_name, m.dosage, m.frequency, m.start_date, m.status, "
    f"dd.date_sk, m.created_timestamp, m.source_system, m.ingestion_timestamp, {RUN} AS load_timestamp "
    "FROM stg_medication m LEFT JOIN dim_patient_current p ON m.patient_id = p.patient_id "
    "LEFT JOIN dim_doctor d ON m.prescribed_by = d.doctor_id "
    "LEFT JOIN dim_date dd ON m.start_date = dd.full_date)")

FACT_LAB_CTE = (
    "fact_lab_result AS (SELECT md5(l.lab_id) AS lab_result_sk, l.lab_id, p.patient_sk, p.patient_id, "
    "d.doctor_sk, d.doctor_id, l.lab_category, l.test_name, l.result_value, l.result_unit, l.reference_range, "
    "l.result_status, l.lab_location, l.test_date, dd.date_sk, l.created_timestamp, l.source_system, "
    f"l.ingestion_timestamp, {RUN} AS load_timestamp FROM stg_lab_result l "
    "LEFT JOIN dim_patient_current p ON l.patient_id = p.patient_id "
    "LEFT JOIN dim_doctor d ON l.ordering_doctor_id = d.doctor_id "
    "LEFT JOIN dim_date dd ON l.test_date = dd.full_date)")

FACT_BILLING_CTE = (
    "fact_billing AS (SELECT md5(b.billing_id) AS billing_sk, b.billing_id, p.patient_sk, p.patient_id, "
    "i.insurance_sk, dd.date_sk, b.claim_number, b.service_type, b.amount, b.billing_status, b.billing_date, "
    f"b.created_timestamp, b.source_system, b.ingestion_timestamp, {RUN} AS load_timestamp FROM stg_billing b "
    "LEFT JOIN dim_patient_current p ON b.patient_id = p.patient_id "
    "LEFT JOIN dim_insurance_current i ON b.patient_id = i.patient_id "
    "LEFT JOIN dim_date dd ON b.billing_date = dd.full_date)")

FACT_BILLING_HISTORY_CTE = (
    "fact_billing_history AS (SELECT md5(b.billing_id || '-' || " + _ts("b.valid_from") + ") AS billing_history_sk, "
    "b.billing_id, p.patient_sk, i.insurance_sk, i.insurance_sk IS NOT NULL AS has_insurance, dd.date_sk, "
    "b.claim_number, b.service_type, b.amount, b.billing_status, b.billing_date, b.patient_id, "
    "b.valid_from AS effective_start_date, b.valid_to AS effective_end_date, b.valid_to IS NULL AS is_current, "
    f"b.created_timestamp, b.source_system, b.ingestion_timestamp, {RUN} AS load_timestamp "
    "FROM billing_snapshot b LEFT JOIN dim_patient_current p ON b.patient_id = p.patient_id "
    "LEFT JOIN dim_insurance_current i ON b.patient_id = i.patient_id "
    "LEFT JOIN dim_date dd ON b.billing_date = dd.full_date)")

FACT_BILLING_CURRENT_CTE = (
    "fact_billing_current AS (SELECT h.billing_history_sk AS billing_sk, h.billing_id, h.patient_sk, h.patient_id, "
    "i.insurance_sk, h.date_sk, i.insurance_sk IS NOT NULL AS has_insurance, h.claim_number, h.service_type, "
    "h.amount, h.billing_status, h.billing_date, h.created_timestamp, h.source_system, h.ingestion_timestamp, "
    f"h.effective_start_date, {RUN} AS load_timestamp FROM fact_billing_history h "
    "LEFT JOIN dim_insurance_current i ON h.patient_id = i.patient_id WHERE h.is_current)")


def _with(*ctes: str) -> str:
    unique = list(dict.fromkeys(ctes))
    return "WITH " + ", ".join(unique) + " "


_STG_ALL = [_stg_cte(e) for e in ("visit", "diagnosis", "lab_result")]
_PATIENT_DIMS = [_history_cte("patient"), DIM_PATIENT_CTE]
_INSURANCE_DIMS = [_history_cte("insurance"), DIM_INSURANCE_CTE]
_CLINICAL = _STG_ALL + _PATIENT_DIMS + [DIM_DOCTOR_CTE, DIM_DATE_CTE, DIM_DEPARTMENT_CTE]
_VISIT_FACT = _CLINICAL + [FACT_VISIT_CTE]
_BILLING_BASE = [_stg_cte("billing")] + _PATIENT_DIMS + _INSURANCE_DIMS + [DIM_DATE_CTE]
_BILLING_HISTORY = [_history_cte("billing")] + _PATIENT_DIMS + _INSURANCE_DIMS + [DIM_DATE_CTE,
                                                                                   FACT_BILLING_HISTORY_CTE]

STG_SQL = {f"stg_{e}": _with(_stg_cte(e)) + f"SELECT * FROM stg_{e}" for e in _STAGED}
SNAPSHOT_SQL = {f"{e}_snapshot": _with(_history_cte(e)) + f"SELECT * FROM {e}_snapshot"
                for e in ("patient", "insurance", "billing", "visit", "medication")}

DIM_PATIENT_SQL = _with(*_PATIENT_DIMS) + "SELECT * FROM dim_patient"
DIM_PATIENT_CURRENT_SQL = _with(*_PATIENT_DIMS) + "SELECT * FROM dim_patient_current"
DIM_PATIENT_HISTORY_SQL = _with(*_PATIENT_DIMS) + "SELECT * EXCLUDE (ssn) FROM dim_patient WHERE NOT is_current"
DIM_INSURANCE_SQL = _with(*_INSURANCE_DIMS) + "SELECT * FROM dim_insurance"
DIM_INSURANCE_CURRENT_SQL = _with(*_INSURANCE_DIMS) + "SELECT * FROM dim_insurance_current"
DIM_INSURANCE_HISTORY_SQL = _with(*_INSURANCE_DIMS) + "SELECT * FROM dim_insurance WHERE NOT is_current"
DIM_DOCTOR_SQL = _with(*_STG_ALL, DIM_DOCTOR_CTE) + "SELECT * FROM dim_doctor"
DIM_DEPARTMENT_SQL = _with(_stg_cte("visit"), DIM_DEPARTMENT_CTE) + "SELECT * FROM dim_department"

PATIENT_STATE_AS_OF_SQL = _with(_history_cte("patient")) + (
    "SELECT patient_id, first_name, last_name, date_of_birth, gender, ssn, email, phone, address, "
    "insurance_number, insurance_company, medical_history, valid_from, valid_to FROM patient_snapshot "
    "WHERE valid_from <= TIMESTAMP '2025-06-30 12:00:00' "
    "AND (valid_to IS NULL OR TIMESTAMP '2025-06-30 12:00:00' < valid_to)")

FACT_VISIT_SQL = _with(*_VISIT_FACT) + "SELECT * FROM fact_visit"
FACT_DIAGNOSIS_SQL = _with(*_CLINICAL, FACT_DIAGNOSIS_CTE) + "SELECT * FROM fact_diagnosis"
FACT_MEDICATION_SQL = _with(_stg_cte("medication"), *_CLINICAL, FACT_MEDICATION_CTE) + "SELECT * FROM fact_medication"
FACT_LAB_RESULT_SQL = _with(*_CLINICAL, FACT_LAB_CTE) + "SELECT * FROM fact_lab_result"
FACT_BILLING_SQL = _with(*_BILLING_BASE, FACT_BILLING_CTE) + "SELECT * FROM fact_billing"
FACT_BILLING_HISTORY_SQL = _with(*_BILLING_HISTORY) + "SELECT * FROM fact_billing_history"
FACT_BILLING_CURRENT_SQL = _with(*_BILLING_HISTORY, FACT_BILLING_CURRENT_CTE) + "SELECT * FROM fact_billing_current"

FACT_MEDICATION_HISTORY_SQL = _with(_history_cte("billing"), *_PATIENT_DIMS, *_INSURANCE_DIMS, DIM_DATE_CTE) + (
    "SELECT md5(b.billing_id || '-' || " + _ts("b.valid_from") + ") AS billing_history_sk, b.billing_id, "
    "p.patient_sk, p.patient_id, i.insurance_sk, i.insurance_sk IS NOT NULL AS has_insurance, dd.date_sk, "
    "b.claim_number, b.service_type, b.amount, b.billing_status, b.billing_date, "
    "b.valid_from AS effective_start_date, b.valid_to AS effective_end_date, b.valid_to IS NULL AS is_current, "
    f"b.created_timestamp, b.source_system, b.ingestion_timestamp, {RUN} AS load_timestamp "
    "FROM billing_snapshot b LEFT JOIN dim_patient_current p ON b.patient_id = p.patient_id "
    "LEFT JOIN dim_insurance_current i ON trim(b.patient_id, ' ') = trim(i.patient_id, ' ') "
    "LEFT JOIN dim_date dd ON b.billing_date = dd.full_date")

FACT_MEDICATION_VERSIONS_SQL = _with(_history_cte("medication"), *_CLINICAL) + (
    "SELECT md5(m.medication_id || '-' || " + _ts("m.valid_from") + ") AS medication_version_sk, m.medication_id, "
    "p.patient_sk, p.patient_id, d.doctor_sk, d.doctor_id, dd.date_sk, m.medication_name, m.dosage, m.frequency, "
    "m.start_date, m.status, m.valid_from AS effective_start_date, m.valid_to AS effective_end_date, "
    f"m.valid_to IS NULL AS is_current, m.created_timestamp, m.source_system, m.ingestion_timestamp, {RUN} AS "
    "load_timestamp FROM medication_snapshot m LEFT JOIN dim_patient_current p ON m.patient_id = p.patient_id "
    "LEFT JOIN dim_doctor d ON m.prescribed_by = d.doctor_id LEFT JOIN dim_date dd ON m.start_date = dd.full_date")

FACT_BILLING_ONE_POLICY_SQL = _with(*_BILLING_BASE) + (
    "SELECT md5(b.billing_id) AS billing_sk, b.billing_id, p.patient_sk, p.patient_id, "
    "(SELECT i.insurance_sk FROM dim_insurance_current i WHERE i.patient_id = b.patient_id "
    " ORDER BY (i.insurance_number = b.insurance_number) IS TRUE DESC, i.effective_date DESC NULLS LAST, "
    " i.insurance_id ASC NULLS LAST LIMIT 1) AS insurance_sk, dd.date_sk, b.claim_number, b.service_type, "
    "b.amount, b.billing_status, b.billing_date, b.created_timestamp, b.source_system, b.ingestion_timestamp, "
    f"{RUN} AS load_timestamp FROM stg_billing b LEFT JOIN dim_patient_current p ON b.patient_id = p.patient_id "
    "LEFT JOIN dim_date dd ON b.billing_date = dd.full_date")


_VISIT_COUNTS = (
    "count(DISTINCT {v}visit_id) AS total_visits, "
    "count(DISTINCT CASE WHEN {v}visit_status = 'COMPLETED' THEN {v}visit_id END) AS completed_visits, "
    "count(DISTINCT CASE WHEN {v}visit_status = 'CANCELLED' THEN {v}visit_id END) AS cancelled_visits, "
    "count(DISTINCT CASE WHEN {v}visit_status = 'NO_SHOW' THEN {v}visit_id END) AS no_show_visits")


def _money(expr: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(38,2))"


def _cents(expr: str) -> str:
    return f"CAST(coalesce({expr}, 0) * 100 AS HUGEINT)"


_ALL_FACTS = _VISIT_FACT + [_stg_cte("medication"), FACT_DIAGNOSIS_CTE, FACT_MEDICATION_CTE, FACT_LAB_CTE]
_PATIENT_AGGS = (
    "va AS (SELECT patient_sk, count(*) AS n, min(appointment_date) AS first_d, max(appointment_date) AS last_d "
    "FROM fact_visit GROUP BY patient_sk), "
    "da AS (SELECT patient_sk, count(*) AS n, max(diagnosis_date) AS last_d FROM fact_diagnosis GROUP BY patient_sk), "
    "ma AS (SELECT patient_sk, count(*) AS n, count_if(status = 'ACTIVE') AS active FROM fact_medication "
    "GROUP BY patient_sk), "
    "la AS (SELECT patient_sk, count(*) AS n, count_if(result_status = 'ABNORMAL') AS abnormal, "
    "max(test_date) AS last_d FROM fact_lab_result GROUP BY patient_sk)")

PATIENT_360_SQL = _with(*_ALL_FACTS, *_BILLING_BASE, FACT_BILLING_CTE, _PATIENT_AGGS,
                        "ba AS (SELECT patient_sk, count(*) AS n, sum(amount) AS s, max(billing_date) AS last_d "
                        "FROM fact_billing GROUP BY patient_sk)") + (
    "SELECT p.patient_sk, p.patient_id, p.first_name, p.last_name, p.date_of_birth, p.gender, p.email, p.phone, "
    "p.address, i.insurance_sk, i.insurance_number, i.insurance_company, i.plan_name, i.coverage_amount, "
    "i.effective_date AS insurance_effective_date, i.expiration_date AS insurance_expiration_date, "
    "i.status AS insurance_status, i.insurance_sk IS NOT NULL AS has_insurance, "
    "CAST(coalesce(va.n, 0) AS BIGINT) AS total_visits, va.first_d AS first_visit_date, va.last_d AS last_visit_date, "
    "CAST(coalesce(da.n, 0) AS BIGINT) AS total_diagnoses, da.last_d AS last_diagnosis_date, "
    "CAST(coalesce(ma.n, 0) AS BIGINT) AS total_medications, CAST(coalesce(la.n, 0) AS BIGINT) AS total_lab_results, "
    "la.last_d AS last_lab_date, CAST(coalesce(ba.n, 0) AS BIGINT) AS total_billing_records, "
    f"{_money('ba.s')} AS total_billed_amount, ba.last_d AS last_billing_date, {RUN} AS load_timestamp "
    "FROM dim_patient_current p LEFT JOIN dim_insurance_current i ON trim(p.patient_id, ' ') = trim(i.patient_id, ' ') "
    "LEFT JOIN va ON p.patient_sk = va.patient_sk LEFT JOIN da ON p.patient_sk = da.patient_sk "
    "LEFT JOIN ma ON p.patient_sk = ma.patient_sk LEFT JOIN la ON p.patient_sk = la.patient_sk "
    "LEFT JOIN ba ON p.patient_sk = ba.patient_sk")

PATIENT_HEALTH_SUMMARY_SQL = _with(*_ALL_FACTS, _PATIENT_AGGS) + (
    "SELECT p.patient_sk, p.patient_id, p.first_name, p.last_name, p.date_of_birth, p.gender, "
    "CAST(coalesce(va.n, 0) AS BIGINT) AS total_visits, va.first_d AS first_visit_date, va.last_d AS last_visit_date, "
    "CAST(coalesce(da.n, 0) AS BIGINT) AS total_diagnoses, da.last_d AS last_diagnosis_date, "
    "CAST(coalesce(ma.n, 0) AS BIGINT) AS total_medications, CAST(coalesce(ma.active, 0) AS BIGINT) AS active_medications, "
    "CAST(coalesce(la.n, 0) AS BIGINT) AS total_lab_results, "
    "CAST(coalesce(la.abnormal, 0) AS BIGINT) AS abnormal_lab_results, la.last_d AS last_lab_date, "
    f"{RUN} AS load_timestamp FROM dim_patient_current p "
    "LEFT JOIN va ON p.patient_sk = va.patient_sk LEFT JOIN da ON p.patient_sk = da.patient_sk "
    "LEFT JOIN ma ON p.patient_sk = ma.patient_sk LEFT JOIN la ON p.patient_sk = la.patient_sk")

REVENUE_ANALYTICS_SQL = _with(*_BILLING_BASE, FACT_BILLING_CTE) + (
    "SELECT dd.year, dd.quarter, dd.month, dd.month_name, count(*) AS total_billing_records, "
    "count(DISTINCT f.billing_id) AS total_claims, count(DISTINCT f.patient_sk) AS unique_patients, "
    "count(DISTINCT f.insurance_sk) AS unique_insurance_providers, "
    f"{_money('sum(f.amount)')} AS total_revenue, CAST(avg(f.amount) AS DOUBLE) AS average_billing_amount, "
    f"{_money(chr(115)+'um(CASE WHEN f.billing_status = ' + chr(39) + 'PAID' + chr(39) + ' THEN f.amount END)')} AS paid_revenue, "
    f"{_money(chr(115)+'um(CASE WHEN f.billing_status = ' + chr(39) + 'PENDING' + chr(39) + ' THEN f.amount END)')} AS pending_revenue, "
    f"{_money(chr(115)+'um(CASE WHEN f.billing_status = ' + chr(39) + 'DENIED' + chr(39) + ' THEN f.amount END)')} AS denied_revenue, "
    "CAST(count_if(f.billing_status = 'PAID') AS BIGINT) AS paid_claims, "
    "CAST(count_if(f.billing_status = 'PENDING') AS BIGINT) AS pending_claims, "
    "CAST(count_if(f.billing_status = 'DENIED') AS BIGINT) AS denied_claims, "
    f"{RUN} AS load_timestamp FROM fact_billing f LEFT JOIN dim_date dd ON f.date_sk = dd.date_sk "
    "GROUP BY dd.year, dd.quarter, dd.month, dd.month_name")

_SPLIT = ("CASE WHEN {b}billing_status = 'PAID' THEN {b}amount ELSE 0 END AS paid_amount, "
          "CASE WHEN {b}billing_status IN ('DENIED', 'REJECTED') THEN {b}amount ELSE 0 END AS denied_amount, "
          "CASE WHEN {b}billing_status IN ('PENDING', 'SUBMITTED') THEN {b}amount ELSE 0 END AS pending_amount")

CLAIMS_ANALYTICS_SQL = _with(*_BILLING_HISTORY) + (
    "SELECT f.billing_id, f.claim_number, f.patient_sk, p.patient_id, f.insurance_sk, i.insurance_number, "
    "i.insurance_company, i.plan_name, f.date_sk, dd.full_date AS billing_date, dd.year AS billing_year, "
    "dd.month AS billing_month, dd.month_name AS billing_month_name, dd.quarter AS billing_quarter, f.service_type, "
    "f.amount AS claim_amount, f.billing_status, f.has_insurance, " + _SPLIT.format(b="f.") + ", "
    "CASE WHEN f.has_insurance THEN 'INSURED' ELSE 'SELF_PAY' END AS payment_type, f.effective_start_date, "
    "f.effective_end_date, f.is_current, f.source_system, f.created_timestamp, f.ingestion_timestamp, "
    f"{RUN} AS load_timestamp FROM fact_billing_history f "
    "LEFT JOIN dim_patient_current p ON f.patient_sk = p.patient_sk "
    "LEFT JOIN dim_insurance_current i ON f.insurance_sk = i.insurance_sk "
    "LEFT JOIN dim_date dd ON f.date_sk = dd.date_sk")

_PERF_BASE = _VISIT_FACT + [FACT_DIAGNOSIS_CTE, _history_cte("billing"), *_INSURANCE_DIMS, FACT_BILLING_HISTORY_CTE]

DOCTORS_PERFORMANCE_SQL = _with(*_PERF_BASE) + (
    "SELECT v.doctor_sk, doc.doctor_id, v.date_sk, dd.full_date AS visit_date, dd.year AS visit_year, "
    "dd.month AS visit_month, dd.month_name AS visit_month_name, dd.quarter AS visit_quarter, "
    + _VISIT_COUNTS.format(v="v.") + ", count(DISTINCT v.patient_sk) AS unique_patients, "
    "count(DISTINCT x.diagnosis_id) AS total_diagnoses, count(DISTINCT b.claim_number) AS total_claims, "
    f"{_money('sum(b.amount)')} AS total_billed_amount, "
    f"{_money(chr(115)+'um(CASE WHEN b.billing_status = ' + chr(39) + 'PAID' + chr(39) + ' THEN b.amount END)')} AS total_paid_amount, "
    f"{_money(chr(115)+'um(CASE WHEN b.billing_status IN (' + chr(39) + 'DENIED' + chr(39) + ', ' + chr(39) + 'REJECTED' + chr(39) + ') THEN b.amount END)')} AS total_denied_amount, "
    + _ratio2("count(DISTINCT CASE WHEN v.visit_status = 'COMPLETED' THEN v.visit_id END) * 10000",
              "count(DISTINCT v.visit_id)") + " AS completion_rate, "
    + _ratio2(_cents("sum(b.amount)"), "count(DISTINCT v.visit_id)") + " AS avg_revenue_per_visit, "
    f"{RUN} AS load_timestamp FROM fact_visit v LEFT JOIN fact_diagnosis x ON v.visit_id = x.visit_id "
    "LEFT JOIN fact_billing_history b ON v.patient_sk = b.patient_sk AND v.date_sk = b.date_sk "
    "LEFT JOIN dim_doctor doc ON v.doctor_sk = doc.doctor_sk LEFT JOIN dim_date dd ON v.date_sk = dd.date_sk "
    "GROUP BY v.doctor_sk, doc.doctor_id, v.date_sk, dd.full_date, dd.year, dd.month, dd.month_name, dd.quarter")

DEPARTMENT_PERFORMANCE_SQL = _with(*_PERF_BASE,
    "vis AS (SELECT v.department_name, v.date_sk, " + _VISIT_COUNTS.format(v="v.") + ", "
    "count(DISTINCT v.patient_sk) AS unique_patients, count(DISTINCT v.doctor_sk) AS unique_doctors "
    "FROM fact_visit v JOIN dim_date dd ON v.date_sk = dd.date_sk GROUP BY v.department_name, v.date_sk)",
    "bil AS (SELECT v.department_name, v.date_sk, count(DISTINCT b.claim_number) AS total_claims, "
    "sum(b.amount) AS billed, sum(CASE WHEN b.billing_status = 'PAID' THEN b.amount END) AS paid, "
    "sum(CASE WHEN b.billing_status IN ('DENIED', 'REJECTED') THEN b.amount END) AS denied "
    "FROM fact_billing_history b JOIN fact_visit v ON b.patient_sk = v.patient_sk AND b.date_sk = v.date_sk "
    "GROUP BY v.department_name, v.date_sk)",
    "dia AS (SELECT v.department_name, v.date_sk, count(DISTINCT x.diagnosis_id) AS total_diagnoses "
    "FROM fact_diagnosis x JOIN fact_visit v ON x.visit_id = v.visit_id GROUP BY v.department_name, v.date_sk)") + (
    "SELECT vis.department_name, vis.date_sk, dd.full_date AS performance_date, dd.year AS performance_year, "
    "dd.month AS performance_month, dd.month_name AS performance_month_name, dd.quarter AS performance_quarter, "
    "vis.total_visits, vis.completed_visits, vis.cancelled_visits, vis.no_show_visits, vis.unique_patients, "
    "vis.unique_doctors, CAST(coalesce(dia.total_diagnoses, 0) AS BIGINT) AS total_diagnoses, "
    "CAST(coalesce(bil.total_claims, 0) AS BIGINT) AS total_claims, "
    f"{_money('bil.billed')} AS total_billed_amount, {_money('bil.paid')} AS total_paid_amount, "
    f"{_money('bil.denied')} AS total_denied_amount, "
    + _ratio2("vis.completed_visits * 10000", "vis.total_visits") + " AS completion_rate, "
    + _ratio2("vis.no_show_visits * 10000", "vis.total_visits") + " AS no_show_rate, "
    + _ratio2(_cents("bil.billed"), "vis.total_visits") + " AS revenue_per_visit, "
    f"{RUN} AS load_timestamp FROM vis "
    "LEFT JOIN bil ON vis.department_name = bil.department_name AND vis.date_sk = bil.date_sk "
    "LEFT JOIN dia ON vis.department_name = dia.department_name AND vis.date_sk = dia.date_sk "
    "LEFT JOIN dim_date dd ON vis.date_sk = dd.date_sk")

EXECUTIVE_DASHBOARD_SQL = _with(*_VISIT_FACT, _history_cte("billing"), *_INSURANCE_DIMS, FACT_BILLING_HISTORY_CTE,
                                FACT_BILLING_CURRENT_CTE,
    "vm AS (SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS month_start, "
    + _VISIT_COUNTS.format(v="") + ", count(DISTINCT patient_id) AS unique_patients FROM fact_visit GROUP BY 1)",
    "rm AS (SELECT CAST(date_trunc('month', billing_date) AS DATE) AS month_start, sum(amount) AS revenue, "
    "count(DISTINCT billing_id) AS tx FROM fact_billing_current WHERE billing_status IS NOT NULL "
    "AND billing_status NOT IN ('CANCELLED', 'VOID') GROUP BY 1)") + (
    "SELECT vm.month_start, vm.total_visits, vm.completed_visits, vm.cancelled_visits, vm.no_show_visits, "
    f"vm.unique_patients, {_money('rm.revenue')} AS total_revenue, "
    "CAST(coalesce(rm.tx, 0) AS BIGINT) AS total_billing_transactions, "
    + _ratio2(_cents("rm.revenue"), "vm.total_visits") + " AS revenue_per_visit "
    "FROM vm LEFT JOIN rm ON vm.month_start = rm.month_start ORDER BY vm.month_start ASC NULLS LAST")

_READMISSION = (
    "readmission AS (SELECT visit_id, patient_id, appointment_date, doctor_id, department_name, visit_status, "
    "prev AS previous_visit_date, CAST(appointment_date - prev AS INTEGER) AS days_since_previous_visit, "
    "coalesce(appointment_date - prev <= 30, false) AS is_readmission FROM (SELECT *, lag(appointment_date) OVER "
    "(PARTITION BY patient_id ORDER BY appointment_date ASC NULLS LAST, visit_id ASC NULLS LAST) AS prev "
    "FROM fact_visit WHERE appointment_date IS NOT NULL {extra}))")

READMISSION_ANALYTICS_SQL = _with(*_VISIT_FACT, _READMISSION.format(extra="")) + "SELECT * FROM readmission"
READMISSION_KNOWN_PATIENTS_SQL = (_with(*_VISIT_FACT, _READMISSION.format(extra="AND patient_id IS NOT NULL"))
                                  + "SELECT * FROM readmission")


def _risk_sql(patients: str) -> str:
    return _with(*_ALL_FACTS, _READMISSION.format(extra=""),
                 "fv AS (SELECT patient_id, count(DISTINCT visit_id) AS total_visits, count(DISTINCT CASE WHEN "
                 "appointment_date >= DATE '2025-12-02' THEN visit_id END) AS recent FROM fact_visit "
                 "WHERE visit_status = 'COMPLETED' GROUP BY patient_id)",
                 "fr AS (SELECT patient_id, count(DISTINCT visit_id) AS n FROM readmission WHERE is_readmission "
                 "GROUP BY patient_id)",
                 "fm AS (SELECT patient_id, count(DISTINCT medication_id) AS n FROM fact_medication "
                 "WHERE status = 'ACTIVE' GROUP BY patient_id)",
                 "fd AS (SELECT patient_id, max(CASE WHEN severity = 'SEVERE' THEN 1 ELSE 0 END) AS severe "
                 "FROM fact_diagnosis GROUP BY patient_id)",
                 "fl AS (SELECT patient_id, count(DISTINCT lab_id) AS n FROM fact_lab_result "
                 "WHERE result_status = 'ABNORMAL' GROUP BY patient_id)",
                 "feat AS (SELECT p.patient_id, CAST(coalesce(fv.total_visits, 0) AS BIGINT) AS total_visits, "
                 "CAST(coalesce(fv.recent, 0) AS BIGINT) AS visits_last_30_days, "
                 "CAST(coalesce(fr.n, 0) AS BIGINT) AS readmissions_30_day, "
                 "CAST(coalesce(fm.n, 0) AS BIGINT) AS active_medications, "
                 "CAST(coalesce(fd.severe, 0) AS INTEGER) AS has_severe_diagnosis, "
                 "CAST(coalesce(fl.n, 0) AS BIGINT) AS abnormal_labs "
                 f"FROM {patients} p LEFT JOIN fv ON p.patient_id = fv.patient_id "
                 "LEFT JOIN fr ON p.patient_id = fr.patient_id LEFT JOIN fm ON p.patient_id = fm.patient_id "
                 "LEFT JOIN fd ON p.patient_id = fd.patient_id LEFT JOIN fl ON p.patient_id = fl.patient_id)",
                 "scored AS (SELECT *, CAST((CASE WHEN total_visits >= 5 THEN 10 ELSE 0 END) "
                 "+ (CASE WHEN visits_last_30_days >= 3 THEN 20 ELSE 0 END) "
                 "+ (CASE WHEN readmissions_30_day >= 2 THEN 25 ELSE 0 END) "
                 "+ (CASE WHEN active_medications >= 3 THEN 10 ELSE 0 END) "
                 "+ (CASE WHEN has_severe_diagnosis = 1 THEN 20 ELSE 0 END) "
                 "+ (CASE WHEN abnormal_labs > 0 THEN 15 ELSE 0 END) AS INTEGER) AS risk_score FROM feat)") + (
        "SELECT *, CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END "
        f"AS risk_category, {RUN} AS risk_calculated_at FROM scored")


PATIENT_RISK_SCORE_SQL = _risk_sql("dim_patient")
PATIENT_RISK_SCORE_CURRENT_SQL = _risk_sql("dim_patient_current")

MEDICATION_ADHERENCE_SQL = _with(*_ALL_FACTS,
    "agg AS (SELECT patient_id, count(DISTINCT medication_id) AS total_medications, "
    "count(DISTINCT CASE WHEN status = 'ACTIVE' THEN medication_id END) AS active_medications, "
    "count(DISTINCT CASE WHEN status IS NULL OR status <> 'ACTIVE' THEN medication_id END) AS inactive_medications "
    "FROM fact_medication WHERE start_date IS NOT NULL GROUP BY patient_id)") + (
    "SELECT patient_id, total_medications, active_medications, inactive_medications, "
    + _ratio2("active_medications * 10000", "total_medications") + " AS active_medication_rate, "
    "CASE WHEN active_medications = total_medications THEN 'GOOD' WHEN active_medications > 0 THEN 'AT_RISK' "
    f"ELSE 'NO_ACTIVE_MEDICATIONS' END AS adherence_category, {RUN} AS calculated_at FROM agg")

LAB_TREND_ANALYTICS_SQL = _with(*_ALL_FACTS,
    "parsed AS (SELECT *, CASE WHEN regexp_full_match(result_value, '[+-]?[0-9]+(\\.[0-9]+)?') THEN "
    "CAST(round(CAST(result_value AS DECIMAL(38,10)), 0) AS DECIMAL(38,0)) END AS numeric_result "
    "FROM fact_lab_result WHERE test_date IS NOT NULL)",
    "prev AS (SELECT *, lag(numeric_result) OVER (PARTITION BY patient_id, test_name ORDER BY test_date ASC "
    "NULLS LAST, lab_id ASC NULLS LAST) AS previous_result FROM parsed)") + (
    "SELECT lab_id, patient_id, lab_category, test_name, result_value, numeric_result, result_unit, "
    "reference_range, result_status, lab_location, test_date, doctor_id AS ordering_doctor_id, previous_result, "
    "CAST(numeric_result - previous_result AS DECIMAL(38,0)) AS result_change, "
    + _ratio2("CAST(numeric_result - previous_result AS HUGEINT) * 10000", "abs(CAST(previous_result AS HUGEINT))")
    + " AS percent_change, CASE WHEN previous_result IS NULL THEN 'FIRST_RESULT' "
    "WHEN numeric_result > previous_result THEN 'INCREASED' WHEN numeric_result < previous_result THEN 'DECREASED' "
    f"ELSE 'NO_CHANGE' END AS trend, {RUN} AS calculated_at FROM prev")

_FEEDS = [("patient_feed", "BRONZE_PATIENT"), ("visit_feed", "BRONZE_VISIT"), ("diagnosis_feed", "BRONZE_DIAGNOSIS"),
          ("medication_feed", "BRONZE_MEDICATION"), ("lab_feed", "BRONZE_LAB_RESULT"),
          ("billing_feed", "BRONZE_BILLING"), ("policy_feed", "BRONZE_INSURANCE")]

ROW_COUNT_REPORT_SQL = "SELECT table_name, row_count FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS o, '{label}' AS table_name, count(*) AS row_count FROM {feed}"
    for i, (feed, label) in enumerate(_FEEDS)) + ") ORDER BY o"

FRESHNESS_REPORT_SQL = "SELECT table_name, latest_ingestion, age_hours, CASE WHEN latest_ingestion IS NULL OR " \
    "age_hours > 48 THEN 'ERROR' WHEN age_hours > 24 THEN 'WARN' ELSE 'PASS' END AS status FROM (SELECT *, " \
    f"CAST(epoch_us({RUN}) - epoch_us(latest_ingestion) AS DOUBLE) / 3600000000.0 AS age_hours FROM (" + \
    " UNION ALL ".join(f"SELECT {i} AS o, '{label}' AS table_name, max(ingestion_timestamp) AS latest_ingestion "
                       f"FROM {feed}" for i, (feed, label) in enumerate(_FEEDS)) + ")) ORDER BY o"

NULL_PROFILE_SQL = (
    "SELECT count(*) AS total_rows, CAST(count_if(patient_id IS NULL) AS BIGINT) AS null_patient_id, "
    "CAST(count_if(date_of_birth IS NULL) AS BIGINT) AS null_dob, "
    "CAST(count_if(source_system IS NULL) AS BIGINT) AS null_source, "
    "CAST(count_if(ingestion_timestamp IS NULL) AS BIGINT) AS null_ingestion FROM patient_feed")

DUPLICATE_KEY_REPORT_SQL = (
    "SELECT 'BRONZE_PATIENT' AS table_name, patient_id AS key_value, count(*) AS row_count FROM patient_feed "
    "GROUP BY patient_id HAVING count(*) > 1 UNION ALL SELECT 'BRONZE_VISIT', visit_id, count(*) FROM visit_feed "
    "GROUP BY visit_id HAVING count(*) > 1")

ORPHAN_REPORT_SQL = ("SELECT count(*) AS orphan_visits FROM visit_feed v WHERE NOT EXISTS "
                     "(SELECT 1 FROM patient_feed p WHERE p.patient_id = v.patient_id)")

FUTURE_DATED_ROWS_SQL = (
    "SELECT 'BRONZE_PATIENT' AS table_name, patient_id AS record_key, date_of_birth AS checked_date "
    "FROM patient_feed WHERE date_of_birth > DATE '2026-01-01' UNION ALL "
    "SELECT 'BRONZE_BILLING', billing_id, CAST(billing_date AS DATE) FROM billing_feed "
    f"WHERE billing_date > {RUN} UNION ALL "
    "SELECT 'BRONZE_LAB_RESULT', lab_id, test_date FROM lab_feed WHERE test_date > DATE '2026-01-01'")

INVERTED_POLICY_RANGES_SQL = ("SELECT insurance_id, patient_id, effective_date, expiration_date FROM policy_feed "
                              "WHERE expiration_date < effective_date")

STATUS_FREQUENCY_SQL = "SELECT table_name, status_value, row_count FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS o, '{label}' AS table_name, {col} AS status_value, count(*) AS row_count FROM {feed} "
    f"GROUP BY {col}" for i, (feed, label, col) in enumerate([
        ("billing_feed", "BRONZE_BILLING", "billing_status"), ("visit_feed", "BRONZE_VISIT", "visit_status"),
        ("medication_feed", "BRONZE_MEDICATION", "status"), ("lab_feed", "BRONZE_LAB_RESULT", "result_status")])
) + ") ORDER BY o, row_count DESC"

LAYER_COUNT_COMPARISON_SQL = _with(*_VISIT_FACT, _stg_cte("patient")) + (
    "SELECT (SELECT count(*) FROM patient_feed) AS bronze_patient_rows, "
    "(SELECT count(*) FROM stg_patient) AS staging_patient_rows, (SELECT count(*) FROM fact_visit) AS fact_visit_rows")

_NN = [("stg_patient", "patient", ["patient_id", "email", "ingestion_timestamp"]),
       ("stg_visit", "visit", ["visit_id", "patient_id", "ingestion_timestamp"]),
       ("stg_diagnosis", "diagnosis", ["diagnosis_id", "visit_id", "ingestion_timestamp"])]

NOT_NULL_VIOLATIONS_SQL = _with(*[_stg_cte(e) for _, e, _ in _NN]) + "SELECT model, column_name, failures, " \
    "CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (" + " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS failures FROM {m}"
        for m, _, cols in _NN for c in cols) + ")"

UNIQUE_VIOLATIONS_SQL = _with(*[_stg_cte(e) for _, e, _ in _NN]) + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{cols[0]}' AS column_name, {cols[0]} AS value, count(*) AS occurrences FROM {m} "
    f"WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) > 1" for m, _, cols in _NN)

ACCEPTED_VALUES_VIOLATIONS_SQL = _with(_stg_cte("diagnosis")) + (
    "SELECT severity, count(*) AS row_count FROM stg_diagnosis WHERE severity IS NOT NULL AND severity NOT IN "
    "('SEVERE', 'MODERATE', 'MILD', 'UNKNOWN') GROUP BY severity")

BILLING_STATUS_STANDARDIZED_SQL = _with(_stg_cte("billing")) + (
    "SELECT billing_id, billing_status, CASE WHEN upper(trim(billing_status, ' ')) IN "
    "('PAID', 'PENDING', 'DENIED', 'CANCELLED') THEN upper(trim(billing_status, ' ')) ELSE 'UNKNOWN' END "
    "AS standardized_status FROM stg_billing")

DIAGNOSIS_SEVERITY_STANDARDIZED_SQL = _with(_stg_cte("diagnosis")) + (
    "SELECT diagnosis_id, severity, coalesce(upper(trim(severity, ' ')), 'UNKNOWN') AS standardized_severity "
    "FROM stg_diagnosis")

BILLS_WITH_STATUS_SQL = _with(_stg_cte("billing")) + (
    "SELECT billing_id, billing_status, amount FROM stg_billing WHERE billing_status IN ('PAID', 'DENIED', 'PENDING')")

VISITS_BY_DEPARTMENT_SQL = _with(*_VISIT_FACT) + (
    "SELECT department_name, count(DISTINCT visit_id) AS total_visits FROM fact_visit GROUP BY department_name "
    "ORDER BY total_visits DESC")

CLAIMS_CURRENT_ONLY_SQL = _with(*_BILLING_BASE) + (
    "SELECT b.billing_id, b.claim_number, p.patient_id, b.billing_status, b.amount AS claim_amount, "
    + _SPLIT.format(b="b.") + ", CASE WHEN EXISTS (SELECT 1 FROM dim_insurance_current i WHERE i.patient_id = "
    "b.patient_id) THEN 'INSURED' ELSE 'SELF_PAY' END AS payment_type FROM stg_billing b "
    "LEFT JOIN dim_patient_current p ON b.patient_id = p.patient_id WHERE b.billing_id IS NOT NULL")

DOCTORS_PERFORMANCE_DEDUPED_SQL = _with(*_VISIT_FACT, *_BILLING_BASE,
    "bills AS (SELECT b.billing_id, b.amount, b.billing_status, p.patient_sk, dd.date_sk FROM stg_billing b "
    "LEFT JOIN dim_patient_current p ON b.patient_id = p.patient_id LEFT JOIN dim_date dd ON b.billing_date = "
    "dd.full_date)",
    "grp AS (SELECT doctor_sk, date_sk, count(DISTINCT visit_id) AS total_visits FROM fact_visit "
    "GROUP BY doctor_sk, date_sk)",
    "members AS (SELECT DISTINCT doctor_sk, date_sk, patient_sk FROM fact_visit)",
    "sums AS (SELECT m.doctor_sk, m.date_sk, sum(b.amount) AS billed, "
    "sum(CASE WHEN b.billing_status = 'PAID' THEN b.amount END) AS paid, "
    "sum(CASE WHEN b.billing_status IN ('DENIED', 'REJECTED') THEN b.amount END) AS denied FROM members m "
    "JOIN bills b ON m.patient_sk = b.patient_sk AND m.date_sk = b.date_sk GROUP BY m.doctor_sk, m.date_sk)") + (
    "SELECT doc.doctor_id, dd.full_date AS visit_date, g.total_visits, "
    f"{_money('s.billed')} AS total_billed_amount, {_money('s.paid')} AS total_paid_amount, "
    f"{_money('s.denied')} AS total_denied_amount, "
    + _ratio2(_cents("s.billed"), "g.total_visits") + " AS avg_revenue_per_visit FROM grp g "
    "LEFT JOIN sums s ON g.doctor_sk IS NOT DISTINCT FROM s.doctor_sk AND g.date_sk IS NOT DISTINCT FROM s.date_sk "
    "LEFT JOIN dim_doctor doc ON g.doctor_sk = doc.doctor_sk LEFT JOIN dim_date dd ON g.date_sk = dd.date_sk")

MART_RECONCILIATION_SQL = _with(*_VISIT_FACT,
    "vis AS (SELECT v.department_name, v.date_sk, count(DISTINCT v.visit_id) AS total_visits FROM fact_visit v "
    "JOIN dim_date dd ON v.date_sk = dd.date_sk GROUP BY v.department_name, v.date_sk)",
    "m AS (SELECT department_name, sum(total_visits) AS mart_visits FROM vis GROUP BY department_name)",
    "f AS (SELECT department_name, count(*) AS fact_visits FROM fact_visit GROUP BY department_name)") + (
    "SELECT CASE WHEN m.mart_visits IS NOT NULL THEN m.department_name ELSE f.department_name END AS department_name, "
    "CAST(coalesce(m.mart_visits, 0) AS BIGINT) AS mart_visits, CAST(coalesce(f.fact_visits, 0) AS BIGINT) AS "
    "fact_visits, coalesce(m.mart_visits, 0) = coalesce(f.fact_visits, 0) AS matches FROM m FULL OUTER JOIN f "
    "ON m.department_name IS NOT DISTINCT FROM f.department_name")

LANDING_FILE_LISTING_SQL = (
    "SELECT file_path, CASE WHEN regexp_full_match(file_name, '.*lab_result.*\\.csv') THEN 'LAB_RESULT' "
    "WHEN regexp_full_match(file_name, '.*diagnosis.*\\.json') THEN 'DIAGNOSIS' END AS feed, file_size, modified_at "
    "FROM landing_files")

DOCTOR_PATIENT_PAIRS_TOP100_SQL = _with(*_VISIT_FACT) + (
    "SELECT DISTINCT doctor_id, patient_id FROM fact_visit WHERE doctor_id IS NOT NULL AND patient_id IS NOT NULL "
    "ORDER BY doctor_id, patient_id LIMIT 100")

# The login used by the access-control jobs: the first active mapping's user name.
_LOGIN = "(SELECT upper(min(lower(user_name))) FROM doctor_access WHERE access_active)"
_ENTITLED = ("entitled AS (SELECT DISTINCT v.doctor_id, v.patient_id FROM fact_visit v JOIN doctor_access a "
             f"ON v.doctor_id = a.doctor_id WHERE lower(a.user_name) = lower({_LOGIN}) AND a.access_active "
             "AND v.patient_id IS NOT NULL)")

DOCTOR_ENTITLED_PATIENTS_SQL = _with(*_VISIT_FACT, _ENTITLED) + "SELECT doctor_id, patient_id FROM entitled"

ROW_FILTERED_PATIENTS_SQL = _with(*_VISIT_FACT, _ENTITLED) + (
    "SELECT * FROM dim_patient WHERE patient_id IN (SELECT patient_id FROM entitled)")

_EMAIL_MASK = ("CASE WHEN email IS NULL THEN NULL WHEN regexp_matches(email, '^(.).+(@.+)$') THEN "
               "regexp_replace(email, '^(.).+(@.+)$', '\\1***\\2') ELSE '***' END")
_PHONE_MASK = "CASE WHEN phone IS NULL THEN NULL ELSE '*******' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) END"


def _masked_select(name: str, ssn: str, email: str, phone: str, address: str, insurance_number: str,
                   history: str) -> str:
    return (f"SELECT patient_sk, patient_id, {name.format(c='first_name')} AS first_name, "
            f"{name.format(c='last_name')} AS last_name, date_of_birth, gender, {ssn} AS ssn, {email} AS email, "
            f"{phone} AS phone, {address} AS address, {insurance_number} AS insurance_number, insurance_company, "
            f"{history} AS medical_history, effective_start_date, effective_end_date, is_current, source_system, "
            "created_timestamp, load_timestamp")


# As an analyst: every personal column masked.
MASKED_PATIENT_EXTRACT_SQL = _with(*_PATIENT_DIMS) + _masked_select(
    "'MASKED PATIENT'", "'***-**-****'", _EMAIL_MASK, _PHONE_MASK, "'MASKED ADDRESS'", "'********'",
    "['MASKED']") + " FROM dim_patient"

# As a doctor: own patients only, with the SSN and insurance number masked.
PROTECTED_PATIENT_READ_SQL = _with(*_VISIT_FACT, _ENTITLED) + _masked_select(
    "{c}", "'***-**-****'", "email", "phone", "address", "'********'", "medical_history") + (
    " FROM dim_patient WHERE patient_id IN (SELECT patient_id FROM entitled)")

INSURANCE_VERSION_TIMELINE_SQL = _with(_history_cte("insurance"),
    "chosen AS (SELECT coalesce(min(CASE WHEN dates > 1 THEN insurance_id END), min(insurance_id)) AS id FROM "
    "(SELECT insurance_id, count(DISTINCT CAST(ingestion_timestamp AS DATE)) AS dates FROM policy_feed "
    "WHERE insurance_id IS NOT NULL AND ingestion_timestamp IS NOT NULL GROUP BY insurance_id))") + (
    "SELECT insurance_id, plan_name, status, coverage_amount, valid_from, valid_to FROM insurance_snapshot "
    "WHERE insurance_id = (SELECT id FROM chosen) ORDER BY valid_from")

STREAM_INGEST_BRONZE_SQL = "SELECT * FROM visit_feed"

_RUN1 = "TIMESTAMP '2025-07-01 00:00:00'"
STG_BILLING_INCREMENTAL_SQL = (
    "WITH first_feed AS (SELECT * FROM billing_feed WHERE ingestion_timestamp IS NULL OR ingestion_timestamp < "
    + _RUN1 + "), " + _stg_cte("billing", "first_feed").replace("stg_billing AS", "run1_staged AS", 1) + ", "
    "run1 AS (SELECT * REPLACE (" + _RUN1 + " AS processed_at) FROM run1_staged), "
    "mark AS (SELECT max(ingestion_timestamp) AS t FROM run1), "
    "mark_seq AS (SELECT coalesce(max(sequence), 0) AS s FROM run1 WHERE ingestion_timestamp = (SELECT t FROM mark)), "
    "delta AS (SELECT * FROM billing_feed WHERE ingestion_timestamp > (SELECT t FROM mark) OR "
    "(ingestion_timestamp = (SELECT t FROM mark) AND sequence > (SELECT s FROM mark_seq))), "
    + _stg_cte("billing", "delta").replace("stg_billing AS", "run2 AS", 1) +
    " SELECT * FROM run1 WHERE billing_id IS NULL OR billing_id NOT IN (SELECT billing_id FROM run2 WHERE "
    "billing_id IS NOT NULL) UNION ALL SELECT * FROM run2")

FACT_BILLING_ONE_POLICY_CTE = ("fact_billing_one_policy AS ("
                               + FACT_BILLING_ONE_POLICY_SQL[len(_with(*_BILLING_BASE)):] + ")")
REVENUE_ANALYTICS_ONE_POLICY_SQL = (_with(*_BILLING_BASE, FACT_BILLING_ONE_POLICY_CTE)
                                    + REVENUE_ANALYTICS_SQL[len(_with(*_BILLING_BASE, FACT_BILLING_CTE)):]
                                    .replace("FROM fact_billing f", "FROM fact_billing_one_policy f"))

POLICY_COVERAGE_GAPS_SQL = _with(*_BILLING_BASE,
    "judged AS (SELECT b.billing_id, b.patient_id, b.billing_date, b.amount, b.billing_status, "
    "count(i.patient_id) AS current_policies, max(CASE WHEN i.patient_id IS NOT NULL THEN CAST("
    "(i.effective_date IS NULL OR i.effective_date <= b.billing_date) AND "
    "(i.expiration_date IS NULL OR b.billing_date <= i.expiration_date) AS INTEGER) END) AS covered "
    "FROM stg_billing b LEFT JOIN dim_insurance_current i ON b.patient_id = i.patient_id "
    "WHERE b.billing_id IS NOT NULL AND b.billing_date IS NOT NULL "
    "GROUP BY b.billing_id, b.patient_id, b.billing_date, b.amount, b.billing_status)") + (
    "SELECT billing_id, patient_id, billing_date, amount, billing_status, current_policies, "
    "CASE WHEN current_policies = 0 THEN 'NO_POLICY' ELSE 'OUTSIDE_COVERAGE' END AS reason "
    "FROM judged WHERE coalesce(covered, 0) = 0")

# Jobs whose result these statements state, by job name.
BILLING_POLICY_IN_FORCE_SQL = _with(_history_cte("billing"), _history_cte("insurance")) + (
    "SELECT b.billing_id, b.valid_from, b.valid_to, b.patient_id, b.billing_date, b.billing_status, b.amount, "
    "p.insurance_id, p.valid_from AS policy_valid_from, p.plan_name, p.coverage_amount "
    "FROM billing_snapshot b LEFT JOIN insurance_snapshot p ON b.patient_id = p.patient_id "
    "AND p.valid_from <= b.valid_from AND (p.valid_to IS NULL OR p.valid_to > b.valid_from) "
    "AND b.billing_date BETWEEN p.effective_date AND p.expiration_date "
    "QUALIFY row_number() OVER (PARTITION BY b.billing_id, b.valid_from ORDER BY "
    "coalesce(p.insurance_number = b.insurance_number, false) DESC, p.effective_date DESC, p.insurance_id) = 1")

RECEIVABLES_AGING_SQL = _with(_history_cte("billing")) + (
    "SELECT month_end, CASE WHEN billing_date IS NULL THEN 'UNDATED' WHEN billing_date > month_end THEN 'FUTURE' "
    "WHEN month_end - billing_date <= 30 THEN '0-30' WHEN month_end - billing_date <= 60 THEN '31-60' "
    "WHEN month_end - billing_date <= 90 THEN '61-90' ELSE 'OVER_90' END AS age_group, count(*) AS outstanding_bills, "
    "sum(coalesce(amount, 0)) AS outstanding_amount FROM billing_snapshot JOIN ("
    "SELECT CAST(last_day(m) AS DATE) AS month_end, m + INTERVAL 1 MONTH AS t "
    "FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m)) "
    "ON valid_from < t AND (valid_to IS NULL OR valid_to >= t) "
    "WHERE billing_status IN ('PENDING', 'SUBMITTED') GROUP BY ALL")

# Counts day by day.
MEDICATION_COVERAGE_SQL = _with(_history_cte("medication")) + (
    ", version AS (SELECT *, row_number() OVER (PARTITION BY medication_id ORDER BY valid_from) = 1 AS is_first "
    "FROM medication_snapshot), stretch AS (SELECT patient_id, CASE WHEN is_first THEN start_date ELSE "
    "greatest(start_date, CAST(valid_from AS DATE)) END AS a, "
    "least(coalesce(CAST(valid_to AS DATE), DATE '2026-01-01'), DATE '2026-01-01') AS b FROM version "
    "WHERE status = 'ACTIVE' AND start_date IS NOT NULL AND patient_id IS NOT NULL), "
    "day AS (SELECT DISTINCT patient_id, CAST(unnest(range(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d "
    "FROM stretch WHERE a < b), gap AS (SELECT *, coalesce(lead(d) OVER (PARTITION BY patient_id ORDER BY d), "
    "DATE '2026-01-01') - d - 1 AS free FROM day) "
    "SELECT patient_id, min(d) AS first_covered_date, count(*) AS days_covered, "
    "DATE '2026-01-01' - min(d) AS days_observed, count(*) / (DATE '2026-01-01' - min(d)) * 100 AS covered_rate, "
    "max(free) AS longest_gap FROM gap GROUP BY patient_id")

DIAGNOSIS_PAIRS_SQL = _with(_stg_cte("diagnosis")) + (
    ", has AS (SELECT DISTINCT patient_id, substring(icd10_code, 1, 3) AS category FROM stg_diagnosis "
    "WHERE diagnosis_id IS NOT NULL AND patient_id IS NOT NULL AND regexp_matches(icd10_code, '^[A-Z][0-9][A-Z0-9]')), "
    "total AS (SELECT category, count(*) AS n FROM has GROUP BY category) "
    "SELECT a.category AS category_a, b.category AS category_b, count(*) AS patients_both, any_value(ta.n) AS patients_a, "
    "any_value(tb.n) AS patients_b, (SELECT count(DISTINCT patient_id) FROM has) AS all_patients, "
    "count(*) * (SELECT count(DISTINCT patient_id) FROM has)::DOUBLE / (any_value(ta.n) * any_value(tb.n)) AS lift "
    "FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.category < b.category "
    "JOIN total ta ON ta.category = a.category JOIN total tb ON tb.category = b.category "
    "GROUP BY a.category, b.category")

# Feed, key and status of the histories by time of change at the source.
_SOURCE_HISTORIES = [("PATIENT", "patient", "CAST(NULL AS VARCHAR)"), ("VISIT", "visit", _clean("visit_status")),
                     ("MEDICATION", "medication", _clean("status")), ("BILLING", "billing", _clean("billing_status")),
                     ("INSURANCE", "insurance", _clean("status"))]

SOURCE_TIME_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS feed, {key} AS record_id, created_timestamp AS valid_from, "
    f"lead(created_timestamp) OVER (PARTITION BY {key} ORDER BY created_timestamp) AS valid_to, patient_id, "
    f"{status} AS status, ingestion_timestamp, coalesce(min(ingestion_timestamp) OVER (PARTITION BY {key} "
    "ORDER BY created_timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < ingestion_timestamp, false) "
    f"AS arrived_late FROM (SELECT * FROM {feed} WHERE {key} IS NOT NULL AND created_timestamp IS NOT NULL "
    f"AND ingestion_timestamp IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key}, created_timestamp ORDER BY "
    f"ingestion_timestamp DESC, sequence DESC NULLS FIRST, {_tie_break(entity)}) = 1)"
    for label, entity, status in _SOURCE_HISTORIES for feed, key, _ in [_STAGED[entity]])

MISSED_FOLLOW_UPS_SQL = (
    "WITH result AS (SELECT DISTINCT lab_id, patient_id, test_date FROM lab_feed WHERE "
    + _clean("result_status") + " = 'ABNORMAL' AND lab_id IS NOT NULL AND patient_id IS NOT NULL "
    "AND test_date + 7 < DATE '2026-01-01'), visit AS (SELECT DISTINCT patient_id, appointment_date FROM visit_feed WHERE "
    + _clean("visit_status") + " = 'COMPLETED' AND appointment_date IS NOT NULL) "
    "SELECT lab_id, r.patient_id, test_date, min(appointment_date) FILTER (appointment_date > test_date + 7) "
    "FROM result r LEFT JOIN visit v ON r.patient_id = v.patient_id GROUP BY ALL "
    "HAVING count(*) FILTER (appointment_date BETWEEN test_date AND test_date + 7) = 0")

QUERY_SQL = {
    **STG_SQL, **SNAPSHOT_SQL,
    "stg_billing_incremental": STG_BILLING_INCREMENTAL_SQL,
    "patient_state_as_of": PATIENT_STATE_AS_OF_SQL,
    "insurance_version_timeline": INSURANCE_VERSION_TIMELINE_SQL,
    "dim_patient": DIM_PATIENT_SQL, "dim_patient_current": DIM_PATIENT_CURRENT_SQL,
    "dim_patient_history": DIM_PATIENT_HISTORY_SQL, "dim_insurance": DIM_INSURANCE_SQL,
    "dim_insurance_current": DIM_INSURANCE_CURRENT_SQL, "dim_insurance_history": DIM_INSURANCE_HISTORY_SQL,
    "dim_doctor": DIM_DOCTOR_SQL, "dim_department": DIM_DEPARTMENT_SQL,
    "fact_visit": FACT_VISIT_SQL, "fact_diagnosis": FACT_DIAGNOSIS_SQL, "fact_medication": FACT_MEDICATION_SQL,
    "fact_lab_result": FACT_LAB_RESULT_SQL, "fact_billing": FACT_BILLING_SQL,
    "fact_billing_history": FACT_BILLING_HISTORY_SQL, "fact_billing_current": FACT_BILLING_CURRENT_SQL,
    "fact_medication_history": FACT_MEDICATION_HISTORY_SQL, "fact_medication_versions": FACT_MEDICATION_VERSIONS_SQL,
    "fact_billing_one_policy": FACT_BILLING_ONE_POLICY_SQL,
    "patient_360": PATIENT_360_SQL, "patient_health_summary": PATIENT_HEALTH_SUMMARY_SQL,
    "revenue_analytics": REVENUE_ANALYTICS_SQL, "revenue_analytics_one_policy": REVENUE_ANALYTICS_ONE_POLICY_SQL,
    "claims_analytics": CLAIMS_ANALYTICS_SQL,
    "doctors_performance": DOCTORS_PERFORMANCE_SQL, "department_performance": DEPARTMENT_PERFORMANCE_SQL,
    "executive_dashboard": EXECUTIVE_DASHBOARD_SQL, "readmission_analytics": READMISSION_ANALYTICS_SQL,
    "readmission_known_patients": READMISSION_KNOWN_PATIENTS_SQL, "patient_risk_score": PATIENT_RISK_SCORE_SQL,
    "patient_risk_score_current": PATIENT_RISK_SCORE_CURRENT_SQL, "medication_adherence": MEDICATION_ADHERENCE_SQL,
    "lab_trend_analytics": LAB_TREND_ANALYTICS_SQL, "doctors_performance_deduped": DOCTORS_PERFORMANCE_DEDUPED_SQL,
    "claims_current_only": CLAIMS_CURRENT_ONLY_SQL, "visits_by_department": VISITS_BY_DEPARTMENT_SQL,
    "bills_with_status": BILLS_WITH_STATUS_SQL, "billing_status_standardized": BILLING_STATUS_STANDARDIZED_SQL,
    "diagnosis_severity_standardized": DIAGNOSIS_SEVERITY_STANDARDIZED_SQL,
    "freshness_report": FRESHNESS_REPORT_SQL, "row_count_report": ROW_COUNT_REPORT_SQL,
    "null_profile": NULL_PROFILE_SQL, "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "orphan_report": ORPHAN_REPORT_SQL, "future_dated_rows": FUTURE_DATED_ROWS_SQL,
    "inverted_policy_ranges": INVERTED_POLICY_RANGES_SQL, "status_frequency": STATUS_FREQUENCY_SQL,
    "layer_count_comparison": LAYER_COUNT_COMPARISON_SQL, "mart_reconciliation": MART_RECONCILIATION_SQL,
    "not_null_violations": NOT_NULL_VIOLATIONS_SQL, "unique_violations": UNIQUE_VIOLATIONS_SQL,
    "accepted_values_violations": ACCEPTED_VALUES_VIOLATIONS_SQL,
    "landing_file_listing": LANDING_FILE_LISTING_SQL,
    "doctor_patient_pairs_top100": DOCTOR_PATIENT_PAIRS_TOP100_SQL,
    "doctor_entitled_patients": DOCTOR_ENTITLED_PATIENTS_SQL,
    "row_filtered_patients": ROW_FILTERED_PATIENTS_SQL,
    "masked_patient_extract": MASKED_PATIENT_EXTRACT_SQL,
    "protected_patient_read": PROTECTED_PATIENT_READ_SQL,
    "stream_ingest_bronze": STREAM_INGEST_BRONZE_SQL,
    "policy_coverage_gaps": POLICY_COVERAGE_GAPS_SQL,
    "billing_policy_in_force": BILLING_POLICY_IN_FORCE_SQL, "receivables_aging": RECEIVABLES_AGING_SQL,
    "medication_coverage": MEDICATION_COVERAGE_SQL, "diagnosis_pairs": DIAGNOSIS_PAIRS_SQL,
    "source_time_history": SOURCE_TIME_HISTORY_SQL, "missed_follow_ups": MISSED_FOLLOW_UPS_SQL,
}
