"""Facts: one row per staged event with dimension keys.

Every lookup is a LEFT join, so unmatched events are kept with NULL keys.
The calendar (3,650 rows, fixed) is broadcast explicitly. Patient, policy,
doctor and department sides grow with the data; they are left to adaptive
execution, which broadcasts them only when their measured size is under the
threshold and otherwise keeps a sort-merge join, splitting skewed
partitions (the NULL-patient partition, a long-stay patient) as needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careworks.functions.keys import surrogate_key, timestamp_text
from careworks.plans.staging import run_time

LOAD = ["created_timestamp", "source_system", "ingestion_timestamp"]


def _patients(dim_patient_current: DataFrame, alias_id: str = "_dim_patient_id") -> DataFrame:
    return dim_patient_current.select("patient_sk", F.col("patient_id").alias(alias_id))


def _with_patient(df: DataFrame, dim_patient_current: DataFrame, on: str = "patient_id") -> DataFrame:
    """Attach patient_sk and the dimension's patient_id (NULL when unknown)."""
    pats = _patients(dim_patient_current)
    return df.join(pats, df[on] == pats["_dim_patient_id"], "left")


def _with_date(df: DataFrame, dim_date: DataFrame, on: str) -> DataFrame:
    cal = F.broadcast(dim_date.select("date_sk", F.col("full_date").alias("_full_date")))
    return df.join(cal, df[on] == cal["_full_date"], "left").drop("_full_date")


def _with_doctor(df: DataFrame, dim_doctor: DataFrame, on: str) -> DataFrame:
    docs = dim_doctor.select("doctor_sk", F.col("doctor_id").alias("_dim_doctor_id"))
    return df.join(docs, df[on] == docs["_dim_doctor_id"], "left")


def fact_visit(stg_visit: DataFrame, dim_patient_current: DataFrame, dim_doctor: DataFrame,
               dim_date: DataFrame, dim_department: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    v = stg_visit.withColumnRenamed("patient_id", "_visit_patient_id").withColumnRenamed("doctor_id", "_visit_doctor_id")
    v = _with_patient(v, dim_patient_current, "_visit_patient_id")
    v = _with_doctor(v, dim_doctor, "_visit_doctor_id")
    v = _with_date(v, dim_date, "appointment_date")
    deps = dim_department.select("department_sk", "department_name")
    v = v.join(deps, F.upper(v["department"]) == deps["department_name"], "left")
    return v.select(
        surrogate_key("visit_id").alias("visit_sk"), "visit_id", "patient_sk",
        F.col("_dim_patient_id").alias("patient_id"), "doctor_sk", F.col("_dim_doctor_id").alias("doctor_id"),
        "department_sk", "department_name", "diagnosis", "visit_reason", "visit_status", "appointment_date",
        "date_sk", *LOAD, run_time(as_of).alias("load_timestamp"))


def fact_diagnosis(stg_diagnosis: DataFrame, dim_patient_current: DataFrame, dim_doctor: DataFrame,
                   dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    d = _with_patient(stg_diagnosis.withColumnRenamed("patient_id", "_src_patient_id"), dim_patient_current,
                      "_src_patient_id")
    d = _with_doctor(d, dim_doctor, "doctor_id")
    d = _with_date(d, dim_date, "diagnosis_date")
    return d.select(
        surrogate_key("diagnosis_id").alias("diagnosis_sk"), "diagnosis_id", "patient_sk",
        F.col("_dim_patient_id").alias("patient_id"), "visit_id", "doctor_sk", "icd10_code", "diagnosis_name",
        "severity", "diagnosis_date", "date_sk", *LOAD, run_time(as_of).alias("load_timestamp"))


def _medication_rows(meds: DataFrame, dim_patient_current: DataFrame, dim_doctor: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    m = _with_patient(meds.withColumnRenamed("patient_id", "_src_patient_id"), dim_patient_current,
                      "_src_patient_id")
    m = _with_doctor(m, dim_doctor, "prescribed_by")
    return _with_date(m, dim_date, "start_date")


def fact_medication(stg_medication: DataFrame, dim_patient_current: DataFrame, dim_doctor: DataFrame,
                    dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    m = _medication_rows(stg_medication, dim_patient_current, dim_doctor, dim_date)
    return m.select(
        surrogate_key("medication_id").alias("medication_sk"), "medication_id", "patient_sk",
        F.col("_dim_patient_id").alias("patient_id"), "doctor_sk", F.col("_dim_doctor_id").alias("doctor_id"),
        "medication_name", "dosage", "frequency", "start_date", "status", "date_sk", *LOAD,
        run_time(as_of).alias("load_timestamp"))


def fact_medication_versions(medication_history: DataFrame, dim_patient_current: DataFrame,
                             dim_doctor: DataFrame, dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every medication version, looked up as the medication fact, with validity columns."""
    m = _medication_rows(medication_history, dim_patient_current, dim_doctor, dim_date)
    return m.select(
        surrogate_key("medication_id", timestamp_text("valid_from")).alias("medication_version_sk"),
        "medication_id", "patient_sk", F.col("_dim_patient_id").alias("patient_id"), "doctor_sk",
        F.col("_dim_doctor_id").alias("doctor_id"), "date_sk", "medication_name", "dosage", "frequency",
        "start_date", "status", F.col("valid_from").alias("effective_start_date"),
        F.col("valid_to").alias("effective_end_date"), F.col("valid_to").isNull().alias("is_current"),
        *LOAD, run_time(as_of).alias("load_timestamp"))


def fact_lab_result(stg_lab_result: DataFrame, dim_patient_current: DataFrame, dim_doctor: DataFrame,
                    dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    lab = _with_patient(stg_lab_result.withColumnRenamed("patient_id", "_src_patient_id"), dim_patient_current,
                        "_src_patient_id")
    lab = _with_doctor(lab, dim_doctor, "ordering_doctor_id")
    lab = _with_date(lab, dim_date, "test_date")
    return lab.select(
        surrogate_key("lab_id").alias("lab_result_sk"), "lab_id", "patient_sk",
        F.col("_dim_patient_id").alias("patient_id"), "doctor_sk", F.col("_dim_doctor_id").alias("doctor_id"),
        "lab_category", "test_name", "result_value", "result_unit", "reference_range", "result_status",
        "lab_location", "test_date", "date_sk", *LOAD, run_time(as_of).alias("load_timestamp"))


def _policies(dim_insurance_current: DataFrame, trimmed: bool = False) -> DataFrame:
    key = F.trim(F.col("patient_id")) if trimmed else F.col("patient_id")
    return dim_insurance_current.select("insurance_sk", key.alias("_policy_patient_id"))


def _pair_policies(df: DataFrame, dim_insurance_current: DataFrame, on: str, trimmed: bool = False) -> DataFrame:
    """Pair each row with every current policy of its patient (one NULL row when none)."""
    pol = _policies(dim_insurance_current, trimmed)
    left_key = F.trim(df[on]) if trimmed else df[on]
    return df.join(pol, left_key == pol["_policy_patient_id"], "left").drop("_policy_patient_id")


def fact_billing(stg_billing: DataFrame, dim_patient_current: DataFrame, dim_insurance_current: DataFrame,
                 dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per bill and current policy of its patient (n policies give n rows)."""
    b = _with_patient(stg_billing.withColumnRenamed("patient_id", "_src_patient_id"), dim_patient_current,
                      "_src_patient_id")
    b = _pair_policies(b, dim_insurance_current, "_src_patient_id")
    b = _with_date(b, dim_date, "billing_date")
    return b.select(
        surrogate_key("billing_id").alias("billing_sk"), "billing_id", "patient_sk",
        F.col("_dim_patient_id").alias("patient_id"), "insurance_sk", "date_sk", "claim_number",
        "service_type", "amount", "billing_status", "billing_date", *LOAD,
        run_time(as_of).alias("load_timestamp"))


def fact_billing_one_policy(stg_billing: DataFrame, dim_patient_current: DataFrame,
                            dim_insurance_current: DataFrame, dim_date: DataFrame,
                            as_of: dt.datetime | str) -> DataFrame:
    """One row per bill with at most one policy, so revenue is not multiplied.

    The policy is the patient's current one whose number matches the bill's,
    then the latest effective date (NULL last), then the smallest
    insurance_id. Each patient's few policies are gathered in that order
    and joined once, so every bill stays one row, those without an ID too.
    """
    b = _with_patient(stg_billing.withColumnRenamed("patient_id", "_src_patient_id"), dim_patient_current,
                      "_src_patient_id")
    newest_first = F.struct(F.col("effective_date").isNull(), -F.unix_date("effective_date"),
                            F.col("insurance_id").isNull(), "insurance_id", "insurance_number", "insurance_sk")
    pol = (dim_insurance_current.where(F.col("patient_id").isNotNull())
           .groupBy(F.col("patient_id").alias("_policy_patient_id"))
           .agg(F.sort_array(F.collect_list(newest_first)).alias("_policies")))
    same_number = F.filter("_policies", lambda p: p["insurance_number"] == F.col("insurance_number"))
    chosen = (b.join(pol, b["_src_patient_id"] == pol["_policy_patient_id"], "left")
              .withColumn("insurance_sk", F.coalesce(F.get(same_number, F.lit(0)),
                                                     F.get("_policies", F.lit(0)))["insurance_sk"]))
    chosen = _with_date(chosen, dim_date, "billing_date")
    return chosen.select(
        surrogate_key("billing_id").alias("billing_sk"), "billing_id", "patient_sk",
        F.col("_dim_patient_id").alias("patient_id"), "insurance_sk", "date_sk", "claim_number",
        "service_type", "amount", "billing_status", "billing_date", *LOAD,
        run_time(as_of).alias("load_timestamp"))


def fact_billing_history(billing_history: DataFrame, dim_patient_current: DataFrame,
                         dim_insurance_current: DataFrame, dim_date: DataFrame,
                         as_of: dt.datetime | str) -> DataFrame:
    """Every bill version paired with each current policy of its patient."""
    b = _with_patient(billing_history, dim_patient_current, "patient_id")
    b = _pair_policies(b, dim_insurance_current, "patient_id")
    b = _with_date(b, dim_date, "billing_date")
    return b.select(
        surrogate_key("billing_id", timestamp_text("valid_from")).alias("billing_history_sk"), "billing_id",
        "patient_sk", "insurance_sk", F.col("insurance_sk").isNotNull().alias("has_insurance"), "date_sk",
        "claim_number", "service_type", "amount", "billing_status", "billing_date", "patient_id",
        F.col("valid_from").alias("effective_start_date"), F.col("valid_to").alias("effective_end_date"),
        F.col("valid_to").isNull().alias("is_current"), *LOAD, run_time(as_of).alias("load_timestamp"))


def fact_billing_current(fact_billing_history_df: DataFrame, dim_insurance_current: DataFrame,
                         as_of: dt.datetime | str) -> DataFrame:
    """Open bill versions, paired with current policies a second time (n policies give n*n rows)."""
    cur = fact_billing_history_df.filter(F.col("is_current")).drop("insurance_sk", "has_insurance")
    cur = _pair_policies(cur, dim_insurance_current, "patient_id")
    return cur.select(
        F.col("billing_history_sk").alias("billing_sk"), "billing_id", "patient_sk", "patient_id",
        "insurance_sk", "date_sk", F.col("insurance_sk").isNotNull().alias("has_insurance"), "claim_number",
        "service_type", "amount", "billing_status", "billing_date", *LOAD, "effective_start_date",
        run_time(as_of).alias("load_timestamp"))


def fact_medication_history(billing_history: DataFrame, dim_patient_current: DataFrame,
                            dim_insurance_current: DataFrame, dim_date: DataFrame,
                            as_of: dt.datetime | str) -> DataFrame:
    """Bill versions under the medication-history name, kept for compatibility.

    Unlike the billing history fact, patient_id comes from the patient
    dimension and the policy pairing compares space-trimmed patient IDs.
    """
    b = _with_patient(billing_history.withColumnRenamed("patient_id", "_src_patient_id"), dim_patient_current,
                      "_src_patient_id")
    b = _pair_policies(b, dim_insurance_current, "_src_patient_id", trimmed=True)
    b = _with_date(b, dim_date, "billing_date")
    return b.select(
        surrogate_key("billing_id", timestamp_text("valid_from")).alias("billing_history_sk"), "billing_id",
        "patient_sk", F.col("_dim_patient_id").alias("patient_id"), "insurance_sk",
        F.col("insurance_sk").isNotNull().alias("has_insurance"), "date_sk", "claim_number", "service_type",
        "amount", "billing_status", "billing_date", F.col("valid_from").alias("effective_start_date"),
        F.col("valid_to").alias("effective_end_date"), F.col("valid_to").isNull().alias("is_current"), *LOAD,
        run_time(as_of).alias("load_timestamp"))
