"""Dimensions of the star schema.

Versioned dimensions (patient, insurance) come from type-2 history; doctor
and department are derived from staged facts; the calendar is generated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careworks.functions.keys import surrogate_key, timestamp_text
from careworks.plans.staging import run_time

# Calendar: 3,650 days from 2020-01-01, so it ends on 2029-12-28.
CALENDAR_START = "2020-01-01"
CALENDAR_DAYS = 3650

PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "date_of_birth", "gender", "ssn", "email",
                   "phone", "address", "insurance_number", "insurance_company", "medical_history"]
INSURANCE_COLUMNS = ["insurance_id", "patient_id", "insurance_number", "insurance_company", "plan_name",
                     "coverage_amount", "effective_date", "expiration_date", "status"]


def validity() -> list:
    """effective_start_date, effective_end_date and is_current from valid_from/valid_to."""
    return [F.col("valid_from").alias("effective_start_date"), F.col("valid_to").alias("effective_end_date"),
            F.col("valid_to").isNull().alias("is_current")]


def _versioned(history: DataFrame, sk_name: str, key: str, columns: list[str], as_of) -> DataFrame:
    return history.select(
        surrogate_key(key, timestamp_text("valid_from")).alias(sk_name), *columns, *validity(),
        "source_system", "created_timestamp", run_time(as_of).alias("load_timestamp"))


def dim_patient(patient_history: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every patient version with validity columns."""
    return _versioned(patient_history, "patient_sk", "patient_id", PATIENT_COLUMNS, as_of)


def dim_patient_current(dim_patient_df: DataFrame) -> DataFrame:
    """Open patient versions, one per patient, without the SSN."""
    return dim_patient_df.filter(F.col("is_current")).drop("ssn")


def dim_patient_history(dim_patient_df: DataFrame) -> DataFrame:
    """Expired patient versions only, without the SSN."""
    return dim_patient_df.filter(~F.col("is_current")).drop("ssn")


def dim_insurance(insurance_history: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every policy version with validity columns."""
    return _versioned(insurance_history, "insurance_sk", "insurance_id", INSURANCE_COLUMNS, as_of)


def dim_insurance_current(dim_insurance_df: DataFrame) -> DataFrame:
    """Open policy versions, whatever the policy's own status or dates."""
    return dim_insurance_df.filter(F.col("is_current"))


def dim_insurance_history(dim_insurance_df: DataFrame) -> DataFrame:
    return dim_insurance_df.filter(~F.col("is_current"))


def dim_doctor(stg_visit: DataFrame, stg_diagnosis: DataFrame, stg_lab_result: DataFrame,
               as_of: dt.datetime | str) -> DataFrame:
    """Doctors who see patients, diagnose or order labs; IDs compared as stored.

    Prescribers are not included. Each input is reduced to distinct IDs
    before the union, so only distinct IDs are shuffled.
    """
    ids = (stg_visit.select("doctor_id").distinct()
           .unionByName(stg_diagnosis.select("doctor_id").distinct())
           .unionByName(stg_lab_result.select(F.col("ordering_doctor_id").alias("doctor_id")).distinct())
           .where(F.col("doctor_id").isNotNull()).distinct())
    return ids.select(surrogate_key("doctor_id").alias("doctor_sk"), "doctor_id",
                      run_time(as_of).alias("load_timestamp"))


def dim_department(stg_visit: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Distinct cleaned department names; '' is a member."""
    names = (stg_visit.where(F.col("department").isNotNull())
             .select(F.upper(F.trim(F.col("department"))).alias("department_name")).distinct())
    return names.select(surrogate_key("department_name").alias("department_sk"), "department_name",
                        run_time(as_of).alias("load_timestamp"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` days from ``start``; Sunday and Saturday are weekend days."""
    full_date = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(days).select(full_date.alias("full_date"))
    return base.select(
        surrogate_key("full_date").alias("date_sk"), "full_date",
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"), F.monthname("full_date").alias("month_name"),
        F.dayofmonth("full_date").alias("day"), F.dayname("full_date").alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))
