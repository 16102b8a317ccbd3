"""Physical-plan checks: no Python UDFs, filters at the scan, pruned reads."""

import contextlib
import inspect
import io
import os
import re

import pytest

from careworks import jobs
from careworks.plans import marts
from careworks.plans.dimensions import dim_date
from careworks.plans.staging import VISIT, stage
from careworks.plans.warehouse import Warehouse
from careworks.sources.feeds import read_table

PLANNED = ["stg_visit", "patient_snapshot", "fact_visit", "patient_360", "doctors_performance",
           "department_performance", "readmission_analytics", "lab_trend_analytics", "patient_risk_score",
           "masked_patient_extract", "quality_test_report"]


def _job(name):
    """The job's own plan, without the step that writes its table."""
    return inspect.unwrap(getattr(jobs, name))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled_columns(df) -> list[set[str]]:
    """The columns that each shuffle of a plan moves."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain(mode="formatted")
    return [set(re.findall(r"(\w+)#", columns))
            for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text.getvalue())]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf(spark, folder, name):
    plan = _plan(_job(name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_incremental_mark_reaches_the_scan(spark, folder):
    feed = read_table(spark, folder, "visit_feed")
    target = stage(VISIT, feed.where("ingestion_timestamp < timestamp_ntz'2025-06-01 00:00:00'"), "2025-06-01")
    target = spark.createDataFrame(target.collect(), target.schema)
    plan = _plan(stage(VISIT, feed, "2026-01-01", target=target))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "visit_feed" in line]
    assert scan and all("ingestion_timestamp" in line.split("PushedFilters:")[1] for line in scan)


def test_listing_does_not_read_contents(spark, folder):
    plan = _plan(jobs.landing_file_listing(spark, folder))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0].split("ReadSchema:")[1]
    assert "content" not in read_schema


def test_calendar_is_broadcast(spark, folder):
    plan = _plan(_job("fact_visit")(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_newest_row_is_limited_before_the_shuffle(spark, folder):
    plan = _plan(_job("stg_visit")(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_history_shuffles_whole_rows_once(spark, folder):
    shuffles = _shuffled_columns(_job("visit_snapshot")(spark, folder))
    assert sum("visit_reason" in columns for columns in shuffles) == 1


@pytest.mark.parametrize("mart", ["doctors_performance", "department_performance"])
def test_performance_marts_shuffle_no_long_patient_or_date_keys(spark, mart):
    """A visit or bill travels with 16 bytes for its patient and a date, not with two keys of 32 letters."""
    visits = spark.createDataFrame([], "visit_id string, patient_sk string, doctor_sk string, department_name string, "
                                       "date_sk string, visit_status string")
    diagnoses = spark.createDataFrame([], "diagnosis_id string, visit_id string")
    bills = spark.createDataFrame([], "patient_sk string, date_sk string, claim_number string, "
                                      "amount decimal(18,2), billing_status string")
    doctors = [spark.createDataFrame([], "doctor_sk string, doctor_id string")] if mart == "doctors_performance" else []
    shuffles = _shuffled_columns(getattr(marts, mart)(visits, diagnoses, bills, *doctors, dim_date(spark), "2026-01-01"))
    assert shuffles and not any(columns & {"patient_sk", "date_sk"} for columns in shuffles)


def test_marts_join_bills_by_date_and_totals_by_short_patient_key(spark, folder):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse(spark, folder)
        patients = spark.createDataFrame([], "patient_sk string, patient_id string")
        policies = spark.createDataFrame([], "insurance_sk string, insurance_number string, insurance_company string, "
                                             "plan_name string")
        bills = spark.createDataFrame([], wh.fact_billing_history.schema)
        claims = _shuffled_columns(marts.claims_analytics(bills, patients, policies, wh.dim_date, "2026-01-01"))
        facts = [spark.createDataFrame([], table.schema)
                 for table in (wh.fact_visit, wh.fact_diagnosis, wh.fact_medication, wh.fact_lab_result)]
        people = spark.createDataFrame([], wh.dim_patient_current.schema)
        totals = _shuffled_columns(marts.patient_health_summary(people, *facts, "2026-01-01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert claims and not any("date_sk" in columns for columns in claims if "billing_id" in columns)
    assert totals and all("first_name" in columns for columns in totals if "patient_sk" in columns)
