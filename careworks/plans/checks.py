"""Data-quality reports over raw feeds, staged tables and published layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careworks.operators import quality as q
from careworks.plans.warehouse import Warehouse
from careworks.sources.schemas import BRONZE_NAMES

# Declared column tests on staged tables: (model, not-null columns, unique column).
STAGING_TESTS = [
    ("stg_patient", "patient", ["patient_id", "email", "ingestion_timestamp"], "patient_id"),
    ("stg_visit", "visit", ["visit_id", "patient_id", "ingestion_timestamp"], "visit_id"),
    ("stg_diagnosis", "diagnosis", ["diagnosis_id", "visit_id", "ingestion_timestamp"], "diagnosis_id"),
]
# Severity values staged diagnoses may hold.
ACCEPTED_SEVERITIES = ["SEVERE", "MODERATE", "MILD", "UNKNOWN"]
# Declared tests on the raw medication feed.
MEDICATION_FEED_NOT_NULL = ["medication_id", "patient_id", "ingestion_timestamp"]
# Declared tests on dimensions: (dimension, not-null columns, unique columns, boolean columns).
DIMENSION_TESTS = [
    ("dim_patient", ["patient_sk", "patient_id"], ["patient_sk"], ["is_current"]),
    ("dim_patient_history", ["patient_sk", "patient_id"], ["patient_sk"], []),
    ("dim_patient_current", ["patient_sk", "patient_id"], ["patient_sk"], []),
    ("dim_doctor", ["doctor_sk", "doctor_id"], ["doctor_sk"], []),
    ("dim_date", ["date_sk", "full_date"], ["date_sk", "full_date"], []),
    ("dim_department", ["department_sk", "department_name"], ["department_sk", "department_name"], []),
    ("dim_insurance", ["insurance_sk", "insurance_id"], ["insurance_sk"], ["is_current"]),
    ("dim_insurance_history", ["insurance_sk", "insurance_id"], ["insurance_sk"], []),
    ("dim_insurance_current", ["insurance_sk", "insurance_id"], ["insurance_sk"], []),
]
FEED_ORDER = list(BRONZE_NAMES)


def _ordered(frames: list[DataFrame]) -> DataFrame:
    tagged = [f.withColumn("_order", F.lit(i)) for i, f in enumerate(frames)]
    return q.union_all(tagged)


def row_count_report(wh: Warehouse) -> DataFrame:
    """Row count of each raw feed, repeats and NULL keys included."""
    frames = [wh.feed(n).agg(F.count("*").alias("row_count")).select(
        F.lit(BRONZE_NAMES[n]).alias("table_name"), "row_count") for n in FEED_ORDER]
    return _ordered(frames).orderBy("_order").drop("_order")


def freshness_report(wh: Warehouse, as_of: dt.datetime | str, warn_hours: float = 24,
                     error_hours: float = 48) -> DataFrame:
    """Grade each feed's newest load time against the warning and error limits."""
    frames = []
    for n in FEED_ORDER:
        latest = wh.feed(n).agg(F.max("ingestion_timestamp").alias("latest_ingestion"))
        age, status = q.freshness_grade(F.col("latest_ingestion"), as_of, warn_hours, error_hours)
        frames.append(latest.select(F.lit(BRONZE_NAMES[n]).alias("table_name"), "latest_ingestion",
                                    age.alias("age_hours"), status.alias("status")))
    return _ordered(frames).orderBy("_order").drop("_order")


def null_profile(wh: Warehouse) -> DataFrame:
    """NULL counts of key patient feed columns, in one pass."""
    nulls = {"null_patient_id": "patient_id", "null_dob": "date_of_birth", "null_source": "source_system",
             "null_ingestion": "ingestion_timestamp"}
    return wh.feed("patient_feed").agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(name) for name, c in nulls.items()])


def duplicate_key_report(wh: Warehouse) -> DataFrame:
    """Patient and visit IDs seen more than once in the raw feeds (NULL is one value)."""
    frames = [q.duplicate_keys(wh.feed(feed), key).select(F.lit(BRONZE_NAMES[feed]).alias("table_name"),
                                                          F.col(key).alias("key_value"), "row_count")
              for feed, key in (("patient_feed", "patient_id"), ("visit_feed", "visit_id"))]
    return q.union_all(frames)


def orphan_report(wh: Warehouse) -> DataFrame:
    """Raw visits whose patient is missing from the raw patient feed."""
    orphans = q.orphans(wh.feed("visit_feed").select("patient_id"), wh.feed("patient_feed"), "patient_id")
    return orphans.agg(F.count("*").alias("orphan_visits"))


def future_dated_rows(wh: Warehouse, as_of: dt.datetime | str) -> DataFrame:
    """Births, bills and lab tests dated after the check time."""
    patients = q.future_dated(wh.feed("patient_feed"), "date_of_birth", as_of, as_date=True).select(
        F.lit("BRONZE_PATIENT").alias("table_name"), F.col("patient_id").alias("record_key"),
        F.col("date_of_birth").alias("checked_date"))
    bills = q.future_dated(wh.feed("billing_feed"), "billing_date", as_of).select(
        F.lit("BRONZE_BILLING").alias("table_name"), F.col("billing_id").alias("record_key"),
        F.to_date("billing_date").alias("checked_date"))
    labs = q.future_dated(wh.feed("lab_feed"), "test_date", as_of, as_date=True).select(
        F.lit("BRONZE_LAB_RESULT").alias("table_name"), F.col("lab_id").alias("record_key"),
        F.col("test_date").alias("checked_date"))
    return q.union_all([patients, bills, labs])


def inverted_policy_ranges(wh: Warehouse) -> DataFrame:
    return q.inverted_range(wh.feed("policy_feed"), "effective_date", "expiration_date").select(
        "insurance_id", "patient_id", "effective_date", "expiration_date")


def status_frequency(wh: Warehouse) -> DataFrame:
    """Raw status values and their counts, most frequent first within each table."""
    sources = [("billing_feed", "billing_status"), ("visit_feed", "visit_status"), ("medication_feed", "status"),
               ("lab_feed", "result_status")]
    frames = [wh.feed(feed).groupBy(column).agg(F.count("*").alias("row_count")).select(
        F.lit(BRONZE_NAMES[feed]).alias("table_name"), F.col(column).alias("status_value"), "row_count")
        for feed, column in sources]
    return _ordered(frames).orderBy("_order", F.col("row_count").desc()).drop("_order")


def layer_count_comparison(wh: Warehouse) -> DataFrame:
    """Row counts of raw patients, staged patients and the visit fact, side by side."""
    layers = {"bronze_patient_rows": wh.feed("patient_feed"), "staging_patient_rows": wh.stg("patient"),
              "fact_visit_rows": wh.fact_visit}
    # One aggregate over the tagged rows of all three layers: no join needed.
    tagged = q.union_all([df.select(F.lit(name).alias("layer")) for name, df in layers.items()])
    return tagged.agg(*[F.count_if(F.col("layer") == name).cast("bigint").alias(name) for name in layers])


def mart_reconciliation(department_mart: DataFrame, fact_visit: DataFrame) -> DataFrame:
    """Department visit totals in the mart against visit rows in the fact."""
    mart = department_mart.groupBy("department_name").agg(F.sum("total_visits").alias("mart_visits"))
    fact = fact_visit.groupBy(F.col("department_name").alias("_f_department")).agg(
        F.count("*").alias("fact_visits"))
    joined = mart.join(fact, mart["department_name"].eqNullSafe(fact["_f_department"]), "full")
    mart_visits = F.coalesce(F.col("mart_visits"), F.lit(0)).cast("bigint")
    fact_visits = F.coalesce(F.col("fact_visits"), F.lit(0)).cast("bigint")
    return joined.select(
        F.when(F.col("mart_visits").isNotNull(), F.col("department_name")).otherwise(F.col("_f_department"))
        .alias("department_name"), mart_visits.alias("mart_visits"), fact_visits.alias("fact_visits"),
        (mart_visits == fact_visits).alias("matches"))


def not_null_violations(wh: Warehouse) -> DataFrame:
    """The nine declared not-null tests on staged tables."""
    return q.union_all([q.not_null_counts(wh.stg(entity), model, columns)
                        for model, entity, columns, _ in STAGING_TESTS])


def unique_violations(wh: Warehouse) -> DataFrame:
    """The three declared uniqueness tests on staged keys."""
    frames = [q.unique(wh.stg(entity), key).select(
        F.lit(model).alias("model"), F.lit(key).alias("column_name"), F.col(key).alias("value"), "occurrences")
        for model, entity, _, key in STAGING_TESTS]
    return q.union_all(frames)


def accepted_values_violations(wh: Warehouse) -> DataFrame:
    return q.accepted_values(wh.stg("diagnosis"), "severity", ACCEPTED_SEVERITIES)


def failed_staging_tests(wh: Warehouse) -> DataFrame:
    """The declared staging tests that some row violates: (model, column_name, test)."""
    not_null = not_null_violations(wh).where("failures > 0").select("model", "column_name", F.lit("not_null").alias("test"))
    unique = unique_violations(wh).select("model", "column_name", F.lit("unique").alias("test"))
    accepted = accepted_values_violations(wh).select(
        F.lit("stg_diagnosis").alias("model"), F.lit("severity").alias("column_name"), F.lit("accepted_values").alias("test"))
    return q.union_all([not_null, unique, accepted]).distinct()


def _table_checks(df: DataFrame, model: str, not_null_cols, unique_cols, boolean_cols) -> DataFrame:
    """All declared tests of one table in a single aggregate, one report line each."""
    aggs, lines = [], []
    for c in not_null_cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
        lines.append((f"{model}.{c}.not_null", f"nn_{c}"))
    for c in unique_cols:
        aggs.append((F.count(c) - F.count_distinct(c)).alias(f"uq_{c}"))
        lines.append((f"{model}.{c}.unique", f"uq_{c}"))
    for c in boolean_cols:
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(True, False)).alias(f"av_{c}"))
        lines.append((f"{model}.{c}.accepted_values", f"av_{c}"))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        q.check_row(name, F.col(alias) == 0, F.col(alias), "0") for name, alias in lines])).alias("t")).select("t.*")


def quality_test_report(wh: Warehouse, as_of: dt.datetime | str) -> DataFrame:
    """The declared data tests (48: staging, raw medication feed, dimensions)
    plus freshness and the manual checks, as test_name, status, actual, expected.

    A test's actual value is its number of failing rows (for uniqueness, the
    rows in excess of one per value); it passes at 0.
    """
    frames = []
    for model, entity, nn, key in STAGING_TESTS:
        frames.append(_table_checks(wh.stg(entity), model, nn, [key], []))
    sev = wh.stg("diagnosis").agg(F.count_if(
        F.col("severity").isNotNull() & ~F.col("severity").isin(*ACCEPTED_SEVERITIES)).alias("bad"))
    frames.append(sev.select(F.explode(F.array(q.check_row("stg_diagnosis.severity.accepted_values",
                                                           F.col("bad") == 0, F.col("bad"), "0"))).alias("t"))
                  .select("t.*"))
    frames.append(_table_checks(wh.feed("medication_feed"), "bronze_medication", MEDICATION_FEED_NOT_NULL,
                                ["medication_id"], []))
    for name, nn, uq, booleans in DIMENSION_TESTS:
        table = wh.dim_date if name == "dim_date" else getattr(wh, name)
        frames.append(_table_checks(table, name, nn, uq, booleans))
    fresh = freshness_report(wh, as_of).select(
        F.concat(F.lower("table_name"), F.lit(".freshness")).alias("test_name"),
        F.when(F.col("status") == "ERROR", "FAIL").otherwise("PASS").alias("status"),
        F.concat_ws(" ", F.col("status"), F.format_number(F.col("age_hours"), 2)).alias("actual"),
        F.lit("age <= 48h").alias("expected"))
    frames.append(fresh)
    manual = [
        ("manual.orphan_visits", orphan_report(wh).select(F.col("orphan_visits").alias("v"))),
        ("manual.future_dated_rows", future_dated_rows(wh, as_of).agg(F.count("*").alias("v"))),
        ("manual.inverted_policy_ranges", inverted_policy_ranges(wh).agg(F.count("*").alias("v"))),
        ("manual.duplicate_keys", duplicate_key_report(wh).agg(F.count("*").alias("v"))),
    ]
    for name, frame in manual:
        frames.append(frame.select(F.explode(F.array(q.check_row(name, F.col("v") == 0, F.col("v"), "0")))
                                   .alias("t")).select("t.*"))
    return q.union_all(frames)
