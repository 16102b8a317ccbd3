"""Analytics marts over the facts and dimensions.

Money sums are DECIMAL(38,2) and default to 0; rates and per-visit amounts
are rounded to 2 places (halves away from zero) and are NULL on a zero
denominator. Each fact is aggregated before it is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careworks.functions.cleanse import rounded_ratio, whole_number_text
from careworks.functions.keys import short_key
from careworks.operators.ordered import previous_in_order
from careworks.plans.staging import run_time

PAID = ("PAID",)
DENIED = ("DENIED", "REJECTED")
PENDING = ("PENDING", "SUBMITTED")
# Bill statuses that carry no revenue on the executive dashboard.
NO_REVENUE = ("CANCELLED", "VOID")
# Readmission window and risk-score rules.
READMISSION_DAYS = 30
RECENT_VISIT_DAYS = 30


def money(c: Column) -> Column:
    return F.coalesce(c.cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def amount_if(statuses, status: str = "billing_status", amount: str = "amount") -> Column:
    return F.when(F.col(status).isin(*statuses), F.col(amount))


def zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _visit_counts(status: str = "visit_status", visit: str = "visit_id") -> list[Column]:
    """Distinct visits in total and per final status.

    A fact row's ID is unique in its fact (staging keeps one row per key),
    so these distinct counts are plain counts of non-NULL IDs; that avoids
    the row expansion Spark needs for several distinct aggregates at once.
    """
    def visits_with(s):
        return F.count(F.when(F.col(status) == s, F.col(visit)))
    return [F.count(F.col(visit)).alias("total_visits"),
            visits_with("COMPLETED").alias("completed_visits"),
            visits_with("CANCELLED").alias("cancelled_visits"),
            visits_with("NO_SHOW").alias("no_show_visits")]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where NULL matches NULL (group keys may be NULL)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _calendar(dim_date: DataFrame, prefix: str) -> DataFrame:
    return F.broadcast(dim_date.select(
        F.col("date_sk").alias("_cal_sk"), F.col("full_date").alias(f"{prefix}_date"),
        F.col("year").alias(f"{prefix}_year"), F.col("month").alias(f"{prefix}_month"),
        F.col("month_name").alias(f"{prefix}_month_name"), F.col("quarter").alias(f"{prefix}_quarter")))


def _with_calendar(df: DataFrame, dim_date: DataFrame, prefix: str) -> DataFrame:
    cal = _calendar(dim_date, prefix)
    return df.join(cal, df["date_sk"] == cal["_cal_sk"], "left").drop("_cal_sk")


def _on_days(df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with the calendar's date instead of its much longer key (NULL when outside the calendar)."""
    cal = F.broadcast(dim_date.select("date_sk", F.col("full_date").alias("_day")))
    return df.join(cal, on="date_sk", how="left").drop("date_sk")


def _with_days_of(df: DataFrame, dim_date: DataFrame, prefix: str) -> DataFrame:
    """Calendar details and date_sk for rows that carry a date."""
    cal = _calendar(dim_date, prefix)
    return df.join(cal, df["_day"] == cal[f"{prefix}_date"], "left").withColumnRenamed("_cal_sk", "date_sk")


# ---------------------------------------------------------------- patient profiles

def _patient_activity(fact_visit, fact_diagnosis, fact_medication, fact_lab_result,
                      fact_billing=None, detail: bool = False) -> list[DataFrame]:
    """Totals per known patient, by the short form ``_patient`` of patient_sk."""
    known, patient = F.col("patient_sk").isNotNull(), short_key("patient_sk").alias("_patient")
    visits = fact_visit.where(known).groupBy(patient).agg(
        F.count("*").alias("total_visits"), F.min("appointment_date").alias("first_visit_date"),
        F.max("appointment_date").alias("last_visit_date"))
    diagnoses = fact_diagnosis.where(known).groupBy(patient).agg(
        F.count("*").alias("total_diagnoses"), F.max("diagnosis_date").alias("last_diagnosis_date"))
    med_aggs = [F.count("*").alias("total_medications")]
    lab_aggs = [F.count("*").alias("total_lab_results")]
    if detail:
        med_aggs.append(F.count_if(F.col("status") == "ACTIVE").alias("active_medications"))
        lab_aggs.append(F.count_if(F.col("result_status") == "ABNORMAL").alias("abnormal_lab_results"))
    lab_aggs.append(F.max("test_date").alias("last_lab_date"))
    meds = fact_medication.where(known).groupBy(patient).agg(*med_aggs)
    labs = fact_lab_result.where(known).groupBy(patient).agg(*lab_aggs)
    frames = [visits, diagnoses, meds, labs]
    if fact_billing is not None:
        frames.append(fact_billing.where(known).groupBy(patient).agg(
            F.count("*").alias("total_billing_records"), F.sum("amount").alias("total_billed_amount"),
            F.max("billing_date").alias("last_billing_date")))
    return frames


def patient_360(dim_patient_current: DataFrame, dim_insurance_current: DataFrame, fact_visit: DataFrame,
                fact_diagnosis: DataFrame, fact_medication: DataFrame, fact_lab_result: DataFrame,
                fact_billing: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each current patient with each current policy (trimmed IDs) and lifetime totals."""
    pol = dim_insurance_current.select(
        "insurance_sk", F.trim(F.col("patient_id")).alias("_policy_patient_id"), "insurance_number",
        "insurance_company", "plan_name", "coverage_amount",
        F.col("effective_date").alias("insurance_effective_date"),
        F.col("expiration_date").alias("insurance_expiration_date"), F.col("status").alias("insurance_status"))
    base = dim_patient_current.select("patient_sk", "patient_id", "first_name", "last_name", "date_of_birth",
                                      "gender", "email", "phone", "address")
    out = base.join(pol, F.trim(base["patient_id"]) == pol["_policy_patient_id"], "left").drop("_policy_patient_id")
    out = out.withColumn("_patient", short_key("patient_sk"))
    for agg in _patient_activity(fact_visit, fact_diagnosis, fact_medication, fact_lab_result, fact_billing):
        out = out.join(agg, on="_patient", how="left")
    return out.select(
        "patient_sk", "patient_id", "first_name", "last_name", "date_of_birth", "gender", "email", "phone",
        "address", "insurance_sk", "insurance_number", "insurance_company", "plan_name", "coverage_amount",
        "insurance_effective_date", "insurance_expiration_date", "insurance_status",
        F.col("insurance_sk").isNotNull().alias("has_insurance"), zero_if_null("total_visits"),
        "first_visit_date", "last_visit_date", zero_if_null("total_diagnoses"), "last_diagnosis_date",
        zero_if_null("total_medications"), zero_if_null("total_lab_results"), "last_lab_date",
        zero_if_null("total_billing_records"), money(F.col("total_billed_amount")).alias("total_billed_amount"),
        "last_billing_date", run_time(as_of).alias("load_timestamp"))


def patient_health_summary(dim_patient_current: DataFrame, fact_visit: DataFrame, fact_diagnosis: DataFrame,
                           fact_medication: DataFrame, fact_lab_result: DataFrame,
                           as_of: dt.datetime | str) -> DataFrame:
    """Clinical totals per current patient, one row each."""
    out = dim_patient_current.select("patient_sk", "patient_id", "first_name", "last_name", "date_of_birth",
                                     "gender", short_key("patient_sk").alias("_patient"))
    for agg in _patient_activity(fact_visit, fact_diagnosis, fact_medication, fact_lab_result, detail=True):
        out = out.join(agg, on="_patient", how="left")
    return out.select(
        "patient_sk", "patient_id", "first_name", "last_name", "date_of_birth", "gender",
        zero_if_null("total_visits"), "first_visit_date", "last_visit_date", zero_if_null("total_diagnoses"),
        "last_diagnosis_date", zero_if_null("total_medications"), zero_if_null("active_medications"),
        zero_if_null("total_lab_results"), zero_if_null("abnormal_lab_results"), "last_lab_date",
        run_time(as_of).alias("load_timestamp"))


# ---------------------------------------------------------------- billing

def revenue_analytics(fact_billing: DataFrame, dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Revenue by calendar month, split by exact status; out-of-calendar bills form one NULL month."""
    cal = F.broadcast(dim_date.select(F.col("date_sk").alias("_cal_sk"), "year", "quarter", "month", "month_name"))
    rows = fact_billing.join(cal, fact_billing["date_sk"] == cal["_cal_sk"], "left")
    agg = rows.groupBy("year", "quarter", "month", "month_name").agg(
        F.count("*").alias("total_billing_records"),
        F.count_distinct("billing_id").alias("total_claims"),
        F.count_distinct(short_key("patient_sk")).alias("unique_patients"),
        F.count_distinct(short_key("insurance_sk")).alias("unique_insurance_providers"),
        F.sum("amount").alias("_revenue"), F.count("amount").alias("_amounts"),
        F.sum(F.when(F.col("billing_status") == "PAID", F.col("amount"))).alias("_paid"),
        F.sum(F.when(F.col("billing_status") == "PENDING", F.col("amount"))).alias("_pending"),
        F.sum(F.when(F.col("billing_status") == "DENIED", F.col("amount"))).alias("_denied"),
        F.count_if(F.col("billing_status") == "PAID").alias("paid_claims"),
        F.count_if(F.col("billing_status") == "PENDING").alias("pending_claims"),
        F.count_if(F.col("billing_status") == "DENIED").alias("denied_claims"))
    return agg.select(
        "year", "quarter", "month", "month_name", "total_billing_records", "total_claims", "unique_patients",
        "unique_insurance_providers", money(F.col("_revenue")).alias("total_revenue"),
        (F.col("_revenue").cast("double") / F.col("_amounts")).alias("average_billing_amount"),
        money(F.col("_paid")).alias("paid_revenue"), money(F.col("_pending")).alias("pending_revenue"),
        money(F.col("_denied")).alias("denied_revenue"), "paid_claims", "pending_claims", "denied_claims",
        run_time(as_of).alias("load_timestamp"))


def _split_amounts(amount: str = "amount") -> list[Column]:
    zero = F.lit(0).cast("decimal(18,2)")
    return [F.when(F.col("billing_status").isin(*PAID), F.col(amount)).otherwise(zero).alias("paid_amount"),
            F.when(F.col("billing_status").isin(*DENIED), F.col(amount)).otherwise(zero).alias("denied_amount"),
            F.when(F.col("billing_status").isin(*PENDING), F.col(amount)).otherwise(zero).alias("pending_amount")]


def claims_analytics(fact_billing_history: DataFrame, dim_patient_current: DataFrame,
                     dim_insurance_current: DataFrame, dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every bill version with patient, policy and calendar details and its amount split by outcome."""
    pats = dim_patient_current.select(F.col("patient_sk").alias("_p_sk"), F.col("patient_id").alias("_p_id"))
    pols = dim_insurance_current.select(F.col("insurance_sk").alias("_i_sk"), "insurance_number",
                                        "insurance_company", "plan_name")
    f = _on_days(fact_billing_history.drop("patient_id", "insurance_number", "billing_date"), dim_date)
    f = f.join(pats, f["patient_sk"] == pats["_p_sk"], "left")
    f = f.join(pols, f["insurance_sk"] == pols["_i_sk"], "left")
    f = _with_days_of(f, dim_date, "billing")
    return f.select(
        "billing_id", "claim_number", "patient_sk", F.col("_p_id").alias("patient_id"), "insurance_sk",
        "insurance_number", "insurance_company", "plan_name", "date_sk", "billing_date", "billing_year",
        "billing_month", "billing_month_name", "billing_quarter", "service_type",
        F.col("amount").alias("claim_amount"), "billing_status", "has_insurance", *_split_amounts(),
        F.when(F.col("has_insurance"), "INSURED").otherwise("SELF_PAY").alias("payment_type"),
        "effective_start_date", "effective_end_date", "is_current", "source_system", "created_timestamp",
        "ingestion_timestamp", run_time(as_of).alias("load_timestamp"))


def claims_current_only(stg_billing: DataFrame, dim_patient_current: DataFrame,
                        dim_insurance_current: DataFrame) -> DataFrame:
    """Each current bill once, with its outcome split and whether the patient is insured."""
    pats = dim_patient_current.select(F.col("patient_id").alias("_p_id"))
    insured = dim_insurance_current.select(F.col("patient_id").alias("_i_id")).where(
        F.col("_i_id").isNotNull()).distinct()
    b = stg_billing.where(F.col("billing_id").isNotNull())
    b = b.join(pats, b["patient_id"] == pats["_p_id"], "left")
    b = b.join(insured, b["patient_id"] == insured["_i_id"], "left")
    return b.select(
        "billing_id", "claim_number", F.col("_p_id").alias("patient_id"), "billing_status",
        F.col("amount").alias("claim_amount"), *_split_amounts(),
        F.when(F.col("_i_id").isNotNull(), "INSURED").otherwise("SELF_PAY").alias("payment_type"))


# ---------------------------------------------------------------- doctors and departments

def _bills_by_patient_day(fact_billing_history: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Bill totals and claim numbers per patient and day: the only side a visit can match."""
    bills = fact_billing_history.where(F.col("patient_sk").isNotNull() & F.col("date_sk").isNotNull()).select(
        short_key("patient_sk").alias("_patient"), "date_sk", "amount", "billing_status", "claim_number")
    return (_on_days(bills, dim_date).groupBy("_patient", "_day")
            .agg(F.sum("amount").alias("_billed"), F.sum(amount_if(PAID)).alias("_paid"),
                 F.sum(amount_if(DENIED)).alias("_denied"), F.collect_set("claim_number").alias("_claims")))


def _distinct_in(lists: str) -> Column:
    """Number of distinct values in a group's lists."""
    return F.size(F.array_distinct(F.flatten(F.collect_list(lists)))).cast("bigint")


def _daily_work(fact_visit: DataFrame, fact_diagnosis: DataFrame, fact_billing_history: DataFrame,
                dim_date: DataFrame, group: str, bill_per_diagnosis: bool) -> DataFrame:
    """Visits, diagnoses and same-day bills of the visits' patients per ``group`` and day.

    A bill counts once per same-day visit of its patient, with
    ``bill_per_diagnosis`` once per diagnosis of that visit. Visits meet
    their bills by patient and day and are summed up per patient in the same
    place, so patients are counted, and claims sent on, once per patient.
    """
    v = _on_days(fact_visit.select("visit_id", "visit_status", short_key("patient_sk").alias("_patient"), group,
                                   short_key("doctor_sk").alias("_doctor"), "date_sk"), dim_date)
    per_visit_dx = (fact_diagnosis.where(F.col("visit_id").isNotNull()).groupBy("visit_id")
                    .agg(F.count("*").alias("_dx_rows"), F.count("diagnosis_id").alias("_dx_ids")))
    times = F.coalesce(F.col("_dx_rows"), F.lit(1)) if bill_per_diagnosis else F.lit(1)
    sums = ("_billed", "_paid", "_denied")
    doctors = [] if group == "doctor_sk" else [F.collect_set("_doctor").alias("_doctors")]
    per_patient = (v.join(per_visit_dx, on="visit_id", how="left")
                   .join(_bills_by_patient_day(fact_billing_history, dim_date), on=["_patient", "_day"], how="left")
                   .groupBy("_patient", "_day", group, "_claims")
                   .agg(*_visit_counts(), F.sum("_dx_ids").alias("total_diagnoses"),
                        *[F.sum(F.col(c) * times).alias(c) for c in sums], *doctors))
    counts = ("total_visits", "completed_visits", "cancelled_visits", "no_show_visits", "total_diagnoses")
    return per_patient.groupBy(group, "_day").agg(
        *[F.sum(c).alias(c) for c in (*counts, *sums)], F.count("_patient").alias("unique_patients"),
        _distinct_in("_claims").alias("total_claims"),
        *[_distinct_in("_doctors").alias("unique_doctors") for _ in doctors])


def doctors_performance(fact_visit: DataFrame, fact_diagnosis: DataFrame, fact_billing_history: DataFrame,
                        dim_doctor: DataFrame, dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Daily workload, diagnoses and billed amounts per doctor.

    The billed sums equal those over visits joined to their diagnoses and
    to same-day bills of the patient (a bill counts once per diagnosis and
    per same-day visit), but are computed without building that join: each
    visit contributes (its diagnosis count, at least 1) x (its patient-day
    bill total).
    """
    out = _daily_work(fact_visit, fact_diagnosis, fact_billing_history, dim_date, "doctor_sk", bill_per_diagnosis=True)
    docs = dim_doctor.select(F.col("doctor_sk").alias("_d_sk"), "doctor_id")
    out = out.join(docs, out["doctor_sk"] == docs["_d_sk"], "left")
    out = _with_days_of(out, dim_date, "visit")
    billed = money(F.col("_billed"))
    return out.select(
        "doctor_sk", "doctor_id", "date_sk", "visit_date", "visit_year", "visit_month", "visit_month_name",
        "visit_quarter", "total_visits", "completed_visits", "cancelled_visits", "no_show_visits",
        "unique_patients", zero_if_null("total_diagnoses"), zero_if_null("total_claims"),
        billed.alias("total_billed_amount"), money(F.col("_paid")).alias("total_paid_amount"),
        money(F.col("_denied")).alias("total_denied_amount"),
        rounded_ratio("completed_visits", "total_visits", 100).alias("completion_rate"),
        rounded_ratio(billed, F.col("total_visits")).alias("avg_revenue_per_visit"),
        run_time(as_of).alias("load_timestamp"))


def doctors_performance_deduped(fact_visit: DataFrame, fact_billing_one_policy: DataFrame,
                                dim_doctor: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Doctor daily billing with each current bill counted once per doctor and day."""
    group = ["doctor_sk", "date_sk"]
    v = fact_visit.select("visit_id", "patient_sk", "doctor_sk", "date_sk")
    visits = v.groupBy(*group).agg(F.count("visit_id").alias("total_visits"))
    members = v.where(F.col("patient_sk").isNotNull() & F.col("date_sk").isNotNull()).select(
        *group, F.col("patient_sk").alias("_b_patient"), F.col("date_sk").alias("_b_date")).distinct()
    bills = fact_billing_one_policy.where(F.col("patient_sk").isNotNull() & F.col("date_sk").isNotNull()).select(
        F.col("patient_sk").alias("_b_patient"), F.col("date_sk").alias("_b_date"), "amount", "billing_status")
    sums = (members.join(bills, on=["_b_patient", "_b_date"], how="inner").groupBy(*group)
            .agg(F.sum("amount").alias("_billed"), F.sum(amount_if(PAID)).alias("_paid"),
                 F.sum(amount_if(DENIED)).alias("_denied")))
    out = _null_safe_join(visits, sums, group)
    docs = dim_doctor.select(F.col("doctor_sk").alias("_d_sk"), "doctor_id")
    out = out.join(docs, out["doctor_sk"] == docs["_d_sk"], "left")
    out = _with_calendar(out, dim_date, "visit")
    billed = money(F.col("_billed"))
    return out.select(
        "doctor_id", "visit_date", "total_visits", billed.alias("total_billed_amount"),
        money(F.col("_paid")).alias("total_paid_amount"), money(F.col("_denied")).alias("total_denied_amount"),
        rounded_ratio(billed, F.col("total_visits")).alias("avg_revenue_per_visit"))


def department_performance(fact_visit: DataFrame, fact_diagnosis: DataFrame, fact_billing_history: DataFrame,
                           dim_date: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Daily visits, diagnoses and billing per department (calendar dates only).

    Billing and diagnosis measures attach on plain equality, so a NULL
    department gets 0 for them.
    """
    out = _daily_work(fact_visit.where(F.col("date_sk").isNotNull()), fact_diagnosis, fact_billing_history, dim_date,
                      "department_name", bill_per_diagnosis=False)
    attached = ("total_diagnoses", "total_claims", "_billed", "_paid", "_denied")
    out = out.withColumns({c: F.when(F.col("department_name").isNotNull(), F.col(c)) for c in attached})
    out = _with_days_of(out, dim_date, "performance")
    billed = money(F.col("_billed"))
    return out.select(
        "department_name", "date_sk", "performance_date", "performance_year", "performance_month",
        "performance_month_name", "performance_quarter", "total_visits", "completed_visits", "cancelled_visits",
        "no_show_visits", "unique_patients", "unique_doctors", zero_if_null("total_diagnoses"),
        zero_if_null("total_claims"), billed.alias("total_billed_amount"),
        money(F.col("_paid")).alias("total_paid_amount"), money(F.col("_denied")).alias("total_denied_amount"),
        rounded_ratio("completed_visits", "total_visits", 100).alias("completion_rate"),
        rounded_ratio("no_show_visits", "total_visits", 100).alias("no_show_rate"),
        rounded_ratio(billed, F.col("total_visits")).alias("revenue_per_visit"),
        run_time(as_of).alias("load_timestamp"))


def executive_dashboard(fact_visit: DataFrame, fact_billing_current: DataFrame) -> DataFrame:
    """Visits and revenue per visit month, in month order.

    Revenue counts current bill rows (policy pairings included) whose
    status is not CANCELLED, VOID or NULL; months with bills but no visits
    are absent.
    """
    visits = (fact_visit.withColumn("month_start", F.trunc("appointment_date", "month"))
              .groupBy("month_start")
              .agg(*_visit_counts(), F.count_distinct("patient_id").alias("unique_patients")))
    revenue = (fact_billing_current
               .where(F.col("billing_status").isNotNull() & ~F.col("billing_status").isin(*NO_REVENUE))
               .withColumn("month_start", F.trunc("billing_date", "month"))
               .groupBy("month_start")
               .agg(F.sum("amount").alias("_revenue"),
                    F.count_distinct("billing_id").alias("total_billing_transactions")))
    out = visits.join(revenue, on="month_start", how="left")
    revenue_total = money(F.col("_revenue"))
    return out.select(
        "month_start", "total_visits", "completed_visits", "cancelled_visits", "no_show_visits",
        "unique_patients", revenue_total.alias("total_revenue"),
        zero_if_null("total_billing_transactions"),
        rounded_ratio(revenue_total, F.col("total_visits")).alias("revenue_per_visit"),
    ).orderBy(F.col("month_start").asc_nulls_last())


# ---------------------------------------------------------------- clinical

def readmission_analytics(fact_visit: DataFrame, known_patients_only: bool = False) -> DataFrame:
    """Flag visits within 30 days of the same patient's previous visit.

    By default all unknown patients (NULL patient_id) share one sequence;
    ``known_patients_only`` drops them first. The previous visit is found
    with a range-partitioned lookup, so the shared NULL sequence or a very
    active patient never lands in a single task.
    """
    rows = fact_visit.where(F.col("appointment_date").isNotNull())
    if known_patients_only:
        rows = rows.where(F.col("patient_id").isNotNull())
    rows = rows.select("visit_id", "patient_id", "appointment_date", "doctor_id", "department_name",
                       "visit_status")
    prev = previous_in_order(rows, ["patient_id"], ["appointment_date", "visit_id"],
                             {"previous_visit_date": "appointment_date"})
    gap = F.datediff(F.col("appointment_date"), F.col("previous_visit_date"))
    return prev.select(
        "visit_id", "patient_id", "appointment_date", "doctor_id", "department_name", "visit_status",
        "previous_visit_date", gap.cast("int").alias("days_since_previous_visit"),
        F.coalesce(gap <= READMISSION_DAYS, F.lit(False)).alias("is_readmission"))


def patient_risk_score(patients: DataFrame, fact_visit: DataFrame, fact_diagnosis: DataFrame,
                       fact_medication: DataFrame, fact_lab_result: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rule-based risk score (0-100) and band, one row per row of ``patients``.

    Visit, medication and lab IDs are unique in their facts, so the
    features' distinct counts are plain counts.

    ``patients`` is the patient dimension (one row per version, as
    published) or its current rows (one per patient). Readmissions are the
    flags of the readmission mart; those of known patients do not depend on
    the unknown-patient sequence, so only known patients are ordered.
    """
    known = F.col("patient_id").isNotNull()
    since = F.date_sub(F.to_date(run_time(as_of)), RECENT_VISIT_DAYS)
    completed = fact_visit.where(known & (F.col("visit_status") == "COMPLETED"))
    visits = completed.groupBy("patient_id").agg(
        F.count("visit_id").alias("total_visits"),
        F.count(F.when(F.col("appointment_date") >= since, F.col("visit_id"))).alias("visits_last_30_days"))
    readmitted = (readmission_analytics(fact_visit, known_patients_only=True).where(F.col("is_readmission"))
                  .groupBy("patient_id").agg(F.count("visit_id").alias("readmissions_30_day")))
    meds = (fact_medication.where(known & (F.col("status") == "ACTIVE")).groupBy("patient_id")
            .agg(F.count("medication_id").alias("active_medications")))
    severe = (fact_diagnosis.where(known).groupBy("patient_id")
              .agg(F.max(F.when(F.col("severity") == "SEVERE", 1).otherwise(0)).alias("has_severe_diagnosis")))
    labs = (fact_lab_result.where(known & (F.col("result_status") == "ABNORMAL")).groupBy("patient_id")
            .agg(F.count("lab_id").alias("abnormal_labs")))
    out = patients.select("patient_id")
    for feature in (visits, readmitted, meds, severe, labs):
        out = out.join(feature, on="patient_id", how="left")
    f = {c: F.coalesce(F.col(c), F.lit(0)) for c in
         ("total_visits", "visits_last_30_days", "readmissions_30_day", "active_medications",
          "has_severe_diagnosis", "abnormal_labs")}
    points = (F.when(f["total_visits"] >= 5, 10).otherwise(0)
              + F.when(f["visits_last_30_days"] >= 3, 20).otherwise(0)
              + F.when(f["readmissions_30_day"] >= 2, 25).otherwise(0)
              + F.when(f["active_medications"] >= 3, 10).otherwise(0)
              + F.when(f["has_severe_diagnosis"] == 1, 20).otherwise(0)
              + F.when(f["abnormal_labs"] > 0, 15).otherwise(0)).cast("int")
    scored = out.select("patient_id", *[f[c].cast("int" if c == "has_severe_diagnosis" else "bigint").alias(c)
                                        for c in f], points.alias("risk_score"))
    return scored.select(
        "*", F.when(F.col("risk_score") >= 60, "HIGH").when(F.col("risk_score") >= 30, "MEDIUM")
        .otherwise("LOW").alias("risk_category"), run_time(as_of).alias("risk_calculated_at"))


def medication_adherence(fact_medication: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Share of each patient's medications still active (unknown patients share one row)."""
    active = F.col("status") == "ACTIVE"
    # medication_id is unique in the fact, so distinct counts are plain counts.
    agg = (fact_medication.where(F.col("start_date").isNotNull()).groupBy("patient_id").agg(
        F.count("medication_id").alias("total_medications"),
        F.count(F.when(active, F.col("medication_id"))).alias("active_medications"),
        F.count(F.when(~F.coalesce(active, F.lit(False)), F.col("medication_id")))
        .alias("inactive_medications")))
    return agg.select(
        "patient_id", "total_medications", "active_medications", "inactive_medications",
        rounded_ratio("active_medications", "total_medications", 100).alias("active_medication_rate"),
        F.when(F.col("active_medications") == F.col("total_medications"), "GOOD")
        .when(F.col("active_medications") > 0, "AT_RISK").otherwise("NO_ACTIVE_MEDICATIONS")
        .alias("adherence_category"), run_time(as_of).alias("calculated_at"))


def lab_trend_analytics(fact_lab_result: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each result against the patient's previous result of the same test.

    Values are parsed to whole numbers; a non-numeric value is NULL and is
    not skipped when looking back. The lookback is range-partitioned, so a
    long-stay patient's results are spread over many tasks.
    """
    rows = (fact_lab_result.where(F.col("test_date").isNotNull())
            .withColumn("numeric_result", whole_number_text("result_value"))
            .select("lab_id", "patient_id", "lab_category", "test_name", "result_value", "numeric_result",
                    "result_unit", "reference_range", "result_status", "lab_location", "test_date",
                    F.col("doctor_id").alias("ordering_doctor_id")))
    prev = previous_in_order(rows, ["patient_id", "test_name"], ["test_date", "lab_id"],
                             {"previous_result": "numeric_result"})
    change = F.try_subtract("numeric_result", "previous_result").try_cast("decimal(38,0)")
    trend = (F.when(F.col("previous_result").isNull(), "FIRST_RESULT")
             .when(F.col("numeric_result") > F.col("previous_result"), "INCREASED")
             .when(F.col("numeric_result") < F.col("previous_result"), "DECREASED").otherwise("NO_CHANGE"))
    return prev.select(
        "lab_id", "patient_id", "lab_category", "test_name", "result_value", "numeric_result", "result_unit",
        "reference_range", "result_status", "lab_location", "test_date", "ordering_doctor_id",
        "previous_result", change.alias("result_change"),
        rounded_ratio(change, F.abs(F.col("previous_result")), 100).alias("percent_change"),
        trend.alias("trend"), run_time(as_of).alias("calculated_at"))


def policy_coverage_gaps(stg_billing: DataFrame, dim_insurance_current: DataFrame) -> DataFrame:
    """Staged bills that no current policy of their patient covers on the billing date.

    A bill is covered when one of its patient's current policies has
    effective_date <= billing_date <= expiration_date (a missing bound
    leaves that side open). Bills without a date are not judged. reason is
    NO_POLICY when the patient has no current policy, else OUTSIDE_COVERAGE.
    The pairing is an equi-join on patient_id, so it fans out only by each
    patient's own policies.
    """
    bills = stg_billing.where(F.col("billing_id").isNotNull() & F.col("billing_date").isNotNull())
    pol = dim_insurance_current.where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id").alias("_p_id"), F.col("effective_date").alias("_from"),
        F.col("expiration_date").alias("_to"))
    covered = ((F.col("_from").isNull() | (F.col("_from") <= F.col("billing_date")))
               & (F.col("_to").isNull() | (F.col("billing_date") <= F.col("_to"))))
    paired = bills.join(pol, bills["patient_id"] == pol["_p_id"], "left")
    judged = paired.groupBy("billing_id", "patient_id", "billing_date", "amount", "billing_status").agg(
        F.count("_p_id").alias("current_policies"),
        F.max(F.when(F.col("_p_id").isNotNull(), covered.cast("int"))).alias("_covered"))
    return judged.where(F.coalesce(F.col("_covered"), F.lit(0)) == 0).select(
        "billing_id", "patient_id", "billing_date", "amount", "billing_status", "current_policies",
        F.when(F.col("current_policies") == 0, "NO_POLICY").otherwise("OUTSIDE_COVERAGE").alias("reason"))


# ---------------------------------------------------------------- small reports

def approx_unique_patients_monthly(fact_visit: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct patients per visit month, estimated with HyperLogLog++ (mergeable, no shuffle of IDs)."""
    return (fact_visit.withColumn("month_start", F.trunc("appointment_date", "month")).groupBy("month_start")
            .agg(F.approx_count_distinct("patient_id", relative_sd).cast("bigint").alias("approx_unique_patients")))


def visits_by_department(fact_visit: DataFrame) -> DataFrame:
    return (fact_visit.groupBy("department_name").agg(F.count("visit_id").alias("total_visits"))
            .orderBy(F.col("total_visits").desc()))


def bills_with_status(stg_billing: DataFrame, statuses=("PAID", "DENIED", "PENDING")) -> DataFrame:
    return stg_billing.where(F.col("billing_status").isin(*statuses)).select("billing_id", "billing_status", "amount")
