"""One job per published table or report: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the raw feeds as ``<feed>.parquet``. Every
job plans from the feeds through the layers it needs, with the run time
fixed at ``AS_OF``; a production deployment instead runs
``refresh_warehouse`` and serves marts from the stored silver layer.
Jobs that must write (incremental staging, landing loads, streams, the
full refresh) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careworks import AS_OF
from careworks.functions.cleanse import clean_severity, standardize_billing_status
from careworks.functions.masks import ANALYST, DOCTOR, Principal
from careworks.operators.history import state_at, version_timeline
from careworks.plans import checks, claims, journeys, marts, measurements, population, security
from careworks.plans.nightly import nightly_refresh as refresh_by_night
from careworks.plans.pipeline import checked_refresh as refresh_with_checks, refresh
from careworks.plans.prediction import learn_returns, score_returns, visit_features
from careworks.plans.snapshots import HISTORY_ENTITIES, add_to_source_history
from careworks.plans.staging import BILLING, ENTITIES, VISIT, stage
from careworks.plans.warehouse import Warehouse
from careworks.session import work_dir
from careworks.sources.feeds import read_table, table_path
from careworks.sources.landing import LandingLoader, landing_file_listing as route_landing_files, parse_lab_files, route
from careworks.sources.schemas import TABLES, VISIT as VISIT_SCHEMA
from careworks.sources.store import TableStore
from careworks.streaming.follow_ups import missed_follow_ups as follow_up_alerts
from careworks.streaming.ingest import ingest_to_bronze, read_bronze, start_ingest
from careworks.streaming.refresh import refresh_from_stream, start_refresh

# Time at which patient records are reconstructed by ``patient_state_as_of``.
STATE_TIME = "2025-06-30 12:00:00"
# Cut-off of the first run of the two-run billing staging example.
FIRST_RUN_TIME = "2025-07-01 00:00:00"
# Load times that part the feeds into the portions which ``source_time_history`` takes, newest loads in the middle.
PORTIONS = ("2024-01-03", "2025-03-01")
# Column of each history entity that tells its status; patients have none.
STATUS_COLUMNS = {"visit": "visit_status", "billing": "billing_status", "medication": "status", "insurance": "status"}
# Readmission prediction learns from visits before the first date and scores those from the second on.
LEARN_BEFORE, SCORE_FROM = "2025-06-01", "2025-07-01"


def _wh(spark: SparkSession, root: str, store: str | None = None) -> Warehouse:
    """Layers planned from the feeds, or read from a store that ``refresh_warehouse`` wrote."""
    if store is not None:
        return Warehouse.from_store(spark, root, store, AS_OF)
    return Warehouse(spark, root, AS_OF)


def published(job):
    """Write the job's table under its name and return the written table.

    With ``store`` the job serves what a refresh has stored there, and
    nothing is written.
    """
    @wraps(job)
    def run(spark, root, *args, **options):
        table = job(spark, root, *args, **options)
        if args or options.get("store") is not None:
            return table
        target = TableStore(spark, work_dir(spark, "published"))
        target.write(table, job.__name__)
        return target.read(job.__name__)
    return run


# ---------------------------------------------------------------- staging

@published
def stg_patient(spark, root, store=None):
    """Cleaned patients, newest row per patient_id (full refresh)."""
    return _wh(spark, root, store).stg("patient")


@published
def stg_visit(spark, root, store=None):
    """Cleaned visits, newest row per visit_id (full refresh)."""
    return _wh(spark, root, store).stg("visit")


@published
def stg_diagnosis(spark, root, store=None):
    """Cleaned diagnoses, newest row per diagnosis_id (full refresh)."""
    return _wh(spark, root, store).stg("diagnosis")


@published
def stg_medication(spark, root, store=None):
    """Cleaned medications, newest row per medication_id; the prescriber ID is kept as is."""
    return _wh(spark, root, store).stg("medication")


@published
def stg_lab_result(spark, root, store=None):
    """Cleaned lab results, newest row per lab_id; unit is published as result_unit."""
    return _wh(spark, root, store).stg("lab_result")


@published
def stg_billing(spark, root, store=None):
    """Cleaned bills, newest row per billing_id; blank policy and claim numbers become NULL."""
    return _wh(spark, root, store).stg("billing")


@published
def stg_insurance(spark, root, store=None):
    """Cleaned policies, newest row per insurance_id; coverage rounded to whole units."""
    return _wh(spark, root, store).stg("insurance")


def stg_billing_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stage bills in two runs: a first load, then an incremental run after its mark."""
    store = TableStore(spark, work_dir(spark, "stg_billing_incremental"))
    bronze = read_table(spark, root, "billing_feed")
    cutoff = F.lit(FIRST_RUN_TIME).cast("timestamp_ntz")
    first = bronze.where(F.col("ingestion_timestamp").isNull() | (F.col("ingestion_timestamp") < cutoff))
    store.write(stage(BILLING, first, FIRST_RUN_TIME), "stg_billing")
    store.write(stage(BILLING, bronze, AS_OF, target=store.read("stg_billing")), "stg_billing")
    return store.read("stg_billing")


# ---------------------------------------------------------------- history

@published
def patient_snapshot(spark, root, store=None):
    """Type-2 history of patients: one version per key and load date with its validity."""
    return _wh(spark, root, store).history("patient")


@published
def insurance_snapshot(spark, root, store=None):
    """Type-2 history of policies."""
    return _wh(spark, root, store).history("insurance")


@published
def billing_snapshot(spark, root, store=None):
    """Type-2 history of bills (status changes over time)."""
    return _wh(spark, root, store).history("billing")


@published
def visit_snapshot(spark, root, store=None):
    """Type-2 history of visits."""
    return _wh(spark, root, store).history("visit")


@published
def medication_snapshot(spark, root, store=None):
    """Type-2 history of medications."""
    return _wh(spark, root, store).history("medication")


def patient_state_as_of(spark: SparkSession, root: str, store: str | None = None,
                        t: str = STATE_TIME) -> DataFrame:
    """Each patient's record as it stood at time ``t``, from patient history."""
    history = _wh(spark, root, store).history("patient")
    columns = ["patient_id", "first_name", "last_name", "date_of_birth", "gender", "ssn", "email", "phone",
               "address", "insurance_number", "insurance_company", "medical_history", "valid_from", "valid_to"]
    return state_at(history, t).select(*columns)


def audited_policy(spark: SparkSession, root: str) -> str | None:
    """The policy shown by the version timeline: the smallest insurance_id
    loaded on more than one date (else the smallest one)."""
    policies = read_table(spark, root, "policy_feed").where(
        F.col("insurance_id").isNotNull() & F.col("ingestion_timestamp").isNotNull())
    row = (policies.groupBy("insurance_id")
           .agg(F.count_distinct(F.to_date("ingestion_timestamp")).alias("dates"))
           .agg(F.min(F.when(F.col("dates") > 1, F.col("insurance_id"))).alias("multi"),
                F.min("insurance_id").alias("any")).first())
    return row["multi"] if row["multi"] is not None else row["any"]


def insurance_version_timeline(spark: SparkSession, root: str, store: str | None = None,
                               insurance_id: str | None = None) -> DataFrame:
    """One policy's versions in time order, to audit how it changed."""
    insurance_id = insurance_id if insurance_id is not None else audited_policy(spark, root)
    history = _wh(spark, root, store).history("insurance")
    return version_timeline(history, "insurance_id", insurance_id,
                            ["insurance_id", "plan_name", "status", "coverage_amount", "valid_from", "valid_to"])


# ---------------------------------------------------------------- dimensions

@published
def dim_patient(spark, root, store=None):
    """Patient dimension: every version with a surrogate key and validity columns."""
    return _wh(spark, root, store).dim_patient


def dim_patient_current(spark, root, store=None):
    """Open patient versions, one per patient, without the SSN."""
    return _wh(spark, root, store).dim_patient_current


def dim_patient_history(spark, root, store=None):
    """Expired patient versions only, without the SSN."""
    return _wh(spark, root, store).dim_patient_history


@published
def dim_insurance(spark, root, store=None):
    """Insurance dimension: every policy version with a surrogate key and validity columns."""
    return _wh(spark, root, store).dim_insurance


def dim_insurance_current(spark, root, store=None):
    """Open policy versions, whatever the policy's own status or dates."""
    return _wh(spark, root, store).dim_insurance_current


def dim_insurance_history(spark, root, store=None):
    """Expired policy versions only."""
    return _wh(spark, root, store).dim_insurance_history


@published
def dim_doctor(spark, root, store=None):
    """Doctors seen in visits, diagnoses or lab orders (IDs as stored), with surrogate keys."""
    return _wh(spark, root, store).dim_doctor


@published
def dim_department(spark, root, store=None):
    """Distinct cleaned department names, with surrogate keys."""
    return _wh(spark, root, store).dim_department


# ---------------------------------------------------------------- facts

@published
def fact_visit(spark, root, store=None):
    """One row per staged visit with patient, doctor, department and date keys."""
    return _wh(spark, root, store).fact_visit


@published
def fact_diagnosis(spark, root, store=None):
    """One row per staged diagnosis with patient, doctor and date keys."""
    return _wh(spark, root, store).fact_diagnosis


@published
def fact_medication(spark, root, store=None):
    """One row per staged medication; prescribers outside the doctor dimension get NULL keys."""
    return _wh(spark, root, store).fact_medication


@published
def fact_lab_result(spark, root, store=None):
    """One row per staged lab result with patient, ordering doctor and date keys."""
    return _wh(spark, root, store).fact_lab_result


@published
def fact_billing(spark, root, store=None):
    """One row per staged bill and current policy of its patient (policies multiply rows)."""
    return _wh(spark, root, store).fact_billing


@published
def fact_billing_history(spark, root, store=None):
    """Every bill version paired with each current policy of its patient."""
    return _wh(spark, root, store).fact_billing_history


@published
def fact_billing_current(spark, root, store=None):
    """Open bill versions paired with current policies a second time (n policies give n*n rows)."""
    return _wh(spark, root, store).fact_billing_current


@published
def fact_medication_history(spark, root, store=None):
    """Bill versions under the medication-history name, kept for compatibility."""
    return _wh(spark, root, store).fact_medication_history


@published
def fact_medication_versions(spark, root, store=None):
    """Every medication version with keys and validity columns."""
    return _wh(spark, root, store).fact_medication_versions


@published
def fact_billing_one_policy(spark, root, store=None):
    """One row per staged bill with at most one current policy, so revenue is not multiplied."""
    return _wh(spark, root, store).fact_billing_one_policy


# ---------------------------------------------------------------- marts

@published
def patient_360(spark, root, store=None):
    """Each current patient with each current policy and lifetime activity totals."""
    wh = _wh(spark, root, store)
    return marts.patient_360(wh.dim_patient_current, wh.dim_insurance_current, wh.fact_visit, wh.fact_diagnosis,
                             wh.fact_medication, wh.fact_lab_result, wh.fact_billing, AS_OF)


@published
def patient_health_summary(spark, root, store=None):
    """Clinical totals per current patient."""
    wh = _wh(spark, root, store)
    return marts.patient_health_summary(wh.dim_patient_current, wh.fact_visit, wh.fact_diagnosis,
                                        wh.fact_medication, wh.fact_lab_result, AS_OF)


@published
def revenue_analytics(spark, root, store=None):
    """Billing revenue by calendar month, split by exact status."""
    wh = _wh(spark, root, store)
    return marts.revenue_analytics(wh.fact_billing, wh.dim_date, AS_OF)


def revenue_analytics_one_policy(spark, root, store=None):
    """Monthly revenue with each current bill counted once, whatever its patient's number of policies."""
    wh = _wh(spark, root, store)
    return marts.revenue_analytics(wh.fact_billing_one_policy, wh.dim_date, AS_OF)


@published
def claims_analytics(spark, root, store=None):
    """Every bill version enriched with patient, policy and calendar, amount split by outcome."""
    wh = _wh(spark, root, store)
    return marts.claims_analytics(wh.fact_billing_history, wh.dim_patient_current, wh.dim_insurance_current,
                                  wh.dim_date, AS_OF)


@published
def doctors_performance(spark, root, store=None):
    """Daily workload, diagnoses and billed amounts per doctor."""
    wh = _wh(spark, root, store)
    return marts.doctors_performance(wh.fact_visit, wh.fact_diagnosis, wh.fact_billing_history, wh.dim_doctor,
                                     wh.dim_date, AS_OF)


@published
def department_performance(spark, root, store=None):
    """Daily visits, diagnoses and billing per department."""
    wh = _wh(spark, root, store)
    return marts.department_performance(wh.fact_visit, wh.fact_diagnosis, wh.fact_billing_history, wh.dim_date,
                                        AS_OF)


@published
def executive_dashboard(spark, root, store=None):
    """Visits and revenue per visit month, in month order."""
    wh = _wh(spark, root, store)
    return marts.executive_dashboard(wh.fact_visit, wh.fact_billing_current)


@published
def readmission_analytics(spark, root, store=None):
    """Visits within 30 days of the same patient's previous visit (unknown patients share one sequence)."""
    return marts.readmission_analytics(_wh(spark, root, store).fact_visit)


def readmission_known_patients(spark, root, store=None):
    """Readmission flags over known patients only."""
    return marts.readmission_analytics(_wh(spark, root, store).fact_visit, known_patients_only=True)


@published
def patient_risk_score(spark, root, store=None):
    """Rule-based risk score and band, one row per patient version."""
    wh = _wh(spark, root, store)
    return marts.patient_risk_score(wh.dim_patient, wh.fact_visit, wh.fact_diagnosis, wh.fact_medication,
                                    wh.fact_lab_result, AS_OF)


def patient_risk_score_current(spark, root, store=None):
    """Rule-based risk score and band, one row per current patient."""
    wh = _wh(spark, root, store)
    return marts.patient_risk_score(wh.dim_patient_current, wh.fact_visit, wh.fact_diagnosis, wh.fact_medication,
                                    wh.fact_lab_result, AS_OF)


@published
def medication_adherence(spark, root, store=None):
    """Share of each patient's medications still active."""
    return marts.medication_adherence(_wh(spark, root, store).fact_medication, AS_OF)


@published
def lab_trend_analytics(spark, root, store=None):
    """Each lab result against the patient's previous result of the same test."""
    return marts.lab_trend_analytics(_wh(spark, root, store).fact_lab_result, AS_OF)


def doctors_performance_deduped(spark, root, store=None):
    """Doctor daily billing with each current bill counted once per doctor and day."""
    wh = _wh(spark, root, store)
    return marts.doctors_performance_deduped(wh.fact_visit, wh.fact_billing_one_policy, wh.dim_doctor, wh.dim_date)


def claims_current_only(spark, root, store=None):
    """Claim outcome per current bill, once each, with insured or self-pay."""
    wh = _wh(spark, root, store)
    return marts.claims_current_only(wh.stg("billing"), wh.dim_patient_current, wh.dim_insurance_current)


def policy_coverage_gaps(spark, root, store=None):
    """Current bills that no current policy of the patient covers on the billing date."""
    wh = _wh(spark, root, store)
    return marts.policy_coverage_gaps(wh.stg("billing"), wh.dim_insurance_current)


def approx_unique_patients_monthly(spark, root, store=None):
    """Estimated distinct patients per visit month (HyperLogLog++, about 1% error)."""
    return marts.approx_unique_patients_monthly(_wh(spark, root, store).fact_visit)


def visits_by_department(spark, root, store=None):
    """Distinct visits per department, largest first."""
    return marts.visits_by_department(_wh(spark, root, store).fact_visit)


def bills_with_status(spark, root, store=None):
    """Staged bills whose status is PAID, DENIED or PENDING."""
    return marts.bills_with_status(_wh(spark, root, store).stg("billing"))


def billing_status_standardized(spark, root, store=None):
    """Staged bill statuses mapped onto PAID, PENDING, DENIED, CANCELLED or UNKNOWN."""
    return _wh(spark, root, store).stg("billing").select(
        "billing_id", "billing_status", standardize_billing_status("billing_status").alias("standardized_status"))


def diagnosis_severity_standardized(spark, root, store=None):
    """Staged severities with missing values as UNKNOWN."""
    return _wh(spark, root, store).stg("diagnosis").select(
        "diagnosis_id", "severity", clean_severity("severity").alias("standardized_severity"))


# ---------------------------------------------------------------- quality

def quality_test_report(spark, root, store=None):
    """The 48 declared data tests, freshness and manual checks as PASS/FAIL lines."""
    return checks.quality_test_report(_wh(spark, root, store), AS_OF)


def not_null_violations(spark, root, store=None):
    """The nine declared not-null tests on staged tables."""
    return checks.not_null_violations(_wh(spark, root, store))


def unique_violations(spark, root, store=None):
    """The three declared uniqueness tests on staged keys, listing repeated values."""
    return checks.unique_violations(_wh(spark, root, store))


def accepted_values_violations(spark, root, store=None):
    """Staged diagnosis severities outside the accepted values."""
    return checks.accepted_values_violations(_wh(spark, root, store))


def freshness_report(spark, root, store=None):
    """Each feed's newest load time graded against 24- and 48-hour limits."""
    return checks.freshness_report(_wh(spark, root, store), AS_OF)


def row_count_report(spark, root, store=None):
    """Row counts of the seven raw feeds."""
    return checks.row_count_report(_wh(spark, root, store))


def null_profile(spark, root, store=None):
    """NULL counts of key patient feed columns, in one pass."""
    return checks.null_profile(_wh(spark, root, store))


def duplicate_key_report(spark, root, store=None):
    """Patient and visit IDs seen more than once in the raw feeds."""
    return checks.duplicate_key_report(_wh(spark, root, store))


def orphan_report(spark, root, store=None):
    """Raw visits whose patient is missing from the raw patient feed."""
    return checks.orphan_report(_wh(spark, root, store))


def future_dated_rows(spark, root, store=None):
    """Raw births, bills and lab tests dated after the check time."""
    return checks.future_dated_rows(_wh(spark, root, store), AS_OF)


def inverted_policy_ranges(spark, root, store=None):
    """Raw policies that expire before they take effect."""
    return checks.inverted_policy_ranges(_wh(spark, root, store))


def status_frequency(spark, root, store=None):
    """Raw status values and their counts per feed, most frequent first."""
    return checks.status_frequency(_wh(spark, root, store))


def layer_count_comparison(spark, root, store=None):
    """Row counts of raw patients, staged patients and the visit fact."""
    return checks.layer_count_comparison(_wh(spark, root, store))


def mart_reconciliation(spark, root, store=None):
    """Department visit totals in the department mart against visit rows in the fact."""
    return checks.mart_reconciliation(department_performance(spark, root, store), _wh(spark, root, store).fact_visit)


# ---------------------------------------------------------------- security

def sample_doctor_login(spark: SparkSession, root: str) -> str | None:
    """A login used to demonstrate row filtering: the first active mapping's
    user name, upper-cased to show that logins match ignoring case."""
    row = (read_table(spark, root, "doctor_access").where(F.col("access_active"))
           .agg(F.min(F.lower("user_name")).alias("u")).first())
    return row["u"].upper() if row and row["u"] is not None else None


@published
def masked_patient_extract(spark, root, store=None, roles=(ANALYST,)):
    """The patient dimension de-identified for a principal's roles (an analyst by default)."""
    return security.masked_patient_extract(_wh(spark, root, store).dim_patient, Principal.of(None, *roles))


def doctor_entitled_patients(spark, root, store=None, user: str | None = None):
    """Doctor-patient pairs a login may see through its active doctor mapping and visits."""
    wh = _wh(spark, root, store)
    user = user if user is not None else sample_doctor_login(spark, root)
    return security.doctor_entitled_patients(wh.feed("doctor_access"), wh.fact_visit, user)


def row_filtered_patients(spark, root, store=None, user: str | None = None, roles=(DOCTOR,)):
    """The patient dimension restricted to the rows a principal may see."""
    wh = _wh(spark, root, store)
    user = user if user is not None else sample_doctor_login(spark, root)
    return security.row_filtered_patients(wh.dim_patient, Principal.of(user, *roles), wh.feed("doctor_access"),
                                          wh.fact_visit)


def protected_patient_read(spark, root, store=None, user: str | None = None, roles=(DOCTOR,)):
    """A principal's read of patient data: rows filtered first, then columns masked."""
    wh = _wh(spark, root, store)
    user = user if user is not None else sample_doctor_login(spark, root)
    return security.protected_patient_read(wh.dim_patient, Principal.of(user, *roles), wh.feed("doctor_access"),
                                           wh.fact_visit)


def doctor_patient_pairs_top100(spark, root, store=None):
    """The first 100 doctor-patient pairs in ID order, to verify access mappings."""
    return security.doctor_patient_pairs(_wh(spark, root, store).fact_visit, 100)


# ---------------------------------------------------------------- landing and streams

def landing_file_listing(spark, root, store=None):
    """Landing files routed to the feed whose name pattern they match."""
    return route_landing_files(read_table(spark, root, "landing_files"))


def ingest_lab_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Load lab extracts into a fresh bronze table (twice, to show reloads add nothing)."""
    store = TableStore(spark, work_dir(spark, "landing"))
    loader = LandingLoader(store, AS_OF)
    landing = read_table(spark, root, "landing_files")
    loader.load_lab_files(landing)
    loader.load_lab_files(landing)
    bronze = store.read_all("bronze_lab_result")
    columns = ["lab_id", "patient_id", "lab_category", "test_name", "result_value", "unit", "reference_range",
               "result_status", "lab_location", "test_date", "ordering_doctor_id", "file_path", "line_number"]
    if bronze is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns[:9]) +
                                     ", test_date date, ordering_doctor_id string, file_path string, line_number int")
    return bronze.select(*columns)


def ingest_diagnosis_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Load diagnosis extracts into a fresh bronze table (twice, to show reloads add nothing)."""
    store = TableStore(spark, work_dir(spark, "landing"))
    loader = LandingLoader(store, AS_OF)
    landing = read_table(spark, root, "landing_files")
    loader.load_diagnosis_files(landing)
    loader.load_diagnosis_files(landing)
    bronze = store.read_all("bronze_diagnosis")
    columns = ["diagnosis_id", "patient_id", "visit_id", "icd10_code", "diagnosis_name", "severity",
               "diagnosis_date", "doctor_id", "file_path", "element_index"]
    if bronze is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns[:6]) +
                                     ", diagnosis_date date, doctor_id string, file_path string, element_index int")
    return bronze.select(*columns)


def landing_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per routed landing file: records loaded, quarantined, and whether the file was rejected."""
    from careworks.sources.landing import load_report
    return load_report(read_table(spark, root, "landing_files"))


def stream_ingest_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stream the visit feed's files into bronze (then restart once, adding nothing)."""
    base = work_dir(spark, "stream_ingest")
    sink, checkpoint = f"{base}/bronze_visit", f"{base}/_checkpoint"
    feed = table_path(root, "visit_feed")
    ingest_to_bronze(spark, feed, VISIT_SCHEMA, sink, checkpoint)
    bronze = ingest_to_bronze(spark, feed, VISIT_SCHEMA, sink, checkpoint)
    return bronze.drop("ingestion_date")


def stream_refresh_staging(spark: SparkSession, root: str) -> DataFrame:
    """Keep staged visits current from the streamed visit feed."""
    base = work_dir(spark, "stream_refresh")
    store = TableStore(spark, f"{base}/tables")
    return refresh_from_stream(spark, table_path(root, "visit_feed"), VISIT_SCHEMA, VISIT, store,
                               f"{base}/_checkpoint")


def stream_refresh_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Stream patients, visits, medications, bills and policies to bronze and staging; one row per staged key."""
    base = work_dir(spark, "stream_feeds")
    store = TableStore(spark, f"{base}/tables")
    streams, found = [], []
    for name in HISTORY_ENTITIES:  # all streams run side by side
        entity = ENTITIES[name]
        feed, schema = table_path(root, entity.feed), TABLES[entity.feed]
        streams += [start_ingest(spark, feed, schema, f"{base}/bronze_{name}", f"{base}/_bronze_{name}"),
                    start_refresh(spark, feed, schema, entity, store, f"{base}/_staging_{name}")]
    for stream in streams:
        stream.awaitTermination()
    for name in HISTORY_ENTITIES:
        entity = ENTITIES[name]
        bronze = read_bronze(spark, f"{base}/bronze_{name}", TABLES[entity.feed])
        staged = store.read(f"stg_{name}")
        status = STATUS_COLUMNS.get(name)
        counts = bronze.groupBy(entity.key).agg(F.count("*").alias("bronze_rows"))
        found.append(staged.join(counts, entity.key).select(
            F.lit(name.upper()).alias("feed"), F.col(entity.key).alias("record_id"), "patient_id" if name != "patient"
            else F.col(entity.key).alias("patient_id"), (F.col(status) if status else F.lit(None).cast("string"))
            .alias("status"), "sequence", "ingestion_timestamp", "bronze_rows"))
    return reduce(DataFrame.unionByName, found)


@published
def claim_settlement_time(spark, root, store=None):
    """How long each bill took to be paid or denied, and whether it was reopened."""
    return journeys.claim_settlement_time(_wh(spark, root, store).history("billing"))


@published
def billing_policy_in_force(spark, root, store=None):
    """Each bill version with the policy that covered its billing date, as known when the version was loaded."""
    wh = _wh(spark, root, store)
    return claims.billing_policy_in_force(wh.history("billing"), wh.history("insurance"))


@published
def receivables_aging(spark, root, store=None):
    """Outstanding bills at each month's end by age, as the books stood then."""
    return claims.receivables_aging(_wh(spark, root, store).history("billing"))


@published
def medication_coverage(spark, root, store=None):
    """Share of days per patient that an active medication covers, and the longest gap."""
    return population.medication_coverage(_wh(spark, root, store).history("medication"))


@published
def diagnosis_pairs(spark, root, store=None):
    """Diagnosis categories that occur in the same patients, and how much more often than by chance."""
    return population.diagnosis_pairs(_wh(spark, root, store).stg("diagnosis"))


def rolling_unique_patients(spark, root, store=None):
    """Estimated distinct patients over the last 30, 90 and 365 days, from stored daily summaries alone."""
    summaries = TableStore(spark, work_dir(spark, "rolling_unique_patients"))
    summaries.write(population.daily_patient_sketches(_wh(spark, root, store).fact_visit), "daily_patients")
    return population.rolling_unique_patients(summaries.read("daily_patients"))


def anonymous_patient_extract(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Medical histories for research, in groups of at least 10 patients alike in birth date, gender and postal area.

    The extract to publish has no patient IDs; the returned table has them and stays inside.
    """
    tables = TableStore(spark, work_dir(spark, "anonymous_patient_extract"))
    tables.write(security.research_records(_wh(spark, root, store).dim_patient_current), "research_records")
    tables.write(security.anonymous_records(tables.read("research_records")), "patient_groups")
    tables.write(tables.read("patient_groups").drop("patient_id"), "anonymous_extract")
    return tables.read("patient_groups")


def load_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Months of loads whose amounts or lab values are distributed differently from the month before."""
    summaries = TableStore(spark, work_dir(spark, "load_drift_report"))
    summaries.write(measurements.monthly_summaries(
        *(read_table(spark, root, feed) for feed in ("billing_feed", "policy_feed", "lab_feed"))), "monthly_values")
    return measurements.load_drift(summaries.read("monthly_values"))


@published
def lab_level_shifts(spark, root, store=None):
    """Where each patient's results of a lab test moved lastingly to another level."""
    return measurements.lab_level_shifts(_wh(spark, root, store).stg("lab_result"))


def source_time_history(spark: SparkSession, root: str) -> DataFrame:
    """Five histories by time of change at the source, built from loads that arrive out of order."""
    tables, found = TableStore(spark, work_dir(spark, "source_time_history")), []
    first, last = (F.lit(time).cast("timestamp_ntz") for time in PORTIONS)
    loaded = F.col("ingestion_timestamp")
    for name in HISTORY_ENTITIES:
        entity, table = ENTITIES[name], f"{name}_source_history"
        feed = read_table(spark, root, entity.feed)
        for portion in (loaded < first, loaded >= last, (loaded >= first) & (loaded < last)):
            history = tables.read(table) if tables.exists(table) else None
            tables.write(add_to_source_history(entity, history, feed.where(portion), AS_OF), table)
        status = F.col(STATUS_COLUMNS[name]) if name in STATUS_COLUMNS else F.lit(None).cast("string")
        found.append(tables.read(table).select(
            F.lit(name.upper()).alias("feed"), F.col(entity.key).alias("record_id"), "valid_from", "valid_to",
            F.col("patient_id"), status.alias("status"), "ingestion_timestamp", "arrived_late"))
    return reduce(DataFrame.unionByName, found)


def missed_follow_ups(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal lab results that no completed visit followed within 7 days, from the streamed lab and visit feeds."""
    base = work_dir(spark, "missed_follow_ups")
    return follow_up_alerts(spark, table_path(root, "lab_feed"), table_path(root, "visit_feed"),
                            TableStore(spark, f"{base}/tables"), f"{base}/_checkpoint", AS_OF)


@published
def patient_timeline(spark, root, store=None):
    """Each patient's visits, diagnoses, medications, lab results and bills in time order."""
    wh = _wh(spark, root, store)
    staged = {table: wh.stg(table) for table, *_ in journeys.TIMELINE_EVENTS.values()}
    return journeys.patient_timeline(staged, wh.dim_patient_current)


def lab_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each lab extract against loads and staged lab results, per test date."""
    landing = read_table(spark, root, "landing_files")
    rows, _ = parse_lab_files(landing.where(route(F.col("file_name")) == "LAB_RESULT"))
    loads = spark.read.parquet(table_path(root, "landing_loads"))
    return journeys.lab_landing_reconciliation(rows, loads, read_table(spark, root, "lab_feed"))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run every layer into a fresh store; one row per table written."""
    return refresh(spark, root, work_dir(spark, "warehouse"), AS_OF)


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, then its three latest nights one by one; what each changed in the five histories."""
    return refresh_by_night(spark, root, work_dir(spark, "nightly_warehouse"))


def checked_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh from the feeds alone with freshness and data tests in force; one row per mart."""
    return refresh_with_checks(spark, root, work_dir(spark, "checked_warehouse"), AS_OF, load_landing=False)


def readmission_prediction(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Probability that a patient returns within 30 days of each visit.

    The features and the learned model are saved side by side, so that later
    visits can be scored without learning again.
    """
    wh = _wh(spark, root, store)
    records = [wh.stg("diagnosis").select("patient_id", "diagnosis_date"),
               wh.stg("medication").select("patient_id", "start_date"),
               wh.stg("lab_result").select("patient_id", "test_date")]
    base = work_dir(spark, "readmission_prediction")
    tables = TableStore(spark, f"{base}/tables")
    tables.write(visit_features(wh.fact_visit, records), "visit_features")
    features = tables.read("visit_features")
    model = learn_returns(features, LEARN_BEFORE)
    if model is not None:
        model.save(f"{base}/model")
    return score_returns(features.where(F.col("appointment_date") >= F.lit(SCORE_FROM).cast("date")), model)
