"""How patients, claims and lab extracts move through the warehouse over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careworks.session import work_dir
from careworks.sources.store import TableStore

SETTLED_STATUSES = ("PAID", "DENIED", "REJECTED")
OPEN_STATUSES = ("PENDING", "SUBMITTED")

# Staged table, key, date and detail of each kind of event on a patient's timeline.
TIMELINE_EVENTS = {
    "VISIT": ("visit", "visit_id", "appointment_date", "department"),
    "DIAGNOSIS": ("diagnosis", "diagnosis_id", "diagnosis_date", "icd10_code"),
    "MEDICATION": ("medication", "medication_id", "start_date", "medication_name"),
    "LAB_RESULT": ("lab_result", "lab_id", "test_date", "test_name"),
    "BILLING": ("billing", "billing_id", "billing_date", "service_type"),
}


def claim_settlement_time(billing_history: DataFrame) -> DataFrame:
    """Per bill: when it was first paid, denied or rejected, and whether it was open again afterwards.

    A bill has at most one version per load date, so the window that
    compares neighbouring versions stays small for every bill.
    """
    status, start = F.col("billing_status"), F.col("valid_from")
    versions = Window.partitionBy("billing_id").orderBy("valid_from")
    changed = (F.row_number().over(versions) > 1) & ~status.eqNullSafe(F.lag("billing_status").over(versions))
    settled_at = F.when(status.isin(*SETTLED_STATUSES), start)
    bills = billing_history.withColumn("changed", changed).groupBy("billing_id").agg(
        F.min(start).alias("first_seen_at"), F.min(settled_at).alias("settled_at"),
        F.min_by(status, settled_at).alias("settled_status"),
        F.max(F.when(status.isin(*OPEN_STATUSES), start)).alias("last_open_at"),
        F.count_if("changed").alias("status_changes"), F.max_by(status, start).alias("current_status"),
        F.max_by("amount", start).alias("amount"))
    return bills.select(
        "billing_id", "first_seen_at", "settled_at", "settled_status",
        F.datediff(F.to_date("settled_at"), F.to_date("first_seen_at")).alias("days_to_settle"),
        F.coalesce(F.col("last_open_at") > F.col("settled_at"), F.lit(False)).alias("reopened"),
        "status_changes", "current_status", "amount")


def patient_timeline(staged: dict[str, DataFrame], dim_patient_current: DataFrame) -> DataFrame:
    """Every dated event of each known patient, numbered in time order.

    Events are numbered within each day, after the number of events on
    earlier days. Days are counted first, so a patient with very many events
    is spread over as many tasks as there are days.

    Each kind of event is written before all are put together. Otherwise one
    task would stage its share of all five tables and hold their memory at once,
    and would do so again for the count of days.
    """
    store = TableStore(dim_patient_current.sparkSession, work_dir(dim_patient_current.sparkSession, "timeline"))
    for kind, (table, key, date, detail) in TIMELINE_EVENTS.items():
        store.write(staged[table].where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(
            "patient_id", F.col(date).alias("event_date"), F.lit(kind).alias("event_type"),
            F.col(key).alias("event_id"), F.col(detail).alias("detail")), kind.lower())
    events = reduce(DataFrame.unionByName, (store.read(kind.lower()) for kind in TIMELINE_EVENTS))
    events = events.join(dim_patient_current.select("patient_id").distinct(), "patient_id", "left_semi")
    by_day = Window.partitionBy("patient_id").orderBy("event_date")
    days = events.groupBy("patient_id", "event_date").agg(F.count("*").alias("n")).select(
        "patient_id", "event_date", F.lag("event_date").over(by_day).alias("previous_date"),
        (F.sum("n").over(by_day) - F.col("n")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("patient_id", "event_date").orderBy("event_type", "event_id"))
    return (events.withColumn("place", place).join(days, ["patient_id", "event_date"]).select(
        "patient_id", (F.col("earlier") + F.col("place")).alias("event_number"), "event_date", "event_type",
        "event_id", "detail",
        F.when(F.col("place") > 1, 0).otherwise(F.datediff("event_date", "previous_date")).alias("days_since_previous")))


def lab_landing_reconciliation(extract_rows: DataFrame, loads: DataFrame, lab_feed: DataFrame) -> DataFrame:
    """Per lab extract and test date: how many of its rows were loaded and how many reached staging.

    A load writes the first ``records_read`` lines of its file, or all.
    Staging keeps one row of every ID it was given, so an ID is staged if the
    feed or a loaded line has it.
    """
    by_file = loads.groupBy("file_path").agg(
        F.collect_list(F.coalesce("records_read", F.lit((1 << 63) - 1))).alias("limits"),
        F.max("loaded_at").alias("last_loaded_at"))
    times = F.size(F.filter("limits", lambda limit: limit >= F.col("line_number")))
    rows = extract_rows.join(by_file, "file_path", "left").withColumn(
        "times", F.when(F.col("limits").isNull(), 0).otherwise(times))
    staged = (lab_feed.select("lab_id").unionByName(rows.where("times > 0").select("lab_id"))
              .where("lab_id is not null").distinct().withColumn("is_staged", F.lit(True)))
    has_id = F.col("lab_id").isNotNull()
    return rows.join(staged, "lab_id", "left").groupBy("file_path", "test_date").agg(
        F.count("*").alias("extract_rows"), F.sum("times").alias("loaded_rows"),
        F.count_if(~has_id).alias("rows_without_id"), F.count_if("is_staged").alias("staged_rows"),
        F.count_if(has_id & F.col("is_staged").isNull()).alias("missing_rows"),
        F.max("last_loaded_at").alias("last_loaded_at"))
