"""Alerts for abnormal lab results without a timely follow-up visit, from two streams.

Abnormal results and completed visits arrive in one stream of events, each
micro-batch adding its own to a stored table. Then the alerts of the patients it
touched are worked out again from all their events: a visit that arrives
after an alert withdraws it, however late. So order, repeats and the cut of
micro-batches change nothing, which a stream join that forgets old rows after a
while could not promise. Everything is named after its micro-batch, so one
that is repeated after a failure leaves the tables as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careworks.functions.cleanse import clean_string
from careworks.sources.schemas import TABLES
from careworks.sources.store import TableStore
from careworks.streaming.ingest import file_or_folder

# Days within which a completed visit must follow an abnormal result.
FOLLOW_UP_DAYS = 7
EVENTS, ALERTS = "follow_up_events", "follow_up_alerts"


def events(lab: DataFrame, visit: DataFrame) -> DataFrame:
    """(patient_id, lab_id, event_date) of abnormal results and, without a lab_id, of completed visits."""
    results = lab.where((clean_string("result_status") == "ABNORMAL") & F.col("lab_id").isNotNull()).select(
        "patient_id", "lab_id", F.col("test_date").alias("event_date"))
    visits = visit.where(clean_string("visit_status") == "COMPLETED").select(
        "patient_id", F.lit(None).cast("string").alias("lab_id"), F.col("appointment_date").alias("event_date"))
    return results.unionByName(visits).where("patient_id IS NOT NULL AND event_date IS NOT NULL")


def alerts(found: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Results whose days for a follow-up ended before ``as_of`` without one.

    A patient's visits meet each result as one list of different dates, so a
    patient with very many results and visits makes no more rows than results.
    """
    visits = (found.where("lab_id IS NULL").groupBy("patient_id")
              .agg(F.collect_set("event_date").alias("visits")))
    last_day = F.date_add("test_date", FOLLOW_UP_DAYS)
    results = (found.where("lab_id IS NOT NULL").distinct().withColumnRenamed("event_date", "test_date")
               .where(last_day < F.lit(str(as_of)[:10]).cast("date")))
    in_time = F.exists("visits", lambda day: day.between(F.col("test_date"), last_day))
    return (results.join(visits, "patient_id", "left").where(~F.coalesce(in_time, F.lit(False)))
            .select("lab_id", "patient_id", "test_date",
                    F.array_min(F.filter("visits", lambda day: day > last_day)).alias("next_visit_date")))


def apply_events(store: TableStore, batch: DataFrame, batch_id: int, as_of: dt.datetime | str) -> None:
    """Store one micro-batch's events and bring the alerts of its patients up to date."""
    version = f"b{batch_id:012d}"
    if version in store.versions(ALERTS):
        return
    store.write(batch.distinct(), EVENTS, version=version)
    touched = store.read(EVENTS, version).select("patient_id").distinct()
    current = alerts(store.read_all(EVENTS).join(touched, "patient_id", "left_semi"), as_of)
    if store.exists(ALERTS):
        current = current.unionByName(store.read(ALERTS).join(touched, "patient_id", "left_anti"))
    store.write(current, ALERTS, version=version)


def missed_follow_ups(spark: SparkSession, lab_source: str, visit_source: str, store: TableStore, checkpoint_dir: str,
                      as_of: dt.datetime | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now in both feeds and return the current alerts."""
    def stream(source: str, feed: str) -> DataFrame:
        reader = spark.readStream.schema(TABLES[feed])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(file_or_folder(source))

    found = events(stream(lab_source, "lab_feed"), stream(visit_source, "visit_feed"))
    query = (found.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
             .foreachBatch(lambda batch, batch_id: apply_events(store, batch, batch_id, as_of)).start())
    query.awaitTermination()
    if store.exists(ALERTS):
        return store.read(ALERTS)
    return alerts(events(*(spark.createDataFrame([], TABLES[feed]) for feed in ("lab_feed", "visit_feed"))), as_of)
