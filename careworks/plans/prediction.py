"""Readmission prediction: how likely a patient is to return soon after a visit.

Visits and clinical records are first counted per patient and calendar day.
Everything that the estimate looks at is then a running count over a
patient's days, of which there are few however many records the patient has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days within which a next visit counts as a return, and over which recent activity is counted.
RETURN_DAYS, RECENT_DAYS = 30, 365
FEATURES = ["earlier_visits", "recent_visits", "days_since_visit", "recent_records"]


def visit_features(visits: DataFrame, records: list[DataFrame]) -> DataFrame:
    """Each dated visit of a known patient with its features and whether the patient returned.

    ``records`` are (patient_id, record_date) frames of other clinical
    records. Visits of one day follow each other by visit_id. Features count
    visits of earlier days and records up to the visit's own day; counts and
    days are on a log scale, and a first visit has the longest wait.
    """
    known = visits.select("visit_id", "patient_id", "appointment_date").dropna()
    by_day = (known.groupBy("patient_id", F.col("appointment_date").alias("date"))
              .agg(F.count("*").alias("visits"), F.max("visit_id").alias("last_visit")))
    counted = [r.toDF("patient_id", "date").dropna().groupBy("patient_id", "date").agg(F.count("*").alias("records"))
               for r in records]
    days = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted, by_day)
            .groupBy("patient_id", "date")
            .agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.max("last_visit").alias("last_visit"),
                 F.coalesce(F.sum("records") if records else F.lit(None), F.lit(0)).alias("records"))
            .withColumn("day", F.unix_date("date")))
    own = Window.partitionBy("patient_id").orderBy("day")
    before = own.rangeBetween(Window.unboundedPreceding, -1)
    since = F.col("day") - F.max(F.when(F.col("visits") > 0, F.col("day"))).over(before)
    described = days.select(
        F.col("patient_id").alias("_patient"), F.col("date").alias("_date"), "last_visit",
        F.log1p(F.coalesce(F.sum("visits").over(before), F.lit(0))).alias("earlier_visits"),
        F.log1p(F.coalesce(F.sum("visits").over(own.rangeBetween(-RECENT_DAYS, -1)), F.lit(0))).alias("recent_visits"),
        F.log1p(F.least(F.coalesce(since, F.lit(10 * RECENT_DAYS)), F.lit(10 * RECENT_DAYS))).alias("days_since_visit"),
        F.log1p(F.sum("records").over(own.rangeBetween(-RECENT_DAYS, 0))).alias("recent_records"),
        (F.coalesce(F.sum("visits").over(own.rangeBetween(1, RETURN_DAYS)), F.lit(0)) > 0).alias("returns_later"))
    same_day = (known["patient_id"] == described["_patient"]) & (known["appointment_date"] == described["_date"])
    return known.join(described, same_day).select(
        "visit_id", "patient_id", "appointment_date", *FEATURES,
        (F.col("returns_later") | (F.col("visit_id") < F.col("last_visit"))).alias("returned_within_30_days"))


def learn_returns(features: DataFrame, before: str) -> PipelineModel | None:
    """A logistic regression learned from visits dated before ``before``; None unless both outcomes occur.

    ``before`` must lie ``RETURN_DAYS`` behind the newest visits that may be known.
    """
    past = features.where(F.col("appointment_date") < F.lit(before).cast("date")).select(
        *FEATURES, F.col("returned_within_30_days").cast("double").alias("label"))
    seen = past.agg(F.min("label").alias("least"), F.max("label").alias("most")).first()
    if seen["least"] == seen["most"]:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(regParam=0.001, maxIter=50)]).fit(past)


def score_returns(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Visits with their readmission probability; without a model it is 0.5 for all."""
    if model is None:
        scored = features.withColumn("readmission_probability", F.lit(0.5))
    else:
        scored = model.transform(features).withColumn("readmission_probability",
                                                      vector_to_array("probability").getItem(1))
    return scored.select("visit_id", "patient_id", "appointment_date", "readmission_probability",
                         "returned_within_30_days")
