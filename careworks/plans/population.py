"""What patients take and have, over their whole records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The day after the last one that medication coverage is measured on.
COVERAGE_END = "2026-01-01"
# Months at whose ends patients are counted, over so many days each.
WINDOW_MONTHS = ("2024-01-01", "2025-12-01")
WINDOW_DAYS = (30, 90, 365)
# A sketch has 2 to this power registers: a standard error of about 0.8%.
SKETCH_BITS = 14


def medication_coverage(medication_history: DataFrame, end: str = COVERAGE_END) -> DataFrame:
    """Per patient, the days before ``end`` covered by at least one active medication, and the longest gap.

    A version covers from its first day on (a medication's first version from
    its start date) to the day before the next version. Overlapping stretches
    count once: each one, in order of its start, adds what lies after the
    furthest end before it.
    """
    end = F.lit(end).cast("date")
    first = F.row_number().over(Window.partitionBy("medication_id").orderBy("valid_from")) == 1
    begin = F.when(first, F.col("start_date")).otherwise(F.greatest("start_date", F.to_date("valid_from")))
    stretches = (medication_history.withColumn("begin", begin)
                 .where("status = 'ACTIVE' AND start_date IS NOT NULL AND patient_id IS NOT NULL")
                 .select("patient_id", "begin", F.least(F.coalesce(F.to_date("valid_to"), end), end).alias("until"))
                 .where("begin < until").groupBy("patient_id", "begin").agg(F.max("until").alias("until")))
    earlier = Window.partitionBy("patient_id").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("until").over(earlier), F.col("begin"))
    patients = (stretches.withColumn("reached", reached).groupBy("patient_id").agg(
        F.min("begin").alias("first_covered_date"), F.max("until").alias("last"),
        F.sum(F.greatest(F.lit(0), F.datediff("until", F.greatest("begin", "reached")))).alias("days_covered"),
        F.max(F.datediff("begin", "reached")).alias("gap")))
    observed = F.datediff(end, "first_covered_date").cast("bigint")
    return patients.select(
        "patient_id", "first_covered_date", "days_covered", observed.alias("days_observed"),
        (F.col("days_covered") / observed * 100).alias("covered_rate"),
        F.greatest(F.lit(0), "gap", F.datediff(end, "last")).cast("bigint").alias("longest_gap"))


def diagnosis_pairs(stg_diagnosis: DataFrame) -> DataFrame:
    """Pairs of diagnosis categories that patients have together, and how much more often than by chance.

    Patients with the same categories are counted first, so pairs are formed
    once for each combination and not for each patient.
    """
    category = F.regexp_extract(F.upper(F.trim("icd10_code")), r"^([A-Z][0-9][A-Z0-9])", 1)
    combinations = (stg_diagnosis.where("diagnosis_id IS NOT NULL AND patient_id IS NOT NULL")
                    .withColumn("category", category).where("category != ''")
                    .groupBy("patient_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
                    .groupBy("categories").agg(F.count("*").alias("n")))
    each = combinations.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    pairs = (combinations.select("categories", F.explode("categories").alias("category_a"), "n")
             .select("category_a", F.explode(F.filter("categories", lambda c: c > F.col("category_a"))).alias("category_b"), "n")
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("patients_both")))
    total = combinations.agg(F.sum("n")).scalar()
    lift = F.col("patients_both") * F.col("all_patients").cast("double") / (F.col("patients_a") * F.col("patients_b"))
    return (pairs.join(each.select(F.col("category").alias("category_a"), F.col("n").alias("patients_a")), "category_a")
            .join(each.select(F.col("category").alias("category_b"), F.col("n").alias("patients_b")), "category_b")
            .withColumn("all_patients", total)
            .select("category_a", "category_b", "patients_both", "patients_a", "patients_b", "all_patients",
                    lift.alias("lift")))


def daily_patient_sketches(fact_visit: DataFrame) -> DataFrame:
    """(department_name, day, patients): who was seen, as sketches of some kilobytes that can be merged."""
    return (fact_visit.where("appointment_date IS NOT NULL").groupBy("department_name", F.col("appointment_date").alias("day"))
            .agg(F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients")))


def rolling_unique_patients(daily: DataFrame) -> DataFrame:
    """Estimated distinct patients of the days up to each month's end, per department and overall.

    Only the daily sketches are read. Each day is merged into every window that it lies in.
    """
    first, last = (F.lit(month).cast("date") for month in WINDOW_MONTHS)

    def windows(days: int):
        furthest = F.date_add("day", days - 1)
        months = F.sequence(F.trunc("day", "month"), F.trunc(furthest, "month"), F.expr("INTERVAL 1 MONTH"))
        inside = F.filter(months, lambda m: m.between(first, last) & F.last_day(m).between(F.col("day"), furthest))
        return F.transform(inside, lambda m: F.struct(F.last_day(m).alias("month_end"), F.lit(days).alias("window_days")))

    placed = daily.select("department_name", "patients", F.explode(F.concat(*map(windows, WINDOW_DAYS))).alias("window"))
    merged = (placed.groupBy("window", "department_name").agg(F.hll_union_agg("patients").alias("patients"))
              .withColumn("all_departments", F.lit(False)))
    overall = (merged.groupBy("window").agg(F.hll_union_agg("patients").alias("patients"))
               .withColumns({"all_departments": F.lit(True), "department_name": F.lit(None).cast("string")}))
    return merged.unionByName(overall).select(
        "window.month_end", "window.window_days", "all_departments", "department_name",
        F.hll_sketch_estimate("patients").alias("approx_unique_patients"))
