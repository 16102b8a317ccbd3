"""Bills against the policies and the books as they stood at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careworks.plans.journeys import OPEN_STATUSES

# First and last month whose end the aging report covers.
AGING_MONTHS = ("2024-01-01", "2025-12-01")


def billing_policy_in_force(billing_history: DataFrame, insurance_history: DataFrame) -> DataFrame:
    """Each bill version with the policy that covered its billing date, as known when the version was loaded.

    Of several such policies, one with the bill's insurance number comes
    first, then the latest effective date, then the smallest ID. A bill
    without any keeps NULL policy columns, so amounts add up to those of the
    billing history.

    The versions of a patient's policies meet each bill as one list. A bill is
    thus one row throughout, however many bills and versions a patient has.
    """
    policies = insurance_history.where(
        "patient_id IS NOT NULL AND effective_date IS NOT NULL AND expiration_date IS NOT NULL")
    policies = policies.groupBy("patient_id").agg(F.collect_list(F.struct(
        "insurance_number", "effective_date", "expiration_date", "insurance_id", "valid_from", "valid_to", "plan_name",
        "coverage_amount")).alias("policies"))

    def in_force(policy):
        known = (policy.valid_from <= F.col("valid_from")) & (policy.valid_to.isNull() | (policy.valid_to > F.col("valid_from")))
        return known & F.col("billing_date").between(policy.effective_date, policy.expiration_date)

    def ranked(policy):
        other_number = ~F.coalesce(policy.insurance_number == F.col("insurance_number"), F.lit(False))
        return F.struct(other_number.alias("other_number"), (-F.unix_date(policy.effective_date)).alias("age"),
                        policy.insurance_id.alias("insurance_id"), policy.valid_from.alias("policy_valid_from"),
                        policy.plan_name.alias("plan_name"), policy.coverage_amount.alias("coverage_amount"))

    best = F.array_min(F.transform(F.filter("policies", in_force), ranked))
    return (billing_history.join(policies, "patient_id", "left").withColumn("policy", best)
            .select("billing_id", "valid_from", "valid_to", "patient_id", "billing_date", "billing_status", "amount",
                    "policy.insurance_id", "policy.policy_valid_from", "policy.plan_name", "policy.coverage_amount"))


def receivables_aging(billing_history: DataFrame) -> DataFrame:
    """Outstanding bills and money at each month's end by age, as the books stood at the midnight that ends it.

    Later loads change nothing in a month's rows. Each open version is
    counted at the month ends that lie within its validity.
    """
    first, last = (F.lit(month).cast("date") for month in AGING_MONTHS)
    # A version counts at month ends after it was loaded, up to the one that its successor comes at or after.
    start = F.greatest(first, F.trunc(F.to_date("valid_from"), "month"))
    midnight = F.add_months("month", 1).cast("timestamp_ntz")
    months = (billing_history.where(F.col("billing_status").isin(*OPEN_STATUSES) & (start <= last))
              .withColumn("month", F.explode(F.sequence(start, F.least(last, F.greatest(start, F.coalesce(
                  F.trunc(F.to_date("valid_to"), "month"), last))), F.expr("INTERVAL 1 MONTH"))))
              .where((F.col("valid_from") < midnight) & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight))))
    month_end = F.last_day("month")
    age = F.datediff(month_end, "billing_date")
    group = (F.when(age.isNull(), "UNDATED").when(age < 0, "FUTURE").when(age <= 30, "0-30").when(age <= 60, "31-60")
             .when(age <= 90, "61-90").otherwise("OVER_90"))
    return months.groupBy(month_end.alias("month_end"), group.alias("age_group")).agg(
        F.count("*").alias("outstanding_bills"),
        F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(28,2)").alias("outstanding_amount"))
