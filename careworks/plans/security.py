"""De-identified and access-restricted reads of the patient dimension.

Row filtering runs first, then column masking. These produce extracts for a
principal; the stored tables themselves must be protected by storage
permissions, since anyone who can read the files bypasses both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careworks.functions.masks import Principal
from careworks.operators.access import apply_masks, entitled_patients, filter_rows
from careworks.operators.anonymity import anonymous_groups

# Fewest people that birth date, gender and postal area may point to in published histories.
SMALLEST_GROUP = 10


def masked_patient_extract(dim_patient: DataFrame, principal: Principal) -> DataFrame:
    return apply_masks(dim_patient, principal)


def doctor_entitled_patients(access: DataFrame, fact_visit: DataFrame, user: str | None) -> DataFrame:
    return entitled_patients(access, fact_visit, user)


def row_filtered_patients(dim_patient: DataFrame, principal: Principal, access: DataFrame,
                          fact_visit: DataFrame) -> DataFrame:
    return filter_rows(dim_patient, principal, access, fact_visit)


def protected_patient_read(dim_patient: DataFrame, principal: Principal, access: DataFrame,
                           fact_visit: DataFrame) -> DataFrame:
    return apply_masks(filter_rows(dim_patient, principal, access, fact_visit), principal)


def doctor_patient_pairs(fact_visit: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` distinct doctor-patient pairs in ID order, to verify access mappings.

    A top-k: each partition keeps its own first ``limit`` pairs before the
    final merge.
    """
    pairs = fact_visit.where(F.col("doctor_id").isNotNull() & F.col("patient_id").isNotNull()).select(
        "doctor_id", "patient_id").distinct()
    return pairs.orderBy("doctor_id", "patient_id").limit(limit)


def research_records(dim_patient_current: DataFrame) -> DataFrame:
    """Medical histories with what could identify the patient: birth date, gender and the address's postal code."""
    postal = F.regexp_extract(F.coalesce("address", F.lit("")), r"([0-9]{5})\z", 1)
    return dim_patient_current.select("patient_id", "gender", F.col("date_of_birth").alias("birth"),
                                      F.nullif(postal, F.lit("")).alias("postal"), "medical_history")


def anonymous_records(records: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Research records that name groups of at least ``k`` patients instead of single birth dates and postal codes."""
    return anonymous_groups(records, "gender", ["birth", "postal"], k).select(
        "patient_id", "group_id", "birth_from", "birth_to", "postal_from", "postal_to", "gender", "medical_history")
