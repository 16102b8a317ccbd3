"""Row-level access and column masking for patient tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careworks.functions.masks import DOCTOR, PATIENT_MASKS, SECURITY_ADMIN, Principal


def mapped_doctors(access: DataFrame, user: str | None) -> DataFrame:
    """Doctor IDs of the user's active mappings; user names match ignoring case."""
    if user is None:
        return access.select("doctor_id").limit(0)
    return (access.filter((F.lower(F.col("user_name")) == F.lit(user.lower()))
                          & (F.col("access_active") == F.lit(True)))
            .select("doctor_id").distinct())


def entitled_patients(access: DataFrame, visits: DataFrame, user: str | None) -> DataFrame:
    """Distinct (doctor_id, patient_id) of visits whose doctor is one of the user's.

    The mapping side is one user's rows, so it is broadcast; any visit
    status counts and visits without a patient are skipped.
    """
    doctors = mapped_doctors(access, user)
    return (visits.filter(F.col("patient_id").isNotNull())
            .join(F.broadcast(doctors), on="doctor_id", how="inner")
            .select("doctor_id", "patient_id").distinct())


def filter_rows(df: DataFrame, principal: Principal, access: DataFrame, visits: DataFrame) -> DataFrame:
    """Rows a principal may see: all for a security admin, a doctor's own
    patients for a doctor, none for anyone else."""
    if principal.holds_any([SECURITY_ADMIN]):
        return df
    if principal.holds_any([DOCTOR]):
        patients = entitled_patients(access, visits, principal.user).select("patient_id").distinct()
        return df.join(patients, on="patient_id", how="left_semi").select(*df.columns)
    return df.filter(F.lit(False))


def apply_masks(df: DataFrame, principal: Principal, masks: dict | None = None) -> DataFrame:
    """Replace every bound column present in ``df`` by its mask for the principal.

    Masks bind by column name, so copies of the patient columns in other
    tables are masked the same way. Column order is kept.
    """
    masks = PATIENT_MASKS if masks is None else masks
    return df.select(*[masks[c](c, principal).alias(c) if c in masks else F.col(c) for c in df.columns])
