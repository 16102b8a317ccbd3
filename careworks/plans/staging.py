"""Staging: cleaned, newest row per key, merged incrementally.

Each run is high-water mark -> newest row per key -> cleanse -> upsert.
ID columns (and the prescriber) are never trimmed or re-cased.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careworks.functions.cleanse import clean_string, null_if_blank, whole_number
from careworks.operators.changes import (DEFAULT_MARK_SEQUENCE, EMPTY_MARK_TIME, LOAD_DATE, SEQ, high_water_mark,
                                         latest_per_key, rows_after, rows_after_mark, upsert)


@dataclass(frozen=True)
class Entity:
    """How one feed is staged."""

    name: str
    feed: str
    key: str
    cleaned: tuple[str, ...]
    blank_to_null: tuple[str, ...] = ()
    renamed: dict = field(default_factory=dict)
    converted: dict = field(default_factory=dict)


def _as_decimal_18_2(c: str) -> Column:
    return F.col(c).cast("decimal(18,2)")


def _date_part(c: str) -> Column:
    return F.to_date(F.col(c))


PATIENT = Entity("patient", "patient_feed", "patient_id",
                 ("first_name", "last_name", "gender", "ssn", "email", "phone", "address",
                  "insurance_number", "insurance_company", "source_system"))
VISIT = Entity("visit", "visit_feed", "visit_id",
               ("department", "diagnosis", "visit_reason", "visit_status", "source_system"))
DIAGNOSIS = Entity("diagnosis", "diagnosis_feed", "diagnosis_id",
                   ("icd10_code", "diagnosis_name", "severity", "source_system"))
MEDICATION = Entity("medication", "medication_feed", "medication_id",
                    ("medication_name", "dosage", "frequency", "status", "source_system"))
LAB_RESULT = Entity("lab_result", "lab_feed", "lab_id",
                    ("lab_category", "test_name", "result_value", "unit", "reference_range",
                     "result_status", "lab_location", "source_system"),
                    renamed={"unit": "result_unit"})
BILLING = Entity("billing", "billing_feed", "billing_id",
                 ("service_type", "billing_status", "source_system"),
                 blank_to_null=("insurance_number", "claim_number"),
                 converted={"amount": _as_decimal_18_2, "billing_date": _date_part})
INSURANCE = Entity("insurance", "policy_feed", "insurance_id",
                   ("insurance_number", "insurance_company", "plan_name", "status", "source_system"),
                   converted={"coverage_amount": lambda c: whole_number(F.col(c))})

ENTITIES = {e.name: e for e in (PATIENT, VISIT, DIAGNOSIS, MEDICATION, LAB_RESULT, BILLING, INSURANCE)}


def run_time(as_of: dt.datetime | str) -> Column:
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else as_of
    return F.lit(text).cast("timestamp_ntz")


def cleanse(entity: Entity, rows: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Clean a feed's rows, keep its column order and stamp ``processed_at``."""
    out = []
    for c in rows.columns:
        if c in entity.cleaned:
            expr = clean_string(c)
        elif c in entity.blank_to_null:
            expr = null_if_blank(c)
        elif c in entity.converted:
            expr = entity.converted[c](c)
        else:
            expr = F.col(c)
        out.append(expr.alias(entity.renamed.get(c, c)))
    return rows.select(*out, run_time(as_of).alias("processed_at"))


# Source system of rows that were loaded from landing extracts.
LANDING_SOURCE = "LANDING_FILE"
# Metadata of the staged sequence column: how far the feed and the landing loads were staged.
# It is stored in the table itself, so a run that stops half-way leaves no mark ahead of its rows.
STAGED_UP_TO = "staged_up_to"


def stage(entity: Entity, bronze: DataFrame, as_of: dt.datetime | str,
          target: DataFrame | None = None, landed: DataFrame | None = None) -> DataFrame:
    """One staging run.

    Without ``target`` it is a full refresh. With the stored staged table
    as ``target``, only rows after its high-water mark are read (the mark
    becomes a literal filter on the feed scan), and the newest of them per
    key replace the matching staged rows.

    ``landed`` holds rows loaded from landing extracts. The feed and the
    landing area move on at different times, so each has a mark of its own,
    kept with the staged table: neither hides rows of the other, and a row
    that was replaced by one of the other does not come back. Landing loads
    number their rows on, so their mark is the sequence alone.
    """
    if landed is None:
        delta = bronze if target is None else rows_after_mark(bronze, target)
        return _merged(entity, delta, as_of, target)
    if target is None:
        feed, mark = bronze, (EMPTY_MARK_TIME, DEFAULT_MARK_SEQUENCE)
        landed_up_to = -1
    else:
        known = target.schema[SEQ].metadata.get(STAGED_UP_TO)
        if known:
            mark = dt.datetime.fromisoformat(known["time"]), known["sequence"]
        else:
            mark = high_water_mark(target)
        feed, landed_up_to = rows_after(bronze, *mark), known["landed"] if known else -1
    new = landed.where(F.col(SEQ) > F.lit(landed_up_to))
    time, sequence = max(mark, high_water_mark(feed))
    last = landed.agg(F.max(SEQ)).first()[0]
    marks = {"time": time.isoformat(), "sequence": sequence, "landed": landed_up_to if last is None else last}
    staged = _merged(entity, feed.unionByName(new, allowMissingColumns=True), as_of, target)
    return staged.withMetadata(SEQ, {STAGED_UP_TO: marks})


def _merged(entity: Entity, delta: DataFrame, as_of: dt.datetime | str, target: DataFrame | None) -> DataFrame:
    newest = cleanse(entity, latest_per_key(delta.drop(LOAD_DATE), entity.key), as_of)
    return newest if target is None else upsert(target, newest, entity.key)


def stage_arrivals(entity: Entity, rows: DataFrame, as_of: dt.datetime | str, target: DataFrame | None) -> DataFrame:
    """Stage rows that each arrive once, in any order and any portions.

    The newest row per key wins, whether it is already staged or has just
    arrived, so how rows are cut into portions changes nothing. No mark is
    needed: a row at or before the newest load time may still be new.
    """
    arrived = cleanse(entity, latest_per_key(rows.drop(LOAD_DATE), entity.key), as_of)
    return arrived if target is None else latest_per_key(target.unionByName(arrived), entity.key)
