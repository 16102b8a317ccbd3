"""Type-2 history of patients, policies, bills, visits and medications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from careworks.operators.history import HISTORY_COLUMNS, insert_versions, replay_history, scd2_apply
from careworks.plans.staging import Entity, cleanse

# Entities whose history is kept; diagnoses and lab results have none.
HISTORY_ENTITIES = ("patient", "insurance", "billing", "visit", "medication")


def _staged_then_history(entity: Entity, df: DataFrame, as_of) -> DataFrame:
    """Clean the business columns and order them as staged, then the history columns."""
    cleaned = cleanse(entity, df, as_of)
    staged_columns = [c for c in cleaned.columns if c not in HISTORY_COLUMNS]
    return cleaned.select(*staged_columns, *HISTORY_COLUMNS)


def build_history(entity: Entity, bronze: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Full history from the feed, one snapshot run per load date.

    Each version is the key's newest row of that date, cleaned as in
    staging, followed by ``updated_at``, ``valid_from`` and ``valid_to``.
    """
    return _staged_then_history(entity, replay_history(bronze, entity.key), as_of)


def advance_history(entity: Entity, history: DataFrame | None, staged: DataFrame) -> DataFrame:
    """One incremental snapshot run over the current staged table."""
    return scd2_apply(history, staged, entity.key)


def add_to_source_history(entity: Entity, history: DataFrame | None, rows: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """History by time of change at the source, with further loaded rows, late ones included, put in their places."""
    return insert_versions(history, cleanse(entity, rows, as_of), entity.key, "created_timestamp")
