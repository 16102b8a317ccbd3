"""The warehouse as lazily built layers over a folder of raw feeds.

``Warehouse(spark, root)`` exposes every layer as a DataFrame built on
first use (staging, history, dimensions, facts), so a job that needs a mart
plans the whole chain from the feeds once and lets Catalyst prune what the
mart does not read. ``Warehouse.from_store`` instead reads layers that an
earlier ``refresh`` wrote, which is how marts are served in production.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from careworks import AS_OF
from careworks.plans import dimensions as dims
from careworks.plans import facts
from careworks.plans.snapshots import build_history
from careworks.plans.staging import ENTITIES, stage
from careworks.sources.feeds import read_table
from careworks.sources.store import TableStore


class Warehouse:
    """Layers of the warehouse for one feed folder and one run time."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime | str = AS_OF,
                 store: TableStore | None = None, reuse: frozenset[str] | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.store = store
        self.reuse = reuse

    @classmethod
    def from_store(cls, spark: SparkSession, root: str, store_root: str, as_of: dt.datetime | str = AS_OF):
        """Serve silver layers from tables that ``refresh`` stored under ``store_root``."""
        return cls(spark, root, as_of, TableStore(spark, store_root))

    def _stored(self, name: str, build) -> DataFrame:
        """The stored table when this warehouse reuses it, else a fresh plan."""
        reusable = self.reuse is None or name in self.reuse
        if self.store is not None and reusable and self.store.exists(name):
            return self.store.read(name)
        return build()

    # raw feeds
    def feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # staging and history
    def stg(self, entity: str) -> DataFrame:
        return self._stored(f"stg_{entity}", lambda: stage(ENTITIES[entity], self.feed(ENTITIES[entity].feed),
                                                           self.as_of))

    def history(self, entity: str) -> DataFrame:
        return self._stored(f"{entity}_snapshot", lambda: build_history(
            ENTITIES[entity], self.feed(ENTITIES[entity].feed), self.as_of))

    # dimensions
    @cached_property
    def dim_patient(self) -> DataFrame:
        return self._stored("dim_patient", lambda: dims.dim_patient(self.history("patient"), self.as_of))

    @cached_property
    def dim_patient_current(self) -> DataFrame:
        return dims.dim_patient_current(self.dim_patient)

    @cached_property
    def dim_patient_history(self) -> DataFrame:
        return dims.dim_patient_history(self.dim_patient)

    @cached_property
    def dim_insurance(self) -> DataFrame:
        return self._stored("dim_insurance", lambda: dims.dim_insurance(self.history("insurance"), self.as_of))

    @cached_property
    def dim_insurance_current(self) -> DataFrame:
        return dims.dim_insurance_current(self.dim_insurance)

    @cached_property
    def dim_insurance_history(self) -> DataFrame:
        return dims.dim_insurance_history(self.dim_insurance)

    @cached_property
    def dim_doctor(self) -> DataFrame:
        return self._stored("dim_doctor", lambda: dims.dim_doctor(
            self.stg("visit"), self.stg("diagnosis"), self.stg("lab_result"), self.as_of))

    @cached_property
    def dim_department(self) -> DataFrame:
        return self._stored("dim_department", lambda: dims.dim_department(self.stg("visit"), self.as_of))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark)

    # facts
    @cached_property
    def fact_visit(self) -> DataFrame:
        return self._stored("fact_visit", lambda: facts.fact_visit(
            self.stg("visit"), self.dim_patient_current, self.dim_doctor, self.dim_date, self.dim_department,
            self.as_of))

    @cached_property
    def fact_diagnosis(self) -> DataFrame:
        return self._stored("fact_diagnosis", lambda: facts.fact_diagnosis(
            self.stg("diagnosis"), self.dim_patient_current, self.dim_doctor, self.dim_date, self.as_of))

    @cached_property
    def fact_medication(self) -> DataFrame:
        return self._stored("fact_medication", lambda: facts.fact_medication(
            self.stg("medication"), self.dim_patient_current, self.dim_doctor, self.dim_date, self.as_of))

    @cached_property
    def fact_medication_versions(self) -> DataFrame:
        return self._stored("fact_medication_versions", lambda: facts.fact_medication_versions(
            self.history("medication"), self.dim_patient_current, self.dim_doctor, self.dim_date, self.as_of))

    @cached_property
    def fact_lab_result(self) -> DataFrame:
        return self._stored("fact_lab_result", lambda: facts.fact_lab_result(
            self.stg("lab_result"), self.dim_patient_current, self.dim_doctor, self.dim_date, self.as_of))

    @cached_property
    def fact_billing(self) -> DataFrame:
        return self._stored("fact_billing", lambda: facts.fact_billing(
            self.stg("billing"), self.dim_patient_current, self.dim_insurance_current, self.dim_date,
            self.as_of))

    @cached_property
    def fact_billing_one_policy(self) -> DataFrame:
        return self._stored("fact_billing_one_policy", lambda: facts.fact_billing_one_policy(
            self.stg("billing"), self.dim_patient_current, self.dim_insurance_current, self.dim_date,
            self.as_of))

    @cached_property
    def fact_billing_history(self) -> DataFrame:
        return self._stored("fact_billing_history", lambda: facts.fact_billing_history(
            self.history("billing"), self.dim_patient_current, self.dim_insurance_current, self.dim_date,
            self.as_of))

    @cached_property
    def fact_billing_current(self) -> DataFrame:
        return self._stored("fact_billing_current", lambda: facts.fact_billing_current(
            self.fact_billing_history, self.dim_insurance_current, self.as_of))

    @cached_property
    def fact_medication_history(self) -> DataFrame:
        return self._stored("fact_medication_history", lambda: facts.fact_medication_history(
            self.history("billing"), self.dim_patient_current, self.dim_insurance_current, self.dim_date,
            self.as_of))
