"""Runs after the first one: nothing that arrives late or twice is lost or doubled."""

import datetime as dt
import os

import pytest

from careworks.plans.facts import fact_billing_one_policy
from careworks.plans.pipeline import refresh
from careworks.plans.dimensions import dim_date
from careworks.plans.snapshots import HISTORY_ENTITIES
from careworks.plans.staging import BILLING, ENTITIES, LAB_RESULT, LANDING_SOURCE, VISIT, stage
from careworks.session import work_dir
from careworks.sources import schemas
from careworks.sources.store import TableStore
from careworks.streaming.ingest import ingest_to_bronze
from careworks.streaming.refresh import apply_batch
from tests.rows import d, frame, money, ts

LOAD = ts("2025-12-28 10:00:00")
LAB_HEADER = ",".join(["h"] * 11)


def _lab_file(name, lab_id):
    text = f"{LAB_HEADER}\n{lab_id},P1,Chem,Glucose,5,u,r,NORMAL,Main,2025-10-01,DOC1"
    return (f"landing/{name}", name, len(text), LOAD, text)


def _write_feeds(spark, folder, patients, labs, files):
    """Feeds with the given patients and labs, the other ones being empty."""
    rows = {"patient_feed": patients, "lab_feed": labs}
    for name, schema in schemas.TABLES.items():
        table = (spark.createDataFrame(files, schema) if name == "landing_files"
                 else frame(spark, schema, rows.get(name, [])))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_three_refreshes_over_growing_feeds(spark):
    """A load split across two runs, a feed that catches up after a landing load, and a late landing file."""
    base = work_dir(spark, "test-second-runs")
    patients = [{"patient_id": f"P{k}", "ingestion_timestamp": LOAD, "sequence": k} for k in range(4)]
    labs = [{"lab_id": f"L{k}", "ingestion_timestamp": LOAD + dt.timedelta(days=k), "sequence": k} for k in range(4)]
    files = [_lab_file("lab_result_1.csv", "X1"), _lab_file("lab_result_2.csv", "X2")]
    store = TableStore(spark, f"{base}/store")
    for run, (p, l, f) in enumerate([(2, 1, 1), (3, 3, 1), (4, 4, 2)]):
        root = _write_feeds(spark, f"{base}/run{run}", patients[:p], labs[:l], files[:f])
        refresh(spark, root, f"{base}/store", LOAD + dt.timedelta(days=30 - run))
        known = {f"P{k}" for k in range(p)}
        for table in ("stg_patient", "patient_snapshot", "dim_patient"):
            assert {r.patient_id for r in store.read(table).collect()} == known, (run, table)
        staged = {r.lab_id for r in store.read("stg_lab_result").collect()}
        assert staged == {f"L{k}" for k in range(l)} | {f"X{k + 1}" for k in range(f)} - ({"X2"} if f == 1 else set()), run


def test_rows_replaced_between_feed_and_landing_do_not_return(spark):
    """A landing row replaces a feed row, then a feed row replaces the landing row; later runs change nothing."""
    base = work_dir(spark, "test-replaced-rows")
    store = TableStore(spark, base)

    def feed_row(day, value):
        return {"lab_id": "X1", "test_name": value, "ingestion_timestamp": LOAD + dt.timedelta(days=day), "sequence": 1}

    feed, landed = [feed_row(0, "FEED 1")], []
    for run, expected in enumerate(["FEED 1", "FILE 1", "FILE 1", "FEED 2", "FEED 2", "FEED 2", "FILE 2", "FILE 2"]):
        if run in (1, 6):
            landed.append({"lab_id": "X1", "test_name": f"FILE {len(landed) + 1}", "source_system": LANDING_SOURCE,
                           "ingestion_timestamp": LOAD + dt.timedelta(days=run), "sequence": run})
        if run == 3:
            feed.append(feed_row(run, "FEED 2"))
        target = store.read("stg_lab_result") if run else None
        files = frame(spark, schemas.TABLES["lab_feed"], landed) if run else None
        store.write(stage(LAB_RESULT, frame(spark, schemas.TABLES["lab_feed"], feed), LOAD, target, files), "stg_lab_result")
        assert [r.test_name for r in store.read("stg_lab_result").collect()] == [expected], run


@pytest.mark.parametrize("name", HISTORY_ENTITIES)
def test_streams_do_not_depend_on_how_batches_are_cut(spark, name):
    """Rows of one load time with equal and missing sequences, some of them older than what came before."""
    entity = ENTITIES[name]
    schema = schemas.TABLES[entity.feed]
    rows = [{entity.key: key, "ingestion_timestamp": LOAD + dt.timedelta(hours=hour), "sequence": sequence}
            for key, hour, sequence in [("A", 1, 5), ("B", 1, 5), ("C", 1, None), ("D", 1, None), ("A", 1, 4), ("B", 1, 6),
                                        ("C", 0, 9)]]
    store = TableStore(spark, work_dir(spark, "test-cuts"))
    for k, (start, end) in enumerate([(0, 1), (1, 3), (3, 7)]):
        apply_batch(store, entity, frame(spark, schema, rows[start:end]), k, LOAD)
    whole = stage(entity, frame(spark, schema, rows), LOAD)
    assert sorted(map(repr, store.read(f"stg_{name}").collect())) == sorted(map(repr, whole.collect()))


def test_a_load_time_in_two_micro_batches(spark):
    store = TableStore(spark, work_dir(spark, "test-two-batches"))
    for k in (1, 2):
        batch = frame(spark, schemas.VISIT, [{"visit_id": f"V{k}", "ingestion_timestamp": LOAD, "sequence": k}])
        apply_batch(store, VISIT, batch, k, LOAD)
    assert {r.visit_id for r in store.read("visit_snapshot").collect()} == {"V1", "V2"}


def test_a_feed_may_be_a_file_or_a_folder(spark):
    base = work_dir(spark, "test-feed-forms")
    rows = frame(spark, schemas.VISIT, [{"visit_id": f"V{k}", "ingestion_timestamp": LOAD} for k in range(5)])
    rows.repartition(3).write.parquet(f"{base}/folder.parquet")
    rows.coalesce(1).write.parquet(f"{base}/one")
    (part,) = [name for name in os.listdir(f"{base}/one") if name.endswith(".parquet")]
    for name, path in (("folder", f"{base}/folder.parquet"), ("file", f"{base}/one/{part}")):
        bronze = ingest_to_bronze(spark, path, schemas.VISIT, f"{base}/{name}-bronze", f"{base}/{name}-state")
        assert bronze.count() == 5, name


def test_bills_without_an_id_keep_their_revenue(spark):
    def bill(amount, when, **more):
        return {"amount": money(amount), "ingestion_timestamp": when, "sequence": 1, "patient_id": "P1"} | more

    first = stage(BILLING, frame(spark, schemas.BILLING, [bill("10.00", LOAD)]), LOAD)
    first = spark.createDataFrame(first.collect(), first.schema)
    later = LOAD + dt.timedelta(days=1)
    feed = frame(spark, schemas.BILLING, [bill("20.00", later), bill("5.00", later, billing_id="B", insurance_number="N2")])
    staged = stage(BILLING, feed, later, target=first)
    patients = spark.createDataFrame([("sk", "P1")], "patient_sk string, patient_id string")
    policies = spark.createDataFrame(
        [("s1", "P1", "N1", None, "a"), ("s2", "P1", "N2", d("2024-01-01"), "b"), ("s3", "P1", "N3", d("2025-01-01"), "c")],
        "insurance_sk string, patient_id string, insurance_number string, effective_date date, insurance_id string")
    fact = fact_billing_one_policy(staged, patients, policies, dim_date(spark), later).collect()
    assert sorted((r.amount, r.insurance_sk) for r in fact) == [(5, "s2"), (10, "s3"), (20, "s3")]
