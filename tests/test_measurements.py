"""Drift between loads and lasting shifts in lab results against plain Python."""

import os
import random
import re
from bisect import bisect_right
from collections import defaultdict

import pytest

from careworks import jobs
from careworks.sources.feeds import read_table

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _deviations(values):
    mean = sum(values) / len(values)
    return sum((v - mean) ** 2 for v in values)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shifts_equal_a_search_of_all_cuts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    series = defaultdict(list)
    for r in jobs.stg_lab_result(spark, root).collect():
        if None not in (r.patient_id, r.test_name, r.lab_id, r.test_date) and NUMBER.fullmatch(r.result_value or ""):
            series[r.patient_id, r.test_name].append((r.test_date, r.lab_id, float(r.result_value)))
    found = {(r.patient_id, r.test_name): r for r in jobs.lab_level_shifts(spark, root).collect()}
    assert set(found) == {k for k, rows in series.items() if len(rows) >= 6 and len({r[2] for r in rows}) > 1}
    for key, r in found.items():
        rows = sorted(series[key])
        values = [row[2] for row in rows]
        left = {cut: _deviations(values[:cut]) + _deviations(values[cut:]) for cut in range(3, len(values) - 2)}
        cut = [row[1] for row in rows].index(r.shift_lab_id)
        assert left[cut] == pytest.approx(min(left.values()), rel=1e-6, abs=1e-9)
        assert (r.results, r.shift_date) == (len(rows), rows[cut][0])
        assert (r.level_before, r.level_after, r.explained_share) == pytest.approx(
            (sum(values[:cut]) / cut, sum(values[cut:]) / (len(values) - cut), 1 - left[cut] / _deviations(values)),
            abs=1e-6)


def test_distances_equal_those_of_all_values(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    months = defaultdict(list)
    for r in read_table(spark, root, "billing_feed").where("amount is not null and ingestion_timestamp is not null").collect():
        months[r.ingestion_timestamp.year * 12 + r.ingestion_timestamp.month].append(float(r.amount))
    found = {r.load_month.year * 12 + r.load_month.month: r for r in jobs.load_drift_report(spark, root).collect()
             if r.measure == "BILL_AMOUNT"}
    assert set(found) == {m for m in months if m - 1 in months}
    for month, r in found.items():
        now, before = sorted(months[month]), sorted(months[month - 1])
        exact = max(abs(bisect_right(now, x) / len(now) - bisect_right(before, x) / len(before)) for x in now + before)
        assert abs(r.distance - exact) <= 0.01
        assert (r.value_count, r.previous_count) == (len(now), len(before))
