"""Anonymous groups: none is too small, none can be cut further, and no patient is lost."""

import os
import random
from collections import Counter, defaultdict

import pytest

from careworks import jobs
from careworks.operators.anonymity import anonymous_groups


def _divisible(values, k):
    known = sorted(v for v in values if v is not None)
    return any(k <= i <= len(known) - k and known[i - 1] < known[i] for i in range(1, len(known)))


def _check(groups, k):
    """``groups``: rows (kind, first value, second value) by group."""
    for rows in groups.values():
        assert len(rows) >= k
        assert not any(_divisible([row[c] for row in rows], k) for c in (1, 2))


@pytest.mark.parametrize("block_rows", [5, 60, 100_000])
def test_groups_of_any_block_size(spark, block_rows):
    """A third of the rows share one date, many lack a value, and one kind is rare."""
    random.seed(block_rows)
    rows = [(k, random.choice(["F"] * 9 + ["M"] * 9 + [None] * 3 + ["", "X"]),
             random.choice([7] * 20 + [None] * 5 + list(range(35))), random.choice([None, *"abcdefgh"])) for k in range(900)]
    df = spark.createDataFrame(rows, "id int, kind string, day int, area string")
    found = anonymous_groups(df, "kind", ["day", "area"], 10, block_rows).collect()
    assert sorted(r.id for r in found) == list(range(900))
    groups = defaultdict(list)
    for r in found:
        groups[r.group_id].append(rows[r.id][1:])
    _check(groups, 10)
    for r in found:
        kinds, days, areas = ({row[c] for row in groups[r.group_id]} for c in range(3))
        days, areas = days - {None}, areas - {None}
        assert r.kind == (kinds.pop() if len(kinds) == 1 else "*")
        assert (r.day_from, r.day_to) == ((min(days), max(days)) if days else (None, None))
        assert (r.area_from, r.area_to) == ((min(areas), max(areas)) if areas else (None, None))


def test_small_and_empty_tables_and_missing_values(spark):
    schema = "id int, kind string, day date, area string"
    for count, expected in ((0, 0), (9, 0), (10, 10), (30, 30)):
        df = spark.createDataFrame([(k, None, None, None) for k in range(count)], schema)
        found = anonymous_groups(df, "kind", ["day", "area"], 10).collect()
        assert len(found) == expected and len({r.group_id for r in found}) == min(expected, 1)
        assert all(r[2:] == (None,) * 5 for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patients_keep_their_histories(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    patients = {r.patient_id: r for r in jobs.dim_patient_current(spark, root).collect()}
    found = jobs.anonymous_patient_extract(spark, root).collect()
    assert Counter(r.patient_id for r in found) == Counter(list(patients))
    groups = defaultdict(list)
    for r in found:
        p = patients[r.patient_id]
        end = (p.address or "")[-5:]
        postal = end if len(end) == 5 and all(c in "0123456789" for c in end) else None
        groups[r.group_id].append((p.gender, p.date_of_birth, postal))
        assert r.medical_history == p.medical_history
        assert p.date_of_birth is None or r.birth_from <= p.date_of_birth <= r.birth_to
        assert postal is None or r.postal_from <= postal <= r.postal_to
        assert r.gender in (p.gender, "*")
    _check(groups, 10)
