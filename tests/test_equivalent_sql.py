"""Every job with an equivalent SQL statement returns the same rows as DuckDB."""

import os

import pytest

from careworks import jobs
from careworks.plans.equivalent_sql import QUERY_SQL
from tests.compare import diff, duckdb_over

SCALES = ["sf0.01", "odd"]


_connections = {}


def _folder(data_dir, scale):
    if scale == "odd":
        return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    return os.path.join(data_dir, scale)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_sql(spark, data_dir, scale, name):
    folder = _folder(data_dir, scale)
    if folder not in _connections:
        _connections[folder] = duckdb_over(folder)
    con = _connections[folder]
    df = getattr(jobs, name)(spark, folder)
    problem = diff(df, con, QUERY_SQL[name])
    assert problem is None, f"{name}: {problem}"
