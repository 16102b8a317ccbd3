"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ["patient_feed", "visit_feed", "diagnosis_feed", "medication_feed", "lab_feed", "billing_feed",
         "policy_feed", "doctor_access", "landing_files"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    ours = normalise(spark_rows(spark_df))
    theirs = normalise(con.execute(sql).fetchall())
    if ours == theirs:
        return None
    only_ours = list((ours - theirs).elements())[:limit]
    only_theirs = list((theirs - ours).elements())[:limit]
    return (f"rows {sum(ours.values())} vs {sum(theirs.values())}; only in job: {only_ours}; "
            f"only in SQL: {only_theirs}")
