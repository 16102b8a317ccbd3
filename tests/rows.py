"""Build small feed DataFrames in tests: unlisted columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructType


def frame(spark, schema: StructType, rows: list[dict]):
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)
