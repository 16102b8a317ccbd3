"""Embedding columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from careworks.llm.scratch import named, stored

#: Entries are counted in steps of one 1,024th.
SCALE = 1024
#: Steps beyond which an entry counts as this many, so that sums and squares stay within 64 bits.
FURTHEST = 1 << 28


def finite_vectors(df: DataFrame, key: str, vector: str, *more: str) -> tuple[DataFrame, int]:
    """(key, vector, *more) of rows whose vector holds finite numbers only, written once, and the longest vector's length."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = stored(df.select(named(df, key).alias("key"), named(df, vector).alias("vector"),
                            *(named(df, c).alias(c) for c in more)).where(F.col("vector").isNotNull() & finite))
    return rows, rows.agg(F.max(F.size("vector"))).first()[0] or 0


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` steps for each vector, rounded down; a shorter vector ends in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(SCALE * values), -FURTHEST, FURTHEST).astype(np.int64)
    if (lengths == width).all():
        return steps.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = steps
    return out
