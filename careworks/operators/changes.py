"""Change capture on append-only feeds: high-water marks, newest row per key, upserts.

A feed holds full row images; the change order of a key is
(ingestion_timestamp, sequence), and a NULL in either ranks above any value.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TS = "ingestion_timestamp"
SEQ = "sequence"
# Partition column of bronze tables written by the ingestion stream.
LOAD_DATE = "ingestion_date"
# Mark of a table that holds nothing yet, and the sequence assumed at the
# mark when no row at that time carries one.
EMPTY_MARK_TIME = dt.datetime(1900, 1, 1)
DEFAULT_MARK_SEQUENCE = 0


def newest_first(ts: str = TS, seq: str = SEQ) -> list[Column]:
    """Change order, newest first, NULL ranking above any value."""
    return [F.col(ts).desc_nulls_first(), F.col(seq).desc_nulls_first()]


def tie_break(df: DataFrame, skip: list[str]) -> list[Column]:
    """Remaining columns in table order, ascending with NULL first.

    Rows tied on the change order may differ in payload; this picks the same
    one on every run and every engine, unlike a random or hash choice.
    """
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]


def latest_per_key(df: DataFrame, keys: list[str] | str, ts: str = TS, seq: str = SEQ) -> DataFrame:
    """Keep the newest row of each key (all NULL keys form one group).

    Planned as a top-1 window: Spark applies a partial group limit before
    the shuffle, so a hot key (or the NULL key) sends at most one row per
    input partition across the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = newest_first(ts, seq) + tie_break(df, keys + [ts, seq])
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def high_water_mark(target: DataFrame, ts: str = TS, seq: str = SEQ) -> tuple[dt.datetime, int]:
    """(T, S): the latest non-NULL load time in ``target`` and the largest sequence at T.

    One small aggregate; only its single row reaches the driver. An empty
    target gives the 1900-01-01 mark.
    """
    row = (target.filter(F.col(ts).isNotNull())
           .agg(F.max(F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"))).alias("m"))
           .first())
    mark = row["m"] if row is not None else None
    if mark is None:
        return EMPTY_MARK_TIME, DEFAULT_MARK_SEQUENCE
    s = mark["s"] if mark["s"] is not None else DEFAULT_MARK_SEQUENCE
    return mark["t"], s


def after_mark(mark_time: dt.datetime, mark_sequence: int, ts: str = TS, seq: str = SEQ) -> Column:
    """Rows strictly after the mark; NULL load times never pass.

    Built from literals, so the predicate reaches the Parquet scan.
    """
    t = F.lit(mark_time.isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.col(ts) > t) | ((F.col(ts) == t) & (F.col(seq) > F.lit(mark_sequence)))


def rows_after(source: DataFrame, mark_time: dt.datetime, mark_sequence: int, ts: str = TS,
               seq: str = SEQ) -> DataFrame:
    """Source rows after a mark.

    When the source is partitioned by load date, the mark's date also
    bounds that column, so only partitions from the mark's day on are
    listed and read.
    """
    condition = after_mark(mark_time, mark_sequence, ts, seq)
    if LOAD_DATE in source.columns:
        condition = condition & (F.col(LOAD_DATE) >= F.lit(mark_time.date().isoformat()).cast("date"))
    return source.filter(condition)


def rows_after_mark(source: DataFrame, target: DataFrame, ts: str = TS, seq: str = SEQ) -> DataFrame:
    """Source rows after the target's own high-water mark."""
    return rows_after(source, *high_water_mark(target, ts, seq), ts, seq)


def upsert(target: DataFrame, delta: DataFrame, keys: list[str] | str) -> DataFrame:
    """Replace target rows whose key appears in ``delta``, add the rest; delete nothing.

    A NULL key never matches, so NULL-key rows from both sides are kept.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    matchable = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    delta_keys = delta.select(*keys).where(matchable).distinct()
    kept = target.join(delta_keys, on=keys, how="left_anti")
    return kept.unionByName(delta.select(*target.columns))
