"""Type-2 history (slowly changing dimensions) over staged rows.

A history row is one observed version of a key with ``updated_at``,
``valid_from`` and ``valid_to``; the open version has a NULL ``valid_to``.
Versions of a key never overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careworks.operators.changes import SEQ, TS, latest_per_key

HISTORY_COLUMNS = ("updated_at", "valid_from", "valid_to")


def replay_history(changes: DataFrame, key: str, ts: str = TS, seq: str = SEQ) -> DataFrame:
    """Build history as if one snapshot run happened per calendar date of load time.

    For each key and each load date, the date's newest row is a version
    (payloads are not compared, so a re-delivery opens a version too); its
    ``valid_to`` is the next version's ``valid_from``. Rows with a NULL key
    or load time are left out.

    The daily top-1 is a partial-limited window on (key, date). Where a version
    ends is worked out from keys and load times alone, at most one per load date
    and key, and joined on where the daily rows are; whole rows are shuffled
    once, and no task ever holds more than the span's number of days for one
    key, however hot the key is.
    """
    rows = changes.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    rows = rows.withColumn("_load_date", F.to_date(F.col(ts)))
    version = [key, "_load_date"]
    daily = latest_per_key(rows, version, ts, seq)
    by_key = Window.partitionBy(key).orderBy("_load_date")
    ends = (rows.groupBy(*version).agg(F.max(ts).alias("_loaded"))
            .select(*version, F.lead("_loaded").over(by_key).alias("valid_to")))
    return (daily.join(ends, on=version, how="left")
            .select(*changes.columns, F.col(ts).alias("updated_at"), F.col(ts).alias("valid_from"), "valid_to"))


def scd2_apply(history: DataFrame | None, staged: DataFrame, key: str, ts: str = TS,
               since_mark: bool = True) -> DataFrame:
    """Advance history by one snapshot run over the current staged table.

    - an unseen key opens a version at its ``updated_at``;
    - a key whose staged ``updated_at`` is strictly later than its open
      version's ``valid_from`` closes that version there and opens a new one;
    - an equal, earlier or NULL ``updated_at`` changes nothing, so repeating
      a run changes nothing;
    - keys missing from the staged table stay open.

    With ``since_mark`` only staged rows loaded at or after the history's
    newest ``valid_from`` are compared: every earlier staged row was already
    applied by an earlier run, so the join is as large as the run's changes
    rather than the whole table (one small aggregate finds the mark). Rows
    loaded at that very time count, because one load may reach staging in
    two runs.
    """
    source = (staged.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
              .withColumn("updated_at", F.col(ts))
              .withColumn("valid_from", F.col(ts))
              .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))
    if history is None:
        return source
    if since_mark:
        mark = history.agg(F.max("valid_from")).first()[0]
        if mark is not None:
            source = source.filter(F.col("updated_at") >= _ntz(mark))
    columns = history.columns
    source = source.select(*columns)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    newer = (source.alias("s").join(open_rows.select(key, "valid_from").alias("o"), on=key, how="left")
             .filter(F.col("o.valid_from").isNull() | (F.col("s.updated_at") > F.col("o.valid_from")))
             .select("s.*"))
    changed = newer.select(key, F.col("updated_at").alias("_closed_at"))
    open_after = (open_rows.join(changed, on=key, how="left")
                  .withColumn("valid_to", F.col("_closed_at"))
                  .drop("_closed_at").select(*columns))
    return closed.unionByName(open_after).unionByName(newer)


def insert_versions(history: DataFrame | None, arrivals: DataFrame, key: str, changed_at: str, ts: str = TS,
                    seq: str = SEQ) -> DataFrame:
    """Add arrivals to a history that is kept by time of change at the source, ``changed_at``.

    A row that arrives late splits the version that it falls into: the stored
    version ends where it begins, and it ends where the next one begins. Of
    several rows for one key and time of change, the newest load counts. Rows
    may thus come in any order and any portions, or twice, and give the same
    history. ``arrived_late`` marks versions loaded after a later one.

    Only keys that arrivals touch are worked out again; all other versions pass
    through as they are. Rows without key, time of change or load time are
    left out.
    """
    new = arrivals.where(F.col(key).isNotNull() & F.col(changed_at).isNotNull() & F.col(ts).isNotNull())
    added = ["valid_from", "valid_to", "arrived_late"]
    untouched = None
    if history is not None:
        keys = new.select(key).distinct()
        untouched = history.join(keys, key, "left_anti")
        new = history.join(keys, key, "left_semi").drop(*added).unionByName(new)
    versions = latest_per_key(new, [key, changed_at], ts, seq)
    in_order = Window.partitionBy(key).orderBy(changed_at)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    versions = versions.withColumns({
        "valid_from": F.col(changed_at), "valid_to": F.lead(changed_at).over(in_order),
        "arrived_late": F.coalesce(F.min(ts).over(later) < F.col(ts), F.lit(False))})
    return versions if untouched is None else untouched.select(*versions.columns).unionByName(versions)


def _ntz(t: dt.datetime | str) -> Column:
    text = t.isoformat(sep=" ") if isinstance(t, dt.datetime) else t
    return F.lit(text).cast("timestamp_ntz")


def state_at(history: DataFrame, t: dt.datetime | str, valid_from: str = "valid_from",
             valid_to: str = "valid_to") -> DataFrame:
    """The versions in force at time ``t``: at most one per key."""
    at = _ntz(t)
    return history.filter((F.col(valid_from) <= at) & (F.col(valid_to).isNull() | (at < F.col(valid_to))))


def version_timeline(history: DataFrame, key: str, value: str, columns: list[str]) -> DataFrame:
    """One key's versions in time order, for auditing how it changed."""
    return history.filter(F.col(key) == F.lit(value)).select(*columns).orderBy(F.col("valid_from").asc())
