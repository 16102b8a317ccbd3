"""Surrogate keys: lower-case hexadecimal MD5 of the key values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careworks.functions.cleanse import col

# Text that stands for a NULL part in a multi-part key, and the separator
# between parts.
NULL_PART = "_null_"
SEPARATOR = "-"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_text(c: str | Column) -> Column:
    """Text form used in keys: dates as YYYY-MM-DD, timestamps with microseconds."""
    return col(c).cast("string")


def timestamp_text(c: str | Column) -> Column:
    return F.date_format(col(c), TIMESTAMP_TEXT)


def surrogate_key(*parts: str | Column) -> Column:
    """MD5 of one value's text, or of several values' texts joined by '-'.

    With one part the key is ``md5(text)`` (NULL for a NULL value). With
    several, a NULL part is written as a fixed marker so that keys stay
    distinct and never NULL.
    """
    if len(parts) == 1:
        return F.md5(as_text(parts[0]))
    texts = [F.coalesce(as_text(p), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws(SEPARATOR, *texts))


def short_key(*parts: str | Column) -> Column:
    """The surrogate key's 16 bytes instead of their text, for rows that are grouped or joined by it."""
    return F.unhex(surrogate_key(*parts))
