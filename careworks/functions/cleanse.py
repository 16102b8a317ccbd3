"""Text and number cleansing used by staging and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Billing statuses that the standard status set keeps as they are.
STANDARD_BILLING_STATUSES = ("PAID", "PENDING", "DENIED", "CANCELLED")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c: str | Column, uppercase: bool = True) -> Column:
    """Trim space characters (not tabs) at both ends, then upper-case.

    A blank value stays ``''`` and NULL stays NULL.
    """
    trimmed = F.trim(col(c))
    return F.upper(trimmed) if uppercase else trimmed


def null_if_blank(c: str | Column) -> Column:
    """Trim spaces and turn ``''`` into NULL, keeping the case."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def whole_number(c: str | Column) -> Column:
    """Round a decimal to a whole BIGINT, halves away from zero (100.50 -> 101)."""
    return F.round(col(c), 0).cast("bigint")


def clean_severity(c: str | Column) -> Column:
    """Cleaned severity; a missing severity becomes UNKNOWN and '' stays ''."""
    return F.coalesce(clean_string(c), F.lit("UNKNOWN"))


def standardize_billing_status(c: str | Column) -> Column:
    """PAID, PENDING, DENIED or CANCELLED as they are; anything else is UNKNOWN."""
    cleaned = clean_string(c)
    return F.when(cleaned.isin(*STANDARD_BILLING_STATUSES), cleaned).otherwise(F.lit("UNKNOWN"))


def rounded_ratio(numerator: str | Column, denominator: str | Column, factor: int = 1) -> Column:
    """``numerator * factor / denominator`` rounded to 2 places, halves away from zero.

    The numerator may be an integer or a decimal with at most two places
    (money); the denominator is a count. The rounding is done in exact
    integer arithmetic on hundredths, so no intermediate decimal scale can
    round twice. A zero or NULL denominator gives NULL, and so do numbers too
    long for that arithmetic. Returned as DOUBLE.
    """
    whole = "decimal(38,0)"
    num = col(numerator).try_cast("decimal(38,2)")
    den = col(denominator).try_cast(whole)
    hundredths = F.try_multiply(num, F.lit(100 * factor)).try_cast(whole)
    dividend = F.try_add(F.try_multiply(F.abs(hundredths), F.lit(2)), den).try_cast(whole)
    divisor = F.try_multiply(den, F.lit(2)).try_cast(whole)
    # Integral division without a rounded decimal quotient: the difference
    # below is an exact multiple of the divisor.
    remainder = F.try_mod(dividend, divisor)
    quotient = F.try_divide(dividend - remainder, divisor).try_cast(whole)
    result = F.signum(hundredths) * quotient.cast("double") / F.lit(100.0)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(result)


def whole_number_text(c: str | Column) -> Column:
    """Parse a plain decimal text (optional sign, digits, optional fraction).

    Returns the value rounded to a whole number, halves away from zero, as
    DECIMAL(38,0); anything else (``POSITIVE``, ``<0.5``, ``1,250``, ``''``)
    gives NULL, also a number of more than 38 digits. Rounding to a whole number only depends on the first
    fraction digit, so it is read directly from the text.
    """
    text = col(c)
    pattern = r"^([+-]?)([0-9]+)(\.([0-9]+))?\z"
    ok = text.rlike(pattern)
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.regexp_extract(text, pattern, 2)
    first_fraction = F.substring(F.regexp_extract(text, pattern, 4), 1, 1)
    up = F.when(first_fraction >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    magnitude = F.try_add(digits.try_cast("decimal(38,0)"), up).try_cast("decimal(38,0)")
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    return F.when(ok, signed)
