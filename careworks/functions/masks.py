"""Role-dependent column masks for patient data.

A principal holds a set of roles. Each mask returns the value in clear when
the principal holds one of the listed roles, and a masked value otherwise.
Constant masks replace NULL too; the email and phone masks keep NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from careworks.functions.cleanse import col

SECURITY_ADMIN = "SECURITY_ADMIN"
DOCTOR = "DOCTOR"
DATA_ENGINEER = "DATA_ENGINEER"
ANALYST = "ANALYST"
AUDITOR = "AUDITOR"
ROLES = (SECURITY_ADMIN, DOCTOR, DATA_ENGINEER, ANALYST, AUDITOR)

# Roles that may read each kind of value in clear.
CLEAR_PERSONAL = (SECURITY_ADMIN, DOCTOR, DATA_ENGINEER)
CLEAR_SSN = (SECURITY_ADMIN,)
CLEAR_INSURANCE_NUMBER = (SECURITY_ADMIN, DATA_ENGINEER)

# Mask texts.
MASKED_NAME = "MASKED PATIENT"
MASKED_SSN = "***-**-****"
MASKED_ADDRESS = "MASKED ADDRESS"
MASKED_HISTORY = "MASKED"
MASKED_INSURANCE_NUMBER = "********"
MASKED_EMAIL_FALLBACK = "***"
EMAIL_PATTERN = r"^(.).+(@.+)$"


@dataclass(frozen=True)
class Principal:
    """Who is reading: a login name and a set of roles."""

    user: str | None = None
    roles: frozenset[str] = field(default_factory=frozenset)

    @staticmethod
    def of(user: str | None, *roles: str) -> "Principal":
        unknown = set(roles) - set(ROLES)
        if unknown:
            raise ValueError(f"unknown roles: {sorted(unknown)}")
        return Principal(user, frozenset(roles))

    def holds_any(self, roles) -> bool:
        return bool(self.roles & set(roles))


def _clear_or(value: Column, masked: Column, principal: Principal, clear_roles) -> Column:
    return value if principal.holds_any(clear_roles) else masked


def mask_name(c, principal: Principal) -> Column:
    return _clear_or(col(c), F.lit(MASKED_NAME), principal, CLEAR_PERSONAL)


def mask_ssn(c, principal: Principal) -> Column:
    return _clear_or(col(c), F.lit(MASKED_SSN), principal, CLEAR_SSN)


def mask_email(c, principal: Principal) -> Column:
    """First character, '***' and the domain; '***' when the value does not fit."""
    value = col(c)
    masked = F.when(value.isNull(), F.lit(None).cast("string")).when(
        value.rlike(EMAIL_PATTERN), F.regexp_replace(value, EMAIL_PATTERN, "$1***$2")
    ).otherwise(F.lit(MASKED_EMAIL_FALLBACK))
    return _clear_or(value, masked, principal, CLEAR_PERSONAL)


def mask_phone(c, principal: Principal) -> Column:
    """Seven asterisks and the last four digits of the value's digits."""
    value = col(c)
    digits = F.regexp_replace(value, r"[^0-9]", "")
    masked = F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("*******"), F.right(digits, F.lit(4)))
    )
    return _clear_or(value, masked, principal, CLEAR_PERSONAL)


def mask_address(c, principal: Principal) -> Column:
    return _clear_or(col(c), F.lit(MASKED_ADDRESS), principal, CLEAR_PERSONAL)


def mask_medical_history(c, principal: Principal) -> Column:
    return _clear_or(col(c), F.array(F.lit(MASKED_HISTORY)), principal, CLEAR_PERSONAL)


def mask_insurance_number(c, principal: Principal) -> Column:
    return _clear_or(col(c), F.lit(MASKED_INSURANCE_NUMBER), principal, CLEAR_INSURANCE_NUMBER)


# Which mask guards which patient column; any table with these columns can be masked.
PATIENT_MASKS = {
    "first_name": mask_name,
    "last_name": mask_name,
    "ssn": mask_ssn,
    "email": mask_email,
    "phone": mask_phone,
    "address": mask_address,
    "medical_history": mask_medical_history,
    "insurance_number": mask_insurance_number,
}
