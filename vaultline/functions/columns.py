"""Reusable column expressions.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Time of day as 'H:m' or 'HH:mm:ss' with an optional fraction.
TIME_OF_DAY_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2})(\.[0-9]+)?)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """First character of each space-separated run upper case, the rest lower.

    Underscores and hyphens do not start a word ('NATIONAL_ID' -> 'National_id').
    """
    return F.initcap(col_(c))


def readable_label(c: str | Column) -> Column:
    """'ATM_WITHDRAWAL' -> 'ATM Withdrawal': underscores to spaces, title case,
    then the acronyms ATM and POS restored wherever 'Atm' / 'Pos' occur."""
    titled = F.initcap(F.regexp_replace(col_(c), "_", " "))
    return F.regexp_replace(F.regexp_replace(titled, "Atm", "ATM"), "Pos", "POS")


def strict_date(c: str | Column) -> Column:
    """Text that is exactly a valid yyyy-MM-dd date, else null (never raises)."""
    c = col_(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_utc_timestamp(c: str | Column) -> Column:
    """Text that is exactly a valid 'yyyy-MM-dd HH:mm:ss' instant in UTC, else null.

    The zone is part of the parsed text, so the result does not depend on the
    session time zone.
    """
    c = col_(c)
    return F.when(
        c.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ")),
    )


def hour_of_time_text(c: str | Column) -> Column:
    """Hour 0-23 of a time-of-day text ('7:5', '07:05:00.0000000'); null otherwise."""
    c = col_(c)
    h = F.regexp_extract(c, TIME_OF_DAY_PATTERN, 1)
    m = F.regexp_extract(c, TIME_OF_DAY_PATTERN, 2)
    s = F.regexp_extract(c, TIME_OF_DAY_PATTERN, 4)
    ok = (
        c.rlike(TIME_OF_DAY_PATTERN)
        & (h.try_cast("int") <= 23)
        & (m.try_cast("int") <= 59)
        & F.coalesce(s.try_cast("int") <= 59, s == "")
    )
    return F.when(ok, h.try_cast("int"))


def years_since(start: str | Column, as_of: dt.date) -> Column:
    """Calendar months from ``start`` to ``as_of`` (Spark's months_between) / 12,
    rounded half up to one decimal."""
    return F.round(F.months_between(F.lit(as_of), col_(start)) / 12, 1)


def mask_tail(c: str | Column, prefix: str, start: int, length: int) -> Column:
    """``prefix`` followed by ``length`` characters of ``c`` from ``start``
    (1-based; negative counts from the end).  Null stays null."""
    return F.concat(F.lit(prefix), F.substring(col_(c), start, length))


def pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 for whole numbers, rounded half up to 2 decimals; null when whole is 0.

    Exact halves such as 25.225 have no exact double, so the division is decimal."""
    exact = [col_(c).cast("decimal(12,0)") for c in (part, whole)]
    return F.round(F.try_divide(exact[0] * 100, exact[1]), 2).cast("double")
