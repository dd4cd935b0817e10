"""UTC calendar arithmetic on timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.functions.columns import col_


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(col_(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_timestamp(col_(ts)), F.lit(86400)) / 3600).cast("int")


def utc_bucket(ts: str | Column, seconds: int) -> Column:
    """Start (as epoch seconds) of the fixed ``seconds``-long bucket holding ``ts``."""
    s = F.unix_timestamp(col_(ts))
    return s - F.pmod(s, F.lit(seconds))
