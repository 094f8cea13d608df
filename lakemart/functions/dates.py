"""Dates, date keys, fiscal periods and durations."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.model.conventions import TIMESTAMP_TYPE, UNKNOWN_ID

FISCAL_YEAR_FIRST_MONTH = 2
SECONDS = "decimal(14,2)"

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_BATCH_ID = r"\A(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)([0-5]\d)Z\z"


def utc_now() -> datetime:
    """Return the current UTC time, timezone-naive like all warehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is unaffected by time zone conversion."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)


def read_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date; return null if the format or date is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def batch_time(batch_id: Column) -> Column:
    """The time that a batch id such as 20240816T020000Z spells; null for any other id."""
    timestamp_text = F.regexp_replace(batch_id, _BATCH_ID, "$1-$2-$3 $4:$5:$6")
    return F.when(batch_id.rlike(_BATCH_ID), timestamp_text.try_cast(TIMESTAMP_TYPE))


def month_key(day: Column | str) -> Column:
    """Return the month as a yyyyMM integer key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key, or the unknown member's key if null."""
    return F.coalesce(month_key(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN_ID))


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def fiscal_year(day: Column | str) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return F.year(F.add_months(day, 1 - FISCAL_YEAR_FIRST_MONTH))


def fiscal_quarter(day: Column | str) -> Column:
    """Return the date's fiscal quarter."""
    return F.quarter(F.add_months(day, 1 - FISCAL_YEAR_FIRST_MONTH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, rounded to two decimal places with ties away from zero."""
    return (end - start).cast(SECONDS)
