"""Date expressions that are independent of the session time zone and time parser policy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    regexp_extract,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
PARTIAL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def days_late() -> Column:
    """Return the number of days from a record's ``run_date`` to its UTC landing date."""
    return datediff(utc_date("landed_at"), "run_date")


def has_landed_since(day: date | None) -> Column:
    """Check whether a record landed on or after a UTC date, using a predicate that allows file skipping."""
    return (
        lit(True) if day is None else expr(f"landed_at >= TIMESTAMP '{day} 00:00:00Z'")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def partial_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` as the first day of that period, or null if invalid."""
    return when(text.rlike(PARTIAL_DATE_PATTERN), text.try_cast("date"))


def leading_year(text: Column | str) -> Column:
    """Extract the leading four-digit year and ignore the rest of the string. Return null if there is none."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}", 0).try_cast("int")
