"""Reporting period helpers. A month is dated by its first day, and a period by its last month."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, pmod, try_divide, when

# Months per period for the monthly, quarterly and annual frequencies.
FREQUENCY_MONTHS = {"M": 1, "Q": 3, "A": 12}


def period_months(frequency: Column) -> Column:
    """Return the period length in months, or null for an unknown frequency."""
    return coalesce(
        *(when(frequency == code, months) for code, months in FREQUENCY_MONTHS.items())
    )


def is_period_end(day: Column | str, months: Column | str) -> Column:
    """Check whether a date is the first day of a period's last month."""
    return (F.day(day) == 1) & (pmod(F.month(day), months) == 0)


def period_number(day: Column | str, months: Column | str) -> Column:
    """Return the sequential index of the period that ends in the given date's month."""
    return try_divide(F.year(day) * 12 + F.month(day), months).cast("int")


def subtract_months(day: date, months: int) -> date:
    """Return the first day of the month ``months`` months before the given date."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def flash_cutoff(reporting_date: date, days: int) -> datetime:
    """Return midnight ``days`` after the reporting date, from which positions count as late."""
    return datetime.combine(reporting_date + timedelta(days=days), time.min)
