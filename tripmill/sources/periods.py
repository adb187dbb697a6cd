"""Helpers for the days (``YYYYMMDD``) and months (``YYYYMM``) used as job arguments and partition values."""

import calendar
import re
from datetime import date, timedelta


def to_date(day: str) -> date:
    """Parse a ``YYYYMMDD`` string, raising ``ValueError`` if it is not a valid date."""
    if not isinstance(day, str) or not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"expected a day as YYYYMMDD, got {day!r}")
    try:
        return date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError as error:
        raise ValueError(f"{day} is not a day of the calendar") from error


def checked_day(day: str) -> str:
    """Return ``day`` if it is a valid ``YYYYMMDD`` date, otherwise raise ``ValueError``."""
    to_date(day)
    return day


def checked_month(month: str) -> str:
    """Return ``month`` if it is a valid ``YYYYMM`` month, otherwise raise ``ValueError``."""
    if not isinstance(month, str) or not re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"expected a month as YYYYMM, got {month!r}")
    return month


def days_between(start_day: str, end_day: str) -> list[str]:
    """Return all days from ``start_day`` to ``end_day``, inclusive."""
    start_date = to_date(start_day)
    end_date = to_date(end_day)
    if end_date < start_date:
        raise ValueError(
            f"the last day {end_day} lies before the first day {start_day}"
        )
    dates = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day.isoformat().replace("-", "") for day in dates]


def days_in_month(month: str) -> list[str]:
    """Return all days in a month."""
    checked_month(month)
    _, num_days = calendar.monthrange(int(month[:4]), int(month[4:]))
    return days_between(f"{month}01", f"{month}{num_days}")


def days_in(period: str) -> list[str]:
    """Expand a month, a single day or a ``YYYYMMDD-YYYYMMDD`` range into a list of days."""
    start, separator, end = period.partition("-")
    return (
        days_in_month(period)
        if len(period) == 6
        else days_between(start, end if separator else start)
    )


def checked_period(period: str) -> str:
    """Return ``period`` if ``days_in`` can parse it, otherwise raise ``ValueError``."""
    days_in(period)
    return period
