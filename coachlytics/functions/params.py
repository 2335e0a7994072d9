"""Parsing of time parameters given as strings, dates or datetimes (UTC)."""

from __future__ import annotations

import datetime as dt


def as_timestamp(value) -> dt.datetime:
    """A naive datetime read as UTC; dates mean midnight."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ").rstrip("Z")
    return dt.datetime.fromisoformat(text)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return as_timestamp(value).date()
    if isinstance(value, dt.date):
        return value
    return as_timestamp(value).date()


def first_date_at_or_after(moment: dt.datetime) -> dt.date:
    """The first date whose midnight is not before ``moment``."""
    day = moment.date()
    return day if moment == dt.datetime(day.year, day.month, day.day) else day + dt.timedelta(days=1)


def window_dates(as_of, days: int) -> tuple[dt.date, dt.date]:
    """Dates whose midnight lies in ``[as_of - days, as_of]``, as an inclusive date range.

    Turning the timestamp window into a date range lets the predicate reach
    the Parquet scan as a plain date filter.
    """
    end = as_timestamp(as_of)
    start = end - dt.timedelta(days=days)
    return first_date_at_or_after(start), end.date()


def next_month(day: dt.date) -> dt.date:
    """First day of the month after ``day``'s month."""
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def month_starts(first, last) -> list[dt.date]:
    """First days of every month from ``first`` to ``last``, inclusive."""
    a, b = as_date(first).replace(day=1), as_date(last).replace(day=1)
    out = []
    while a <= b:
        out.append(a)
        a = next_month(a)
    return out
