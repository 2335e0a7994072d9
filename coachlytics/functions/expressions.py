"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlytics.functions.params import as_timestamp

# White space removed by JavaScript's String.prototype.trim: ASCII white
# space, Unicode space and line/paragraph separators (\p{Z}) and U+FEFF.
_TRIM_PATTERN = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def exact_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 decimals; 0 when ``whole`` is 0.

    Computed in whole numbers so that no binary fraction creeps in (23 of
    160 gives 14.38, where doubles give 14.37): the number of hundredths is
    ``floor((20000 * part + whole) / (2 * whole))``, taken exactly as
    ``(n - n % d) / d``.
    """
    p = part.cast("long")
    w = whole.cast("long")
    n = p * F.lit(20000) + w
    d = w * F.lit(2)
    hundredths = ((n - n % d) / d).cast("long")
    return F.when(w == 0, F.lit(0.0)).otherwise(hundredths / F.lit(100.0))


def trim_space(text: Column) -> Column:
    """Remove white space at both ends, tabs, no-break spaces and U+FEFF included."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def email_domain(email: Column) -> Column:
    """Text after the first '@' up to the next '@' or the end; null without an '@'."""
    return F.get(F.split(email, "@"), 1)


def email_local_part(email: Column) -> Column:
    """Text before the first '@'."""
    return F.get(F.split(email, "@"), 0)


def truthy_string(value: Column) -> Column:
    """JavaScript truthiness of a string: not null and not empty."""
    return value.isNotNull() & (value != F.lit(""))


def truthy_number(value: Column) -> Column:
    """JavaScript truthiness of a number: not null, not 0 and not NaN."""
    return value.isNotNull() & (value != F.lit(0)) & ~F.isnan(value.cast("double"))


def truthy_boolean(value: Column) -> Column:
    """JavaScript truthiness of a boolean: true."""
    return F.coalesce(value, F.lit(False))


def window_start(as_of: Column, days: int) -> Column:
    """``as_of`` minus ``days`` days, as a timestamp."""
    return as_of - F.make_dt_interval(F.lit(days))


def date_at_midnight(day: Column) -> Column:
    """A date read as midnight UTC (the session zone)."""
    return day.cast("timestamp")


def ts(value) -> Column:
    """A timestamp literal from a string, date or datetime, read as UTC.

    A datetime travels as text: as a literal it would be read in the zone of
    the machine that builds the plan.
    """
    if isinstance(value, dt.date):
        value = as_timestamp(value).isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def parse_json(text: Column) -> Column:
    """A VARIANT of one whole JSON value; null if the text is malformed or goes on after it."""
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(text))
