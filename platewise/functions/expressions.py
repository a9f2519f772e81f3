"""Scalar column expressions shared by the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,8)"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(col_or(first), F.lit(" "), col_or(last))


def scaled(amount: Column | str, servings: Column | str, fallback: bool = True) -> Column:
    """``servings * amount`` as an exact decimal(38,8).

    With ``fallback`` a NULL servings value keeps the base amount (a variable-quantity line
    is counted at one base serving); without it the product stays NULL.
    """
    amount, servings = col_or(amount), col_or(servings)
    product = servings * amount
    value = F.coalesce(product, amount) if fallback else product
    return value.cast(EXACT)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, exact for timestamps without time zone.

    Subtracting two zone-free timestamps gives a day-time interval that ignores the session
    time zone; its fields are summed into microseconds. (``timestamp_diff`` would route the
    values through the session zone and move a wall-clock time inside a daylight-saving gap
    by an hour.)
    """
    interval = col_or(end) - col_or(start)

    def field(name: str) -> Column:
        return F.extract(F.lit(name), interval)

    whole = (field("DAY").cast("bigint") * 86_400_000_000 + field("HOUR").cast("bigint") * 3_600_000_000
             + field("MINUTE").cast("bigint") * 60_000_000)
    return whole + (field("SECOND") * 1_000_000).cast("bigint")


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division of a bigint rounded toward negative infinity, computed exactly."""
    d = F.lit(denominator)
    return ((numerator - F.pmod(numerator, d)) / d).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col_or(ts)), "month")


def round_half_away_ratio(numerator: Column, count: Column) -> Column:
    """``numerator / count`` rounded to a whole number, halves away from zero, exactly.

    ``numerator`` is an exact decimal and ``count`` a positive integer. The quotient is split
    into its integer part and remainder with decimal ``pmod``, so no intermediate rounding can
    push a value just below one half over it.
    """
    magnitude = F.abs(numerator)
    remainder = F.pmod(magnitude, count)
    whole = ((magnitude - remainder) / count).cast("bigint")
    rounded = whole + F.when(remainder * 2 >= count, 1).otherwise(0)
    return F.when(numerator < 0, -rounded).otherwise(rounded)


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, so comparisons never depend on the session zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def within(value: Column, target: Column, threshold: float) -> Column:
    """``|value - target| < threshold``; unknown when either side is NULL.

    The difference is rounded to nine decimals first, so one that equals the threshold fails
    even if binary fractions put it a hair below.
    """
    return F.round(F.abs(value - target), 9) < F.lit(float(threshold))
