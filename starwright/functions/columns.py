"""Column expressions shared by the warehouse jobs.

All of these are built-in Spark expressions (JVM-side, inside whole-stage
code generation) except :func:`name_key`, which needs Unicode decomposition
and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The calendar dimension covers CALENDAR_DAYS days from CALENDAR_START; key 1
#: is the first day, so 2019-01-16 has key 2207.
CALENDAR_START = dt.date(2013, 1, 1)
CALENDAR_DAYS = 8000

#: Validity interval given to first versions of versioned members.
FIRST_VERSION_FROM = dt.date(2013, 1, 1)
OPEN_VERSION_UNTIL = dt.date(2040, 1, 1)
CURRENT = "C"
EXPIRED = "N"

#: Product types and revenue types as stored in the warehouse.
SALES_PRODUCT = "SalesProduct"
RENTAL_PRODUCT = "RentalProduct"
SALES = "sales"
RENTAL_DAILY = "rentals, daily"
RENTAL_WEEKLY = "rentals, weekly"

MICROS_PER_DAY = 86_400_000_000

LINE_AMOUNT = T.DecimalType(18, 2)
FACT_AMOUNT = T.DecimalType(9, 2)
TOTAL_AMOUNT = T.DecimalType(19, 2)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_literal(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def calendar_key(date_col: Column | str, start: dt.date = CALENDAR_START,
                 days: int = CALENDAR_DAYS) -> Column:
    """Calendar key of a date: day offset from ``start`` plus one, NULL outside the calendar.

    Matching a line's date against the calendar dimension is exactly this
    arithmetic, so lines resolve their date without a join.
    """
    offset = F.datediff(col(date_col), date_literal(start)) + 1
    return F.when((offset >= 1) & (offset <= days), offset.cast("int"))


def calendar_date(key_col: Column | str, start: dt.date = CALENDAR_START) -> Column:
    """The full date of a calendar key."""
    return F.date_add(date_literal(start), (col(key_col) - 1).cast("int"))


def utc_date(ts_col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts_col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_end(date_col: Column | str) -> Column:
    """The last microsecond (UTC) of a date, as a timestamp."""
    next_day = F.unix_date(col(date_col)).cast("long") + 1
    return F.timestamp_micros(next_day * F.lit(MICROS_PER_DAY) - 1)


def day_end_of(value: dt.date) -> dt.datetime:
    return dt.datetime.combine(value, dt.time(23, 59, 59, 999999), tzinfo=dt.timezone.utc)


def fits_decimal(amount: Column | str, precision: int, scale: int) -> Column:
    """True when a decimal value fits ``decimal(precision, scale)`` without overflow."""
    limit = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, 0))
    return F.abs(col(amount)) < limit


def prefix_match(a: Column | str, b: Column | str, length: int = 2) -> Column:
    """First ``length`` characters of both strings are equal; NULL on either side is no match.

    A value shorter than ``length`` compares whole.
    """
    left = F.substring(col(a), 1, length)
    right = F.substring(col(b), 1, length)
    return F.coalesce(left == right, F.lit(False))


def round_half_up(value: Column, scale: int, dtype: T.DecimalType) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(value, scale).cast(dtype)


def _fold_name(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", text.strip().casefold())
    return "".join(ch for ch in folded if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Name with surrounding blanks removed, case folded and accents dropped.

    ``' KALO '`` and ``'Kalö'`` both give ``'kalo'``; NULL stays NULL.
    """
    return names.map(_fold_name, na_action="ignore")
