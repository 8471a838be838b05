"""Calendar parts of zone-less sale times.

Sale times are timestamp_ntz, so none of these shifts by the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales are valid from the start of 2020 up to, not including, the start of 2025.
SALES_PERIOD_START = dt.datetime(2020, 1, 1)
SALES_PERIOD_END = dt.datetime(2025, 1, 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_number(ts: Column | str) -> Column:
    return F.year(_c(ts)).cast("bigint")


def month_number(ts: Column | str) -> Column:
    return F.month(_c(ts)).cast("bigint")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_c(ts)).cast("bigint")


def day_of_week(ts: Column | str) -> Column:
    """Full English weekday name, Monday..Sunday."""
    return F.date_format(_c(ts), "EEEE")


def sale_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def in_sales_period(ts: Column | str) -> Column:
    """True inside [2020-01-01, 2025-01-01); NULL for a NULL time."""
    c = _c(ts)
    return (c >= ntz_literal(SALES_PERIOD_START)) & (c < ntz_literal(SALES_PERIOD_END))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal; built from text so that neither the
    Python process's nor the session's time zone shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
