"""Column expressions shared by the analyses: text, money, calendar and banding."""

from salescope.functions.banding import Band, band
from salescope.functions.calendar import (
    day_of_week,
    hour_of_day,
    in_sales_period,
    month_number,
    month_start,
    sale_date,
    year_number,
)
from salescope.functions.money import as_double, net_amount
from salescope.functions.text import (
    CANONICAL_CATEGORIES,
    CANONICAL_REGIONS,
    canonical_text,
    tidy_text,
)

__all__ = [
    "Band",
    "band",
    "day_of_week",
    "hour_of_day",
    "in_sales_period",
    "month_number",
    "month_start",
    "sale_date",
    "year_number",
    "as_double",
    "net_amount",
    "CANONICAL_CATEGORIES",
    "CANONICAL_REGIONS",
    "canonical_text",
    "tidy_text",
]
