"""Column expressions and numerical kernels."""

from messis.functions.dates import (
    calendar_features,
    format_day_first,
    month_from_parts,
    month_of_text,
    utc_date,
    utc_month,
)
from messis.functions.numbers import parse_locale_number
from messis.functions.text import commodity_of, significance_label

__all__ = [
    "calendar_features",
    "commodity_of",
    "format_day_first",
    "month_from_parts",
    "month_of_text",
    "parse_locale_number",
    "significance_label",
    "utc_date",
    "utc_month",
]
