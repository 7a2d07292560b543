"""Column expressions: text keys, names, money rounding, dates and line amounts."""

from starloom.functions.columns import (
    MONEY2,
    SUM4,
    WIDE4,
    day_name,
    full_name,
    line_amount,
    line_gross,
    money2,
    month_start,
    safe_ratio,
    title_key,
    utc_date,
    week_of_year_sunday,
)

__all__ = [
    "MONEY2", "SUM4", "WIDE4", "day_name", "full_name", "line_amount", "line_gross",
    "money2", "month_start", "safe_ratio", "title_key", "utc_date", "week_of_year_sunday",
]
