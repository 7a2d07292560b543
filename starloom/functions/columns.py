"""Column expressions shared by the jobs.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY2 = DecimalType(18, 2)
SUM4 = DecimalType(29, 4)
WIDE4 = DecimalType(38, 4)

MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def title_key(c: Column | str) -> Column:
    """Job titles compare without regard to case or trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a missing part counts as empty text."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def money2(c: Column | str) -> Column:
    """Round to two decimals, half away from zero, as decimal(18,2)."""
    return col(c).cast(MONEY2)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "MM")


def line_amount(qty: Column | str = "order_qty", price: Column | str = "unit_price",
                discount: Column | str = "unit_price_discount") -> Column:
    """order_qty x unit_price x (1 - discount), rounded to 4 decimals half away from zero.

    The casts keep the product exact (at most 38 digits, 8 decimals) before the
    single rounding step; the default decimal widening would round it twice.
    """
    gross = (col(qty).cast(DecimalType(10, 0)) * col(price)).cast(SUM4)
    kept = (F.lit(1) - col(discount)).cast(DecimalType(8, 4))
    return F.round(gross * kept, 4).cast(WIDE4)


def line_gross(qty: Column | str = "order_qty", price: Column | str = "unit_price") -> Column:
    """order_qty x unit_price, exact (quantities may be summed counts)."""
    return (col(qty).cast(DecimalType(18, 0)) * col(price)).cast(WIDE4)


def week_of_year_sunday(d: Column | str) -> Column:
    """Week of the year where 1 January is in week 1 and weeks start on Sunday."""
    d = col(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def day_name(d: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(col(d), "EEEE")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is null or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))
