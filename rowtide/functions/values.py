"""Column expressions for dates, timestamps and monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"

# Anchor with \A and \z because ^ and $ would accept a trailing newline.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal amount, returning null if it is malformed, overflows or needs rounding."""
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY_TYPE))


def scale_money(amount: Column, factor: Decimal) -> Column:
    """Return ``amount * factor`` rounded to the cent (half away from zero), or null on overflow."""
    return (amount * F.lit(factor)).try_cast(MONEY_TYPE)


def sum_or_zero(amount: Column) -> Column:
    """Sum the amounts, returning 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def year_month(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without using floating point."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, rounded down. The result is negative if ``end`` precedes ``start``."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)
