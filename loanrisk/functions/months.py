"""Calendar months as consecutive integer indices.

Operators store a month as ``12 * year + month - 1`` in a column named ``month``. This index is
cheap to sort, subtract and join on, and is formatted as yyyy-MM only for output. Years have four
digits, so a table with one row per month never exceeds 120,000 rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    get,
    greatest,
    length,
    lit,
    lpad,
    make_date,
    substring,
    when,
)

from loanrisk.functions.columns import ColumnOrName, as_column, nested_literal

PERIOD_PATTERN = "(?:0[1-9]|1[0-2])(?!0000)[0-9]{4}"


def parse_month_index(label: str) -> int:
    """Parse a yyyy-MM setting into a month index."""
    year, month = map(int, label.split("-"))
    if not 1 <= month <= 12:
        raise ValueError(f"{label!r} is not a month of the form yyyy-MM")
    return 12 * year + month - 1


def is_valid_period(period: ColumnOrName) -> Column:
    """Check whether a string is a valid MMyyyy period of exactly six digits."""
    return as_column(period).rlike(rf"^{PERIOD_PATTERN}\z")


def valid_period_to_month(period: ColumnOrName) -> Column:
    """Convert an MMyyyy string that has already passed ``is_valid_period`` to a month index."""
    month = substring(period, 1, 2)
    year = substring(period, 3, 4)
    return year.try_cast("int") * 12 + month.try_cast("int") - 1


def period_to_month(period: ColumnOrName) -> Column:
    """Convert an MMyyyy string to a month index, or null if it is invalid."""
    return when(is_valid_period(period), valid_period_to_month(period))


def date_to_month(date: ColumnOrName) -> Column:
    """Convert a date to a month index."""
    return F.year(date) * 12 + F.month(date) - 1


def label_to_month(label: ColumnOrName) -> Column:
    """Convert a yyyy-MM string to a month index."""
    return date_to_month(as_column(label).try_cast("date"))


def month_to_year(month: ColumnOrName) -> Column:
    """Return the calendar year of a month index."""
    return (as_column(month) / 12).cast("int")


def month_to_quarter(month: ColumnOrName) -> Column:
    """Convert a month index to a consecutive calendar quarter index."""
    return (as_column(month) / 3).cast("int")


def month_start_date(month: ColumnOrName) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(month_to_year(month), as_column(month) % 12 + 1, lit(1))


def format_month(month: ColumnOrName = "month") -> Column:
    """Format a month index as yyyy-MM."""
    return _format_period(
        as_column(month), [f"-{number:02d}" for number in range(1, 13)]
    )


def format_quarter(quarter: ColumnOrName = "quarter") -> Column:
    """Format a quarter index as yyyy-Qn."""
    return _format_period(as_column(quarter), ["-Q1", "-Q2", "-Q3", "-Q4"])


def reporting_month() -> Column:
    """Format the ``month`` column as the ``reporting_month`` output column."""
    return format_month().alias("reporting_month")


def _format_period(period: Column, suffixes: list[str]) -> Column:
    """Format a period index as its year followed by its month or quarter suffix."""
    year = call_function("div", period, lit(len(suffixes))).cast("string")
    suffix = get(nested_literal(suffixes, "array<string>"), period % len(suffixes))
    return concat(lpad(year, greatest(length(year), lit(4)), "0"), suffix)
