"""Strict parsers for raw string columns. Malformed values become null instead of failing a job.

Spark's built-in casts accept more than the feeds allow ('NaN', '1d', '2025-3'), so each parser
validates the format with a regex first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    ltrim,
    nullif,
    unix_seconds,
    when,
)

from loanrisk.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return ltrim(text) == ""


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinity and NaN with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def parse_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, ignoring surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    text = as_column(text)
    parsed = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # ``finite_or_null`` evaluates its argument twice, which here would parse the string twice.
    return nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp as UTC, regardless of the session time zone."""
    text = as_column(text)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
