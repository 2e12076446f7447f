"""Shared helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    from_json,
    lit,
    map_from_entries,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, dtype: DataType | str) -> Column:
    """Build a nested literal that is sent to the JVM in one call, regardless of its size."""
    return from_json(lit(json.dumps(value)), dtype, {"mode": "FAILFAST"})


def map_lookup(key: ColumnOrName, mapping: Mapping[str, float | None]) -> Column:
    """Look up a string key in a small numeric mapping, returning null if it is absent."""
    entries = [{"key": k, "value": v} for k, v in mapping.items()]
    map_col = map_from_entries(
        nested_literal(entries, "array<struct<key: string, value: double>>")
    )
    return try_element_at(map_col, key)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum one or more columns from left to right."""
    return reduce(operator.add, columns)


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, as_column(amount))))


def logistic(log_odds: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-as_column(log_odds)))
