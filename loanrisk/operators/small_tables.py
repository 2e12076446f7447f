"""Helpers for combining config tables (scenarios, rules, model terms) with large tables.

Config tables are usually tiny, but they are user-supplied, so their size is checked before they
are inlined into a query plan as literals. Larger tables fall back to an equivalent join.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from loanrisk.functions.columns import nested_literal

MAX_INLINE_ROWS = 2_000


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``MAX_INLINE_ROWS``."""
    rows = df.limit(MAX_INLINE_ROWS + 1).collect()
    return rows if len(rows) <= MAX_INLINE_ROWS else None


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, without using Python workers."""
    return spark.tvf.inline(_to_array_literal(rows, StructType.fromDDL(schema)))


def cross_join_variants(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Cross join ``df`` with a table of variants, such as stress scenarios.

    The Cartesian product is intentional. A small table is inlined and exploded within each task.
    """
    variant_rows = collect_if_small(variants)
    if variant_rows is None:
        return df.crossJoin(variants)
    return df.select("*", inline(_to_array_literal(variant_rows, variants.schema)))


def _to_array_literal(rows: Iterable[tuple], schema: StructType) -> Column:
    return nested_literal(
        [dict(zip(schema.names, row)) for row in rows], ArrayType(schema)
    )
