"""Map the categories of a categorical feature to numeric values (weights or indexes)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from loanrisk.functions.bands import MISSING, PLACEHOLDER_CODES, normalize_code
from loanrisk.functions.columns import map_lookup


@dataclass(frozen=True)
class CategoryLookup:
    """Lookup table with one value per (feature, category). A null category matches null codes.

    If the table is small enough to collect, ``rows`` holds its contents, which are inlined in the
    query plan as literals. Otherwise ``rows`` is None and the table is joined.
    """

    table: DataFrame
    rows: Sequence[tuple] | None

    def attach(
        self, records: DataFrame, features: Sequence[str], suffix: str
    ) -> DataFrame:
        """Add ``<feature><suffix>`` with the normalized code's value, or null if unmatched."""
        if self.rows is not None:
            return records.withColumns(
                {name + suffix: self._inline(name) for name in features}
            )
        lookup_df = self.table.toDF("feature", "category", "number")
        for name in features:
            feature_lookup_df = lookup_df.filter(col("feature") == name).select(
                "category", col("number").cast("double").alias(name + suffix)
            )
            join_condition = normalize_code(name).eqNullSafe(col("category"))
            records = records.join(feature_lookup_df, join_condition, "left").drop(
                "category"
            )
        return records

    def _inline(self, feature: str) -> Column:
        values_by_code = get_values_by_raw_code(self.rows, feature)
        if_null = values_by_code.pop(None, None)
        lookup = map_lookup(feature, values_by_code)
        return (
            lookup
            if if_null is None
            else when(isnull(feature), if_null).otherwise(lookup)
        )


def get_values_by_raw_code(
    rows: Sequence[tuple], feature: str
) -> dict[str | None, float | None]:
    """Return a feature's lookup values keyed by raw code, to avoid normalizing every record."""
    values_by_code = {row[1]: row[2] for row in rows if row[0] == feature}
    return values_by_code | dict.fromkeys(
        PLACEHOLDER_CODES, values_by_code.get(MISSING)
    )
