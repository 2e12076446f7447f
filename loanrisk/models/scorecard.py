"""A logistic model of default, stored as a table of terms and applied as column expressions.

Training exports the default model in this form, so batch jobs, streams and stress tests all share
the same scoring code.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loanrisk.functions.bands import PD_BANDS
from loanrisk.functions.columns import logistic
from loanrisk.models.categories import CategoryLookup
from loanrisk.operators.small_tables import collect_if_small
from loanrisk.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    require_columns,
)

INTERCEPT = "intercept"
DECISION_THRESHOLD = 0.5


class NumericTerm(NamedTuple):
    """A numeric feature's coefficient and its effect on the log odds when the value is null."""

    weight: float
    effect_if_null: float


@dataclass(frozen=True)
class Scorecard:
    """Models the log odds of default as an intercept plus one effect per feature."""

    intercept: float
    numeric: dict[str, NumericTerm]
    categories: CategoryLookup
    terms: DataFrame

    @classmethod
    def from_terms(cls, terms: DataFrame) -> Self:
        """Build a scorecard from a table with the columns feature, category, weight and fill_value.

        Multiple terms for the same numeric feature or the same category are summed. Terms for
        unknown features are ignored.
        """
        feature = col("feature")
        agg_exprs = (
            F.sum("weight").alias("weight"),
            expr("sum(weight * fill_value) AS filled"),
        )
        effects = terms.groupBy(feature, "category").agg(*agg_exprs)
        rows = collect_if_small(effects)
        categories = CategoryLookup(effects.drop("filled"), rows)
        if rows is None:
            numeric_terms_df = terms.filter(feature.isin(INTERCEPT, *NUMERIC_FEATURES))
            rows = numeric_terms_df.groupBy(feature).agg(*agg_exprs).collect()

        def sum_terms(name: str) -> NumericTerm:
            matches = [row for row in rows if row.feature == name]
            return NumericTerm(
                math.fsum(row.weight for row in matches),
                math.fsum(row.filled for row in matches),
            )

        numeric = {name: sum_terms(name) for name in NUMERIC_FEATURES}
        return cls(sum_terms(INTERCEPT).weight, numeric, categories, terms)

    def effect(self, feature: str) -> Column:
        """Return a numeric feature's contribution to the log odds."""
        return expr(self.effect_sql(feature))

    def with_log_odds(
        self, records: DataFrame, output_col: str = "log_odds"
    ) -> DataFrame:
        """Add the log odds to records that have all 28 features."""
        require_columns(records, FEATURES)
        weight_cols = [f"{feature}_weight" for feature in CATEGORICAL_FEATURES]
        effects = [
            *map(self.effect_sql, NUMERIC_FEATURES),
            *(f"zeroifnull({weight_col})" for weight_col in weight_cols),
        ]
        with_weights = self.categories.attach(records, CATEGORICAL_FEATURES, "_weight")
        log_odds = expr(" + ".join(effects)) + self.intercept
        return with_weights.withColumn(output_col, log_odds).drop(*weight_cols)

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``pd``, ``prediction`` and ``pd_band``."""
        return with_pd(self.with_log_odds(records))

    def effect_sql(self, feature: str) -> str:
        """Return ``effect`` as a Spark SQL expression string."""
        weight, effect_if_null = self.numeric[feature]
        if weight == 0:
            return f"if({feature} IS NULL, {effect_if_null!r}D, 0D)"
        return f"coalesce({feature}, {effect_if_null / weight!r}D) * {weight!r}D"


def with_pd(records: DataFrame) -> DataFrame:
    """Derive ``pd``, ``prediction`` and ``pd_band`` from ``log_odds``."""
    prediction = (col("pd") > DECISION_THRESHOLD).cast("int")
    return records.withColumn("pd", logistic("log_odds")).withColumns(
        {"prediction": prediction, "pd_band": PD_BANDS.band("pd")}
    )
