"""Export a scorecard as an MLlib pipeline for Spark applications that don't have this library."""

import re
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper

from loanrisk.models.categories import get_values_by_raw_code
from loanrisk.models.scorecard import Scorecard
from loanrisk.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

# An MLlib model must fit entirely in memory.
MAX_EXPORTED_TERMS = 100_000

_REGRESSION_CLASS = "org.apache.spark.ml.classification.LogisticRegressionModel"
_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 <=>+/-]*")


def to_mllib_model(scorecard: Scorecard) -> PipelineModel:
    """Build a pipeline of built-in stages that scores the 28 raw features, in batch or streaming.

    The first stage converts each feature to its effect on the log odds, imputing nulls and
    handling placeholder and unseen codes. The regression adds the effects to the intercept.
    """
    terms = scorecard.categories.table.limit(MAX_EXPORTED_TERMS + 1).collect()
    if len(terms) > MAX_EXPORTED_TERMS:
        raise ValueError(
            f"a model of over {MAX_EXPORTED_TERMS} terms is too large to export"
        )
    effects = [
        *map(scorecard.effect_sql, NUMERIC_FEATURES),
        *(
            _build_category_sql(name, get_values_by_raw_code(terms, name))
            for name in CATEGORICAL_FEATURES
        ),
    ]
    effect_cols = [f"{feature}_effect" for feature in FEATURES]
    select_list = ",\n".join(
        f"{effect} AS {name}" for effect, name in zip(effects, effect_cols)
    )
    # MLlib has no Python API for constructing a model from known coefficients.
    java_model = JavaWrapper._new_java_obj(
        _REGRESSION_CLASS,
        f"scorecard_{uuid.uuid4().hex}",
        Vectors.dense([1.0] * len(effect_cols)),
        scorecard.intercept,
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *,\n{select_list}\nFROM __THIS__"),
            VectorAssembler(inputCols=effect_cols, outputCol="features"),
            LogisticRegressionModel(java_model),
        ]
    )


def _build_category_sql(feature: str, weights: dict[str | None, float | None]) -> str:
    null_weight = weights.pop(None, None) or 0.0
    pairs = ", ".join(
        f"{_to_sql_literal(code)}, {weight or 0.0!r}D"
        for code, weight in weights.items()
    )
    lookup_sql = f"coalesce(try_element_at(map({pairs}), {feature}), 0D)"
    return f"if({feature} IS NULL, {null_weight!r}D, {lookup_sql})"


def _to_sql_literal(text: str) -> str:
    """Return a SQL literal unaffected by quoting, escaping and variable substitution settings."""
    return (
        f"'{text}'"
        if _PLAIN_TEXT.fullmatch(text)
        else f"string(X'{text.encode().hex()}')"
    )
