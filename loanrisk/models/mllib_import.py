"""Import an externally trained MLlib pipeline as scorecard terms."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ImputerModel, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from loanrisk.models.scorecard import INTERCEPT
from loanrisk.operators.small_tables import create_local_df
from loanrisk.schemas import (
    CATEGORICAL_FEATURES,
    LOAN_FIELDS,
    NUMERIC_FEATURES,
    MODEL_TERMS_SCHEMA,
)


def extract_scorecard_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return scorecard terms that reproduce the PDs of a fitted MLlib pipeline.

    The stages must be string indexers and imputers on this package's features, followed by a
    vector assembler and a binomial logistic regression.
    """
    *preprocessing_stages, assembler, regression = model.stages
    if (type(assembler), type(regression)) != (
        VectorAssembler,
        LogisticRegressionModel,
    ):
        raise ValueError(
            "the model must end in a vector assembler and a logistic regression"
        )
    weights = dict(
        zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    )
    intercept, terms = regression.intercept, []

    for stage in preprocessing_stages:
        for col_index, (feature, output_col) in enumerate(_get_column_pairs(stage)):
            weight = weights.pop(output_col, 0.0)
            if isinstance(stage, ImputerModel) and feature in NUMERIC_FEATURES:
                mean = stage.surrogateDF.first()[feature]
                # Imputer preserves the column type, which truncates the mean for integer columns.
                fill_value = int(mean) if LOAN_FIELDS.get(feature) == "int" else mean
                terms.append((feature, "", weight, fill_value))
            elif (
                isinstance(stage, StringIndexerModel)
                and feature in CATEGORICAL_FEATURES
            ):
                labels = stage.labelsArray[col_index]
                intercept += weight * len(labels)
                for index, label in enumerate(labels):
                    terms.append((feature, label, weight * (index - len(labels)), 0.0))
            else:
                raise ValueError(f"cannot import {type(stage).__name__} on {feature}")
    if weights:
        raise ValueError(
            f"features are neither imputed nor indexed: {', '.join(weights)}"
        )
    return create_local_df(
        spark, [(INTERCEPT, "", intercept, 0.0), *terms], MODEL_TERMS_SCHEMA
    )


def _get_column_pairs(stage: Transformer) -> list[tuple[str, str]]:
    """Return a stage's (input column, output column) pairs."""
    if stage.hasParam("inputCols") and stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]
