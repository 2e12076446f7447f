"""Predict loan-level transition probabilities from the current state and loan and macro data."""

from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, exp, greatest, isnull

from loanrisk.functions import markov, months
from loanrisk.functions.bands import CURRENT, RISK_STATES, STATE_SLUGS
from loanrisk.functions.columns import sum_columns
from loanrisk.models.features import FeatureEncoder, training_vectors
from loanrisk.models.multinomial import MAX_DUMMIES, fit_newton
from loanrisk.models.ridge import RidgeDesign
from loanrisk.models.sampling import TRAIN, assign_split
from loanrisk.operators.macro import with_last_known_indicators
from loanrisk.operators.migration import STATE_PAIR, transitions
from loanrisk.operators.panel import with_bands
from loanrisk.operators.small_tables import create_local_df
from loanrisk.schemas import FEATURES
from loanrisk.session import short_methods
from loanrisk.sources.scratch import materialize

_STATUSES = {
    f"from_{slug}": state for state, slug in STATE_SLUGS.items() if state != CURRENT
}
_STOPPING_RULE = {"tol": 1e-5, "maxIter": 100}
_STARTING_ROWS = 300_000


def next_state_chances(
    standing: DataFrame, observations: DataFrame, train_through: str
) -> DataFrame:
    """Fit a multinomial ridge regression on one-month transitions and score the holdout period.

    Transitions ending after ``train_through`` are held out. The predictors are the origin state
    and all 28 features of the origin record.
    """
    transitions_df = with_last_known_indicators(
        transitions(standing, max_months=1), observations
    )
    transitions_df = with_bands(transitions_df).select(
        "loan_id", "month", *STATE_PAIR, *FEATURES
    )
    with short_methods(transitions_df.sparkSession):
        transitions_df = materialize(transitions_df, "transitions")
    in_training = col("month") + 1 <= months.parse_month_index(train_through)
    design = RidgeDesign(
        FeatureEncoder.fit(transitions_df.filter(in_training)), list(_STATUSES)
    )
    status_features = {
        name: (col("from_state") == state).cast("double")
        for name, state in _STATUSES.items()
    }

    # Add one pseudo-observation of an average loan per state pair to avoid zero probabilities.
    pairs = product(RISK_STATES, repeat=2)
    prior = create_local_df(
        transitions_df.sparkSession, pairs, "from_state string, to_state string"
    )
    examples = transitions_df.filter(in_training).unionByName(
        prior, allowMissingColumns=True
    )
    label = array_position(markov.state_names(), col("to_state")) - 1
    weights = _fit_weights(
        examples.withColumns({"label": label, **status_features}), design
    )

    prob_cols = [f"p_{slug}" for slug in STATE_SLUGS.values()]
    holdout_df = transitions_df.filter(~in_training).withColumns(status_features)
    scores = design.with_scores(holdout_df, dict(zip(prob_cols, weights)))
    odds = scores.withColumns(
        {c: exp(col(c) - greatest(*prob_cols)) for c in prob_cols}
    )
    probabilities = odds.select(
        "loan_id",
        months.format_month().alias("from_month"),
        *STATE_PAIR,
        *((col(c) / sum_columns(map(col, prob_cols))).alias(c) for c in prob_cols),
    )
    with short_methods(transitions_df.sparkSession):
        return materialize(probabilities, "next-state-chances")


def _fit_weights(examples: DataFrame, design: RidgeDesign) -> np.ndarray:
    """Fit on all examples and return one row per next state: the intercept, then the weights.

    MLlib needs about a hundred passes, so on large inputs it only computes a warm start from a
    sample of loans. Newton's method then converges on the full dataset in a few passes.
    """
    row_count = design.encoder.row_count
    num_dummies = sum(design.encoder.dummy_counts().values())
    if row_count <= _STARTING_ROWS or num_dummies > MAX_DUMMIES:
        return _fit_mllib_weights(examples, design)
    is_sampled = assign_split("loan_id", _STARTING_ROWS / row_count) == TRAIN
    is_pseudo_observation = isnull("loan_id")
    initial_weights = _fit_mllib_weights(
        examples.filter(is_sampled | is_pseudo_observation), design
    )
    return fit_newton(examples, design, initial_weights, _STOPPING_RULE["tol"])


def _fit_mllib_weights(examples: DataFrame, design: RidgeDesign) -> np.ndarray:
    regression = LogisticRegression(
        family="multinomial", **_STOPPING_RULE, **design.penalty()
    )
    model = regression.fit(training_vectors(design.encode(examples), "label"))
    return np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
