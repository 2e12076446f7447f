"""Tests that Newton's method converges to the full-data model regardless of initialization."""

import numpy as np
import pandas as pd

from loanrisk.models import multinomial, next_state
from loanrisk.plans import training
from tests.tables import make_loan_history, write_inputs


def test_newton_converges_to_mllib_probabilities_in_few_passes(
    spark, tmp_path, monkeypatch
):
    rng, rows = np.random.default_rng(3), []
    for loan in range(120):
        statuses = [
            (0, 1, 2, 3, None)[draw] for draw in rng.integers(3 + loan % 3, size=12)
        ]
        fields = {"channel": ("R", "B", None)[loan % 3], "dti": rng.uniform(10, 50)}
        rows += make_loan_history(str(loan), statuses, len(rows), **fields)
    source = write_inputs(tmp_path, loan_months=rows)

    def predict_probabilities() -> pd.DataFrame:
        return (
            training.next_state_model(spark, source)
            .orderBy("loan_id", "from_month")
            .toPandas()
        )

    pass_inputs = []
    original_loss_fn = multinomial._loss_and_derivatives

    def loss_spy(training_data, *args):
        pass_inputs.append(training_data)
        return original_loss_fn(training_data, *args)

    monkeypatch.setattr(multinomial, "_loss_and_derivatives", loss_spy)
    monkeypatch.setattr(next_state, "_STOPPING_RULE", {"tol": 1e-10, "maxIter": 200})
    mllib_probabilities = predict_probabilities()
    monkeypatch.setattr(next_state, "_STARTING_ROWS", 200)
    pd.testing.assert_frame_equal(
        predict_probabilities(), mllib_probabilities, atol=1e-4
    )
    assert 2 <= len(pass_inputs) <= 8
    assert pass_inputs[-1].count() == 120 * 8 + 25
