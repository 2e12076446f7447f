"""Tests for models evaluated on held-out loans or out-of-time months."""

import numpy as np
import pandas as pd
import pytest

from loanrisk.functions.bands import RISK_STATES
from loanrisk.plans import model_data, training
from loanrisk.schemas import DELINQUENCY_COLUMN, LABEL_COLUMN, PERIOD_COLUMN
from tests.compare import assert_same_rows, query
from tests.scores import log_loss, roc_auc
from tests.tables import make_loan_history, write_inputs

FORWARD_OUTCOMES_SQL = f"""
SELECT loan_id, reporting_month,
    CASE WHEN reporting_month <= '2024-12' THEN 'train'
        WHEN reporting_month <= '2025-06' THEN 'test' ELSE 'score' END AS side,
    CASE WHEN side <> 'score' THEN CAST(EXISTS (
        FROM standing later WHERE later.loan_id = now.loan_id AND later.{LABEL_COLUMN} = 1
            AND date_diff('month', now.reporting_date, later.reporting_date) BETWEEN 1 AND 6
    ) AS INT) END
FROM standing now WHERE {DELINQUENCY_COLUMN} BETWEEN 0 AND 2
"""
MONTHLY_TRANSITIONS_SQL = """
SELECT loan_id, from_month, from_state, to_state FROM edges
WHERE to_month = strftime(reporting_date + INTERVAL 1 MONTH, '%Y-%m')
"""


def write_modified_inputs(input_dir, odd_rows, predicate, **overrides):
    panel = [
        row | overrides if predicate(row) else row for row in odd_rows["loan_months"]
    ]
    return write_inputs(input_dir, **odd_rows | {"loan_months": panel})


def assert_same_probabilities(left: pd.DataFrame, right: pd.DataFrame, keys: list[str]):
    assert len(left) > 0
    left, right = (pdf.sort_values(keys, ignore_index=True) for pdf in (left, right))
    pd.testing.assert_frame_equal(left, right, atol=1e-4)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write loans whose second-month default rate rises with channel 'B' and high unemployment."""
    rng = np.random.default_rng(1)
    rows = []
    unemployment_rates = [4, 10] * 6
    for month, rate in enumerate(unemployment_rates[:-1]):
        for loan_index in range(300):
            channel = "RB"[loan_index % 2]
            is_default = rng.random() < 0.05 + 0.2 * (channel == "B") + 0.2 * (
                rate == 10
            )
            statuses = ["-"] * month + [0, 3 * int(is_default)]
            rows += make_loan_history(
                f"{month}/{loan_index}", statuses, 20 * len(rows), channel=channel
            )
    observations = [
        ("UNRATE", f"2025-{n:02d}-01", str(rate))
        for n, rate in enumerate(unemployment_rates, start=1)
    ]
    input_dir = tmp_path_factory.mktemp("planted")
    return write_inputs(input_dir, loan_months=rows, macro_observations=observations)


@pytest.mark.parametrize(
    ("model", "chance"),
    [(training.next_state_model, "p_90_plus_dpd"), (training.forward_pd_model, "pd")],
)
def test_learns_simulated_channel_and_unemployment_effects(
    spark, planted_dir, model, chance
):
    scored = model(spark, planted_dir, train_through="2025-09").toPandas()
    first_month_pds = (
        scored.sort_values(scored.columns[1]).groupby("loan_id")[chance].first()
    )
    assert first_month_pds["10/1"] > 1.5 * first_month_pds["10/0"]
    assert first_month_pds["9/0"] > 1.5 * first_month_pds["10/0"]


class TestLoanHoldout:
    def test_is_calibrated_and_outperforms_credit_score_on_holdout(
        self, spark, large_dir
    ):
        scored = training.pd_model_loan_holdout(spark, large_dir).toPandas()
        train = scored[scored.side == "train"]
        test = scored[scored.side == "test"]
        assert train.pd.mean() == pytest.approx(train[LABEL_COLUMN].mean(), abs=0.001)
        assert log_loss(train[LABEL_COLUMN], train.pd) < log_loss(
            train[LABEL_COLUMN], train[LABEL_COLUMN].mean()
        )

        credit_scores = dict(
            query(large_dir, "SELECT record_id, borrower_credit_score FROM records")
        )
        baseline = test.assign(score=test.record_id.map(credit_scores)).dropna()
        assert roc_auc(test[LABEL_COLUMN], test.pd) > roc_auc(
            baseline[LABEL_COLUMN], -baseline.score
        )

    def test_scores_deduplicated_records_with_known_status_split_by_loan(
        self, spark, odd_dir
    ):
        scored = training.pd_model_loan_holdout(spark, odd_dir).collect()
        expected_sql = f"SELECT record_id, loan_id, {LABEL_COLUMN} FROM standing WHERE {DELINQUENCY_COLUMN} NOTNULL"
        assert_same_rows([row[:3] for row in scored], query(odd_dir, expected_sql))
        loan_splits = dict(
            model_data.split_by_loan(spark, odd_dir).select("loan_id", "side").collect()
        )
        assert all(
            row.side == loan_splits[row.loan_id] and 0 < row.pd < 1 for row in scored
        )

    def test_holdout_loans_do_not_leak_into_training(
        self, spark, odd_dir, odd_rows, tmp_path
    ):
        before = training.pd_model_loan_holdout(spark, odd_dir).toPandas()
        holdout_loan_ids = set(before[before.side == "test"].loan_id)
        modified_dir = write_modified_inputs(
            tmp_path,
            odd_rows,
            lambda row: row["loan_id"] in holdout_loan_ids,
            current_loan_delinquency=9,
            channel="unseen",
            dti=99.0,
        )
        after = training.pd_model_loan_holdout(spark, modified_dir).toPandas()
        assert after.pd.notna().all()
        train_filter = "side == 'train'"
        assert_same_probabilities(
            before.query(train_filter), after.query(train_filter), ["record_id"]
        )


class TestForwardDefault:
    def test_outperforms_current_delinquency_out_of_time(self, spark, large_dir):
        test = (
            training.forward_pd_model(spark, large_dir)
            .where("side = 'test'")
            .toPandas()
        )
        statuses = query(
            large_dir,
            f"SELECT loan_id, reporting_month, {DELINQUENCY_COLUMN} FROM standing",
        )
        test = test.merge(
            pd.DataFrame(statuses, columns=["loan_id", "reporting_month", "behind"])
        )
        assert roc_auc(test.outcome, test.pd) > roc_auc(test.outcome, test.behind)

        outcomes = query(large_dir, FORWARD_OUTCOMES_SQL)
        train_default_rate = np.mean([row[3] for row in outcomes if row[2] == "train"])
        assert log_loss(test.outcome, test.pd) < log_loss(
            test.outcome, train_default_rate
        )

    def test_splits_and_outcomes_match_reference_sql(self, spark, odd_dir):
        scored = training.forward_pd_model(spark, odd_dir).collect()
        assert_same_rows(
            [row[:4] for row in scored], query(odd_dir, FORWARD_OUTCOMES_SQL)
        )
        assert all(0 <= row.pd <= 1 for row in scored)

    def test_future_months_do_not_leak_into_pds(
        self, spark, odd_dir, odd_rows, tmp_path
    ):
        modified_dir = write_modified_inputs(
            tmp_path,
            odd_rows,
            lambda row: row[PERIOD_COLUMN] == "092025",
            current_loan_delinquency=9,
        )
        keys = ["loan_id", "reporting_month"]
        before, after = (
            training.forward_pd_model(spark, input_dir)
            .where("reporting_month < '2025-09'")
            .toPandas()
            for input_dir in (odd_dir, modified_dir)
        )
        assert_same_probabilities(before[[*keys, "pd"]], after[[*keys, "pd"]], keys)

    def test_predicts_smoothed_rate_when_no_loans_default(self, spark, tmp_path):
        input_dir = write_inputs(
            tmp_path, loan_months=make_loan_history("a", [0, 1, 0])
        )
        scored = training.forward_pd_model(spark, input_dir, train_through="2025-02")
        assert [row.pd for row in scored.collect()] == [0.25] * 3


class TestNextState:
    def test_outperforms_transition_matrix_out_of_time(self, spark, large_dir):
        scored = training.next_state_model(spark, large_dir).toPandas()
        probabilities = scored.filter(like="p_").to_numpy()
        from_idx, to_idx = (
            scored[name].map(RISK_STATES.index) for name in ("from_state", "to_state")
        )

        counts = np.ones((5, 5))
        for *_, from_state, to_state in query(
            large_dir, f"{MONTHLY_TRANSITIONS_SQL} AND to_month <= '2025-09'"
        ):
            counts[RISK_STATES.index(from_state), RISK_STATES.index(to_state)] += 1
        matrix = counts / counts.sum(axis=1, keepdims=True)
        assert (
            np.log(probabilities[scored.index, to_idx]).mean()
            > np.log(matrix[from_idx, to_idx]).mean()
        )
        assert scored[scored.from_state == "Current"].p_30_dpd.nunique() > 1

    def test_out_of_time_transitions_have_probabilities_summing_to_one(
        self, spark, odd_dir
    ):
        scored = training.next_state_model(spark, odd_dir).collect()
        expected = query(odd_dir, f"{MONTHLY_TRANSITIONS_SQL} AND to_month > '2025-09'")
        assert_same_rows([row[:4] for row in scored], expected)
        probabilities = np.array([row[4:] for row in scored])
        assert (probabilities > 0).all()
        assert probabilities.sum(axis=1) == pytest.approx(1)

    def test_predicts_uniform_distribution_without_training_transitions(
        self, spark, tmp_path
    ):
        input_dir = write_inputs(tmp_path, loan_months=make_loan_history("a", [0, 1]))
        (transition,) = training.next_state_model(
            spark, input_dir, train_through="2024-01"
        ).collect()
        assert transition[4:] == pytest.approx([0.2] * 5)
