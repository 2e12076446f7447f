"""Tests for report outputs and the reconciliation of their figures."""

import pytest

from loanrisk.operators.profiles import PROFILES
from loanrisk.plans import expected_loss, portfolio, records, validation
from loanrisk.schemas import EVENT_SCHEMA
from tests.compare import assert_same_rows, read_single_csv, read_single_json


def test_each_profile_is_single_sorted_csv_covering_all_rows(
    spark, odd_dir, odd_rows, tmp_path
):
    portfolio.profile_portfolio(spark, odd_dir, tmp_path)
    profiles = {name: read_single_csv(tmp_path / name) for name in PROFILES}
    for name, (group_columns, measures) in PROFILES.items():
        assert list(profiles[name][0]) == [*group_columns, *measures]
        assert sum(int(row[measures[0]]) for row in profiles[name]) == len(
            odd_rows["loan_months"]
        )

    counts = [int(row["count"]) for row in profiles["portfolio_by_state"]]
    assert counts == sorted(counts, reverse=True)
    statuses = [
        row["current_loan_delinquency"] for row in profiles["delinquency_counts"]
    ]
    assert statuses == ["", "-1", "0", "1", "2", "3", "7"]


def test_monthly_summary_registers_sql_view(spark, odd_dir, odd_rows, tmp_path):
    portfolio.monthly_portfolio_summary(spark, odd_dir, tmp_path)
    output_rows = read_single_csv(tmp_path / "monthly_portfolio_summary")
    months = [row["reporting_month"] for row in output_rows]
    assert months == sorted(months)
    risk_state_count = spark.sql(
        "SELECT count(risk_state) FROM mortgage_portfolio"
    ).first()[0]
    assert risk_state_count == len(odd_rows["loan_months"])


def test_classification_metrics_are_written_as_json(spark, odd_dir, tmp_path):
    metrics_df = validation.classification_metrics(spark, odd_dir, tmp_path)
    assert (
        read_single_json(tmp_path / "classification_metrics")
        == metrics_df.first().asDict()
    )


def test_top_expected_losses_are_written_in_rank_order(spark, odd_dir, tmp_path):
    expected_loss.top_expected_losses(spark, odd_dir, tmp_path, rows=20)
    output_rows = read_single_csv(tmp_path / "top_expected_losses")
    assert [int(row["loss_rank"]) for row in output_rows] == list(range(1, 21))
    losses = [round(float(row["expected_loss"]), 2) for row in output_rows]
    assert losses == sorted(losses, reverse=True)


def test_export_overwrites_previous_output(spark, sample_dir, odd_dir, tmp_path):
    records.export_scoring_events(spark, sample_dir, tmp_path)
    records.export_scoring_events(spark, odd_dir, tmp_path)
    exported_df = spark.read.schema(EVENT_SCHEMA).json(str(tmp_path / "scoring_events"))
    loans_df = records.latest_per_loan(spark, odd_dir).select("loan_id")
    assert_same_rows(exported_df.select("loan_id").collect(), loans_df.collect())


def test_expected_loss_rollforward_reconciles_to_closing_loss(spark, odd_dir):
    months = expected_loss.expected_loss_rollforward(spark, odd_dir).collect()
    assert months
    for month in months:
        effects = month.exposure_effect + month.lgd_effect + month.pd_effect
        reconciled_loss = (
            month.opening_loss + month.entered_loss - month.exited_loss + effects
        )
        assert reconciled_loss == pytest.approx(month.closing_loss)
