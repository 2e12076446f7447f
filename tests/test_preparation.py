"""Tests for the outputs and rerun behavior of the loan file ingestion jobs."""

from datetime import date

import pytest

from loanrisk.plans import preparation, records, transitions
from loanrisk.schemas import LOAN_FIELDS
from loanrisk.sources.inputs import Inputs
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    read_single_csv,
    read_single_json,
)
from tests.tables import make_loan_history, make_loan_line, make_line_rows, write_inputs

# The malformed lines are synthetic test data.
LINES = [
    make_loan_line(loan_id="001", current_loan_delinquency="03"),
    make_loan_line(loan_id="002", monthly_reporting_period="012026", dti="N/A"),
    make_loan_line(loan_id=None),
    make_loan_line(monthly_reporting_period="132025"),
    "|003|012025|R",
    "  ",
]
OBSERVATIONS = [("UNRATE", "2025-01-01", "4.5"), ("UNRATE", "2026-01-01", "5")]


@pytest.fixture
def delivery(tmp_path):
    return write_inputs(
        tmp_path / "in",
        loan_months=make_loan_history("001", [0, 0], first_record_id=50),
        loan_file_lines=make_line_rows(LINES),
        macro_observations=OBSERVATIONS,
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def load(spark, source, out):
    report_df = preparation.upsert_loan_deliveries(spark, source, out)
    return {
        (row.loan_id, row.reporting_month): (
            row.change_type,
            row.current_loan_delinquency,
        )
        for row in report_df.collect()
    }


def test_preparation_writes_all_outputs_and_overwrites_on_rerun(spark, delivery, out):
    first_run_rows = preparation.prepare_modeling_base(spark, delivery, out).collect()
    base_df = preparation.prepare_modeling_base(spark, delivery, out)

    assert_same_rows(base_df.collect(), first_run_rows)
    unemployment = {
        row.reporting_month: row.unemployment_rate for row in first_run_rows
    }
    assert unemployment == {"2025-01": 4.5, "2026-01": None, None: None}
    assert spark.read.parquet(str(out / "cleaned_panel.parquet")).count() == 5
    assert spark.read.parquet(str(out / "macro_months.parquet")).count() == 1
    (macro_row,) = read_single_csv(out / "macro_months_csv")
    assert (macro_row["reporting_month"], macro_row["unemployment_rate"]) == (
        "2025-01",
        "4.5",
    )
    assert read_single_json(out / "input_counts") == {
        "lines": 6,
        "rows": 5,
        "rows_with_all_columns": 4,
        "columns": 108,
        "columns_used": 26,
    }


def test_preparation_uses_configured_year(spark, delivery, out):
    base_df = preparation.prepare_modeling_base(
        spark, Inputs(spark, delivery, year=2026), out
    )
    assert base_df.dropna(subset="unemployment_rate").select("loan_id").collect() == [
        ("002",)
    ]


def test_every_line_is_accepted_rejected_or_skipped(spark, delivery, out):
    rejected_df = preparation.quarantine_loan_lines(spark, delivery, out)
    reasons = dict(rejected_df.select("line_id", "reason").collect())
    assert reasons == {3: "no_loan_id", 4: "bad_period", 5: "too_few_fields"}
    accepted_df = spark.read.parquet(str(out / "accepted_records.parquet"))
    assert dict(accepted_df.select("loan_id", "dti").collect()) == {
        "001": 30.0,
        "002": None,
    }
    assert read_single_json(out / "line_counts") == {
        "accepted": 2,
        "refused": 3,
        "skipped": 1,
    }


def test_delivery_upsert_is_idempotent(spark, delivery, out):
    merged = load(spark, delivery, out)
    assert merged == {
        ("001", "2025-01"): ("updated", 3),
        ("001", "2025-02"): ("kept", 0),
        ("002", "2026-01"): ("inserted", 0),
    }
    assert spark.read.parquet(str(out / "quarantine")).count() == 3
    mtimes = get_file_mtimes(out)
    assert load(spark, delivery, out) == merged
    assert get_file_mtimes(out) == mtimes


@pytest.mark.parametrize("unfinished", ["*-changes-*", "*"])
def test_interrupted_load_can_be_retried(spark, delivery, out, unfinished):
    merged = load(spark, delivery, out)
    for marker in out.glob(f"merged_panel/{unfinished}/_SUCCESS"):
        marker.unlink()
    assert load(spark, delivery, out) == merged


def test_reports_read_panel_as_of_latest_delivery(spark, delivery, out, tmp_path):
    correction = make_loan_line(
        loan_id="002", monthly_reporting_period="012026", servicer_name=None
    )
    later_delivery = write_inputs(
        tmp_path / "later", loan_file_lines=make_line_rows([correction])
    )
    load(spark, delivery, out)
    assert load(spark, later_delivery, out)["002", "2026-01"] == ("updated", 0)
    load(spark, delivery, out)

    merged_inputs = Inputs(spark, later_delivery, panel_dir=out)
    assert set(LOAN_FIELDS) <= set(merged_inputs.panel().columns)
    portfolio_df = records.latest_per_loan(spark, merged_inputs).select(
        "loan_id", "servicer_name"
    )
    assert dict(portfolio_df.collect()) == {"001": "First Servicer", "002": None}


def test_reordered_conflicting_lines_count_as_new_delivery(spark, out, tmp_path):
    for first_id, statuses in ((1, [0, 3]), (10, [3, 0])):
        lines = [
            make_loan_line(
                loan_id="a",
                monthly_reporting_period="022025",
                current_loan_delinquency=status,
            )
            for status in statuses
        ]
        source = write_inputs(
            tmp_path / str(first_id),
            loan_months=make_loan_history("a", [0]),
            loan_file_lines=make_line_rows(lines, first_id=first_id),
        )
        merged = load(spark, source, out)
        counts_df = transitions.refresh_transition_counts(spark, source, out)
    assert merged["a", "2025-02"] == ("updated", 0)
    assert dict(counts_df.select("to_state", "count_after").collect()) == {
        "Current": 1,
        "90+ DPD": 0,
    }


def test_merged_records_get_unique_ids_and_given_delivery_date(spark, out, tmp_path):
    source = write_inputs(
        tmp_path / "in",
        loan_months=make_loan_history(
            "a", [0, 0], first_record_id=0, delivered_on=date(2025, 2, 28)
        ),
        loan_file_lines=make_line_rows(
            [make_loan_line(loan_id=loan_id) for loan_id in "bc"], first_id=0
        ),
    )
    preparation.upsert_loan_deliveries(spark, source, out, delivered_on="2025-03-01")
    audit_df = records.panel_integrity_audit(
        spark, Inputs(spark, source, panel_dir=out)
    )
    assert audit_df.collect() == [("First Servicer", 4, 0, 0, 0, 4, 0, 2)]
