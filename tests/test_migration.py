"""Tests for transitions, the migration ledger and loan histories, using hand-checkable data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loanrisk.functions.months import parse_month_index
from loanrisk.operators import histories, migration
from loanrisk.operators.ledger import MigrationLedger
from loanrisk.operators.panel import standing_records
from loanrisk.plans import transitions
from tests.compare import assert_same_rows, get_file_mtimes, read_single_csv
from tests.tables import (
    make_dataframe,
    make_loan_history,
    make_loan_line,
    make_line_rows,
    make_record,
    write_inputs,
)

STATUSES = st.lists(st.sampled_from([0, 1, 2, 5, None, "-"]), max_size=15)


def standing(spark, rows):
    return standing_records(make_dataframe(spark, "loan_months", rows))


def test_transitions_use_calendar_order_and_latest_correction(spark):
    rows = [
        make_record(9, "a", "122024", 0),
        make_record(2, "a", "012025", 2),
        make_record(3, "a", "012025", 1),
        make_record(3, "a", "012025", 1),
        make_record(1, "a", "042025", None),
        make_record(4, "a", "132025", 0),
        make_record(5, None, "022025", 0),
    ]
    consecutive_edge = ("a", "2024-12", "2025-01", "Current", "30 DPD")
    gap_edge = ("a", "2025-01", "2025-04", "30 DPD", "Missing")
    for max_months, expected in (
        (None, [consecutive_edge, gap_edge]),
        (1, [consecutive_edge]),
    ):
        transitions_df = migration.transitions(
            standing(spark, rows), max_months=max_months
        )
        assert_same_rows(migration.build_edge_list(transitions_df).collect(), expected)


@given(loans=st.lists(STATUSES, max_size=6))
def test_transition_matrix_counts_all_but_last_record_per_loan(spark, loans):
    rows = [
        row
        for n, statuses in enumerate(loans)
        for row in make_loan_history(str(n), statuses, 100 * n)
    ]
    matrix = migration.compute_transition_matrix(
        migration.transitions(standing(spark, rows))
    ).collect()
    loan_ids = {row["loan_id"] for row in rows}
    assert sum(cell.transition_count for cell in matrix) == len(rows) - len(loan_ids)
    for state in {cell.from_state for cell in matrix}:
        probabilities = [
            cell.transition_probability for cell in matrix if cell.from_state == state
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_migration_job_writes_three_outputs_and_overwrites_on_rerun(spark, tmp_path):
    out = tmp_path / "out"
    for name, statuses in (("earlier", [2, 2, 2, 2, 2]), ("later", [0, 0, 1])):
        source = write_inputs(
            tmp_path / name, loan_months=make_loan_history("007", statuses)
        )
        transitions.build_transition_matrix(spark, source, out)

    edges_df = spark.read.csv(str(out / "transitions"), header=True).select(
        "loan_id", "to_state"
    )
    assert_same_rows(edges_df.collect(), [("007", "Current"), ("007", "30 DPD")])
    long_rows = read_single_csv(out / "transition_matrix_long")
    assert [row["to_state"] for row in long_rows] == ["30 DPD", "Current"]
    (wide_row,) = read_single_csv(out / "transition_matrix_wide")
    assert list(wide_row.values()) == ["Current", "0.5", "0.5", "", "", ""]


def test_backfilled_month_retracts_one_transition_and_adds_two(spark, tmp_path):
    lines = [
        make_loan_line(
            loan_id="gap", monthly_reporting_period="022025", current_loan_delinquency=1
        ),
        make_loan_line(
            loan_id="same", monthly_reporting_period="022025", current_actual_upb=1
        ),
    ]
    panel = (
        make_loan_history("gap", [0, "-", 2])
        + make_loan_history("same", [0, 0], 10)
        + make_loan_history("idle", [0, 0], 20)
    )
    source = write_inputs(
        tmp_path / "in", loan_months=panel, loan_file_lines=make_line_rows(lines)
    )
    out = tmp_path / "out"
    expected = [
        ("Current", "Current", 2, 0, 0, 2, 2 / 3),
        ("Current", "60 DPD", 1, 1, 0, 0, 0.0),
        ("Current", "30 DPD", 0, 0, 1, 1, 1 / 3),
        ("30 DPD", "60 DPD", 0, 0, 1, 1, 1.0),
    ]
    assert_same_rows(
        transitions.refresh_transition_counts(spark, source, out).collect(), expected
    )

    ledger = MigrationLedger.at(spark, out)
    assert ledger.transitions().count() == 4
    assert {row.loan_id for row in ledger.links.read_changes(1).collect()} == {
        "gap",
        "same",
    }

    mtimes = get_file_mtimes(out)
    assert_same_rows(
        transitions.refresh_transition_counts(spark, source, out).collect(), expected
    )
    assert get_file_mtimes(out) == mtimes


def test_ledger_update_reads_only_partitions_around_corrections(spark, tmp_path):
    ledger = MigrationLedger.at(spark, tmp_path)
    ledger.apply(standing(spark, make_loan_history("a", [0] * 8)), lit(0), version=0)
    required_partitions = {
        f"month={parse_month_index(f'2025-0{month}')}" for month in (3, 4, 5)
    }

    def corrupt_link_files(version, exclude=()):
        """Corrupt the version's link files so reading any non-excluded partition fails."""
        for path in tmp_path.glob(f"transition_links/*{version}-changes/*/*.parquet"):
            if path.parent.name not in exclude:
                path.write_bytes(b"unreadable")

    corrupt_link_files(0, exclude=required_partitions)
    ledger.apply(
        standing(spark, [make_record(20, "a", "042025", 1)]), lit(1), version=1
    )
    corrupt_link_files("[01]")
    ledger.apply(
        standing(spark, [make_record(21, "a", "092025", 2)]), lit(2), version=2
    )
    counts_df = ledger.change_report(2).select("from_state", "to_state", "count_after")
    assert_same_rows(
        counts_df.collect(),
        [
            ("Current", "Current", 5),
            ("Current", "30 DPD", 1),
            ("30 DPD", "Current", 1),
            ("Current", "60 DPD", 1),
        ],
    )


def test_spells_stay_open_until_cure_gap_or_unknown_status(spark):
    rows = make_loan_history("a", [1, 2, 0, 1, "-", 1, None, 4, 3])
    assert_same_rows(
        histories.find_delinquency_spells(standing(spark, rows)).collect(),
        [
            ("a", 1, "2025-01", "2025-02", 2, 2, "cured"),
            ("a", 2, "2025-04", "2025-04", 1, 1, "unknown"),
            ("a", 3, "2025-06", "2025-06", 1, 1, "unknown"),
            ("a", 4, "2025-08", "2025-09", 2, 4, "open"),
        ],
    )
