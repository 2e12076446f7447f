"""Tests for the end-to-end pipeline on raw input files and for the CLI."""

import csv
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from loanrisk import cli
from loanrisk.plans import catalog, feeds, validation
from loanrisk.plans.end_to_end import run_end_to_end
from loanrisk.plans.shared_sql import edges
from loanrisk.sources.inputs import Inputs
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    query,
    read_single_csv,
    get_reference_sql,
)
from tests.tables import make_loan_history, write_inputs

EXPECTED_OUTPUTS = {
    *("cleaned_panel.parquet", "modeling_base.parquet", "input_counts"),
    *("macro_months.parquet", "macro_months_csv"),
    *("transitions", "transition_matrix_long", "transition_matrix_wide"),
    *("model", "model_metrics", "model_coefficients"),
    *("sample_counts", "confusion_matrix", "predictions_sample"),
    "new_loan_totals",
}
DELIVERED_TRANSITIONS_SQL = f""",
last_lines AS (
    SELECT DISTINCT ON (loan_id, reporting_date) * FROM line_records
    WHERE loan_id IS NOT NULL AND reporting_date IS NOT NULL ORDER BY line_id DESC
)
SELECT from_state, to_state, CAST(count(*) AS TEXT) FROM ({edges("last_lines")}) GROUP BY ALL
"""


@pytest.fixture(scope="module")
def delivered_files(tmp_path_factory, odd_rows):
    """Write the edge-case tables as raw files in the upstream delivery formats."""
    input_dir = tmp_path_factory.mktemp("delivered")
    for subdir, table in (
        ("loan_files", "loan_file_lines"),
        ("incoming", "arrival_json_lines"),
    ):
        (input_dir / subdir).mkdir()
        lines = [row["line_text"] + "\n" for row in odd_rows[table]]
        (input_dir / subdir / "1.txt").write_text(
            "".join(lines[:200]), encoding="utf-8"
        )
        (input_dir / subdir / "2.txt").write_text(
            "".join(lines[200:]), encoding="utf-8"
        )

    observations_by_series = defaultdict(list)
    for series, *observation in odd_rows["macro_observations"]:
        observations_by_series[series].append(observation)
    (input_dir / "macro_series").mkdir()
    for i, (series, observations) in enumerate(observations_by_series.items()):
        with (input_dir / "macro_series" / f"{i}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([("observation_date", series), *observations])
    return input_dir


@pytest.fixture(scope="module")
def finished_run(spark, delivered_files, tmp_path_factory):
    """Run the full pipeline and return its output directory and result."""
    output_dir = tmp_path_factory.mktemp("run")
    return output_dir, run_end_to_end(spark, delivered_files, output_dir)


def test_all_stages_write_expected_outputs(finished_run):
    output_dir, _ = finished_run
    assert {path.name for path in output_dir.iterdir()} == EXPECTED_OUTPUTS


def test_transitions_use_latest_line_per_loan_month(finished_run, odd_dir):
    output_dir, _ = finished_run
    matrix = [
        list(row.values())[:3]
        for row in read_single_csv(output_dir / "transition_matrix_long")
    ]
    assert_same_rows(matrix, query(odd_dir, DELIVERED_TRANSITIONS_SQL))


def test_stream_is_scored_with_newly_trained_model(
    spark, finished_run, odd_rows, tmp_path
):
    output_dir, totals = finished_run
    terms = spark.read.parquet(
        str(output_dir / "model" / "pd_model_terms.parquet")
    ).collect()
    expected_sql = f"""
    SELECT window_start, window_end, CAST(sum(new_loan_count) AS BIGINT) AS new_loan_count,
        sum(total_ead) AS total_ead, sum(avg_pd * new_loan_count) / sum(new_loan_count) AS avg_pd,
        sum(total_expected_loss) AS total_expected_loss
    FROM ({get_reference_sql(feeds.stream_growth_scoring)}) GROUP BY window_start, window_end
    """
    input_dir = write_inputs(tmp_path, **odd_rows | {"pd_model_terms": terms})
    assert_matches_sql(totals, expected_sql, input_dir)


def test_single_stage_runs_from_saved_outputs(spark, delivered_files, finished_run):
    output_dir, totals = finished_run
    mtimes_before = get_file_mtimes(output_dir)
    rerun_totals = run_end_to_end(spark, delivered_files, output_dir, stages=["stream"])
    assert_same_rows(rerun_totals.collect(), totals.collect())
    assert get_file_mtimes(output_dir) == mtimes_before


def test_reports_read_panel_and_model_from_pipeline_output(
    spark, delivered_files, finished_run, odd_dir
):
    output_dir, _ = finished_run
    inputs = Inputs(
        spark, delivered_files, model_dir=output_dir / "model", panel_dir=output_dir
    )
    calibration_df = validation.pd_calibration(spark, inputs)
    monthly_counts = (
        calibration_df.groupBy("reporting_month").sum("loan_records").collect()
    )
    expected_sql = "SELECT reporting_month, count(*) FROM line_records GROUP BY ALL"
    assert_same_rows(monthly_counts, query(odd_dir, expected_sql))


def test_unknown_stage_or_missing_upstream_output_raises(
    spark, delivered_files, tmp_path
):
    with pytest.raises(ValueError, match="prepare, migrate, train, stream"):
        run_end_to_end(spark, delivered_files, tmp_path, stages=["score"])
    with pytest.raises(AnalysisException, match="modeling_base"):
        run_end_to_end(spark, delivered_files, tmp_path, stages=["train"])


def test_cli_passes_options_and_writes_report(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "in", loan_months=make_loan_history("a", [0, 1, 2])
    )
    path_args = ["--input", str(input_dir), "--output", str(tmp_path / "out")]
    cli.main(["transition_matrix_by_horizon", *path_args, "--horizons", "2"])
    report_df = spark.read.parquet(
        str(tmp_path / "out" / "transition_matrix_by_horizon.parquet")
    )
    assert report_df.collect() == [(2, "Current", "60 DPD", 1, 1, 1.0)]
    assert "60 DPD" in capsys.readouterr().out


def test_cli_runs_streaming_job_with_trained_model(
    spark, delivered_files, finished_run, tmp_path
):
    options = {
        "input": delivered_files,
        "model": finished_run[0] / "model",
        "output": tmp_path / "out",
        "checkpoint": tmp_path / "progress",
        "files-per-batch": 1,
    }
    cli.main(
        [
            "stream_growth_scoring",
            *(f"--{name}={value}" for name, value in options.items()),
        ]
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "batch_0",
        "batch_1",
    }
    assert (tmp_path / "progress" / "commits" / "1").exists()


@pytest.mark.parametrize(
    ("flags", "months"), [([], 1), (["--year=2023"], 0), (["--all-years"], 2)]
)
def test_cli_filters_macro_months_by_year(spark, tmp_path, flags, months):
    observations = [("UNRATE", "2024-01-01", "4"), ("UNRATE", "2025-01-01", "5")]
    input_dir = write_inputs(tmp_path, macro_observations=observations)
    cli.main(["macro_monthly", f"--input={input_dir}", f"--output={tmp_path}", *flags])
    assert spark.read.parquet(str(tmp_path / "macro_monthly.parquet")).count() == months


def test_cli_help_and_docs_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(catalog()) <= set(capsys.readouterr().out.split())
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", documentation, re.MULTILINE) == list(catalog())
