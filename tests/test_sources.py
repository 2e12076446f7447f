"""Tests for input readers, sinks, scratch storage and KeyedTable."""

import gzip
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from loanrisk.operators.small_tables import create_local_df
from loanrisk.plans import economy, model_data
from loanrisk.sources import raw_files, scratch, sinks
from loanrisk.sources.inputs import Inputs
from loanrisk.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows, read_single_csv
from tests.tables import make_arrow_table, make_loan_history


def test_job_fails_on_missing_columns_or_table(spark, tmp_path):
    panel = make_arrow_table("loan_months", make_loan_history("a", [0]))
    pq.write_table(
        panel.drop(["channel", "loan_purpose"]), tmp_path / "loan_months.parquet"
    )
    with pytest.raises(
        ValueError, match="loan_months.parquet, .* absent: channel, loan_purpose"
    ):
        model_data.normalize_categories(spark, tmp_path)
    with pytest.raises(AnalysisException, match="macro_observations.parquet"):
        economy.macro_monthly(spark, tmp_path)


def test_extra_columns_and_column_order_are_ignored(spark, tmp_path):
    panel = make_arrow_table("loan_months", make_loan_history("a", [0]))
    extended_panel = panel.select(panel.column_names[::-1]).append_column(
        "month", [["unused"]]
    )
    pq.write_table(extended_panel, tmp_path / "loan_months.parquet")
    assert Inputs(spark, tmp_path).panel().toArrow().to_pylist() == panel.to_pylist()


def test_line_ids_follow_file_and_line_order_across_file_splits(spark, tmp_path):
    q1_lines, q2_lines, q3_lines = (
        [f"{prefix} {n}" for n in range(400)] for prefix in "abc"
    )
    (tmp_path / "2025Q2.csv").write_text("\r\n".join(q2_lines), newline="")
    (tmp_path / "2025Q1.csv").write_text("\n".join(q1_lines) + "\n")
    (tmp_path / "2025Q3.csv.gz").write_bytes(
        gzip.compress("\n".join(q3_lines).encode())
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    lines = sorted(raw_files.read_loan_files(small_split_session, tmp_path).collect())
    assert [line.line_text for line in lines] == q1_lines + q2_lines + q3_lines
    assert len({line.line_id for line in lines}) == len(lines)
    assert lines[0].file_name == "2025Q1.csv"


def test_embedded_carriage_return_does_not_split_line(spark, tmp_path):
    (tmp_path / "delivery.csv").write_bytes(b"A\rB\r\nC\n")
    lines = sorted(raw_files.read_loan_files(spark, tmp_path).collect())
    assert [line.line_text for line in lines] == ["A\rB", "C"]


def test_macro_reader_takes_series_name_from_header_and_preserves_types(
    spark, tmp_path
):
    macro_dir = tmp_path / "macro_series"
    macro_dir.mkdir()
    (macro_dir / "a.csv").write_text(
        "observation_date,UNRATE\n2025-01-01,4\n2025-02-01,.\n"
    )
    (macro_dir / "b.csv").write_text(
        "observation_date,MORTGAGE30US\n2025-01-02,6\n2025-01-09,7\n"
    )
    assert_same_rows(
        economy.macro_monthly(spark, tmp_path).collect(),
        [
            ("2025-01", None, 6.5, 4.0, None, None),
            ("2025-02", None, None, None, None, None),
        ],
    )


def test_macro_reader_fails_on_missing_header(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("2025-01-01,4\n")
    with pytest.raises(SparkRuntimeException, match="no header .* in .*bare.csv"):
        raw_files.read_macro_files(spark, tmp_path).collect()


def test_report_round_trips_as_single_sorted_standard_csv(spark, tmp_path):
    names = [
        'say "hi"',
        " padded ",
        "a,b",
        "two\nlines",
        "Zoë 東",
        "007",
        "back\\slash",
    ]
    report_df = create_local_df(
        spark, enumerate(names), "place int, name string"
    ).repartition(4)
    sinks.write_csv_report(report_df, str(tmp_path), ["place"])
    assert [row["name"] for row in read_single_csv(tmp_path)] == names
    reloaded_df = sinks.read_csv(spark, str(tmp_path), report_df.schema)
    assert_same_rows(reloaded_df.collect(), enumerate(names))


def test_table_overwrite_removes_stale_partitions(spark, tmp_path):
    dynamic_session = spark.newSession()
    dynamic_session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for month in ("2025-01", "2025-02"):
        df = create_local_df(dynamic_session, [(month, 1)], "month string, loans int")
        stored_df = sinks.write_table(df, str(tmp_path), partition_by=["month"])
    assert stored_df.collect() == [("2025-02", 1)]


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(spark, "anything")


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), ["key"])

    @pytest.fixture
    def rows(self, spark):
        return lambda **values: create_local_df(
            spark, values.items(), "key string, value int"
        )

    def test_read_returns_latest_row_per_key(self, table, rows):
        table.upsert(rows(a=1, b=1), 0)
        table.upsert(rows(b=None, c=2), 1, label="second")
        assert dict(table.read().collect()) == {"a": 1, "b": None, "c": 2}
        assert dict(table.read(as_of=0).collect()) == {"a": 1, "b": 1}
        assert table.version_labelled("second") == 1

    def test_uncommitted_version_is_ignored_and_can_be_retried(
        self, table, rows, tmp_path
    ):
        table.upsert(rows(a=1), 0)
        table.upsert(rows(a=2, lost=2), 1, label="second")
        next(tmp_path.glob("*second/_SUCCESS")).unlink()
        assert dict(table.read().collect()) == {"a": 1}
        assert table.version_labelled("second") is None
        table.upsert(rows(a=3), 1, label="second")
        assert dict(table.read().collect()) == {"a": 3}

    def test_compaction_limits_number_of_versions_read(self, table, rows):
        table = replace(table, compact_after=2)
        for version in range(6):
            table.upsert(rows(shared=version, **{f"own {version}": version}), version)
        assert dict(table.read().collect()) == {"shared": 5} | {
            f"own {n}": n for n in range(6)
        }
        assert table.read_versions().select("version").distinct().count() <= 3

    def test_upsert_rejects_older_version(self, table, rows):
        table.upsert(rows(a=1), 3)
        with pytest.raises(ValueError, match="already past version 2"):
            table.upsert(rows(a=2), 2)

    def test_read_before_first_write_raises_file_not_found(self, table):
        with pytest.raises(FileNotFoundError, match="no complete version"):
            table.read()
