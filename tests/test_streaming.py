"""Streams across batches, stops and repeated batches."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from loanrisk.plans import feeds
from loanrisk.sources.inputs import Inputs
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    read_single_csv,
    read_single_json,
    get_reference_sql,
)
from tests.tables import (
    make_arrival,
    make_arrow_table,
    make_event_line,
    append_input_file,
    write_inputs,
)

SOURCE_TABLE_BY_JOB = {
    feeds.stream_json_intake: "arrival_json_lines",
    feeds.stream_growth_scoring: "arrival_json_lines",
    feeds.stream_growth_totals: "loan_arrivals",
    feeds.stream_enriched_arrivals: "loan_arrivals",
    feeds.stream_scored_arrivals: "loan_arrivals",
    feeds.stream_window_upserts: "loan_arrivals",
    feeds.stream_new_loan_register: "loan_arrivals",
    feeds.stream_scenario_losses: "loan_arrivals",
    feeds.stream_transition_counts: "loan_months",
}


def delete_last_commit(checkpoint):
    """Leave a checkpoint as if the job had died between writing a batch and committing it."""
    last = max(int(path.name) for path in checkpoint.glob("commits/[0-9]*"))
    for path in (checkpoint / "commits" / name for name in (str(last), f".{last}.crc")):
        path.unlink(missing_ok=True)


def at(time: str) -> str:
    return f"2025-04-01 {time}"


def counts_by_minute(totals) -> dict[str, int]:
    return {f"{row.window_start:%H:%M}": row.new_loan_count for row in totals.collect()}


@pytest.fixture
def source(tmp_path):
    return write_inputs(tmp_path / "in")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def checkpoint(tmp_path):
    return tmp_path / "checkpoint"


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_batches_stops_and_retries_do_not_change_the_result(
    spark, job, odd_rows, odd_dir, tmp_path, out, checkpoint
):
    table = SOURCE_TABLE_BY_JOB[job]
    first, second, third = (odd_rows[table][offset::3] for offset in range(3))
    folder = write_inputs(tmp_path / "in", **odd_rows | {table: first})

    def run():
        return job(spark, Inputs(spark, folder, files_per_batch=1), out, checkpoint)

    append_input_file(folder, table, second)
    run()
    delete_last_commit(checkpoint)
    append_input_file(folder, table, third)
    result = run()
    assert_matches_sql(result, get_reference_sql(job), odd_dir)

    files = get_file_mtimes(out)
    assert_same_rows(run().collect(), result.collect())
    assert get_file_mtimes(out) == files


@pytest.mark.parametrize(
    "job",
    [*SOURCE_TABLE_BY_JOB, feeds.stream_closed_windows],
    ids=lambda job: job.__name__,
)
def test_a_job_can_start_before_anything_has_landed(spark, job, source, out):
    for path in source.glob(
        f"{SOURCE_TABLE_BY_JOB.get(job, 'loan_arrivals')}.parquet/*"
    ):
        path.unlink()
    assert job(spark, source, out).collect() == []


def test_a_resumed_job_reads_only_new_files_and_keeps_earlier_batches(
    spark, source, out
):
    incoming = source / "incoming"
    incoming.mkdir()
    (incoming / "first.json").write_text(make_event_line("a", at("09:00:10")))
    feeds.stream_growth_scoring(spark, source, out)

    (incoming / "first.json").write_text(make_event_line("never read", at("12:00:00")))
    late_and_new = [
        make_event_line("b", at("09:00:59")),
        make_event_line("c", at("09:01:00")),
    ]
    (incoming / "second.json").write_text("\n".join(late_and_new))
    totals = feeds.stream_growth_scoring(spark, source, out)

    assert counts_by_minute(totals) == {"09:00": 2, "09:01": 1}
    batches = [read_single_csv(out / name) for name in ("batch_0", "batch_1")]
    assert [[row["new_loan_count"] for row in batch] for batch in batches] == [
        ["1"],
        ["2", "1"],
    ]


def test_a_new_checkpoint_never_returns_a_snapshot_of_the_old_one(
    spark, source, out, tmp_path
):
    def total(checkpoint_name):
        totals = feeds.stream_growth_totals(
            spark, source, out, tmp_path / checkpoint_name
        )
        return counts_by_minute(totals)["09:00"]

    for number, name in enumerate(("old", "old", "new"), start=1):
        append_input_file(
            source, "loan_arrivals", [make_arrival(number, "a", at("09:00:00"))]
        )
        assert total(name) == number
    assert total("new") == 3


def test_a_stream_refuses_to_resume_with_another_model(spark, source, out):
    feeds.stream_scored_arrivals(spark, source, out)
    append_input_file(source, "pd_model_terms", [("intercept", "", -1.0, 0.0)])
    with pytest.raises(ValueError, match="holds results of model"):
        feeds.stream_scored_arrivals(spark, source, out)


def test_a_stream_refuses_a_file_that_lacks_a_column(spark, source, out):
    rows = make_arrow_table("loan_arrivals", [make_arrival(1, "a", at("09:00:00"))])
    pq.write_table(
        rows.drop(["original_upb"]), source / "loan_arrivals.parquet" / "new.parquet"
    )
    with pytest.raises(ValueError, match="new.parquet, .* absent: original_upb"):
        feeds.stream_scored_arrivals(spark, source, out)


def test_each_json_line_is_accepted_or_quarantined_once(spark, source, out, checkpoint):
    # The broken lines are made up for the test.
    good = make_event_line("a", at("09:00:00"), dti="n/a")
    refused = {
        good[:40]: "not_a_json_object",
        "heartbeat": "not_a_json_object",
        " ": "blank_line",
        "{}": "invalid_event_time",
        make_event_line("b", "2025-06-31 09:00:00"): "invalid_event_time",
    }
    (source / "incoming").mkdir()
    (source / "incoming" / "day.json").write_text("\n".join([good, *refused]))
    feeds.stream_json_intake(spark, source, out, checkpoint)
    delete_last_commit(checkpoint)
    accepted = feeds.stream_json_intake(spark, source, out, checkpoint)

    fields = accepted.select(
        "loan_id", "dti", "borrower_credit_score", "event_timestamp"
    )
    assert fields.collect() == [("a", None, 740, datetime(2025, 4, 1, 9))]
    quarantine = spark.read.parquet(str(out / "quarantine")).select(
        "line_text", "reason"
    )
    assert_same_rows(quarantine.collect(), refused.items())


def test_a_window_is_published_once_and_then_forgotten(spark, source, out, checkpoint):
    def run(*times):
        append_input_file(
            source, "loan_arrivals", [make_arrival(1, "a", at(time)) for time in times]
        )
        return counts_by_minute(
            feeds.stream_closed_windows(spark, source, out, checkpoint)
        )

    assert run("09:00:10", "09:01:59") == {}
    assert run("09:00:20", "09:02:00") == {"09:00": 2}
    assert run("09:00:30", "09:00:40", "09:01:10", "09:03:30") == {
        "09:00": 2,
        "09:01": 2,
    }

    # Made-up damage shows that an idle run reads none of the rows that it has counted.
    for path in sorted(source.glob("loan_arrivals.parquet/*"))[1:-1]:
        landed = path.stat()
        path.write_bytes(b"unreadable")
        os.utime(path, ns=(landed.st_atime_ns, landed.st_mtime_ns))
    feeds.stream_closed_windows(spark, source, out, checkpoint)
    assert read_single_json(out / "late_events") == {
        "published_events": 4,
        "waiting_events": 2,
        "dropped_late_events": 2,
    }
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 2


def test_closed_windows_without_late_batches_equal_the_full_totals(spark, odd_dir):
    closed = f"""
    FROM ({get_reference_sql(feeds.stream_growth_totals)}) totals
    QUALIFY window_end + INTERVAL 1 MINUTE <= max(window_start) OVER ()
    """
    assert_matches_sql(feeds.stream_closed_windows(spark, odd_dir), closed, odd_dir)


def test_the_live_table_is_revised_only_where_a_batch_changes_it(spark, source, out):
    on_time = [
        make_arrival(1, "a", at("08:00:00")),
        make_arrival(2, "b", at("09:00:00")),
    ]
    append_input_file(source, "loan_arrivals", on_time)
    feeds.stream_window_upserts(spark, source, out)
    earlier_files = get_file_mtimes(out)

    just_in_time = make_arrival(3, "c", at("09:00:30"), received_at=at("09:01:59.999"))
    too_late = make_arrival(4, "d", at("09:00:30"), received_at=at("09:02:00"))
    append_input_file(source, "loan_arrivals", [just_in_time, too_late])
    totals = feeds.stream_window_upserts(spark, source, out)

    assert counts_by_minute(totals) == {"08:00": 1, "09:00": 2}
    new_files = get_file_mtimes(out).keys() - earlier_files.keys()
    assert counts_by_minute(spark.read.parquet(*map(str, new_files))) == {"09:00": 2}
    assert earlier_files.items() <= get_file_mtimes(out).items()


def test_on_a_cluster_state_goes_to_disk(spark, odd_dir, out, checkpoint, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    settings = spark.conf.getAll
    register = feeds.stream_new_loan_register(spark, odd_dir, out, checkpoint)
    assert_matches_sql(
        register, get_reference_sql(feeds.stream_new_loan_register), odd_dir
    )
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert spark.conf.getAll == settings
