"""CLI tests for the span summary reports. All PII is synthetic."""

import hashlib

import pytest

from loanrisk.llm.__main__ import main
from tests.llm.corpus import documents, generate_text

PASSAGE = generate_text(1, 60)
TEXTS = [PASSAGE, f"é a@b.example 10.0.0.1 {PASSAGE}", None]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def report(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(PASSAGE.split()[:20]))], ["item_id", "text"]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(spark, enumerate(TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_report(name):
        main([name, "--input", str(tmp_path), "--output", str(tmp_path / "out")])
        return sorted(
            spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet")).collect()
        )

    return run_report


def test_repeated_passages(report):
    assert report("repeated_passages") == [
        (0, 60, 0, 0, [], digest(PASSAGE)),
        (1, 63, 60, 1, [0], digest("é a@b.example 10.0.0.1 ")),
        (2, 0, 0, 0, [], digest("")),
    ]


def test_benchmark_contamination(report):
    expected = [(0, 1, 20, True), (1, 1, 20, True), (2, 0, 0, False)]
    assert report("benchmark_contamination") == expected


def test_personal_data(report):
    spans = "email:2:13,ip:14:22"
    empty_summary = (0, 0, 0, 0, digest(""), "")
    expected = [
        (0, *empty_summary),
        (1, 1, 1, 0, 0, digest(spans), spans),
        (2, *empty_summary),
    ]
    assert report("personal_data") == expected
