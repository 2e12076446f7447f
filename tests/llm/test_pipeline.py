"""End-to-end tests for the corpus pipeline. All spam and PII is synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from loanrisk.llm.tables import materialize
from tests.llm.corpus import documents, generate_text, replace_words

BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(1, 60)]
SPAM_DOCS = [(doc_id, f"WIN!! {doc_id}$$$ " * 40) for doc_id in range(100, 130)]
EDGE_CASE_DOCS = [
    (200, None),
    (201, ""),
    (202, " "),
    (None, generate_text(203, 40)),
    (204, generate_text(204, 30_000)),
]
INJECTED_DOCS = [
    CLEAN_DOCS[30],
    (300, CLEAN_DOCS[40][1]),
    (301, replace_words(CLEAN_DOCS[50][1], [70])),
    (302, f"{generate_text(302, 50)} {replace_words(BENCHMARK_ITEM, [4, 11, 18])}"),
    (303, f"{generate_text(303, 50)} kale@mino.example {generate_text(304, 50)}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, CLEAN_DOCS + SPAM_DOCS + EDGE_CASE_DOCS + INJECTED_DOCS)
    label_rows = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS + EDGE_CASE_DOCS] + [
        (doc_id, 0) for doc_id, _ in SPAM_DOCS
    ]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert output_df.dtypes == input_dtypes
        dropped_rows = (
            docs_df.select("doc_id").exceptAll(output_df.select("doc_id")).collect()
        )
        dropped_by_stage[name], docs_df = (
            sorted(row.doc_id for row in dropped_rows),
            output_df,
        )
    assert dropped_by_stage == {
        "quality": [doc_id for doc_id, _ in SPAM_DOCS],
        "near_duplicates": [CLEAN_DOCS[30][0], 300, 301],
        "decontamination": [302],
        "personal_data": [],
    }
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    encoded_rows = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs_df, corpus_dir
    ).collect()
    expected = {doc_id: text or "" for doc_id, text in CLEAN_DOCS + EDGE_CASE_DOCS}
    expected[303] = f"{generate_text(303, 50)} <EMAIL> {generate_text(304, 50)}"
    assert {row.doc_id: row.text for row in encoded_rows} == expected
    assert all(row.n_tokens == len(row.ids) for row in encoded_rows)


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
