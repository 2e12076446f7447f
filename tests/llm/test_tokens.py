"""Tests for BPE encoding, decoding and token files against the `tokenizers` library."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from loanrisk.llm import bpe, plans
from loanrisk.llm.batches import Texts
from loanrisk.llm.token_files import read_token_files, write_token_files
from loanrisk.llm.tokenizer import (
    DEFAULT_TOKENIZER_FILE,
    BytePairTokenizer,
    pretokenize,
)
from loanrisk.sources.filesystem import resolve_hadoop_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

FRAGMENTS = [
    *" \n\t\r\x1c\x85     　.,'sA7éà東🙂",
    *("  ", "\n\n", "'ll", "the", "<|endoftext|>"),
]
EDGE_CASE_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a\n\n<|endoftext|>  b",
            "x" * 20_000,
            generate_text(1, 30_000),
        ],
        start=1,
    ),
    *[(None, "no id"), (4, "one"), (4, "one"), (-3, "It's 3.5, isn't it?\n\n Yes.")],
]


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file()


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.definition)


def reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1000)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=3
    )
)
def test_pretokenization_preserves_token_ids(tokenizer, library, texts):
    words, _ = pretokenize(Texts.of(pa.array(texts, pa.string())))
    ids = np.frombuffer(
        b"".join(tokenizer.encode_words(words.to_arrow().to_pylist())), np.int32
    )
    assert ids.tolist() == [
        token_id for text in texts for token_id in reference_token_ids(library, text)
    ]


def test_rejects_tokenizer_with_normalizer():
    unsupported_path = Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    ).with_name("word_bpe_49k.json")
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairTokenizer.from_file(unsupported_path)


@pytest.mark.parametrize("block_bytes", [16, 1 << 23])
def test_encode_and_decode_handle_edge_cases(spark, tokenizer, library, block_bytes):
    encoded_df = bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer, block_bytes)
    actual = [
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in bpe.decode(encoded_df, tokenizer).collect()
    ]
    expected = [
        (doc_id, tuple(reference_token_ids(library, text)), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(actual) == Counter(expected)
    assert not [
        table for table in spark.catalog.listTables() if "word_blocks" in table.name
    ]


def test_decode_handles_invalid_token_sequences(spark, tokenizer, library):
    truncated_utf8_ids = reference_token_ids(library, "a🙂")[:-1]
    rows = [(1, truncated_utf8_ids), (2, None), (3, [64, None, 99_999, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(bpe.decode(encoded_df, tokenizer)).items()
    }
    assert texts == {1: library.decode(truncated_utf8_ids), 2: "", 3: "ab"}


def test_empty_input_returns_no_rows(spark, tokenizer, tmp_path):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )
    write_token_files(documents(spark, []), tmp_path, tokenizer)
    assert read_token_files(spark, tmp_path).collect() == []


def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, tokenizer, library, tmp_path, many_partitions
):
    write_token_files(
        documents(spark, EDGE_CASE_ROWS), tmp_path, tokenizer, end_id=50_256
    )
    rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) for row in rows[:-1]]),
    ]
    expected = [
        (doc_id, (*reference_token_ids(library, text), 50_256))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == Counter(expected)
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [row.doc_id for row in rows]


def test_point_lookup_skips_non_matching_row_groups(spark, tokenizer, tmp_path):
    rows = [(2 * n, generate_text(n, 20)) for n in range(6000)]
    write_token_files(documents(spark, rows), tmp_path, tokenizer, stripe_bytes=1 << 16)

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert [
        row.doc_id for row in read_token_files(spark, tmp_path, [4000]).collect()
    ] == [4000]
    assert 0 < count_scanned_rows(4000) <= 1000
    # This ID is absent but within a row group's min/max range, so only the Bloom filter rules it out.
    assert count_scanned_rows(4001) == 0

    largest_file = max(
        (tmp_path / "tokens").glob("*.orc"), key=lambda path: path.stat().st_size
    )
    orc_file_cls = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_cls.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_cls.createReader(
        resolve_hadoop_path(spark, largest_file)[1], options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    token_column_id = reader.getSchema().findSubtype("ids._elem").getId()
    assert reader.getStripes().size() > 1
    assert footer.getColumns(token_column_id).getKind().toString() == "DIRECT_V2"


def test_reports_match_reference_on_sample_corpus(spark, library, sample_dir):
    rows = (
        plans.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    export_report = collect_by_id(plans.export_token_files(spark, sample_dir))
    round_trip_report = collect_by_id(plans.bpe_round_trip(spark, sample_dir))
    offset = 0
    for doc_id, text in sorted(rows):
        ids = reference_token_ids(library, text)
        checksum = zlib.crc32(np.array([*ids, 0], "<u4"))
        assert export_report.pop(doc_id) == (doc_id, offset, len(ids) + 1, checksum)
        digests = [
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        ]
        assert round_trip_report.pop(doc_id) == (doc_id, len(ids), *digests)
        offset += len(ids) + 1
    assert not export_report and not round_trip_report
