"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import plans
from loanrisk.llm.arrays import sizes_to_offsets
from loanrisk.llm.multikey_sort import rank_strings
from loanrisk.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    replace_words,
)


def brute_force_dedup(rows, width=50):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = True
        seen.update(windows)
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = (len(data), [*map(tuple, spans.tolist())], deduplicated)
    return results


def run_suffix_dedup(spark, rows, **options):
    results = collect_by_id(remove_repeated_strings(documents(spark, rows), **options))
    return {
        doc_id: (row.n_bytes, [*map(tuple, row.spans)], row.kept)
        for doc_id, row in results.items()
    }


@settings(max_examples=200)
@given(st.lists(st.text("\x00aÿ", max_size=20).map(str.encode), max_size=40))
def test_multikey_quicksort_matches_builtin_sort(strings):
    sizes = np.array([len(string) for string in strings], np.int64)
    ranks = rank_strings(
        np.frombuffer(b"".join(strings), np.uint8), sizes_to_offsets(sizes)[:-1], sizes
    )
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = "0123456789" * 2 + "abcdefghijklmnopqrstuvwxyzABCD"
    rows = [(1, passage), (2, f"<{passage}>"), (3, f"[{passage[:49]}]"), (0, "x" * 200)]
    assert run_suffix_dedup(spark, rows) == {
        0: (200, [], b"x" * 200),
        1: (50, [], passage.encode()),
        2: (52, [(1, 51)], b"<>"),
        3: (51, [], f"[{passage[:49]}]".encode()),
    }


@pytest.mark.parametrize("width, bucket_bytes", [(50, 1 << 22), (50, 300), (17, 2000)])
def test_deduplicates_common_passages_across_buckets(spark, width, bucket_bytes):
    rng = random.Random(1)
    passage = generate_text(0, 30)
    texts = [
        f"{generate_text(n, n % 7)} {replace_words(passage, [n % 30])} {generate_text(-n, 5)}"
        for n in range(90)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(20)]
    texts += [
        "é" * 40,
        "è" + "é" * 40,
        "\x00" * 80,
        "\x00" * 60,
        *EDGE_CASE_TEXTS,
        passage,
        passage,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = run_suffix_dedup(spark, rows, min_bytes=width, bucket_bytes=bucket_bytes)
    assert actual == brute_force_dedup(rows, width)


def test_finds_duplicates_at_end_of_long_text(spark):
    long_text = generate_text(1, 700_000)
    actual = run_suffix_dedup(
        spark, [(1, long_text[-200:]), (2, long_text), (3, long_text)]
    )
    size = len(long_text.encode())
    tail_size = len(long_text[-200:].encode())
    assert [actual[doc_id][1] for doc_id in (1, 2, 3)] == [
        [],
        [(size - tail_size, size)],
        [(0, size)],
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(2, 40)
    rows = [(None, text), (1, text), (1, text), (2, "a"), (2, "z " + text), (2, None)]
    assert run_suffix_dedup(spark, rows) == brute_force_dedup(
        [(1, text), (2, "z " + text)]
    )
    assert run_suffix_dedup(spark, []) == {}


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = (
        plans.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = collect_by_id(plans.exact_repeats(spark, sample_dir))
    assert {doc_id: row[1:4] for doc_id, row in report.items()} == {
        doc_id: (size, size - len(deduplicated), len(spans))
        for doc_id, (size, spans, deduplicated) in brute_force_dedup(rows).items()
    }
