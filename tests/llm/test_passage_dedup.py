"""Test compact windows and passage deduplication against brute-force implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import passage_dedup
from loanrisk.llm.arrays import sizes_to_offsets
from loanrisk.llm.passage_dedup import (
    PassageDedupConfig,
    _signatures,
    find_compact_windows,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    replace_words,
)


def passages(text):
    words = (text or "").encode().lower().split()
    shingles = [
        hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
    ]
    return [frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)]


def signatures(text):
    bands = _signatures(
        [pa.record_batch({"doc_id": [0], "text": [text]})], PassageDedupConfig()
    )
    return {signature for band in bands for signature in band["signature"]}


def find_duplicate_passage_words(rows, min_similarity):
    """Return the word positions covered by duplicate passages in each document.

    A passage is a duplicate if its Jaccard similarity to a passage in an earlier document is at
    least ``min_similarity``.
    """
    seen_passages, duplicate_positions = set(), {}
    for doc_id, text in sorted(rows):
        doc_passages = passages(text)
        duplicate_positions[doc_id] = {
            position
            for start, a in enumerate(doc_passages)
            if any(
                not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b)
                for b in seen_passages
            )
            for position in range(start, start + 50)
        }
        seen_passages.update(doc_passages)
    return duplicate_positions


def make_near_duplicates(count, num_words):
    """Generate variants of a passage, each replacing one or two words in an earlier variant."""
    rng = random.Random(0)
    texts = [generate_text(0, num_words)]
    for doc_id in range(1, count):
        positions = rng.sample(range(5, num_words - 5), rng.randint(1, 2))
        texts.append(replace_words(rng.choice(texts), positions, f"edit{doc_id}-"))
    return list(enumerate(texts))


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 8)
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = np.array([value << 40 for text in texts for value in text], np.uint64)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], int))
    starts, roots, ends = find_compact_windows(hashes, offsets, width)
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + width, doc_end + 1):
                contains_span = (
                    (starts <= start) & (start <= roots) & (roots < end) & (end <= ends)
                )
                (root,) = roots[contains_span]
                assert hashes[root] == hashes[start:end].min()


def test_removes_only_exact_and_near_duplicate_passages(spark):
    shared_passage = generate_text(0, 120)
    min_length_passage = generate_text(1, 50)
    words = shared_passage.split(" ")
    rows = [
        (1, f"{generate_text(2, 30)} {shared_passage} {min_length_passage}"),
        (
            2,
            f"{generate_text(3, 20)}\n{shared_passage.replace('a', 'A')}\n{generate_text(4, 10)}",
        ),
        (3, replace_words(shared_passage, [60])),
        (4, " ".join([*words[:70], "inserted", *words[70:]])),
        (5, f"{generate_text(5, 7)} {min_length_passage} {generate_text(6, 60)}"),
        (6, f"{generate_text(7, 40)} {' '.join(words[:35])} {generate_text(8, 40)}"),
        (7, replace_words(shared_passage, range(0, 120, 10))),
        (8, f"{generate_text(9, 60)} {generate_text(9, 60)}"),
        (9, "la " * 80),
        (10, "la " * 70),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, reversed(rows))))
    assert {
        doc_id: (row.spans, row.source_ids)
        for doc_id, row in actual.items()
        if row.source_ids
    } == {
        2: ([(20, 140)], [1]),
        3: ([(0, 120)], [1]),
        4: ([(0, 121)], [1]),
        5: ([(7, 57)], [1]),
        10: ([(0, 70)], [9]),
    }
    assert actual[2].text == f"{generate_text(3, 20)}\n\n{generate_text(4, 10)}"
    exact_matches = find_duplicate_passage_words(rows, 1)
    near_matches = find_duplicate_passage_words(rows, 0.8)
    for doc_id, text in rows:
        removed = {
            position for span in actual[doc_id].spans for position in range(*span)
        }
        assert exact_matches[doc_id] <= removed <= near_matches[doc_id]
        assert removed or actual[doc_id].text == (text or "")


def test_handles_frequent_passage_long_text_and_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 80_000)
    common_passage = generate_text(2, 55)
    rows = [
        (None, long_text),
        (0, f"{long_text} {common_passage}"),
        (1, long_text),
        (1, long_text),
        (1, None),
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 8)} {doc_id} {common_passage}")
        for doc_id in range(10, 400)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    expected = {0: [], 1: [(0, 80_000)], **dict.fromkeys(range(10, 400), [(9, 64)])}
    assert {doc_id: row.spans for doc_id, row in actual.items()} == expected


def test_aligns_spans_in_repetitive_texts(spark):
    rows = [(0, f"{generate_text(0, 30)} {'la ' * 55}{generate_text(1, 30)}")]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)} {doc_id} {'la ' * 5 * doc_id}{doc_id}",
        )
        for doc_id in range(10, 30)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    assert all(
        actual[doc_id].spans == [(doc_id + 1, 6 * doc_id + 1)]
        for doc_id in range(10, 30)
    )


def test_false_positive_candidates_do_not_mask_later_duplicates(spark):
    # Each variant is below the similarity threshold, but together they cover the passage's
    # signatures.
    passage = generate_text(0, 50)
    rows = [
        (position, replace_words(passage, [position, position + 1]))
        for position in range(5, 45, 4)
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 9)} {doc_id} {passage} {doc_id}")
        for doc_id in (100, 101, 102)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    removals = {
        doc_id: (row.spans, row.source_ids)
        for doc_id, row in actual.items()
        if row.spans
    }
    assert removals == dict.fromkeys((101, 102), ([(10, 60)], [100]))


def test_removes_duplicate_crossing_boundary_of_two_removed_spans(spark):
    rows = []
    for doc_id in range(0, 160, 4):
        left = generate_text(doc_id, 60)
        right = generate_text(doc_id + 1, 60)
        boundary_passage = " ".join(left.split()[-44:] + right.split()[:6])
        rows += enumerate(
            [left, right, f"{left} {right}", boundary_passage], start=doc_id
        )
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    assert all(actual[doc_id].spans == [(0, 120)] for doc_id in range(2, 160, 4))
    boundary_removals = {
        doc_id: (actual[doc_id].spans, actual[doc_id].source_ids)
        for doc_id in range(3, 160, 4)
    }
    assert [
        doc_id
        for doc_id, removal in boundary_removals.items()
        if removal != ([(0, 50)], [doc_id - 1])
    ] == []


def test_finds_near_duplicates_among_many_variants_beyond_first_signature_match(spark):
    rows = make_near_duplicates(1000, 50)
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    features = [(*passages(text), signatures(text)) for _, text in rows]
    duplicate_ids = {
        doc_id
        for doc_id, (a, signatures_a) in enumerate(features)
        if any(
            signatures_a & signatures_b and len(a & b) >= 0.8 * len(a | b)
            for b, signatures_b in features[:doc_id]
        )
    }
    assert len(duplicate_ids) > 400
    assert {doc_id for doc_id, row in actual.items() if row.spans} == duplicate_ids


def test_avoids_all_pairs_comparison_for_variants_with_shared_edits(spark, monkeypatch):
    # Synthetic variants with three word substitutions, each shared with two other variants.
    count = 600
    rng = random.Random(0)
    template = generate_text(0, 50).split()
    variants = [list(template) for _ in range(count)]
    for position in (10, 25, 40):
        for i, doc_id in enumerate(rng.sample(range(count), count)):
            variants[doc_id][position] = f"edit{position}-{i // 3}"
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(variants)]
    original_similar_spans = passage_dedup._similar_spans
    candidate_counts = []

    def spy_similar_spans(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_similar_spans(candidates_df, *args)

    monkeypatch.setattr(passage_dedup, "_similar_spans", spy_similar_spans)
    actual = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    features = [(*passages(text), signatures(text)) for _, text in rows]
    duplicate_ids = {
        doc_id
        for doc_id, (a, signatures_a) in enumerate(features)
        if any(
            signatures_a & signatures_b and len(a & b) >= 0.8 * len(a | b)
            for b, signatures_b in features[:doc_id]
        )
    }
    assert duplicate_ids
    assert {doc_id for doc_id, row in actual.items() if row.spans} == duplicate_ids
    assert sum(candidate_counts) < 6 * count


@settings(max_examples=1000)
@given(
    own=st.lists(st.integers(0, 9), min_size=8, max_size=8),
    edits=st.dictionaries(st.integers(0, 7), st.integers(0, 12), max_size=3),
    counts=st.lists(st.integers(0, 50), min_size=10, max_size=10),
    uncut=st.sets(st.integers(0, 9), min_size=1, max_size=3),
)
def test_probes_find_every_source_that_would_remove_more_words(
    own, edits, counts, uncut
):
    config = PassageDedupConfig(passage_words=10, shingle_words=3, min_percent=60)
    source_shingles = {
        edits.get(position, shingle) for position, shingle in enumerate(own)
    }
    shingle_frequencies = np.array(
        [counts[shingle] + (shingle in source_shingles) for shingle in own]
    )
    is_retained = np.isin(np.arange(10), list(uncut))
    _, probe_positions, size_limits = passage_dedup._select_probe_shingles(
        np.array([0]),
        np.unique(own, return_inverse=True)[1],
        shingle_frequencies,
        is_retained,
        config,
    )
    shared_positions = [
        position for position, shingle in enumerate(own) if shingle in source_shingles
    ]
    is_similar = 100 * len(source_shingles & set(own)) >= 60 * len(
        source_shingles | set(own)
    )
    if is_similar and is_retained[shared_positions[0] : shared_positions[-1] + 3].any():
        assert any(
            position in shared_positions and len(source_shingles) <= max_size
            for position, max_size in zip(probe_positions, size_limits)
        )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
