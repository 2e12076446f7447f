"""Test benchmark overlap detection against a brute-force comparison of every alignment."""

import random
from collections import Counter
from itertools import combinations

from loanrisk.llm.decontamination import (
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    OVERLAP_WORDS,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def overlap(text, item):
    doc_words, item_words = text.split(), item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= n < len(doc_words) and doc_words[n] == word
            for n, word in enumerate(item_words, offset)
        ]
        if any(
            sum(matches[n : n + 13]) >= min(len(item_words), 11)
            for n in range(len(item_words))
        ):
            return len(item_words) >= 8
    return False


def test_seed_masks_tolerate_any_two_substitutions():
    for substituted_positions in combinations(range(OVERLAP_WORDS), MAX_SUBSTITUTIONS):
        assert any(
            all(
                ("-" * start + mask).ljust(OVERLAP_WORDS, "-")[position] == "-"
                for position in substituted_positions
            )
            for mask in SEED_MASKS
            for start in range(OVERLAP_WORDS - len(mask) + 1)
        )


def test_overlaps_with_edited_items_match_brute_force(spark):
    rng = random.Random(5)
    items = [
        (size, generate_text(size, size)) for size in (7, 8, 10, 11, 12, 13, 14, 20, 40)
    ]
    rows = []
    for doc_id in range(300):
        size, item = rng.choice(items)
        edited = replace_words(
            item, rng.sample(range(size), rng.randrange(size // 3 + 1))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, doc_id % 5)} {edited} {generate_text(2000 + doc_id, doc_id % 3)}",
            )
        )
    actual = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    expected = [
        (doc_id, size)
        for doc_id, text in rows
        for size, item in items
        if overlap(text, item)
    ]
    assert 100 < len(expected) < 250
    assert sorted(row[:2] for row in actual) == expected


def test_reports_spans_and_handles_reformatting_and_edge_cases(spark):
    item = generate_text(1, 20)
    reformatted = "“" + item.upper().replace(" ", ",\n", 5).replace(" ", " ", 5) + "”"
    contaminated_rows = [
        (1, f"{generate_text(2, 50_000)} {item}"),
        (2, reformatted),
        (2, reformatted),
        (None, item),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(3, 30)),
        (9, item[:40]),
        (9, item[:40]),
    ]
    documents_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, [(7, item), (7, item), (8, None), (None, "")])
    actual = Counter(
        map(tuple, find_benchmark_overlaps(documents_df, benchmark_df).collect())
    )
    assert actual == {(1, 7, 50_000, 50_020): 1, (2, 7, 0, 20): 1, (None, 7, 0, 20): 1}
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in decontaminated_df.collect()) == Counter(
        clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert (
        find_benchmark_overlaps(documents(spark, []), benchmark(spark, rows)).collect()
        == []
    )
