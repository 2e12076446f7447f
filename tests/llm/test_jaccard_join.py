"""Test the Jaccard join and connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from loanrisk.llm import plans
from loanrisk.llm.components import connected_components
from loanrisk.llm.jaccard_join import (
    JaccardConfig,
    near_duplicate_groups,
    near_duplicate_links,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    smallest_linked,
    replace_words,
)

SMALL_SKETCH_OPTIONS = {"sketch_bits": 16}


def brute_force_clusters(rows, width, min_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b), 1)
        and 100 * len(a & b) >= min_percent * len(a | b)
    ]
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in smallest_linked(shingle_sets, edges).items()
    }


def test_groups_match_brute_force_near_threshold_and_on_edge_cases(spark):
    rng, texts = random.Random(3), []
    for seed in range(6):
        variants = [generate_text(seed, 60 + 25 * seed)]
        for i in range(25):
            variants.append(
                replace_words(rng.choice(variants), [rng.randrange(60)], f"x{i}-")
            )
        texts += rng.sample(variants, 16)
    short_text = generate_text(50, 12)
    long_text = generate_text(51, 60_000)
    texts += [
        short_text,
        short_text.rsplit(" ", 1)[0],
        short_text.rsplit(" ", 2)[0],
        long_text,
        long_text + " end",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\x0bWORDS",
        "NAÏVE 東京 🙂 text here",
        "a " * 9,
        "a a a",
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts))
    result_df = near_duplicate_groups(
        documents(spark, rows), JaccardConfig(3, 90, **SMALL_SKETCH_OPTIONS)
    )
    assert collect_by_id(result_df) == brute_force_clusters(rows, 3, 90)


@pytest.mark.parametrize("percent, vocabulary", [(50, 45), (70, 18)])
def test_groups_match_brute_force_with_small_vocabulary_and_few_hub_matches(
    spark, monkeypatch, percent, vocabulary
):
    monkeypatch.setattr("loanrisk.llm.jaccard_join._BLOCK_POSTINGS", 4)
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(vocabulary)]
    rows = [
        (doc_id, " ".join(rng.sample(words, rng.randint(3, 12))))
        for doc_id in range(400)
    ]
    expected = brute_force_clusters(rows, 1, percent)
    assert 100 < len({root for *_, root in expected.values()}) < 390
    config = JaccardConfig(1, percent, **SMALL_SKETCH_OPTIONS)
    assert (
        collect_by_id(near_duplicate_groups(documents(spark, rows), config)) == expected
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    config = JaccardConfig(**SMALL_SKETCH_OPTIONS)
    rows = [(None, "b"), (1, "b"), (1, "b"), (2, "a"), (2, "b")]
    assert sorted(near_duplicate_groups(documents(spark, rows), config).collect()) == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    assert near_duplicate_groups(documents(spark, []), config).collect() == []


def test_returns_each_link_between_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr("loanrisk.llm.jaccard_join._BLOCK_POSTINGS", 4)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(16)]
    texts = [" ".join(rng.sample(words, rng.randint(3, 12))) for _ in range(200)]
    texts += [*texts[:10], *texts[:3], None, None, "", ""]
    canonical_ids, expected = {}, []
    for doc_id, text in enumerate(texts):
        if (
            text
            and (
                canonical_id := canonical_ids.setdefault(
                    frozenset(text.split()), doc_id
                )
            )
            != doc_id
        ):
            expected.append((canonical_id, doc_id, 1.0))
    for (a, left), (b, right) in combinations(canonical_ids.items(), 2):
        if 100 * len(a & b) >= 60 * len(a | b):
            expected.append((left, right, len(a & b) / len(a | b)))
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    links_df = near_duplicate_links(
        documents(spark, rows), JaccardConfig(1, 60, **SMALL_SKETCH_OPTIONS)
    )
    assert len(expected) > len(texts) and sorted(links_df.collect()) == sorted(expected)


def test_empty_input_returns_no_links(spark):
    links_df = near_duplicate_links(
        documents(spark, []), JaccardConfig(**SMALL_SKETCH_OPTIONS)
    )
    assert (
        links_df.columns == ["left", "right", "similarity"] and links_df.collect() == []
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="min_percent"):
        JaccardConfig(min_percent=0)


def test_finds_connected_components_of_path_and_star_graphs(spark, many_partitions):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 300))]
    edges_df = spark.createDataFrame(sorted(edges, key=hash), "a long, b long")
    roots = smallest_linked({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(connected_components(edges_df).collect()) == expected


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = (
        plans.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(
        plans.jaccard_groups(spark, sample_dir)
    ) == brute_force_clusters(rows, 3, 90)
