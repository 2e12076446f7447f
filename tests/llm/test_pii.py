"""Tests for PII patterns, the tagger and masking. All test data is synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm.pii import mask_pii, with_pii_spans
from loanrisk.llm.pii_patterns import find_pattern_spans, find_plausible_spans
from loanrisk.llm.pii_training import train_tagger, generate_weak_labels
from loanrisk.llm.tagger import WINDOW_OVERLAP, WINDOW_SIZE, CharacterTagger
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

FRAGMENTS = [
    *" -.@+(0é",
    *(
        "a",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "4111111111111111",
        "+49 30 1234567",
    ),
]


def reference_pii_spans(text):
    def reversed_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def is_valid_card(value):
        total = sum(
            int(c)
            for i, d in enumerate(reversed_digits(value))
            for c in str(d * (1 + i % 2))
        )
        return 12 <= len(reversed_digits(value)) <= 19 and total % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(reversed_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        generate_weak_labels(
            documents(spark, [(n, generate_text(n, 60)) for n in range(800)])
        )
    )


@pytest.fixture(scope="module")
def random_tagger():
    """Return a tagger for two span types with random double-precision weights."""
    initial_weights = CharacterTagger.fit(
        np.empty((0, 1)), np.empty((0, 1)), 2, 0, 0
    ).weights
    rng = np.random.default_rng(0)
    return CharacterTagger(
        {name: rng.normal(0, 0.5, w.shape) for name, w in initial_weights.items()}
    )


def score_all_paths(tagger, symbols):
    emissions = tagger.emissions(symbols)
    paths = np.array([*product(range(3), repeat=5)])
    transition_scores = tagger.weights["transitions"][paths[:, :-1], paths[:, 1:]].sum(
        axis=1
    )
    return (
        paths,
        emissions[np.arange(5), paths].sum(axis=1) + transition_scores[:, None],
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join))
def test_patterns_match_reference_implementation(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_pii_spans(text)


def test_patterns_take_linear_time_on_long_runs():
    assert (
        find_pattern_spans(
            "a" * 300_000 + " @ " + "1" * 300_000 + " 1.1.1." + "9" * 9000
        )
        == []
    )


def test_tagged_spans_expand_to_word_boundaries_and_require_plausible_format():
    assert find_plausible_spans("a 1234567890123456 b", 5, 12, "phone") == [
        ("card", 2, 18, True)
    ]
    blob = "f1234567890123456" * 100_000
    assert not any(
        find_plausible_spans(blob, pos + 1, pos + 17, "card")
        for pos in range(0, 170_000, 17)
    )


def test_viterbi_matches_exhaustive_search(random_tagger):
    symbols = np.random.default_rng(1).integers(128, size=(5, 40))
    paths, scores = score_all_paths(random_tagger, symbols)
    best_paths = random_tagger.best_paths(random_tagger.emissions(symbols))
    assert np.array_equal(best_paths.T, paths[scores.argmax(axis=0)])


def test_gradients_match_finite_differences(random_tagger):
    rng = np.random.default_rng(2)
    symbols = rng.integers(128, size=(5, 4))
    targets = rng.integers(3**5, size=4)
    paths, _ = score_all_paths(random_tagger, symbols)
    for name, gradient in random_tagger.gradients(symbols, paths[targets].T).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        losses = []
        for perturbed_weights in (
            random_tagger.weights[name] + step,
            random_tagger.weights[name] - step,
        ):
            perturbed_tagger = CharacterTagger(
                random_tagger.weights | {name: perturbed_weights}
            )
            _, scores = score_all_paths(perturbed_tagger, symbols)
            losses.append(
                (np.log(np.exp(scores).sum(axis=0)) - scores[targets, range(4)]).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_precision_and_recall_on_held_out_spans(spark, tagger):
    test_df = generate_weak_labels(
        documents(spark, [(n, generate_text(n, 150)) for n in range(1000, 1200)])
    )
    rows = with_pii_spans(
        test_df.withColumnRenamed("spans", "planted"), tagger
    ).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.planted}
    predicted = {
        (i, *span[:3]): span.learned for i, row in enumerate(rows) for span in row.spans
    }
    true_positives = expected & predicted.keys()
    assert len(true_positives) >= 0.93 * len(expected) and len(
        true_positives
    ) >= 0.93 * len(predicted)
    assert sum(predicted[span] for span in true_positives) > 0.4 * len(expected)


def test_learns_unknown_formats_from_labelled_data(spark):
    def make_labelled_df(seeds):
        rows = []
        for seed in seeds:
            prefix, (name, host, *suffix_words) = (
                generate_text(seed, 12),
                generate_text(seed + 5000, 14).split(),
            )
            values = {"email": f"{name} at {host} dot com", "phone": f"555-{seed:04}"}
            kind, value = list(values.items())[seed % 2]
            span = (kind, len(prefix) + 1, len(prefix) + 1 + len(value))
            rows.append((" ".join([prefix, value, *suffix_words]), [span]))
        schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
        return spark.createDataFrame(rows, schema)

    test_df = make_labelled_df(range(1000, 1100)).withColumnRenamed("spans", "planted")
    rows = with_pii_spans(test_df, train_tagger(make_labelled_df(range(800)))).collect()
    assert sum([span[:3] for span in row.spans] == row.planted for row in rows) >= 90


def test_spans_are_not_split_at_window_boundaries(spark, tagger):
    value = "bade [at] figo [dot] org"
    filler = generate_text(7, 200)
    starts = range(WINDOW_SIZE - WINDOW_OVERLAP - len(value), WINDOW_SIZE + 2)
    rows = [(start, f"{filler[: start - 1]} {value} {filler}") for start in starts]
    for start, row in collect_by_id(
        with_pii_spans(documents(spark, rows), tagger)
    ).items():
        assert row.spans == [("email", start, start + len(value), True)]


def test_mask_pii_handles_edge_cases(spark, tagger):
    long_text = generate_text(8, 50_000)
    non_pii_text = "version 2.0. of 2024-03-01 costs 1,250 at 10:30"
    expected_by_text = {
        **{text: text for text in (*EDGE_CASE_TEXTS, non_pii_text)},
        "🙂 a.b@c.example, 10.0.0.1": "🙂 <EMAIL>, <IP>",
        "kale 4111111111111111 mino 4111111111111112 pura": "kale <CARD> mino <CARD> pura",
        "+4222222222222": "<PHONE>",
        f"{long_text} +1 (555) 010-0000": f"{long_text} <PHONE>",
    }
    docs_df = documents(
        spark, [(None if i % 2 else 1, text) for i, text in enumerate(expected_by_text)]
    )
    masked_df = mask_pii(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.collect()] == list(expected_by_text.values())


def test_empty_training_set_yields_only_pattern_matches(spark):
    untrained_tagger = train_tagger(generate_weak_labels(documents(spark, [])))
    (row,) = with_pii_spans(
        documents(spark, [(1, "a@b.c 555-010-0000")]), untrained_tagger
    ).collect()
    assert row.spans == [("email", 0, 5, False)]
    assert with_pii_spans(documents(spark, []), untrained_tagger).collect() == []
