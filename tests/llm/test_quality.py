"""Tests for the quality classifier's gradients, attention and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from loanrisk.llm import plans
from loanrisk.llm.batches import Texts
from loanrisk.llm.passage_features import FEATURE_COUNT, extract_passage_features
from loanrisk.llm.quality import QualityModel, train_quality_model, with_quality_score
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def extract_features(texts):
    return extract_passage_features(Texts.of(pa.array(texts, pa.string())))


def make_text_with_spam(seed, num_words):
    """Generate text with one synthetic spam passage in the middle."""
    return f"{generate_text(seed, num_words // 2)} {'BUY!! NOW$$ ' * 30}{generate_text(-seed, num_words // 2)}"


@pytest.fixture(scope="module")
def model():
    texts = [
        make_text_with_spam(n, 300) if n % 2 else generate_text(n, 360)
        for n in range(60)
    ]
    return QualityModel.fit(*extract_features(texts), 1.0 - np.arange(60) % 2, seed=0)


def test_attention_detects_single_spam_passage_in_long_text(model):
    clean_score, spam_score = model.scores(
        *extract_features([generate_text(100, 1500), make_text_with_spam(100, 1500)])
    )
    assert clean_score > 0.9 and spam_score < 0.3


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 8])
    labels = np.array([1, 0, 1])
    features = rng.random((8, FEATURE_COUNT))
    for name, gradient in model.gradients(features, offsets, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        losses = []
        for perturbed_weights in (
            model.weights[name] + step,
            model.weights[name] - step,
        ):
            perturbed_model = QualityModel(
                model.weights | {name: perturbed_weights}, model.centre, model.spread
            )
            losses.append(
                -np.log(
                    np.abs(1 - labels - perturbed_model.scores(features, offsets))
                ).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_scores_are_independent_of_other_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        make_text_with_spam(2, 50),
        "one",
    ]
    docs_df = documents(
        spark, [(None if i % 2 else 1, text) for i, text in enumerate(texts)]
    )
    scored_df = with_quality_score(docs_df, model)
    unbatched_scores = [
        model.scores(*extract_features([text or ""]))[0] for text in texts
    ]
    assert scored_df.columns == docs_df.columns
    assert [row.score for row in scored_df.collect()] == pytest.approx(unbatched_scores)
    assert with_quality_score(documents(spark, []), model).collect() == []


def test_training_uses_only_unambiguous_labels_and_respects_limits(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 10)) for doc_id in range(6)]
        + [(None, "x"), (0, "x")],
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 1),
        (3, None),
        (4, 0),
        (4, 1),
        (None, 0),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")

    def fit_constant_score(**limits):
        return train_quality_model(docs_df, labels_df, **limits).scores(
            *extract_features(["a"])
        )[0]

    assert fit_constant_score() == pytest.approx(4 / 5)
    assert fit_constant_score(max_passages=0) == pytest.approx(1 / 2)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores_df = plans.quality_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        plans.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    accuracy_by_label = dict(held_out_df.groupBy("quality").agg(accuracy).collect())
    assert accuracy_by_label[0] >= 0.9 and accuracy_by_label[1] >= 0.98
