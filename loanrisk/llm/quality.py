"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages with a single bag-level label. A small network encodes each
passage, gated attention pools the encodings into a weighted mean, and a logistic unit scores the
result. A few low-quality passages can therefore determine the score of a long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from loanrisk.llm import arrays
from loanrisk.llm.batches import (
    Batches,
    Columns,
    Texts,
    rebatch_by_size,
    map_batches,
    make_text_udf,
)
from loanrisk.llm.optimizer import Weights, minimise_with_adam
from loanrisk.llm.passage_features import FEATURE_COUNT, extract_passage_features
from loanrisk.llm.tables import sample_by_id, materialize, select_texts
from loanrisk.operators.ordering import first_per_key

KEEP_THRESHOLD = 0.3

_ENCODING_SIZE = 24
_ATTENTION_SIZE = 12
_BAGS_PER_STEP = 64
_STEPS = 500
_MIN_FEATURE_SCALE = 0.15


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the mean (``centre``) and scale (``spread``) to standardise features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int
    ) -> Self:
        """Fit on bags of passages. If a class is missing, every score is the smoothed label mean."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

        weights = {
            "encoder": init_weights(FEATURE_COUNT, _ENCODING_SIZE),
            "encoder_bias": np.zeros(_ENCODING_SIZE),
            "content": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "attention": init_weights(_ATTENTION_SIZE),
            "output": np.zeros(_ENCODING_SIZE),
            "output_bias": np.log(
                [(np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)]
            ),
        }
        if len(np.unique(labels)) < 2:
            return cls(weights, np.zeros(FEATURE_COUNT), np.ones(FEATURE_COUNT))
        scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
        model = cls(weights, features.mean(axis=0), scale)
        sizes = np.diff(offsets)

        def compute_minibatch_gradients() -> Weights:
            bag_indices = rng.integers(len(labels), size=_BAGS_PER_STEP)
            passages = features[arrays.ranges(offsets[bag_indices], sizes[bag_indices])]
            return model.gradients(
                passages,
                arrays.sizes_to_offsets(sizes[bag_indices]),
                labels[bag_indices],
            )

        minimise_with_adam(
            weights, compute_minibatch_gradients, _STEPS, rate=0.005, decay=0.3
        )
        return model

    def scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each bag."""
        return self._forward(features, offsets)[-1]

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the bags' mean log loss with respect to each weight."""
        inputs, encoded, content, gate, attention, pooled, scores = self._forward(
            features, offsets
        )
        weights = self.weights
        bag_indices = arrays.offsets_to_parent_indices(offsets)
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[bag_indices] * attention
        grad_logits = weighted_errors * (
            (encoded - pooled[bag_indices]) @ weights["output"]
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(weighted_errors, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encoder": inputs.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_logits @ (content * gate),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_indices = arrays.offsets_to_parent_indices(offsets)
        inputs = ((features - self.centre) / self.spread).astype(np.float64)
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            logits - np.maximum.reduceat(logits, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return inputs, encoded, content, gate, attention, pooled, scores


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 120_000,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Whole documents are sampled by id hash, up to ``max_documents`` documents and ``max_passages``
    passages in total, which limits training memory to about 90 MB by default. Null or conflicting
    labels and rows with a null id are ignored. Rows are deduplicated by id.
    """
    valid_labels = labels.select(col("doc_id").cast("long"), col("quality").cast("int"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample = select_texts(documents).join(
        broadcast(sample_by_id(valid_labels, max_documents)), "doc_id"
    )
    schema = "doc_id long, label double, passages int, features binary"
    bags = first_per_key(map_batches(sample, _bags, schema), ["doc_id"], ["features"])
    bags = materialize(bags, "quality-sample")

    running_total = F.sum("passages").over(Window.orderBy(xxhash64("doc_id")))
    selected_ids = bags.select("doc_id", running_total.alias("so_far")).filter(
        col("so_far") <= max_passages
    )
    rows = sorted(bags.join(broadcast(selected_ids), "doc_id", "semi").collect())
    bag_features = [arrays.unpack(row.features, np.float16)[0] for row in rows]
    features = np.concatenate([[], *bag_features], dtype=np.float32).reshape(
        -1, FEATURE_COUNT
    )
    offsets = arrays.sizes_to_offsets(np.array([row.passages for row in rows], int))
    return QualityModel.fit(
        features, offsets, np.array([row.label for row in rows]), seed
    )


def with_quality_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, based only on each row's full ``text``.

    Null text is scored as empty. Rows are scored independently, so null and duplicate ids have no
    effect. An existing ``score`` column is replaced and all others are preserved. Empty input
    returns an empty DataFrame.
    """
    return documents.withColumn("score", _build_score_column(documents, model))


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, without modifying them."""
    return documents.filter(_build_score_column(documents, model) >= threshold)


def _build_score_column(documents: DataFrame, model: QualityModel) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(*extract_passage_features(Texts.of(texts))))

    return make_text_udf(documents.sparkSession, score_texts, "double")(
        col("text").cast("string")
    )


def _bags(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        features, offsets = extract_passage_features(Texts.of(batch["text"]))
        bags = np.split(features.astype(np.float16), offsets[1:-1])
        yield {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "passages": np.diff(offsets),
            "features": [arrays.pack(bag.ravel()) for bag in bags],
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
