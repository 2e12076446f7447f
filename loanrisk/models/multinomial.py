"""Newton solver for multinomial ridge regression, needing a few passes versus ~100 for L-BFGS.

The weight matrix has one row per class: the intercept, followed by the feature vector's weights.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanrisk.models.ridge import RidgeDesign
from loanrisk.session import short_methods

# The cost of a pass is quadratic in the number of dummy variables.
MAX_DUMMIES = 300

_MAX_PASSES = 100
_BLOCK_ROWS = 2048
# High-confidence rows add little curvature, so they are subsampled and upweighted in the Hessian.
# This only affects the step: the loss and gradient, which determine the optimum, use every row.
_NEARLY_CERTAIN = 0.95
_STANDS_FOR = 16

log = logging.getLogger(__name__)


def fit_newton(
    examples: DataFrame, design: RidgeDesign, start: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the weights that minimize the regularized log loss of ``label`` over all examples.

    Stops when the next step's expected relative loss reduction is at most ``tolerance``.
    """
    sizes = design.encoder.dummy_counts()
    index_cols = (col(f"{name}_index").cast("int") for name in sizes)
    entries = design.with_entries(examples).select(
        "label", *design.numbers(), *index_cols
    )
    penalty = np.full_like(start, design.penalty()["regParam"])
    penalty[:, 0] = 0
    weights = start
    step = np.zeros_like(start)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        candidate = weights - step
        loss, gradient, hessian = _loss_and_derivatives(
            entries, list(sizes.values()), candidate
        )
        loss += (penalty * candidate**2).sum() / 2
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        gradient += (penalty * weights).ravel()
        # The Hessian is singular: shifting all intercepts equally leaves probabilities unchanged.
        step = np.linalg.lstsq(hessian + np.diag(penalty.ravel()), gradient)[0].reshape(
            start.shape
        )
        if gradient @ step.ravel() / 2 <= tolerance * loss:
            return weights
    log.warning("the regression has not converged after %d passes", _MAX_PASSES)
    return weights


def _loss_and_derivatives(
    entries: DataFrame, sizes: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss and its gradient and Hessian w.r.t. the flattened weights."""
    partial_sums = entries.mapInArrow(
        _make_partition_aggregator(sizes, weights), "place long, amount double"
    )
    with short_methods(entries.sparkSession):
        totals = (
            partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
        )
    sums = totals.sort_by("place")["amount"].to_numpy()
    (loss,), gradient, cross_products = np.split(
        sums[1:] / sums[0], [1, 1 + weights.size]
    )
    num_classes, vector_size = weights.shape
    contrasts = (a - b for a, b in combinations(np.eye(num_classes), 2))
    blocks = zip(contrasts, cross_products.reshape(-1, vector_size, vector_size))
    return loss, gradient, sum(np.kron(np.outer(c, c), block) for c, block in blocks)


def _make_partition_aggregator(sizes: Sequence[int], weights: np.ndarray) -> Callable:
    """Build a ``mapInArrow`` function that computes the partial sums for one partition.

    It yields the row count, loss, gradient and weighted cross products for each pair of classes.
    The functions are nested so they are pickled by value and run on executors without this package.
    """
    num_classes, vector_size = weights.shape
    class_pairs = list(combinations(range(num_classes), 2))
    dummy_offset = vector_size - sum(sizes)

    def one_hot_encode(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = np.zeros((len(block), vector_size))
        offset = dummy_offset
        vectors[:, 0], vectors[:, 1:offset] = 1, block[:, 1:offset]
        for index, size in zip(block[:, dummy_offset:].T.astype(int), sizes):
            known_rows = np.flatnonzero(index < size)
            vectors[known_rows, offset + index[known_rows]] = 1
            offset += size
        return np.arange(num_classes)[:, None] == block[:, 0], vectors

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        loss = 0.0
        gradient = np.zeros_like(weights)
        cross_products = np.zeros((len(class_pairs), vector_size, vector_size))
        for batch in batches:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            count += len(rows)
            for start in range(0, len(rows), _BLOCK_ROWS):
                label_mask, vectors = one_hot_encode(rows[start : start + _BLOCK_ROWS])
                scores = weights @ vectors.T
                scores -= scores.max(axis=0)
                scores -= np.log(np.exp(scores).sum(axis=0))
                probs = np.exp(scores)
                loss -= scores[label_mask].sum()
                gradient += (probs - label_mask) @ vectors
                is_sampled = (
                    np.arange(len(vectors)) + start // _BLOCK_ROWS
                ) % _STANDS_FOR == 0
                row_weights = np.where(
                    probs.max(axis=0) > _NEARLY_CERTAIN, is_sampled * _STANDS_FOR, 1
                )
                sampled_vectors = vectors[row_weights > 0] * np.sqrt(
                    row_weights[row_weights > 0, None]
                )
                sqrt_probs = np.sqrt(probs[:, row_weights > 0])
                for cross_product, (i, j) in zip(cross_products, class_pairs):
                    weighted = (
                        sampled_vectors * (sqrt_probs[i] * sqrt_probs[j])[:, None]
                    )
                    cross_product += weighted.T @ weighted
        if count:
            sums = np.concatenate(
                [[count, loss], gradient.ravel(), cross_products.ravel()]
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    return aggregate_partition
