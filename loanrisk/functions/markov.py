"""Markov chain algebra on array columns.

A vector is an array with one value per risk state, in ``RISK_STATES`` order; a matrix is an array
of such vectors. An entire chain fits in one row, so any number of steps is a single expression
instead of a series of joins, and chains for different segments are evaluated in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    element_at,
    getbit,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from loanrisk.functions.bands import RISK_STATES
from loanrisk.functions.columns import nested_literal

# Squaring a transition matrix this many times advances the chain by 2**64 steps.
_SQUARINGS_TO_CONVERGE = 64
# Four-digit years span fewer than 2**17 months.
_SQUARINGS_FOR_CALENDAR = 16


def state_names() -> Column:
    """Return the risk state names in vector order."""
    return nested_literal(list(RISK_STATES), "array<string>")


def build_state_vector(value_fn: Callable[[Column], Column]) -> Column:
    """Build an array of ``value_fn(state)`` for each risk state."""
    return transform(state_names(), value_fn)


def one_hot_vector(state: str | Column, value: float | Column = 1.0) -> Column:
    """Build a vector with ``value`` at ``state`` and zeros elsewhere."""
    return build_state_vector(lambda name: when(name == state, value).otherwise(0.0))


def total(vector: Column) -> Column:
    """Sum the elements of an array."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def scale(vector: Column, factor: float | Column) -> Column:
    """Multiply a vector by a scalar."""
    return transform(vector, lambda x: x * factor)


def add(left: Column, right: Column) -> Column:
    """Add two vectors element-wise."""
    return zip_with(left, right, lambda a, b: a + b)


def multiply_elementwise(vector: Column, weights: Column) -> Column:
    """Multiply two vectors element-wise."""
    return zip_with(vector, weights, lambda x, weight: x * weight)


def shares(vector: Column) -> Column:
    """Normalize a vector to sum to 1. All elements are null if the input sums to 0."""
    return transform(vector, lambda x: try_divide(x, total(vector)))


def multiply(rows: Column, matrix: Column) -> Column:
    """Compute the matrix product, advancing each vector in ``rows`` by one step of the chain."""
    zero_vector = array_repeat(lit(0.0), len(RISK_STATES))

    def multiply_row(vector: Column) -> Column:
        return aggregate(zip_with(matrix, vector, scale), zero_vector, add)

    return transform(rows, multiply_row)


def map_rows(matrix: Column, row_fn: Callable[[Column, Column], Column]) -> Column:
    """Replace each matrix row with ``row_fn(state, row)``."""
    return zip_with(state_names(), matrix, row_fn)


def normalize_transition_counts(counts: Column) -> Column:
    """Convert transition counts to probabilities. States with no outgoing counts are absorbing."""
    return map_rows(
        counts,
        lambda state, row: when(total(row) > 0, shares(row)).otherwise(
            one_hot_vector(state)
        ),
    )


def get_transition_measure(
    cells: Column, measure: str, from_state: Column, to_state: Column | None
) -> Column:
    """Sum ``measure`` over the structs in ``cells`` that match ``from_state`` and ``to_state``."""
    matches = F.filter(
        cells,
        lambda cell: (cell.from_state == from_state)
        & cell.to_state.eqNullSafe(to_state),
    )
    return total(matches[measure])


def estimate_transition_matrix(cells: Column) -> Column:
    """Estimate transition probabilities from the ``loans`` count of each state pair."""
    return normalize_transition_counts(
        build_state_vector(
            lambda src: build_state_vector(
                lambda dst: get_transition_measure(cells, "loans", src, dst)
            )
        )
    )


def make_state_absorbing(matrix: Column, absorbing_state: str) -> Column:
    """Return the matrix with ``absorbing_state`` transitioning only to itself."""
    return map_rows(
        matrix,
        lambda state, row: when(
            state == absorbing_state, one_hot_vector(absorbing_state)
        ).otherwise(row),
    )


def identity_matrix() -> Column:
    """Build the identity matrix over the risk states."""
    return build_state_vector(lambda state: one_hot_vector(state))


def step_sequence(count: int) -> Column:
    """Build an array of step numbers from 1 to ``count``, inclusive."""
    return nested_literal(list(range(1, count + 1)), "array<int>")


def compute_trajectory(
    initial: Column, inputs: Column, step_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by ``step_fn(previous, input)`` for each of ``inputs``."""
    return aggregate(
        inputs,
        array(initial),
        lambda acc, x: array_append(acc, step_fn(element_at(acc, -1), x)),
    )


def squares(matrix: Column) -> Column:
    """Compute the matrix powers 1, 2, 4, ... needed to cover any span of calendar months."""
    return compute_trajectory(
        matrix,
        step_sequence(_SQUARINGS_FOR_CALENDAR),
        lambda power, _: _square_matrix(power),
    )


def propagate_vectors(rows: Column, matrix_powers: Column, count: Column) -> Column:
    """Advance each vector in ``rows`` by ``count`` steps, using one matrix product per set bit."""
    selected_powers = F.filter(matrix_powers, lambda _, bit: getbit(count, bit) == 1)
    return aggregate(selected_powers, rows, multiply)


def compute_limiting_matrix(matrix: Column) -> Column:
    """Compute the Cesaro limit: the limit of the mean of the first n matrix powers.

    Uses the lazy chain (P + I) / 2, which has the same limit and whose powers converge to it even
    when the original chain is periodic.
    """
    lazy_matrix = map_rows(
        matrix, lambda state, row: scale(add(row, one_hot_vector(state)), 0.5)
    )
    return aggregate(
        step_sequence(_SQUARINGS_TO_CONVERGE),
        lazy_matrix,
        lambda power, _: _square_matrix(power),
    )


def _square_matrix(matrix: Column) -> Column:
    """Square a matrix and renormalize its rows so that rounding errors do not compound."""
    return transform(multiply(matrix, matrix), shares)
