"""Standard normal distribution, using Abramowitz and Stegun formulas 26.2.17 and 26.2.23."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, log1p, signum, sqrt, when

# Polynomial coefficients are listed in order of increasing degree.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (
    0.0,
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)
_QUANTILE_NUMERATOR_COEFFICIENTS = (2.515517, 0.802853, 0.010328)
_QUANTILE_DENOMINATOR_COEFFICIENTS = (1.0, 1.432788, 0.189269, 0.001308)


def normal_pdf(x: Column) -> Column:
    """Compute the standard normal probability density."""
    return exp(-x * x / 2) / math.sqrt(2 * math.pi)


def normal_cdf(x: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7."""
    tail = normal_pdf(x) * _evaluate_polynomial(
        _TAIL_COEFFICIENTS, 1 / (1 + _TAIL_SCALE * F.abs(x))
    )
    return when(x < 0, tail).otherwise(1 - tail)


def normal_quantile_from_log_odds(log_odds: Column) -> Column:
    """Approximate the inverse normal CDF of a probability given as log odds, to within 5e-4."""
    abs_log_odds = F.abs(log_odds)
    t = sqrt(2 * (abs_log_odds + log1p(exp(-abs_log_odds))))
    abs_z = t - _evaluate_polynomial(
        _QUANTILE_NUMERATOR_COEFFICIENTS, t
    ) / _evaluate_polynomial(_QUANTILE_DENOMINATOR_COEFFICIENTS, t)
    return signum(log_odds) * abs_z


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, reversed(coefficients)
    )
