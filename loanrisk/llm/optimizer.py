"""Gradient descent for the small NumPy networks of this package."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SMOOTHING = 0.9, 0.99


def minimise_with_adam(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Update ``weights`` in place using Adam with gradient clipping and decoupled weight decay.

    ``gradient_fn`` returns the loss gradients for a new mini-batch at the current weights. The
    learning rate decays linearly to zero over the second half of the steps.
    """
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        grads = gradient_fn()
        clip_divisor = max(
            1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        )
        step_size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, grad in grads.items():
            first_moments[name] += (1 - _MOMENTUM) * (
                grad / clip_divisor - first_moments[name]
            )
            second_moments[name] += (1 - _SMOOTHING) * (
                np.square(grad / clip_divisor) - second_moments[name]
            )
            denominator = np.sqrt(second_moments[name] / (1 - _SMOOTHING**step)) + 1e-8
            direction = first_moments[name] / (1 - _MOMENTUM**step) / denominator
            weights[name] -= step_size * (direction + decay * weights[name])
