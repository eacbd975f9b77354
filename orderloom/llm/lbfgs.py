"""Limited-memory BFGS (Nocedal, 1980) for convex losses where each evaluation requires a full table scan."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
# Armijo condition: accept a step if it achieves this fraction of the decrease predicted by the gradient.
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-9


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize `loss` from `point` until convergence or `max_iter` steps. `loss` returns `(value, gradient)`."""
    value, gradient = loss(point)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = _quasi_newton_step(gradient, history)
        while (predicted_decrease := -(gradient @ step)) > _TOLERANCE * max(
            abs(value), 1
        ):
            new_value, new_gradient = loss(point + step)
            if value - new_value >= _SUFFICIENT_DECREASE * predicted_decrease:
                break
            # Backtrack to the minimum of the quadratic that interpolates both loss values.
            step = step * max(
                0.1, predicted_decrease / (2 * (new_value - value + predicted_decrease))
            )
        else:
            return point
        if step @ (gradient_delta := new_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the step by two-loop recursion, estimating curvature from previous steps and their gradient deltas."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
