"""A small quasi-Newton minimiser for the classifiers that are fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns ``(value, gradient)``, using L-BFGS."""
    x, history = x0, deque(maxlen=20)
    value, gradient = objective(x)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        converged = value - new_value <= tolerance * max(abs(value), 1)
        x = x + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
