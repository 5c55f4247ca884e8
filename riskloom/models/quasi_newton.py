"""L-BFGS with a strong Wolfe line search, structured so that several fits can share each scan.

The optimiser is a generator. It yields candidate weights, receives their loss and gradient through
``send``, and returns the final weights. Steps and stopping criteria match MLlib's estimators.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np

MAX_STEPS = 100

_STEPS_REMEMBERED = 10
_LOSSES_REMEMBERED = 20
_TRIALS = 10

Descent = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


class _Trial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def descend(weights: np.ndarray, tolerance: float) -> Descent:
    loss, gradient = yield weights
    history = deque(maxlen=_STEPS_REMEMBERED)
    losses = deque(maxlen=_LOSSES_REMEMBERED)
    initial_loss = loss
    for _ in range(MAX_STEPS):
        has_stalled = len(losses) > 1 and max(losses) - loss <= tolerance * initial_loss
        if has_stalled or np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8):
            break
        direction = _search_direction(gradient, history)
        start = _Trial(0.0, loss, np.vdot(gradient, direction), gradient)
        step_length = 1.0 if losses else 1 / np.linalg.norm(direction)
        accepted = yield from _line_search(weights, direction, start, step_length)
        if accepted is None:
            if not history:
                break
            history.clear()
            continue
        new_weights = weights + accepted.length * direction
        history.append((new_weights - weights, accepted.gradient - gradient))
        weights = new_weights
        loss = accepted.loss
        gradient = accepted.gradient
        losses.append(loss)
    return weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta)
        ) * step
    return direction


def _line_search(
    weights: np.ndarray, direction: np.ndarray, start: _Trial, step_length: float
) -> Generator[np.ndarray, tuple[float, np.ndarray], _Trial | None]:
    """Increase the step length until a minimum is bracketed, then narrow the bracket."""
    best, bracket_end = start, None
    for _ in range(2 * _TRIALS):
        loss, gradient = yield weights + step_length * direction
        trial = _Trial(step_length, loss, np.vdot(gradient, direction), gradient)
        if loss > start.loss + 1e-4 * step_length * start.slope or loss >= best.loss:
            bracket_end = trial
        elif abs(trial.slope) <= 0.9 * abs(start.slope):
            return trial
        else:
            if (
                trial.slope * (bracket_end.length - best.length if bracket_end else 1)
                >= 0
            ):
                bracket_end = best
            best = trial
        step_length = (
            _cubic_interpolate(best, bracket_end) if bracket_end else 1.5 * step_length
        )
    return None


def _cubic_interpolate(*endpoints: _Trial) -> float:
    """Return the minimiser of the cubic through two trials, clipped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2 or 1)
    return right.length - width * np.clip(fraction, 0.1, 0.9)
