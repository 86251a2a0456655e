"""Full-batch gradient descent evaluated on second moments.

Both update rules see the data only through ``G = mean(z z^T)`` and
``r = mean(z y)``: the mean gradient at ``w`` is ``G w - r``.  Given the
moments from one distributed pass, any number of fits run here on the Spark
driver in O(k^2) per iteration for k design terms, independent of the row
count.

Plain descent (no intercept, no penalty, no early stop)::

    w_0 = 0;  w_t = w_{t-1} - step / sqrt(t) * g(w_{t-1})

Ridge descent (intercept as a constant input, penalised like the others)::

    w_0 = [0, ..., 0, 1.0]
    eta = step / sqrt(t)
    w_t = (1 - eta * reg) * w_{t-1} - eta * g(w_{t-1})
    stop after update t >= 2 when ||w_t - w_{t-1}|| < tol * max(||w_t||, 1)
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

DEFAULT_TOL = 0.001
# A fit whose weights ever exceed this size has lost its precision.
UNSTABLE_WEIGHT = 1e12


@dataclass
class DescentResult:
    """Outcome of one fit.

    ``weights`` holds the design weights (intercept last when fitted);
    ``train_rmse[t-1]`` is the training error before update ``t`` and
    ``max_abs_weight[t-1]`` the largest weight after it.
    """

    weights: np.ndarray
    iterations: int
    status: str
    train_rmse: list[float] = field(default_factory=list)
    max_abs_weight: list[float] = field(default_factory=list)
    history: list[np.ndarray] = field(default_factory=list)

    @property
    def finite(self) -> bool:
        return bool(np.all(np.isfinite(self.weights)))


Gradient = Callable[[np.ndarray], tuple[np.ndarray, float]]


def moment_gradient(g: np.ndarray, r: np.ndarray, yy: float) -> Gradient:
    """Mean gradient and training error at given weights, from second moments."""

    def at(w: np.ndarray) -> tuple[np.ndarray, float]:
        gw = g @ w
        mse = float(w @ gw - 2.0 * (w @ r) + yy)
        return gw - r, float(np.sqrt(max(mse, 0.0))) if np.isfinite(mse) else float("nan")

    return at


def descend(g: np.ndarray, r: np.ndarray, yy: float, **parameters) -> DescentResult:
    """``descend_along`` the gradient that the moments give."""
    return descend_along(moment_gradient(g, r, yy), len(r), **parameters)


def descend_along(
    gradient: Gradient,
    k: int,
    *,
    step: float = 1.0,
    max_iter: int = 100,
    reg: float = 0.0,
    l1: float = 0.0,
    tol: float = 0.0,
    w0: np.ndarray | None = None,
    keep_history: bool = False,
) -> DescentResult:
    """Run the update ``w <- (1 - eta reg) w - eta gradient(w)`` with ``eta = step/sqrt(t)``.

    With an L1 penalty every entry then moves towards 0 by ``eta * l1`` and
    stops there.  ``tol = 0`` never stops early.  Status is ``diverged`` when a
    weight became non-finite, ``unstable`` when some weight exceeded 1e12, else
    ``ok``.
    """
    w = np.zeros(k) if w0 is None else np.array(w0, dtype=float)
    curve: list[float] = []
    peaks: list[float] = []
    history: list[np.ndarray] = []
    diverged = False
    unstable = False
    iterations = 0
    with np.errstate(all="ignore"):
        for t in range(1, int(max_iter) + 1):
            eta = step / np.sqrt(t)
            grad, error = gradient(w)
            curve.append(error)
            w_new = (1.0 - eta * reg) * w - eta * grad
            if l1:
                w_new = np.sign(w_new) * np.maximum(np.abs(w_new) - eta * l1, 0.0)
            iterations = t
            if not np.all(np.isfinite(w_new)):
                diverged = True
            else:
                peak = float(np.max(np.abs(w_new))) if k else 0.0
                if peak > UNSTABLE_WEIGHT:
                    unstable = True
            peaks.append(float(np.max(np.abs(w_new))) if k else 0.0)
            if keep_history:
                history.append(w_new.copy())
            converged = False
            if t >= 2 and tol > 0:
                diff = float(np.linalg.norm(w_new - w))
                converged = diff < tol * max(float(np.linalg.norm(w_new)), 1.0)
            w = w_new
            if converged:
                break
    status = "diverged" if diverged else ("unstable" if unstable else "ok")
    return DescentResult(w, iterations, status, curve, peaks, history)


def first_weights(k: int) -> np.ndarray:
    """Where ridge descent starts: all weights 0, the intercept (last) 1."""
    w0 = np.zeros(k)
    w0[-1] = 1.0
    return w0


def plain_descent(g, r, yy, *, max_iter: int = 50, step: float = 1.0, keep_history: bool = False) -> DescentResult:
    """Descent without intercept, penalty or early stop, starting at zero."""
    return descend(g, r, yy, step=step, max_iter=max_iter, reg=0.0, tol=0.0, keep_history=keep_history)


def ridge_descent(
    g, r, yy, *, max_iter: int = 500, step: float = 1.0, reg: float = 0.0, tol: float | None = DEFAULT_TOL, w0: np.ndarray | None = None
) -> DescentResult:
    """Descent with the intercept as the last design term, from ``w0`` or where ridge descent starts."""
    return descend(
        g,
        r,
        yy,
        step=step,
        max_iter=max_iter,
        reg=0.0 if reg is None else reg,
        tol=DEFAULT_TOL if tol is None else tol,
        w0=first_weights(len(r)) if w0 is None else w0,
    )
