"""Upper tails of the F and chi-square distributions, by numerical integration.

A tail that starts beyond the peak of its density only falls. It is cut into
panels that double in width, each summed at Gauss-Legendre nodes, so a steep
start and a long end are both met. Sums stay in logarithms, which keeps
p-values accurate down to the smallest double. A tail that starts before the
peak is one minus the tail on the other side.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(40)
_EDGES = np.concatenate(([0.0], 2.0 ** np.arange(-60, 13)))
_HALF = np.diff(_EDGES)[:, None] / 2
_POINTS = _EDGES[:-1, None] + _HALF * (1 + _NODES)
_LOG_WEIGHTS = np.log(_HALF * _WEIGHTS)


def _log_integral(log_density: Callable[[np.ndarray], np.ndarray]) -> float:
    """Logarithm of the integral from 0 upwards of a falling density given by its logarithm."""
    with np.errstate(divide="ignore", over="ignore"):
        parts = log_density(_POINTS) + _LOG_WEIGHTS
    top = parts.max()
    return float(top + np.log(np.exp(parts - top).sum())) if np.isfinite(top) else -math.inf


def _beta_share(x: float, rest: float, a: float, b: float) -> float:
    """Share of a beta(a, b) density below ``x``; ``rest`` is 1 - x. Integrates over s with t = x exp(-s)."""
    if x <= 0 or rest <= 0:
        return float(x > 0)
    if x > a / (a + b):
        return 1.0 - _beta_share(rest, x, b, a)
    total = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def density(s: np.ndarray) -> np.ndarray:
        return a * (math.log(x) - s) + (b - 1) * np.log(rest - x * np.expm1(-s))

    return math.exp(_log_integral(density) - total)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F(d1, d2) variable."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0
    return _beta_share(d2 / (d2 + d1 * f), d1 * f / (d2 + d1 * f), d2 / 2, d1 / 2)


def chi2_upper_tail(x: float, df: float) -> float:
    """P(X > x) for a chi-square variable with ``df`` degrees of freedom."""
    if math.isnan(x) or df <= 0:
        return math.nan
    if x <= 0:
        return 1.0
    a, start = df / 2, x / 2
    if start >= a:
        return math.exp(_log_integral(lambda s: (a - 1) * np.log(start + s) - start - s) - math.lgamma(a))
    # below the peak: the lower part, over s with t = start exp(-s)
    below = _log_integral(lambda s: a * (math.log(start) - s) - start * np.exp(-s))
    return 1.0 - math.exp(below - math.lgamma(a))
