"""Chi-squared distribution functions for integer degrees of freedom."""

from __future__ import annotations

import math


def survival_function(statistic: float, dof: int) -> float:
    """Return the upper-tail probability P(X >= statistic) for ``dof`` degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half, is_odd = statistic / 2, dof % 2
    powers = (is_odd / 2 + i for i in range(dof // 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, is_odd * math.erfc(math.sqrt(half)) + math.fsum(terms))


def critical_value(alpha: float, dof: int) -> float:
    """Find the value with upper-tail probability ``alpha`` by bisection."""
    low, high = 0.0, 2000.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if survival_function(mid, dof) > alpha else (low, mid)
    return high
