"""Tail probabilities of the t and F distributions, and their normal and chi-squared limits.

The limits apply when the degrees of freedom (``dof``) are infinite.
"""

import math
from itertools import count

import numpy as np

# Reported p-values are clipped to this minimum, because smaller values are not meaningful.
MIN_P_VALUE = 1e-9

# From this many degrees of freedom, a corrected normal approximation (Abramowitz and Stegun 26.7.8) matches the
# t distribution to near machine precision.
_NORMAL_APPROX_DEGREES = 1_000_000


def two_sided_tails(statistics: np.ndarray, dof: float) -> np.ndarray:
    """Return the two-sided tail probability of each t statistic, or NaN where it is undefined."""
    with np.errstate(over="ignore"):
        squares = np.square(statistics, dtype=float)
    tails = np.where(np.isnan(squares) | (dof <= 0), np.nan, 0.0)
    if dof <= 0:
        return tails
    is_finite = np.isfinite(squares)
    squares = squares[is_finite]
    if dof >= _NORMAL_APPROX_DEGREES:
        z_scores = np.sqrt(squares / (1 + squares / (2 * dof))) * (1 - 1 / (4 * dof))
        tails[is_finite] = np.frompyfunc(math.erfc, 1, 1)(z_scores / math.sqrt(2))
    else:
        tails[is_finite] = _incomplete_beta(
            dof / 2, 0.5, dof / (dof + squares), squares / (dof + squares)
        )
    return tails


def two_sided_tail(statistic: float, dof: float) -> float:
    """Return the two-sided tail probability of a single t statistic."""
    return float(two_sided_tails(np.array([statistic]), dof)[0])


def f_tail(statistic: float, numerator_dof: int, dof: float) -> float:
    """Return the upper tail probability of the F distribution.

    With infinite ``dof``, the distribution is chi-squared divided by ``numerator_dof``. For any ``dof``, the tail is
    a finite sum of positive terms (Abramowitz and Stegun 26.5.16), starting from the t tail if ``numerator_dof`` is
    odd.
    """
    if not math.isfinite(statistic) or min(numerator_dof, dof) <= 0:
        return math.nan
    if statistic <= 0:
        return 1.0
    half_chi2 = numerator_dof * statistic / 2
    is_odd = numerator_dof % 2
    ratio = 2 * half_chi2 / dof
    log_growth = math.log(half_chi2) - math.log1p(ratio)
    tail = 0.0
    log_term = -half_chi2 * (math.log1p(ratio) / ratio if ratio else 1)
    if is_odd:
        tail = two_sided_tail(math.sqrt(2 * half_chi2), dof)
        log_term += log_growth / 2 + _log_gamma_ratio(dof / 2) - math.lgamma(1.5)
    for k in range(is_odd, numerator_dof, 2):
        tail += math.exp(log_term)
        log_term += log_growth + math.log1p(k / dof) - math.log1p(k / 2)
    return min(tail, 1.0)


def clip_p_value(tail: float) -> float:
    """Clip a tail probability to at least ``MIN_P_VALUE``, preserving NaN."""
    return MIN_P_VALUE if tail < MIN_P_VALUE else tail


def p_values(statistics: np.ndarray, dof: float) -> np.ndarray:
    """Return the two-sided p-values of t statistics, clipped to at least ``MIN_P_VALUE``."""
    return np.maximum(two_sided_tails(statistics, dof), MIN_P_VALUE)


def critical_value(alpha: float, dof: float) -> float:
    """Return the t statistic whose two-sided tail probability is ``alpha``."""
    if dof <= 0:
        return math.nan
    low, high = 0.0, 1 / alpha
    while high - low > 1e-13 * high:
        grid = np.linspace(low, high, 129)
        n_below = np.count_nonzero(two_sided_tails(grid[1:-1], dof) > alpha)
        low, high = grid[n_below : n_below + 2].tolist()
    return high


def _log_gamma_ratio(a: float) -> float:
    """Compute log(gamma(a + 1/2) / (gamma(a) * sqrt(a))).

    Uses Stirling's series, after shifting ``a`` up by recurrence until the series is accurate to machine precision.
    """
    correction = 0.0
    while a < 200:
        correction += math.log1p(1 / a) / 2 - math.log1p(0.5 / a)
        a += 1
    return correction - 1 / (8 * a) + 1 / (192 * a**3)


def _incomplete_beta(
    a: float, b: float, x: np.ndarray, complement: np.ndarray
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function. ``complement`` is 1 - x, passed in to avoid cancellation."""
    values = np.empty(len(x))
    use_symmetry = x * (b + 1) > complement * (a + 1)
    values[~use_symmetry] = _continued_fraction(
        a, b, x[~use_symmetry], complement[~use_symmetry]
    )
    values[use_symmetry] = 1 - _continued_fraction(
        b, a, complement[use_symmetry], x[use_symmetry]
    )
    return values


def _continued_fraction(
    a: float, b: float, x: np.ndarray, complement: np.ndarray
) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (Abramowitz and Stegun 26.5.8).

    Converges quickly for ``x`` below the distribution's mean.
    """
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    with np.errstate(divide="ignore"):
        values = np.exp(a * np.log(x) + b * np.log(complement) - log_beta) / a
    upper = 1.0
    lower = math.inf
    converged = np.zeros(len(x), bool)
    for depth in count(1):
        m = depth // 2
        numerator = -(a + m) * (a + b + m) if depth % 2 else m * (b - m)
        term = numerator / ((a + depth - 1) * (a + depth)) * x
        upper, lower = 1 + term / upper, 1 + term / lower
        values *= lower / upper
        converged |= np.abs(lower / upper - 1) < 1e-15
        if converged.all():
            return values
