"""A piecewise linear trend with weekly and yearly seasonality (Taylor and Letham, 2018).

The fit is the maximum a posteriori (MAP) estimate under Gaussian noise and a Laplace prior on the slope changes,
which shrinks most of them to exactly 0.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

MIN_DAYS = 2
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
SLOPE_CHANGE_SCALE = 0.05


class Seasonality(NamedTuple):
    """A seasonal component with a ``period`` in days, fitted only to series of at least ``min_days``."""

    period: float
    harmonics: int
    min_days: int


SEASONS = {"weekly": Seasonality(7, 3, 14), "yearly": Seasonality(365.25, 10, 730)}

# Both seasonalities repeat after 28 years, so one table of Fourier terms covers a series of any length.
_CYCLE_DAYS = 10_227
_FOURIER_TERM_SEASONS = np.repeat(
    list(SEASONS), [2 * season.harmonics for season in SEASONS.values()]
)
_FOURIER_TERM_MIN_DAYS = np.array(
    [SEASONS[name].min_days for name in _FOURIER_TERM_SEASONS]
)

# Numerical tolerances, for a series scaled to a maximum absolute value of 1.
_MIN_VARIANCE = 1e-8
_SLOPE_CHANGE_TOLERANCE = 1e-9
_CORRELATION_TOLERANCE = 1e-12
_MAX_STEPS = 500


class Fit(NamedTuple):
    """A fitted model whose trend has intercept ``level`` and a daily ``slope`` that changes at the ``changepoints``."""

    days: int
    changepoints: np.ndarray
    slope_changes: np.ndarray
    slope: float
    level: float
    waves: np.ndarray

    def trend(self, t: np.ndarray) -> np.ndarray:
        """Return the trend at day offsets ``t`` from the start of the series."""
        return (
            self.level
            + self.slope * t
            + self.slope_changes @ np.maximum(t - self.changepoints[:, None], 0)
        )

    def components(self, t: np.ndarray) -> dict[str, np.ndarray]:
        """Return the trend and each seasonal component at day offsets ``t``."""
        fourier_terms = _build_fourier_terms(t)
        return {
            "trend": self.trend(t),
            **{
                name: (self.waves * (_FOURIER_TERM_SEASONS == name)) @ fourier_terms
                for name in SEASONS
            },
        }

    def forecast(self, horizon: int) -> np.ndarray:
        """Return predictions for the ``horizon`` days after the end of the series."""
        t = np.arange(self.days, self.days + horizon)
        return self.trend(t) + self.waves @ _build_fourier_terms(t)


def fit_many(series: Sequence[np.ndarray]) -> list[Fit]:
    """Fit dense daily series of at least ``MIN_DAYS`` days. Adjacent series of equal length share a design matrix."""
    scales = [np.abs(y).max() or 1.0 for y in series]
    scaled = [y / scale for y, scale in zip(series, scales)]
    lengths = np.array([len(y) for y in series])
    fourier_terms = _build_fourier_terms(np.arange(min(lengths.max(), _CYCLE_DAYS)))
    grams = np.concatenate(
        [
            _compute_gram_matrices(np.array(list(group)), fourier_terms)
            for _, group in groupby(scaled, len)
        ]
    )

    # The linear and seasonal terms are unpenalized. Regressing them out leaves a small lasso in the slope changes.
    unpenalized = slice(MAX_CHANGEPOINTS + 1, None)
    lasso = slice(MAX_CHANGEPOINTS + 1)
    projection = np.linalg.solve(
        grams[:, unpenalized, unpenalized], grams[:, unpenalized, lasso]
    )
    changes = _fit_slope_changes(
        grams[:, lasso, lasso] - grams[:, lasso, unpenalized] @ projection, lengths
    )
    unpenalized_coefs = (
        projection[:, :, 0] - (projection[:, :, 1:] @ changes[:, :, None])[:, :, 0]
    )
    return list(
        map(
            _build_fit,
            lengths,
            changes * np.c_[scales],
            unpenalized_coefs * np.c_[scales],
        )
    )


def _build_fit(days: int, changes: np.ndarray, unpenalized_coefs: np.ndarray) -> Fit:
    """Build a ``Fit``, converting slopes from normalized time to per-day units."""
    (slope, level), fourier_coefs, active = (
        unpenalized_coefs[:2],
        unpenalized_coefs[2:],
        changes != 0,
    )
    return Fit(
        days,
        _get_candidate_changepoints(days)[active],
        changes[active] / (days - 1),
        slope / (days - 1),
        level,
        fourier_coefs,
    )


def _get_candidate_changepoints(days: int) -> np.ndarray:
    """Space candidates evenly over ``CHANGEPOINT_RANGE``. For a short series, excess ones are placed past its end."""
    last_day = int(days * CHANGEPOINT_RANGE) - 1
    positions = np.arange(1, MAX_CHANGEPOINTS + 1)
    return np.where(
        positions <= last_day,
        np.rint(positions * max(last_day / MAX_CHANGEPOINTS, 1)),
        days,
    )


def _build_fourier_terms(t: np.ndarray) -> np.ndarray:
    """Return a cosine and a sine row for each harmonic of each seasonality."""
    frequencies = [
        2 * np.pi * (k + 1) / season.period
        for season in SEASONS.values()
        for k in range(season.harmonics)
    ]
    return np.ascontiguousarray(
        np.exp(1j * np.outer(t % _CYCLE_DAYS, frequencies)).view(float).T
    )


def _compute_gram_matrices(y: np.ndarray, fourier_terms: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of each row of ``y`` stacked with the changepoint, slope, intercept and Fourier terms."""
    days = y.shape[1]
    knots = np.append(_get_candidate_changepoints(days), 0)[:, None] / (days - 1)
    intercept_row = len(knots)
    num_fourier = np.count_nonzero(days >= _FOURIER_TERM_MIN_DAYS)
    num_features = intercept_row + 1 + len(fourier_terms)
    gram = np.zeros((num_features, num_features))
    xty = 0.0
    for start in range(0, days, _CYCLE_DAYS):
        block = y[:, start : start + _CYCLE_DAYS]
        design = np.zeros((num_features, block.shape[1]))
        np.subtract(
            np.arange(start, start + block.shape[1]) / (days - 1),
            knots,
            out=design[:intercept_row],
        )
        np.maximum(design[:intercept_row], 0, out=design[:intercept_row])
        design[intercept_row] = 1
        design[intercept_row + 1 : intercept_row + 1 + num_fourier] = fourier_terms[
            :num_fourier, : block.shape[1]
        ]
        gram = gram + design @ design.T
        xty = xty + design @ block[:, :, None]
    grams = np.empty((len(y), num_features + 1, num_features + 1))
    grams[:, 0, 0] = (y * y).sum(axis=1)
    grams[:, 0, 1:] = grams[:, 1:, 0] = xty[:, :, 0]
    # Setting the diagonal of an unused term to 1 gives it a coefficient of 0.
    grams[:, 1:, 1:] = gram + np.diag(gram.diagonal() == 0)
    return grams


def _fit_slope_changes(grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Follow each series' lasso path (Osborne, Presnell and Turlach, 2000) down to the penalty its noise implies.

    The path starts with a linear trend. As the penalty decreases, changepoints enter or leave the active set one at
    a time; ``signs`` holds the sign of each active coefficient, and 0 for the others.
    """
    changes, signs = np.zeros((2, len(lengths), MAX_CHANGEPOINTS))
    pending = np.arange(len(lengths))
    for _ in range(_MAX_STEPS):
        estimates, converged, signs[pending] = _step_lasso_path(
            grams[pending], lengths[pending], signs[pending]
        )
        changes[pending[converged]] = estimates[converged]
        pending = pending[~converged]
        if not len(pending):
            return changes
    raise ArithmeticError("the trend's changepoints did not settle")


def _step_lasso_path(
    grams: np.ndarray, days: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the optimal slope changes for the active set, a convergence mask, and the ``signs`` for the next step.

    Until the next breakpoint the slope changes are linear in the penalty and the squared error is quadratic in it,
    so the penalty that equals the noise variance divided by the prior scale is the root of a quadratic.
    """
    yty = grams[:, 0, 0]
    xty = grams[:, 1:, 0]
    gram = grams[:, 1:, 1:]
    active = signs != 0
    active_gram = np.where(
        active[:, :, None] & active[:, None, :], gram, np.eye(MAX_CHANGEPOINTS)
    )
    solution = np.linalg.solve(active_gram, np.stack([xty * active, signs], axis=2))
    ols_coefs, shrinkage = solution.transpose(2, 0, 1)
    fitted_corr, corr_slope = (gram @ solution).transpose(2, 0, 1)
    residual_corr = xty - fitted_corr

    ols_sse = np.maximum(yty - (xty * ols_coefs).sum(axis=1), _MIN_VARIANCE * days)
    weight = days * SLOPE_CHANGE_SCALE
    curvature = (signs * shrinkage).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        penalty = 2 * ols_sse / (weight + np.sqrt(weight**2 - 4 * curvature * ols_sse))
        exit_penalty = np.where(
            signs * ols_coefs < -_SLOPE_CHANGE_TOLERANCE, ols_coefs / shrinkage, 0
        )
        entry_penalty = np.where(
            np.abs(residual_corr) > _CORRELATION_TOLERANCE,
            np.abs(residual_corr) / (1 - np.sign(residual_corr) * corr_slope),
            0,
        )
    breakpoints = np.where(active, exit_penalty, entry_penalty)
    is_next = np.arange(MAX_CHANGEPOINTS) == breakpoints.argmax(axis=1, keepdims=True)
    next_signs = np.where(is_next, np.sign(residual_corr) * ~active, signs)
    return (
        ols_coefs - penalty[:, None] * shrinkage,
        penalty >= breakpoints.max(axis=1),
        next_signs,
    )
