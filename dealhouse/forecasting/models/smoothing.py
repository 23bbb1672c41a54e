"""Holt-Winters exponential smoothing with additive trend and additive weekly seasonality (Winters, 1960)."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

PERIOD = 7
MIN_DAYS = 2 * PERIOD

Grid = Sequence[tuple[float, float, float]]

# Search grids for the level, trend and seasonal smoothing parameters (alpha, beta, gamma).
COARSE_GRID = tuple(product((0.05, 0.2, 0.5), (0.01, 0.1), (0.05, 0.3)))
FINE_GRID = tuple(
    (alpha, beta, gamma)
    for alpha, beta, gamma in product(
        (0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.8),
        (0.001, 0.01, 0.1),
        (0.01, 0.03, 0.07, 0.15, 0.3),
    )
    if alpha + gamma <= 1
)


class Fit(NamedTuple):
    """The selected smoothing parameters, their sum of squared one-step-ahead errors, and the resulting forecast."""

    alpha: float
    beta: float
    gamma: float
    sse: float
    forecast: np.ndarray


def fit_many(
    series: Sequence[np.ndarray], horizon: int, grid: Grid = FINE_GRID
) -> list[Fit]:
    """Fit each series with the parameters that minimize one-step-ahead SSE; ties go to the earlier candidate.

    The recursion is sequential only in time, so it is vectorized across all series and candidates.
    Series are sorted by descending length, so those still active at each step are always the leading rows.
    """
    order = np.argsort([-len(values) for values in series], kind="stable")
    lengths = np.array([len(series[index]) for index in order])
    y = np.zeros((lengths[0], len(series), 1))
    for row, index in enumerate(order):
        y[: lengths[row], row, 0] = series[index]

    alpha, beta, gamma = np.array(grid).T
    level, slope, season = (
        np.repeat(state, len(grid), axis=-1) for state in _compute_initial_state(y)
    )
    slope_weight = alpha * beta
    sse = np.zeros_like(level)
    with np.errstate(over="ignore", invalid="ignore"):
        for t, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            error = (
                y[t, :num_active]
                - level[:num_active]
                - slope[:num_active]
                - season[t % PERIOD, :num_active]
            )
            level[:num_active] += slope[:num_active] + alpha * error
            slope[:num_active] += slope_weight * error
            season[t % PERIOD, :num_active] += gamma * error
            sse[:num_active] += error * error

    fits = [None] * len(series)
    steps = np.arange(horizon)
    for row, best in enumerate(np.nan_to_num(sse, nan=np.inf).argmin(axis=1)):
        forecast = (
            level[row, best]
            + (steps + 1) * slope[row, best]
            + season[(lengths[row] + steps) % PERIOD, row, best]
        )
        fits[order[row]] = Fit(*grid[best], sse[row, best], forecast)
    return fits


def _compute_initial_state(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate level and slope from the means of the first two weeks, and seasonality from the detrended values."""
    first_week_mean = sum(y[:PERIOD]) / PERIOD
    second_week_mean = sum(y[PERIOD:MIN_DAYS]) / PERIOD
    slope = (second_week_mean - first_week_mean) / PERIOD
    level = first_week_mean - (PERIOD + 1) / 2 * slope
    detrended = y[:MIN_DAYS] - level - np.arange(1, MIN_DAYS + 1)[:, None, None] * slope
    return level, slope, (detrended[:PERIOD] + detrended[PERIOD:]) / 2
