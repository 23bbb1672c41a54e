"""Tests for the forecasting models: agreement with reference implementations and failure isolation."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealhouse.forecasting.fitting import (
    ADDITIVE,
    BOOSTED_TREES,
    HOLT_WINTERS,
    forecast_with_each_model,
    forecast_with_fallback,
    apply_per_series,
)
from dealhouse.forecasting.models import additive, smoothing, trees
from dealhouse.forecasting.series import pack_series
from tests.support.compare import rows

AMOUNT_STRATEGY = st.one_of(st.just(0.0), st.floats(0.01, 1e16))


@settings(deadline=None)
@given(st.lists(AMOUNT_STRATEGY, min_size=2, max_size=80))
def test_additive_fit_is_finite_and_no_worse_than_mean_baseline(values):
    y = np.array(values)
    (fit,) = additive.fit_many([y])
    fitted = sum(fit.components(np.arange(len(y))).values())
    assert np.isfinite(fit.forecast(7)).all()
    assert np.mean((y - fitted) ** 2) <= y.var() + (1e-6 * y.max()) ** 2


def test_additive_fit_recovers_components_from_noisy_data():
    t = np.arange(1500)
    expected = {
        "trend": 500 + 0.2 * t + 0.6 * np.maximum(t - 700, 0),
        "weekly": 60 * np.sin(2 * np.pi * t / 7),
        "yearly": 90 * np.cos(2 * np.pi * t / 365.25),
    }
    (fit,) = additive.fit_many(
        [sum(expected.values()) + np.random.default_rng(0).normal(0, 20, len(t))]
    )
    actual = fit.components(t)
    assert all(np.abs(actual[name] - expected[name]).mean() < 4 for name in expected)


def test_slope_changes_satisfy_l1_optimality_conditions():
    rng = np.random.default_rng(1)
    series = [
        np.abs(rng.normal(0, 1, days).cumsum().cumsum())
        for days in [*range(3, 60), 600, 600, 1500]
    ]
    series += [np.abs(np.arange(days) - days // 2) * 1.0 for days in range(3, 60)]
    series += [np.array([1.0, 3, 4, 6, 8, 11, 15, 18, 21, 25, 29, 33, 38, 44])]
    series += [np.r_[1, rng.random(days) < 0.05, 1] * 1.0 for days in range(1, 900, 7)]
    for y, fit in zip(series, additive.fit_many(series), strict=True):
        t, cutoff = np.arange(len(y)), int(0.8 * len(y)) - 1
        residuals = (y - sum(fit.components(t).values())) / y.max()
        neg_grad = {
            day: residuals @ np.maximum(t - day, 0) / t[-1]
            for day in np.rint(np.linspace(0, cutoff, 26))
        }
        penalty = np.mean(residuals**2) / additive.SLOPE_CHANGE_SCALE
        assert max(map(abs, neg_grad.values())) <= penalty + 1e-6
        assert [neg_grad[day] for day in fit.changepoints] == pytest.approx(
            penalty * np.sign(fit.slope_changes), abs=1e-6
        )


def test_additive_fit_handles_very_long_series():
    assert additive.fit_many([np.arange(100_000.0)])[0].forecast(1) == pytest.approx(
        [100_000]
    )


def reference_holt_winters(y, alpha, beta, gamma):
    slope = (np.mean(y[7:14]) - np.mean(y[:7])) / 7
    level, sse = np.mean(y[:7]) - 4 * slope, 0
    season = [
        np.mean([y[t] - level - (t + 1) * slope for t in (day, day + 7)])
        for day in range(7)
    ]
    for t, value in enumerate(y):
        error = value - level - slope - season[t % 7]
        level, slope = level + slope + alpha * error, slope + alpha * beta * error
        season[t % 7] += gamma * error
        sse += error**2
    return (
        sse,
        alpha,
        beta,
        gamma,
        *(
            level + (step + 1) * slope + season[(len(y) + step) % 7]
            for step in range(9)
        ),
    )


def test_batched_holt_winters_matches_reference():
    rng = np.random.default_rng(2)
    series = [
        np.abs(rng.normal(0, 5, days).cumsum()) * rng.integers(0, 2, days)
        for days in (15, 200, 14, 61, 200)
    ]
    for y, fit in zip(series, smoothing.fit_many(series, 9), strict=True):
        expected = min(
            reference_holt_winters(y, *params) for params in smoothing.FINE_GRID
        )
        assert (
            fit.sse,
            fit.alpha,
            fit.beta,
            fit.gamma,
            *fit.forecast,
        ) == pytest.approx(expected)


def test_holt_winters_breaks_sse_ties_by_lowest_smoothing_parameters():
    (fit,) = smoothing.fit_many(
        [np.append(np.full(20, 8.0), 9.0)], 1, smoothing.COARSE_GRID
    )
    assert fit[:4] == (0.05, 0.01, 0.05, 1.0)


def reference_regression_tree(features, residuals, depth):
    def score(mask):
        return residuals[mask].sum() ** 2 / (mask.sum() + 1)

    if depth == 0 or len(residuals) == 0:
        return np.full(len(residuals), residuals.sum() / (len(residuals) + 1))
    left_mask = max(
        (x <= threshold for x in features for threshold in set(x)),
        key=lambda mask: score(mask) + score(~mask),
    )
    predictions = np.empty(len(residuals))
    for mask in (left_mask, ~left_mask):
        predictions[mask] = reference_regression_tree(
            features[:, mask], residuals[mask], depth - 1
        )
    return predictions


def test_boosting_on_aggregated_bins_matches_row_level_reference():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 4, (3, 300))
    y = features[0] * features[1] + rng.normal(0, 1, 300)
    expected = np.full(300, y.mean())
    for _ in range(5):
        expected += 0.3 * reference_regression_tree(features, y - expected, depth=3)
    bins, bin_ids = np.unique(features, axis=1, return_inverse=True)
    model_ids = np.zeros(bins.shape[1], int)
    predictions = trees.boost(
        bins,
        np.bincount(bin_ids, y),
        np.bincount(bin_ids),
        model_ids,
        trees.Hyperparameters(trees=5, depth=3),
    )
    assert predictions[bin_ids] == pytest.approx(expected)


def test_unseen_bin_uses_neighbouring_prediction_instead_of_empty_leaf():
    features = np.array([[0, 1, 2, 3]])
    sums = np.array([0, 10.0, 30.0, 0])
    counts = np.array([0, 1.0, 1.0, 0])
    assert trees.boost(
        features, sums, counts, np.zeros(4, int), trees.Hyperparameters()
    ) == pytest.approx([10, 10, 30, 30])


def test_trees_forecast_weekday_and_month_end_patterns():
    days = [date(1969, 6, 1) + timedelta(days=offset) for offset in range(830)]
    expected = np.array(
        [
            50.0 + 100 * (day.weekday() < 5) + 300 * (day.day > 28) + day.month
            for day in days
        ]
    )
    (predictions,) = trees.fit_many(
        [(days[0] - date(1970, 1, 1)).days], [expected[:800]], 30
    )
    assert predictions == pytest.approx(expected, rel=0.02)


@pytest.fixture(scope="module")
def flat_series(spark):
    records = [
        (level, date(2024, 1, 1 + offset), float(level))
        for level in (0, 1, 2, 3)
        for offset in range(20)
    ]
    return pack_series(
        spark.createDataFrame(records, "level int, ds date, total double"), ["level"]
    ).coalesce(1)


def unreliable_model():
    """Return a stub model that raises for the series at level 1 and predicts NaN for the series at level 2."""

    def predict(batch, horizon):
        if any(series.y[0] == 1 for series in batch):
            raise ArithmeticError("no luck")
        return [
            np.full(horizon, np.nan if series.y[0] == 2 else -1.0) for series in batch
        ]

    return ADDITIVE._replace(predict=predict)


def test_fallback_applies_only_to_failed_series(flat_series):
    forecast_df = forecast_with_fallback(
        flat_series, 1, [unreliable_model(), HOLT_WINTERS, BOOSTED_TREES]
    )
    assert rows(forecast_df, "level", "priority", "yhat", "error") == [
        (1, 2, 1, None),
        (2, 2, 2, None),
        (3, 1, 0, None),
    ]


def test_model_failure_is_reported_without_affecting_other_models(flat_series):
    forecast_df = forecast_with_each_model(
        flat_series, 1, [unreliable_model(), BOOSTED_TREES]
    )
    assert rows(forecast_df, "priority", "level", "yhat", "error") == [
        (1, 1, None, "ArithmeticError: no luck"),
        (1, 2, None, "the prediction is not finite"),
        (1, 3, 0, None),
        *((3, level, level, None) for level in (1, 2, 3)),
    ]


def test_apply_per_series_returns_fallback_value_on_error(flat_series):
    inverse_col = apply_per_series(
        lambda batch: [1 / (int(y[0]) - 2) for _, y in batch],
        "double",
        lambda series, _: series.y.sum(),
    )
    assert rows(flat_series.select("level", inverse_col)) == [(1, -1), (2, 40), (3, 1)]


def test_boosting_limits_batch_size_and_matches_individual_fits(monkeypatch):
    series = [
        np.random.default_rng(days).random(days).round(1) for days in range(10, 40)
    ]
    expected = [trees.fit_many([0], [y], 1)[0].tolist() for y in series]
    original_boost, batch_sizes = trees.boost, []

    def spy_boost(features, sums, counts, model, settings):
        batch_sizes.append(model.max() + 1)
        return original_boost(features, sums, counts, model, settings)

    monkeypatch.setattr(trees, "boost", spy_boost)
    assert [
        predictions.tolist() for predictions in trees.fit_many([0] * 30, series, 1)
    ] == expected
    assert max(batch_sizes) <= 12
