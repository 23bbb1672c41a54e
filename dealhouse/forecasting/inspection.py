"""Model diagnostics: components, changepoints, smoothing parameters and fitted values."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.forecasting.fitting import (
    BatchFunction,
    Series,
    floor_at_zero,
    apply_per_series,
)
from dealhouse.forecasting.models import additive, smoothing, trees

COMPONENTS = ("trend", *additive.SEASONS)


def compute_additive_components(series: DataFrame, horizon: int = 0) -> DataFrame:
    """Return ``y`` and the additive model's ``COMPONENTS`` for each day of the packed series.

    The result includes ``horizon`` future days with a null ``y``. Series that are too short are excluded.
    """

    def fit_chunk(chunk: Sequence[Series]) -> list[dict]:
        fits = additive.fit_many([y for _, y in chunk])
        return [
            {"y": y, **fit.components(np.arange(len(y) + horizon))}
            for (_, y), fit in zip(chunk, fits)
        ]

    return _explode_daily_outputs(
        series.filter(F.col("series_days") >= additive.MIN_DAYS), fit_chunk, COMPONENTS
    )


def sum_additive_components() -> Column:
    """Sum the component columns from ``compute_additive_components`` to get the model's prediction."""
    return sum(map(F.col, COMPONENTS))


def decompose(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each series of at least two weeks into trend, weekly and yearly seasonality, and residual."""
    components = compute_additive_components(
        series.filter(F.col("series_days") >= additive.SEASONS["weekly"].min_days)
    )
    return components.select(
        *keys,
        "ds",
        "y",
        *COMPONENTS,
        (F.col("y") - sum_additive_components()).alias("residual"),
    )


def slope_changes(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' trend changepoints, with the trend value and the daily slope before and after.

    The sparse prior keeps a slope change at exactly 0 unless the data supports it, so a linear series yields
    no rows. Every series of at least two days is fitted. ``win_days`` and ``series_days`` are included because
    the changepoints of a very sparse series only reflect individual deals.
    """

    def extract_changepoints(fit: additive.Fit) -> list[tuple]:
        slopes = np.cumsum([fit.slope, *fit.slope_changes])
        return list(
            zip(
                map(int, fit.changepoints),
                fit.trend(fit.changepoints),
                slopes,
                slopes[1:],
            )
        )

    changepoints = apply_per_series(
        lambda chunk: list(
            map(extract_changepoints, additive.fit_many([y for _, y in chunk]))
        ),
        "array<struct<day: int, trend: double, slope_before: double, slope_after: double>>",
    )
    fitted = series.filter(F.col("series_days") >= additive.MIN_DAYS).withColumn(
        "bends", changepoints
    )
    day_counts = [F.size("points").cast("long").alias("win_days"), "series_days"]
    return fitted.select(*keys, "first_ds", *day_counts, F.inline("bends")).select(
        *keys,
        F.date_add("first_ds", "day").alias("ds"),
        "trend",
        "slope_before",
        "slope_after",
        (F.col("slope_after") - F.col("slope_before")).alias("slope_change"),
        "win_days",
        "series_days",
    )


def tune_smoothing(
    series: DataFrame, keys: Sequence[str], grid: smoothing.Grid = smoothing.COARSE_GRID
) -> DataFrame:
    """Grid-search the smoothing parameters for each series of at least two weeks, and forecast its next day."""

    def fit_chunk(chunk: Sequence[Series]) -> list[tuple]:
        return [
            (*fit[:-1], fit.forecast[0])
            for fit in smoothing.fit_many([y for _, y in chunk], 1, grid)
        ]

    best_fit = apply_per_series(
        fit_chunk, "alpha double, beta double, gamma double, sse double, yhat double"
    )
    return (
        series.filter(F.col("series_days") >= smoothing.MIN_DAYS)
        .withColumn("best", best_fit)
        .select(
            *keys,
            *(f"best.{name}" for name in ("alpha", "beta", "gamma", "sse")),
            F.date_add("last_ds", 1).alias("ds"),
            floor_at_zero(F.col("best.yhat")).alias("yhat"),
        )
    )


def predict_with_trees(
    series: DataFrame, keys: Sequence[str], horizon: int = 1
) -> DataFrame:
    """Return ``y`` and the boosted trees' ``yhat`` for each day of a series, plus ``horizon`` future days."""

    def fit_chunk(chunk: Sequence[Series]) -> list[dict]:
        return [
            {"y": y, "yhat": yhat}
            for (_, y), yhat in zip(chunk, trees.fit_many(*zip(*chunk), horizon))
        ]

    predictions = _explode_daily_outputs(series, fit_chunk, ["yhat"])
    return predictions.select(
        *keys, "ds", "y", floor_at_zero(F.col("yhat")).alias("yhat")
    )


def _explode_daily_outputs(
    series: DataFrame, batch_fn: BatchFunction, output_columns: Sequence[str]
) -> DataFrame:
    """Explode ``y`` and a model's ``output_columns`` into one row per day. The outputs of a failed fit are null."""
    array_columns = ("y", *output_columns)
    fits = apply_per_series(
        batch_fn,
        ", ".join(f"{name} array<double>" for name in array_columns),
        lambda failed, _: {"y": failed.y},
    )
    passthrough_columns = [name for name in series.columns if name != "points"]
    fitted = series.withColumn("_fit", fits).select(*passthrough_columns, "_fit.*")
    exploded = fitted.select(
        *passthrough_columns,
        F.posexplode(F.arrays_zip(*array_columns)).alias("_step", "_values"),
    )
    return exploded.select(
        *passthrough_columns, F.date_add("first_ds", "_step").alias("ds"), "_values.*"
    )
