"""Fit the forecasting models to packed series, one Arrow batch at a time."""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dealhouse.forecasting.models import additive, smoothing, trees

logger = logging.getLogger(__name__)

_DAYS_PER_CHUNK = 60_000
_SERIES_PER_CHUNK = 128
_FORECAST_TYPE = "priority int, model string, error string, predictions array<double>"


class Series(NamedTuple):
    """A dense daily series; ``first_day`` is in days since 1970-01-01."""

    first_day: int
    y: np.ndarray


class Model(NamedTuple):
    """A forecasting model. ``predict`` takes a batch of series and a horizon, and returns that many values for each."""

    name: str
    priority: int
    min_days: int
    predict: Callable[[Sequence[Series], int], Sequence[np.ndarray]]


BatchFunction = Callable[[Sequence[Series]], Sequence[object]]
FailureHandler = Callable[[Series, str], object]


def _predict_additive(batch: Sequence[Series], horizon: int) -> list[np.ndarray]:
    return [
        fit.forecast(horizon)
        for fit in additive.fit_many([series.y for series in batch])
    ]


def _predict_smoothing(batch: Sequence[Series], horizon: int) -> list[np.ndarray]:
    return [
        fit.forecast
        for fit in smoothing.fit_many([series.y for series in batch], horizon)
    ]


def _predict_trees(batch: Sequence[Series], horizon: int) -> list[np.ndarray]:
    return [values[-horizon:] for values in trees.fit_many(*zip(*batch), horizon)]


ADDITIVE = Model("additive_regression", 1, additive.MIN_DAYS, _predict_additive)
HOLT_WINTERS = Model("holt_winters", 2, smoothing.MIN_DAYS, _predict_smoothing)
BOOSTED_TREES = Model("boosted_trees", 3, trees.MIN_DAYS, _predict_trees)
MODELS = (ADDITIVE, HOLT_WINTERS, BOOSTED_TREES)


def forecast_with_fallback(
    series: DataFrame, horizon: int = 1, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Forecast each packed series with the first of ``models`` that succeeds, skipping the remaining models.

    The result has one row per series and future day ``ds``, with ``priority``, ``model``, ``yhat`` and
    ``error``. If all models fail, ``yhat`` is null and ``error`` holds the last model's error.
    """
    return _explode_forecasts(
        series.withColumn("_forecast", _predict_with_fallback(models, horizon))
    )


def forecast_with_each_model(
    series: DataFrame, horizon: int = 1, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Like ``forecast_with_fallback``, but return rows for every model, including those that fail."""
    fitted = series.withColumn(
        "_forecasts",
        F.array(*(_predict_with_fallback([model], horizon) for model in models)),
    )
    return _explode_forecasts(
        fitted.withColumn("_forecast", F.explode("_forecasts")).drop("_forecasts")
    )


def mark_selected(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Flag the ``forecast_with_each_model`` rows of the first successful model, which the fallback would publish."""
    selected_priority = F.min(F.when(F.isnull("error"), F.col("priority"))).over(
        Window.partitionBy(*keys, "ds")
    )
    return forecasts.withColumn("selected", F.equal_null("priority", selected_priority))


def floor_at_zero(value: Column) -> Column:
    """Clip at zero, as revenue cannot be negative. Unlike ``greatest``, this preserves nulls from failed fits."""
    return F.when(value <= 0, 0.0).otherwise(value)


def apply_per_series(
    batch_fn: BatchFunction,
    result_type: str,
    on_failure: FailureHandler = lambda series, reason: None,
) -> Column:
    """Return a column that applies ``batch_fn`` to packed series, in chunks of similar-length series.

    If it raises for a series, that series gets the result of ``on_failure`` and the others are unaffected.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def fit_series(
        first_days: pa.Array, lengths: pa.Array, points: pa.Array
    ) -> pa.Array:
        results = [None] * len(points)
        for indices, chunk in _iter_dense_chunks(
            first_days.to_numpy(), lengths.to_numpy(), points
        ):
            for index, result in zip(
                indices,
                _compute_with_error_isolation(batch_fn, chunk, on_failure),
                strict=True,
            ):
                results[index] = result
        return pa.array(results, arrow_type)

    # The fits are deterministic; the flag only stops Spark from inlining the UDF into filters and evaluating it twice.
    return fit_series.asNondeterministic()(
        F.unix_date("first_ds"), "series_days", "points"
    )


def _iter_dense_chunks(
    first_days: np.ndarray, lengths: np.ndarray, points: pa.Array
) -> Iterator[tuple[np.ndarray, list[Series]]]:
    """Yield row indices and zero-filled series in chunks, so memory use does not grow with the Arrow batch size."""
    offsets = np.append(0, np.cumsum(points.value_lengths().to_numpy()))
    days, values = points.flatten().flatten()
    days, values = days.cast(pa.int32()).to_numpy(), values.to_numpy()

    def densify(index: int) -> Series:
        span = slice(offsets[index], offsets[index + 1])
        return Series(
            int(first_days[index]),
            np.bincount(days[span] - first_days[index], values[span], lengths[index]),
        )

    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        indices, pending = np.split(
            pending,
            [np.clip(_DAYS_PER_CHUNK // lengths[pending[0]], 1, _SERIES_PER_CHUNK)],
        )
        yield indices, list(map(densify, indices))


def _predict_with_fallback(models: Sequence[Model], horizon: int) -> Column:
    if horizon < 1 or not models:
        raise ValueError(
            "A forecast needs a horizon of at least one day and at least one model."
        )

    def forecast_chunk(chunk: Sequence[Series]) -> list[dict]:
        results, pending = [None] * len(chunk), range(len(chunk))
        for model in models:
            for index, result in zip(
                pending,
                _try_predict(model, [chunk[index] for index in pending], horizon),
            ):
                results[index] = {
                    "priority": model.priority,
                    "model": model.name,
                    **result,
                }
            pending = [index for index in pending if "error" in results[index]]
        return results

    return apply_per_series(forecast_chunk, _FORECAST_TYPE)


def _try_predict(model: Model, chunk: Sequence[Series], horizon: int) -> list[dict]:
    def predict(batch: Sequence[Series]) -> list[dict]:
        non_finite_result = _build_failure_result(
            "the prediction is not finite", horizon
        )
        predictions = model.predict(batch, horizon)
        return [
            {"predictions": values} if np.isfinite(values).all() else non_finite_result
            for values in predictions
        ]

    eligible_series = [series for series in chunk if len(series.y) >= model.min_days]
    results = iter(
        _compute_with_error_isolation(
            predict,
            eligible_series,
            lambda _, reason: _build_failure_result(reason, horizon),
        )
    )
    too_short_result = _build_failure_result(
        f"needs at least {model.min_days} days of history", horizon
    )
    return [
        next(results) if len(series.y) >= model.min_days else too_short_result
        for series in chunk
    ]


def _compute_with_error_isolation(
    batch_fn: BatchFunction, chunk: Sequence[Series], on_failure: FailureHandler
) -> Sequence[object]:
    """Apply ``batch_fn`` to a chunk. If it raises, retry each series individually to isolate the failures."""
    try:
        return batch_fn(chunk) if chunk else []
    except MemoryError:
        raise
    except Exception as error:
        if len(chunk) == 1:
            logger.exception("Could not fit a series of %d days.", len(chunk[0].y))
            return [on_failure(chunk[0], f"{type(error).__name__}: {error}")]
        return [
            _compute_with_error_isolation(batch_fn, [series], on_failure)[0]
            for series in chunk
        ]


def _build_failure_result(reason: str, horizon: int) -> dict:
    return {"error": reason, "predictions": [None] * horizon}


def _explode_forecasts(fitted: DataFrame) -> DataFrame:
    passthrough_columns = [
        name for name in fitted.columns if name not in ("_forecast", "points")
    ]
    exploded = fitted.select(
        *passthrough_columns,
        *(f"_forecast.{name}" for name in ("priority", "model", "error")),
        F.posexplode("_forecast.predictions").alias("_step", "yhat"),
    )
    forecast_date = F.date_add("last_ds", F.col("_step") + 1)
    return exploded.withColumns(
        {"ds": forecast_date, "yhat": floor_at_zero(F.col("yhat"))}
    ).drop("_step")
