"""Forecast readiness checks and out-of-sample model evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.forecasting.fitting import (
    MODELS,
    floor_at_zero,
    forecast_with_each_model,
)
from dealhouse.forecasting.inspection import (
    compute_additive_components,
    sum_additive_components,
)
from dealhouse.forecasting.series import (
    aggregate_daily_totals,
    describe_series,
    align_series_end,
)
from dealhouse.functions.dates import is_weekend
from dealhouse.operators.sizing import spread

MIN_TRAINING_DAYS = max(model.min_days for model in MODELS)
_MAX_RECENCY_WEIGHT = 1000


def summarize_organization_readiness(
    facts: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Return series statistics and the number of usable models for each organization, including those with no wins."""
    keys = ["organization_sk"]
    measures = ["series_days", "win_days", "longest_gap", "total"]
    series_stats = describe_series(
        aggregate_daily_totals(facts, keys), keys
    ).withColumnRenamed("series_total", "total")
    usable_models = sum(
        (F.col("series_days") >= model.min_days).cast("int") for model in MODELS
    )
    return (
        organizations.select(F.col("organization_id_sk_pk").alias("organization_sk"))
        .join(series_stats, keys, "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in measures})
        .select(
            *keys,
            "first_ds",
            "last_ds",
            *measures,
            usable_models.alias("usable_models"),
        )
    )


def backtest(series: DataFrame, keys: Sequence[str], weeks: int = 4) -> DataFrame:
    """Run a rolling-origin backtest over each series' last ``weeks``, refitting every model at each ``origin``."""
    origins = series.filter(
        F.col("series_days") >= 7 * weeks + MIN_TRAINING_DAYS
    ).withColumn(
        "origin",
        F.explode(
            F.array(*(F.date_sub("last_ds", 7 * week) for week in range(1, weeks + 1)))
        ),
    )
    return _forecast_from_origins(origins, keys, 7).select(
        *keys, "priority", "ds", "origin", "y", "yhat"
    )


def score_backtest(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``backtest`` error metrics per series and model. A positive ``bias`` means the model overpredicts.

    ``relative_error`` is the total absolute error divided by the actual total (WAPE). Unlike MAPE, it stays defined
    when some days have no wins.
    """
    error = F.col("yhat") - F.col("y")
    scores = predictions.groupBy(*keys, "priority").agg(
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
        F.try_divide(F.sum(F.abs(error)), F.sum("y")).alias("relative_error"),
    )
    return scores.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*keys).orderBy("mae", "priority")),
    )


def forecast_with_best_model(
    series: DataFrame, keys: Sequence[str], holdout_days: int = 28
) -> DataFrame:
    """Forecast each series' next day using the model with the lowest MAE on the holdout period.

    ``naive_mae`` is the seasonal naive baseline: the error of repeating the last week before the holdout period.
    """
    cutoff = F.date_sub("last_ds", holdout_days)
    last_week = F.filter(
        "points", lambda point: point["ds"].between(F.date_sub(cutoff, 6), cutoff)
    )
    origins = (
        series.filter(F.col("series_days") >= holdout_days + MIN_TRAINING_DAYS)
        .withColumns(
            {
                "last_week": F.map_from_entries(last_week),
                "next_day": F.date_add("last_ds", 1),
            }
        )
        .withColumn("origin", F.explode(F.array(cutoff, "last_ds")))
    )
    is_holdout = F.col("ds") < F.col("next_day")
    same_weekday = F.date_sub("origin", F.pmod(F.datediff("origin", "ds"), F.lit(7)))
    model_scores = (
        _forecast_from_origins(origins, keys, holdout_days)
        .groupBy(*keys, "next_day", "priority")
        .agg(
            F.avg(
                F.when(
                    is_holdout,
                    F.abs(F.col("y") - _get_value_for_day("last_week", same_weekday)),
                )
            ).alias("naive_mae"),
            F.avg(F.when(is_holdout, F.abs(F.col("y") - F.col("yhat")))).alias("mae"),
            F.max(F.when(F.col("ds") == F.col("next_day"), F.col("yhat"))).alias(
                "yhat"
            ),
        )
    )
    best_model = F.min(
        F.when(
            F.isnotnull("mae") & F.isnotnull("yhat"),
            F.struct("mae", "priority", "yhat"),
        )
    )
    return model_scores.groupBy(*keys).agg(
        F.max("naive_mae").alias("naive_mae"),
        *(
            F.max(F.when(F.col("priority") == model.priority, F.col("mae"))).alias(
                f"mae_{model.priority}"
            )
            for model in MODELS
        ),
        best_model["priority"].alias("priority"),
        F.max("next_day").alias("ds"),
        best_model["yhat"].alias("yhat"),
    )


def predict_holdout_intervals(
    series: DataFrame,
    keys: Sequence[str],
    holdout_days: int = 56,
    coverage: float = 0.8,
    half_life_days: int = 91,
) -> DataFrame:
    """Forecast each series' holdout period with prediction intervals at the nominal ``coverage``.

    The intervals use quantiles of all training residuals, because daily revenue is skewed. Its variance grows with
    the business, so residuals are normalized by the trend, and their weights halve every ``half_life_days`` of age.
    Weekends have much lower revenue, so their quantiles are computed separately.
    """
    training = align_series_end(
        series.filter(F.col("series_days") >= 2 * holdout_days),
        F.date_sub("last_ds", holdout_days),
    )
    min_level = F.avg("y").over(Window.partitionBy(*keys)) / 2
    components = compute_additive_components(training, holdout_days).withColumn(
        "level", F.greatest("trend", min_level)
    )
    tail_prob = (1 - coverage) / 2
    weight = F.ceil(
        _MAX_RECENCY_WEIGHT
        * F.pow(F.lit(0.5), F.datediff("last_ds", "ds") / half_life_days)
    )
    residual_quantiles = F.percentile(
        (F.col("y") - sum_additive_components()) / F.col("level"),
        [tail_prob, 1 - tail_prob],
        weight,
    )
    day_type_window = Window.partitionBy(*keys, is_weekend("ds"))
    lower_offset, upper_offset = (
        F.col("spread")[index] * F.col("level") for index in (0, 1)
    )
    intervals = (
        components.withColumn("spread", residual_quantiles.over(day_type_window))
        .filter(F.col("ds") > F.col("last_ds"))
        .select(
            *keys,
            "ds",
            _get_value_for_day("held_out", F.col("ds")).alias("y"),
            floor_at_zero(sum_additive_components()).alias("yhat"),
            floor_at_zero(
                sum_additive_components() + F.least(lower_offset, F.lit(0))
            ).alias("yhat_lower"),
            floor_at_zero(
                sum_additive_components() + F.greatest(upper_offset, F.lit(0))
            ).alias("yhat_upper"),
        )
    )
    return intervals.withColumn(
        "outside", ~F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    )


def _forecast_from_origins(
    origins: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Fit all models on the data up to each ``origin``, in parallel, and return the forecasts with the actual ``y``."""
    forecasts = forecast_with_each_model(
        align_series_end(spread(origins, *keys, "origin"), F.col("origin")), horizon
    )
    return forecasts.withColumn("y", _get_value_for_day("held_out", F.col("ds")))


def _get_value_for_day(map_column: str, day: Column) -> Column:
    return F.coalesce(F.try_element_at(map_column, day), F.lit(0.0))
