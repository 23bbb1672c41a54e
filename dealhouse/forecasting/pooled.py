"""A single gradient-boosted tree model pooled over all series, with distributed training in MLlib."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.forecasting.fitting import floor_at_zero
from dealhouse.forecasting.series import aggregate_daily_totals
from dealhouse.functions.dates import day_range, model_features
from dealhouse.functions.deals import is_win
from dealhouse.operators.gaps import fill_gaps
from dealhouse.operators.joins import join_lookup
from dealhouse.operators.numbering import number_rows
from dealhouse.session import materialize

# Lower depth and learning rate than the per-series trees, with large leaves: splits must generalize across series.
GBT_PARAMS = {
    "maxIter": 100,
    "maxDepth": 3,
    "stepSize": 0.05,
    "maxBins": 256,
    "minWeightFractionPerNode": 0.001,
}
_FEATURES = ["series_mean", "day", "month", "weekday"]
_CELLS_PER_TASK = 60_000


def forecast_pooled_holdout(
    deals: DataFrame, keys: Sequence[str], holdout_days: int = 28
) -> DataFrame:
    """Train on all series, holding out the same final ``holdout_days``, and return ``y`` and ``yhat`` for those days.

    Uses the calendar features and ``series_mean``, the series' mean over the training period. MLlib splits a feature
    only at the boundaries of its ``maxBins`` quantiles, and under squared error, count and mean are sufficient
    statistics for days in the same bins. Training days are therefore pre-aggregated into one weighted row per quantile
    and calendar cell, so the cost of boosting does not grow with the number or length of the series.
    """
    last_win_date = F.lit(
        deals.filter(is_win()).agg(F.max("won_time")).first()[0]
    ).cast("date")
    cutoff = F.date_sub(last_win_date, max(holdout_days, 0))
    daily = materialize(
        _with_series_mean(aggregate_daily_totals(deals, keys), keys, cutoff)
    )
    holdout = _build_holdout_rows(daily, keys, cutoff, last_win_date)
    if daily.isEmpty():
        return holdout.select(*keys, "ds", "series_mean", "y", F.lit(0.0).alias("yhat"))

    cells = materialize(_build_training_cells(daily, cutoff))
    cells = cells.repartition(
        cells.count() // _CELLS_PER_TASK + 1, *_FEATURES
    ).sortWithinPartitions(*_FEATURES)
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform
    model = GBTRegressor(weightCol="weight", seed=0, **GBT_PARAMS).fit(
        assemble(materialize(cells))
    )
    predictions = model.transform(assemble(holdout))
    return predictions.select(
        *keys,
        "ds",
        "series_mean",
        "y",
        floor_at_zero(F.col("prediction")).alias("yhat"),
    )


def _with_series_mean(
    daily: DataFrame, keys: Sequence[str], cutoff: Column
) -> DataFrame:
    """Add each series' mean through ``cutoff`` and flag its first day as ``opens``. Drop series that start later."""
    series_window = Window.partitionBy(*keys)
    training_sum = (
        F.sum(F.when(F.col("ds") <= cutoff, F.col("total")))
        .over(series_window)
        .cast("double")
    )
    first_day = F.min("ds").over(series_window)
    mean = F.try_divide(training_sum, F.datediff(cutoff, first_day) + 1)
    return daily.withColumns(
        {"series_mean": mean, "opens": F.col("ds") == first_day}
    ).dropna(subset="series_mean")


def _build_holdout_rows(
    daily: DataFrame, keys: Sequence[str], cutoff: Column, last_day: Column
) -> DataFrame:
    """Return one feature row per series and day after ``cutoff``, up to and including ``last_day``."""
    sparse_days = (
        daily.filter("opens")
        .withColumn("ds", cutoff)
        .union(daily.filter(F.col("ds") > cutoff))
    )
    days = fill_gaps(sparse_days, keys, "ds", ["total"], end=last_day).filter(
        F.col("ds") > cutoff
    )
    return days.withColumns(
        {"y": F.col("total").cast("double"), **model_features("ds")}
    )


def _build_training_cells(daily: DataFrame, cutoff: Column) -> DataFrame:
    """Return the features, mean ``label`` and ``weight`` (day count) per quantile and calendar cell.

    Each quantile is represented by its minimum series mean. Gaps are filled per quantile rather than per series:
    on any date, a quantile has one training day for each of its series that has started.
    """
    means = number_rows(
        daily.filter("opens").select("series_mean").distinct(), ["series_mean"], "rank"
    )
    quantile = F.floor(
        (F.col("rank") - 1) * GBT_PARAMS["maxBins"] / means.count()
    ).alias("quantile")
    wins = daily.filter(F.col("ds") <= cutoff).select(
        "series_mean", "ds", "total", "opens"
    )
    days = (
        join_lookup(
            wins, means.select("series_mean", quantile), ["series_mean"], "inner"
        )
        .groupBy("quantile", "ds")
        .agg(
            F.sum("total").alias("total"),
            F.count_if("opens").alias("opened"),
            F.min("series_mean").alias("least"),
        )
    )
    quantile_window = Window.partitionBy("quantile")
    days = fill_gaps(
        days, ["quantile"], "ds", ["total", "opened"], end=cutoff
    ).withColumns(
        {
            "series": F.sum("opened").over(quantile_window.orderBy("ds")),
            "series_mean": F.min("least").over(quantile_window),
            **model_features("ds"),
        }
    )
    mean = (F.sum("total") / F.sum("series")).cast("double")
    return days.groupBy(*_FEATURES).agg(
        mean.alias("label"), F.sum("series").cast("double").alias("weight")
    )
