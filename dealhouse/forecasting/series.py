"""Build daily time series from deals.

``keys`` always lists the columns that identify a series; if empty, there is a single series. Deals are aggregated
by day before being grouped into a series, so its size depends on the date range rather than the number of deals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dealhouse.functions.dates import model_features
from dealhouse.functions.deals import is_win, money_total
from dealhouse.operators.gaps import fill_gaps
from dealhouse.operators.joins import union_all
from dealhouse.operators.sizing import spread
from dealhouse.operators.versions import first_versions
from dealhouse.schemas import DATE, MONEY_TOTAL


def get_sorted_won_deals(facts: DataFrame) -> DataFrame:
    """Return the win date and value of all won deals, sorted by date. The secondary sort key mitigates date skew."""
    won_deals = facts.filter(F.col("won_time").isNotNull())
    return won_deals.orderBy("won_time", "deal_id_sk_pk").select(
        "won_time", "deal_value"
    )


def aggregate_daily_totals(
    deals: DataFrame, keys: Sequence[str] = (), value_col: str = "deal_value"
) -> DataFrame:
    """Return the number of ``wins`` and their ``total`` per series and day ``ds``, omitting days without wins."""
    return (
        deals.filter(is_win())
        .groupBy(*keys, F.col("won_time").cast(DATE).alias("ds"))
        .agg(F.count("*").alias("wins"), F.sum(value_col).alias("total"))
    )


def fill_missing_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``wins`` and ``y`` for every day from a series' first win to its last, filling gaps with 0."""
    return fill_gaps(
        daily.select(*keys, "ds", "wins", _total_as_target()), keys, "ds", ["wins", "y"]
    )


def build_staged_series(staged: DataFrame) -> DataFrame:
    """Return the gap-filled series that loading ``staged`` into an empty warehouse would produce."""
    return fill_missing_days(
        aggregate_daily_totals(first_versions(staged, ["deal_value", "won_time"]))
    )


def union_history_and_batch(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Union the wins from the facts and raw staged rows, tagged by ``source``. Deals in both are not deduplicated."""
    return union_all(
        df.filter(is_win()).select(
            F.col("won_time").cast(DATE), "deal_value", F.lit(source).alias("source")
        )
        for source, df in {"history": facts, "batch": batch}.items()
    )


def build_series_by_source(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the gap-filled series of ``union_history_and_batch``, with daily subtotals per source."""
    source_values = {
        f"{source}_value": F.when(F.col("source") == source, F.col("deal_value"))
        for source in ("history", "batch")
    }
    daily = (
        union_history_and_batch(facts, batch)
        .groupBy(F.col("won_time").alias("ds"))
        .agg(*(money_total(expr).alias(name) for name, expr in source_values.items()))
    )
    y = (F.col("history_value") + F.col("batch_value")).cast("double")
    return fill_gaps(daily, [], "ds", list(source_values)).withColumn("y", y)


def build_feature_rows(
    daily: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return calendar feature rows for each series' history plus ``horizon`` future days with a null ``y``."""
    history = daily.select(
        *keys,
        "ds",
        _total_as_target(),
        F.max("ds").over(Window.partitionBy(*keys)).alias("last_ds"),
    )
    days_ahead = F.greatest(F.datediff("ds", "last_ds"), F.lit(0))
    return fill_gaps(history, keys, "ds", ["y"], end=F.date_add("ds", horizon)).select(
        *keys,
        "ds",
        days_ahead.alias("days_ahead"),
        *(expr.alias(name) for name, expr in model_features("ds").items()),
        F.when(days_ahead == 0, F.col("y")).alias("y"),
    )


def describe_series(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each series: date range, total, number of days with wins and longest gap between wins."""
    gap = (
        F.datediff("ds", F.lag("ds").over(Window.partitionBy(*keys).orderBy("ds"))) - 1
    )
    return (
        daily.withColumn("gap", F.coalesce(gap, F.lit(0)).cast("long"))
        .groupBy(*keys)
        .agg(
            *_build_summary_aggregates(daily),
            F.count("*").alias("win_days"),
            F.max("gap").alias("longest_gap"),
        )
    )


def pack_series(
    daily: DataFrame, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Pack each series into one row, the models' input format. Empty and zero-sum series are dropped.

    ``points`` is sparse and holds only days with wins. The zeros, which make up most of a small buyer's series,
    are filled in where the model runs, so they are never shuffled. ``aggregates`` defines extra output columns.
    """
    if keys:
        daily = spread(daily, *keys)
    aggregates["points"] = F.collect_list(F.struct("ds", _total_as_target()))
    packed = daily.groupBy(*keys).agg(
        *_build_summary_aggregates(daily),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return packed.filter(F.col("series_total") != 0)


def align_series_end(series: DataFrame, last_day: Column) -> DataFrame:
    """Truncate or zero-pad packed series so that they end on ``last_day``.

    Truncated points move to ``held_out``, which is never passed to a model. ``series_total`` is dropped.
    """
    return (
        series.withColumn("last_ds", last_day)
        .withColumns(
            {
                "series_days": (F.datediff("last_ds", "first_ds") + 1).cast("long"),
                "points": F.filter(
                    "points", lambda point: point["ds"] <= F.col("last_ds")
                ),
                "held_out": F.map_from_entries(
                    F.filter("points", lambda point: point["ds"] > F.col("last_ds"))
                ),
            }
        )
        .drop("series_total")
    )


def _total_as_target() -> Column:
    return F.col("total").cast("double").alias("y")


def _build_summary_aggregates(daily: DataFrame) -> list[Column]:
    is_money = isinstance(daily.schema["total"].dataType, DecimalType)
    return [
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        (F.datediff(F.max("ds"), F.min("ds")) + 1).cast("long").alias("series_days"),
        F.sum("total")
        .cast(MONEY_TOTAL if is_money else "double")
        .alias("series_total"),
    ]
