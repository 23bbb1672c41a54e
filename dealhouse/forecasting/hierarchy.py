"""Hierarchical forecast reconciliation across the business total, its regions and their industries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.forecasting.fitting import forecast_with_fallback
from dealhouse.forecasting.series import (
    aggregate_daily_totals,
    align_series_end,
    pack_series,
)
from dealhouse.functions.deals import money_total
from dealhouse.operators.joins import join_lookup, union_all
from dealhouse.session import materialize

RECENT_DAYS = 56

_KEYS = ("level", "region", "industry")


def reconcile(deals: DataFrame, horizon: int = 7) -> DataFrame:
    """Return coherent total, region and segment forecasts for deals that have a ``region`` and an ``industry``.

    Each group is first forecast independently. The total, which is the most stable series, is then allocated
    top-down by forecast proportions (Athanasopoulos, Ahmed and Hyndman, 2009). Unlike least-squares
    reconciliation, this cannot produce negative forecasts.
    """
    segments = materialize(aggregate_daily_totals(deals, ["region", "industry"]))
    last_win_date = F.lit(segments.agg(F.max("ds")).first()[0]).cast("date")
    level = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("industry") == 1, "region")
        .otherwise("segment")
    )
    group_columns = ["ds", "region", "industry"]
    daily_totals = segments.groupingSets(
        [group_columns[:1], group_columns[:2], group_columns], *group_columns
    ).agg(level.alias("level"), F.sum("total").alias("total"))
    recent_value = money_total(
        F.when(F.datediff(last_win_date, "ds") < RECENT_DAYS, F.col("total"))
    )
    series = pack_series(
        daily_totals,
        _KEYS,
        recent_value=recent_value,
        all_time=F.sum("total").cast("double"),
    )
    base_forecasts = forecast_with_fallback(
        align_series_end(series, last_win_date), horizon
    )
    base_forecasts = materialize(
        base_forecasts.select(*_KEYS, "ds", "recent_value", "all_time", "yhat").fillna(
            0.0, ["yhat"]
        )
    )

    total = base_forecasts.filter(F.col("level") == "total")
    regions = _allocate_top_down(
        total, base_forecasts.filter(F.col("level") == "region"), ["ds"]
    )
    industries = _allocate_top_down(
        regions, base_forecasts.filter(F.col("level") == "segment"), ["region", "ds"]
    )
    return union_all([total, regions, industries]).select(
        *_KEYS, "ds", "recent_value", "yhat"
    )


def _allocate_top_down(
    parents: DataFrame, children: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Allocate each parent's forecast by its children's forecast proportions, or historical ones if all are zero."""

    def compute_share(weight_column: str) -> Column:
        return F.try_divide(
            F.col(weight_column),
            F.sum(weight_column).over(Window.partitionBy(*join_keys)),
        )

    shares = children.withColumn(
        "share", F.coalesce(compute_share("yhat"), compute_share("all_time"))
    ).drop("yhat")
    joined = join_lookup(shares, parents.select(*join_keys, "yhat"), join_keys)
    return joined.withColumn("yhat", F.col("yhat") * F.col("share")).drop("share")
