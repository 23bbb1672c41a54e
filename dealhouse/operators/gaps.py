"""Gap filling for sparse time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    measures: Sequence[str],
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Add a row with ``measures`` set to zero for every missing period between a series' first and last.

    ``start`` and ``end`` extend that range. ``period_col`` is a date or int column, and ``df`` has one row per series
    and period, so window partitions are bounded by the number of calendar days. Each row is exploded to fill the gap
    after it, which avoids a join with a date spine; any other columns are copied from that row.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    bounds = {
        "_from": (
            period
            if start is None
            else F.when(F.lag(period_col).over(window).isNull(), start).otherwise(
                period
            )
        ),
        "_through": F.coalesce(
            F.lead(period_col).over(window) - 1, period if end is None else end
        ),
    }
    return (
        df.withColumns(bounds)
        .withColumn("_step", F.explode(F.sequence("_from", "_through")))
        .withColumns(
            {
                name: F.when(F.col("_step") == period, F.col(name)).otherwise(0)
                for name in measures
            }
        )
        .withColumn(period_col, F.col("_step"))
        .select(*df.columns)
    )
