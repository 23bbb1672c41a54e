"""Deal lifecycle reports built from the staging log, since the fact table keeps only each deal's first version.

Each report deduplicates the log to one row per deal and date before applying window functions, so a deal's
window size is bounded by the number of dates, however often it is re-sent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_open, positive_value
from dealhouse.operators.gaps import fill_gaps
from dealhouse.operators.joins import union_all
from dealhouse.operators.versions import daily_versions, first_wins, top_row_per_key
from dealhouse.schemas import DATE, MONEY_TOTAL, LONG

# Inclusive upper bound of each delay band, in days.
DELAY_BANDS = {"early": -1, "0": 0, "1-7": 7, "8-30": 30, "31-365": 365}
LONGEST_DELAY_BAND = "366+"

_OPEN_MEASURES = {"open_deals": LONG, "open_value": MONEY_TOTAL, "quiet_deals": LONG}


def win_delays(staging_df: DataFrame) -> DataFrame:
    """Aggregate newly reported wins by ingestion date and delay band (days from win to ingestion)."""
    won_date = F.col("won_time").cast(DATE)
    delay = F.datediff("ingestion_date", won_date)
    band = F.coalesce(
        *(F.when(delay <= days, name) for name, days in DELAY_BANDS.items()),
        F.lit(LONGEST_DELAY_BAND),
    )
    return (
        first_wins(staging_df)
        .groupBy("ingestion_date", band.alias("delay_band"))
        .agg(
            F.count("*").alias("deals"),
            F.sum("deal_value").alias("won_value"),
            F.min(won_date).alias("oldest_win"),
        )
    )


def open_deals_by_day(staging_df: DataFrame, stale_after_days: int = 14) -> DataFrame:
    """Return the daily count and value of open deals, and how many of them are stale (``quiet_deals``).

    Each open version emits a positive delta on its ingestion date and a negative delta when it is superseded.
    A running sum of the deltas gives the daily totals without joining deals to dates.
    """
    valid_to = F.lead("ingestion_date").over(
        Window.partitionBy("deal_id").orderBy("ingestion_date")
    )
    versions = daily_versions(staging_df, ["deal_value", "won_time", "lost_reason"])
    open_intervals = versions.withColumn("until", valid_to).filter(is_open())
    stale_from = F.date_add("ingestion_date", stale_after_days + 1)
    stale_delta = F.coalesce(stale_from < F.col("until"), F.lit(True)).cast("int")
    delta_structs = [
        _delta_struct(
            F.col("ingestion_date"), open_deals=F.lit(1), open_value=positive_value()
        ),
        _delta_struct(stale_from, quiet_deals=stale_delta),
        _delta_struct(
            F.col("until"),
            open_deals=F.lit(-1),
            open_value=-positive_value(),
            quiet_deals=-stale_delta,
        ),
    ]
    deltas = open_intervals.select(F.inline(F.array(*delta_structs))).filter(
        F.col("ds").isNotNull()
    )
    staged_dates = staging_df.select(
        F.col("ingestion_date").alias("ds"), F.col("ingestion_date").alias("staged_on")
    )
    net_deltas = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _OPEN_MEASURES
    ]
    daily_df = (
        union_all([deltas, staged_dates])
        .groupBy("ds")
        .agg(F.max("staged_on").alias("staged_on"), *net_deltas)
    )
    running_totals = fill_gaps(daily_df, [], "ds", list(_OPEN_MEASURES)).select(
        "ds",
        *(
            F.sum(name).over(Window.orderBy("ds")).cast(dtype).alias(name)
            for name, dtype in _OPEN_MEASURES.items()
        ),
        F.max("staged_on").over(Window.partitionBy()).alias("last_staged"),
    )
    return running_totals.filter(F.col("ds") <= F.col("last_staged")).drop(
        "last_staged"
    )


def count_status_transitions(staging_df: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean days spent in the previous status."""
    valid_df = staging_df.dropna(subset=["deal_id", "status"]).withColumn(
        "status", F.lower(F.trim("status"))
    )
    daily_statuses = top_row_per_key(
        valid_df, ["deal_id", "ingestion_date"], [F.col("staging_raw_id")], ["status"]
    )
    deal_window = Window.partitionBy("deal_id").orderBy("ingestion_date")
    transitions = (
        daily_statuses.withColumn("from_status", F.lag("status").over(deal_window))
        .filter(~F.equal_null("from_status", "status"))
        .withColumn(
            "stay",
            F.datediff("ingestion_date", F.lag("ingestion_date").over(deal_window)),
        )
        .filter(F.col("from_status").isNotNull())
    )
    return transitions.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count("*").alias("moves"),
        F.count_distinct("deal_id").alias("deals"),
        F.avg("stay").alias("mean_stay_days"),
    )


def _delta_struct(effective_date: Column, **deltas: Column) -> Column:
    measures = (
        deltas.get(name, F.lit(0)).cast(dtype).alias(name)
        for name, dtype in _OPEN_MEASURES.items()
    )
    return F.struct(effective_date.alias("ds"), *measures)
