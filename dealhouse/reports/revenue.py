"""Revenue reports: won value by calendar period, segment, buyer and owner."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.dates import is_weekend, sunday_week
from dealhouse.functions.deals import (
    is_deal,
    is_lost,
    is_open,
    is_win,
    is_won,
    money_total,
    coalesce_to_unresolved_key,
    win_value,
)
from dealhouse.operators.numbering import rank_descending
from dealhouse.schemas import MONEY_TOTAL
from dealhouse.warehouse.views import with_grouping_key, with_organization, with_owner


def calendar_totals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll up deals by creation month, quarter and year, with a grand total. Unknown dates are reported as -1."""
    period_cols = ("year", "quarter", "month")
    daily_totals = (
        _totals_by(facts, "date_fk")
        .join(
            dates.select(F.col("date_sk_pk").alias("date_fk"), *period_cols),
            "date_fk",
            "left",
        )
        .withColumns({name: coalesce_to_unresolved_key(name) for name in period_cols})
    )
    level = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in reversed(period_cols)),
        F.lit("total"),
    )
    totals = daily_totals.rollup(*period_cols).agg(level.alias("level"), *_subtotals())
    return totals.select("level", *period_cols, "deals", "wins", "won_value")


def segment_totals(facts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Aggregate deals and count distinct buyers by region, by industry, by both and overall."""
    organization_totals = with_organization(
        _totals_by(facts, "organization_sk"), organizations
    )
    level = F.get(
        F.lit(["both", "region", "industry", "total"]), F.grouping_id().cast("int")
    )
    totals = organization_totals.cube("region", "industry").agg(
        level.alias("level"),
        F.count_distinct(F.when(F.col("wins") > 0, F.col("organization_id_nk"))).alias(
            "buyers"
        ),
        *_subtotals(),
    )
    mean_win = F.try_divide(F.col("won_value").cast("double"), F.col("wins")).alias(
        "mean_win"
    )
    return totals.select(
        "level", "region", "industry", "deals", "wins", "buyers", "won_value", mean_win
    )


def owner_scores(facts: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute deal metrics per owner and creation year, and rank owners by won value within each year."""
    yearly_metrics = (
        with_grouping_key(facts.filter(is_deal()), "owner_id_fk")
        .groupBy(
            "owner_id_fk",
            coalesce_to_unresolved_key(F.year("deal_created_date")).alias("year"),
        )
        .agg(
            F.count_if(is_won()).alias("won_deals"),
            F.count_if(is_lost()).alias("lost_deals"),
            F.count_if(is_open()).alias("open_deals"),
            F.try_divide(F.count_if(is_won()), F.count_if(~is_open())).alias(
                "win_rate"
            ),
            money_total(win_value()).alias("won_value"),
        )
    )
    ranked_df = with_owner(
        rank_descending(
            yearly_metrics, "year", "won_value", "owner_id_fk", "year_rank"
        ),
        owners,
    )
    return ranked_df.select(
        "owner_id_fk",
        "year",
        "owner",
        "won_deals",
        "lost_deals",
        "open_deals",
        "win_rate",
        "won_value",
        "year_rank",
    )


def top_buyers(
    facts: DataFrame, organizations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` organizations by won value per region and year, with their share of the total.

    Spark applies the limit within each partition before the window's shuffle, so no region is shuffled in full.
    """
    buyer_totals = (
        with_organization(facts.filter(is_win()), organizations)
        .filter(F.col("organization_id_nk").isNotNull())
        .groupBy("region", F.year("won_time").alias("year"), "organization_id_nk")
        .agg(F.sum("deal_value").alias("won_value"))
    )
    region_totals = buyer_totals.groupBy("region", "year").agg(
        F.sum("won_value").cast("double").alias("market_value")
    )
    rank_window = Window.partitionBy("region", "year").orderBy(
        F.desc("won_value"), "organization_id_nk"
    )
    top_df = buyer_totals.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    share = (F.col("won_value") / F.col("market_value")).alias("share")
    joined_df = top_df.join(region_totals, ["region", "year"])
    return joined_df.select(
        "region", "year", "place", "organization_id_nk", "won_value", share
    )


def weekly_growth(facts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Compute year-over-year growth in won value by region and week number. Weeks start on Sunday."""
    weekly_totals = (
        with_organization(facts.filter(is_win()), organizations)
        .groupBy(
            "region",
            F.year("won_time").alias("year"),
            sunday_week("won_time").alias("week"),
        )
        .agg(
            money_total("deal_value").alias("won_value"),
            money_total(F.when(is_weekend("won_time"), F.col("deal_value"))).alias(
                "weekend_value"
            ),
        )
    )
    prior_year_window = (
        Window.partitionBy("region", "week").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_df = weekly_totals.withColumn(
        "prior_value", F.coalesce(F.max("won_value").over(prior_year_window), F.lit(0))
    )
    yoy_change = (F.col("won_value") - F.col("prior_value")).cast("double")
    return yoy_df.withColumn(
        "growth", F.try_divide(yoy_change, F.col("prior_value").cast("double"))
    )


def rolling_won_totals(facts: DataFrame) -> DataFrame:
    """Return rolling 7-day, rolling 28-day and year-to-date won value per organization and win date."""
    daily_totals = (
        with_grouping_key(facts.filter(is_win()), "organization_sk")
        .groupBy("organization_sk", F.col("won_time").alias("ds"))
        .agg(F.sum("deal_value").alias("day_value"))
    )
    organization_window = Window.partitionBy("organization_sk").orderBy("day_no")
    windows = {
        "value_7d": organization_window.rangeBetween(-6, 0),
        "value_28d": organization_window.rangeBetween(-27, 0),
        "value_ytd": Window.partitionBy("organization_sk", F.year("ds")).orderBy(
            "day_no"
        ),
    }
    return daily_totals.withColumn("day_no", F.unix_date("ds")).select(
        *daily_totals.columns,
        *(
            F.sum("day_value").over(window).cast(MONEY_TOTAL).alias(name)
            for name, window in windows.items()
        ),
        (F.col("day_no") - F.lag("day_no").over(organization_window)).alias(
            "days_since_previous"
        ),
    )


def _totals_by(facts: DataFrame, foreign_key: str) -> DataFrame:
    """Pre-aggregate facts to one row per dimension member to reduce the cost of later joins and subtotals."""
    return (
        facts.filter(is_deal())
        .groupBy(foreign_key)
        .agg(
            F.count("*").alias("deals"),
            F.count_if(is_win()).alias("wins"),
            F.sum(win_value()).alias("won_value"),
        )
    )


def _subtotals() -> list[Column]:
    return [
        F.sum("deals").alias("deals"),
        F.sum("wins").alias("wins"),
        money_total("won_value").alias("won_value"),
    ]
