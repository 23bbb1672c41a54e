"""Sales funnel reports: lost reasons, sales cycle length and cohort conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_lost, money_total, positive_value
from dealhouse.functions.text import fold_case_and_spacing
from dealhouse.operators.gaps import fill_gaps
from dealhouse.operators.joins import join_lookup
from dealhouse.session import materialize
from dealhouse.warehouse.views import with_organization


def lost_reasons(facts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Aggregate lost deals by industry and reason, normalizing the reason's case and whitespace.

    Normalization runs after grouping, so it is applied once per group. Reasons are free text with unbounded
    cardinality, so the industry totals are joined back instead of computed with a window.
    """
    reason_variants = (
        with_organization(facts.filter(is_lost()), organizations)
        .groupBy("industry", "lost_reason")
        .agg(F.count("*").alias("deals"), F.sum(positive_value()).alias("lost_value"))
        .withColumn("reason", fold_case_and_spacing("lost_reason"))
        .replace("", "unknown", "reason")
    )
    reason_totals = materialize(
        reason_variants.groupBy("industry", "reason").agg(
            F.sum("deals").alias("deals"), money_total("lost_value").alias("lost_value")
        )
    )
    industry_totals = reason_totals.groupBy("industry").agg(
        F.sum("deals").alias("all_lost")
    )
    share = (F.col("deals") / F.col("all_lost")).alias("share")
    return join_lookup(reason_totals, industry_totals, ["industry"]).select(
        *reason_totals.columns, share
    )


def cycle_lengths(facts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Summarize sales cycle length (days from creation to win) by organization size.

    Percentiles are exact, but computed from a histogram of cycle lengths instead of individual deals.
    """
    histogram = (
        with_organization(facts.filter(_is_converted()), organizations)
        .groupBy(
            "employee_count", F.datediff("won_time", "deal_created_date").alias("days")
        )
        .count()
    )
    percentiles = F.percentile("days", [0.5, 0.9], F.col("count"))
    return histogram.groupBy("employee_count").agg(
        F.sum("count").alias("deals"),
        (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean_days"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def cohort_curves(facts: DataFrame) -> DataFrame:
    """Return the cumulative conversion rate of each creation-month cohort, by age in months."""
    cohort = F.trunc("deal_created_date", "month")
    age_months = F.when(
        _is_converted(), _month_number("won_time") - _month_number("deal_created_date")
    ).otherwise(0)
    counts_by_age = (
        facts.filter(F.col("deal_created_date").isNotNull())
        .groupBy(cohort.alias("cohort"), age_months.alias("age_months"))
        .agg(
            F.count("*").alias("deals"), F.count_if(_is_converted()).alias("won_deals")
        )
    )
    cohort_window = Window.partitionBy("cohort")
    cohort_size = F.sum("deals").over(cohort_window)
    return fill_gaps(
        counts_by_age, ["cohort"], "age_months", ["deals", "won_deals"], start=F.lit(0)
    ).select(
        "cohort",
        "age_months",
        cohort_size.alias("cohort_deals"),
        "won_deals",
        (
            F.sum("won_deals").over(cohort_window.orderBy("age_months")) / cohort_size
        ).alias("won_share"),
    )


def _is_converted() -> Column:
    return F.col("won_time") >= F.col("deal_created_date")


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
