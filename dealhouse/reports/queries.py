"""Entry points for reports over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dealhouse.reports import activity, funnel, mart, products, retention, revenue
from dealhouse.sources.store import Store, read_tables


def deal_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table of deals, their attributes and their products to a working copy."""
    return mart.publish_mart(Store(spark, data_dir).working_copy("deal-mart"))


def revenue_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal counts and won value by creation month, quarter and year, with a grand total."""
    return revenue.calendar_totals(
        *read_tables(spark, data_dir, "fact_deals", "dim_date")
    )


def region_industry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal counts, buyer counts and won value by region and industry, with all subtotals."""
    return revenue.segment_totals(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won, lost and open deal counts per owner and year, ranked by won value."""
    return revenue.owner_scores(
        *read_tables(spark, data_dir, "fact_deals", "dim_owners")
    )


def top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers by won value for each region and year."""
    return revenue.top_buyers(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def weekly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in weekly won value for each region."""
    return revenue.weekly_growth(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's yearly change in won value by new, returning, growing, shrinking and lapsed buyers."""
    return retention.buyer_movements(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling and year-to-date won value per organization and win date."""
    return revenue.rolling_won_totals(*read_tables(spark, data_dir, "fact_deals"))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly won value per product, with both full and evenly split attribution."""
    return products.monthly_revenue(
        *read_tables(
            spark, data_dir, "fact_deals", "bridge_deal_product", "dim_products"
        )
    )


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products in won deals."""
    return products.frequent_bundles(
        *read_tables(spark, data_dir, "fact_deals", "bridge_deal_product")
    )


def lost_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of lost deals by industry and reason."""
    return funnel.lost_reasons(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def sales_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from deal creation to win, by organization size."""
    return funnel.cycle_lengths(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative conversion rate of each monthly deal cohort, by age in months."""
    return funnel.cohort_curves(*read_tables(spark, data_dir, "fact_deals"))


def late_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion delay of wins, showing how much late-arriving value each date adds to earlier days."""
    return activity.win_delays(Store(spark, data_dir).staged())


def open_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and value of open deals, and how many have had no update for over two weeks."""
    return activity.open_deals_by_day(Store(spark, data_dir).staged())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts for re-sent deals, with the mean days spent in the previous status."""
    return activity.count_status_transitions(Store(spark, data_dir).staged())
