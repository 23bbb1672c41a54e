"""Load jobs and read-only previews for all staged dates in ``data_dir``. Each load writes to its own working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.sources.store import Store, read_tables
from dealhouse.warehouse import audit, bridge, dimensions, facts, previews, star


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    store = Store(spark, data_dir).working_copy(f"load-{dimension.table}")
    return dimensions.load_dimension(store, dimension, store.staged())


def load_dim_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new deal owners (sales reps)."""
    return _load_dimension(spark, data_dir, dimensions.OWNERS)


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new products from the staged product lists."""
    return _load_dimension(spark, data_dir, dimensions.PRODUCTS)


def load_dim_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new organizations, with missing values imputed."""
    return _load_dimension(spark, data_dir, dimensions.ORGANIZATIONS)


def load_dim_deal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new deal statuses."""
    return _load_dimension(spark, data_dir, dimensions.STATUSES)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension through the latest staged date, backfill any gaps and return the added days."""
    return _load_dimension(spark, data_dir, dimensions.CALENDAR).drop("added_on")


def load_fact_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new deals, with foreign keys resolved against the current dimensions."""
    store = Store(spark, data_dir).working_copy("load-facts")
    return facts.load_facts(store, store.staged()).select(*facts.DEAL_COLUMNS)


def load_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new bridge rows linking existing deals to existing products."""
    store = Store(spark, data_dir).working_copy("load-bridge")
    return bridge.load_links(store, store.staged()).select(*bridge.LINK_COLUMNS)


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged date's audit log line and a breakdown of how a fact load would handle its rows."""
    store = Store(spark, data_dir)
    return audit.reconcile_row_counts(store.staged(), store.read("fact_deals"))


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven star schema tables and return the new deals, joined to dimensions on their stored foreign keys."""
    store = Store(spark, data_dir).working_copy("load-star")
    previous_facts = store.read("fact_deals")
    star.load_dates(store)
    attributes = ("organization_id_nk", "region", "owner", "status", "full_date")
    deals = star.get_deals_added_since(previous_facts, store, *attributes)
    return deals.select(
        "deal_id_nk",
        "deal_id_sk_pk",
        "added_on",
        "deal_value",
        "won_time",
        *attributes,
        "product_links",
    )


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse, run a full load from staging and return the fact table."""
    store = Store(spark, data_dir).working_copy(
        "first-load", inherited=["staging_deals"]
    )
    star.create_warehouse(store)
    star.load_dates(store)
    return star.with_link_counts(
        store.read("fact_deals"), store.read("bridge_deal_product")
    ).select(
        "deal_id_sk_pk",
        "deal_id_nk",
        "deal_value",
        "won_time",
        "date_fk",
        F.when(is_deal(), F.col("product_links")).alias("product_links"),
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each dimension load: staged member count, new member count and next surrogate key."""
    store = Store(spark, data_dir)
    tables = {
        dimension.table: store.read(dimension.table)
        for dimension in dimensions.DIMENSIONS
    }
    return previews.count_members(store.staged(), tables)


def star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four dimension keys per deal and staged date, including versions that loads ignore."""
    store = Store(spark, data_dir)
    return previews.keys_by_date(store.staged(), facts.read_dimensions(store))


def bridge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged links between existing deals and products, each with its first ingestion date."""
    return bridge.staged_links(
        *read_tables(spark, data_dir, "staging_deals", "fact_deals", "dim_products")
    )


def lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed lookups against the current dimensions by staged date, foreign key and cause."""
    store = Store(spark, data_dir)
    return previews.count_failed_lookups(store.staged(), facts.read_dimensions(store))
