"""Maintenance jobs for the tables in ``data_dir``. Jobs that write use a working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.maintenance import (
    duplicates,
    history,
    integrity,
    links,
    owners,
    repairs,
    updates,
    variants,
    withdrawals,
)
from dealhouse.sources.store import Store, read_tables
from dealhouse.warehouse.facts import DEAL_COLUMNS
from dealhouse.warehouse.star import load_dates, with_link_counts


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, unresolved, orphaned and unused keys across the star schema."""
    return integrity.audit_keys(Store(spark, data_dir).read_star())


def ignored_deal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored deals that have changed in staging, and the won value missing from the fact table."""
    store = Store(spark, data_dir)
    return updates.find_ignored_changes(store.read("fact_deals"), store.staged())


def upsert_fact_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged deals into the fact table and return every deal with the action taken."""
    store = Store(spark, data_dir).working_copy("upsert-facts")
    return (
        updates.upsert_facts(store, store.staged())
        .filter(is_deal())
        .select(*DEAL_COLUMNS, "action")
    )


def organization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each organization's region, size and industry."""
    return history.publish_history(
        Store(spark, data_dir).working_copy("organization-history")
    )


def merge_duplicate_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate organizations and deals, and return the surviving deals with their merged row and link counts."""
    store = Store(spark, data_dir).working_copy("merge-copies")
    survivors = duplicates.merge_copies(store)
    survivors = survivors.select(
        "deal_id_sk_pk", "deal_id_nk", "organization_sk", "deal_value", "merged_rows"
    )
    return with_link_counts(survivors, store.read("bridge_deal_product"))


def repair_unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unresolved foreign keys in the fact table where possible, and return the changed rows."""
    return repairs.repair_keys(Store(spark, data_dir).working_copy("repair-keys"))


def sync_bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the bridge table with the latest product lists and return the links added and removed."""
    store = Store(spark, data_dir).working_copy("sync-links")
    return links.sync_links(store, store.staged()).drop("added_on")


def roll_back_staged_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged dates, roll back the one with the most rows, and return the affected fact rows."""
    store = Store(spark, data_dir).working_copy("withdraw-date")
    load_dates(store)
    rollback_date = (
        store.staged().agg(F.mode("ingestion_date", deterministic=True)).first()[0]
    )
    return withdrawals.withdraw_date(store, rollback_date)


def split_shared_owner_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique keys to owners who share a surrogate key, and return them with their reassigned deal counts."""
    return owners.split_shared_keys(Store(spark, data_dir).working_copy("split-owners"))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products whose names differ from a better-selling product's only in case, whitespace or accents."""
    return variants.find_product_variants(
        *read_tables(spark, data_dir, "dim_products", "bridge_deal_product")
    )
