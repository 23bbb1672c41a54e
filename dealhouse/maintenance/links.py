"""Sync the bridge table with each deal's latest product list; the regular load only appends links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.joins import join_lookup
from dealhouse.operators.versions import latest_versions
from dealhouse.session import materialize
from dealhouse.sources.store import Store
from dealhouse.warehouse.bridge import LINK_COLUMNS, resolve_listed_products


def link_changes(
    staged: DataFrame, facts: DataFrame, products: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return the bridge links to ``add`` and to ``remove``. Deals without a staged product list are skipped."""
    product_lists = latest_versions(
        staged.filter(F.col("product_name").isNotNull()), ["product_name"]
    )
    deals = facts.select(
        F.col("deal_id_nk").alias("deal_id"), F.col("deal_id_sk_pk").alias("deal_id_fk")
    )
    deal_products = materialize(
        join_lookup(deals, product_lists, ["deal_id"], "inner").select(
            "deal_id_fk", "product_name", F.col("ingestion_date").alias("added_on")
        )
    )
    expected_links = resolve_listed_products(
        deal_products, products, "deal_id_fk", "added_on"
    ).withColumn("is_wanted", F.lit(True))
    existing_links = bridge.join(deal_products, "deal_id_fk", "semi").withColumn(
        "is_wanted", F.lit(False)
    )
    pairs = (
        expected_links.unionByName(existing_links)
        .groupBy(*LINK_COLUMNS)
        .agg(
            F.bool_or("is_wanted").alias("wanted"),
            F.bool_or(~F.col("is_wanted")).alias("held"),
            F.min("added_on").alias("added_on"),
        )
    )
    action = F.when(F.col("wanted"), "add").otherwise("remove")
    return pairs.filter(F.col("wanted") != F.col("held")).select(
        *LINK_COLUMNS, action.alias("action"), "added_on"
    )


def sync_links(store: Store, staged: DataFrame) -> DataFrame:
    """Record the changes in ``link_changes``, apply them to the bridge table and return them."""
    table = store.table("bridge_deal_product")
    bridge = table.read()
    changes = store.table("link_changes").append(
        link_changes(
            staged, store.read("fact_deals"), store.read("dim_products"), bridge
        )
    )
    if changes.isEmpty():
        return changes
    is_added = F.col("action") == "add"
    retained_links = bridge.join(changes.filter(~is_added), LINK_COLUMNS, "left_anti")
    table.replace(retained_links.unionByName(changes.filter(is_added).drop("action")))
    return changes
