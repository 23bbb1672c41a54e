"""The many-to-many bridge table between deals and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.ingest.staging import explode_product_lines
from dealhouse.operators.joins import prune_for_batch
from dealhouse.sources.store import Store
from dealhouse.warehouse.facts import prune_facts

LINK_COLUMNS = ["deal_id_fk", "product_id_fk"]


def resolve_listed_products(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` and ``product_id_fk`` for each line item that matches the product dimension."""
    product_keys = products.select(
        "product", F.col("product_sk_pk").alias("product_id_fk")
    )
    return (
        explode_product_lines(df, *columns)
        .join(product_keys, "product")
        .select(*columns, "product_id_fk")
    )


def staged_links(staged: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return a link from each fact row to every product listed in any staged version of its deal.

    Product names are resolved to keys before the first shuffle, and pairs are deduplicated before the fact join.
    """
    deal_products = (
        resolve_listed_products(
            staged.filter(F.col("deal_id").isNotNull()),
            products,
            "deal_id",
            "ingestion_date",
        )
        .groupBy(F.col("deal_id").alias("deal_id_nk"), "product_id_fk")
        .agg(F.min("ingestion_date").alias("added_on"))
    )
    deal_keys = facts.select("deal_id_nk", F.col("deal_id_sk_pk").alias("deal_id_fk"))
    return deal_products.join(deal_keys, "deal_id_nk").select(*LINK_COLUMNS, "added_on")


def new_links(
    staged: DataFrame, facts: DataFrame, products: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return the staged links missing from ``bridge``. The bridge is pruned only if the fact table was pruned."""
    pruned_facts = prune_facts(facts, staged)
    deal_keys = pruned_facts.select("deal_id_nk", "deal_id_sk_pk")
    if pruned_facts is not facts:
        bridge, deal_keys = prune_for_batch(
            bridge, deal_keys, {"deal_id_fk": "deal_id_sk_pk"}
        )
    return staged_links(staged, deal_keys, products).join(
        bridge, LINK_COLUMNS, "left_anti"
    )


def load_links(store: Store, staged: DataFrame) -> DataFrame:
    """Append and return the new links for any number of ingestion dates. Existing links are never deleted."""
    bridge = store.table("bridge_deal_product")
    return bridge.append(
        new_links(
            staged, store.read("fact_deals"), store.read("dim_products"), bridge.read()
        )
    )
