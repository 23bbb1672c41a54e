"""Deduplicate organizations that were inserted more than once, and the deals duplicated by the resulting fan-out."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.operators.joins import join_lookup
from dealhouse.session import run_concurrently
from dealhouse.sources.store import Store
from dealhouse.warehouse.bridge import LINK_COLUMNS


def find_duplicates(df: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """Map the surrogate key of each row with a duplicate natural key to the lowest key in its group, the ``survivor``.

    Unique rows are excluded, so the result is small unless duplication is widespread.
    """
    groups = df.groupBy(natural_key).agg(
        F.min(surrogate_key).alias("survivor"), F.count("*").alias("merged_rows")
    )
    duplicates = join_lookup(
        df, groups.filter(F.col("merged_rows") > 1), [natural_key], "inner"
    )
    return duplicates.select(
        F.col(surrogate_key).alias("key"), "survivor", "merged_rows"
    )


def drop_merged_duplicates(
    df: DataFrame, surrogate_key: str, duplicates: DataFrame
) -> DataFrame:
    """Drop duplicate rows, keeping only the survivor of each group."""
    merged_keys = duplicates.filter(F.col("key") != F.col("survivor")).select(
        F.col("key").alias(surrogate_key)
    )
    return df.join(merged_keys, surrogate_key, "left_anti")


def remap_foreign_key(
    df: DataFrame, foreign_key: str, duplicates: DataFrame
) -> DataFrame:
    """Remap a foreign key from duplicate rows to their survivors."""
    joined = df.join(
        duplicates.select(F.col("key").alias(foreign_key), "survivor"),
        foreign_key,
        "left",
    )
    return joined.withColumn(foreign_key, F.coalesce("survivor", foreign_key)).drop(
        "survivor"
    )


def merge_links(bridge: DataFrame, deal_duplicates: DataFrame) -> DataFrame:
    """Remap bridge links to the surviving deals and deduplicate the deal-product pairs."""
    remapped = remap_foreign_key(bridge, "deal_id_fk", deal_duplicates)
    return remapped.groupBy(*LINK_COLUMNS).agg(F.min("added_on").alias("added_on"))


def merge_copies(store: Store) -> DataFrame:
    """Deduplicate organizations and deals by natural key, and return the surviving deals with ``merged_rows``.

    Referencing tables are written first: the bridge, then the facts, then the organizations. This avoids orphaned
    foreign keys between writes, and rerunning an interrupted job completes the remaining work.
    """
    organizations, facts, bridge = map(
        store.table, ("dim_organizations", "fact_deals", "bridge_deal_product")
    )
    duplicates = {
        "merged_organizations": find_duplicates(
            organizations.read(), "organization_id_nk", "organization_id_sk_pk"
        ),
        "merged_deals": find_duplicates(
            facts.read().filter(is_deal()), "deal_id_nk", "deal_id_sk_pk"
        ),
    }
    appended = run_concurrently(
        store.spark,
        {
            name: partial(store.table(name).append, df)
            for name, df in duplicates.items()
        },
    )
    organization_duplicates = appended["merged_organizations"]
    deal_duplicates = appended["merged_deals"]

    has_deal_duplicates = not deal_duplicates.isEmpty()
    has_organization_duplicates = not organization_duplicates.isEmpty()
    if has_deal_duplicates:
        bridge.replace(merge_links(bridge.read(), deal_duplicates))
    if has_deal_duplicates or has_organization_duplicates:
        survivors = drop_merged_duplicates(
            facts.read(), "deal_id_sk_pk", deal_duplicates
        )
        facts.replace(
            remap_foreign_key(survivors, "organization_sk", organization_duplicates)
        )
    if has_organization_duplicates:
        organizations.replace(
            drop_merged_duplicates(
                organizations.read(), "organization_id_sk_pk", organization_duplicates
            )
        )

    merged_counts = deal_duplicates.select(
        F.col("key").alias("deal_id_sk_pk"), "merged_rows"
    )
    return (
        facts.read()
        .filter(is_deal())
        .join(merged_counts, "deal_id_sk_pk", "left")
        .fillna(1, ["merged_rows"])
    )
