"""Fact table views shared by reports and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_win, coalesce_to_unresolved_key
from dealhouse.functions.text import or_unknown
from dealhouse.operators.joins import join_lookup
from dealhouse.warehouse.dimensions import ORGANIZATION_ATTRIBUTES


def with_organization(df: DataFrame, organizations: DataFrame) -> DataFrame:
    """Add the organization's id, region, size and industry; the last three default to ``'Unknown'`` if unmatched."""
    organization_lookup = organizations.select(
        F.col("organization_id_sk_pk").alias("organization_sk"),
        "organization_id_nk",
        *ORGANIZATION_ATTRIBUTES
    )
    joined = df.join(organization_lookup, "organization_sk", "left")
    return joined.withColumns(
        {name: or_unknown(name) for name in ORGANIZATION_ATTRIBUTES}
    )


def with_owner(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the owner's name, using the minimum name for duplicate keys and ``'Unknown'`` if unmatched."""
    owner_lookup = owners.groupBy(F.col("owner_id_sk_pk").alias("owner_id_fk")).agg(
        F.min("owner").alias("owner")
    )
    return join_lookup(df, owner_lookup, ["owner_id_fk"]).withColumn(
        "owner", or_unknown("owner")
    )


def with_grouping_key(facts: DataFrame, foreign_key: str) -> DataFrame:
    """Replace nulls in ``foreign_key`` with the unresolved key, so that they are grouped with failed lookups."""
    return facts.withColumn(foreign_key, coalesce_to_unresolved_key(foreign_key))


def allocate_product_shares(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return one row per won deal and linked product, with the product's equal ``share`` of the deal value."""
    won_deals = facts.filter(is_win()).select(
        F.col("deal_id_sk_pk").alias("deal_id_fk"), "won_time", "deal_value"
    )
    shares = won_deals.join(bridge.groupBy("deal_id_fk").count(), "deal_id_fk").select(
        *won_deals.columns,
        (F.col("deal_value").cast("double") / F.col("count")).alias("share")
    )
    return join_lookup(
        bridge.select("deal_id_fk", "product_id_fk"), shares, ["deal_id_fk"], "inner"
    )
