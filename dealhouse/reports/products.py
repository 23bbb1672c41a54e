"""Product reports built from the deal-product bridge table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_win
from dealhouse.operators.itemsets import frequent_itemsets
from dealhouse.session import materialize
from dealhouse.warehouse.views import allocate_product_shares


def monthly_revenue(
    facts: DataFrame, bridge: DataFrame, products: DataFrame
) -> DataFrame:
    """Attribute won value to products by month, both in full and split evenly across each deal's products."""
    monthly_totals = (
        allocate_product_shares(facts, bridge)
        .groupBy("product_id_fk", F.trunc("won_time", "month").alias("month"))
        .agg(
            F.count("*").alias("wins"),
            F.sum("deal_value").alias("touched_value"),
            F.sum("share").alias("shared_value"),
        )
    )
    product_names = products.select(
        F.col("product_sk_pk").alias("product_id_fk"), "product"
    )
    enriched_df = monthly_totals.join(product_names, "product_id_fk", "left")
    return enriched_df.select(
        "product_id_fk", "month", "product", "wins", "touched_value", "shared_value"
    )


def frequent_bundles(
    facts: DataFrame,
    bridge: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    support_divisor: int = 1000,
) -> DataFrame:
    """Find product itemsets in at least ``min_baskets`` won deals, with support of at least ``1 / support_divisor``.

    ``lift`` is the ratio of an itemset's observed support to the support expected if its products sold independently.
    """
    wins = facts.filter(is_win()).select(F.col("deal_id_sk_pk").alias("deal_id_fk"))
    basket_items = materialize(
        bridge.select("deal_id_fk", "product_id_fk")
        .distinct()
        .join(wins, "deal_id_fk", "semi")
    )
    basket_count = basket_items.select("deal_id_fk").distinct().count()
    min_support_count = max(min_baskets, math.ceil(basket_count / support_divisor))
    itemsets = frequent_itemsets(
        basket_items, "deal_id_fk", "product_id_fk", min_support_count, max_size
    )
    support = F.try_divide(F.col("baskets"), F.lit(basket_count))
    items = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), support.alias("own_support")
    )
    bundle_items = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("item", F.explode("items"))
        .join(items, "item")
    )
    bundle = F.array_join(F.col("items").cast("array<string>"), ",")
    return bundle_items.groupBy(
        bundle.alias("bundle"), F.size("items").alias("bundle_size"), "baskets"
    ).agg((support / F.product("own_support")).alias("lift"))
