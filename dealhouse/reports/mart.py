"""Denormalized data mart with one row per deal, for dashboards that do not support joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.functions.text import or_unknown
from dealhouse.schemas import TABLES
from dealhouse.sources.store import Store
from dealhouse.warehouse.views import with_organization, with_owner


def denormalize_deals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the seven star schema tables, keyed by name, without dropping or duplicating deals.

    Only links to known products are collected, so a deal's product list is bounded by the size of ``dim_products``.
    """
    statuses = tables["dim_deal_status"].select(
        F.col("status_id_sk_pk").alias("status_id_fk"), "status"
    )
    dates = tables["dim_date"].select(
        F.col("date_sk_pk").alias("date_fk"),
        F.col("year").alias("created_year"),
        F.col("quarter").alias("created_quarter"),
    )
    product_names = tables["dim_products"].select(
        F.col("product_sk_pk").alias("product_id_fk"), "product"
    )
    products_by_deal = (
        tables["bridge_deal_product"]
        .join(product_names, "product_id_fk")
        .groupBy(F.col("deal_id_fk").alias("deal_id_sk_pk"))
        .agg(
            F.array_join(F.sort_array(F.collect_list("product")), ", ").alias(
                "products"
            ),
            F.count("*").alias("product_count"),
        )
    )
    deals = with_organization(
        tables["fact_deals"].filter(is_deal()), tables["dim_organizations"]
    )
    return (
        with_owner(deals, tables["dim_owners"])
        .join(products_by_deal, "deal_id_sk_pk", "left")
        .join(statuses, "status_id_fk", "left")
        .join(dates, "date_fk", "left")
        .withColumn("status", or_unknown("status"))
        .fillna(0, ["product_count"])
        .select(*TABLES["deal_mart"].names)
    )


def publish_mart(store: Store) -> DataFrame:
    """Replace ``deal_mart`` and return its rows. Readers see the previous version until the write completes."""
    return store.table("deal_mart").replace(denormalize_deals(store.read_star()))
