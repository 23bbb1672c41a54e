"""Publish the star schema as plain Parquet for downstream consumers."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.operators.joins import join_lookup
from dealhouse.schemas import FORECAST_KEY, STAR_TABLES, LONG
from dealhouse.session import run_concurrently
from dealhouse.sources.locations import Location
from dealhouse.sources.store import Store
from dealhouse.warehouse.bridge import LINK_COLUMNS
from dealhouse.warehouse.facts import FOREIGN_KEYS
from dealhouse.warehouse.star import with_link_counts


def publish_star(store: Store, target: str) -> None:
    """Write the seven star tables to ``<target>/current/<table>/``, with the stored forecast in fact row -2.

    The tables are written to a temporary directory and swapped in together by a rename, so ``current``
    never mixes old and new tables. The previous publication is archived as ``<target>/earlier/<version>``.
    """
    spark, target = store.spark, target.rstrip("/")
    tables = store.read_star()
    tables["fact_deals"] = (
        tables["fact_deals"].filter(is_deal()).unionByName(_single_reserved_row(store))
    )
    temp_path = f"{target}/_pending-{uuid.uuid4().hex}"
    run_concurrently(
        spark,
        {
            name: partial(df.write.parquet, f"{temp_path}/{name}")
            for name, df in tables.items()
        },
    )

    current = Location(spark, f"{target}/current")
    archive = Location(spark, f"{target}/earlier")
    if current.exists():
        archive.make_folder()
        version = (
            max(map(int, filter(str.isdecimal, archive.children())), default=0) + 1
        )
        current.rename(Location(spark, f"{target}/earlier/{version:08d}"))
    Location(spark, temp_path).rename(current)


def read_publication(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the published tables as plain Parquet and return them by name."""
    return {
        name: spark.read.parquet(f"{target.rstrip('/')}/current/{name}")
        for name in STAR_TABLES
    }


def describe_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each fact row's referential integrity across the seven ``tables``, along with its forecast values.

    ``resolved_keys`` counts the foreign keys found in their dimensions, and ``product_links`` the distinct linked
    products found in ``dim_products``. ``stamped`` is true if both the prediction model and timestamp are set.
    """
    facts = tables["fact_deals"].withColumn("resolved_keys", F.lit(0))
    for key in FOREIGN_KEYS:
        dim_keys = (
            tables[key.dimension.table]
            .select(F.col(key.dimension.surrogate_key).alias(key.column))
            .distinct()
        )
        facts = join_lookup(facts, dim_keys.withColumn("known", F.lit(1)), [key.column])
        facts = facts.withColumn(
            "resolved_keys", F.col("resolved_keys") + F.zeroifnull("known")
        ).drop("known")
    products = tables["dim_products"].select(
        F.col("product_sk_pk").alias("product_id_fk")
    )
    links = (
        tables["bridge_deal_product"]
        .join(products, "product_id_fk", "semi")
        .select(*LINK_COLUMNS)
        .distinct()
    )
    return with_link_counts(facts, links).select(
        "deal_id_sk_pk",
        "deal_id_nk",
        "deal_value",
        "won_time",
        "resolved_keys",
        "product_links",
        "predicted_won_time",
        "predicted_deal_value",
        (F.isnotnull("prediction_model") & F.isnotnull("prediction_timestamp")).alias(
            "stamped"
        ),
    )


def _single_reserved_row(store: Store) -> DataFrame:
    """Return exactly one reserved row. Its non-key columns are null if the warehouse has none."""
    key_df = store.spark.range(0, 1, numPartitions=1).select(
        F.lit(FORECAST_KEY).cast(LONG).alias("deal_id_sk_pk")
    )
    return key_df.join(
        store.reserved_row().dropDuplicates(key_df.columns), key_df.columns, "left"
    )
