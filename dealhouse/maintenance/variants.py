"""Detect spelling variants in the product dimension, where exact name matching stores each as a separate product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.text import fold_case_and_spacing
from dealhouse.operators.joins import join_lookup
from dealhouse.operators.versions import top_row_per_key


def find_product_variants(products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Map each variant to its canonical product: the most linked name match, ignoring case, spacing and accents.

    Ties are broken by the lowest surrogate key. Canonical products get no row of their own.
    """
    link_counts = bridge.groupBy(F.col("product_id_fk").alias("product_sk_pk")).agg(
        F.count("*").alias("links")
    )
    normalized = (
        products.join(link_counts, "product_sk_pk", "left")
        .fillna(0, ["links"])
        .withColumn(
            "plain_name", F.collate(fold_case_and_spacing("product"), "UNICODE_CI_AI")
        )
    )
    candidates = normalized.withColumnsRenamed(
        {"product_sk_pk": "usual_sk", "product": "usual_name", "links": "usual_links"}
    )
    canonical_columns = ["usual_sk", "usual_name", "usual_links"]
    canonical = top_row_per_key(
        candidates,
        ["plain_name"],
        [F.col("usual_links"), -F.col("usual_sk")],
        canonical_columns,
    )
    variants = join_lookup(normalized, canonical, ["plain_name"], "inner").filter(
        F.col("product_sk_pk") != F.col("usual_sk")
    )
    return variants.select("product_sk_pk", "product", "links", *canonical_columns)
