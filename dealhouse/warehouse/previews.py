"""Read-only previews of warehouse loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.parsing import is_non_blank, parse_whole
from dealhouse.operators.joins import union_all
from dealhouse.operators.numbering import highest_key
from dealhouse.operators.versions import daily_versions
from dealhouse.schemas import DATE
from dealhouse.warehouse.dimensions import DIMENSIONS, Dimension
from dealhouse.warehouse.facts import (
    DATE_KEY,
    FOREIGN_KEYS,
    KEY_COLUMNS,
    SOURCE_COLUMNS,
    ForeignKey,
    to_fact_columns,
    resolve_keys,
)


def count_members(staged: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dimension's distinct staged member count, new member count and next surrogate key."""
    return union_all(
        _count_dimension_members(dimension, staged, dimensions[dimension.table])
        for dimension in DIMENSIONS
    )


def keys_by_date(staged: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the four foreign keys of the latest row per deal and date, using -1 for failed lookups."""
    deals = resolve_keys(
        to_fact_columns(daily_versions(staged, SOURCE_COLUMNS)), dimensions
    )
    return deals.select(
        F.col("added_on").alias("ingestion_date"), "deal_id_nk", *KEY_COLUMNS
    )


def count_failed_lookups(
    staged: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows with a ``missing``, ``malformed`` or ``unknown`` lookup value, per date and foreign key.

    The first two must be corrected at the source, while an unknown member may still be added by a later load.
    """
    return union_all(
        _count_key_failures(key, staged, dimensions[key.dimension.table])
        for key in FOREIGN_KEYS
    )


def _count_dimension_members(
    dimension: Dimension, staged: DataFrame, existing: DataFrame
) -> DataFrame:
    existing_keys = existing.select(
        dimension.natural_key, F.lit(True).alias("is_known")
    ).distinct()
    counts = (
        dimension.members(staged)
        .join(existing_keys, dimension.natural_key, "left")
        .agg(
            F.count("*").alias("staged_members"),
            F.count_if(F.isnull("is_known")).alias("new_members"),
        )
    )
    next_key = highest_key(existing, dimension.surrogate_key).scalar() + 1
    return counts.select(
        F.lit(dimension.table).alias("table_name"), "*", next_key.alias("next_key")
    )


def _count_key_failures(
    key: ForeignKey, staged: DataFrame, members: DataFrame
) -> DataFrame:
    """Count one key's failed lookups, pre-aggregating so each value is parsed and looked up only once per date."""
    source_col = F.col(key.source).cast(DATE) if key is DATE_KEY else F.col(key.source)
    value_counts = staged.groupBy("ingestion_date", source_col.alias("cell")).count()
    natural_key = key.dimension.natural_key
    text = F.col("cell").cast("string")
    cause = (
        F.when(~is_non_blank(text), "missing")
        .when(F.isnull(natural_key), "malformed")
        .otherwise("unknown")
    )
    most_frequent_value = F.max(F.struct("count", text.alias("text")))["text"]
    return (
        value_counts.withColumn(
            natural_key, F.col("cell") if key is DATE_KEY else parse_whole("cell")
        )
        .join(members.select(natural_key).distinct(), natural_key, "left_anti")
        .groupBy(
            "ingestion_date",
            F.lit(key.column).alias("foreign_key"),
            cause.alias("cause"),
        )
        .agg(
            F.sum("count").alias("staged_rows"), most_frequent_value.alias("commonest")
        )
    )
