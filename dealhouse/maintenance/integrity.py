"""Audit primary, natural and foreign key constraints, which plain Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.operators.joins import union_all
from dealhouse.schemas import STAR_TABLES, TABLES, UNRESOLVED_KEY
from dealhouse.warehouse.facts import FOREIGN_KEYS, KEY_COLUMNS

NATURAL_KEYS = ("owner_id_nk", "organization_id_nk", "status_id_nk", "deal_id_nk")
REFERENCED_KEYS = {
    **{key.column: key.dimension.surrogate_key for key in FOREIGN_KEYS},
    "deal_id_fk": "deal_id_sk_pk",
    "product_id_fk": "product_sk_pk",
}
CHECKS = {
    "repeated": ("owner_id_sk_pk", *NATURAL_KEYS),
    "missing": (*NATURAL_KEYS, *KEY_COLUMNS),
    "unresolved": KEY_COLUMNS,
    "orphan": tuple(REFERENCED_KEYS),
    "unused": (
        "organization_id_sk_pk",
        "owner_id_sk_pk",
        "status_id_sk_pk",
        "product_sk_pk",
    ),
}

_KEY_DOMAINS = (*NATURAL_KEYS, *REFERENCED_KEYS.values())
_TABLE_BY_COLUMN = {
    column: name
    for name in STAR_TABLES
    for column in TABLES[name].names
    if column in (*_KEY_DOMAINS, *REFERENCED_KEYS)
}


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each of the ``CHECKS``, given the seven star schema tables by name.

    Each table is scanned once, with no joins: a key and the foreign keys that reference it form one
    domain, and a single aggregation counts how often each value occurs as a key and as a reference.
    """
    tables = {**tables, "fact_deals": tables["fact_deals"].filter(is_deal())}
    value_counts = (
        union_all(_unpivot_keys(name, tables[name]) for name in STAR_TABLES)
        .groupBy("domain", "value")
        .agg(
            F.count_if(~F.col("is_pointer")).alias("holders"),
            F.count_if("is_pointer").alias("pointers"),
        )
    )
    domain_violations = value_counts.groupBy("domain").agg(
        *(F.sum(count).alias(rule) for rule, count in _violation_counts().items())
    )
    results = [
        F.struct(
            F.lit(_TABLE_BY_COLUMN[column]).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.coalesce(
                F.sum(F.when(F.col("domain") == _domain_index(column), F.col(rule))),
                F.lit(0),
            ).alias("violations"),
        )
        for rule, columns in CHECKS.items()
        for column in columns
    ]
    return domain_violations.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def _domain_index(column: str) -> int:
    return _KEY_DOMAINS.index(REFERENCED_KEYS.get(column, column))


def _unpivot_keys(table_name: str, df: DataFrame) -> DataFrame:
    key_structs = [
        F.struct(
            F.lit(_domain_index(column)).alias("domain"),
            F.col(column).alias("value"),
            F.lit(column in REFERENCED_KEYS).alias("is_pointer"),
        )
        for column, table in _TABLE_BY_COLUMN.items()
        if table == table_name
    ]
    return df.select(F.inline(F.array(*key_structs)))


def _violation_counts() -> dict[str, Column]:
    value = F.col("value")
    key_count = F.col("holders")
    reference_count = F.col("pointers")
    return {
        "repeated": F.when(value.isNotNull() & (key_count > 1), key_count - 1),
        "missing": F.when(value.isNull(), key_count + reference_count),
        "unresolved": F.when(value == UNRESOLVED_KEY, reference_count),
        "orphan": F.when((value != UNRESOLVED_KEY) & (key_count == 0), reference_count),
        "unused": F.when(reference_count == 0, key_count),
    }
