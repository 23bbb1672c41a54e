"""Backfill unresolved foreign keys in the fact table from late-arriving dimension members and staged ids."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal, coalesce_to_unresolved_key
from dealhouse.functions.parsing import parse_whole
from dealhouse.operators.joins import join_lookup
from dealhouse.schemas import UNRESOLVED_KEY
from dealhouse.sources.store import Store
from dealhouse.warehouse.facts import (
    DATE_KEY,
    ID_KEYS,
    KEY_COLUMNS,
    ForeignKey,
    read_dimensions,
)


def find_key_repairs(
    facts: DataFrame, staged: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the fact rows where a null or -1 foreign key can now be resolved, with all four keys after repair."""
    unresolved = facts.filter(is_deal() & F.greatest(*map(_is_unresolved, KEY_COLUMNS)))
    candidates = join_lookup(
        unresolved, _resolve_staged_keys(unresolved, staged, dimensions), ["deal_id_nk"]
    )
    candidates = join_lookup(
        candidates, _candidate_keys(DATE_KEY, dimensions), [DATE_KEY.source]
    )
    repaired = {
        name: F.coalesce(
            F.when(_is_unresolved(name), F.col(f"found_{name}")), F.col(name)
        )
        for name in KEY_COLUMNS
    }
    repaired_count = sum(
        (~key.eqNullSafe(F.col(name))).cast("int") for name, key in repaired.items()
    )
    return candidates.select(
        "deal_id_sk_pk",
        *(key.alias(name) for name, key in repaired.items()),
        repaired_count.alias("repaired_keys"),
    ).filter(F.col("repaired_keys") > 0)


def repair_keys(store: Store) -> DataFrame:
    """Record the possible repairs in ``key_repairs``, apply them to the fact table and return them."""
    table = store.table("fact_deals")
    facts = table.read()
    repairs = store.table("key_repairs").append(
        find_key_repairs(facts, store.staged(), read_dimensions(store))
    )
    if repairs.isEmpty():
        return repairs
    new_keys = repairs.select("deal_id_sk_pk", F.struct(*KEY_COLUMNS).alias("repair"))
    repaired = {name: F.coalesce(f"repair.{name}", name) for name in KEY_COLUMNS}
    table.replace(facts.join(new_keys, "deal_id_sk_pk", "left").withColumns(repaired))
    return repairs


def _is_unresolved(name: str) -> Column:
    return coalesce_to_unresolved_key(name) == UNRESOLVED_KEY


def _candidate_keys(key: ForeignKey, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    candidates = key.candidates(dimensions[key.dimension.table])
    return candidates.select(key.source, F.col(key.column).alias(f"found_{key.column}"))


def _resolve_staged_keys(
    unresolved: DataFrame, staged: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up each unresolved deal's three id-based keys, each from the latest staged id with a dimension match."""
    ids = [parse_whole(key.source).alias(key.source) for key in ID_KEYS]
    staged_ids = staged.select(
        F.col("deal_id").alias("deal_id_nk"), "ingestion_date", "staging_raw_id", *ids
    )
    staged_ids = join_lookup(
        staged_ids, unresolved.select("deal_id_nk").distinct(), ["deal_id_nk"], "semi"
    )
    latest_matches = []
    for key in ID_KEYS:
        staged_ids = join_lookup(
            staged_ids, _candidate_keys(key, dimensions), [key.source]
        )
        candidate_column = f"found_{key.column}"
        matched_version = F.when(
            F.isnotnull(candidate_column),
            F.struct("ingestion_date", "staging_raw_id", key.source, candidate_column),
        )
        latest_matches.append(
            F.max(matched_version)[candidate_column].alias(candidate_column)
        )
    return staged_ids.groupBy("deal_id_nk").agg(*latest_matches)
