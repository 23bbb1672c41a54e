"""Detect and upsert deal updates that the insert-only load ignores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal, win_value
from dealhouse.operators.joins import join_lookup, union_all, filter_new_rows
from dealhouse.operators.numbering import assign_surrogate_keys
from dealhouse.operators.versions import latest_versions
from dealhouse.schemas import DATE, MONEY
from dealhouse.session import materialize
from dealhouse.sources.store import Store
from dealhouse.warehouse.facts import (
    KEY_COLUMNS,
    MEASURES,
    SOURCE_COLUMNS,
    to_fact_columns,
    read_dimensions,
    resolve_keys,
)

_UPDATED_COLUMNS = (*MEASURES, *KEY_COLUMNS)


def find_ignored_changes(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the fact rows whose win date, value or lost reason differs from the deal's latest version."""
    outcome = F.struct(
        F.col("won_time").cast(DATE).alias("won_time"),
        "deal_value",
        "lost_reason",
        F.coalesce(win_value(), F.lit(0)).alias("won_value"),
    )
    existing = facts.select("deal_id_sk_pk", "deal_id_nk", outcome.alias("stored"))
    latest = latest_versions(staged, ["deal_value", "won_time", "lost_reason"]).select(
        F.col("deal_id").alias("deal_id_nk"),
        F.col("ingestion_date").alias("last_seen"),
        outcome.alias("staged"),
    )
    changed = join_lookup(existing, latest, ["deal_id_nk"], "inner").filter(
        F.col("stored") != F.col("staged")
    )
    return changed.select(
        "deal_id_sk_pk",
        "deal_id_nk",
        "last_seen",
        F.col("stored.won_time").alias("stored_won_time"),
        F.col("staged.won_time").alias("staged_won_time"),
        F.col("stored.deal_value").alias("stored_value"),
        F.col("staged.deal_value").alias("staged_value"),
        (~F.equal_null("stored.lost_reason", "staged.lost_reason")).alias(
            "reason_changed"
        ),
        (F.col("staged.won_value") - F.col("stored.won_value"))
        .cast(MONEY)
        .alias("missed_won_value"),
    )


def merge_latest_versions(
    facts: DataFrame, staged: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return all facts merged with their latest versions, each with an ``action``: inserted, updated or unchanged."""
    latest = resolve_keys(
        to_fact_columns(latest_versions(staged, SOURCE_COLUMNS)),
        dimensions,
        as_of_arrival=False,
    )
    latest = materialize(latest.select("deal_id_nk", *_UPDATED_COLUMNS, "added_on"))
    inserted = assign_surrogate_keys(
        filter_new_rows(latest, facts, ["deal_id_nk"]),
        ["deal_id_nk"],
        facts,
        "deal_id_sk_pk",
    )

    values = F.struct(*_UPDATED_COLUMNS)
    has_changed = is_deal() & (F.col("staged") != values)
    is_updated = F.col("action") == "updated"
    merged = {
        name: F.when(is_updated, F.col("staged")[name]).otherwise(F.col(name))
        for name in _UPDATED_COLUMNS
    }
    existing = (
        join_lookup(
            facts, latest.select("deal_id_nk", values.alias("staged")), ["deal_id_nk"]
        )
        .withColumn("action", F.when(has_changed, "updated").otherwise("unchanged"))
        .withColumns(merged)
        .drop("staged")
    )
    return union_all([existing, inserted.withColumn("action", F.lit("inserted"))])


def upsert_facts(store: Store, staged: DataFrame) -> DataFrame:
    """Run ``merge_latest_versions``, overwrite the fact table if anything changed, and return the merged rows."""
    table = store.table("fact_deals")
    merged = materialize(
        merge_latest_versions(table.read(), staged, read_dimensions(store))
    )
    if not merged.filter(F.col("action") != "unchanged").isEmpty():
        table.replace(merged)
    return merged
