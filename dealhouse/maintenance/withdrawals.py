"""Roll back an ingestion date that was delivered in error, even if later dates have since been loaded.

``added_on`` identifies the rows a date inserted. A fact or link that another date also supplies is retained and
reassigned to that date, so any number of dates can be withdrawn in any order.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.joins import prune_by_keys, union_all
from dealhouse.operators.versions import first_versions
from dealhouse.session import materialize
from dealhouse.sources.store import Store
from dealhouse.sources.table import Table
from dealhouse.warehouse.bridge import LINK_COLUMNS, staged_links
from dealhouse.warehouse.facts import SOURCE_COLUMNS, to_fact_columns, resolve_keys
from dealhouse.warehouse.star import with_link_counts

_KEY = "deal_id_sk_pk"


def withdraw_date(store: Store, day: date | None) -> DataFrame:
    """Remove ``day`` from the staging, fact and bridge tables, and return one row per affected fact.

    ``action`` is ``deleted`` if the deal was staged only on that date, ``rebuilt`` if that date inserted the fact and
    another date now supplies it, and ``unlinked`` if it only lost product links. Retained facts keep their surrogate
    keys. The dimensions, the forecast and any values upserted from that date are not rolled back.

    Changes are logged to ``withdrawn_facts`` and ``withdrawn_links`` first, and staging is updated last, so an
    interrupted run is safe to retry. This is a no-op if the date is not currently staged.
    """
    staging, fact_log, link_log = map(
        store.table, ("staging_deals", "withdrawn_facts", "withdrawn_links")
    )
    if day is None or store.staged(day, day).isEmpty():
        return _build_report(store, fact_log.no_rows(), link_log.no_rows())

    star = store.read_star()
    remaining = store.staged().filter(F.col("ingestion_date") != day)
    token = (
        f"{day}-after-{max((write.number for write in staging.writes()), default=0)}"
    )
    facts = fact_log.append(plan_fact_rollback(star, remaining, day), token)
    links = link_log.append(
        link_changes(star, remaining, day, facts.filter(F.col("action") == "deleted")),
        token,
    )
    _apply_changes(store.table("bridge_deal_product"), links, LINK_COLUMNS)
    _apply_changes(store.table("fact_deals"), facts, [_KEY])
    staging.replace(remaining)
    return _build_report(store, facts, links)


def plan_fact_rollback(
    star: Mapping[str, DataFrame], remaining: DataFrame, day: date
) -> DataFrame:
    """Return the facts added on ``day``, either ``rebuilt`` from their first ``remaining`` version or ``deleted``."""
    added_facts = (
        star["fact_deals"].filter(F.col("added_on") == day).select(_KEY, "deal_id_nk")
    )
    versions = to_fact_columns(
        first_versions(_prune_staged_rows(remaining, added_facts), SOURCE_COLUMNS)
    )
    replacements = materialize(versions.join(added_facts, "deal_id_nk"))
    rebuilt = resolve_keys(replacements, star, as_of_arrival=False).withColumn(
        "action", F.lit("rebuilt")
    )
    deleted = added_facts.join(replacements, _KEY, "left_anti").withColumn(
        "action", F.lit("deleted")
    )
    return union_all([rebuilt, deleted]).withColumn("withdrawn_date", F.lit(day))


def link_changes(
    star: Mapping[str, DataFrame],
    remaining: DataFrame,
    day: date,
    deleted_facts: DataFrame,
) -> DataFrame:
    """Return the links of ``day`` and of ``deleted_facts``: ``redated`` if still in ``remaining``, else ``deleted``."""
    bridge = star["bridge_deal_product"]
    orphaned = bridge.join(
        deleted_facts.select(F.col(_KEY).alias("deal_id_fk")), "deal_id_fk", "semi"
    )
    affected = materialize(
        bridge.filter(F.col("added_on") == day)
        .unionByName(orphaned)
        .select(LINK_COLUMNS)
        .distinct()
    )
    facts = star["fact_deals"].join(
        affected.select(F.col("deal_id_fk").alias(_KEY)), _KEY, "semi"
    )
    facts = materialize(facts.select(_KEY, "deal_id_nk"))
    remaining_links = staged_links(
        _prune_staged_rows(remaining, facts), facts, star["dim_products"]
    )
    action = F.when(F.isnull("added_on"), "deleted").otherwise("redated")
    links = affected.join(remaining_links, LINK_COLUMNS, "left")
    return links.withColumns({"action": action, "withdrawn_date": F.lit(day)})


def _prune_staged_rows(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Prune ``staged`` to the deals in ``facts`` to reduce shuffle size. Other rows remain if pruning is skipped."""
    return prune_by_keys(staged, facts.select(F.col("deal_id_nk").alias("deal_id")))


def _apply_changes(table: Table, changes: DataFrame, keys: list[str]) -> None:
    """Apply the upserts and deletes in ``changes`` to ``table``, matching on ``keys``. This is idempotent."""
    if not changes.isEmpty():
        unchanged = table.read().join(changes, keys, "left_anti")
        table.replace(
            unchanged.unionByName(
                changes.filter(F.col("action") != "deleted").select(*unchanged.columns)
            )
        )


def _build_report(store: Store, facts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the affected facts with their values and link counts from the updated tables."""
    removed_counts = (
        links.filter(F.col("action") == "deleted")
        .groupBy(F.col("deal_id_fk").alias(_KEY))
        .count()
    )
    affected = facts.select(
        _KEY, F.col("deal_id_nk").alias("logged_id"), "action"
    ).join(removed_counts, _KEY, "full")
    report = affected.join(store.read("fact_deals"), _KEY, "left").select(
        _KEY,
        F.coalesce("deal_id_nk", "logged_id").alias("deal_id_nk"),
        F.coalesce("action", F.lit("unlinked")).alias("action"),
        "deal_value",
        "won_time",
        F.zeroifnull("count").alias("removed_links"),
    )
    bridge = prune_by_keys(
        store.read("bridge_deal_product"),
        affected.select(F.col(_KEY).alias("deal_id_fk")),
    )
    return with_link_counts(report, bridge.select(*LINK_COLUMNS).distinct())
