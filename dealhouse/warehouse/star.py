"""Orchestration of the star schema load.

Any number of dates can be loaded in one pass, with the same result as loading them sequentially in ascending order.
Every step inserts only missing rows and writes atomically, so loads are idempotent: to recover from any failure,
rerun the same load.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.operators.joins import join_lookup, union_all
from dealhouse.operators.numbering import highest_key
from dealhouse.schemas import FORECAST_KEY, STAR_TABLES, TABLES, UNRESOLVED_KEY
from dealhouse.session import run_concurrently
from dealhouse.sources.store import Store
from dealhouse.warehouse.audit import audit_lines
from dealhouse.warehouse.bridge import load_links
from dealhouse.warehouse.dimensions import (
    CALENDAR_START,
    build_dimensions,
    load_dimension,
)
from dealhouse.warehouse.facts import FOREIGN_KEYS, append_deals, new_deals

logger = logging.getLogger(__name__)

GROWTH_COLUMNS = {
    "staging_deals": "staged_rows",
    "dim_owners": "new_owners",
    "dim_products": "new_products",
    "dim_organizations": "new_organizations",
    "dim_deal_status": "new_statuses",
    "dim_date": "new_days",
    "fact_deals": "new_deals",
    "bridge_deal_product": "new_links",
}


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the ``added`` rows keyed by table name, and one ``audit`` log line per date."""

    added: dict[str, DataFrame]
    audit: list[str]


def create_warehouse(store: Store) -> None:
    """Create any missing star schema tables and the reserved forecast row. Idempotent."""

    def create_table(name: str) -> None:
        table = store.table(name)
        if name == "fact_deals" and table.read().filter(~is_deal()).isEmpty():
            table.append(
                store.spark.range(0, 1, numPartitions=1).select(
                    F.lit(FORECAST_KEY).alias("deal_id_sk_pk")
                )
            )
        elif not store.holds(name):
            table.append(table.read())

    run_concurrently(
        store.spark, {name: partial(create_table, name) for name in STAR_TABLES}
    )


def load_dates(
    store: Store, start: date | None = None, end: date | None = None
) -> LoadResult:
    """Load the staged dates from ``start`` to ``end`` inclusive; omit a bound for an open-ended range."""
    return load_staged_rows(store, store.staged(start, end))


def load_staged_rows(
    store: Store, staged: DataFrame, calendar_start: date = CALENDAR_START
) -> LoadResult:
    """Load staged rows into the dimensions, facts and bridge, in that order, and log each date's audit line.

    A deal created before ``calendar_start`` gets an unresolved date key, unless ``dim_date`` already contains that day.
    """
    return finish_load(
        store, staged, load_dimensions_and_facts(store, staged, calendar_start)
    )


def finish_load(
    store: Store, staged: DataFrame, added: dict[str, DataFrame]
) -> LoadResult:
    """Write the bridge rows and log the audit lines, once dimension members and facts have been ``added``."""
    results = run_concurrently(
        store.spark,
        {
            "links": partial(load_links, store, staged),
            "dates": lambda: audit_lines(staged).collect(),
        },
    )
    audit = [row.log for row in sorted(results["dates"])]
    for line in audit:
        logger.info(line)
    return LoadResult(added | {"bridge_deal_product": results["links"]}, audit)


def load_dimensions_and_facts(
    store: Store, staged: DataFrame, calendar_start: date = CALENDAR_START
) -> dict[str, DataFrame]:
    """Load the dimensions and the fact table, and return the added rows keyed by table name.

    The five dimension loads and the step that finds new deals and assigns their surrogate keys are independent
    of each other, so all six run concurrently.
    """
    dimensions = build_dimensions(calendar_start)
    steps = {
        dimension.table: partial(load_dimension, store, dimension, staged)
        for dimension in dimensions
    }
    facts = store.table("fact_deals").read()
    results = run_concurrently(
        store.spark, {"deals": partial(new_deals, staged, facts), **steps}
    )
    deals = results.pop("deals")
    return results | {"fact_deals": append_deals(store, deals)}


def count_added_rows_by_date(store: Store) -> DataFrame:
    """Count the staged rows and the rows added to each star schema table, per ingestion date."""
    added_rows = union_all(
        store.read(name).select(
            F.col("ingestion_date" if name == "staging_deals" else "added_on").alias(
                "ingestion_date"
            ),
            F.lit(name).alias("table_name"),
        )
        for name in GROWTH_COLUMNS
    )
    return (
        added_rows.filter(F.col("ingestion_date").isNotNull())
        .groupBy("ingestion_date")
        .agg(
            *(
                F.count_if(F.col("table_name") == name).alias(column)
                for name, column in GROWTH_COLUMNS.items()
            )
        )
    )


def get_deals_added_since(
    previous_facts: DataFrame, store: Store, *attributes: str
) -> DataFrame:
    """Return the facts loaded after ``previous_facts`` with their link counts and the given dimension ``attributes``.

    Attributes are joined on the stored foreign keys. They are null for failed lookups and take the minimum value
    if members share a key. New facts have the highest surrogate keys, so older bridge rows are filtered out on read.
    """
    high_watermark = highest_key(previous_facts, "deal_id_sk_pk").first()[0]
    facts = store.read("fact_deals").filter(F.col("deal_id_sk_pk") > high_watermark)
    for key in FOREIGN_KEYS:
        if aggregates := [
            F.min(name).alias(name)
            for name in attributes
            if name in TABLES[key.dimension.table].names
        ]:
            members = store.read(key.dimension.table).withColumnRenamed(
                key.dimension.surrogate_key, key.column
            )
            lookup = (
                members.filter(F.col(key.column) != UNRESOLVED_KEY)
                .groupBy(key.column)
                .agg(*aggregates)
            )
            facts = join_lookup(facts, lookup, [key.column])
    return with_link_counts(
        facts,
        store.read("bridge_deal_product").filter(F.col("deal_id_fk") > high_watermark),
    )


def with_link_counts(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Add ``product_links``, the number of bridge rows per fact row."""
    counts = bridge.groupBy(F.col("deal_id_fk").alias("deal_id_sk_pk")).agg(
        F.count("*").alias("product_links")
    )
    return facts.join(counts, "deal_id_sk_pk", "left").fillna(0, ["product_links"])
