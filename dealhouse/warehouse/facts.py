"""The deal fact table: one row per deal, holding its first staged version and four dimension keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import coalesce_to_unresolved_key
from dealhouse.functions.parsing import parse_whole
from dealhouse.operators.joins import build_new_records, join_lookup, prune_by_keys
from dealhouse.operators.numbering import assign_surrogate_keys
from dealhouse.operators.versions import first_versions
from dealhouse.schemas import DATE, TEXT_ID_COLUMNS, TIME_COLUMNS
from dealhouse.sources.store import Store
from dealhouse.warehouse.dimensions import (
    CALENDAR,
    ORGANIZATIONS,
    OWNERS,
    STATUSES,
    Dimension,
)

MEASURES = (
    "product_amount",
    "product_quantity",
    "deal_value",
    "won_time",
    "deal_created_date",
    "lost_reason",
)
SOURCE_COLUMNS = (*MEASURES, *TEXT_ID_COLUMNS, "status", "owner")


@dataclass(frozen=True)
class ForeignKey:
    """A fact ``column`` that is looked up in a ``dimension`` by the deal's ``source`` column.

    ``describes_member`` indicates whether the deal's own row would have inserted the referenced member.
    """

    column: str
    dimension: Dimension
    source: str
    describes_member: Callable[[], Column]

    def candidates(self, members: DataFrame) -> DataFrame:
        """Map each natural key to its lowest surrogate key, so that duplicate members cannot cause join fan-out."""
        key = self.dimension.surrogate_key
        return members.groupBy(
            F.col(self.dimension.natural_key).alias(self.source)
        ).agg(
            F.min(key).alias(self.column),
            F.min_by("added_on", key).alias("member_since"),
        )


ID_KEYS = (
    ForeignKey(
        "organization_sk", ORGANIZATIONS, "organization_id", lambda: F.lit(True)
    ),
    ForeignKey("owner_id_fk", OWNERS, "owner_id", lambda: F.isnotnull("owner")),
    ForeignKey("status_id_fk", STATUSES, "status_id", lambda: F.isnotnull("status")),
)
DATE_KEY = ForeignKey(
    "date_fk",
    CALENDAR,
    "deal_created_date",
    lambda: F.col("deal_created_date") <= F.col("added_on"),
)
FOREIGN_KEYS = (*ID_KEYS, DATE_KEY)
KEY_COLUMNS = tuple(key.column for key in FOREIGN_KEYS)
DEAL_COLUMNS = ("deal_id_sk_pk", "deal_id_nk", *MEASURES, *KEY_COLUMNS)


def read_dimensions(store: Store) -> dict[str, DataFrame]:
    """Return the four dimensions referenced by the fact table, keyed by table name."""
    return {
        key.dimension.table: store.read(key.dimension.table) for key in FOREIGN_KEYS
    }


def to_fact_columns(versions: DataFrame) -> DataFrame:
    """Map staged deal versions to fact columns, casting timestamps to dates and parsing ids as integers."""
    conversions = {name: F.col(name).cast(DATE) for name in TIME_COLUMNS}
    conversions |= {name: parse_whole(name) for name in TEXT_ID_COLUMNS}
    renames = {"deal_id": "deal_id_nk", "ingestion_date": "added_on"}
    return (
        versions.withColumns(conversions)
        .withColumnsRenamed(renames)
        .drop("staging_raw_id")
    )


def prune_facts(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Prune the facts to the staged deal ids when doing so avoids a shuffle."""
    return prune_by_keys(facts, staged.select(F.col("deal_id").alias("deal_id_nk")))


def new_deals(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the first version of each new deal, with consecutive surrogate keys ordered by date, then deal id."""
    ids = (
        staged.select("deal_id")
        .dropna()
        .distinct()
        .withColumn("deal_id_nk", F.col("deal_id"))
    )
    deals = build_new_records(
        staged,
        lambda df: to_fact_columns(first_versions(df, SOURCE_COLUMNS)),
        ids,
        facts,
        "deal_id",
        "deal_id_nk",
    )
    return assign_surrogate_keys(
        deals, ["added_on", "deal_id_nk"], facts, "deal_id_sk_pk"
    )


def resolve_keys(
    deals: DataFrame, dimensions: Mapping[str, DataFrame], as_of_arrival: bool = True
) -> DataFrame:
    """Add the four foreign keys, using -1 for failed lookups.

    With ``as_of_arrival``, lookups are point-in-time: a deal does not match a member that only a later date would
    insert. This ensures that a multi-date load produces the same keys as loading each date sequentially.
    """
    for key in FOREIGN_KEYS:
        resolved_key = F.col(key.column)
        if as_of_arrival:
            is_late_arriving = F.col("member_since") > F.col("added_on")
            resolved_key = F.when(
                is_late_arriving & ~key.describes_member(), None
            ).otherwise(resolved_key)
        deals = join_lookup(
            deals, key.candidates(dimensions[key.dimension.table]), [key.source]
        )
        deals = deals.withColumn(
            key.column, coalesce_to_unresolved_key(resolved_key)
        ).drop("member_since")
    return deals


def append_deals(store: Store, deals: DataFrame) -> DataFrame:
    """Resolve foreign keys for the output of ``new_deals``, append it to the fact table and return the written rows."""
    table = store.table("fact_deals")
    if deals.isEmpty() and store.holds("fact_deals"):
        return table.no_rows()
    dimensions = read_dimensions(store)
    for key in ID_KEYS:
        ids = deals.select(F.col(key.source).alias(key.dimension.natural_key))
        dimensions[key.dimension.table] = prune_by_keys(
            dimensions[key.dimension.table], ids
        )
    return table.append(resolve_keys(deals, dimensions))


def load_facts(store: Store, staged: DataFrame) -> DataFrame:
    """Append and return the new deals from any number of staged dates."""
    return append_deals(store, new_deals(staged, store.table("fact_deals").read()))
