"""The five insert-only dimensions. A member's attributes come from its first ingestion date and are never updated."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.dates import (
    calendar_attributes,
    day_range,
    earliest_first_rank,
)
from dealhouse.functions.deals import imputed_count
from dealhouse.functions.parsing import parse_whole
from dealhouse.functions.text import or_unknown
from dealhouse.ingest.staging import explode_product_lines
from dealhouse.operators.joins import (
    build_new_records,
    prune_for_batch,
    filter_new_rows,
)
from dealhouse.operators.numbering import assign_surrogate_keys
from dealhouse.operators.versions import top_row_per_key
from dealhouse.sources.store import Store

CALENDAR_START = date(2020, 1, 1)
ORGANIZATION_ATTRIBUTES = ("region", "employee_count", "industry")


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. ``members`` builds one row per staged natural key, with attributes and ``added_on``.

    Dimensions that grow with the business set ``text_id`` to the staging column their key is parsed from, so that large
    loads can skip the rows of existing members.
    """

    table: str
    surrogate_key: str
    natural_key: str
    members: Callable[[DataFrame], DataFrame]
    text_id: str | None = None


def with_valid_id(staged: DataFrame, text_id: str, natural_key: str) -> DataFrame:
    """Parse ``text_id`` into the integer column ``natural_key`` and drop rows that fail to parse.

    The parse is wrapped in a generator because Spark would inline a plain expression into the filter and run it twice.
    """
    parsed_id = F.explode(F.array(parse_whole(text_id)))
    return staged.withColumn(natural_key, parsed_id).filter(
        F.col(natural_key).isNotNull()
    )


def attribute_versions(
    staged: DataFrame,
    text_id: str,
    natural_key: str,
    attributes: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return the distinct attribute combinations per valid id and date, each with its latest ``staging_raw_id``.

    Running this hash aggregate first leaves few rows for id parsing and for the sort that selects a version.
    """
    versions = staged.groupBy(text_id, *attributes, "ingestion_date").agg(
        F.max("staging_raw_id").alias("staging_raw_id"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return with_valid_id(versions, text_id, natural_key)


def owner_members(staged: DataFrame) -> DataFrame:
    """Return the owners that have a valid id and a name."""
    return _named_members(staged, "owner_id", "owner_id_nk", "owner")


def status_members(staged: DataFrame) -> DataFrame:
    """Return the statuses that have a valid id and a name."""
    return _named_members(staged, "status_id", "status_id_nk", "status")


def product_members(staged: DataFrame) -> DataFrame:
    """Return product names, deduplicated by exact match. An empty list item becomes the product ``''``."""
    product_lines = explode_product_lines(staged, "ingestion_date")
    return product_lines.groupBy("product").agg(
        F.min("ingestion_date").alias("added_on")
    )


def organization_members(staged: DataFrame) -> DataFrame:
    """Return organizations with a valid id, using the latest attributes and maximum counts from their first date."""
    versions = attribute_versions(
        staged,
        "organization_id",
        "organization_id_nk",
        ORGANIZATION_ATTRIBUTES,
        won_deals=F.max(imputed_count("won_deals", "won_time")),
        lost_deals=F.max(imputed_count("lost_deals", "lost_reason")),
    )
    members = top_row_per_key(
        versions.withColumnRenamed("ingestion_date", "added_on"),
        ["organization_id_nk"],
        [earliest_first_rank("added_on"), F.col("staging_raw_id")],
        [*ORGANIZATION_ATTRIBUTES, "added_on"],
        won_deals=_max_on_first_date(F.col("won_deals")),
        lost_deals=_max_on_first_date(F.col("lost_deals")),
    )
    return members.withColumns(
        {name: or_unknown(name) for name in ORGANIZATION_ATTRIBUTES}
    )


def calendar_members(staged: DataFrame, start: date = CALENDAR_START) -> DataFrame:
    """Return each day from ``start`` through the last staged date, added on the first staged date on or after it."""
    dates = staged.agg(F.sort_array(F.collect_set("ingestion_date")).alias("added_on"))
    intervals = dates.withColumn("previous", F.array_prepend("added_on", None))
    intervals = intervals.select(F.inline(F.arrays_zip("added_on", "previous")))
    new_days = day_range(
        F.greatest(F.date_add("previous", 1), F.lit(start)), F.col("added_on")
    )
    days = intervals.select(F.explode(new_days).alias("full_date"), "added_on")
    return days.withColumns(calendar_attributes("full_date"))


def _named_members(
    staged: DataFrame, text_id: str, natural_key: str, name_col: str
) -> DataFrame:
    versions = attribute_versions(
        staged.filter(F.col(name_col).isNotNull()), text_id, natural_key, [name_col]
    )
    rank = [earliest_first_rank("added_on"), F.col("staging_raw_id")]
    return top_row_per_key(
        versions.withColumnRenamed("ingestion_date", "added_on"),
        [natural_key],
        rank,
        [name_col, "added_on"],
    )


def _max_on_first_date(value: Column) -> Column:
    return F.max(F.struct(earliest_first_rank("added_on"), value.alias("value")))[
        "value"
    ]


OWNERS = Dimension(
    "dim_owners", "owner_id_sk_pk", "owner_id_nk", owner_members, "owner_id"
)
PRODUCTS = Dimension("dim_products", "product_sk_pk", "product", product_members)
ORGANIZATIONS = Dimension(
    "dim_organizations",
    "organization_id_sk_pk",
    "organization_id_nk",
    organization_members,
    "organization_id",
)
STATUSES = Dimension(
    "dim_deal_status", "status_id_sk_pk", "status_id_nk", status_members
)
CALENDAR = Dimension("dim_date", "date_sk_pk", "full_date", calendar_members)
DIMENSIONS = (OWNERS, PRODUCTS, ORGANIZATIONS, STATUSES, CALENDAR)


def build_dimensions(calendar_start: date) -> list[Dimension]:
    """Return the five dimensions, with the date dimension starting at ``calendar_start``."""
    calendar = replace(
        CALENDAR, members=partial(calendar_members, start=calendar_start)
    )
    return [
        calendar if dimension is CALENDAR else dimension for dimension in DIMENSIONS
    ]


def new_members(
    dimension: Dimension, staged: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return members missing from ``existing``, with consecutive surrogate keys ordered by date, then natural key."""
    key = dimension.natural_key
    text_id = dimension.text_id
    if text_id:
        ids = with_valid_id(staged.select(text_id).distinct(), text_id, key)
        members = build_new_records(
            staged, dimension.members, ids, existing, text_id, key
        )
    else:
        pruned_existing, members = prune_for_batch(
            existing, dimension.members(staged), {key: key}
        )
        members = filter_new_rows(members, pruned_existing, [key])
    return assign_surrogate_keys(
        members, ["added_on", key], existing, dimension.surrogate_key
    )


def load_dimension(store: Store, dimension: Dimension, staged: DataFrame) -> DataFrame:
    """Append and return the new members from any number of staged dates."""
    table = store.table(dimension.table)
    members = new_members(dimension, staged, table.read())
    return (
        table.no_rows()
        if members.isEmpty() and store.holds(dimension.table)
        else table.append(members)
    )
