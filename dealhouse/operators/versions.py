"""Deduplicate versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.dates import earliest_first_rank
from dealhouse.functions.deals import is_win
from dealhouse.schemas import EXTRACT_COLUMNS

WIN_COLUMNS = ("ingestion_date", "staging_raw_id", "deal_value", "won_time")


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[Column],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """For each key, return the ``columns`` of the row with the greatest ``rank_by``, plus any ``aggregates``.

    Ties are broken by the greatest ``columns``, compared in order with nulls lowest, so the result is deterministic.
    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    ranks = [expr.alias(f"_rank{index}") for index, expr in enumerate(rank_by)]
    top_row = F.max(F.struct(*ranks, *columns)).alias("_top")
    grouped = df.groupBy(*keys).agg(
        top_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, *(f"_top.{name}" for name in columns), *aggregates)


def version_input_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the staging columns needed to select a deal's version of ``columns``, in order of precedence.

    Ties on date and row number are broken by the extract columns in schema order. Columns after the last
    requested one cannot affect the result, so they do not need to be read or shuffled.
    """
    tiebreakers = EXTRACT_COLUMNS[1 : max(map(EXTRACT_COLUMNS.index, columns)) + 1]
    return ("deal_id", "ingestion_date", "staging_raw_id", *tiebreakers)


def first_versions(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each deal as an insert-only load records it: the last row of its earliest ingestion date."""
    return _select_deal_versions(
        staged, ["deal_id"], [earliest_first_rank("ingestion_date")], columns
    )


def latest_versions(
    staged: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the current version of each deal: the last row of its latest ingestion date."""
    return _select_deal_versions(staged, ["deal_id"], [], columns, **aggregates)


def daily_versions(
    staged: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per deal and ingestion date."""
    return _select_deal_versions(
        staged, ["deal_id", "ingestion_date"], [], columns, **aggregates
    )


def first_wins(staged: DataFrame) -> DataFrame:
    """Return each deal's first reported win: its last winning row on the earliest ingestion date with a win."""
    wins = staged.filter(F.col("deal_id").isNotNull() & is_win())
    return top_row_per_key(
        wins, ["deal_id"], [earliest_first_rank("ingestion_date")], WIN_COLUMNS
    )


def _select_deal_versions(
    staged: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[Column],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    value_columns = [
        name for name in version_input_columns(columns) if name not in keys
    ]
    deduplicated = top_row_per_key(
        staged.filter(F.col("deal_id").isNotNull()),
        keys,
        rank_by,
        value_columns,
        **aggregates,
    )
    return deduplicated.select(
        "deal_id", *columns, "staging_raw_id", "ingestion_date", *aggregates
    )
