"""Monitoring tables updated incrementally from the staging stream, regardless of arrival order.

Wins can be reported years late, so these streams use no watermark and never drop late data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealhouse.functions.dates import earliest_first_rank
from dealhouse.functions.parsing import parse_whole
from dealhouse.functions.text import or_unknown
from dealhouse.operators.versions import (
    WIN_COLUMNS,
    first_wins,
    latest_versions,
    top_row_per_key,
    version_input_columns,
)
from dealhouse.schemas import DATE
from dealhouse.session import materialize
from dealhouse.sources.store import Store
from dealhouse.sources.table import Table
from dealhouse.streaming.ledgers import (
    split_base_and_changes,
    compact_if_due,
    read_entries_for_batch,
    append_entries,
)
from dealhouse.streaming.sinks import add_to_totals, staged_rows, start_stream

STATE_COLUMNS = ("status", "deal_value", "won_time", "lost_reason")

# The staging columns that each stream reads.
STATE_INPUT_COLUMNS = version_input_columns(STATE_COLUMNS)
WIN_INPUT_COLUMNS = ("deal_id", *WIN_COLUMNS)
ACTIVITY_INPUT_COLUMNS = ("organization_id", "won_time", "ingestion_date")

PERIOD_DAYS = 7


def start_deal_states(
    store: Store, staging: Table, interval: str | None = None
) -> StreamingQuery:
    """Stream each deal's latest version to ``deal_states``. Read the result with ``current_deal_states``."""
    states = latest_versions(
        staged_rows(store, "deal_states", staging, STATE_INPUT_COLUMNS),
        STATE_COLUMNS,
        first_seen=F.min("ingestion_date"),
        rows_seen=F.count("*"),
    ).withColumnRenamed("ingestion_date", "last_seen")
    return start_stream(
        store, "deal_states", states, upsert_deal_states, interval, output_mode="update"
    )


def upsert_deal_states(store: Store, updates: DataFrame, token: str) -> None:
    """Append the updated deal states, periodically compacting the table to remove superseded ones."""
    table = store.table("deal_states")
    if any(write.token == token for write in table.writes()):
        # Force evaluation: Spark commits a retried batch to the state store only if it is recomputed.
        updates.write.format("noop").mode("append").save()
    table.append(updates, token)
    compact_if_due(table, lambda: current_deal_states(store))


def current_deal_states(store: Store) -> DataFrame:
    """Return the latest state of each deal, which is the one with the highest ``rows_seen``.

    Only changes since the last compaction are sorted; unchanged deals are passed through.
    """
    base, changes = split_base_and_changes(store.table("deal_states"))
    if changes is None:
        return base
    latest_states = top_row_per_key(
        changes, ["deal_id"], [F.col("rows_seen")], changes.drop("deal_id").columns
    )
    return base.join(changes, "deal_id", "anti").unionByName(latest_states)


def start_daily_won_value(
    store: Store, staging: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``daily_won_value``, counting only each deal's first reported win."""
    stream_df = staged_rows(store, "daily_won_value", staging, WIN_INPUT_COLUMNS)
    return start_stream(store, "daily_won_value", stream_df, count_wins, interval)


def count_wins(store: Store, staged: DataFrame, token: str) -> None:
    """Add a batch's wins to the daily totals. An earlier report replaces the counted win, even across won dates."""
    ledger = store.table("counted_wins")
    candidate = F.struct(
        earliest_first_rank("ingestion_date").alias("age"), *WIN_COLUMNS
    )
    wins = materialize(first_wins(staged))
    existing_entries = read_entries_for_batch(ledger, wins).join(
        wins, "deal_id", "semi"
    )
    counted_wins = existing_entries.groupBy("deal_id").agg(
        F.max(candidate).alias("counted")
    )
    updates = wins.join(counted_wins, "deal_id", "left").filter(
        F.isnull("counted") | (candidate > F.col("counted"))
    )
    replaced_columns = {
        "replaced_value": F.col("counted.deal_value"),
        "replaced_won_time": F.col("counted.won_time"),
    }
    new_entries = append_entries(ledger, updates.withColumns(replaced_columns), token)

    additions = new_entries.select(F.col("won_time").cast(DATE), F.lit(1), "deal_value")
    retractions = new_entries.dropna(subset="replaced_value").select(
        F.col("replaced_won_time").cast(DATE), F.lit(-1), -F.col("replaced_value")
    )
    add_to_totals(
        store.table("daily_won_value"),
        additions.union(retractions).toDF("ds", "deals", "won_value"),
        ["ds"],
        token,
    )
    compact_if_due(ledger, lambda: first_wins(ledger.read()))


def start_region_activity(
    store: Store, staging: Table, interval: str | None = None
) -> StreamingQuery:
    """Stream staged, won and unmatched row counts per region and 7-day sliding window to ``region_activity``."""
    stream_df = staged_rows(store, "region_activity", staging, ACTIVITY_INPUT_COLUMNS)
    return start_stream(store, "region_activity", stream_df, count_activity, interval)


def count_activity(store: Store, staged: DataFrame, token: str) -> None:
    """Add a batch to the activity counts, pre-aggregating before the region join and the explode into windows."""
    regions = (
        store.read("dim_organizations")
        .groupBy("organization_id_nk")
        .agg(F.min_by("region", "organization_id_sk_pk").alias("region"))
    )
    daily_counts = (
        staged.groupBy(
            parse_whole("organization_id").alias("organization_id_nk"), "ingestion_date"
        )
        .agg(F.count("*").alias("staged_rows"), F.count("won_time").alias("won_rows"))
        .join(regions, "organization_id_nk", "left")
        .groupBy(or_unknown("region").alias("region"), "ingestion_date")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.sum("won_rows").alias("won_rows"),
            F.sum(F.when(F.isnull("region"), F.col("staged_rows")).otherwise(0)).alias(
                "unmatched_rows"
            ),
        )
    )
    period_starts = F.sequence(
        F.date_sub("ingestion_date", PERIOD_DAYS - 1), "ingestion_date"
    )
    period_counts = daily_counts.withColumn(
        "period_start", F.explode(period_starts)
    ).drop("ingestion_date")
    add_to_totals(
        store.table("region_activity"), period_counts, ["region", "period_start"], token
    )
