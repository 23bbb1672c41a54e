"""Streaming refresh of the next-day forecast after each ingestion date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealhouse.forecasting.publishing import forecast_next_day
from dealhouse.forecasting.series import aggregate_daily_totals, pack_series
from dealhouse.operators.joins import prune_by_keys, filter_new_rows
from dealhouse.operators.versions import first_versions, version_input_columns
from dealhouse.session import materialize
from dealhouse.sources.store import Store
from dealhouse.sources.table import Table
from dealhouse.streaming.ledgers import (
    compact_if_due,
    read_entries_for_batch,
    is_compaction_due,
    append_entries,
    overwrite_ledger,
)
from dealhouse.streaming.sinks import staged_rows, start_stream

_OUTCOME_COLUMNS = ("deal_value", "won_time")
FORECAST_INPUT_COLUMNS = version_input_columns(_OUTCOME_COLUMNS)


def start_forecast_refresh(
    store: Store, staging: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that logs a forecast per date to ``forecast_log`` and saves the latest to the reserved fact row.

    Dates are expected in ascending order. A date split across micro-batches is logged once per batch. The stream
    snapshots the fact table on its first batch and then tracks new deals itself, so it does not depend on the
    progress of the star load. The snapshot is rebuilt whenever an upsert or repair overwrites the fact table.
    """
    stream_df = staged_rows(store, "forecast_refresh", staging, FORECAST_INPUT_COLUMNS)
    return start_stream(store, "forecast_refresh", stream_df, forecast_dates, interval)


def forecast_dates(store: Store, staged: DataFrame, token: str) -> None:
    """Record a batch's new deals, then compute a forecast as of each of its ingestion dates in parallel."""
    _rebuild_if_stale(store)
    inputs = store.table("forecast_inputs")
    totals = store.table("forecast_totals")
    deals = materialize(
        first_versions(staged, _OUTCOME_COLUMNS).withColumnRenamed(
            "ingestion_date", "added_on"
        )
    )
    existing = prune_by_keys(
        read_entries_for_batch(inputs, deals), deals.select("deal_id")
    )
    totals.append(
        aggregate_daily_totals(
            append_entries(
                inputs, filter_new_rows(deals, existing, ["deal_id"]), token
            ),
            ["added_on"],
        ),
        token,
    )

    series = pack_series(totals_as_of(totals.read(), staged), ["ingestion_date"])
    forecasts = store.table("forecast_log").append(forecast_next_day(series), token)
    if not forecasts.isEmpty():
        store.save_forecast(forecasts.orderBy(F.desc("ingestion_date")).limit(1))
    compact_if_due(inputs, inputs.read)
    if is_compaction_due(totals):
        totals.replace(
            totals.read().groupBy("added_on", "ds").agg(F.sum("total").alias("total"))
        )


def totals_as_of(daily_deltas: DataFrame, staged: DataFrame) -> DataFrame:
    """Accumulate ``daily_deltas`` into point-in-time daily totals for each ingestion date in ``staged``.

    Each running total is valid until that day's next delta, and is exploded to the dates in that interval.
    """
    window = Window.partitionBy("ds").orderBy("added_on")
    running_totals = daily_deltas.withColumns(
        {
            "total": F.sum("total").over(window),
            "until": F.lead("added_on").over(window),
            "dates": staged.agg(F.collect_set("ingestion_date")).scalar(),
        }
    )
    effective_dates = F.filter(
        "dates",
        lambda day: (F.isnull("added_on") | (day >= F.col("added_on")))
        & (F.isnull("until") | (day < F.col("until"))),
    )
    return running_totals.select(
        F.explode(effective_dates).alias("ingestion_date"), "ds", "total"
    )


def _rebuild_if_stale(store: Store) -> None:
    """Rebuild the forecast inputs and daily totals if they are missing or predate the last fact table overwrite."""
    overwrite_numbers = (
        write.number
        for write in store.table("fact_deals").writes()
        if write.mode == "replace"
    )
    token = f"facts-{max(overwrite_numbers, default=0)}"
    inputs = store.table("forecast_inputs")
    rebuild_marker = store.table("forecast_origin")
    if any(write.token == token for write in rebuild_marker.writes()):
        return
    facts = (
        store.read("fact_deals")
        .withColumnRenamed("deal_id_nk", "deal_id")
        .select(*inputs.schema.names)
    )
    pending_deals = filter_new_rows(
        inputs.read().dropna(subset="deal_id"), facts, ["deal_id"]
    )
    history = overwrite_ledger(inputs, facts.unionByName(pending_deals))
    store.table("forecast_totals").replace(
        aggregate_daily_totals(history, ["added_on"])
    )
    rebuild_marker.replace(history.agg(F.count("*").alias("deals")), token)
