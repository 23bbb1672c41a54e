"""Queries that replay the full history in ``data_dir`` through a stream on a working copy and return the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.deals import money_total, win_value
from dealhouse.schemas import STAGING_COLUMNS, WAREHOUSE_TABLES
from dealhouse.sources.store import Store
from dealhouse.streaming import forecasts, loads, monitors, replay
from dealhouse.warehouse.star import get_deals_added_since


def _replay_into_store(
    spark: SparkSession,
    data_dir: str,
    start: replay.StreamStarter,
    columns: Sequence[str],
    newest_first: bool,
) -> Store:
    source = Store(spark, data_dir)
    store = source.working_copy("stream", inherited=WAREHOUSE_TABLES)
    replay.replay_staging(
        store, source.staged().select(*columns), start, newest_first=newest_first
    )
    return store


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived workbooks through the ingest stream and summarize the staged rows per file."""
    store = Store(spark, data_dir).working_copy("stream", inherited=["deal_workbooks"])
    replay.replay_deliveries(store, store.read("deal_workbooks"))
    return (
        store.staged()
        .groupBy("file_path", "ingestion_date")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("deal_id").alias("deals"),
            money_total(win_value()).alias("won_value"),
        )
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging into the star schema in date order and return the inserted deals."""
    store = _replay_into_store(
        spark, data_dir, loads.start_star_load, STAGING_COLUMNS, newest_first=False
    )
    deals = get_deals_added_since(
        Store(spark, data_dir).read("fact_deals"), store, "organization_id_nk"
    )
    return deals.select(
        "deal_id_nk",
        "deal_id_sk_pk",
        "deal_value",
        "won_time",
        "organization_id_nk",
        "product_links",
    )


def stream_daily_won_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging out of order (newer half first) and return the daily won value."""
    store = _replay_into_store(
        spark,
        data_dir,
        monitors.start_daily_won_value,
        monitors.WIN_INPUT_COLUMNS,
        newest_first=True,
    )
    return store.read("daily_won_value")


def stream_deal_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging out of order (newer half first) and return each deal's current state."""
    store = _replay_into_store(
        spark,
        data_dir,
        monitors.start_deal_states,
        monitors.STATE_INPUT_COLUMNS,
        newest_first=True,
    )
    return monitors.current_deal_states(store)


def stream_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows and failed organization lookups per region over 7-day sliding windows."""
    store = _replay_into_store(
        spark,
        data_dir,
        monitors.start_region_activity,
        monitors.ACTIVITY_INPUT_COLUMNS,
        newest_first=True,
    )
    return store.read("region_activity")


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging in date order and return the next-day forecast as of each ingestion date."""
    store = _replay_into_store(
        spark,
        data_dir,
        forecasts.start_forecast_refresh,
        forecasts.FORECAST_INPUT_COLUMNS,
        newest_first=False,
    )
    return store.read("forecast_log").drop("prediction_model")
