"""Generate forecasts and publish them to the warehouse."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.forecasting.fitting import MODELS, Model, forecast_with_fallback
from dealhouse.forecasting.series import (
    aggregate_daily_totals,
    union_history_and_batch,
    pack_series,
)
from dealhouse.schemas import DATE, TABLES
from dealhouse.session import materialize
from dealhouse.sources.store import Store
from dealhouse.warehouse.views import with_grouping_key

logger = logging.getLogger(__name__)


def forecast_next_day(series: DataFrame, models: Sequence[Model] = MODELS) -> DataFrame:
    """Forecast one day ahead for each packed series with an ``ingestion_date``, dropping those where all models fail.

    The prediction is for ``ds``, the day after the last win, but is published for the day after the ingestion date.
    The dates differ when the latest wins predate the extract, so both are returned.
    """
    forecasts = forecast_with_fallback(series, 1, models).filter(
        F.isnotnull("yhat") & F.isnotnull("ingestion_date")
    )
    return (
        forecasts.withColumnsRenamed(
            {"yhat": "predicted_deal_value", "model": "prediction_model"}
        )
        .withColumn("predicted_won_time", F.date_add("ingestion_date", 1))
        .select(*TABLES["forecast_log"].names, "priority")
    )


def refresh_forecast(
    store: Store,
    ingestion_date: date | None,
    raw_batch: DataFrame | None = None,
    models: Sequence[Model] = MODELS,
    as_of: datetime | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Forecast won value for the day after ``ingestion_date`` from all facts and write it to the reserved fact row.

    Returns the forecast. If none is produced, the result is empty and the stored row is unchanged. Staged rows in
    ``raw_batch`` are unioned with the facts, which includes re-sent wins but double-counts those already loaded.
    ``facts`` defaults to the current fact table; pass it to use a previously read snapshot.
    """
    facts = store.read("fact_deals") if facts is None else facts
    deals = facts if raw_batch is None else union_history_and_batch(facts, raw_batch)
    series = pack_series(aggregate_daily_totals(deals)).withColumn(
        "ingestion_date", F.lit(ingestion_date).cast(DATE)
    )
    forecast = materialize(forecast_next_day(series, models))
    if forecast.isEmpty():
        logger.warning(
            "There is no forecast after %s; the stored one is kept.", ingestion_date
        )
    else:
        store.save_forecast(forecast, as_of)
    return forecast


def refresh_organization_forecasts(
    store: Store, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Overwrite ``organization_forecasts`` with each organization's forecast for the day after its last win."""
    keys = ["organization_sk"]
    series = pack_series(
        aggregate_daily_totals(
            with_grouping_key(store.read("fact_deals"), *keys), keys
        ),
        keys,
    )
    forecasts = forecast_with_fallback(series, 1, models).withColumn(
        "predicted_at", F.current_timestamp()
    )
    return store.table("organization_forecasts").replace(forecasts)
