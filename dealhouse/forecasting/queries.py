"""Time series and forecast queries over the tables in ``data_dir``. Queries that write use a working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.forecasting import (
    evaluation,
    fitting,
    hierarchy,
    inspection,
    pooled,
    publishing,
    series,
    win_chance,
)
from dealhouse.schemas import FORECAST_KEY
from dealhouse.sources.store import Store, read_tables
from dealhouse.warehouse.views import (
    with_grouping_key,
    allocate_product_shares,
    with_organization,
)

_REGION = ["region"]
_INDUSTRY = ["industry"]
_OWNER = ["owner_id_fk"]


def _read_deals_with_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_organization(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def _read_deals_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_grouping_key(Store(spark, data_dir).read("fact_deals"), *_OWNER)


def _build_packed_series(deals: DataFrame, keys: list[str]) -> DataFrame:
    return series.pack_series(series.aggregate_daily_totals(deals, keys), keys)


def _forecast_next_week(
    deals: DataFrame, keys: list[str], model: fitting.Model
) -> DataFrame:
    forecasts = fitting.forecast_with_fallback(
        _build_packed_series(deals, keys), 7, [model]
    )
    return forecasts.select(*keys, "ds", F.isnull("yhat").alias("failed"), "yhat")


def won_deals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all won deals, regardless of value, sorted by win date."""
    return series.get_sorted_won_deals(Store(spark, data_dir).read("fact_deals"))


def daily_won_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily won value series used to train the next-day forecast."""
    return series.fill_missing_days(
        series.aggregate_daily_totals(Store(spark, data_dir).read("fact_deals"))
    ).drop("wins")


def staged_won_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily won value directly from staging, deduplicating deals as the warehouse load does."""
    return series.build_staged_series(Store(spark, data_dir).staged()).drop("wins")


def daily_series_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series of the facts plus the latest staged date's raw rows, broken down by source."""
    store = Store(spark, data_dir)
    return series.build_series_by_source(
        store.read("fact_deals"), store.staged(store.latest_staged_date())
    )


def segment_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gap-filled daily series per (region, industry) pair."""
    keys = _REGION + _INDUSTRY
    return series.fill_missing_days(
        series.aggregate_daily_totals(
            _read_deals_with_organizations(spark, data_dir), keys
        ),
        keys,
    )


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each organization's series and count the models it has enough history for."""
    return evaluation.summarize_organization_readiness(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, total, number of days with wins and longest gap of each region's series."""
    return series.describe_series(
        series.aggregate_daily_totals(
            _read_deals_with_organizations(spark, data_dir), _REGION
        ),
        _REGION,
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree model's feature rows per region, covering the training period and the next week."""
    return series.build_feature_rows(
        series.aggregate_daily_totals(
            _read_deals_with_organizations(spark, data_dir), _REGION
        ),
        _REGION,
        7,
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the day after the latest staged date and store the value in the reserved fact row."""
    store = Store(spark, data_dir).working_copy("next-day-forecast")
    return publishing.refresh_forecast(store, store.latest_staged_date()).select(
        F.lit(FORECAST_KEY).cast("long").alias("deal_id_sk_pk"),
        "series_days",
        "series_total",
        "ds",
        "predicted_won_time",
        "priority",
        "predicted_deal_value",
    )


def next_day_forecast_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the facts plus the latest staged date's raw rows and store the result in the reserved row."""
    store = Store(spark, data_dir).working_copy("next-day-forecast")
    latest_date = store.latest_staged_date()
    return publishing.refresh_forecast(
        store, latest_date, raw_batch=store.staged(latest_date, latest_date)
    )


def select_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day's total won value with all three models and flag the one selected for publishing."""
    forecasts = fitting.forecast_with_each_model(
        _build_packed_series(Store(spark, data_dir).read("fact_deals"), [])
    )
    return fitting.mark_selected(forecasts).select(
        "priority", "model", "ds", "yhat", "error", "selected"
    )


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week per region using trend plus weekly and yearly seasonality."""
    return _forecast_next_week(
        _read_deals_with_organizations(spark, data_dir), _REGION, fitting.ADDITIVE
    )


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week per industry using exponential smoothing with trend and weekly seasonality."""
    return _forecast_next_week(
        _read_deals_with_organizations(spark, data_dir), _INDUSTRY, fitting.HOLT_WINTERS
    )


def forecast_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted values and a next-day forecast per region from boosted trees on calendar features."""
    return inspection.predict_with_trees(
        _build_packed_series(_read_deals_with_organizations(spark, data_dir), _REGION),
        _REGION,
    )


def forecast_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day per owner with all three models, reporting the error for any that fail."""
    forecasts = fitting.forecast_with_each_model(
        _build_packed_series(_read_deals_by_owner(spark, data_dir), _OWNER)
    )
    return forecasts.select(
        *_OWNER,
        "priority",
        "series_days",
        "ds",
        F.isnull("yhat").alias("failed"),
        "yhat",
        "error"
    )


def organization_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each organization's next-day forecast, using the first model that succeeds."""
    store = Store(spark, data_dir).working_copy("organization-forecasts")
    return publishing.refresh_organization_forecasts(store).drop(
        "model", "predicted_at"
    )


def product_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day per product, allocating each deal's value evenly across its products."""
    keys = ["product_id_fk"]
    shares = allocate_product_shares(
        *read_tables(spark, data_dir, "fact_deals", "bridge_deal_product")
    )
    forecasts = fitting.forecast_with_fallback(
        series.pack_series(series.aggregate_daily_totals(shares, keys, "share"), keys)
    )
    return forecasts.select(
        *keys, "series_days", "series_total", "ds", "priority", "yhat"
    )


def holt_winters_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's best smoothing parameters from a small fixed grid, and the resulting forecast."""
    return inspection.tune_smoothing(
        _build_packed_series(_read_deals_by_owner(spark, data_dir), _OWNER), _OWNER
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all three models on each region's last four weeks, refitting before each week."""
    return evaluation.backtest(
        _build_packed_series(_read_deals_with_organizations(spark, data_dir), _REGION),
        _REGION,
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's backtest error metrics and rank per region."""
    return evaluation.score_backtest(forecast_backtest(spark, data_dir), _REGION)


def select_model_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day per industry using the model with the lowest error over its last four weeks."""
    return evaluation.forecast_with_best_model(
        _build_packed_series(
            _read_deals_with_organizations(spark, data_dir), _INDUSTRY
        ),
        _INDUSTRY,
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 80% prediction intervals for each region's last eight weeks, flagging days that fall outside them."""
    return evaluation.predict_holdout_intervals(
        _build_packed_series(_read_deals_with_organizations(spark, data_dir), _REGION),
        _REGION,
    )


def series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's daily won value into trend, weekly seasonality, yearly seasonality and residual."""
    return inspection.decompose(
        _build_packed_series(_read_deals_with_organizations(spark, data_dir), _REGION),
        _REGION,
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's trend changepoints and their slope changes."""
    return inspection.slope_changes(
        _build_packed_series(_read_deals_with_organizations(spark, data_dir), _REGION),
        _REGION,
    )


def pooled_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last four weeks per owner with one tree model trained on all owners' earlier history."""
    forecasts = pooled.forecast_pooled_holdout(
        _read_deals_by_owner(spark, data_dir), _OWNER
    )
    return forecasts.withColumnRenamed("series_mean", "owner_mean")


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's won value, reconciled across the total, region and industry-within-region levels."""
    return hierarchy.reconcile(_read_deals_with_organizations(spark, data_dir))


def deal_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every deal's win probability, which can be used to weight open deals."""
    return win_chance.predict_win_probabilities(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )


def weighted_open_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected value of each owner's open deals, using a model trained on all closed deals."""
    return win_chance.compute_expected_open_value(
        *read_tables(spark, data_dir, "fact_deals", "dim_organizations")
    )
