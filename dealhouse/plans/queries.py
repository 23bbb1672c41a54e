"""Run end-to-end pipelines on working copies of the tables in ``data_dir`` and report the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.forecasting.publishing import refresh_forecast
from dealhouse.functions.deals import money_total
from dealhouse.functions.parsing import extract_date
from dealhouse.operators.joins import union_all
from dealhouse.plans.backfill import backfill
from dealhouse.plans.daily import DailyRun, run_days
from dealhouse.plans.publication import describe_facts, publish_star, read_publication
from dealhouse.schemas import WAREHOUSE_TABLES
from dealhouse.sources.deliveries import new_delivery_folder, restore_files
from dealhouse.sources.store import Store
from dealhouse.warehouse import star

_FORECAST_COLUMNS = ("predicted_won_time", "predicted_deal_value")
_REPORT_SCHEMA = (
    "ingestion_date date, table_name string, series_total decimal(28,2), "
    "predicted_won_time date, predicted_deal_value double"
)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for each archived workbook date, and report the added row counts and the forecast."""
    archive = Store(spark, data_dir).read("deal_workbooks")
    store = Store(spark, data_dir).working_copy("daily-run", inherited=WAREHOUSE_TABLES)
    folder = restore_files(archive, new_delivery_folder(spark))
    runs = run_days(
        store,
        folder,
        sorted(archive.agg(F.collect_set(extract_date("file_path"))).first()[0]),
    )
    empty_report = spark.range(0).select(
        F.inline(F.lit(None).cast(f"array<struct<{_REPORT_SCHEMA}>>"))
    )
    return (
        union_all(
            [empty_report, *(_build_report_rows(run) for run in runs if run.load)]
        )
        .groupBy("ingestion_date")
        .agg(
            *(
                F.count_if(F.col("table_name") == name).alias(column)
                for name, column in star.GROWTH_COLUMNS.items()
            ),
            money_total(F.col("series_total")).alias("won_value"),
            *(F.max(name).alias(name) for name in _FORECAST_COLUMNS),
        )
    )


def _build_report_rows(run: DailyRun) -> DataFrame:
    """Union the table name of each written row, the forecast's input series total and the stored forecast."""
    written = {"staging_deals": run.upload.staged, **run.load.added}
    labeled_dfs = [
        df.select(F.lit(name).alias("table_name")) for name, df in written.items()
    ]
    parts = [
        *labeled_dfs,
        run.forecast.select("series_total"),
        run.reserved_row.select(*_FORECAST_COLUMNS),
    ]
    return union_all(parts).withColumn("ingestion_date", F.lit(run.day))


def backfill_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived folder up to its first missing or invalid workbook, and return the backfill log."""
    source = Store(spark, data_dir)
    store = source.working_copy("backfill", inherited=WAREHOUSE_TABLES)
    return backfill(
        store, restore_files(source.read("deal_workbooks"), new_delivery_folder(spark))
    )


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day, publish the star schema as plain Parquet, and report on the published facts."""
    store = Store(spark, data_dir).working_copy("publish")
    refresh_forecast(store, store.latest_staged_date())
    publish_star(store, store.path("publication"))
    return describe_facts(read_publication(spark, store.path("publication")))


def replay_staged_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the full log twice and return row counts per table. Only staging grows on the second pass."""
    source = Store(spark, data_dir)
    store = source.working_copy("replay", inherited=WAREHOUSE_TABLES)
    staging = store.table("staging_deals")
    snapshots = {"rows_before": {"staging_deals": staging.read(), **store.read_star()}}
    for snapshot_name in ("rows_after_first", "rows_after_second"):
        staging.append(source.staged())
        staged = staging.read()
        star.load_staged_rows(store, staged)
        snapshots[snapshot_name] = {"staging_deals": staged, **store.read_star()}
    labeled_dfs = [
        df.select(F.lit(name).alias("table_name"), F.lit(snapshot_name).alias("moment"))
        for snapshot_name, tables in snapshots.items()
        for name, df in tables.items()
    ]
    table_names = F.lit(list(snapshots["rows_before"]))
    table_names_df = spark.range(0, 1, numPartitions=1).select(
        F.explode(table_names).alias("table_name")
    )
    counts = [
        F.count_if(F.col("moment") == snapshot_name).alias(snapshot_name)
        for snapshot_name in snapshots
    ]
    return union_all([table_names_df, *labeled_dfs]).groupBy("table_name").agg(*counts)


def resume_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the first date's links are written, rerun the load, and count added rows per date."""
    source = Store(spark, data_dir)
    interrupted = source.working_copy("resume")
    first_day = source.staged().agg(F.min("ingestion_date")).first()[0]
    star.load_dimensions_and_facts(
        interrupted, interrupted.staged(first_day, first_day)
    )

    restarted = Store(spark, interrupted.root, parent=source)
    star.load_dates(restarted)
    return star.count_added_rows_by_date(restarted).drop("staged_rows")
