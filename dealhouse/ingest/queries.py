"""Ingestion jobs over the tables in ``data_dir``. Jobs that write use a working copy."""

from pyspark.sql import DataFrame, SparkSession

from dealhouse.ingest import cells, staging, workbooks
from dealhouse.operators.sizing import spread
from dealhouse.schemas import STAGING_COLUMNS
from dealhouse.sources.deliveries import new_delivery_folder, restore_files
from dealhouse.sources.store import Store

EXTRA_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "MM/dd/yyyy HH:mm", "dd/MM/yyyy", "yyyy-MM")
"""Additional timestamp formats used by some desks: without seconds, day first, or year and month only."""


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived workbooks to a folder, stage the valid ones and return the appended rows."""
    store = Store(spark, data_dir).working_copy("ingest-workbooks")
    folder = restore_files(store.read("deal_workbooks"), new_delivery_folder(spark))
    return workbooks.stage_files(store, folder.read()).staged.select(
        "file_path", *STAGING_COLUMNS
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name, readability, numeric values and columns of each archived file before loading."""
    files_df = spread(Store(spark, data_dir).read("deal_workbooks"), "file_path")
    return workbooks.validate_files(files_df).drop("detail")


def missing_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's dates with no workbook, along with the preceding delivery date."""
    return workbooks.find_missing_deliveries(
        Store(spark, data_dir).read("deal_workbooks")
    )


def stage_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and stage already decoded rows, quarantine invalid ones and return the staged rows."""
    store = Store(spark, data_dir).working_copy("stage-rows")
    return cells.stage_rows(store, store.read("extract_rows")).select(
        "file_path", *STAGING_COLUMNS
    )


def extract_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List decoded cells with an invalid number, timestamp or ID so that the sender can correct them."""
    return cells.find_cell_errors(Store(spark, data_dir).read("extract_rows"))


def recover_extract_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse extract timestamps with additional formats and show which ones the default formats cannot parse."""
    return cells.parse_time_columns(
        Store(spark, data_dir).read("extract_rows"), EXTRA_TIME_FORMATS
    )


def latest_row_per_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging to the latest row per deal and ingestion date."""
    return staging.deduplicate_batches(Store(spark, data_dir).staged())


def deal_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the staged product lists into one row per product."""
    return staging.explode_product_lines(
        Store(spark, data_dir).staged(), "ingestion_date", "staging_raw_id", "deal_id"
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column per ingestion date to detect data quality issues before loading."""
    return staging.profile_columns(Store(spark, data_dir).staged())


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove staging duplicates caused by repeated uploads and return the row counts before and after."""
    return staging.remove_copies(Store(spark, data_dir).working_copy("compact-staging"))
