"""Backfill the warehouse from a delivery directory tree, loading each folder up to its first failure.

The load is insert-only, so a folder's dates must be loaded in order. A folder therefore stops at its first missing or
invalid workbook, and its later dates are held until that workbook is delivered. Other folders are unaffected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.dates import day_range
from dealhouse.functions.parsing import extract_date, parent_folder
from dealhouse.ingest.staging import repartition_for_write
from dealhouse.ingest.workbooks import (
    INVALID_FILE_STATUSES,
    data_rows,
    decode_files,
    get_file_statuses,
)
from dealhouse.session import materialize
from dealhouse.sources.deliveries import DeliveryFolder
from dealhouse.sources.store import Store
from dealhouse.warehouse.star import load_staged_rows

FAILURE_OUTCOMES = ("missing", *INVALID_FILE_STATUSES)
_FOLDER_DAY_KEYS = ["folder", "ingestion_date"]


def backfill(
    store: Store, deliveries: DeliveryFolder, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Stage and load every folder up to its first failure, and return the updated ``backfill_log``.

    The log has one row per folder and day from the tree's first delivered date to its last. ``outcome`` is
    ``loaded``, one of ``FAILURE_OUTCOMES``, or ``held`` if blocked by an earlier failure. ``staged_rows`` counts a
    loaded file's rows, and ``new_deals`` counts its deals that were added to the fact table on its date.

    Days logged as loaded are skipped, so the next run resumes each folder where it failed. The log is
    written last, and no file is staged twice, so an interrupted run is safe to retry. A warehouse tracks only one
    delivery tree.
    """
    log = store.table("backfill_log")
    completed = log.read().filter(_is_loaded())
    listing = deliveries.as_it_is_now().listing
    pending = materialize(
        _expected_days(listing).join(completed, _FOLDER_DAY_KEYS, "left_anti")
    )
    lines = decode_files(
        deliveries.load(_files_before_first_gap(pending)), time_formats
    )
    outcomes = materialize(_assign_outcomes(pending, get_file_statuses(lines)))

    files_to_load = outcomes.filter(_is_loaded() & (F.col("staged_rows") > 0))
    if dates := files_to_load.agg(F.collect_set("ingestion_date")).first()[0]:
        staged = _stage_missing_files(
            store, data_rows(lines), files_to_load, F.col("ingestion_date").isin(dates)
        )
        load_staged_rows(store, staged)
        added_facts = store.read("fact_deals").filter(F.col("added_on").isin(dates))
        outcomes = outcomes.drop("new_deals").join(
            _new_deals_per_file(staged, added_facts), "file_path", "left"
        )
    return log.replace(
        completed.unionByName(
            outcomes.fillna(0, ["new_deals"]).select(*completed.columns)
        )
    )


def failed_days(log: DataFrame) -> DataFrame:
    """Return the ``backfill_log`` row for the failed day of each blocked folder."""
    return log.filter(F.col("outcome").isin(*FAILURE_OUTCOMES))


def _is_loaded() -> Column:
    return F.col("outcome") == "loaded"


def _first_day_when(condition: Column) -> Column:
    """Return the folder's first day that meets ``condition``, or null. The window has one row per calendar day."""
    return F.min(F.when(condition, F.col("ingestion_date"))).over(
        Window.partitionBy("folder")
    )


def _expected_days(listing: DataFrame) -> DataFrame:
    """Return one row per folder and expected day, joined to the delivered file if there is one."""
    files = listing.withColumns(
        {
            "folder": parent_folder("file_path"),
            "ingestion_date": extract_date("file_path"),
        }
    )
    first_day, last_day = (
        files.agg(agg_func("ingestion_date")).scalar() for agg_func in (F.min, F.max)
    )
    folders = (
        files.select("folder")
        .distinct()
        .withColumn("days", day_range(first_day, last_day))
    )
    return folders.select("folder", F.explode("days").alias("ingestion_date")).join(
        files, _FOLDER_DAY_KEYS, "left"
    )


def _files_before_first_gap(days: DataFrame) -> DataFrame:
    """Return the files before each folder's first missing day. Later files are held regardless of their contents."""
    days = days.withColumn("gap", _first_day_when(F.isnull("file_path")))
    return days.filter(F.isnull("gap") | (F.col("ingestion_date") < F.col("gap")))


def _assign_outcomes(days: DataFrame, statuses: DataFrame) -> DataFrame:
    failure = F.when(F.isnull("file_path"), "missing").when(
        F.col("verdict").isin(*INVALID_FILE_STATUSES), F.col("verdict")
    )
    held = F.when(
        F.col("ingestion_date") > _first_day_when(failure.isNotNull()), "held"
    )
    status_columns = ("ingestion_date", "verdict", "data_rows")
    return (
        days.join(
            statuses.select(
                parent_folder("file_path").alias("folder"), *status_columns
            ),
            _FOLDER_DAY_KEYS,
            "left",
        )
        .withColumn("outcome", F.coalesce(held, failure, F.lit("loaded")))
        .select(
            *_FOLDER_DAY_KEYS,
            "file_path",
            "outcome",
            F.when(_is_loaded(), F.col("data_rows")).otherwise(0).alias("staged_rows"),
            F.lit(0).alias("new_deals"),
        )
    )


def _stage_missing_files(
    store: Store, df: DataFrame, files: DataFrame, date_filter: Column
) -> DataFrame:
    """Append the rows of ``df`` for any ``files`` not yet staged, and return the staged rows of all ``files``."""
    staging = store.table("staging_deals")
    existing = materialize(
        staging.read().filter(date_filter).join(files, "file_path", "semi")
    )
    new_rows = df.join(
        files.join(existing.select("file_path").distinct(), "file_path", "left_anti"),
        "file_path",
        "semi",
    )
    return staging.append(repartition_for_write(new_rows)).unionByName(existing)


def _new_deals_per_file(staged: DataFrame, facts: DataFrame) -> DataFrame:
    new_deals = facts.select(
        F.col("deal_id_nk").alias("deal_id"), F.col("added_on").alias("ingestion_date")
    )
    file_deals = staged.select("file_path", *new_deals.columns).distinct()
    return (
        file_deals.join(new_deals, new_deals.columns, "semi")
        .groupBy("file_path")
        .agg(F.count("*").alias("new_deals"))
    )
