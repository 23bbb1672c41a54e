"""Daily pipeline: stage one date's workbooks, load the star schema and store the next day's forecast."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.forecasting.publishing import refresh_forecast
from dealhouse.ingest.workbooks import (
    INVALID_FILE_STATUSES,
    SKIPPED_FILE_STATUSES,
    IngestionResult,
    decode_files,
    stage_lines,
    get_file_statuses,
)
from dealhouse.session import run_concurrently
from dealhouse.sources.deliveries import DeliveryFolder
from dealhouse.sources.store import Store
from dealhouse.warehouse.star import LoadResult, finish_load, load_dimensions_and_facts


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run. ``reserved_row`` is the forecast's fact row at the end of the run.

    ``load``, ``forecast`` and ``reserved_row`` are None if the date's files produced no rows.
    """

    day: date
    upload: IngestionResult
    load: LoadResult | None = None
    forecast: DataFrame | None = None
    reserved_row: DataFrame | None = None


class UnusableDeliveryError(Exception):
    """Raised when a date's workbooks produce no rows because they are corrupt or contain invalid numbers."""


def parse_day(text: str) -> date:
    """Parse a date in strict YYYY-MM-DD format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"Expected a date as YYYY-MM-DD, not {text!r}")
    return date.fromisoformat(text)


def run_day(
    store: Store,
    folder: DeliveryFolder,
    day: date | str,
    include_raw_batch: bool = False,
    time_formats: Sequence[str] = (),
) -> DailyRun:
    """Run the pipeline for one date; raises ``FileNotFoundError`` before any write if the date has no workbook.

    If no workbook produces rows and at least one is invalid, raises ``UnusableDeliveryError``, also before any write.
    A date can be rerun, for example after an interruption or a late-arriving file. Its rows are appended to the staging
    log again, but no warehouse rows are duplicated. See ``refresh_forecast`` for ``include_raw_batch``.
    """
    day = parse_day(day) if isinstance(day, str) else day
    (run,) = run_days(
        store, folder, [day], include_raw_batch, time_formats, refuse_unusable=True
    )
    return run


def run_days(
    store: Store,
    folder: DeliveryFolder,
    days: Sequence[date],
    include_raw_batch: bool = False,
    time_formats: Sequence[str] = (),
    refuse_unusable: bool = False,
) -> list[DailyRun]:
    """Process several dates with the same result as running them sequentially. Dates without rows are skipped.

    The folder is listed once. The three steps write to different tables, so they are pipelined: while one date's
    dimensions and facts load, the next date is staged and the previous date's links and forecast are written. With
    ``refuse_unusable``, a date with rows only in invalid files raises ``UnusableDeliveryError`` and is not staged.
    """

    def stage(day: date, files: DataFrame) -> Callable:
        lines = decode_files(files, time_formats)
        if refuse_unusable:
            _validate_delivery(day, lines)
        return partial(load, day, stage_lines(store, lines))

    def load(day: date, ingestion: IngestionResult) -> Callable:
        if ingestion.staged.isEmpty():
            return partial(DailyRun, day, ingestion)
        staged = store.staged(day, day)
        added = load_dimensions_and_facts(store, staged)
        return partial(
            finalize, day, ingestion, staged, added, store.table("fact_deals").read()
        )

    def finalize(
        day: date,
        ingestion: IngestionResult,
        staged: DataFrame,
        added: dict[str, DataFrame],
        facts: DataFrame,
    ) -> DailyRun:
        load_result = finish_load(store, staged, added)
        forecast = refresh_forecast(
            store, day, ingestion.staged if include_raw_batch else None, facts=facts
        )
        return DailyRun(day, ingestion, load_result, forecast, store.reserved_row())

    # Each entry in ``runs`` holds the callable for that date's next step until the last step returns its DailyRun.
    folder = folder.as_it_is_now()
    runs = [partial(stage, day, folder.read(day)) for day in days]
    for cycle in range(len(runs) + 2 if runs else 0):
        ready_steps = {
            index: runs[index]
            for index in range(max(cycle - 2, 0), min(cycle + 1, len(runs)))
        }
        for index, result in run_concurrently(store.spark, ready_steps).items():
            runs[index] = result
    return runs


def _validate_delivery(day: date, lines: DataFrame) -> None:
    example = F.min(F.concat_ws(": ", "file_path", "detail")).alias("example")
    status_counts = sorted(
        get_file_statuses(lines)
        .groupBy("verdict")
        .agg(F.count("*").alias("files"), example)
        .collect()
    )
    invalid_counts = [
        row for row in status_counts if row.verdict in INVALID_FILE_STATUSES
    ]
    if invalid_counts and all(
        row.verdict in SKIPPED_FILE_STATUSES for row in status_counts
    ):
        reasons = "; ".join(
            f"{row.files} {row.verdict}, such as {row.example}"
            for row in invalid_counts
        )
        raise UnusableDeliveryError(f"No workbook of {day} could be loaded: {reasons}")
