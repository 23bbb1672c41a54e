"""Decode, validate and stage workbooks in bulk.

Python only decodes each file into rows of strings. Spark parses the cells, validates the files and drops the rows
of invalid ones, so no task has to hold an entire worksheet in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.dates import day_range
from dealhouse.functions.parsing import extract_date, parent_folder
from dealhouse.ingest.cells import first_invalid_number_column, parse_typed_columns
from dealhouse.ingest.staging import repartition_for_write
from dealhouse.schemas import EXTRACT_COLUMNS, TIME_COLUMNS
from dealhouse.session import materialize
from dealhouse.sources.store import Store
from dealhouse.sources.xlsx import FirstWorksheet, number_text

INVALID_FILE_STATUSES = ("unreadable", "bad_number")
SKIPPED_FILE_STATUSES = ("bad_name", *INVALID_FILE_STATUSES, "empty")

_LINE_TYPES = {
    "file_path": "string",
    "staging_raw_id": "long",
    **dict.fromkeys(EXTRACT_COLUMNS, "string"),
    "missing_columns": "string",
    "error": "string",
}
_LINES_PER_BATCH = 4096


@dataclass(frozen=True)
class IngestionResult:
    """The output of an ingestion run: the staged rows, and the skipped files with their reasons."""

    staged: DataFrame
    skipped: DataFrame


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return the validation status of each ``(file_path, content)`` file without loading it."""
    return get_file_statuses(_decode_typed_lines(files_df))


def stage_files(
    store: Store,
    files_df: DataFrame,
    idempotency_key: str = "",
    time_formats: Sequence[str] = (),
) -> IngestionResult:
    """Append the rows of valid workbooks to staging and record the other files in ``skipped_files``.

    Each file is either fully loaded or skipped. If ``idempotency_key`` identifies the upload, a retry completes it
    without appending duplicates. ``time_formats`` are additional timestamp formats passed to ``parse_time``.
    """
    return stage_lines(store, decode_files(files_df, time_formats), idempotency_key)


def decode_files(files_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Decode and materialize ``(file_path, content)`` files for reuse by ``get_file_statuses`` and ``data_rows``."""
    return materialize(_decode_typed_lines(files_df, time_formats))


def data_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the typed data rows without the trailer records. Rows from invalid files are included."""
    return decoded_df.filter(F.col("staging_raw_id").isNotNull())


def stage_lines(
    store: Store, decoded_df: DataFrame, idempotency_key: str = ""
) -> IngestionResult:
    """Stage files that are already decoded. See ``stage_files``."""
    failed_df = (
        get_file_statuses(decoded_df)
        .filter(F.col("verdict").isin(*SKIPPED_FILE_STATUSES))
        .withColumnRenamed("verdict", "reason")
    )
    skipped_df = store.table("skipped_files").append(failed_df, idempotency_key)
    valid_df = data_rows(decoded_df).join(skipped_df, "file_path", "left_anti")
    return IngestionResult(
        store.table("staging_deals").append(
            repartition_for_write(valid_df), idempotency_key
        ),
        skipped_df,
    )


def find_missing_deliveries(files_df: DataFrame) -> DataFrame:
    """Find each folder's dates with no workbook, between the first and last delivery across all folders."""
    file_dates = files_df.select(
        parent_folder("file_path").alias("folder"),
        extract_date("file_path").alias("day"),
    )
    first_day = file_dates.agg(F.min("day")).scalar()
    last_day = file_dates.agg(F.max("day")).scalar()
    # Add a null sentinel date per folder. It sorts first and captures the gap before the folder's first delivery.
    deliveries = file_dates.select(
        "folder", F.explode(F.array("day", F.lit(None))).alias("last_delivered")
    ).distinct()
    next_delivery = F.lead("last_delivered").over(
        Window.partitionBy("folder").orderBy("last_delivered")
    )
    gaps = deliveries.withColumns(
        {
            "gap_start": F.coalesce(F.date_add("last_delivered", 1), first_day),
            "gap_end": F.coalesce(F.date_sub(next_delivery, 1), last_day),
        }
    )
    missing_date = F.explode(day_range(F.col("gap_start"), F.col("gap_end"))).alias(
        "missing_date"
    )
    return gaps.select("folder", missing_date, "last_delivered")


def _decode_typed_lines(
    files_df: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return one record per data row, plus a trailer record per file with its missing columns or error."""
    has_valid_name = extract_date("file_path").isNotNull()
    decoded_df = files_df.select(
        "file_path", F.when(has_valid_name, F.col("content")).alias("content")
    ).mapInArrow(
        _decode_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in _LINE_TYPES.items()),
    )
    return decoded_df.withColumns(
        {
            "ingestion_date": extract_date("file_path"),
            "unfit_column": first_invalid_number_column(),
            **parse_typed_columns(time_formats),
        }
    )


def get_file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Derive each file's validation status from its decoded records."""
    file_stats = decoded_df.groupBy("file_path", "ingestion_date").agg(
        F.count("staging_raw_id").alias("data_rows"),
        *(
            F.min(name).alias(name)
            for name in ("missing_columns", "unfit_column", "error")
        ),
    )
    status = (
        F.when(F.col("ingestion_date").isNull(), "bad_name")
        .when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("unfit_column").isNotNull(), "bad_number")
        .when(F.col("data_rows") == 0, "empty")
        .when(F.col("missing_columns") != "", "incomplete")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_path",
        "ingestion_date",
        status.alias("verdict"),
        F.when(F.col("missing_columns").isNotNull(), F.col("data_rows")).alias(
            "data_rows"
        ),
        "missing_columns",
        F.coalesce("error", "unfit_column").alias("detail"),
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: pa.int64() if dtype == "long" else pa.string()
            for name, dtype in _LINE_TYPES.items()
        }
    )
    records = (
        record
        for batch in batches
        for path, content in zip(batch["file_path"], batch["content"])
        for record in _decode_file(path.as_py(), content.as_py())
    )
    while chunk := list(islice(records, _LINES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def _decode_file(path: str, content: bytes | None) -> Iterator[tuple]:
    """Yield a file's data rows followed by its trailer record.

    A corrupt file can raise almost any exception and must not prevent the other files from being processed.
    """
    missing_columns = error = None
    try:
        if content is not None:
            missing_columns = yield from _iter_data_lines(path, FirstWorksheet(content))
    except MemoryError:
        raise
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    yield (path, None, *(None for _ in EXTRACT_COLUMNS), missing_columns, error)


def _iter_data_lines(path: str, sheet: FirstWorksheet) -> Iterator[tuple]:
    """Yield the non-empty rows below the header, and return the column names missing from the header."""
    rows = sheet.rows()
    header = {
        str(title).lower(): column for column, title in reversed(next(rows, {}).items())
    }
    layout = [
        (header.get(name), sheet.time_text if name in TIME_COLUMNS else number_text)
        for name in EXTRACT_COLUMNS
    ]
    for row_number, row in enumerate(filter(None, rows), start=1):
        values = ((row.get(column), formatter) for column, formatter in layout)
        cells = (
            value if value is None or isinstance(value, str) else formatter(value)
            for value, formatter in values
        )
        yield (path, row_number, *cells, None, None)
    return ",".join(name for name in EXTRACT_COLUMNS if name not in header)
