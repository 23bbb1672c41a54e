"""Streaming ingestion from the delivery folder into staging, and loading from staging into the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealhouse.ingest.workbooks import stage_files
from dealhouse.operators.joins import filter_new_rows
from dealhouse.session import materialize
from dealhouse.sources.deliveries import DeliveryFolder
from dealhouse.sources.store import Store
from dealhouse.sources.table import Table
from dealhouse.streaming.sinks import staged_rows, start_stream
from dealhouse.warehouse.star import load_staged_rows


def start_workbook_ingest(
    store: Store,
    folder: DeliveryFolder,
    interval: str | None = None,
    files_per_batch: int | None = None,
    time_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Start a stream that stages workbooks from ``folder`` and logs invalid files to ``skipped_files``, exactly once.

    Files that the streaming source ignores are picked up at startup and, if ``interval`` is set, after each batch.
    """

    def write_batch(store: Store, files: DataFrame, token: str) -> None:
        stage_files(store, files, token, time_formats)
        if interval:
            stage_overlooked_files(store, folder, time_formats)

    stream_df = folder.stream(files_per_batch)
    stage_overlooked_files(store, folder, time_formats)
    return start_stream(store, "workbook_ingest", stream_df, write_batch, interval)


def stage_overlooked_files(
    store: Store, folder: DeliveryFolder, time_formats: Sequence[str] = ()
) -> None:
    """Stage each empty or hidden file, or log it as skipped, exactly once.

    Processed files are tracked in ``overlooked_files``. Retries reuse the same token until that table is updated.
    """
    processed_files = store.table("overlooked_files")
    new_files = materialize(
        filter_new_rows(folder.overlooked(), processed_files.read(), ["file_path"])
    )
    if not new_files.isEmpty():
        token = f"overlooked-{max((write.number for write in processed_files.writes()), default=0)}"
        result = stage_files(store, folder.load(new_files), token, time_formats)
        processed_files.append(
            result.staged.select("file_path")
            .union(result.skipped.select("file_path"))
            .distinct()
        )


def start_star_load(
    store: Store, staging: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that incrementally loads the star schema from ``staging``.

    The result matches a batch load if complete dates arrive in ascending order; otherwise the first version
    received is kept. Micro-batches do not support column pruning, and the load scans different input columns
    for each target table, so the batch's dates are re-read from staging instead of being cached. The load is
    idempotent and needs no token.
    """

    def write_batch(store: Store, batch: DataFrame, token: str) -> None:
        dates = batch.agg(F.collect_set("ingestion_date")).first()[0]
        load_staged_rows(
            store, staging.read().filter(F.col("ingestion_date").isin(dates))
        )

    stream_df = staged_rows(store, "star_load", staging, ["ingestion_date"])
    return start_stream(store, "star_load", stream_df, write_batch, interval)
