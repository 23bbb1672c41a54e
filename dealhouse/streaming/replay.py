"""Replay historical data through a stream to reproduce its output.

The data is delivered in chunks. The stream stops after each chunk and restarts from its
checkpoint, as it does when run on a schedule.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealhouse.schemas import TABLES
from dealhouse.sources.deliveries import new_delivery_folder, restore_files
from dealhouse.sources.store import Store
from dealhouse.sources.table import Table
from dealhouse.streaming.loads import start_workbook_ingest

StreamStarter = Callable[[Store, Table], StreamingQuery]


def split_by_day(df: DataFrame, date_col: Column, parts: int) -> list[DataFrame]:
    """Split ``df`` into at most ``parts`` consecutive date ranges of equal length."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    if min_date is None:
        return []
    step = timedelta(days=(max_date - min_date).days // parts + 1)
    start_dates = [min_date + index * step for index in range(parts)]
    return [
        df.filter((date_col >= start) & (date_col < start + step))
        for start in start_dates
        if start <= max_date
    ]


def replay_staging(
    store: Store,
    history: DataFrame,
    start: StreamStarter,
    parts: int = 2,
    newest_first: bool = False,
) -> None:
    """Stage ``history`` in chunks of complete ingestion dates, running the stream after each chunk.

    Chunks are written to a separate, unpartitioned staging table to avoid a shuffle.
    """
    staging = Table(
        store.spark, store.path("replayed_staging"), TABLES["staging_deals"]
    )
    chunks = split_by_day(history, F.col("ingestion_date"), parts)
    for chunk in reversed(chunks) if newest_first else chunks:
        staging.append(chunk)
        start(store, staging).awaitTermination()


def replay_deliveries(store: Store, archive: DataFrame, parts: int = 2) -> None:
    """Restore archived files in arrival order, running the workbook ingest stream after each chunk."""
    folder = new_delivery_folder(store.spark)
    for files in split_by_day(archive, F.to_date("modified_at"), parts):
        start_workbook_ingest(store, restore_files(files, folder)).awaitTermination()
