"""Exactly-once micro-batch writes to a store.

On restart, Spark retries the micro-batch that was in progress when the stream stopped. Each batch therefore
carries an idempotency token, and tables skip writes whose token is already committed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealhouse.sources.store import Store
from dealhouse.sources.table import Table


def staged_rows(
    store: Store, name: str, staging: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the input of stream ``name``: the rows in ``staging`` when it first starts, plus later appends."""
    return staging.stream(store.path(f"_streams/{name}-bookmark")).select(*columns)


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Store, DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` and its idempotency token to ``write_batch``.

    The query is checkpointed in the store under ``name``, so it resumes on restart. It triggers every
    ``interval``, such as ``'1 minute'``. Without an interval, it processes the available data and stops.
    """
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.path(f"_streams/{name}"))
        .foreachBatch(
            lambda batch, batch_id: write_batch(store, batch, f"{name}-{batch_id}")
        )
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def add_to_totals(
    table: Table, deltas: DataFrame, keys: Sequence[str], token: str
) -> None:
    """Add ``deltas`` to a small table of running totals, dropping rows whose measures are all zero."""
    measures = [name for name in table.schema.names if name not in keys]
    totals = (
        table.read()
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    table.replace(
        totals.filter(F.greatest(*(F.col(name) != 0 for name in measures))), token
    )
