"""Staging table views for downstream loads, and staging table maintenance."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.text import split_list, strip_white_space
from dealhouse.operators.sizing import spread
from dealhouse.operators.versions import daily_versions
from dealhouse.schemas import (
    EXTRACT_SCHEMA,
    EXTRACT_COLUMNS,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    LONG,
)
from dealhouse.sources.store import Store

_VALUE_COLUMN_BY_TYPE = {
    TEXT: "text",
    LONG: "whole",
    MONEY: "money",
    TIMESTAMP_NTZ: "time",
}


def repartition_for_write(staged_df: DataFrame) -> DataFrame:
    """Rebalance by ingestion date so that large partitions are written to multiple files and small ones to one."""
    return staged_df.hint("rebalance", "ingestion_date")


def deduplicate_batches(staged_df: DataFrame) -> DataFrame:
    """Keep the latest row per deal and ingestion date, with the row count before deduplication."""
    return daily_versions(staged_df, EXTRACT_COLUMNS[1:], staged_rows=F.count("*"))


def explode_product_lines(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``product_name`` into one row per item, with the given ``columns``, ``item_no`` and ``product``."""
    items = df.select(
        *columns, F.posexplode(split_list("product_name")).alias("index", "item")
    )
    return items.select(
        *columns,
        (F.col("index") + 1).alias("item_no"),
        strip_white_space("item").alias("product"),
    )


def profile_columns(staged_df: DataFrame) -> DataFrame:
    """Count the nulls, blanks and exact distinct values of each extract column per ingestion date.

    All columns share one scan and one shuffle. Each value is stored in a column of its own type to avoid casting
    to string. Shuffling by value distributes a large date partition across all tasks. Each scan task holds one
    batch in memory at a time, and the number of aggregation tasks scales with the input.
    """
    value_ddl = ", ".join(
        f"`{name}` {dtype.simpleString()}"
        for dtype, name in _VALUE_COLUMN_BY_TYPE.items()
    )
    date_ddl = staged_df.schema["ingestion_date"].simpleString()
    keys = ["ingestion_date", "column_no", *_VALUE_COLUMN_BY_TYPE.values()]
    typed_df = staged_df.select(
        "ingestion_date",
        *(F.col(field.name).cast(field.dataType) for field in EXTRACT_SCHEMA),
    )
    partial_counts = typed_df.mapInArrow(
        _count_values, f"struct<{date_ddl}, column_no int, {value_ddl}, count long>"
    )
    value_counts = (
        spread(partial_counts, *keys).groupBy(*keys).agg(F.sum("count").alias("count"))
    )
    is_not_null = F.greatest(*map(F.isnotnull, _VALUE_COLUMN_BY_TYPE.values()))
    is_text = F.col("column_no").isin(
        [index for index, field in enumerate(EXTRACT_SCHEMA) if field.dataType == TEXT]
    )
    column_stats = value_counts.groupBy("ingestion_date", "column_no").agg(
        F.get(F.lit(list(EXTRACT_COLUMNS)), "column_no").alias("column_name"),
        F.sum("count").alias("staged_rows"),
        F.sum(F.when(is_not_null, 0).otherwise(F.col("count"))).alias("null_rows"),
        F.count_if(is_not_null).alias("distinct_values"),
        F.when(
            is_text, F.sum(F.when(F.trim("text") == "", F.col("count")).otherwise(0))
        ).alias("blank_rows"),
        F.max(F.length("text")).alias("max_length"),
    )
    return column_stats.drop("column_no")


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in map(pa.table, batches):
        arrow_types = {
            field.dataType: table[field.name].type for field in EXTRACT_SCHEMA
        }
        for index, field in enumerate(EXTRACT_SCHEMA):
            counts = table.group_by(
                ["ingestion_date", field.name], use_threads=False
            ).aggregate([([], "count_all")])
            value_columns = {
                name: pa.nulls(len(counts), arrow_types[dtype])
                for dtype, name in _VALUE_COLUMN_BY_TYPE.items()
            }
            value_columns[_VALUE_COLUMN_BY_TYPE[field.dataType]] = counts[field.name]
            column_no = pa.repeat(pa.scalar(index, pa.int32()), len(counts))
            key_columns = {
                "ingestion_date": counts["ingestion_date"],
                "column_no": column_no,
            }
            yield from pa.table(
                key_columns | value_columns | {"count": counts["count_all"]}
            ).to_batches()


def remove_copies(store: Store) -> DataFrame:
    """Rewrite staging without exact duplicates and return the row counts before and after per ingestion date.

    ``conflicting_ids`` counts the ``staging_raw_id`` values that still have multiple distinct rows, which happens
    when a corrected file is uploaded.
    """
    staging_table = store.table("staging_deals")
    original_df = staging_table.read()
    deduplicated_df = staging_table.replace(
        repartition_for_write(original_df.distinct())
    )
    counts_before = original_df.groupBy("ingestion_date").agg(
        F.count("*").alias("rows_before")
    )
    counts_after = (
        deduplicated_df.groupBy("ingestion_date", "staging_raw_id")
        .count()
        .groupBy("ingestion_date")
        .agg(
            F.sum("count").alias("rows_after"),
            F.count_if(F.col("count") > 1).alias("conflicting_ids"),
        )
    )
    return counts_before.join(counts_after, "ingestion_date")
