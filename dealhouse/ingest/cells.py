"""Parse the string cells of extract rows, stage valid rows and quarantine invalid ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.parsing import (
    PARSERS,
    extract_date,
    is_non_blank,
    parse_time,
    parse_whole,
    match_time_format,
)
from dealhouse.operators.numbering import number_within_groups
from dealhouse.schemas import (
    EXTRACT_SCHEMA,
    NUMBER_COLUMNS,
    TEXT_ID_COLUMNS,
    TIME_COLUMNS,
)
from dealhouse.session import run_concurrently
from dealhouse.sources.store import Store

_ERROR_CODES = {
    **dict.fromkeys(NUMBER_COLUMNS, "bad_number"),
    **dict.fromkeys(TIME_COLUMNS, "bad_time"),
    **dict.fromkeys(TEXT_ID_COLUMNS, "bad_id"),
}


def _parse_cell(name: str) -> Column:
    return (
        parse_whole(name)
        if name in TEXT_ID_COLUMNS
        else PARSERS[EXTRACT_SCHEMA[name].dataType](name)
    )


def _is_invalid(name: str) -> Column:
    return is_non_blank(name) & _parse_cell(name).isNull()


def parse_typed_columns(time_formats: Sequence[str] = ()) -> dict[str, Column]:
    """Parse the numeric and timestamp columns to their staging types. The three text ID columns remain strings."""
    timestamp_columns = {name: parse_time(name, time_formats) for name in TIME_COLUMNS}
    return {name: _parse_cell(name) for name in NUMBER_COLUMNS} | timestamp_columns


def first_invalid_number_column() -> Column:
    """Return the name of the first numeric column that fails to parse, or null if all are valid."""
    return F.coalesce(*(F.when(_is_invalid(name), name) for name in NUMBER_COLUMNS))


def find_cell_errors(df: DataFrame) -> DataFrame:
    """Return one row per decoded extract cell that fails numeric, timestamp or ID parsing."""
    cell_errors = [
        F.when(
            _is_invalid(name),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                F.lit(code).alias("problem"),
            ),
        )
        for name, code in _ERROR_CODES.items()
    ]
    return df.select("file_path", "sheet_row", F.inline(F.array(*cell_errors))).filter(
        F.col("problem").isNotNull()
    )


def parse_time_columns(df: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Parse both timestamps of each decoded row as staging would, and include the index of each matching format.

    An index above 0 marks a timestamp that would become null without these ``time_formats``.
    """
    return df.select(
        "file_path",
        "sheet_row",
        *(parse_time(name, time_formats).alias(name) for name in TIME_COLUMNS),
        match_time_format("deal_created_date", time_formats).alias("created_format"),
        match_time_format("won_time", time_formats).alias("won_format"),
    )


def split_valid_and_rejected(
    df: DataFrame, time_formats: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split decoded extract rows into typed staging rows and raw rejected rows with a ``reason``.

    An invalid file name or number rejects the row, since loading it would produce an incorrect date or amount.
    An invalid timestamp is only set to null.
    """
    reason = F.when(F.col("ingestion_date").isNull(), "bad_name").otherwise(
        F.concat(F.lit("bad_number: "), first_invalid_number_column())
    )
    flagged_df = df.withColumn("ingestion_date", extract_date("file_path")).withColumn(
        "reason", reason
    )
    valid_df = (
        flagged_df.filter(F.col("reason").isNull())
        .drop("reason")
        .withColumns(parse_typed_columns(time_formats))
    )
    rejected_df = flagged_df.filter(F.col("reason").isNotNull()).drop("ingestion_date")
    return (
        number_within_groups(valid_df, "file_path", "sheet_row", "staging_raw_id").drop(
            "sheet_row"
        ),
        rejected_df,
    )


def stage_rows(
    store: Store,
    df: DataFrame,
    idempotency_key: str = "",
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Append valid rows to staging and rejected rows to ``quarantined_rows``; return the staged rows.

    If ``idempotency_key`` identifies the upload, a retry completes it without appending duplicates.
    """
    valid_df, rejected_df = split_valid_and_rejected(df, time_formats)
    write_results = run_concurrently(
        store.spark,
        {
            "staged": lambda: store.table("staging_deals").append(
                valid_df, idempotency_key
            ),
            "quarantined": lambda: store.table("quarantined_rows").append(
                rejected_df, idempotency_key
            ),
        },
    )
    return write_results["staged"]
