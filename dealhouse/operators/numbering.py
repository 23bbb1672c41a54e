"""Gap-free row numbers and ranks without a window over a whole table or a whole group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.operators.joins import join_lookup
from dealhouse.session import materialize

# ``monotonically_increasing_id`` is documented to store the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_BLOCK_BITS = 12


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 by ``order_by``, which must uniquely order the rows.

    A range-partitioned sort distributes the rows evenly, each partition is numbered locally, and partition sizes give
    the offsets. The data is checkpointed before the sort, whose sampling would otherwise recompute it, and
    after the sort, so that executor loss cannot change a row's number.
    """
    df = materialize(df)
    if df.rdd.getNumPartitions() <= 1:
        return df.sortWithinPartitions(*order_by).withColumn(
            output_col, F.monotonically_increasing_id() + 1
        )
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    local_index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_array = F.expr(f"array({', '.join(map(str, offsets))})")
    return sorted_df.withColumn(
        output_col, F.get(offset_array, partition_id) + local_index
    )


def highest_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the maximum ``key``, floored at 0 because negative keys are reserved."""
    return df.agg(F.greatest(F.max(key), F.lit(0)).alias("highest_key"))


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[Column | str], existing: DataFrame, key: str
) -> DataFrame:
    """Assign consecutive surrogate keys by ``order_by``, starting after the maximum key in ``existing``."""
    return number_rows(df, order_by, key).withColumn(
        key, F.col(key) + highest_key(existing, key).scalar()
    )


def number_within_groups(
    df: DataFrame, group_col: str, position_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ``position_col``, an integer that is unique in the group but may have gaps.

    Groups are split into blocks of 4,096 positions that are numbered independently, so a large group is
    distributed across many tasks. Each block is then offset by the row count of the preceding blocks.
    """
    with_blocks = df.withColumn("_block", F.shiftright(position_col, _BLOCK_BITS))
    preceding_blocks = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_blocks.groupBy(group_col, "_block")
        .count()
        .select(
            group_col, "_block", F.sum("count").over(preceding_blocks).alias("_offset")
        )
        .filter(F.col("_offset").isNotNull())
    )
    numbered = with_blocks.withColumn(
        output_col,
        F.row_number().over(
            Window.partitionBy(group_col, "_block").orderBy(position_col)
        ),
    )
    return (
        numbered.join(offsets, [group_col, "_block"], "left")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_offset", F.lit(0)))
        .drop("_block", "_offset")
    )


def rank_descending(
    df: DataFrame, group_col: str, value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Rank rows within ``group_col`` by descending ``value_col``; ties share a rank. Neither column may be null.

    The rank is derived from the offset between the group's first row and the first row with the same value in a global
    sort. ``id_col`` is unique within a group and lets the sort split a large tie across partitions.
    """
    numbered = number_rows(df, [group_col, F.desc(value_col), id_col], "_position")
    group_starts = numbered.groupBy(group_col).agg(
        F.min("_position").alias("_group_start")
    )
    tie_starts = numbered.groupBy(group_col, value_col).agg(
        F.min("_position").alias("_tie_start")
    )
    ranks = join_lookup(tie_starts, group_starts, [group_col], "inner").select(
        group_col,
        value_col,
        (F.col("_tie_start") - F.col("_group_start") + 1).alias(output_col),
    )
    return join_lookup(numbered, ranks, [group_col, value_col], "inner").select(
        *df.columns, output_col
    )
