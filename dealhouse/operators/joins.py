"""Join helpers that tolerate skewed keys.

Spark broadcasts a join side below its size threshold and shuffles otherwise. The only explicit broadcast
hint in this module is guarded by a row count.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.sizing import estimate_input_bytes
from dealhouse.session import materialize

# About 100 MB on each executor.
MAX_BROADCAST_KEYS = 4_000_000
# Lower because several loads look up new keys concurrently, and pruning drops few rows when many keys are new.
MAX_BROADCAST_NEW_KEYS = 1_000_000
# Below this size, shuffling the table is faster than counting and broadcasting keys.
MIN_BYTES_TO_PRUNE = 64 * 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, preserving Spark's skew join optimization.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. A
    lookup that was just aggregated by the join key would reuse that partitioning and disable the
    optimization. Wrapping the key in ``greatest`` preserves its value but hides its partitioning from the planner.
    """
    return df.join(
        lookup.withColumns({key: F.greatest(key, key) for key in keys}), list(keys), how
    )


def filter_new_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing``. Existing keys are deduplicated before the shuffle."""
    return df.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def build_new_records(
    df: DataFrame,
    build_records: Callable[[DataFrame], DataFrame],
    ids: DataFrame,
    existing: DataFrame,
    source_col: str,
    key: str,
) -> DataFrame:
    """Return one record per ``key`` not yet in ``existing``, built by applying ``build_records`` to ``df``.

    ``ids`` maps each distinct value of ``source_col`` to its key. For large inputs, new keys are identified
    first, so rows with existing keys are dropped during the scan instead of being sorted and shuffled.
    """
    if estimate_input_bytes(df) < MIN_BYTES_TO_PRUNE:
        pruned_existing, records = prune_for_batch(
            existing, build_records(df), {key: key}
        )
        return filter_new_rows(records, pruned_existing, [key])
    pruned_existing, ids = prune_for_batch(existing, ids, {key: key})
    df, new_ids = prune_for_batch(
        df,
        filter_new_rows(ids, pruned_existing, [key]),
        {source_col: source_col},
        MAX_BROADCAST_NEW_KEYS,
    )
    return build_records(df).join(new_ids.select(key), key, "semi")


def prune_by_keys(df: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Pre-filter a large table for a join with a batch by dropping rows that do not match ``batch_keys``.

    This keeps the shuffle small for a small batch, regardless of history size. Each distinct key is broadcast as
    an 8-byte hash, whatever its length. If there are too many keys to broadcast, ``df`` is returned unfiltered and
    the downstream join produces the same result with a full shuffle.
    """
    return prune_for_batch(
        df, batch_keys.distinct(), {name: name for name in batch_keys.columns}
    )[0]


def prune_for_batch(
    df: DataFrame,
    batch: DataFrame,
    key_mapping: Mapping[str, str],
    max_keys: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``prune_by_keys``, for a ``batch`` with unique keys; ``key_mapping`` maps ``df`` columns to batch columns.

    Also returns the batch, so callers avoid recomputing it if it was materialized for pruning.
    """
    if estimate_input_bytes(df) < MIN_BYTES_TO_PRUNE:
        return df, batch
    batch = materialize(batch)
    if batch.count() > (max_keys or MAX_BROADCAST_KEYS):
        return df, batch
    key_hash = F.xxhash64(
        *(
            F.col(batch_col).cast(df.schema[name].dataType)
            for name, batch_col in key_mapping.items()
        )
    )
    hashes = F.broadcast(batch.select(key_hash.alias("_wanted")))
    return df.join(hashes, F.xxhash64(*key_mapping) == F.col("_wanted"), "semi"), batch


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
