"""Shared Spark utilities: document keys, training data sampling and checkpointing of intermediate results."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.session import materialize

DOCUMENT_KEY = ["order_id", "text_hash"]
KEY_SCHEMA = "order_id long, text_hash long"
NULL_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the two non-null columns of the composite key that identifies and orders documents."""
    order_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return [order_id.alias("order_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def to_doc_id(order_id: Column | str) -> Column:
    """Convert an ``order_id`` back to a ``doc_id``, mapping the ``NULL_ID`` sentinel to null."""
    return F.nullif(order_id, F.lit(NULL_ID))


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any additional ``columns``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *columns,
    )


def select_keyed_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key, a non-null ``text`` and any additional ``columns``."""
    return docs.select(*key_columns(), text_or_empty().alias("text"), *columns)


def get_passthrough_columns(
    names: Sequence[str], reserved_names: Sequence[str]
) -> dict[str, Column]:
    """Return an operator's passthrough columns by output name, prefixing reserved names with ``input_``."""
    all_reserved = {
        name.lower() for name in (*DOCUMENT_KEY, "doc_id", "text", *reserved_names)
    }
    name_mapping = {
        f"input_{name}" if name.lower() in all_reserved else name: name
        for name in names
    }
    return {
        new_name: F.col(old_name).alias(new_name)
        for new_name, old_name in name_mapping.items()
    }


def take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the batch's key columns at the given ``row_indices``."""
    return {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents in hash order until either limit is reached. Return their key, text and labels.

    ``labels`` has one row per ``doc_id``. Sampling runs on IDs and sizes; only the sampled keys, at most
    ``max_documents``, are broadcast to look up their texts. Texts larger than one eighth of ``max_bytes`` are
    excluded so that no single document dominates the sample.
    """
    doc_sizes = docs.select(
        "doc_id", *key_columns(), F.octet_length(text_or_empty()).alias("_bytes")
    )
    sort_keys = [F.xxhash64(*DOCUMENT_KEY), *DOCUMENT_KEY]
    sampled_keys = (
        doc_sizes.filter(F.col("_bytes") <= max_bytes // 8)
        .join(labels, "doc_id")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("_bytes", F.sum("_bytes").over(Window.orderBy(*sort_keys)))
        .filter(F.col("_bytes") <= max_bytes)
        .drop("doc_id", "_bytes")
    )
    return (
        select_keyed_texts(docs)
        .join(F.broadcast(sampled_keys), DOCUMENT_KEY)
        .distinct()
    )


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, which would otherwise wait for garbage collection."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
