"""Document fingerprints that can be subtracted to find the paragraphs that differ between two versions.

A fingerprint is a Base64-encoded invertible Bloom lookup table of the digests of a text's distinct paragraphs. Its size
depends on the size of the diff to decode, not on the text length. A paragraph is a line without its leading whitespace;
lines over 200 characters are split at the next sentence boundary, so that edits in long passages stay local.
Null, empty and blank texts have no paragraphs, and any two of them have a similarity of 1. No operation here shuffles.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dealhouse.llm.arrays import (
    split_batches_by_bytes,
    to_list_column,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from dealhouse.llm.bloom_tables import (
    CELL_DTYPE,
    NUM_SUBTABLES,
    PeelResult,
    build_tables,
    peel_difference,
    count_digests,
)
from dealhouse.llm.documents import get_passthrough_columns, select_texts

_PARAGRAPH_PATTERN = r"[^\x20\x09-\x0D][^\n]{0,199}[^\n.!?]*[.!?]*"
# Matches the seed of Spark's xxhash64, so that digests can be joined to the output of ``extract_paragraphs``.
_SEED = 42
_DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>"

_Digests = tuple[np.ndarray, np.ndarray]


def extract_paragraphs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``paragraph`` and ``digest`` for each paragraph, to map the digests in a diff back to text."""
    paragraph = F.explode(
        F.regexp_extract_all("text", F.lit(_PARAGRAPH_PATTERN), 0)
    ).alias("paragraph")
    return (
        select_texts(docs)
        .select("doc_id", paragraph)
        .withColumn("digest", F.xxhash64("paragraph"))
    )


def fingerprint_documents(
    docs: DataFrame,
    version_cols: Sequence[str] = (),
    carry: Sequence[str] = (),
    cells: int = 24,
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and the text's ``fingerprint``, with a diff against ``version_cols``.

    Each version's text column is replaced by a struct of its ``fingerprint``, the ``removed`` and ``added`` digests,
    and ``likeness``, the Jaccard similarity of the two paragraph sets. If a diff cannot be decoded with the given
    number of ``cells``, the table size is doubled until it can; the struct's ``cells`` field records the final size.
    """
    if cells < NUM_SUBTABLES or cells % NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {NUM_SUBTABLES}."
        )
    passthrough_cols = get_passthrough_columns(carry, ["fingerprint", *version_cols])
    version_texts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in version_cols
    )
    texts_df = select_texts(docs, *passthrough_cols.values(), *version_texts)
    diff_fields = (
        f"`{name}` struct<fingerprint string, {_DIFF_SCHEMA}, cells long>"
        for name in version_cols
    )
    schema = ", ".join(
        [
            texts_df.select("doc_id", *passthrough_cols).schema.toDDL(),
            "fingerprint string",
            *diff_fields,
        ]
    )
    return texts_df.mapInArrow(
        partial(_fingerprint_batches, tuple(version_cols), cells), schema
    )


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """Compare the stored ``old`` and ``new`` fingerprints of each ``doc_id`` without reading the source texts.

    Returns ``resolved``, ``likeness``, ``removed`` and ``added``. A pair is unresolved, with a null ``likeness``, if a
    fingerprint is null or their sizes differ or are too small; its texts must then be fingerprinted with more cells.
    """
    comparable = F.when(F.length("old") == F.length("new"), F.struct("old", "new"))
    fingerprints_df = pairs.select(
        F.col("doc_id").cast("long"), F.inline_outer(F.array(comparable))
    ).fillna("")
    return fingerprints_df.mapInArrow(
        _compare_stored, f"doc_id long, resolved boolean, {_DIFF_SCHEMA}"
    )


def _fingerprint_batches(
    version_cols: tuple[str, ...], cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", *version_cols):
        base_digests = _hash_paragraphs(batch["text"])
        tables = build_tables(*base_digests, len(batch), cells)
        result = batch.drop_columns(["text", *version_cols]).append_column(
            "fingerprint", _serialize_tables(tables)
        )
        for name in version_cols:
            result = result.append_column(
                name, _compare(base_digests, tables, _hash_paragraphs(batch[name]))
            )
        yield result


def _compare(
    old_digests: _Digests, old_tables: np.ndarray, new_digests: _Digests
) -> pa.StructArray:
    num_rows, cells = old_tables.shape
    new_tables = build_tables(*new_digests, num_rows, cells)
    pending_rows, required_cells, partial_diffs = (
        np.arange(num_rows),
        np.zeros(num_rows, np.int64),
        [],
    )
    table_pair = (old_tables, new_tables)
    while len(pending_rows):
        diff = peel_difference(*table_pair)
        partial_diffs.append((pending_rows[diff.table], diff.digest, diff.sign))
        required_cells[pending_rows] = cells
        pending_rows, cells = pending_rows[~diff.resolved], 2 * cells
        table_pair = [
            _build_tables_for_rows(digests, pending_rows, cells)
            for digests in (old_digests, new_digests)
        ]
    merged_diff = PeelResult(
        np.ones(num_rows, bool), *map(np.concatenate, zip(*partial_diffs))
    )
    fields = (
        {"fingerprint": _serialize_tables(new_tables)}
        | _build_diff_columns(merged_diff, old_tables)
        | {"cells": required_cells}
    )
    return pa.record_batch(fields).to_struct_array()


def _compare_stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "old", "new"):
        lengths = np.array(
            [len(fingerprint) for fingerprint in batch["old"].to_pylist()]
        )
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            empty_tables = np.zeros((len(rows), NUM_SUBTABLES), CELL_DTYPE)
            old_tables, new_tables = (
                _deserialize_tables(rows[name]) if length else empty_tables
                for name in ("old", "new")
            )
            diff = peel_difference(old_tables, new_tables)
            diff.resolved[:] &= length > 0
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "resolved": diff.resolved}
                | _build_diff_columns(diff, old_tables)
            )


def _build_diff_columns(
    diff: PeelResult, old_tables: np.ndarray
) -> dict[str, pa.Array]:
    digest_columns, counts = {}, {}
    for name, sign in (("removed", -1), ("added", 1)):
        table_indices = diff.table[diff.sign == sign]
        digests = diff.digest[diff.sign == sign].view(np.int64)
        counts[name] = np.bincount(table_indices, minlength=len(old_tables))
        digest_columns[name] = to_list_column(
            digests[np.lexsort((digests, table_indices))],
            lengths_to_offsets(counts[name]),
        )
    union_size = count_digests(old_tables) + counts["added"]
    similarity = 1 - (counts["removed"] + counts["added"]) / np.maximum(union_size, 1)
    return {"likeness": pa.array(similarity, mask=~diff.resolved)} | digest_columns


def _hash_paragraphs(column: pa.Array) -> _Digests:
    """Return the row index and digest of each distinct paragraph in each text."""
    find_paragraphs = re.compile(_PARAGRAPH_PATTERN).findall
    digests_by_row = [
        {
            xxh64_intdigest(paragraph.encode(), _SEED)
            for paragraph in find_paragraphs(text)
        }
        for text in column.to_pylist()
    ]
    return lengths_to_row_indices(
        np.array([len(row) for row in digests_by_row])
    ), np.array([digest for row in digests_by_row for digest in row], np.uint64)


def _build_tables_for_rows(
    digests: _Digests, rows: np.ndarray, cells: int
) -> np.ndarray:
    row_indices, digest_values = digests
    is_selected = np.isin(row_indices, rows)
    return build_tables(
        np.searchsorted(rows, row_indices[is_selected]),
        digest_values[is_selected],
        len(rows),
        cells,
    )


def _serialize_tables(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _deserialize_tables(column: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(base64.b64decode, column.to_pylist())), CELL_DTYPE
    ).reshape(len(column), -1)
