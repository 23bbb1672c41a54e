"""Near-duplicate grouping using an exact Jaccard similarity join on word shingles, pruned with parity sketches.

1. Sketch each shingle set per size band and count cell frequencies across the corpus. A sketch cannot match if its
   unique cells outnumber the differences allowed between two matching sets. This prunes most documents.
2. Deduplicate the remaining candidates to one representative per distinct set. Bucket each by just enough of its
   rarest cells that, by the pigeonhole principle, it shares a bucket with every match (prefix filtering).
   Boilerplate produces frequent cells, which are selected last.
3. Merge buckets with the same first member into a neighbourhood (hub), so a pair is not compared once per shared cell.
   Verify neighbourhoods in tiles of bounded size, each emitting at most one link per member.
4. If a neighbourhood spans several tiles and still has multiple groups, compare members outside the largest group
   with all other members, tile by tile. This misses no links and avoids all-pairs comparison in large clusters.
   These tiles store only deltas against a shared template, so no text is copied or shingled per tile.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dealhouse.llm.arrays import (
    split_batches_by_bytes,
    changes,
    to_list_column,
    lengths_to_offsets,
    lengths_to_row_indices,
    rebatch_by_key,
)
from dealhouse.llm.components import connected_components
from dealhouse.llm.crowds import (
    encode_template_deltas,
    compute_intersection_sizes,
    compute_match_matrix,
    merge_crowd,
)
from dealhouse.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    to_doc_id,
    select_keyed_texts,
    checkpoint_and_clean_shuffle,
)
from dealhouse.llm.parity_sketch import Similarity, Tile, build_band_sketches
from dealhouse.operators.joins import join_lookup

_NODE_TYPE = f"struct<{KEY_SCHEMA}>"
_SKETCH_TYPE = "struct<band long, slack long, cells array<long>>"
# A delta-encoded tile holds this many times as many documents as a full-text tile.
_HOT_BUCKET_FACTOR = 8


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_documents: int = 256,
    tile_bytes: int = 2**22,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single
    shingle; a null or blank text has no shingles and matches nothing. ``component_id`` is the minimum ``doc_id`` in
    the document's connected component, and is null only if every ID in it is null. ``is_first`` marks the one
    document per component that provides this ID. The tile limits bound task memory and do not affect the result.

    ``count_links`` adds ``n_links``, the exact number of other documents that each one directly matches. Identical
    sets are counted without comparison, but the cost is quadratic in the size of a cluster of distinct near-duplicates.
    """
    keyed_texts = select_keyed_texts(docs)
    profiles = checkpoint_and_clean_shuffle(_profile_documents(keyed_texts, similarity))
    candidates = profiles.filter("suspect")
    representatives = (
        candidates.groupBy("set_hash")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("node"))
        .select("set_hash", "node.*")
    )
    nodes = checkpoint_and_clean_shuffle(
        keyed_texts.join(representatives, DOCUMENT_KEY).distinct()
    )
    members = checkpoint_and_clean_shuffle(
        _candidate_neighbourhoods(nodes, similarity).join(
            nodes.select(_node_column(), "set_hash", "text"), "node"
        )
    )
    partition_counts = checkpoint_and_clean_shuffle(
        _hub_partition_counts(members, "text", tile_documents, tile_bytes).filter(
            F.col("parts") > 1
        )
    )
    deltas = (
        _delta_encode_split_hubs(
            members,
            partition_counts,
            similarity,
            _HOT_BUCKET_FACTOR * tile_documents,
            tile_bytes,
        )
        if partition_counts.count()
        else None
    )
    groups = nodes.select("set_hash", _node_column()).join(
        _roots(members, partition_counts, deltas, similarity), "node", "left"
    )
    grouped = profiles.join(
        groups.select("set_hash", F.coalesce("root", "node").alias("root")),
        "set_hash",
        "left",
    )
    root = F.coalesce("root", F.struct(*DOCUMENT_KEY))
    columns = [
        *DOCUMENT_KEY,
        to_doc_id("order_id").alias("doc_id"),
        "n_shingles",
        to_doc_id(root["order_id"]).alias("component_id"),
        (root == F.struct(*DOCUMENT_KEY)).alias("is_first"),
    ]
    if count_links:
        grouped = join_lookup(
            grouped,
            _count_links(candidates, members, partition_counts, deltas, similarity),
            ["set_hash"],
        )
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return grouped.select(*columns)


def _node_column() -> Column:
    return F.struct(*DOCUMENT_KEY).alias("node")


def _compute_sketches(keyed_texts: DataFrame, similarity: Similarity) -> DataFrame:
    schema = f"{KEY_SCHEMA}, n_shingles long, set_hash binary, sketches array<{_SKETCH_TYPE}>"
    return keyed_texts.select(*DOCUMENT_KEY, "text").mapInArrow(
        partial(_sketch_batches, similarity), schema
    )


def _profile_documents(keyed_texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``set_hash`` and a ``suspect`` flag marking near-duplicate candidates.

    Cells reference their document by ID only. If several rows share an ID, unique cell counts cannot be attributed
    to individual rows, so all of them are treated as candidates.
    """
    sketches = _compute_sketches(keyed_texts, similarity)
    cells = sketches.select("order_id", F.inline("sketches"))
    cells = cells.select("order_id", "band", F.explode("cells").alias("cell"))
    unique_cell_counts = (
        cells.groupBy("cell")
        .agg(
            F.count("*").alias("holders"),
            F.min("order_id").alias("order_id"),
            F.min("band").alias("band"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("order_id", "band")
        .count()
        .groupBy("order_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "count"))).alias(
                "unique"
            )
        )
    )
    unique_ids = keyed_texts.groupBy("order_id").count().filter(F.col("count") == 1)
    unique_cell_counts = unique_cell_counts.join(unique_ids, "order_id", "semi")

    def can_match(band: Column, slack: Column) -> Column:
        return F.coalesce(F.try_element_at("unique", band), F.lit(0)) <= slack

    sketch_metadata = sketches.select(
        *DOCUMENT_KEY, "n_shingles", "set_hash", "sketches.band", "sketches.slack"
    )
    is_candidate = F.array_contains(F.zip_with("band", "slack", can_match), True)
    return join_lookup(sketch_metadata, unique_cell_counts, ["order_id"]).select(
        *DOCUMENT_KEY, "n_shingles", "set_hash", is_candidate.alias("suspect")
    )


def _candidate_neighbourhoods(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (``hub``, ``node``) pairs such that any two matching nodes share a hub."""
    cells = _compute_sketches(nodes, similarity).select(
        *DOCUMENT_KEY, F.inline("sketches")
    )
    cells = cells.select(
        *DOCUMENT_KEY, "band", "slack", F.explode("cells").alias("cell")
    )
    shared_cells = (
        cells.groupBy("cell")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    cells_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "cell")))
    prefix_cells = checkpoint_and_clean_shuffle(
        join_lookup(cells, shared_cells, ["cell"])
        .groupBy(*DOCUMENT_KEY, "band", "slack")
        .agg(
            F.slice(cells_by_frequency, 1, (F.col("slack") + 1).cast("int")).alias(
                "rarest"
            )
        )
        .select(*DOCUMENT_KEY, F.inline("rarest"))
        .filter(F.col("holders").isNotNull())
        .drop("holders")
    )
    hubs = prefix_cells.groupBy("cell").agg(
        F.count("*").alias("members"), F.min(F.xxhash64(*DOCUMENT_KEY)).alias("hub")
    )
    return (
        join_lookup(prefix_cells, hubs.filter(F.col("members") > 1), ["cell"], "inner")
        .select("hub", _node_column())
        .distinct()
    )


def _hub_partition_counts(
    members: DataFrame, column: str, tile_documents: int, tile_bytes: int
) -> DataFrame:
    n_partitions = F.ceil(
        F.greatest(
            F.count("*") / tile_documents, F.sum(F.octet_length(column)) / tile_bytes
        )
    )
    return members.groupBy("hub").agg(n_partitions.alias("parts"))


def _delta_encode_split_hubs(
    members: DataFrame,
    partition_counts: DataFrame,
    similarity: Similarity,
    tile_documents: int,
    tile_bytes: int,
) -> DataFrame:
    """Delta-encode the members of split hubs against a template and recompute ``parts`` for the encoded rows."""
    split_members = members.join(partition_counts, "hub")
    deltas = checkpoint_and_clean_shuffle(
        encode_template_deltas(
            split_members.drop("parts"),
            split_members.filter(_partition_id(F.col("parts")) == 0),
            similarity,
        )
    )
    return deltas.join(
        checkpoint_and_clean_shuffle(
            _hub_partition_counts(deltas, "changes", tile_documents, tile_bytes)
        ),
        "hub",
    )


def _roots(
    members: DataFrame,
    partition_counts: DataFrame,
    deltas: DataFrame | None,
    similarity: Similarity,
) -> DataFrame:
    """Return each linked ``node`` and its component ``root``. ``partition_counts`` holds ``parts`` for split hubs."""
    # Partition each split neighbourhood twice, with different salts, so links connect transitively across its tiles.
    salts = F.when(F.col("parts").isNull(), F.lit([0])).otherwise(F.lit([0, 1]))
    tiles = members.join(partition_counts, "hub", "left").withColumn(
        "deal", F.explode(salts)
    )
    tile_id = F.xxhash64(
        "hub", "deal", _partition_id(F.coalesce("parts", F.lit(1)), "deal")
    )
    tiles = tiles.select(
        tile_id.alias("tile"), "node", F.lit(True).alias("seeks"), "text"
    )
    roots = connected_components(
        _find_verified_links(tiles, similarity, _merge_similar_texts, "text")
    )
    if deltas is None:
        return roots
    split_members = deltas.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cross_group_links = _find_verified_links(
        _cross_group_tiles(checkpoint_and_clean_shuffle(split_members)),
        similarity,
        merge_crowd,
        "changes",
    )
    return (
        connected_components(roots.union(cross_group_links))
        if cross_group_links.count()
        else roots
    )


def _partition_id(parts: Column, *salt: str) -> Column:
    return F.pmod(F.xxhash64("hub", "node", *salt), parts)


def _cross_group_tiles(members: DataFrame) -> DataFrame:
    """Pair each partition of members outside a neighbourhood's largest group with each partition of all its members."""
    group_sizes = members.groupBy("hub", "root").count()
    hub_stats = group_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        (1 - F.max("count") / F.sum("count")).alias("share_outside"),
    )
    members = join_lookup(
        members, hub_stats.filter(F.col("share_outside") > 0), ["hub"], "inner"
    )
    n_partitions = F.col("parts")
    n_probe_partitions = F.ceil(F.col("parts") * F.col("share_outside"))

    def assign_tile(row: Column, column: Column, seeks: bool) -> Column:
        return F.struct(
            F.xxhash64("hub", row, column).alias("tile"), F.lit(seeks).alias("seeks")
        )

    target_tiles = F.transform(
        F.sequence(F.lit(0), n_probe_partitions - 1),
        lambda row: assign_tile(row, _partition_id(n_partitions), False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_partitions - 1),
        lambda column: assign_tile(_partition_id(n_probe_partitions), column, True),
    )
    assignments = F.when(F.col("root") == F.col("largest"), target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return members.select(
        F.inline(assignments), F.col("root").alias("node"), "size", "changes"
    )


def _find_verified_links(
    tiles: DataFrame, similarity: Similarity, merge: Callable, content: str
) -> DataFrame:
    """Verify each tile's ``content`` column with ``merge`` and return links between the rows' ``node`` values."""
    sorted_tiles = _by_tile(tiles.select("*", "node.*").drop("node"), *DOCUMENT_KEY)
    return checkpoint_and_clean_shuffle(
        sorted_tiles.mapInArrow(
            partial(_verify_batches, similarity, merge, content),
            f"node {_NODE_TYPE}, root {_NODE_TYPE}",
        )
    )


def _count_links(
    candidates: DataFrame,
    members: DataFrame,
    partition_counts: DataFrame,
    deltas: DataFrame | None,
    similarity: Similarity,
) -> DataFrame:
    """Return ``n_links`` per ``set_hash``, using one tile per pair of hub partitions.

    Each matching pair is counted only in the shared hub with the lowest ID.
    """
    copy_counts = candidates.groupBy("set_hash").agg(
        F.count_distinct(*DOCUMENT_KEY).alias("copies")
    )
    hubs = (
        members.groupBy("set_hash")
        .agg(F.collect_list("hub").alias("hubs"))
        .join(copy_counts, "set_hash")
    )
    n_partitions = F.col("parts")
    tile_id = F.xxhash64(
        "hub", F.least("part", "meets"), F.greatest("part", "meets")
    ).alias("tile")
    lower_hub_ids = F.filter("hubs", lambda hub: hub < F.col("hub")).alias(
        "lesser_hubs"
    )

    def count_links_by_tile(
        hub_members: DataFrame, count: Callable, content: str, *extra_columns: str
    ) -> DataFrame:
        assignments = hub_members.join(hubs, "set_hash").withColumn(
            "part", _partition_id(n_partitions)
        )
        assignments = assignments.withColumn(
            "meets", F.explode(F.sequence(F.lit(0), n_partitions - 1))
        )
        tiles = _by_tile(
            assignments.select(
                tile_id,
                "set_hash",
                "copies",
                "part",
                "meets",
                lower_hub_ids,
                content,
                *extra_columns,
            )
        )
        return tiles.mapInArrow(
            partial(_count_links_in_batches, similarity, count, content),
            "set_hash binary, n_links long",
        )

    near_match_counts = count_links_by_tile(
        members.join(partition_counts, "hub", "anti").withColumn("parts", F.lit(1)),
        _count_tile_links,
        "text",
    )
    if deltas is not None:
        near_match_counts = near_match_counts.union(
            count_links_by_tile(deltas, _count_delta_tile_links, "changes", "size")
        )
    exact_match_counts = copy_counts.select("set_hash", F.col("copies") - 1)
    return (
        near_match_counts.union(exact_match_counts)
        .groupBy("set_hash")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _by_tile(tiles: DataFrame, *order: str) -> DataFrame:
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(n_partitions, "tile").sortWithinPartitions("tile", *order)


def _sketch_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", max_bytes=2**19):
        shingles, sizes = similarity.shingle_sets(batch["text"])
        band_sketches = build_band_sketches(shingles, sizes, similarity)
        fields = {
            "band": band_sketches.band,
            "slack": band_sketches.slack,
            "cells": to_list_column(band_sketches.cells, band_sketches.offsets),
        }
        sketches = pa.record_batch(fields).to_struct_array()
        columns = {
            "n_shingles": sizes,
            "set_hash": [
                xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            ],
            "sketches": to_list_column(
                sketches, np.searchsorted(band_sketches.row, np.arange(len(sizes) + 1))
            ),
        }
        yield pa.record_batch({name: batch[name] for name in DOCUMENT_KEY} | columns)


def _merge_similar_texts(
    tile: pa.RecordBatch, similarity: Similarity, known: np.ndarray, seeks: np.ndarray
) -> np.ndarray:
    return Tile(tile["text"], similarity).merge_groups(known, seeks)


def _verify_batches(
    similarity: Similarity,
    merge: Callable,
    content: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(split_batches_by_bytes(batches, content), "tile"):
        tile_ids = batch["tile"].to_numpy()
        is_probe = batch["seeks"].to_numpy(zero_copy_only=False)
        is_new_node = changes(
            tile_ids, *(batch[name].to_numpy() for name in DOCUMENT_KEY)
        )
        first_row = np.flatnonzero(is_new_node)[np.cumsum(is_new_node) - 1]
        bounds = np.append(np.flatnonzero(changes(tile_ids)), len(tile_ids))
        root_row = first_row.copy()
        for start, end in pairwise(bounds):
            initial_groups = first_row[start:end] - start
            root_row[start:end] = start + merge(
                batch[start:end], similarity, initial_groups, is_probe[start:end]
            )
        linked_rows = np.flatnonzero(is_new_node & (root_row != first_row))
        nodes = batch.select(DOCUMENT_KEY).to_struct_array()
        yield pa.record_batch(
            {"node": nodes.take(linked_rows), "root": nodes.take(root_row[linked_rows])}
        )


def _count_links_in_batches(
    similarity: Similarity,
    count: Callable,
    content: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(split_batches_by_bytes(batches, content), "tile"):
        bounds = np.append(
            np.flatnonzero(changes(batch["tile"].to_numpy())), len(batch)
        )
        link_counts = np.concatenate(
            [count(batch[start:end], similarity) for start, end in pairwise(bounds)]
        )
        yield pa.record_batch(
            {"set_hash": batch["set_hash"], "n_links": link_counts}
        ).filter(link_counts > 0)


def _count_tile_links(tile: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    shingle_sets = Tile(tile["text"], similarity)
    link_counts = np.zeros(len(tile), np.int64)
    copy_counts, partition_ids, paired_partition_ids = (
        tile[name].to_numpy() for name in ("copies", "part", "meets")
    )
    hubs = tile["lesser_hubs"].flatten().to_numpy()
    row_indices = lengths_to_row_indices(tile["lesser_hubs"].value_lengths().to_numpy())
    for row in range(len(tile)):
        candidate_mask = partition_ids == paired_partition_ids[row]
        candidate_mask[: row + 1] = False
        candidate_mask[row_indices[np.isin(hubs, hubs[row_indices == row])]] = False
        matches = shingle_sets.partners(row, candidate_mask)
        link_counts[row] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[row]
    return link_counts


def _count_delta_tile_links(tile: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    copy_counts, partition_ids, paired_partition_ids = (
        tile[name].to_numpy() for name in ("copies", "part", "meets")
    )
    left = np.flatnonzero(partition_ids <= paired_partition_ids)
    right = np.flatnonzero(partition_ids >= paired_partition_ids)
    sides = (tile.take(left), tile.take(right))
    link_counts = np.zeros(len(tile), np.int64)
    hubs = (side["lesser_hubs"] for side in sides)
    hubs = [
        (
            side_hubs.flatten().to_numpy(),
            lengths_to_offsets(side_hubs.value_lengths().to_numpy()),
        )
        for side_hubs in hubs
    ]
    link_mask = compute_intersection_sizes(*hubs) == 0
    if partition_ids[0] == paired_partition_ids[0]:
        link_mask = np.triu(link_mask, 1)
    if link_mask.any():
        link_mask &= compute_match_matrix(*sides, similarity)
        link_counts[left] += np.einsum("ij,j->i", link_mask, copy_counts[right])
        link_counts[right] += np.einsum("ij,i->j", link_mask, copy_counts[left])
    return link_counts
