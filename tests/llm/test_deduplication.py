"""Tests of the Jaccard similarity join and repeated-passage removal against brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealhouse.llm import near_duplicates, queries
from dealhouse.llm.arrays import split_batches_by_bytes, rebatch_by_key, hash_words
from dealhouse.llm.components import connected_components
from dealhouse.llm.crowds import compute_intersection_sizes
from dealhouse.llm.near_duplicates import group_near_duplicates
from dealhouse.llm.parity_sketch import Similarity, build_band_sketches
from dealhouse.llm.repeats import remove_repeats
from dealhouse.llm.suffix_sort import sort_suffixes
from dealhouse.llm.tables import read_table
from dealhouse.session import materialize
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    id_order,
    make_edge_case_records,
    generate_text,
    split_words,
)


def shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def are_near_duplicates(left, right, similarity):
    return bool(left) and 100 * len(left & right) >= similarity.percent * len(
        left | right
    )


def reference_clusters(records, similarity):
    sets = [shingles(text, similarity.shingle_words) for _, text in records]
    labels = list(range(len(records)))
    for left, right in combinations(range(len(records)), 2):
        if labels[left] != labels[right] and are_near_duplicates(
            sets[left], sets[right], similarity
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    min_ids = {
        cluster: min(
            (record[0] for record, label in zip(records, labels) if label == cluster),
            key=id_order,
        )
        for cluster in labels
    }
    return Counter(
        (doc_id, len(shingle_set), min_ids[label])
        for (doc_id, _), shingle_set, label in zip(records, sets, labels)
    )


def reference_link_counts(records, similarity):
    sets = {record: shingles(record[1], similarity.shingle_words) for record in records}
    return Counter(
        (
            record[0],
            sum(
                other != record
                and are_near_duplicates(sets[record], sets[other], similarity)
                for other in sets
            ),
        )
        for record in records
    )


def reference_span_removals(records, length):
    """Map each distinct record to its size in bytes, removed spans and retained bytes."""
    seen, removals = set(), {}
    for doc_id, text in sorted(set(records), key=lambda record: id_order(record[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        removals[doc_id, text] = (
            len(data),
            spans,
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
    return removals


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def near_duplicate_records():
    """Return near-duplicates on both sides of the threshold, a chain of overlapping texts, and shared-prefix texts."""
    texts = [
        apply_random_edits(generate_text(size, size), seed % 5, seed)
        for size in (12, 45, 110, 400)
        for seed in range(30)
    ]
    chain_words = generate_text(900, 1).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 14)]
    texts += [
        generate_text(60, 2) + " " + generate_text(seed, seed) for seed in range(3, 60)
    ]
    texts += ["A b C", "a\tB  c", "a b c d", "a b", "É", "é", texts[0].upper()]
    ids = random.Random(5).sample(range(1000), len(texts))
    return list(zip(ids, texts))


@given(st.lists(st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6))
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["before", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_rebatching_size_limited_batches_keeps_each_key_in_one_batch():
    batch = pa.record_batch(
        {
            "key": [1, 1, 1, 2, 3, 3, 4],
            "text": ["aa", "bb", "c" * 9, "d", "e", "ffff", ""],
        }
    )
    slices = list(split_batches_by_bytes([batch, batch[:0]], "text", max_bytes=4))
    assert list(map(len, slices)) == [2, 1, 2, 2]
    assert [part["key"].to_pylist() for part in rebatch_by_key(slices, "key")] == [
        [1, 1, 1, 2],
        [3, 3],
        [4],
    ]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_a_band_with_bounded_hamming_distance(percent):
    similarity = Similarity(1, percent)
    for size in range(1, 150):
        words = [f"w{size}x{i}" for i in range(size * 100 // percent)]
        sketches = build_band_sketches(
            *similarity.shingle_sets(
                pa.array([" ".join(words[:size]), " ".join(words)])
            ),
            similarity,
        )
        small, large = np.flatnonzero(
            sketches.band == sketches.band[sketches.row == 0].max()
        )
        cells = np.split(sketches.cells, sketches.offsets[1:-1])
        assert (
            np.sum(cells[small] != cells[large])
            <= len(words) - size
            <= sketches.slack[[small, large]].min()
        )


@pytest.mark.parametrize(
    "similarity, tile_documents", [(Similarity(4, 85), 256), (Similarity(5, 80), 3)]
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity, tile_documents):
    records = near_duplicate_records() + make_edge_case_records(5000)
    result = materialize(
        group_near_duplicates(
            documents(spark, records), similarity, tile_documents, count_links=True
        )
    )
    assert collect_row_counts(
        result, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(records, similarity)
    assert collect_row_counts(result, "doc_id", "n_links") == reference_link_counts(
        records, similarity
    )
    assert result.filter("is_first != (doc_id <=> component_id)").collect() == []


def test_templated_pages_match_brute_force_without_replicating_text_to_every_tile(
    spark, monkeypatch
):
    template = generate_text(200, 7)
    similarity = Similarity(4, 85)
    records = [
        (doc_id, apply_random_edits(template, 1 + doc_id % 4, doc_id))
        for doc_id in range(150)
    ]
    original_by_tile = near_duplicates._by_tile
    text_shuffles = []

    def spy_by_tile(tiles, *order):
        text_shuffles.extend([tiles] if "text" in tiles.columns else [])
        return original_by_tile(tiles, *order)

    monkeypatch.setattr(near_duplicates, "_by_tile", spy_by_tile)
    result = materialize(
        group_near_duplicates(
            documents(spark, records), similarity, 4, count_links=True
        )
    )
    assert collect_row_counts(
        result, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(records, similarity)
    assert collect_row_counts(result, "doc_id", "n_links") == reference_link_counts(
        records, similarity
    )
    first_shuffle_rows, *later_shuffle_rows = (tiles.count() for tiles in text_shuffles)
    assert sum(later_shuffle_rows) <= first_shuffle_rows


@pytest.mark.parametrize("rows, columns", [(0, 3), (3, 0), (4, 5), (90, 70)])
def test_intersection_sizes_count_rare_and_common_values(rows, columns):
    rng = random.Random(rows)
    sets = [
        {*rng.sample(range(9), 4), *rng.sample(range(5000), rng.randrange(300))}
        for _ in range(rows + columns)
    ]
    left, right = (
        (
            np.array([value for values in side for value in values], int),
            np.cumsum([0, *map(len, side)]),
        )
        for side in (sets[:rows], sets[rows:])
    )
    assert compute_intersection_sizes(left, right).tolist() == [
        [len(a & b) for b in sets[rows:]] for a in sets[:rows]
    ]


def test_long_path_with_random_node_ids_forms_one_component(spark):
    nodes = random.Random(1).sample(range(10, 1000), 60)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (3, 3)], "a long, b long"
    ).coalesce(2)
    assert dict(connected_components(edges).collect()) == {2: 1} | dict.fromkeys(
        sorted(nodes)[1:], min(nodes)
    )


@given(
    st.text("ab", min_size=1, max_size=12),
    st.integers(1, 30),
    st.text("abc", max_size=40),
)
@settings(deadline=None)
def test_suffixes_are_sorted(unit, repeats, tail):
    data = (unit * repeats + tail + unit * repeats).encode()
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), len(data))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_suffix_order_is_correct_with_pointers_from_earlier_chunks():
    data = " ".join(
        apply_random_edits(generate_text(300, 1), 3, seed) for seed in range(70)
    ).encode()
    windows = [
        data[start : start + 100]
        for start in sort_suffixes(np.frombuffer(data, np.uint8), 100).tolist()
    ]
    assert len(windows) == len(data) and windows == sorted(windows)


@pytest.mark.parametrize(
    "length, max_bucket_bytes", [(100, 2**18), (100, 1500), (9, 2**11)]
)
def test_removed_spans_match_brute_force(spark, length, max_bucket_bytes):
    passage = generate_text(40, 7)
    near_threshold = [
        (3000 + size, f"<{size}>{passage[:size]}") for size in (99, 100, 101, 150)
    ]
    periodic = [
        (4000, "y" * 100),
        (4001, "z" * 101),
        (4002, "ab " * 30_000),
        (4003, "é" * 49 + "è" + "é" * 90),
    ]
    cross_boundary = [
        (5000, generate_text(40, 8)[:60]),
        (5001, generate_text(40, 8)[60:120]),
        (5002, generate_text(40, 8)[:120]),
    ]
    records = (
        near_duplicate_records()
        + make_edge_case_records()
        + near_threshold
        + periodic
        + cross_boundary
    )
    # The reference implementation cannot predict the tie-break order of documents with the same id.
    records = [
        record for record in records if length == 100 or record[0] not in (None, 2002)
    ]
    result = remove_repeats(
        documents(spark, records), length, max_bucket_bytes=max_bucket_bytes
    ).collect()
    expected = reference_span_removals(records, length)
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    ) == Counter((record[0], *expected[record]) for record in records)


def test_multibyte_character_split_by_span_is_dropped_from_text(spark):
    passage = generate_text(40, 9)
    docs = documents(spark, [(1, f"é{passage}é", "fr"), (2, f"a©{passage}èb", None)])
    assert collect_row_counts(
        remove_repeats(docs, carry=("lang",)).filter("doc_id = 2"),
        "lang",
        "kept",
        "text",
    ) == {(None, b"a\xc2\xa8b", "ab"): 1}


@pytest.mark.parametrize(
    "operator", [partial(group_near_duplicates, count_links=True), remove_repeats]
)
@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_preserves_row_count_for_empty_input_and_null_text(spark, operator, records):
    assert len(operator(documents(spark, records)).collect()) == len(records)


def test_deduplication_jobs_match_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = list(
        collect_row_counts(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    groups = materialize(queries.near_duplicate_groups(spark, data_dir))
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_row_counts(groups.drop("n_links"), "*") == reference_clusters(
        records, Similarity(4, 85)
    )
    assert collect_row_counts(groups, "doc_id", "n_links") == reference_link_counts(
        records, Similarity(4, 85)
    )
    assert collect_row_counts(
        queries.repeated_passages(spark, data_dir), "*"
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, _), (size, spans, retained_bytes) in reference_span_removals(
            records, 100
        ).items()
    )
