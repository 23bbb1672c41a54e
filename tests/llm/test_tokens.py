"""Tests for byte-level BPE, token files and sequence packing, using reference tokenizers and exact round trips."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealhouse.llm import queries
from dealhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    TwoTierEncoder,
    decode_documents,
    encode_documents,
    read_ranks,
)
from dealhouse.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from dealhouse.llm.perfect_hash import PerfectHash
from dealhouse.llm.rans import FrequencyTable
from dealhouse.llm.tables import RANKS_FILE, TOKENIZER_FILE, read_table
from dealhouse.llm.token_files import read_token_files, write_token_files
from dealhouse.llm.token_ids import (
    LibraryEncoder,
    TextEncoder,
    tokenize,
    vocabulary_path,
)
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    id_order,
    make_edge_case_records,
    generate_text,
)

EDGE_CASE_CHARACTERS = "ab Z.,'st1 \n\t\u00a0\u2003\u3000\u0085\x1c«éの—"
EDGE_CASE_TEXT_STRATEGY = st.text(st.sampled_from(EDGE_CASE_CHARACTERS)) | st.text(
    st.characters(max_codepoint=0x2FF)
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def by_ranks(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(ranks, by_ranks, by_library):
    library_encoder = LibraryEncoder(vocabulary_path(TOKENIZER_FILE))
    return [
        (TextEncoder(TwoTierEncoder(ranks), max_chunks=50), by_ranks),
        (TextEncoder(library_encoder, 50), by_library),
    ]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def assert_valid_packing(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        end_offsets = list(accumulate(segment.length for segment in sequence))
        assert [segment.offset for segment in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= limits.tokens and len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return sequences


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    for encoder, reference_encode in encoders:
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )


def test_rejects_tokenizer_that_does_not_support_chunking():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        LibraryEncoder(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = [b"key%d" % index for index in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.find([*keys, b"", b"key"]).tolist() == [*range(size), -1, -1]


def test_matches_whole_token_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"aa": 257,
        b"aaaa": 258,
    }
    encoded = TwoTierEncoder(ranks)([b"abc", b"abcd", b"aaaaaaa"])
    assert encoded == [
        pack_token_ids([256]),
        pack_token_ids(list(b"abcd")),
        pack_token_ids([258, 257, 97]),
    ]


def test_edge_case_rows_are_encoded_and_decoded(spark, ranks, by_ranks):
    records = make_edge_case_records()
    result = decode_documents(
        encode_documents(documents(spark, records), ranks), ranks
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result
    ) == Counter(
        (doc_id, tuple(by_ranks(text or "")), (text or "").encode())
        for doc_id, text in records
    )
    assert (
        decode_documents(encode_documents(documents(spark, []), ranks), ranks).collect()
        == []
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    schema = "doc_id long, ids array<int>"
    ranks = {b"a": 0, b"c": 2}
    assert collect_row_counts(
        decode_documents(spark.createDataFrame([(1, None)], schema), ranks), "decoded"
    ) == {(b"",): 1}
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_documents(spark.createDataFrame([(1, [0, 1])], schema), ranks).collect()


@pytest.mark.parametrize(
    "count, symbols", [(1, 1), (5, 1), (3, 70_000), (1025, 3), (200_001, 50_000)]
)
def test_rans_round_trips_and_compresses_near_entropy_bound(count, symbols):
    ids = (np.random.default_rng(count).zipf(1.2, count) % symbols).astype("<u4")
    counts = np.bincount(ids)
    table = FrequencyTable.of_counts(counts)
    states, words = table.encode(ids)
    assert np.array_equal(
        FrequencyTable(table.frequencies).decode(states, words, count), ids
    )
    assert 32 * len(words) <= 1.02 * -np.log2(counts[ids] / count).sum()


def test_token_files_round_trip_all_rows_in_doc_id_order(spark, tmp_path, by_library):
    records = make_edge_case_records() + [
        (doc_id, generate_text(80, doc_id)) for doc_id in range(200)
    ]
    random.Random(0).shuffle(records)
    output_dir = str(tmp_path / "to kens")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE)
    write_token_files(
        documents(spark, records),
        output_dir,
        tokenizer_path,
        2,
        block_bytes=2000,
        blocks_per_shard=3,
    )
    (tmp_path / "to kens" / "shards" / "left-by-a-failed-task.rans").write_bytes(
        b"half a file"
    )
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == Counter(
        (doc_id, pack_token_ids([*by_library(text), 2])) for doc_id, text in records
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in records), key=id_order
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) // 4 for row in stored_rows)
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, records), output_dir, tokenizer_path, 2)


def test_empty_table_produces_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path(TOKENIZER_FILE), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("position", [30, -3])
def test_corrupt_token_file_fails_checksum(spark, tmp_path, position):
    write_token_files(
        documents(spark, [(1, generate_text(300, 1))]),
        str(tmp_path),
        vocabulary_path(TOKENIZER_FILE),
        2,
    )
    (shard,) = (tmp_path / "shards").iterdir()
    # Flip one bit in the frequency table or the data block to simulate corruption.
    content = bytearray(shard.read_bytes())
    content[position] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_edge_case_tokens_are_packed_exactly_once(spark, by_library):
    records = make_edge_case_records()
    limits = SequenceLimits()
    examples = tokenize(documents(spark, records), vocabulary_path(TOKENIZER_FILE), 1)
    segments = pack_examples(
        examples.selectExpr("*", "1 AS start", "2 AS prompt"), limits
    ).collect()
    assert_valid_packing(segments, limits)
    assert Counter(
        (segment.doc_id, segment.start, segment.doc_tokens, segment.ids)
        for segment in segments
    ) == Counter(
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 2048]))
        for doc_id, ids in (
            (doc_id, [*by_library(text), 1]) for doc_id, text in records
        )
        for start in range(0, len(ids), 2048)
    )
    assert pack_examples(examples.filter("false")).collect() == []


def test_packing_heuristic_pairs_long_prompts_with_long_answers():
    long_answer, long_prompt = [50, 1, 45], [50, 1, 5]
    sequences = fill_sequences(
        np.array([long_prompt] * 10 + [long_answer] * 10), np.array([100, 8, 50])
    )
    assert [[row_index >= 10 for row_index in sequence] for sequence in sequences] == [
        [True, False]
    ] * 10


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(256, 3, 256),
        SequenceLimits(256, 64, 40),
        SequenceLimits(256, 6, 128),
    ],
)
def test_instruction_data_is_packed_tightly_within_all_limits(spark, limits):
    rng = random.Random(3)
    sizes = [rng.randint(1, 90) for _ in range(4000)] + [1000]
    rows = [
        (doc_id, pack_token_ids(range(size)), rng.randint(0, size))
        for doc_id, size in enumerate(sizes)
    ]
    edge_case_rows = [(None, pack_token_ids([7]), None), (-1, None, 3), (-2, b"", 0)]
    examples = spark.createDataFrame(
        rows + edge_case_rows, "doc_id long, ids binary, asked int"
    ).coalesce(2)
    result = pack_examples(examples, limits, prompt_tokens="asked", pool_size=200)
    segments = result.collect()
    sequences = assert_valid_packing(segments, limits)
    expected_loss_tokens = (
        sum(size - prompt_length for size, (_, _, prompt_length) in zip(sizes, rows))
        + 1
    )
    assert sum(segment.length for segment in segments) == sum(sizes) + 1
    assert sum(segment.loss_tokens for segment in segments) == expected_loss_tokens
    min_sequences = max(
        sum(sizes) / limits.tokens,
        len(segments) / limits.segments,
        expected_loss_tokens / limits.loss_tokens,
    )
    assert len(sequences) < 1.15 * min_sequences
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(result).collect()
    } == {
        sequence_id: b"".join(segment.ids for segment in sequence)
        for sequence_id, sequence in sequences.items()
    }


def test_token_jobs_match_reference_tokenizers_on_sample_corpus(
    spark, data_root, by_ranks, by_library
):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        sorted(
            collect_row_counts(
                read_table(spark, data_dir, "documents"), "doc_id", "text"
            )
        )
    )
    for row in queries.byte_bpe_round_trip(spark, data_dir).collect():
        ids = by_ranks(texts[row.doc_id])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), texts[row.doc_id])
        )
        assert tuple(row)[1:] == (len(ids), *digests)

    expected_ids = {doc_id: [*by_library(text), 2] for doc_id, text in texts.items()}
    start_offsets = accumulate(map(len, expected_ids.values()), initial=0)
    assert sorted(
        map(tuple, queries.token_file_round_trip(spark, data_dir).collect())
    ) == [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(expected_ids.items(), start_offsets)
    ]
    segments = queries.packed_sequences(spark, data_dir).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, expected_ids.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            pack_token_ids(
                [*expected_ids[segment.doc_id][:-1], 1][segment.start :][
                    : segment.length
                ]
            )
        )
