"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), stored and applied as a table.

Text is split into words on ASCII whitespace, and n-grams are 64-bit hashes. The model is stored in additive form:
the log probability of a text is the sum of its n-gram weights, and unseen n-grams have weight zero. An n-gram's weight
is its log-probability gain over backing off, plus the log of its own backoff mass as a context. Scoring is therefore
a join and a sum. Weights are fixed-point integers in micro-nats, so results do not depend on summation order.

N-grams take several times the space of their source text, so they are shuffled as packed binary payloads (parcels).
Large corpora are processed in several passes, each of which cleans up its shuffle files. Scores do not depend on the
number of shards or passes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.arrays import (
    GOLDEN_RATIO,
    split_batches_by_bytes,
    changes,
    lengths_to_offsets,
    concat_ranges,
    hash_words,
)
from dealhouse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    checkpoint_and_clean_shuffle,
    text_or_empty,
)
from dealhouse.llm.parcels import (
    PARCEL_SCHEMA,
    Shard,
    by_shard,
    compress_array,
    deal,
    pack_runs_by_shard,
    decompress_array,
    in_shards,
    concat_in_batches,
    map_shards,
    get_shard_ids,
    sum_by_key,
    unpack,
)
from dealhouse.operators.joins import union_all

# Hashes reserved for the begin-of-text and end-of-text tokens.
_BEGIN, _END = 1, 2
# Unigrams back off to a uniform distribution over an open vocabulary of this size.
OPEN_VOCABULARY_SIZE = 2**32
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_UNITS_PER_NAT = 1e6
_UNITS_PER_COUNT = 1e7
_MIN_TEXT_BYTES_PER_TASK = 2**21
_TEXT_BYTES_PER_SHARD = 6 * 2**20
_SCORED_BYTES_PER_SHARD = 2**29
_MAX_PASSES = 12
_MIN_HOT_NGRAM_FREQUENCY = 8

# Parcel kinds and their columns.
_COUNT_OF_COUNTS = (
    0  # 8 * size + count capped at 5, number of n-grams, sum of their counts
)
_COUNTS = 1  # context or unigram, the words after the first, adjusted count, frequency
_PROBABILITIES = 2  # n-gram, probability
_TERMS = 3  # lower-order suffix, n-gram, discounted probability, context backoff mass, default backoff weight, frequency
_WEIGHTS = 4  # n-gram, partial weight, frequency
_SUMS = 5  # document, weight, predicted word count, row count
_LOOKUPS = 6  # runs of n-grams, each keyed by document

_TOKEN_BLOCK_SCHEMA = "bytes long, length long, words binary, places binary"
_TOTALS_SCHEMA = "document long, weight long, predicted long, rows long"


class Model(NamedTuple):
    """A trained model: packed n-gram ``weights``, the number of ``shards``, and the base weight added per word."""

    weights: DataFrame
    shards: int
    per_word: int


def train_model(
    training_docs: DataFrame, order: int = 3, bytes_per_pass: int = 10 * 2**20
) -> Model:
    """Train a model on all ``training_docs``, in up to 12 passes of roughly ``bytes_per_pass`` or more each.

    Passes partition the n-grams by the hash range of their second-to-last word. This keeps each n-gram in the same
    pass as all n-grams that share its context and all that it backs off to, except unigrams. An initial series of
    passes computes the unigrams and the discounts.
    """
    corpus_df = training_docs.select(text_or_empty().alias("text"))
    corpus_df = checkpoint_and_clean_shuffle(
        corpus_df.mapInArrow(partial(_tokenize_batches, order), _TOKEN_BLOCK_SCHEMA)
    )
    text_bytes = corpus_df.agg(F.sum("bytes")).first()[0] or 0
    parallelism = training_docs.sparkSession.sparkContext.defaultParallelism
    num_passes = min(text_bytes // bytes_per_pass + 1, _MAX_PASSES)
    shards = max(
        text_bytes // num_passes // _TEXT_BYTES_PER_SHARD + 1,
        _get_num_tasks(text_bytes // num_passes, parallelism),
    )
    model_shards = _MAX_PASSES * max(
        text_bytes // _MAX_PASSES // _TEXT_BYTES_PER_SHARD + 1,
        _get_num_tasks(text_bytes, parallelism),
    )
    count_ngrams = partial(
        _count_ngrams_by_order, corpus_df.coalesce(shards), order, shards, num_passes
    )

    unigrams_df = union_all(
        checkpoint_and_clean_shuffle(count_ngrams(pass_index)[0])
        for pass_index in range(num_passes)
    )
    unigrams_df = checkpoint_and_clean_shuffle(
        map_shards(by_shard(unigrams_df, shards), _count_unigrams, shards)
    )
    count_of_counts = sum_by_key(
        map(
            unpack,
            unigrams_df.where(F.col("kind") == _COUNT_OF_COUNTS).toArrow().to_pylist(),
        ),
        3,
    )
    discounts, total, backoff = _estimate_smoothing_params(count_of_counts, order)
    unigrams_df = checkpoint_and_clean_shuffle(
        map_shards(
            by_shard(unigrams_df, shards),
            _emit_unigram_weights,
            discounts[1],
            total,
            backoff,
            shards,
            model_shards,
        )
    )

    is_weight = F.col("kind") == _WEIGHTS
    default_backoffs = _compute_default_backoff_weights(discounts)
    weight_dfs = [unigrams_df.where(is_weight)]
    for pass_index in range(num_passes if order > 1 else 0):
        lower_order_df = unigrams_df.where(~is_weight).coalesce(shards)
        for size, counts_df in enumerate(count_ngrams(pass_index)[1:], 2):
            terms_df = map_shards(
                counts_df,
                _emit_interpolation_terms,
                size,
                discounts[size],
                default_backoffs,
                shards,
                model_shards,
            ).union(lower_order_df)
            lower_order_df = map_shards(
                by_shard(terms_df, shards),
                _interpolate,
                shards if size < order else 0,
                model_shards,
            )
        weight_dfs.append(checkpoint_and_clean_shuffle(lower_order_df))
    per_word_weight = round(math.log(backoff) * _UNITS_PER_NAT) - round(
        math.log(OPEN_VOCABULARY_SIZE) * _UNITS_PER_NAT
    )
    return Model(
        union_all(weight_dfs).coalesce(model_shards // _MAX_PASSES),
        model_shards,
        per_word_weight,
    )


def estimate_modified_discounts(
    count_of_counts: Mapping[int, int],
) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    base_discount = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * base_discount * n[count + 1] / n[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0.001 else FALLBACK_DISCOUNTS


def score_documents(
    docs: DataFrame,
    model: Model,
    order: int = 3,
    max_hot_ngrams: int = 400_000,
    bytes_per_pass: int = 2**25,
) -> DataFrame:
    """Return each document's key, ``n_words`` and per-word ``log_perplexity``, which counts end-of-text as a word.

    The most frequent n-grams would be hot join keys, so up to ``max_hot_ngrams`` of them (16 bytes each) are
    broadcast and summed map-side. The rest are joined to the model's shards, in one pass for each ``bytes_per_pass``
    of text, up to 12. Each pass rescans ``docs`` and handles a disjoint range of shards, so each weight is shuffled
    once regardless of corpus size. Neither limit affects the scores.
    """
    texts_df = select_keyed_texts(docs).withColumn(
        "document", F.xxhash64(*DOCUMENT_KEY)
    )
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sc = docs.sparkSession.sparkContext
    num_passes = min(text_bytes // bytes_per_pass + 1, _MAX_PASSES)
    num_tasks = _get_num_tasks(
        text_bytes, max(model.shards // _MAX_PASSES, sc.defaultParallelism)
    )
    shards = text_bytes // _SCORED_BYTES_PER_SHARD + 1
    hot_broadcast = sc.broadcast(_collect_hot_weights(model, max_hot_ngrams))
    model = _ensure_min_shards(model, num_passes * num_tasks)
    partial_sum_dfs = []
    for pass_index in range(num_passes):
        shard_range = range(
            model.shards * pass_index // num_passes,
            model.shards * (pass_index + 1) // num_passes,
        )
        emit_lookups = partial(
            _emit_lookups,
            order,
            model.per_word,
            model.shards,
            shards,
            hot_broadcast,
            shard_range,
        )
        lookups_df = (
            texts_df.select("document", "text")
            .coalesce(max(num_tasks, shards))
            .mapInArrow(emit_lookups, PARCEL_SCHEMA)
        )
        weights_df = model.weights.where(
            F.col("shard").between(shard_range[0], shard_range[-1])
        )
        joined_df = map_shards(
            by_shard(lookups_df.union(weights_df), num_tasks), _look_up, shards
        )
        partial_sum_dfs.append(
            checkpoint_and_clean_shuffle(
                map_shards(by_shard(joined_df, shards), _sum_shard_weights, shards)
            )
        )
    totals_df = map_shards(
        by_shard(union_all(partial_sum_dfs).coalesce(shards), shards),
        _emit_document_totals,
        schema=_TOTALS_SCHEMA,
    )
    return totals_df.join(
        texts_df.select("document", *DOCUMENT_KEY).distinct(), "document"
    ).select(
        *DOCUMENT_KEY,
        (F.expr("predicted DIV rows") - 1).alias("n_words"),
        (-F.col("weight") / F.col("predicted") / _UNITS_PER_NAT).alias(
            "log_perplexity"
        ),
    )


def _get_num_tasks(text_bytes: int, max_tasks: int) -> int:
    return min(text_bytes // _MIN_TEXT_BYTES_PER_TASK + 1, max_tasks)


def _count_ngrams_by_order(
    tokens_df: DataFrame, order: int, shards: int, num_passes: int, number: int
) -> list[DataFrame]:
    """Compute raw counts for the highest order, and continuation counts (distinct preceding words) for lower orders.

    Returns one DataFrame of parcels per order, starting with unigrams. All but the unigrams are partitioned by shard.
    """
    counts_df = tokens_df.mapInArrow(
        partial(_emit_training_ngrams, order, shards, num_passes, number), PARCEL_SCHEMA
    )
    counts_by_order = []
    for size in range(order, 1, -1):
        counts_by_order.insert(0, by_shard(counts_df, shards))
        counts_df = map_shards(
            counts_by_order[0], _emit_continuation_counts, size, shards
        )
    return [counts_df, *counts_by_order]


def _estimate_smoothing_params(
    count_of_counts: np.ndarray, order: int
) -> tuple[np.ndarray, int, float]:
    """Return the fixed-point discounts by n-gram size and count, and the unigram total count and backoff mass."""
    num_ngrams, count_sums = np.zeros((2, order + 1, 8), np.int64)
    indices = count_of_counts[0].astype(np.int64)
    num_ngrams.flat[indices], count_sums.flat[indices] = count_of_counts[1:].astype(
        np.int64
    )
    discounts = [
        (0, *estimate_modified_discounts(dict(enumerate(histogram))))
        for histogram in num_ngrams.tolist()
    ]
    discounts = np.rint(np.array(discounts) * _UNITS_PER_COUNT)
    total = int(count_sums[1].sum())
    total_discount = (
        num_ngrams[1] @ discounts[1].take(np.arange(8), mode="clip") / _UNITS_PER_COUNT
    )
    return discounts, total, total_discount / total if total else 1.0


def _compute_default_backoff_weights(discounts: np.ndarray) -> list[int]:
    """Return the default backoff weight for each n-gram size, which is stored together with the n-gram's gain.

    Most multi-word contexts are followed by a single word exactly once, and so have the same backoff mass. With that
    as the default, only the remaining contexts need a second record, which holds the difference.
    """
    return [
        0,
        0,
        *_to_fixed_point(np.log(discounts[3:, 1] / _UNITS_PER_COUNT)).tolist(),
        0,
    ]


def _ensure_min_shards(model: Model, shards: int) -> Model:
    """Reshard a small model to at least ``shards`` shards, so that lookups for a large corpus can use as many tasks."""

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            deal(_WEIGHTS, shards, table) for table in _unpack_tables(batches)
        )

    if model.shards >= shards:
        return model
    return Model(
        checkpoint_and_clean_shuffle(model.weights.mapInArrow(reshard, PARCEL_SCHEMA)),
        shards,
        model.per_word,
    )


def _collect_hot_weights(model: Model, limit: int) -> np.ndarray:
    """Collect the most frequent n-grams and their weights to the driver.

    Both parts of a weight have the same frequency, so the cutoff never separates them.
    """
    frequent_df = model.weights.mapInArrow(
        _filter_frequent_weights, "gram long, weight long, uses long"
    )
    frequencies, record_counts = (
        column.to_numpy()
        for column in frequent_df.groupBy("uses")
        .count()
        .toArrow()
        .sort_by("uses")
        .columns
    )
    frequency_cutoff = int(
        frequencies[np.cumsum(record_counts[::-1])[::-1] > limit].max(initial=0)
    )
    hot_weights = (
        frequent_df.where(F.col("uses") > frequency_cutoff)
        .groupBy("gram")
        .sum("weight")
        .toArrow()
    )
    return np.stack(
        [column.to_numpy().view(np.uint64) for column in hot_weights.columns]
    )


def _unpack_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return concat_in_batches(
        unpack(parcel)
        for batch in split_batches_by_bytes(batches, "payload")
        for parcel in batch.to_pylist()
    )


def _filter_frequent_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in _unpack_tables(batches):
        frequent_weights = table.compress(table[2] > 0, axis=1).view(np.int64)
        yield pa.record_batch(list(frequent_weights), names=["gram", "weight", "uses"])


def _tokenize_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and hash the texts once for all passes. The tokens of each block are dictionary-encoded."""
    for block in split_batches_by_bytes(batches, "text", max_bytes=2**23):
        tokens = [
            _tokenize_with_padding(batch["text"], order)[0]
            for batch in split_batches_by_bytes([block], "text", max_bytes=2**18)
        ]
        token_ids, vocabulary = pd.factorize(np.concatenate(tokens))
        encoded_columns = {
            "words": [vocabulary.tobytes()],
            "places": [compress_array(token_ids.astype(np.uint32))],
        }
        yield pa.record_batch(
            {"bytes": [block.nbytes], "length": [len(token_ids)], **encoded_columns}
        )


def _tokenize_with_padding(
    column: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of texts padded with begin and end tokens, plus each text's offsets and word count."""
    words, word_counts = hash_words(column)
    offsets = lengths_to_offsets(word_counts + order + 1)
    tokens = np.full(offsets[-1], _BEGIN, np.uint64)
    tokens[concat_ranges(offsets[:-1] + order, word_counts)] = words
    tokens[offsets[1:] - 1] = _END
    return tokens, offsets, word_counts


def _extend_ngram_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Append a word to an n-gram hash. Word hashes are already well mixed, so a polynomial hash is sufficient."""
    return context * GOLDEN_RATIO + word


def _build_count_table(
    words: Sequence[np.ndarray], frequencies: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            reduce(_extend_ngram_hash, words[1:-1], words[0]),
            *words[1:],
            np.ones_like(frequencies),
            frequencies,
        ]
    )


def _get_ngram_hashes(counts: np.ndarray) -> np.ndarray:
    return _extend_ngram_hash(counts[0], counts[-3]) if len(counts) > 3 else counts[0]


def _merge_counts(tables: Iterator[np.ndarray], size: int) -> np.ndarray:
    return sum_by_key(tables, size + 2, size, _get_ngram_hashes)


def _emit_training_ngrams(
    order: int,
    shards: int,
    num_passes: int,
    number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_block_counts(block: dict) -> np.ndarray:
        vocabulary = np.frombuffer(block["words"], np.uint64)
        token_ids = decompress_array(block["places"], block["length"], np.uint32)
        end_positions = (
            np.flatnonzero(
                (get_shard_ids(vocabulary, num_passes) == number).take(token_ids[:-1])
            )
            + 1
        )
        end_positions = end_positions[vocabulary[token_ids[end_positions]] != _BEGIN]
        ngram_words = [
            vocabulary[token_ids[end_positions - lag]] for lag in reversed(range(order))
        ]
        return _build_count_table(ngram_words, np.ones(len(end_positions), np.uint64))

    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for table in concat_in_batches(map(build_block_counts, blocks)):
        yield from deal(_COUNTS, shards, _merge_counts([table], order))


def _aggregate_shard_counts(size: int, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's merged counts, and their count-of-counts combined with those received from higher orders."""
    higher_order_histogram = sum_by_key(shard.tables(_COUNT_OF_COUNTS), 3)
    counts = _merge_counts(shard.tables(_COUNTS), size)
    count, num_ngrams = np.unique(counts[-2], return_counts=True)
    num_ngrams = num_ngrams.astype(np.uint64)
    return counts, sum_by_key(
        [
            higher_order_histogram,
            np.stack([8 * size + np.minimum(count, 5), num_ngrams, count * num_ngrams]),
        ],
        3,
    )


def _emit_continuation_counts(
    size: int, shards: int, shard: Shard
) -> Iterator[pa.RecordBatch]:
    counts, count_of_counts = _aggregate_shard_counts(size, shard)
    yield from deal(_COUNT_OF_COUNTS, shards, count_of_counts)
    yield from deal(
        _COUNTS,
        shards,
        _merge_counts([_build_count_table(counts[1:size], counts[-1])], size - 1),
    )


def _count_unigrams(shards: int, shard: Shard) -> Iterator[pa.RecordBatch]:
    counts, count_of_counts = _aggregate_shard_counts(1, shard)
    yield from deal(_COUNT_OF_COUNTS, shards, count_of_counts)
    yield from deal(_COUNTS, shards, counts)


def _apply_discounts(count: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return count - discounts[np.minimum(count, 3)] / _UNITS_PER_COUNT


def _emit_interpolation_terms(
    size: int,
    discounts: np.ndarray,
    default_backoffs: Sequence[int],
    shards: int,
    model_shards: int,
    shard: Shard,
) -> Iterator[pa.RecordBatch]:
    """Emit a shard's context weights, and each n-gram's interpolation terms keyed by the suffix that it backs off to.

    Two cases get no default backoff weight: an n-gram that ends a text is never a context, and the begin-of-text
    context has no gain.
    """
    counts = _merge_counts(shard.tables(_COUNTS), size)
    (contexts, context_indices), (last_words, count, frequencies) = (
        np.unique(counts[0], return_inverse=True),
        counts[-3:],
    )
    context_totals = np.bincount(context_indices, count)
    backoffs = (
        np.bincount(context_indices, discounts[np.minimum(count, 3)])
        / _UNITS_PER_COUNT
        / context_totals
    )
    suffixes = reduce(_extend_ngram_hash, counts[1:size])
    discounted_probs = (
        _apply_discounts(count, discounts) / context_totals[context_indices]
    )
    default_backoff = np.where(last_words == _END, 0, default_backoffs[size])
    yield from deal(
        _TERMS,
        shards,
        [
            suffixes,
            _get_ngram_hashes(counts),
            discounted_probs,
            backoffs[context_indices],
            default_backoff,
            frequencies,
        ],
    )
    begin_context = reduce(
        _extend_ngram_hash, np.full((size - 1, 1), _BEGIN, np.uint64)
    )
    residual_weights = _to_fixed_point(np.log(backoffs)) - np.where(
        contexts == begin_context, 0, default_backoffs[size - 1]
    )
    yield from _emit_weights(
        model_shards,
        contexts,
        residual_weights,
        np.bincount(context_indices, frequencies).astype(np.uint64),
    )


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * _UNITS_PER_NAT).astype(np.int64)


def _emit_weights(
    model_shards: int, ngrams: np.ndarray, weights: np.ndarray, frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    columns = [ngrams, weights, frequencies * (frequencies >= _MIN_HOT_NGRAM_FREQUENCY)]
    return deal(
        _WEIGHTS, model_shards, [column.compress(weights != 0) for column in columns]
    )


def _emit_unigram_weights(
    discounts: np.ndarray,
    total: int,
    backoff: float,
    shards: int,
    model_shards: int,
    shard: Shard,
) -> Iterator[pa.RecordBatch]:
    for words, count, frequencies in concat_in_batches(shard.tables(_COUNTS)):
        discounted_probs = _apply_discounts(count, discounts) / total
        backoff_prob = backoff / OPEN_VOCABULARY_SIZE
        yield from deal(
            _PROBABILITIES, shards, [words, discounted_probs + backoff_prob]
        )
        yield from _emit_weights(
            model_shards,
            words,
            _to_fixed_point(np.log1p(discounted_probs / backoff_prob)),
            frequencies,
        )


def _interpolate(
    shards: int, model_shards: int, shard: Shard
) -> Iterator[pa.RecordBatch]:
    """Emit each n-gram's log-probability gain and, if ``shards`` is nonzero, its probability for the next order."""
    lower_ngrams, lower_probs = sum_by_key(shard.tables(_PROBABILITIES), 2)
    for (
        suffixes,
        ngrams,
        discounted_probs,
        backoff,
        default_backoff,
        frequencies,
    ) in concat_in_batches(shard.tables(_TERMS)):
        discounted_probs = discounted_probs.view(float)
        backoff_probs = (
            backoff.view(float)
            * lower_probs.view(float)[np.searchsorted(lower_ngrams, suffixes)]
        )
        if shards:
            yield from deal(
                _PROBABILITIES, shards, [ngrams, discounted_probs + backoff_probs]
            )
        yield from _emit_weights(
            model_shards,
            ngrams,
            _to_fixed_point(np.log1p(discounted_probs / backoff_probs))
            + default_backoff.view(np.int64),
            frequencies,
        )
    yield from shard.unopened(_WEIGHTS)


def _build_weight_index(
    ngrams: np.ndarray, weights: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Build an n-gram lookup index and its weights. Missing n-grams map to position -1, which holds a zero weight."""
    return pd.Index(ngrams), np.append(weights, np.uint64(0))


def _build_sum_table(
    doc_keys: np.ndarray, starts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.vstack(
        [
            doc_keys,
            np.add.reduceat(weights, starts),
            np.zeros((2, len(starts)), np.uint64),
        ]
    )


def _emit_lookups(
    order: int,
    per_word_weight: int,
    model_shards: int,
    shards: int,
    hot_broadcast: Broadcast,
    wanted: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For the ``wanted`` model shards, emit map-side partial sums and lookups for n-grams that were not broadcast."""
    hot_index, hot_weights = _build_weight_index(
        *hot_broadcast.value.compress(
            in_shards(hot_broadcast.value[0], wanted, model_shards), axis=1
        )
    )
    partial_sums = []

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets, word_counts = _tokenize_with_padding(batch["text"], order)
        doc_keys = batch["document"].to_numpy()
        ngrams = np.tile(tokens, (order, 1))
        if wanted.start == 0:
            partial_sums.append(
                np.stack(
                    [
                        doc_keys,
                        per_word_weight * (word_counts + 1),
                        word_counts + 1,
                        word_counts >= 0,
                    ]
                ).view(np.uint64)
            )
        for higher_ngrams, contexts in zip(ngrams[1:], ngrams):
            higher_ngrams[1:] = _extend_ngram_hash(contexts[:-1], tokens[1:])
        is_selected = np.stack(list(in_shards(ngrams, wanted, model_shards)), axis=1)
        is_selected[offsets[:-1, None] + np.arange(order - 1)] = False
        end_positions, order_indices = np.divmod(np.flatnonzero(is_selected), order)
        ngram_doc_keys = np.repeat(
            doc_keys.view(np.uint64), np.diff(np.searchsorted(end_positions, offsets))
        )
        return np.stack(
            [ngram_doc_keys, ngrams.take(order_indices * len(tokens) + end_positions)]
        )

    for ngram_doc_keys, ngrams in concat_in_batches(
        map(extract_ngrams, split_batches_by_bytes(batches, "text", max_bytes=2**18))
    ):
        hot_positions = hot_index.get_indexer(ngrams)
        starts = np.flatnonzero(changes(ngram_doc_keys))
        yield from pack_runs_by_shard(
            _LOOKUPS,
            model_shards,
            ngram_doc_keys.compress(hot_positions < 0),
            ngrams.compress(hot_positions < 0),
        )
        yield from deal(
            _SUMS,
            shards,
            sum_by_key(
                [
                    *partial_sums,
                    _build_sum_table(
                        ngram_doc_keys[starts], starts, hot_weights[hot_positions]
                    ),
                ],
                4,
            ),
        )
        partial_sums.clear()
    yield from deal(_SUMS, shards, sum_by_key(partial_sums, 4))


def _look_up(shards: int, shard: Shard) -> Iterator[pa.RecordBatch]:
    ngram_index, weights = _build_weight_index(
        *sum_by_key((table[:2] for table in shard.tables(_WEIGHTS)), 2)
    )
    lookup_sums = (
        _build_sum_table(
            doc_keys,
            lengths_to_offsets(lengths.view(np.int64))[:-1],
            weights[ngram_index.get_indexer(ngrams)],
        )
        for doc_keys, lengths, ngrams in shard.runs(_LOOKUPS)
    )
    for partial_sums in concat_in_batches(chain(shard.tables(_SUMS), lookup_sums)):
        yield from deal(
            _SUMS,
            shards,
            sum_by_key(
                [partial_sums.compress(partial_sums[1:].any(axis=0), axis=1)], 4
            ),
        )


def _sum_shard_weights(shards: int, shard: Shard) -> Iterator[pa.RecordBatch]:
    return deal(_SUMS, shards, sum_by_key(shard.tables(_SUMS), 4))


def _emit_document_totals(shard: Shard) -> Iterator[pa.RecordBatch]:
    totals = sum_by_key(shard.tables(_SUMS), 4).view(np.int64)
    yield pa.record_batch(
        list(totals), names=["document", "weight", "predicted", "rows"]
    )
