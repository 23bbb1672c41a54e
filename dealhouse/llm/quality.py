"""Quality filtering by perplexity under a model trained on trusted text, with a separate threshold per language."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    select_keyed_texts,
    checkpoint_and_clean_shuffle,
    sample_training_documents,
)
from dealhouse.llm.kneser_ney import score_documents, train_model
from dealhouse.operators.joins import join_lookup, prune_by_keys

_BINS_PER_NAT = 100


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.95,
    tolerance: float = 20.0,
    min_held_out: int = 5,
    max_training_documents: int | None = None,
    max_training_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``max_perplexity`` and ``kept``.

    A Kneser-Ney model of the given ``order`` is trained on half of the documents in ``trusted_ids``, so its n-gram
    counts grow with the trusted text across all languages. Every document is scored on its full text. The held-out
    trusted documents set each language's threshold: ``tolerance`` times the ``quantile`` of their distinct texts'
    perplexities. Because the threshold is calibrated on trusted text, a clean corpus loses very few documents.

    For a quick trial, set ``max_training_documents`` to train on a sample of the training split, not stratified by
    language. ``max_training_bytes`` applies only to that sample.

    Texts with no words are rejected. A language with fewer than ``min_held_out`` held-out documents gets a null
    threshold and has no other rejections. A null ``lang`` is treated as a separate language. ``trusted_ids`` may
    contain duplicate, null or unknown IDs.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    train_ids = trusted_ids.filter(F.xxhash64("doc_id") < 0)
    if max_training_documents is None:
        train_docs = select_keyed_texts(
            prune_by_keys(docs, train_ids).join(train_ids, "doc_id", "semi")
        ).distinct()
        train_hashes = (
            docs.select("doc_id", *key_columns())
            .join(train_ids, "doc_id", "semi")
            .select("text_hash")
            .distinct()
        )
    else:
        train_docs = checkpoint_and_clean_shuffle(
            sample_training_documents(
                docs, train_ids, max_training_documents, max_training_bytes
            )
        )
        train_hashes = F.broadcast(train_docs.select("text_hash"))
    scores = score_documents(docs, train_model(train_docs, order), order)
    keyed_docs = docs.select(
        *key_columns(),
        "doc_id",
        "lang",
        F.array(F.col("lang").cast("string")).alias("language"),
    )
    scored_docs = checkpoint_and_clean_shuffle(
        join_lookup(keyed_docs, scores, DOCUMENT_KEY, "inner")
    )
    held_out = scored_docs.filter(F.col("n_words") > 0).join(
        trusted_ids, "doc_id", "semi"
    )
    held_out = join_lookup(held_out, train_hashes, ["text_hash"], "anti")
    held_out = held_out.select("language", "text_hash", "log_perplexity").distinct()
    thresholds = _perplexity_thresholds(held_out, quantile, tolerance, min_held_out)
    return join_lookup(scored_docs, thresholds, ["language"]).select(
        *DOCUMENT_KEY,
        "doc_id",
        "lang",
        "n_words",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp("limit").alias("max_perplexity"),
        (
            (F.col("n_words") > 0)
            & F.coalesce(F.col("log_perplexity") <= F.col("limit"), F.lit(True))
        ).alias("kept"),
    )


def _perplexity_thresholds(
    held_out: DataFrame, quantile: float, tolerance: float, min_held_out: int
) -> DataFrame:
    """Compute the log-perplexity threshold for each language.

    Binning to 0.01 nat leaves a few thousand values per language, whose counts are aggregated before the shuffle.
    """
    binned_quantile = F.percentile(
        F.ceil(F.col("log_perplexity") * _BINS_PER_NAT), quantile
    )
    threshold = binned_quantile / _BINS_PER_NAT + math.log(tolerance)
    return held_out.groupBy("language").agg(
        F.when(F.count("*") >= min_held_out, threshold).alias("limit")
    )
