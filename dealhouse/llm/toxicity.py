"""Multi-label toxicity scoring with a classifier chain (Read et al., 2011) of linear models on hashed words and stems.

Each category's logistic regression also takes the probabilities of the preceding categories as features. Training
uses out-of-fold probabilities, so later models learn how reliable they are on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    flat,
    lengths_to_row_indices,
    hash_spans,
    find_word_spans,
)
from dealhouse.llm.documents import (
    DOCUMENT_KEY,
    select_texts,
    sample_training_documents,
)
from dealhouse.operators.sizing import spread

_FEATURE_BITS = 22
_STEM_BYTES = (5, 7, 9)
# Minimum G statistic for a feature to be selected, corresponding to a p-value of about 0.001.
_MIN_G_STATISTIC = 10.0
_L2_PENALTY = 0.1
# A fit has converged when the predicted relative decrease in loss falls below this value.
_TOLERANCE = 1e-10
_FEATURE_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class Features:
    """A sparse matrix of ``count`` texts in COO format: the ``row``, ``feature`` and ``value`` of each entry."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def columns(self, feature_ids: np.ndarray) -> "Features":
        """Select the given features, reindexed by their position in ``feature_ids``."""
        positions = np.full(1 << _FEATURE_BITS, -1, np.int32)
        positions[feature_ids] = np.arange(len(feature_ids))
        column = positions[self.feature]
        entries = np.flatnonzero(column >= 0)
        return Features(
            self.count, self.row[entries], column[entries], self.value[entries]
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row (``X @ weights``), given one weight per feature."""
        return np.bincount(self.row, self.value * weights[self.feature], self.count)

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column (``X.T @ weights``), given one weight per text."""
        return np.bincount(self.feature, self.value * weights[self.row])


@dataclass(frozen=True)
class CategoryModel:
    """One category's model. ``weights`` covers its ``features``, then the preceding categories, then the intercept."""

    category: str
    features: np.ndarray
    weights: np.ndarray

    def predict(self, features: Features, previous_probs: np.ndarray) -> np.ndarray:
        """Return each text's probability, given the probabilities of the preceding categories."""
        return _logistic(
            _build_design_matrix(features, self.features, previous_probs).row_sums(
                self.weights
            )
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 4,
    max_training_documents: int = 12_000,
    max_training_bytes: int = 24 * 2**20,
) -> list[CategoryModel]:
    """Fit a classifier chain on a sample of labelled documents, capped by document count and total bytes.

    ``labels`` has ``doc_id`` and a 0/1 column for each of the ``categories``, which are chained in the given order.
    Null labels are treated as unknown, conflicting labels resolve to 1, and a category with no positive examples is
    never predicted. Identical texts are assigned to the same fold to prevent label leakage.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*(F.max(name).cast("double") for name in categories)).alias("labels")
    )
    sample = spread(
        sample_training_documents(
            docs, doc_labels, max_training_documents, max_training_bytes
        ),
        *DOCUMENT_KEY,
    )
    table = sample.mapInArrow(
        _pack_features, sample.withColumn("text", F.lit(b"")).schema
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    entries, offsets = flat(table["text"].combine_chunks(), _FEATURE_DTYPE)
    features = Features(
        len(table),
        lengths_to_row_indices(np.diff(offsets)).astype(np.int32),
        entries["feature"],
        entries["value"],
    )
    targets = np.array(table["labels"].to_pylist(), float).reshape(-1, len(categories))
    return fit_chain(
        features,
        dict(zip(categories, targets.T)),
        table["text_hash"].to_numpy() % num_folds,
    )


def fit_chain(
    features: Features, targets: dict[str, np.ndarray], fold_ids: np.ndarray
) -> list[CategoryModel]:
    """Fit one model per category on its labelled rows, using out-of-fold probabilities from the preceding models."""
    chain = []
    previous_probs = np.empty((features.count, 0))
    for category, target in targets.items():
        has_label = ~np.isnan(target)
        chain.append(
            _fit_category_model(category, features, previous_probs, target, has_label)
        )
        if len(chain) < len(targets):
            out_of_fold_probs = np.empty(features.count)
            for holdout_mask in (
                fold_ids == fold_id for fold_id in np.unique(fold_ids)
            ):
                model = _fit_category_model(
                    category,
                    features,
                    previous_probs,
                    target,
                    has_label & ~holdout_mask,
                )
                out_of_fold_probs[holdout_mask] = model.predict(
                    features, previous_probs
                )[holdout_mask]
            previous_probs = np.column_stack([previous_probs, out_of_fold_probs])
    return chain


def score_toxicity(
    docs: DataFrame, chain: Sequence[CategoryModel], threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, each ``<category>_probability``, and a ``<category>`` flag set when it reaches ``threshold``.

    The default ``threshold`` is below 0.5 because keeping a toxic document costs more than dropping a clean one. Texts
    are scored in full, without a shuffle. A null, empty or blank text has probability 0.
    """
    names = [f"{model.category}_probability" for model in chain]
    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in names)])
    scored = select_texts(docs).mapInArrow(
        partial(_score_batches, chain, names), schema
    )
    return scored.withColumns(
        {model.category: scored[name] >= threshold for model, name in zip(chain, names)}
    )


def extract_text_features(texts: pa.Array) -> Features:
    """Return hashed counts of lowercase words, prefixes and symbol runs, length-normalized and square-root scaled."""
    data, offsets = flat(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # Typographic quotes, dashes and spaces are the three-byte characters that begin with E2 80.
    in_word[
        np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))[:, None]
        + np.arange(3)
    ] = False
    starts, lengths, word_counts = find_word_spans(in_word, offsets)
    row = lengths_to_row_indices(word_counts)
    words_to_stem = {size: np.flatnonzero(lengths > size) for size in _STEM_BYTES}
    stems = [
        (row[words], starts[words], np.full(len(words), size))
        for size, words in words_to_stem.items()
    ]
    *symbol_spans, symbol_counts = find_word_spans(
        ~in_word & (data > 0x20) & (data != ord(".")) & (data != ord(",")), offsets
    )
    row, starts, lengths = map(
        np.concatenate,
        zip(
            (row, starts, lengths),
            (lengths_to_row_indices(symbol_counts), *symbol_spans),
            *stems,
        ),
    )
    feature = (hash_spans(data, starts, lengths) >> (64 - _FEATURE_BITS)).view(np.int64)
    entries, term_counts = np.unique(row << _FEATURE_BITS | feature, return_counts=True)
    row, feature = entries >> _FEATURE_BITS, entries & ((1 << _FEATURE_BITS) - 1)
    return Features(
        len(texts),
        row,
        feature,
        np.sqrt(term_counts / (1 + word_counts[row] / 200)).astype(np.float32),
    )


def _fit_category_model(
    category: str,
    features: Features,
    previous_probs: np.ndarray,
    target: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryModel:
    """Fit an L2-regularized logistic regression with Newton's method on the features selected by the G-test."""
    is_positive = train_mask & (target > 0)
    if not is_positive.any():
        return CategoryModel(
            category,
            np.empty(0, np.int64),
            np.append(np.zeros(previous_probs.shape[1]), -40.0),
        )
    feature_ids = _select_features(features, is_positive, train_mask)
    design = _build_design_matrix(features, feature_ids, previous_probs)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.row_sums(weights)
        return np.logaddexp(0, np.where(is_positive, -logits, logits))[
            train_mask
        ].sum() + _L2_PENALTY / 2 * (weights @ weights)

    weights = np.zeros(len(feature_ids) + previous_probs.shape[1] + 1)
    while True:
        probs = _logistic(design.row_sums(weights))
        current_loss = compute_loss(weights)
        neg_gradient = (
            design.column_sums(train_mask * (is_positive - probs))
            - _L2_PENALTY * weights
        )
        step = _newton_step(design, train_mask * probs * (1 - probs), neg_gradient)
        if not neg_gradient @ step > _TOLERANCE * current_loss:
            return CategoryModel(category, feature_ids, weights + step)
        while compute_loss(weights + step) > current_loss - (neg_gradient @ step) / 10:
            step /= 2
        weights += step


def _newton_step(
    design: Features, variance: np.ndarray, neg_gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with preconditioned conjugate gradients, which avoids materializing the Hessian."""
    hessian_diag = (
        replace(design, value=design.value**2).column_sums(variance) + _L2_PENALTY
    )
    step = np.zeros(len(neg_gradient))
    residual = neg_gradient
    direction = neg_gradient / hessian_diag
    error = initial_error = residual @ direction
    while error > 1e-3 * initial_error:
        hessian_product = (
            design.column_sums(variance * design.row_sums(direction))
            + _L2_PENALTY * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / hessian_diag), error
        direction = residual / hessian_diag + error / previous_error * direction
    return step


def _select_features(
    features: Features, is_positive: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return the features that are significantly overrepresented in positive texts according to the G-test."""
    candidates, positive_counts = np.unique(
        features.feature[is_positive[features.row]], return_counts=True
    )
    doc_counts = np.bincount(features.feature[train_mask[features.row]])[candidates]
    expected = doc_counts * is_positive.sum() / train_mask.sum()
    negative_counts = doc_counts - positive_counts
    negative_term = negative_counts * np.log(
        np.maximum(negative_counts, 1) / np.maximum(doc_counts - expected, 1e-9)
    )
    g_statistic = np.where(
        positive_counts > expected,
        2 * (positive_counts * np.log(positive_counts / expected) + negative_term),
        0,
    )
    return candidates[g_statistic >= _MIN_G_STATISTIC]


def _build_design_matrix(
    features: Features, feature_ids: np.ndarray, previous_probs: np.ndarray
) -> Features:
    sparse = features.columns(feature_ids)
    dense = np.column_stack([previous_probs, np.ones(features.count)])
    row, column = np.indices(dense.shape)
    feature = np.append(sparse.feature, len(feature_ids) + column)
    return Features(
        features.count,
        np.append(sparse.row, row),
        feature,
        np.append(sparse.value, dense),
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        features = extract_text_features(batch["text"])
        entries = np.rec.fromarrays(
            [features.feature, features.value], _FEATURE_DTYPE
        ).view(np.uint64, np.ndarray)
        packed = to_binary_column(
            entries, np.searchsorted(features.row, np.arange(features.count + 1))
        )
        yield batch.set_column(batch.schema.get_field_index("text"), "text", packed)


def _score_batches(
    chain: Sequence[CategoryModel], names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", max_bytes=2**20):
        features = extract_text_features(batch["text"])
        probs = np.empty((len(batch), 0))
        for model in chain:
            probs = np.column_stack([probs, model.predict(features, probs)])
        has_features = np.bincount(features.row, minlength=len(batch)) > 0
        yield pa.record_batch(
            {"doc_id": batch["doc_id"]} | dict(zip(names, probs.T * has_features))
        )
