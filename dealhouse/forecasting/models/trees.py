"""Gradient-boosted regression trees on a few discrete features (Friedman, 2001).

Under squared error, count and sum are sufficient statistics for rows with identical features. Training therefore
runs on cells, one per feature combination, whose number is bounded by feature cardinality regardless of data size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MIN_DAYS = 1

# Cardinalities of day of month, month and weekday.
CALENDAR_SHAPE = (31, 12, 7)
# Sized so that a batch's cells fit in one CPU core's cache.
_SERIES_PER_BATCH = 12


class Hyperparameters(NamedTuple):
    """Boosting settings. ``leaf_penalty`` is L2 regularization, equal to that many zero-residual rows per leaf."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0


def boost(
    features: np.ndarray,
    sums: np.ndarray,
    counts: np.ndarray,
    model: np.ndarray,
    params: Hyperparameters,
) -> np.ndarray:
    """Train one ensemble per ``model`` index and return the prediction for each cell.

    ``features`` holds zero-based codes, with one row per feature and one column per cell. Cells with a count of 0
    are predicted but do not affect training. The ensembles are independent and only share the arrays.
    """
    # Interleave the models' cells so that consecutive additions hit different bins, avoiding data dependency stalls.
    by_model = np.argsort(model, kind="stable")
    rank_in_model = np.arange(len(model)) - np.searchsorted(
        model[by_model], model[by_model]
    )
    order = by_model[np.argsort(rank_in_model, kind="stable")]
    features = features.take(order, axis=1)
    sums = sums[order]
    counts = counts[order].astype(float)
    model = model[order]

    predictions = (np.bincount(model, sums) / np.bincount(model, counts))[model]
    grower = _TreeGrower(features, counts, model, params)
    for _ in range(params.trees):
        residuals = sums - counts * predictions
        if not residuals.any():
            break
        leaf_ids, leaf_counts = grower.leaves(residuals)
        leaf_values = np.bincount(leaf_ids, residuals) / (
            leaf_counts + params.leaf_penalty
        )
        predictions += (params.learning_rate * leaf_values)[leaf_ids]
    return predictions[np.argsort(order)]


def fit_many(
    first_days: Sequence[int], series: Sequence[np.ndarray], horizon: int
) -> list[np.ndarray]:
    """Fit each series on calendar features and return its fitted values followed by a ``horizon``-day forecast.

    ``first_days`` are the start dates as days since 1970-01-01.
    """
    batches = [
        slice(start, start + _SERIES_PER_BATCH)
        for start in range(0, len(series), _SERIES_PER_BATCH)
    ]
    return [
        values
        for batch in batches
        for values in _fit_batch(first_days[batch], series[batch], horizon)
    ]


def _fit_batch(
    first_days: Sequence[int], series: Sequence[np.ndarray], horizon: int
) -> list[np.ndarray]:
    cells, cell_indices, sums, counts = [], [], [], []
    for first_day, y in zip(first_days, series):
        series_cells, indices = np.unique(
            get_calendar_cells(first_day + np.arange(len(y) + horizon)),
            return_inverse=True,
        )
        cells.append(series_cells)
        cell_indices.append(indices)
        sums.append(np.bincount(indices[: len(y)], y, len(series_cells)))
        counts.append(
            np.bincount(indices[: len(y)], np.ones(len(y)), len(series_cells))
        )
    lengths = list(map(len, cells))
    features = np.array(np.unravel_index(np.concatenate(cells), CALENDAR_SHAPE))
    model = np.repeat(np.arange(len(series)), lengths)
    predictions = boost(
        features, np.concatenate(sums), np.concatenate(counts), model, Hyperparameters()
    )
    return [
        values[indices]
        for values, indices in zip(
            np.split(predictions, np.cumsum(lengths)), cell_indices
        )
    ]


def get_calendar_cells(days: np.ndarray) -> np.ndarray:
    """Return each day's flat index into ``CALENDAR_SHAPE``. Day 0, 1970-01-01, was a Thursday."""
    dates = days.astype("datetime64[D]")
    months = dates.astype("datetime64[M]")
    return np.ravel_multi_index(
        ((dates - months).astype(int), months.astype(int) % 12, (days + 3) % 7),
        CALENDAR_SHAPE,
    )


class _TreeGrower:
    """Grows one tree per model in a single pass. Splits are indexed by feature and threshold (highest code on the left).

    Uses histogram subtraction: only the smaller side of a split moves to a new node, so most cells keep their
    bins and are not recounted.
    """

    def __init__(
        self,
        features: np.ndarray,
        counts: np.ndarray,
        model: np.ndarray,
        params: Hyperparameters,
    ):
        self._counts = counts
        self._model = model
        self._settings = params
        self._sizes = features.max(axis=1) + 1
        self._roots = model.max() + 1
        self._room = self._roots << max(params.depth - 1, 0)
        self._first_bins = features * self._room
        self._root_counts = self._left_of_each_split(
            self._first_bins + model, counts, self._roots
        )
        # Flat lookup table of right and left masks per distinct cell and split. ``_first_answer`` is each cell's offset.
        _, unique_indices, inverse = np.unique(
            np.ravel_multi_index(features, self._sizes), True, True
        )
        thresholds = np.concatenate([np.arange(size) for size in self._sizes])
        goes_right = (
            np.repeat(features.T[unique_indices], self._sizes, axis=1) > thresholds
        )
        self._answers, self._first_answer = (
            np.hstack([goes_right, ~goes_right]).ravel(),
            2 * self._sizes.sum() * inverse,
        )

    def leaves(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grow the trees on ``residuals`` and return each cell's leaf index and each leaf's row count."""
        node_ids = self._model.copy()
        bins = self._first_bins + self._model
        left_count = self._root_counts
        row_counts = left_count[-1]
        num_splits = len(left_count)
        for remaining_levels in reversed(range(self._settings.depth)):
            num_nodes = len(row_counts)
            left_sum = self._left_of_each_split(bins, residuals, num_nodes)
            splits = _find_best_splits(
                left_sum, left_count, self._settings.leaf_penalty
            )
            parents = np.flatnonzero(splits < num_splits - 1)
            left_sizes = left_count[splits, np.arange(num_nodes)]
            lookup_indices = (splits + num_splits * (2 * left_sizes < row_counts))[
                node_ids
            ]
            lookup_indices += self._first_answer
            moved_cells = np.flatnonzero(self._answers[lookup_indices])
            child_offsets = (np.cumsum(splits < num_splits - 1) - 1)[
                node_ids[moved_cells]
            ]
            node_ids[moved_cells] = num_nodes + child_offsets
            smaller_sizes = np.minimum(left_sizes, row_counts - left_sizes)
            row_counts = np.append(row_counts - smaller_sizes, smaller_sizes[parents])
            if not (remaining_levels and len(parents)):
                break
            moved_bins = [
                feature_bins[moved_cells] + child_offsets
                for feature_bins in self._first_bins
            ]
            moved_count = self._left_of_each_split(
                moved_bins, self._counts[moved_cells], len(parents)
            )
            left_count = np.hstack([left_count, moved_count])
            left_count[:, parents] -= moved_count
            np.add(self._first_bins, node_ids, out=bins)
        return node_ids, row_counts

    def _left_of_each_split(
        self, bins: Sequence[np.ndarray], weights: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        left_totals = np.empty((self._sizes.sum(), num_nodes))
        start = 0
        for feature_bins, size in zip(bins, self._sizes):
            histogram = np.empty((size, self._room))
            histogram[:, :num_nodes] = 0
            np.add.at(histogram.ravel(), feature_bins, weights)
            np.cumsum(
                histogram[:, :num_nodes], axis=0, out=left_totals[start : start + size]
            )
            start += size
        return left_totals


def _find_best_splits(
    left_sum: np.ndarray, left_count: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each node's best split. The last candidate sends all rows left, so "no split" is scored like any other."""
    right_sum = left_sum[-1] - left_sum
    right_count = left_count[-1] - left_count
    is_empty = (left_count[:-1] == 0) | (right_count[:-1] == 0)
    right_count += penalty
    right_sum *= right_sum
    right_sum /= right_count
    scores = np.square(left_sum)
    scores /= np.add(left_count, penalty, out=right_count)
    scores += right_sum
    np.putmask(scores[:-1], is_empty, -1)
    return scores.argmax(axis=0)
