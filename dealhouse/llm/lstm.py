"""A bidirectional LSTM (Hochreiter and Schmidhuber, 1997) that scores each item in a sequence.

Variable-length sequences are concatenated into one matrix and processed as a packed batch, longest first, without
padding. The first axis of the recurrent weights and states is the direction.
"""

from collections.abc import Sequence

import numpy as np

from dealhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)


class SequenceLabeller:
    """An embedding layer, forward and backward LSTMs, and a logistic output layer over all three."""

    def __init__(
        self,
        input_size: int,
        width: int = 48,
        hidden: int = 16,
        seed: int = 0,
        dtype: type = np.float32,
    ):
        self._random = np.random.default_rng(seed)
        shapes = {
            "embed": (input_size, width),
            "input": (2, width, 4 * hidden),
            "recurrent": (2, hidden, 4 * hidden),
            "bias": (2, 1, 4 * hidden),
            "output": (width + 2 * hidden,),
        }
        self.weights = {
            name: self._random.normal(0, 0.1, shape).astype(dtype)
            for name, shape in shapes.items()
        }
        self.weights["bias"][..., hidden : 2 * hidden] += 1

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Project each feature vector to the low-dimensional embedding that ``scores`` takes as input."""
        return np.maximum(features @ self.weights["embed"], 0)

    def scores(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit of each item in concatenated sequences of the given ``lengths``."""
        return (
            self._forward(embeddings, *_build_timestep_schedule(lengths))[0]
            @ self.weights["output"]
        )

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        batch_size: int = 24,
    ) -> None:
        """Train on ``(features, labels)`` sequences with Adam, weight decay and linear learning rate decay."""
        first_moment, second_moment = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            features, labels = zip(
                *(
                    examples[index]
                    for index in self._random.integers(len(examples), size=batch_size)
                )
            )
            lengths = np.array([len(sequence) for sequence in labels])
            learning_rate = 0.03 * (1 - step / (steps + 1))
            for name, gradient in self.gradients(
                np.concatenate(features), lengths, np.concatenate(labels)
            ).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                update = (
                    first_moment[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-4)
                )
                self.weights[name] -= learning_rate * (
                    update + 0.05 * self.weights[name]
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights, embeddings, (order, timesteps) = (
            self.weights,
            self.embed(features),
            _build_timestep_schedule(lengths),
        )
        output_features, gates, cells, states = self._forward(
            embeddings, order, timesteps
        )
        d_logits = (_sigmoid(output_features @ weights["output"]) - labels) / len(
            labels
        )
        width = embeddings.shape[1]
        hidden = states.shape[2]
        d_embeddings, *d_directions = np.split(
            np.outer(d_logits, weights["output"]), [width, width + hidden], axis=1
        )
        d_states = np.stack(
            [gradient[positions] for gradient, positions in zip(d_directions, order)]
        )
        prev_cells, prev_states, d_cells = np.zeros((3, *cells.shape), cells.dtype)
        for current, prev in timesteps[1:]:
            prev_cells[:, current], prev_states[:, current] = (
                cells[:, prev],
                states[:, prev],
            )
        (input_gate, forget_gate, output_gate, candidate), tanh_cells = np.split(
            gates, 4, axis=2
        ), np.tanh(cells)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
        ]
        d_gates = np.concatenate(
            [*gate_derivatives, input_gate * (1 - candidate**2)], axis=2
        )
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        for current, prev in reversed(timesteps):
            d_cell = (
                d_cells[:, current] + d_states[:, current] * d_state_d_cell[:, current]
            )
            d_gates[:, current] *= np.concatenate(
                [d_cell, d_cell, d_states[:, current], d_cell], axis=2
            )
            if prev:
                d_cells[:, prev] = d_cell * forget_gate[:, current]
                d_states[:, prev] += d_gates[:, current] @ weights["recurrent"].mT
        for positions, gradient in zip(order, d_gates @ weights["input"].mT):
            d_embeddings[positions] += gradient
        return {
            "embed": features.T @ (d_embeddings * (embeddings > 0)),
            "input": embeddings[order].mT @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": output_features.T @ d_logits,
        }

    def _forward(
        self, embeddings: np.ndarray, order: np.ndarray, timesteps: list
    ) -> tuple[np.ndarray, ...]:
        """Return the output layer's input per item, plus the gates, cell states and hidden states in timestep order."""
        hidden = self.weights["recurrent"].shape[1]
        gates = embeddings[order] @ self.weights["input"] + self.weights["bias"]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cells, states = np.zeros((2, *candidate.shape), gates.dtype)
        for current, prev in timesteps:
            if prev:
                gates[:, current] += states[:, prev] @ self.weights["recurrent"]
            gates[:, current, : 3 * hidden] = _sigmoid(gates[:, current, : 3 * hidden])
            candidate[:, current] = np.tanh(candidate[:, current])
            cells[:, current] = input_gate[:, current] * candidate[:, current] + (
                forget_gate[:, current] * cells[:, prev] if prev else 0
            )
            states[:, current] = output_gate[:, current] * np.tanh(cells[:, current])
        unpacked_states = np.empty_like(states)
        unpacked_states[[[0], [1]], order] = states
        return np.hstack([embeddings, *unpacked_states]), gates, cells, states


def _build_timestep_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return time-major item indices per direction, and each timestep's (current, previous) slices of active rows."""
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    sequence_indices = np.argsort(-lengths, kind="stable")[
        concat_ranges(0, batch_sizes)
    ]
    step_indices = lengths_to_row_indices(batch_sizes)
    offsets = lengths_to_offsets(lengths)
    starts = lengths_to_offsets(batch_sizes).tolist()
    timesteps = [
        (
            slice(start, end),
            None if prev_start is None else slice(prev_start, prev_start + end - start),
        )
        for prev_start, start, end in zip([None, *starts], starts, starts[1:])
    ]
    return (
        np.stack(
            [
                offsets[sequence_indices] + step_indices,
                offsets[sequence_indices + 1] - 1 - step_indices,
            ]
        ),
        timesteps,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
