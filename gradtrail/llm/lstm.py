"""A NumPy bidirectional LSTM that outputs one logit per sequence element, trained with Adam.

Each element consists of a few bags of hashed features. Variable-length sequences are packed without padding: they
are sorted by descending length, so the active sequences at any time step are a prefix of the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gradtrail.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    slice_by_size,
    concat_ranges,
    reduce_rows,
    find_runs,
)
from gradtrail.llm.linear import SparseRows, sigmoid

_CELLS_PER_CHUNK = 2**17


class CumulativeBags(NamedTuple):
    """Delta-encoded bags: each has its ``own`` features plus the cumulative sum of ``changes`` in its sequence."""

    own: SparseRows
    changes: SparseRows


Bags = Sequence[SparseRows | CumulativeBags]


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation. Axis 0 of the last five fields is the direction."""

    inputs: np.ndarray
    read_out: np.ndarray
    steps: list[tuple[int, int]]
    order: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    cells_before: np.ndarray
    states_before: np.ndarray


class BiLstm:
    """A bidirectional LSTM. ``embedding_shapes`` gives the (feature count, embedding dimension) of each bag type."""

    def __init__(
        self, embedding_shapes: Sequence[tuple[int, int]], units: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        input_dim = sum(dim for _, dim in embedding_shapes)
        # Zero-initialise the embeddings so that features unseen in training have no effect.
        self.embeddings = [np.zeros(shape, np.float32) for shape in embedding_shapes]
        shapes = {
            "input": (2, input_dim, 4 * units),
            "recurrent": (2, units, 4 * units),
            "output": (2 * units + input_dim, 1),
        }
        self.weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        # Gate order is input, forget, output, candidate. The forget gate has a bias of 1 so that it starts open.
        self.weights["bias"] = np.tile(
            np.repeat(np.float32([0, 1, 0, 0]), units), (2, 1, 1)
        )
        self.units = units

    def log_odds(self, bags: Bags, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``bags``, which hold concatenated sequences of the given ``lengths``."""
        return (self._forward(bags, lengths).read_out @ self.weights["output"])[:, 0]

    def gradients(
        self, bags: Bags, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
        """Return gradients of the summed cross-entropy: by weight name, and as (rows, gradients) per embedding table."""
        cache = self._forward(bags, lengths)
        units = self.units
        weights = self.weights
        grad_logits = sigmoid(cache.read_out @ weights["output"]) - labels[:, None]
        grad_read_out = grad_logits @ weights["output"].T
        grad_states = np.stack(
            [
                grad_read_out[order, direction * units : (direction + 1) * units]
                for direction, order in enumerate(cache.order)
            ]
        )

        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        tanh_cells = np.tanh(cache.cells)
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        grad_gates = np.concatenate(
            [
                candidate,
                cache.cells_before,
                tanh_cells,
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        grad_gates[..., : 3 * units] *= cache.gates[..., : 3 * units] * (
            1 - cache.gates[..., : 3 * units]
        )
        grad_next_states, grad_next_cells = np.zeros(
            (2, 2, len(lengths), units), grad_gates.dtype
        )
        for start, stop in reversed(cache.steps):
            grad_state = (
                grad_states[:, start:stop] + grad_next_states[:, : stop - start]
            )
            grad_cell = (
                grad_state * dstate_dcell[:, start:stop]
                + grad_next_cells[:, : stop - start]
            )
            grad_gates[:, start:stop] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=2
            )
            grad_next_cells[:, : stop - start] = grad_cell * forget_gate[:, start:stop]
            grad_next_states[:, : stop - start] = grad_gates[:, start:stop] @ weights[
                "recurrent"
            ].swapaxes(1, 2)

        grad_inputs = grad_read_out[:, 2 * units :]
        for order, grad_packed in zip(
            cache.order, grad_gates @ weights["input"].swapaxes(1, 2), strict=True
        ):
            grad_inputs[order] += grad_packed
        grad_sums = np.split(
            grad_inputs * (1 - cache.inputs**2),
            np.cumsum([table.shape[1] for table in self.embeddings])[:-1],
            axis=1,
        )
        grad_weights = {
            "input": cache.inputs[cache.order].swapaxes(1, 2) @ grad_gates,
            "recurrent": cache.states_before.swapaxes(1, 2) @ grad_gates,
            "output": cache.read_out.T @ grad_logits,
            "bias": grad_gates.sum(axis=1, keepdims=True),
        }
        return grad_weights, [
            _sum_by_feature(bag, grad, lengths)
            for bag, grad in zip(bags, grad_sums, strict=True)
        ]

    def train(
        self,
        batches: Iterable[tuple[Bags, np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take one Adam step per (bags, lengths, labels) batch. Only the embeddings used by a batch are updated."""
        parameters = [*self.weights.values(), *self.embeddings]
        moments = [
            np.zeros((2, *parameter.shape), np.float32) for parameter in parameters
        ]
        for step, (batch, learning_rate) in enumerate(
            zip(batches, learning_rates, strict=False), 1
        ):
            grad_weights, grad_embeddings = self.gradients(*batch)
            grads = [
                *((slice(None), grad_weights[name]) for name in self.weights),
                *grad_embeddings,
            ]
            step_size = float(learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
            for parameter, (exp_avg, exp_avg_sq), (rows, gradient) in zip(
                parameters, moments, grads, strict=True
            ):
                exp_avg[rows] = new_avg = 0.9 * exp_avg[rows] + 0.1 * gradient
                exp_avg_sq[rows] = new_avg_sq = (
                    0.99 * exp_avg_sq[rows] + 0.01 * gradient**2
                )
                parameter[rows] -= step_size * new_avg / (np.sqrt(new_avg_sq) + 1e-3)

    def _forward(self, bags: Bags, lengths: np.ndarray) -> _ForwardCache:
        units, weights = self.units, self.weights
        sums = [
            _sum_by_row(bag, table, lengths)
            for bag, table in zip(bags, self.embeddings, strict=True)
        ]
        inputs = np.tanh(np.hstack(sums))
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        step = sizes_to_row_indices(batch_sizes)
        sequence = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
        offsets = sizes_to_offsets(lengths)
        order = np.stack([offsets[sequence] + step, offsets[sequence + 1] - 1 - step])
        steps = list(pairwise(sizes_to_offsets(batch_sizes).tolist()))

        gates = inputs[order] @ weights["input"]
        gates += weights["bias"]
        states, cells, states_before, cells_before = np.empty(
            (4, 2, len(inputs), units), gates.dtype
        )
        state = cell = np.zeros((2, len(lengths), units), gates.dtype)
        for start, stop in steps:
            state = state[:, : stop - start]
            cell = cell[:, : stop - start]
            gates_t = gates[:, start:stop]
            states_before[:, start:stop], cells_before[:, start:stop] = state, cell
            gates_t += state @ weights["recurrent"]
            gates_t[..., : 3 * units] = 0.5 + 0.5 * np.tanh(
                0.5 * gates_t[..., : 3 * units]
            )
            gates_t[..., 3 * units :] = np.tanh(gates_t[..., 3 * units :])
            cells[:, start:stop] = cell = (
                gates_t[..., :units] * gates_t[..., 3 * units :]
                + gates_t[..., units : 2 * units] * cell
            )
            states[:, start:stop] = state = gates_t[
                ..., 2 * units : 3 * units
            ] * np.tanh(cell)
        unpacked_states = [
            packed[np.argsort(indices)]
            for packed, indices in zip(states, order, strict=True)
        ]
        return _ForwardCache(
            inputs,
            np.hstack([*unpacked_states, inputs]),
            steps,
            order,
            gates,
            cells,
            cells_before,
            states_before,
        )


def _cumsum_by_sequence(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return cumulative sums per sequence. Uses double precision so that removed features cancel out cleanly."""
    sums = np.empty_like(rows)
    for start, stop in pairwise(sizes_to_offsets(lengths).tolist()):
        sums[start:stop] = rows[start:stop].cumsum(axis=0, dtype=float)
    return sums


def _sum_by_row(
    bag: SparseRows | CumulativeBags, table: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    if isinstance(bag, CumulativeBags):
        return _sum_by_row(bag.own, table, lengths) + _cumsum_by_sequence(
            _sum_by_row(bag.changes, table, lengths), lengths
        )
    sums = np.empty((len(bag.sizes), table.shape[1]), table.dtype)
    offsets = sizes_to_offsets(bag.sizes)
    for rows in slice_by_size(bag.sizes, _CELLS_PER_CHUNK):
        entries = slice(offsets[rows.start], offsets[rows.stop])
        sums[rows] = reduce_rows(
            np.add,
            table.take(bag.columns[entries], axis=0) * bag.values[entries, None],
            bag.sizes[rows],
        )
    return sums


def _sum_by_feature(
    bag: SparseRows | CumulativeBags, grad_rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(bag, CumulativeBags):
        # A change affects its own element and all later ones in the sequence, so accumulate gradients in reverse.
        grad_changes = _cumsum_by_sequence(grad_rows[::-1], lengths[::-1])[::-1]
        bag = SparseRows.stack(list(bag))
        grad_rows = np.concatenate([grad_rows, grad_changes])
    order = np.argsort(bag.columns, kind="stable")
    starts, sizes = find_runs(bag.columns[order])
    return bag.columns[order[starts]], reduce_rows(
        np.add,
        grad_rows[sizes_to_row_indices(bag.sizes)[order]] * bag.values[order, None],
        sizes,
    )
