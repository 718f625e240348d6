"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes.
A nondeterministic transducer can therefore guess token boundaries and check only adjacent pairs. The subset
construction makes it deterministic: a state represents all remaining candidate tokenizations, and a token is emitted
as soon as they all agree on it. This takes at most a few tokens of lookahead, a bound that depends only
on the vocabulary (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

The candidates are determined by the pending bytes (read but not yet emitted), so those bytes identify the state.
The full transducer would be very large, so each transition is built on first use.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from gradtrail.llm.arrays import sizes_to_offsets, mix64, concat_ranges, reduce_rows

# A transducer that exceeds this limit is reset before the next input, which caps its memory at about 100 MB.
MAX_TRANSITIONS = 500_000

# Encoding is vectorised, one byte per step, while at least this many pieces remain. The rest finish sequentially.
MIN_VECTORISED_BATCH = 64

_START_STATE = 0
_END_OF_PIECE = 256
_SYMBOL_BITS = 9
_SLOT_BITS = 21
_NO_MERGE = float("inf")


class MergeTransducer:
    """BPE encoder. ``ranks`` maps each token, including all 256 single bytes, to its ID. Lower IDs merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self.ranks = ranks
        self.max_transitions = max_transitions
        self._extensible = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._reset()

    def _reset(self) -> None:
        # Per state: its pending bytes, and the length of the last token of each of their prefixes.
        self._states = {b"": _START_STATE}
        self._pending: list[bytes] = [b""]
        self._last_lengths: list[tuple[int, ...]] = [()]
        # Per transition: its packed (state, symbol) key, its target state, and its token ID offsets in ``_outputs``.
        self._transitions: dict[int, int] = {}
        self._keys, self._targets, self._output_bounds = (
            array("q"),
            array("q"),
            array("q", [0]),
        )
        self._outputs = array("i")
        # Direct-mapped transition cache indexed by key hash, so most lookups stay in NumPy.
        self._recent = np.full(2**_SLOT_BITS, self._transition(_END_OF_PIECE), np.int32)

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._pending))

    def encode(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces of the given ``sizes``, concatenated in ``data``. Return all token IDs and counts per piece."""
        if len(self._transitions) > self.max_transitions:
            self._reset()
        symbols = np.insert(
            data.astype(np.int64), sizes_to_offsets(sizes)[1:], _END_OF_PIECE
        )
        steps = sizes + 1
        path = np.empty(len(symbols), np.int32)
        positions = sizes_to_offsets(steps)[:-1]
        stops = sizes_to_offsets(steps)[1:]
        states = np.full(len(sizes), _START_STATE)
        while len(positions) >= MIN_VECTORISED_BATCH:
            path[positions] = transitions = self._transitions_of(
                states << _SYMBOL_BITS | symbols[positions]
            )
            active = positions + 1 < stops
            states = np.asarray(self._targets)[transitions[active]]
            positions = positions[active] + 1
            stops = stops[active]
        for state, start, stop in zip(
            states.tolist(), positions.tolist(), stops.tolist(), strict=True
        ):
            for position, symbol in enumerate(symbols[start:stop].tolist(), start):
                path[position] = transition = self._transition(
                    state << _SYMBOL_BITS | symbol
                )
                state = self._targets[transition]

        bounds = np.array(self._output_bounds)
        counts = np.diff(bounds)[path]
        return np.asarray(self._outputs)[
            concat_ranges(bounds[path], counts)
        ], reduce_rows(np.add, counts, steps)

    def _transitions_of(self, keys: np.ndarray) -> np.ndarray:
        slots = (mix64(keys) >> 64 - _SLOT_BITS).astype(np.intp)
        transitions = self._recent[slots]
        misses = np.flatnonzero(np.asarray(self._keys)[transitions] != keys)
        self._recent[slots[misses]] = transitions[misses] = list(
            map(self._transition, keys[misses].tolist())
        )
        return transitions

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            target, output = self._build(*divmod(key, 2**_SYMBOL_BITS))
            self._transitions[key] = len(self._keys)
            self._keys.append(key)
            self._targets.append(target)
            self._outputs.extend(output)
            self._output_bounds.append(len(self._outputs))
        return self._transitions[key]

    def _build(self, state: int, symbol: int) -> tuple[int, list[int]]:
        """Return the state after ``symbol`` and the leading token IDs shared by all candidate tokenizations."""
        data, lengths = self._pending[state], self._last_lengths[state]
        if symbol == _END_OF_PIECE:
            return _START_STATE, self._ids(data, lengths, len(data))
        data += bytes([symbol])
        lengths += (self._last_length(data, lengths),)
        # A candidate is the start offset of a token that can still be extended. Backtrack to their common boundary.
        candidates = {
            start for start in range(len(data) + 1) if data[start:] in self._extensible
        }
        while len(candidates) > 1:
            candidates.remove(latest := max(candidates))
            candidates.add(latest - lengths[latest - 1])
        boundary = candidates.pop()

        pending = data[boundary:]
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
            self._last_lengths.append(lengths[boundary:])
        return self._states[pending], self._ids(data, lengths, boundary)

    def _ids(self, data: bytes, lengths: tuple[int, ...], stop: int) -> list[int]:
        ids = []
        while stop:
            start = stop - lengths[stop - 1]
            ids.append(self.ranks[data[start:stop]])
            stop = start
        return ids[::-1]

    def _last_length(self, data: bytes, lengths: tuple[int, ...]) -> int:
        """Return the length of the unique suffix token of ``data`` that can follow the preceding bytes' encoding."""
        for start in range(len(data) - 1):
            if data[start:] in self.ranks:
                prev_start = start - lengths[start - 1] if start else 0
                if self._stay_apart(data[prev_start:start], data[start:]):
                    return len(data) - start
        return 1

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check whether BPE encodes ``left + right`` as those same tokens. ``left`` is empty at the start of a text."""
        get_rank = self.ranks.get
        parts = [bytes([byte]) for byte in left + right]
        pair_ranks = [
            get_rank(first + second, _NO_MERGE) for first, second in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            merge_index = pair_ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del pair_ranks[merge_index]
            for neighbour in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(pair_ranks))
            ):
                pair_ranks[neighbour] = get_rank(
                    parts[neighbour] + parts[neighbour + 1], _NO_MERGE
                )
        return parts == ([left, right] if left else [right])
