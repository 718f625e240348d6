"""Suffix array over one shard of documents, with vectorised multi-pattern search."""

from __future__ import annotations

import numpy as np

from gradtrail.llm.arrays import sizes_to_offsets, concat_ranges, find_runs
from gradtrail.llm.words import TokenizedTexts

_WORD_FLAG = np.uint64(1 << 63)

# Maximum number of symbols compared in one step.
_SYMBOLS_PER_CHUNK = 2**20


def build_symbols(
    words: TokenizedTexts, terminators: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, with a terminator after each text, and each text's start offset."""
    starts = sizes_to_offsets(words.sizes + 1)
    symbols = np.empty(starts[-1], np.uint64)
    symbols[starts[1:] - 1] = terminators
    symbols[concat_ranges(starts[:-1], words.sizes)] = words.hashes() | _WORD_FLAG
    return symbols, starts


class SuffixArray:
    """Word-level suffix array for a shard. Matches never cross document boundaries.

    A pattern is given by its start offset in a symbol array and ends at the next 0 terminator.
    """

    def __init__(self, words: TokenizedTexts):
        self.symbols, self.doc_starts = build_symbols(
            words, np.arange(1, len(words.sizes) + 1)
        )
        self.order = _sort_suffixes(self.symbols)

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each pattern's longest prefix found in the shard, and one position where it occurs."""
        insertion_points, lcp_low, lcp_high = self._bisect(
            patterns, starts, np.full(len(starts), len(patterns)), after_equal=False
        )
        nearest = np.clip(
            insertion_points - (lcp_low > lcp_high), 0, len(self.order) - 1
        )
        return np.maximum(lcp_low, lcp_high), self.order[nearest]

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range in ``order`` of suffixes that start with the first ``lengths`` symbols of each pattern."""
        return tuple(
            self._bisect(patterns, starts, lengths, after_equal)[0]
            for after_equal in (False, True)
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to a document index and a word offset within that document."""
        doc_indices = np.searchsorted(self.doc_starts, positions, "right") - 1
        return doc_indices, positions - self.doc_starts[doc_indices]

    def common_lengths(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
        known_lengths: np.ndarray,
        limits: np.ndarray | int,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pattern and the suffix at its position.

        The first ``known_lengths`` symbols are assumed to match, and results are capped at ``limits``.
        """
        lengths, width = known_lengths.copy(), 1
        limits = np.broadcast_to(limits, lengths.shape)
        active = np.flatnonzero(lengths < limits)
        while len(active):
            offsets = lengths[active, None] + np.arange(width)
            suffix_symbols = self.symbols.take(
                positions[active, None] + offsets, mode="clip"
            )
            mismatches = (
                patterns.take(starts[active, None] + offsets, mode="clip")
                != suffix_symbols
            )
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch & (lengths[active] < limits[active])]
            width = max(1, min(4 * width, _SYMBOLS_PER_CHUNK // max(len(active), 1)))
        return np.minimum(lengths, limits)

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
        after_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point in ``order`` and its LCP lengths with the previous and next suffix."""
        low, lcp_low, lcp_high = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            start = starts[active]
            limit = limits[active]
            position = self.order[middle]
            lcp = self.common_lengths(
                patterns,
                start,
                position,
                np.minimum(lcp_low[active], lcp_high[active]),
                limit,
            )
            go_right = np.where(
                lcp == limit,
                after_equal,
                self.symbols[position + lcp] < patterns[start + lcp],
            )
            right, left = active[go_right], active[~go_right]
            low[right], lcp_low[right] = middle[go_right] + 1, lcp[go_right]
            high[left], lcp_high[left] = middle[~go_right], lcp[~go_right]
        return low, lcp_low, lcp_high


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied. The last symbol must be unique."""
    order = np.argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    active = np.arange(len(symbols))
    keys = symbols[order]
    length = 1
    while len(active):
        starts, sizes = find_runs(keys)
        ranks[order[active]] = np.repeat(active[starts], sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        tied = order[active]
        keys = ranks[tied] * len(symbols) + ranks[tied + length]
        key_order = np.argsort(keys)
        order[active], keys, length = tied[key_order], keys[key_order], 2 * length
    return order
