"""Find word pairs at edit distance one, within a set of words that fits in a single task.

An edit inserts, deletes or substitutes a letter, so the letter-count vectors of such a pair are within an L1 distance
of two and can be found with a k-d tree. Anagrams have identical counts and share one lookup. Letter order is checked
last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gradtrail.llm.arrays import mix64, slice_by_size, concat_ranges, find_runs
from gradtrail.llm.kd_tree import KdTree

# The letters a to z map to distinct dimensions. Other characters may collide, which can only reduce distances.
NUM_DIMENSIONS = 32

_LETTERS_PER_CHUNK = 2**21


def to_letter_matrix(words: list[str]) -> np.ndarray:
    """Convert one or more equal-length words to a matrix of code points, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(
        len(words), -1
    )


def count_letters(letters: np.ndarray) -> np.ndarray:
    bins = np.arange(len(letters))[:, None] * NUM_DIMENSIONS + letters % NUM_DIMENSIONS
    counts = np.bincount(bins.ravel(), minlength=len(letters) * NUM_DIMENSIONS).reshape(
        -1, NUM_DIMENSIONS
    )
    return np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group words by length and yield each group's word indices and ``to_letter_matrix`` result."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for start, size in zip(*find_runs(lengths[order]), strict=True):
        indices = order[start : start + size]
        yield indices, to_letter_matrix([words[i] for i in indices])


@dataclass(frozen=True)
class AnagramGroups:
    """Equal-length words. Group ``i`` has sorted letters ``keys[i]`` and ``sizes[i]`` words at offset ``firsts[i]``."""

    numbers: np.ndarray
    letters: np.ndarray
    keys: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, indices: np.ndarray, letters: np.ndarray) -> AnagramGroups:
        keys = np.sort(letters, axis=1).view(f"U{letters.shape[1]}").ravel()
        order = np.argsort(keys, kind="stable")
        starts, sizes = find_runs(keys[order])
        return cls(indices[order], letters[order], keys[order[starts]], starts, sizes)

    @property
    def length(self) -> int:
        return self.letters.shape[1]

    def vectors(self) -> np.ndarray:
        return count_letters(self.letters[self.firsts])

    def ends(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of each word's prefix and suffix of length ``size``."""
        weights = mix64(np.arange(1, size + 1))
        return (
            self.letters[:, :size] @ weights,
            self.letters[:, self.length - size :] @ weights,
        )

    def spread(
        self, groups: np.ndarray, matches: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand (group, match) pairs into (word, match) pairs, in chunks of bounded size."""
        for chunk in slice_by_size(
            self.sizes[groups], _LETTERS_PER_CHUNK // self.length
        ):
            sizes = self.sizes[groups[chunk]]
            yield concat_ranges(self.firsts[groups[chunk]], sizes), np.repeat(
                matches[chunk], sizes
            )


class WordIndex:
    """A k-d tree index over distinct words of equal length."""

    def __init__(self, words: AnagramGroups):
        self._words = words
        self._tree = KdTree.build(words.vectors())

    def near(self, queries: AnagramGroups) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of query-word pairs one edit apart. Queries must be the same length or one letter longer.

        Equal-length words are paired only when the query's sorted letters come first lexicographically. This emits
        each pair once and avoids comparing anagrams within a group.
        """
        words = self._words
        half_length = self._words.length // 2
        is_substitution = queries.length == words.length
        (query_prefixes, query_suffixes), (prefixes, suffixes) = queries.ends(
            half_length
        ), words.ends(half_length)
        for query_groups, word_groups in self._tree.points_within(
            queries.vectors(), gain=int(is_substitution), loss=1
        ):
            if is_substitution:
                is_ordered = queries.keys[query_groups] < words.keys[word_groups]
                query_groups = query_groups[is_ordered]
                word_groups = word_groups[is_ordered]
            for query_rows, candidate_groups in queries.spread(
                query_groups, word_groups
            ):
                for word_idx, query_idx in words.spread(candidate_groups, query_rows):
                    # A single edit leaves either the first or the second half of a word unchanged.
                    candidates = np.flatnonzero(
                        (query_prefixes[query_idx] == prefixes[word_idx])
                        | (query_suffixes[query_idx] == suffixes[word_idx])
                    )
                    matches = candidates[
                        _is_one_edit_apart(
                            queries.letters[query_idx[candidates]],
                            words.letters[word_idx[candidates]],
                        )
                    ]
                    yield queries.numbers[query_idx[matches]], words.numbers[
                        word_idx[matches]
                    ]


def _is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check whether the common prefix and suffix of two distinct words cover all but one letter of the longer."""
    length = shorter.shape[1]
    prefix_length = np.logical_and.accumulate(
        longer[:, :length] == shorter, axis=1
    ).sum(axis=1)
    suffix_length = np.logical_and.accumulate(
        (longer[:, -length:] == shorter)[:, ::-1], axis=1
    ).sum(axis=1)
    return prefix_length + suffix_length >= longer.shape[1] - 1
