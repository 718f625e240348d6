"""Code point tokenization for a shard of texts, and a bounded-size bitmap filter for term tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradtrail.llm.arrays import sizes_to_offsets, mix64, concat_ranges, reduce_rows
from gradtrail.llm.shards import make_sharded_udf, to_python_strings

BITS_PER_TERM = 256
MAX_SIEVE_BITS = 2**27


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_rows(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    weights = mix64(np.arange(1, sizes.max(initial=0) + 1)) | np.uint64(1)
    return mix64(reduce_rows(np.add, weights[concat_ranges(0, sizes)] * codes, sizes))


def hash_terms(terms: Sequence[str]) -> np.ndarray:
    """Hash term strings with the same hash function as ``Terms.hashes``."""
    return _hash_rows(
        _to_code_points("".join(terms)),
        np.fromiter(map(len, terms), np.int64, len(terms)),
    )


def lower_case(text: str) -> str:
    """Lowercase each code point independently of its context, preserving the string's length."""
    return "".join(character.lower()[0] for character in text)


@dataclass(frozen=True)
class Terms:
    """Lowercased terms, defined as maximal runs of Unicode letters, marks and digits.

    Term ``i`` is ``codes[starts[i]:stops[i]]``. Text ``j`` starts at ``offsets[j]``, with term index ``firsts[j]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[str], masked_spans: Iterable[Iterable[tuple]]
    ) -> Terms:
        """Split ``texts`` into terms, skipping each text's ``masked_spans``, given as ``(start, end, ...)`` tuples."""
        codes = _to_code_points(" ".join(["", *texts, ""]))
        lowercase_table = np.bincount(codes).astype(np.uint32)
        for code in np.flatnonzero(lowercase_table):
            lowercase_table[code] = (
                ord(lower_case(chr(code))) if category(chr(code))[0] in "LMN" else 0
            )
        codes = lowercase_table[codes]
        offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        for offset, spans in zip(offsets, masked_spans, strict=False):
            for start, end, *_ in spans:
                codes[offset + start : offset + end] = 0
        boundaries = np.flatnonzero(np.diff(codes > 0)) + 1
        return cls(
            codes,
            boundaries[0::2],
            boundaries[1::2],
            offsets,
            np.searchsorted(boundaries[0::2], offsets),
        )

    def hashes(self) -> np.ndarray:
        return _hash_rows(self.codes[self.codes > 0], self.stops - self.starts)

    def start_with_digit(self) -> np.ndarray:
        return self.codes[self.starts] <= ord("9")

    def texts_of(self, term_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, term_indices, "right") - 1

    def spelled(self, term_indices: np.ndarray) -> list[str]:
        positions = concat_ranges(
            self.starts[term_indices],
            self.stops[term_indices] - self.starts[term_indices] + 1,
        )
        return self.codes[positions].tobytes().decode("utf-32-le").split("\0")[:-1]


@dataclass(frozen=True)
class TermBitmapFilter:
    """Single-hash Bloom filter with no false negatives and few false positives. Uses at most 16 MB for any term count."""

    bits: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> TermBitmapFilter:
        """Build a filter from the ``term`` column. The DataFrame is scanned twice."""
        num_bits = min(
            1 << max(terms.count() * BITS_PER_TERM, 63).bit_length(), MAX_SIEVE_BITS
        )
        bit_index_udf = make_sharded_udf(
            lambda shard: pa.array(
                hash_terms(to_python_strings(shard)).view(np.int64) & num_bits - 1
            ),
            "long",
        )
        bits_by_lane = terms.select(bit_index_udf("term").alias("bit")).groupBy(
            expr("bit DIV 64 AS lane")
        )
        bitmasks = bits_by_lane.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        ).toArrow()
        bits = np.zeros(num_bits // 64, np.int64)
        bits[bitmasks["lane"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & 64 * len(self.bits) - 1
        return (self.bits[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
