"""Word tokenization for a shard of texts, with words represented as UTF-8 byte offsets and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gradtrail.llm.arrays import (
    sizes_to_offsets,
    hash_pairs,
    concat_ranges,
    reduce_rows,
    hash_windows,
)

WHITESPACE_BYTES = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Concatenated texts in which word ``i`` is ``data[starts[i]:stops[i]]``. ``sizes`` is the word count per text."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    sizes: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES, lower: bool = False
    ) -> TokenizedTexts:
        """Split on ``separators``, which must include a space. ``lower`` affects ASCII only. Nulls yield no words."""
        texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad with trailing spaces so the last word can be read eight bytes at a time.
        data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        stops = boundaries[1::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        sizes = np.diff(np.searchsorted(starts, text_starts))
        return cls(data.lower() if lower else data, starts, stops, sizes, text_starts)

    def hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.stops)

    def hash_ranges(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash the full contents of each byte range of ``data``."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = stops - starts
        hashes = hash_pairs(
            lengths, uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_indices = np.flatnonzero(lengths > 8)
        counts = (lengths[long_indices] - 1) >> 3
        offsets = 8 * concat_ranges(1, counts)
        remaining = np.repeat(lengths[long_indices], counts) - offsets
        tail_chunks = (
            uint64_view[np.repeat(starts[long_indices], counts) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_indices] = hash_pairs(
            hashes[long_indices],
            reduce_rows(np.add, hash_pairs(offsets, tail_chunks), counts),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of ``length`` words within a single text."""
        window_starts = concat_ranges(
            sizes_to_offsets(self.sizes)[:-1], np.maximum(self.sizes - length + 1, 0)
        )
        return window_starts, hash_windows(self.hashes(), length)[window_starts]
