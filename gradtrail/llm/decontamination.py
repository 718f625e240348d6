"""Benchmark decontamination using suffix arrays of the training text.

A word-level suffix array is built for each corpus shard, and every suffix of every benchmark item is looked up in it
by binary search. This gives each suffix's longest match and all occurrences long enough to count as a hit. When only
hits are needed, a suffix is skipped for any shard that provably does not contain its first window.
The corpus is scanned once per benchmark block.

Text is split into words on ASCII punctuation, control characters and spaces, and A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gradtrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    sizes_to_row_indices,
    slice_by_size,
    concat_ranges,
    hash_windows,
)
from gradtrail.llm.shards import make_sharded_udf, shard_slices, share
from gradtrail.llm.suffix_array import SuffixArray, build_symbols
from gradtrail.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import checkpoint

WINDOW_WORDS = 10

# Approximate size of each broadcast block of benchmark text. A larger benchmark takes several passes over the corpus.
BLOCK_BYTES = 8 * 2**20

_OCCURRENCES_PER_CHUNK = 2**20
_MATCHES_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>, longest struct<length long, minus_start long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row of ``docs`` with the overlap between its ``text`` and ``benchmark`` (``item_id``, ``text``).

    A hit is a match of ``window`` consecutive words of an item, or of the whole item if it is shorter. The following
    columns are added, replacing any with the same names:

    - ``n_words`` and ``hit_words``: the word count and the zero-based indices of the words covered by a hit;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``longest_match`` and ``longest_start``: the length in words and the start index of the longest exact match
      containing a hit. Ties go to the earlier match. They are 0 and null if there is no hit.

    Null and empty texts in either input have no words. Texts are never truncated. Duplicate documents are each
    annotated, a duplicate item is listed once, and an item with a null id produces hits but is not listed. An empty
    benchmark produces no hits, and an empty corpus produces no rows.
    """
    rows = _with_benchmark_matches(docs, benchmark, window, block_bytes)
    matches = col("found")
    new_columns = {
        "n_words": matches.n_words,
        "hit_words": sort_array(matches.hit_words),
        "item_ids": sort_array(matches.item_ids),
        "longest_match": matches.longest.length,
        "longest_start": when(matches.longest.length > 0, -matches.longest.minus_start),
    }
    annotated_row = reduce(
        lambda row, field: row.withField(*field), new_columns.items(), rows.row
    )
    return rows.select(annotated_row.alias("row")).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no hit."""
    return (
        _with_benchmark_matches(docs, benchmark, window, block_bytes)
        .filter("found.longest.length = 0")
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``length`` of the longest corpus match for each benchmark suffix (``item_id``, ``item_word``).

    ``doc_id`` and ``doc_word`` locate one occurrence of it. Suffixes whose first word is in no document are omitted.
    """

    def match_block(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in shard_slices(batch["text"]):
                    yield block.value.longest_matches(
                        batch["doc_id"][shard], batch["text"][shard]
                    )

        schema = (
            "item_id string, item_word long, length long, doc_id long, doc_word long"
        )
        return select_longest(
            docs.select(col("doc_id").cast("long"), "text").mapInArrow(
                search_partition, schema
            )
        )

    def select_longest(matches: DataFrame) -> DataFrame:
        best = F.max(struct("length", "doc_id", "doc_word")).alias("best")
        return (
            matches.groupBy("item_id", "item_word")
            .agg(best)
            .select("item_id", "item_word", "best.*")
        )

    return select_longest(
        reduce(
            DataFrame.union,
            [
                checkpoint(match_block(block))
                for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
            ],
        )
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the benchmark into one or more blocks based on its size, and broadcast them one at a time."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    ).first()[0]
    num_blocks = total_bytes // block_bytes + 1
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        yield share(benchmark.sparkSession, _BenchmarkBlock(block_items.toArrow()))


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its matches from all benchmark blocks merged into ``found``."""
    if window < 1:
        raise ValueError("a window has at least one word")

    def match_block(block: Broadcast) -> Column:
        return make_sharded_udf(
            lambda texts: block.value.findings(texts, window), _MATCHES_SCHEMA
        )("row.text")

    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    rows = docs.select(struct("*").alias("row"))
    first_pass = rows.withColumn("found", match_block(next(blocks)))
    digest = sha2("row.text", 256).alias("digest")
    # For the remaining blocks, checkpoint only the hits, deduplicated by text digest.
    passes = (
        rows.select(digest, inline(array(match_block(block)))).filter(
            "longest.length > 0"
        )
        for block in blocks
    )
    if not (hits := [checkpoint(matches.distinct()) for matches in passes]):
        return first_pass
    array_cols = ("hit_words", "item_ids")
    extra_hits = (
        reduce(DataFrame.union, hits)
        .groupBy("digest")
        .agg(
            *(flatten(collect_list(name)).alias(name) for name in array_cols),
            F.max("longest").alias("longest"),
        )
    )
    unions = (
        coalesce(array_union(f"found.{name}", name), f"found.{name}").alias(name)
        for name in array_cols
    )
    merged = struct(
        "found.n_words", *unions, greatest("found.longest", "longest").alias("longest")
    )
    joined = first_pass.select("*", digest).join(
        broadcast_if_small(extra_hits), "digest", "left"
    )
    return joined.select("row", merged.alias("found"))


def _split(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)


class _BenchmarkBlock:
    """A block of benchmark items, stored as search patterns with one suffix per word."""

    def __init__(self, items: pa.Table):
        words = _split(items["text"].combine_chunks())
        self.ids = pc.dictionary_encode(items["item_id"].combine_chunks())
        self.sizes = words.sizes
        self.symbols, self.item_starts = build_symbols(words, 0)
        self.suffixes = concat_ranges(self.item_starts[:-1], words.sizes)
        self.suffix_items = sizes_to_row_indices(words.sizes)
        self._openings: dict[int, _WindowIndex] = {}

    def longest_matches(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        index = SuffixArray(_split(texts))
        lengths, positions = index.longest_matches(self.symbols, self.suffixes)
        matched = np.flatnonzero(lengths)
        items, (docs, doc_words) = self.suffix_items[matched], index.locate(
            positions[matched]
        )
        return pa.record_batch(
            {
                "item_id": self.ids.take(items).dictionary_decode(),
                "item_word": self.suffixes[matched] - self.item_starts[items],
                "length": lengths[matched],
                "doc_id": doc_ids.take(docs),
                "doc_word": doc_words,
            }
        )

    def findings(self, texts: pa.Array, window: int) -> pa.StructArray:
        words = _split(texts)
        index = SuffixArray(words)
        # The length of the longest match that starts at each position of the shard.
        max_lengths = np.zeros(len(index.symbols), np.int64)
        id_codes = self.ids.indices.fill_null(-1).to_numpy()
        pairs = [np.empty(0, np.int64)]
        for items, positions, lengths in self._maximal_matches(index, window):
            np.maximum.at(max_lengths, positions, lengths)
            codes = id_codes[items]
            pairs.append(
                distinct((index.locate(positions)[0] << 32 | codes)[codes >= 0])[0]
            )

        indices = np.arange(len(max_lengths))
        starts = np.flatnonzero(max_lengths)
        hit_docs, hit_words = index.locate(
            np.flatnonzero(np.maximum.accumulate(indices + max_lengths) > indices)
        )
        pairs, _ = distinct(np.concatenate(pairs))
        longest = np.zeros(len(texts), np.int64)
        docs, offsets = index.locate(starts)
        np.maximum.at(longest, docs, (max_lengths[starts] << 32) - offsets)
        lengths = -(-longest >> 32)
        return to_struct_array(
            n_words=words.sizes,
            hit_words=to_list_array(
                hit_words.astype(np.int32), np.bincount(hit_docs, minlength=len(texts))
            ),
            item_ids=to_list_array(
                self.ids.dictionary.take(pairs & 0xFFFFFFFF),
                np.bincount(pairs >> 32, minlength=len(texts)),
            ),
            longest=to_struct_array(
                length=lengths, minus_start=longest - (lengths << 32)
            ),
        )

    def _maximal_matches(
        self, index: SuffixArray, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item index, shard position and length of all hits that cannot be extended in either direction."""
        if window not in self._openings:
            self._openings[window] = _WindowIndex(self, window)
        candidates = self._openings[window].hopeful_in(index.symbols)
        starts = self.suffixes[candidates]
        items = self.suffix_items[candidates]
        min_lengths = np.minimum(self.sizes[items], window)
        lower, upper = index.occurrences(self.symbols, starts, min_lengths)
        counts = upper - lower
        indices = np.arange(len(starts))
        for chunk in slice_by_size(counts, _OCCURRENCES_PER_CHUNK):
            positions = index.order[concat_ranges(lower[chunk], counts[chunk])]
            idx = np.repeat(indices[chunk], counts[chunk])
            is_left_maximal = (
                self.symbols[starts[idx] - 1] != index.symbols[positions - 1]
            )
            positions = positions[is_left_maximal]
            idx = idx[is_left_maximal]
            lengths = index.common_lengths(
                self.symbols,
                starts[idx],
                positions,
                min_lengths[idx],
                len(self.symbols),
            )
            yield items[idx], positions, lengths


class _WindowIndex:
    """Index of the suffixes long enough for a hit, keyed by first-window hash so lookup cost scales with shard size."""

    def __init__(self, block: _BenchmarkBlock, window: int):
        words_left = block.item_starts[block.suffix_items + 1] - 1 - block.suffixes
        self._short_items = np.flatnonzero(
            (words_left < window) & (words_left == block.sizes[block.suffix_items])
        )
        long_suffixes = np.flatnonzero(words_left >= window)
        hashes = hash_windows(block.symbols, window)[block.suffixes[long_suffixes]]
        order = np.argsort(hashes)
        self._window = window
        self._suffixes = long_suffixes[order]
        self._hashes = hashes[order]

    def hopeful_in(self, symbols: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate suffixes that may have a hit in a shard with these symbols."""
        shard_hashes, _ = distinct(hash_windows(symbols, self._window))
        lower, upper = (
            np.searchsorted(self._hashes, shard_hashes, side)
            for side in ("left", "right")
        )
        return np.concatenate(
            [self._short_items, self._suffixes[concat_ranges(lower, upper - lower)]]
        )
