"""Substring deduplication by level-wise doubling.

A window of words can only repeat if both its halves do, so only the shortest windows are hashed and counted
directly from the texts. At each later level, two adjacent repeated windows form a candidate of twice the length,
keyed by the hash of their two keys (Karp, Miller and Rosenberg, 1972), and only candidates are counted. Doubling
stops when no candidates remain. Later levels do not rescan the texts, and each is smaller than the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, xxhash64

from gradtrail.llm import tally
from gradtrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    hash_pairs,
    find_runs,
)
from gradtrail.llm.shards import make_sharded_udf
from gradtrail.llm.tally import KeyCounts, post, collect_repeated_keys
from gradtrail.llm.words import TokenizedTexts
from gradtrail.session import PersistFn, checkpoint, scratch_tables

WINDOW_WORDS = 13

# Nearly all shorter windows repeat, so counting them would prune few candidates.
INITIAL_LENGTH = 4

_NO_OWNER = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, initial_length: int = INITIAL_LENGTH
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the
    original input, and repeats within a single document are not removed. Retained words keep their trailing
    whitespace. Adds or overwrites ``n_words`` and ``n_removed``. All rows and other columns are preserved.

    Null and empty texts have no words and pass through unchanged, and long texts are never truncated. Rows
    that share a ``doc_id`` are not deduplicated against each other, and each is evaluated on its own text. A row
    with a null ``doc_id`` keeps its text and causes no removals elsewhere. Empty input produces empty output.
    """
    spans = find_repeated_spans(docs, window, initial_length)
    joined = docs.join(
        spans,
        (docs.doc_id == spans.doc_id) & (xxhash64(docs.text) == spans.text_hash),
        "left",
    )
    # Marked nondeterministic so a later filter on the counts is not pushed below the UDF, which would run it twice.
    remove_spans_udf = make_sharded_udf(
        _cut, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    rows = joined.select(
        struct(docs["*"]).alias("row"),
        remove_spans_udf(docs.text, spans.starts, spans.stops).alias("cut"),
    )
    updated_row = reduce(
        lambda row, name: row.withField(name, rows.cut[name]),
        ("text", "n_words", "n_removed"),
        rows.row,
    )
    return rows.select(updated_row.alias("row")).select("row.*")


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, initial_length: int = INITIAL_LENGTH
) -> DataFrame:
    """Return the word spans ``remove_repeats`` removes, as ``starts`` and ``stops`` per ``doc_id`` and ``text_hash``.

    Doubling stops at ``window``, because any longer repeat is fully covered by repeated windows of that length.
    """
    if min(window, initial_length) < 1:
        raise ValueError("a window has at least one word")

    def find_block_spans(messages: pa.Table) -> pa.Table:
        doc_metadata, positions, entries = collect_repeated_keys(messages)
        doc_indices, offsets = _locate_positions(doc_metadata, positions)
        owner_ids = _get_owner_ids(doc_metadata)[doc_indices]
        is_duplicate = (entries["owner"] < owner_ids) & doc_metadata.field(
            "doc_id"
        ).is_valid().to_numpy(False)[doc_indices]
        doc_indices = doc_indices[is_duplicate]
        offsets = offsets[is_duplicate]
        run_starts, run_sizes = find_runs(
            doc_indices, np.cumsum(np.diff(offsets, prepend=0) > window)
        )
        first_spans, span_counts = find_runs(doc_indices[run_starts])
        return (
            _take_doc_keys(doc_metadata, doc_indices[run_starts[first_spans]])
            .append_column("starts", to_list_array(offsets[run_starts], span_counts))
            .append_column(
                "stops",
                to_list_array(
                    offsets[run_starts + run_sizes - 1] + window, span_counts
                ),
            )
        )

    with scratch_tables(docs.sparkSession) as persist:
        *_, (_, last_level) = _iter_doubling_levels(
            docs, persist, min(initial_length, window), window
        )
        schema = "doc_id long, text_hash long, starts array<long>, stops array<long>"
        return checkpoint(last_level.by_block(find_block_spans, schema).distinct())


def find_longest_repeats(
    docs: DataFrame, initial_length: int = INITIAL_LENGTH
) -> DataFrame:
    """Return the longest repeated window found by doubling for each ``doc_id``. Useful for choosing a window size.

    The document's longest passage that repeats in the corpus has at least ``length`` words and fewer than
    ``2 * length``. ``start`` is the word offset of the first such window. Documents without repeats are omitted.
    """

    def find_first_windows(messages: pa.Table) -> pa.Table:
        doc_metadata, positions, _ = collect_repeated_keys(messages)
        doc_indices, offsets = _locate_positions(doc_metadata, positions)
        run_starts, _ = find_runs(doc_indices)
        return _take_doc_keys(doc_metadata, doc_indices[run_starts]).append_column(
            "start", pa.array(offsets[run_starts])
        )

    with scratch_tables(docs.sparkSession) as persist:
        repeats_by_level = [
            level.by_block(
                find_first_windows, "doc_id long, text_hash long, start long"
            ).withColumn("length", lit(length))
            for length, level in _iter_doubling_levels(docs, persist, initial_length)
        ]
        longest_start = min_by("start", struct(-col("length"), "start")).alias("start")
        return checkpoint(
            reduce(DataFrame.union, repeats_by_level)
            .groupBy("doc_id")
            .agg(F.max("length").alias("length"), longest_start)
        )


def _iter_doubling_levels(
    docs: DataFrame, persist: PersistFn, length: int, max_length: int | None = None
) -> Iterator[tuple[int, KeyCounts]]:
    """Yield each level's window length and key counts, until no repeats remain or ``max_length`` is reached.

    The final level at ``max_length`` also records each key's owner, the smallest ``doc_id`` that contains it.
    """

    def hash_initial_windows(
        texts: pa.Array, length: int = length
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts.split(texts)
        return words.sizes, *words.windows(length)

    level = tally.count_text_keys(docs, hash_initial_windows).kept(persist)
    is_last = False
    yield length, level
    while not is_last and (num_entries := level.rows.agg(F.sum("entries")).first()[0]):
        is_last = max_length is not None and 2 * length >= max_length
        # The halves overlap if the target length is less than twice the current length.
        shift = max_length - length if is_last else length
        level, length = (
            _extend_windows(level, shift, num_entries, is_last).kept(persist),
            length + shift,
        )
        yield length, level


def _extend_windows(
    level: KeyCounts, shift: int, num_entries: int, with_owners: bool
) -> KeyCounts:
    """Pair repeated windows that start ``shift`` words apart in the same document, and count the pairs."""
    router = tally.make_bucket_router(level.rows.sparkSession, num_entries)

    def extend_block(messages: pa.Table) -> pa.Table:
        doc_metadata, positions, entries = collect_repeated_keys(messages)
        doc_indices, _ = _locate_positions(doc_metadata, positions)
        right = np.minimum(
            np.searchsorted(positions, positions + shift), len(positions) - 1
        )
        left = np.flatnonzero(
            (positions[right] == positions + shift)
            & (doc_indices[right] == doc_indices)
        )
        left_keys = entries["key"][left]
        right_keys = entries["key"][right[left]]
        owner_ids = (
            _get_owner_ids(doc_metadata)[doc_indices[left]] if with_owners else None
        )
        keys = hash_pairs(left_keys, right_keys)
        routing_keys = hash_pairs(right_keys, left_keys)
        return router.send(
            post(
                messages["block"][0].as_py(),
                doc_metadata,
                positions[left],
                keys,
                router.stations,
                owner_ids,
                routing_keys,
            )
        )

    return tally.count_keys(level.by_block(extend_block, router.layout), router)


def _locate_positions(
    doc_metadata: pa.StructArray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each position in a block to a document index and a word offset within that document."""
    doc_starts = sizes_to_offsets(doc_metadata.field("size").to_numpy())
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    return doc_indices, positions - doc_starts[doc_indices]


def _get_owner_ids(doc_metadata: pa.StructArray) -> np.ndarray:
    return doc_metadata.field("doc_id").fill_null(_NO_OWNER).to_numpy()


def _take_doc_keys(doc_metadata: pa.StructArray, doc_indices: np.ndarray) -> pa.Table:
    return pa.Table.from_struct_array(doc_metadata.take(doc_indices)).drop_columns(
        "size"
    )


def _cut(texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    word_offsets = sizes_to_offsets(words.sizes).tolist()
    deduped_texts = []
    removed_counts = []
    for row, (span_starts, span_stops) in enumerate(
        zip(starts.to_pylist(), stops.to_pylist(), strict=True)
    ):
        offset = word_offsets[row]
        num_words = words.sizes[row]
        position, segments = words.text_starts[row], []
        for start, stop in zip(span_starts or (), span_stops or (), strict=True):
            # Also remove the span's trailing whitespace, or its leading whitespace if the span ends the text.
            at_end = stop == num_words
            cut_start = (
                words.stops[offset + start - 1]
                if at_end and start
                else words.starts[offset + start]
            )
            segments.append(words.data[position:cut_start])
            position = (
                words.stops[offset + stop - 1]
                if at_end
                else words.starts[offset + stop]
            )
        deduped_texts.append(
            b"".join([*segments, words.data[position : words.text_starts[row + 1] - 1]])
        )
        removed_counts.append(sum(span_stops or ()) - sum(span_starts or ()))
    text = pa.array(
        deduped_texts, pa.binary(), mask=texts.is_null().to_numpy(False)
    ).view(pa.string())
    return to_struct_array(
        text=text, n_words=words.sizes, n_removed=np.array(removed_counts, np.int64)
    )
