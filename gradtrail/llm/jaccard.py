"""An exact Jaccard self-join on word n-grams by prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008).

Each document's shingles are sorted by corpus-wide frequency, rarest first. Two similar documents must then share
one of their first few shingles, so only those *prefixes* are joined. Candidate pairs that pass the length,
positional, bitmap and suffix filters are verified exactly once.

A shingle that is unique to one document sorts first and can never match. It counts towards the set size but is
not stored, and documents whose prefix contains only unique shingles (the majority) are pruned. The remaining
shingles become *tokens*: 63-bit integers that pack the frequency above a 52-bit hash, so they sort rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    lit,
    md5,
    min_by,
    posexplode,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from gradtrail.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    mix64,
    sizes_to_row_indices,
    concat_ranges,
    reduce_rows,
    hash_windows,
)
from gradtrail.llm.shards import SHARD_ROW_BITS
from gradtrail.llm.tally import count_text_keys, collect_repeated_keys
from gradtrail.llm.words import TokenizedTexts
from gradtrail.operators.components import find_component_roots
from gradtrail.operators.skew import join_in_tiles
from gradtrail.session import PersistFn, checkpoint, scratch_tables

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

HASH_BITS = 64 - SHARD_ROW_BITS
BITMAP_LONGS = 4
SUFFIX_FILTER_DEPTH = 2

# Threshold on the average number of components that index a posting's token (the "rivals" column). At or below it,
# enumerating all remaining pairs is cheaper than another round of leader matching.
FEW_RIVALS = 8

# One task checks this many pairs in about a second. Skewed tokens with more pairs need a tiled join.
MAX_UNTILED_PAIRS = 10_000_000

EDGES_PER_TASK = 1_000_000

_PROFILE_SCHEMA = "doc_id long, text_hash long, size long, tokens array<long>, bitmap array<long>, commonness double"


def near_duplicate_components(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document is represented by its distinct shingles of ``words`` words. Words are split on ASCII whitespace and
    A to Z is lowercased. A shorter text becomes a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` percent.

    The components are exact, but pairs that are already connected are skipped: each document is first compared
    with the most typical document that shares a prefix token. A large cluster of near duplicates therefore costs
    about one verification per member.

    Null and empty texts have no shingles and no links, and texts are never truncated. A row with a null
    ``doc_id`` has no links and a null component. Duplicate rows are preserved in the result, and rows with the
    same ``doc_id`` get the same component. Other columns are ignored. Empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as keep:
        prefix_join = _PrefixJoin.of(docs, words, percent, keep)
        roots, verified, postings, previous_work = (
            prefix_join.copies(),
            [],
            prefix_join.postings(),
            float("inf"),
        )
        for iteration in count():
            verified.append(
                keep(
                    prefix_join.verify(
                        prefix_join.leader_candidates(postings, iteration, keep),
                        verified,
                    )
                )
            )
            roots = _find_component_roots(roots, verified[-1], keep)
            postings = prefix_join.postings(roots, keep)
            num_postings, work, max_token_work = _estimate_remaining_work(postings)
            if work <= FEW_RIVALS * num_postings or work > previous_work / 2:
                break
            previous_work = work
        if work:
            candidates = prefix_join.all_candidates(
                postings, in_tiles=max_token_work > MAX_UNTILED_PAIRS
            )
            roots = _find_component_roots(
                roots, keep(prefix_join.verify(candidates, verified)), keep
            )
        labelled = _with_components(
            prefix_join.profiles.select("doc_id", "size"), roots
        )
        return checkpoint(labelled.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each component, with all its columns.

    Documents with no words or a null ``doc_id`` are kept. Rows with an id are deduplicated on ``doc_id`` and ``text``.
    """
    components = near_duplicate_components(docs, words, percent)
    # Deduplicating rows shuffles the texts, so skip it when all ids are unique.
    if (
        not components.dropna(subset="doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        has_id = col("doc_id").isNotNull()
        docs = (
            docs.filter(has_id)
            .dropDuplicates(["doc_id", "text"])
            .union(docs.filter(~has_id))
        )
    duplicates = components.filter("doc_id <> component_id")
    return docs.join(duplicates, docs.doc_id == duplicates.doc_id, "anti")


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping of documents with identical sets.

    The first DataFrame has ``low`` and ``high``, the minimum ids of the two sets, and their ``jaccard``. The
    second maps every other ``doc_id`` with the same set to that ``representative``. The first grows quadratically
    with the size of a near-duplicate cluster, which ``near_duplicate_components`` avoids.
    """
    with scratch_tables(docs.sparkSession) as keep:
        prefix_join = _PrefixJoin.of(docs, words, percent, keep)
        links = prefix_join.verify(
            prefix_join.all_candidates(prefix_join.postings(), in_tiles=True)
        ).filter("is_link")
        pairs = links.selectExpr(
            "least(doc_id, other_id) AS low",
            "greatest(doc_id, other_id) AS high",
            "jaccard",
        )
        return checkpoint(pairs), checkpoint(
            prefix_join.copies().toDF("doc_id", "representative")
        )


@dataclass(frozen=True)
class _PrefixJoin:
    """Join state: ``profiles`` has one row per document, ``sets`` one per distinct shingle set that could match."""

    profiles: DataFrame
    sets: DataFrame
    percent: int

    @classmethod
    def of(
        cls, docs: DataFrame, words: int, percent: int, keep: PersistFn
    ) -> _PrefixJoin:
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity lies above 0 and up to 100 percent"
            )
        with scratch_tables(docs.sparkSession) as persist_temp:
            frequencies = count_text_keys(
                docs, lambda texts: _build_shingle_sets(texts, words)
            ).kept(persist_temp)
            profiles = frequencies.by_block(
                lambda parcels: _build_profiles(parcels, percent), _PROFILE_SCHEMA
            )
            # Salt the digest: a document with a unique shingle has no exact duplicate, even if the tokens match.
            salt = when(
                F.size("tokens") < col("size"), concat_ws(":", "doc_id", "text_hash")
            )
            digest = unhex(md5(concat_ws(":", col("tokens").cast("string"), salt)))
            profiles = keep(
                profiles.withColumn("digest", when(F.size("tokens") > 0, digest))
            )
        representative = min_by(
            struct("doc_id", "size", "tokens", "bitmap", "commonness"), "doc_id"
        ).alias("least")
        sets = (
            profiles.dropna(subset="digest")
            .groupBy("digest")
            .agg(representative)
            .select("digest", "least.*")
        )
        return cls(profiles, keep(sets), percent)

    def copies(self) -> DataFrame:
        """Return an edge from each duplicate document to the minimum ``doc_id`` with the same shingle set."""
        members = self.profiles.dropna(subset="digest").select(
            "digest", col("doc_id").alias("node")
        )
        edges = members.join(
            self.sets.select("digest", col("doc_id").alias("root")), "digest"
        )
        return edges.filter("node <> root").select("node", "root")

    def postings(
        self, roots: DataFrame | None = None, keep: PersistFn | None = None
    ) -> DataFrame:
        """Return one row per prefix token of each set.

        ``rest`` counts the tokens from that position onwards, an upper bound on any overlap that starts there.
        ``is_indexed`` marks the shorter indexing prefix, which is sufficient for the smaller document of a pair.
        Without ``roots``, each document is its own ``component``.
        """
        size = col("size")
        num_shared = F.size("tokens").cast("long")
        prefix = F.slice(
            "tokens", 1, (num_shared - ceil(size * self.percent / 100) + 1).cast("int")
        )
        sets = self.sets.select(
            "doc_id",
            "size",
            "bitmap",
            "commonness",
            num_shared.alias("shared"),
            prefix.alias("prefix"),
        )
        sets = (
            sets.withColumn("component", col("doc_id"))
            if roots is None
            else keep(_with_components(sets, roots))
        )
        remaining = col("shared") - col("place")
        exploded = sets.select("*", posexplode("prefix").alias("place", "token"))
        return exploded.withColumns(
            {"rest": remaining, "is_indexed": self._is_enough(remaining, size, size)}
        ).drop("prefix")

    def leader_candidates(
        self, postings: DataFrame, iteration: int, keep: PersistFn
    ) -> DataFrame:
        """Pair each document with the highest-priority leader of its tokens that it could match.

        In the first iteration, a token's leader is the document whose shingles are most frequent, since the others
        are most likely to be its near duplicates. Later iterations choose leaders pseudo-randomly.
        """
        priority = (
            xxhash64("doc_id", lit(iteration)) if iteration else col("commonness")
        )
        ranked_doc = struct(
            priority.alias("priority"), "doc_id", "size", "rest", "component"
        )
        leaders = postings.groupBy("token").agg(
            F.max(when(col("is_indexed"), ranked_doc)).alias("leader"),
            expr("min(component) < max(component) AS is_contested"),
        )
        leader = col("leader")
        positional_filter = self._is_enough(
            least("rest", leader.rest), col("size"), leader["size"]
        )
        candidates = postings.join(
            keep(leaders.filter("is_contested")), "token"
        ).filter(
            (col("component") != leader.component)
            & (ranked_doc < leader)
            & positional_filter
        )
        return candidates.groupBy("doc_id").agg(
            F.max("leader").doc_id.alias("other_id")
        )

    def all_candidates(self, postings: DataFrame, in_tiles: bool) -> DataFrame:
        """Return all cross-component pairs that share a prefix token and pass the filters.

        Postings are first joined to per-component summaries. This prunes a posting's own component, and any
        component that cannot meet the threshold, before the join to individual members.
        """
        join_fn = join_in_tiles if in_tiles else DataFrame.join
        indexed = postings.filter("is_indexed").selectExpr(
            "token",
            "component AS other_component",
            "doc_id AS other_id",
            "size AS other_size",
            "rest AS other_rest",
            "bitmap AS other_bitmap",
        )
        summaries = indexed.groupBy("token", "other_component").agg(
            F.min("other_size").alias("least_size"),
            F.max("other_rest").alias("most_rest"),
        )
        size = col("size")
        other_size = col("other_size")
        component_matches = join_fn(postings, summaries, ["token"]).filter(
            (col("component") != col("other_component"))
            & (col("least_size") <= size)
            & self._is_enough(least("rest", "most_rest"), size, col("least_size"))
        )
        order_filter = expr(
            "other_size < size OR other_size = size AND other_id < doc_id"
        )
        length_filter = 100 * other_size >= self.percent * size
        positional_filter = self._is_enough(
            least("rest", "other_rest"), size, other_size
        )
        # Each differing bit and each unique shingle implies an element of the symmetric difference.
        diff_bits = sum(
            expr(f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])")
            for i in range(BITMAP_LONGS)
        )
        min_distance = diff_bits + expr(
            f"bitmap[{BITMAP_LONGS}] + other_bitmap[{BITMAP_LONGS}]"
        )
        bitmap_filter = self._is_enough(
            (size + other_size - min_distance) / 2, size, other_size
        )
        pairs = join_fn(component_matches, indexed, ["token", "other_component"])
        candidates = pairs.filter(
            order_filter & length_filter & positional_filter & bitmap_filter
        )
        return candidates.select("doc_id", "other_id").distinct()

    def verify(self, pairs: DataFrame, verified: Sequence[DataFrame] = ()) -> DataFrame:
        """Compute ``is_link`` for pairs not already ``verified``, and ``jaccard`` if they pass the suffix filter."""
        percent = self.percent

        def count_overlaps(
            left_tokens: pa.Array, right_tokens: pa.Array, total_sizes: pa.Array
        ) -> pa.Array:
            min_overlaps = (
                -(-percent * total_sizes.to_numpy() // (100 + percent))
            ).tolist()
            tokens = (
                (row.values.to_numpy() for row in side)
                for side in (left_tokens, right_tokens)
            )
            return pa.array(map(_count_overlap, *tokens, min_overlaps), pa.int64())

        for previous in verified:
            symmetric_pairs = previous.selectExpr(
                "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, other_id)"
            )
            pairs = pairs.join(symmetric_pairs, ["doc_id", "other_id"], "anti")
        sets = self.sets.select("doc_id", "size", "tokens")
        pairs = pairs.join(sets, "doc_id").join(
            sets.toDF("other_id", "other_size", "other_tokens"), "other_id"
        )
        size = col("size")
        other_size = col("other_size")
        overlap = col("overlap")
        overlap_udf = arrow_udf(count_overlaps, "long")
        return pairs.withColumn(
            "overlap", overlap_udf("tokens", "other_tokens", size + other_size)
        ).select(
            "doc_id",
            "other_id",
            (overlap / (size + other_size - overlap)).alias("jaccard"),
            self._is_enough(zeroifnull(overlap), size, other_size).alias("is_link"),
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def _estimate_remaining_work(postings: DataFrame) -> tuple[int, int, int]:
    """Return the posting count, total work and maximum per-token work for tokens that span multiple components.

    A token's work is its posting count times the number of components that index it.
    """
    by_component = postings.groupBy("token", "component").agg(
        expr("count(*) AS n"), expr("any(is_indexed) AS is_rival")
    )
    by_token = by_component.groupBy("token").agg(
        expr("sum(n) AS n"),
        expr("count_if(is_rival) AS rivals"),
        F.count("*").alias("parties"),
    )
    stats = (
        by_token.filter("parties > 1")
        .selectExpr("sum(n)", "sum(n * rivals)", "max(n * rivals)")
        .first()
    )
    return tuple(value or 0 for value in stats)


def _find_component_roots(
    previous_edges: DataFrame, verified: DataFrame, keep: PersistFn
) -> DataFrame:
    """Map documents to the minimum id in their component, given ``previous_edges`` and the ``verified`` links.

    Each task first contracts a bounded partition of the edges to star graphs, leaving little or no work across tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.array(batch.columns) for batch in batches),
            ]
        )
        ids, endpoints = np.unique(edges, return_inverse=True)
        roots = np.arange(len(ids))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch({"node": ids, "root": ids[roots]}).filter(
            ids != ids[roots]
        )

    edges = previous_edges.union(
        verified.filter("is_link").select("doc_id", "other_id")
    )
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    contracted = keep(
        edges.repartition(num_partitions).mapInArrow(
            contract_partition, "node long, root long"
        )
    )
    return contracted if num_partitions == 1 else find_component_roots(contracted)


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.select(*rows.columns, coalesce("root", "doc_id").alias("component"))


def _build_shingle_sets(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's shingle set size, and the flattened positions and hashes of the shingles in text order."""
    words = TokenizedTexts.split(texts, lower=True)
    word_hashes = words.hashes()
    word_offsets = sizes_to_offsets(words.sizes)[:-1]
    window_sizes = np.minimum(words.sizes, length)
    shingles = [np.empty(0, np.uint64)]
    for window_size in set(window_sizes.tolist()) - {0}:
        counts = np.where(window_sizes == window_size, words.sizes - window_size + 1, 0)
        shingle_hashes = hash_windows(word_hashes, window_size)[
            concat_ranges(word_offsets, counts)
        ]
        shingles.append(
            sizes_to_row_indices(counts).astype(np.uint64) << HASH_BITS
            | shingle_hashes >> SHARD_ROW_BITS
        )
    shingles, _ = distinct(np.concatenate(shingles))
    sizes = np.bincount((shingles >> HASH_BITS).astype(np.int64), minlength=len(texts))
    return sizes, np.arange(len(shingles)), shingles & (2**HASH_BITS - 1)


def _build_profiles(parcels: pa.Table, percent: int) -> pa.Table:
    """Build a profile for each document in a block. Documents with too few shared shingles to match get no tokens.

    ``bitmap`` holds the parity of the token count in each of 256 hash buckets, followed by the number of
    shingles unique to the document.
    """
    docs, positions, entries = collect_repeated_keys(parcels)
    sizes = docs.field("size").to_numpy()
    num_shared = np.diff(np.searchsorted(positions, sizes_to_offsets(sizes)))
    can_match = (100 * num_shared >= percent * sizes) & docs.field(
        "doc_id"
    ).is_valid().to_numpy(False)
    mask = np.repeat(can_match, num_shared)
    num_shared = num_shared * can_match

    # Log-quantise frequencies to 11 bits: exact up to 90, and within about 1% above that.
    log_freqs = np.round(63 * np.log2(entries["count"][mask])).astype(np.int64)
    tokens = log_freqs << HASH_BITS | entries["key"][mask].astype(np.int64)
    doc_indices = sizes_to_row_indices(num_shared)
    buckets = doc_indices * 64 * BITMAP_LONGS + (
        mix64(tokens) % (64 * BITMAP_LONGS)
    ).astype(np.int64)
    parities = np.packbits(
        np.bincount(buckets, minlength=len(sizes) * 64 * BITMAP_LONGS) % 2 == 1
    ).view(np.int64)
    bitmaps = np.column_stack([parities.reshape(-1, BITMAP_LONGS), sizes - num_shared])
    return pa.table(
        {
            **{name: docs.field(name) for name in ("doc_id", "text_hash", "size")},
            "tokens": to_list_array(
                tokens[np.lexsort((tokens, doc_indices))], num_shared
            ),
            "bitmap": to_list_array(
                bitmaps.ravel(), np.full(len(sizes), BITMAP_LONGS + 1)
            ),
            "commonness": reduce_rows(np.add, log_freqs, num_shared)
            / np.maximum(sizes, 1),
        }
    )


def _count_overlap(first: np.ndarray, second: np.ndarray, needed: int) -> int | None:
    """Return the intersection size of two sorted arrays, or None if the suffix filter proves it is below ``needed``."""
    start = max(first[0], second[0])
    first = first[first.searchsorted(start) :]
    second = second[second.searchsorted(start) :]
    if (
        _hamming_lower_bound(first, second, SUFFIX_FILTER_DEPTH)
        > len(first) + len(second) - 2 * needed
    ):
        return None
    return len(np.intersect1d(first, second, assume_unique=True))


def _hamming_lower_bound(first: np.ndarray, second: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance of two suffixes by splitting at a pivot and comparing sizes."""
    if not (depth and len(first) and len(second)):
        return abs(len(first) - len(second))
    middle = len(second) // 2
    split = int(first.searchsorted(second[middle]))
    has_pivot = int(split < len(first) and first[split] == second[middle])
    left_bound = _hamming_lower_bound(first[:split], second[:middle], depth - 1)
    return (
        left_bound
        + 1
        - has_pivot
        + _hamming_lower_bound(
            first[split + has_pivot :], second[middle + 1 :], depth - 1
        )
    )
