"""Group the spelling variants in a corpus under their canonical forms.

Words of each length are indexed by a k-d tree over their letter counts. The top levels are built from a sample and
partition the space into *cells*. Each word is assigned to its own cell, and replicated as a query to the cells of the
same and the next shorter length whose bounding boxes are within one edit. Tasks then build and search the rest of the
tree for each cell. The sample affects only load balancing: every pair is found.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)

from gradtrail.llm.kd_tree import KdTree
from gradtrail.llm.one_edit import (
    NUM_DIMENSIONS,
    AnagramGroups,
    WordIndex,
    by_length,
    count_letters,
)
from gradtrail.llm.sampling import bounded_sample
from gradtrail.llm.shards import to_python_strings, shard_slices, share
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import (
    PersistFn,
    scratch_tables,
    get_shuffle_partitions,
    write_and_reread,
)

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5

# A word is treated as a misspelling of another only if the other is at least this many times as frequent.
DOMINANCE_RATIO = 5

WORDS_PER_CELL = 30_000
SAMPLED_WORDS_PER_CELL = 200
MAX_SAMPLED_WORDS = 500_000

# Per-task capacity, in cells, for indexed words and for queries. Long words are weighted by length / _USUAL_LETTERS.
_CELLS_PER_TASK = 2
_QUERY_CELLS_PER_TASK = 4
_USUAL_LETTERS = 16

_CELL_KEYS = ["length", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "shard", "block"]
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Texts are never truncated, and null or empty texts produce no rows. Other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    translated = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length("run") == F.length("run"), lower("run")).otherwise(
        translated
    )
    return docs.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    words_per_cell: int = WORDS_PER_CELL,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the occurrence count. ``n_near`` counts the word's *neighbours*: qualifying words at Levenshtein distance
    1, in code points. ``form`` is the most frequent neighbour, provided its count ``form_n`` is at least ``dominance``
    times ``n``; otherwise both are null. Ties go to the first in code point order. ``root`` is the end of the chain of
    ``form`` links, or the word itself if it has no form.

    Null and empty words and all other columns are ignored. Each row counts as one occurrence, words are never
    truncated, and empty input gives empty output. ``words_per_cell`` affects the execution plan but not the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance has to be above 1, or two words could be each other's form"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # Combine the length and count checks so that the length predicate is not pushed down to every occurrence.
    is_eligible = when(col("n") >= min_count, F.length("word")) >= max(min_length, 1)
    with scratch_tables(occurrences.sparkSession) as persist:
        vocabulary = persist(counts.filter(is_eligible))
        symmetrise = (
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        neighbours = (
            _find_near_pairs(vocabulary, words_per_cell, persist)
            .selectExpr(symmetrise)
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                expr("min(struct(-other_n, other, other_n)) AS best"),
            )
        )
        best = when(col("best.other_n") >= dominance * col("n"), col("best"))
        words = persist(
            vocabulary.join(neighbours, "word", "left").select(
                "word",
                best.other.alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                best.other_n.alias("form_n"),
            )
        )
        with_roots = words.join(
            _resolve_roots(words, dominance, persist), "word", "left"
        )
        root = coalesce("root", "word").alias("root")
        return write_and_reread(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _resolve_roots(words: DataFrame, dominance: float, persist: PersistFn) -> DataFrame:
    """Resolve ``form`` chains to roots by pointer jumping. Counts grow geometrically, which bounds the iterations."""
    roots = words.dropna(subset="form").select("word", col("form").alias("root"))
    max_count_ratio = (
        words.dropna(subset="form").agg(F.max("form_n") / F.min("n")).first()[0] or 1
    )
    resolved_depth = 1
    while resolved_depth < round(math.log(max_count_ratio, dominance)):
        lookup = broadcast_if_small(
            roots.toDF("root", "further").join(
                roots.select("root").distinct(), "root", "semi"
            )
        )
        roots = persist(
            roots.join(lookup, "root", "left").select(
                "word", coalesce("further", "root").alias("root")
            )
        )
        resolved_depth *= 2
    return roots


def _find_near_pairs(
    vocabulary: DataFrame, words_per_cell: int, persist: PersistFn
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once.

    To handle skew, a cell that is too large for one task (such as a large anagram group, which the tree cannot split)
    has its indexed words hashed into shards and its queries into blocks.
    """
    assignments = persist(
        _place(vocabulary, _build_partition_trees(vocabulary, words_per_cell))
    )
    load = greatest(col("length") / _USUAL_LETTERS, lit(1)) / words_per_cell
    split_counts = assignments.groupBy(*_CELL_KEYS).agg(
        ceil(F.sum(when(~col("is_query"), load)) / _CELLS_PER_TASK).alias("shards"),
        ceil(F.sum(when(col("is_query"), load)) / _QUERY_CELLS_PER_TASK).alias(
            "blocks"
        ),
    )
    tiled = assignments.join(broadcast_if_small(split_counts.dropna()), _CELL_KEYS)
    for name, count_col, is_split in (
        ("shard", "shards", "NOT is_query"),
        ("block", "blocks", "is_query"),
    ):
        hash_bucket = f"array(pmod(xxhash64(word), {count_col}))"
        all_buckets = f"sequence(0L, {count_col} - 1)"
        tiled = tiled.withColumn(
            name, expr(f"explode(if({is_split}, {hash_bucket}, {all_buckets}))")
        ).drop(count_col)
    partitioned = tiled.repartition(
        get_shuffle_partitions(vocabulary.sparkSession), *_TILE_KEYS
    )
    return partitioned.groupBy(*_TILE_KEYS).applyInArrow(_search_tile, _PAIRS_SCHEMA)


def _build_partition_trees(
    vocabulary: DataFrame, words_per_cell: int
) -> dict[int, KdTree]:
    """Build one k-d tree per sampled word length, whose leaves define the cells for that length."""
    vocab_size = vocabulary.count()
    if vocab_size <= words_per_cell:
        return {}
    sample_size = min(
        vocab_size * SAMPLED_WORDS_PER_CELL // words_per_cell, MAX_SAMPLED_WORDS
    )
    sample = to_python_strings(
        bounded_sample(vocabulary.select("word"), "word", sample_size)["word"]
    )
    leaf_size = words_per_cell * len(sample) / vocab_size
    return {
        letters.shape[1]: KdTree.build(
            count_letters(letters), leaf_size, cover_space=True
        )
        for _, letters in by_length(sample)
    }


def _place(vocabulary: DataFrame, partition_trees: dict[int, KdTree]) -> DataFrame:
    """Assign each word to its own cell and replicate it as a query to every cell that it must search."""
    bc_trees = share(vocabulary.sparkSession, partition_trees)
    single_cell_tree = KdTree.build(
        np.zeros((1, NUM_DIMENSIONS), np.int16), cover_space=True
    )

    def assign(words: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for word_idx, letters in by_length(to_python_strings(words["word"])):
            vectors = count_letters(letters)
            word_length = letters.shape[1]
            for length, gain, loss in (
                (word_length, 0, 0),
                (word_length, 1, 1),
                (word_length - 1, 0, 1),
            ):
                for query_idx, cells in bc_trees.value.get(
                    length, single_cell_tree
                ).leaves_within(vectors, gain, loss):
                    rows = words.take(word_idx[query_idx])
                    num_rows = len(cells)
                    columns = [
                        *rows.columns,
                        np.full(num_rows, length),
                        cells,
                        np.full(num_rows, loss > 0),
                    ]
                    yield pa.record_batch(
                        columns, ["word", "n", *_CELL_KEYS, "is_query"]
                    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            rows
            for batch in batches
            for shard in shard_slices(batch["word"])
            for rows in assign(batch[shard])
        )

    return vocabulary.mapInArrow(
        process_batches, "word string, n long, length long, cell long, is_query boolean"
    )


def _search_tile(rows: pa.Table) -> pa.Table:
    indexed, queries = (
        rows.filter(pc.field("is_query") == is_query) for is_query in (False, True)
    )
    pairs = [(np.zeros(0, np.int64),) * 2]
    for indexed_group in by_length(to_python_strings(indexed["word"])):
        index = WordIndex(AnagramGroups.of(*indexed_group))
        for query_group in by_length(to_python_strings(queries["word"])):
            pairs += index.near(AnagramGroups.of(*query_group))
    query_group, match_idx = map(np.concatenate, zip(*pairs, strict=True))
    sides = queries.select(["word", "n"]).take(query_group), indexed.select(
        ["word", "n"]
    ).take(match_idx)
    return pa.table(
        [*sides[0].columns, *sides[1].columns], ["word", "n", "other", "other_n"]
    )
