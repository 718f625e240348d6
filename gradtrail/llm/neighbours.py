"""Approximate nearest neighbours by cosine: multiprobe hashing finds candidates, and exact scores rank them.

Each vector is hashed once and goes to its bucket in each of a few tables. Each query goes to the buckets of its
probe sequence and to no others. Buckets are measured, and a crowded one is cut into tiles that different tasks take,
so none is capped. Only the best few per query and tile leave a task, and those of all tables are merged by score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from gradtrail.llm.arrays import to_list_array
from gradtrail.llm.cosines import Vectors, top_k_per_tile
from gradtrail.llm.multiprobe import HashTables
from gradtrail.llm.sampling import sample_by_lowest_hash
from gradtrail.llm.shards import share
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import checkpoint, scratch_tables

NUM_NEIGHBOURS = 5

# The hash tables are tuned to this recall, on the true neighbours of up to so many queries.
TARGET_RECALL = 0.97
TUNING_QUERIES = 200

# So many vectors show the tuning how full the buckets would be.
TUNING_SAMPLE_SIZE = 4_096

# A task, and each side of a tile, has about so many vectors, or fewer if they would exceed so many numbers.
MAX_VECTORS = 16_384
MAX_ELEMENTS = 2**22

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    max_vectors: int = MAX_VECTORS,
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and the cosine as ``score``.

    Both tables have ``vec_id`` and ``embedding``, and other columns are ignored. Every vector is indexed. A query
    never finds its own id, and ties go to the smaller id. A query for which probing finds fewer than ``k`` is
    compared with all vectors, so it gets fewer only if there are no more.

    Rows take no part if the id is null, or the vector is null, zero, or holds a null or non-finite number. A cosine
    needs equal lengths, so each length is searched by itself. Of rows that share an id and a length, the least vector
    stands for all. Empty tables give no rows.
    """
    searches = _NeighbourSearch.by_length(vectors, queries, k, max_vectors)
    return reduce(DataFrame.union, (search.probe(recall) for search in searches))


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    max_vectors: int = MAX_VECTORS,
) -> DataFrame:
    """What ``nearest_neighbours`` would return if it missed nothing, to measure its recall with."""
    searches = _NeighbourSearch.by_length(vectors, queries, k, max_vectors)
    return reduce(
        DataFrame.union,
        (search.compare_with_all(search.queries) for search in searches),
    )


def measure_recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that were ``found``; 1 if there are none."""
    hits = exact.join(
        found.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


@dataclass(frozen=True)
class _NeighbourSearch:
    vectors: DataFrame
    queries: DataFrame
    k: int
    dimension: int
    count: int
    capacity: int

    @classmethod
    def by_length(
        cls, vectors: DataFrame, queries: DataFrame, k: int, max_vectors: int
    ) -> Iterator[_NeighbourSearch]:
        """One search for each length that a query has, and at least one."""
        # Not-a-number is greater than infinity.
        is_usable = (
            (array_max("embedding") < float("inf"))
            & (array_min("embedding") > float("-inf"))
            & expr(
                "(array_min(embedding) <> 0 OR array_max(embedding) <> 0) AND NOT exists(embedding, x -> x IS NULL)"
            )
        )
        vectors, queries = (
            rows.select(col("vec_id").cast("long"), "embedding")
            .dropna()
            .filter(is_usable)
            for rows in (vectors, queries)
        )
        lengths = (
            _union_vectors_and_queries(vectors, queries)
            .groupBy(size("embedding").alias("length"), "vec_id")
            .agg(
                count_if(~col("is_query")).alias("vectors"),
                count_if("is_query").alias("queries"),
            )
            .groupBy("length")
            .agg(
                count_if(col("vectors") > 0),
                F.max("vectors"),
                F.max("queries").alias("queries"),
            )
            .filter("queries > 0")
        )
        for dimension, count, *rows_per_id in sorted(lengths.collect()) or [
            (1, 0, 0, 0)
        ]:
            own = (
                rows.filter(size("embedding") == dimension)
                for rows in (vectors, queries)
            )
            own = (
                _deduplicate_by_id(rows) if most > 1 else rows
                for rows, most in zip(own, rows_per_id, strict=True)
            )
            yield cls(
                *own,
                k,
                dimension,
                count,
                max(1, min(max_vectors, MAX_ELEMENTS // dimension)),
            )

    def probe(self, recall: float) -> DataFrame:
        tables = self.tune(recall)
        with scratch_tables(self.vectors.sparkSession) as keep:
            index = keep(self._with_buckets(self.vectors, tables.keys))
            probes = keep(self._with_buckets(self.queries, tables.probe_sequences))
            found = checkpoint(self._meet_in_buckets(index, probes))
        satisfied = found.filter(col("rank") == self.k).select(
            col("query_id").alias("vec_id")
        )
        wanting = checkpoint(self.queries.join(satisfied, "vec_id", "anti"))
        if wanting.isEmpty():
            return found
        return found.join(satisfied.toDF("query_id"), "query_id", "semi").union(
            self.compare_with_all(wanting)
        )

    def tune(self, recall: float) -> HashTables:
        """Tune on neighbours from the whole table. Those within a sample would be much farther apart."""
        draw = xxhash64("vec_id")
        limit = max(1, min(TUNING_QUERIES, self.capacity // self.k))
        askers = self._fetch(sample_by_lowest_hash(self.queries, draw, limit))
        pairs = self._scan(askers).toArrow()
        query_ids, vec_ids = (pairs[name].to_numpy() for name in ("query_id", "vec_id"))
        neighbours = self._fetch(
            self.vectors.filter(f"vec_id IN ({','.join(map(str, vec_ids)) or 'NULL'})")
        )
        sample = self._fetch(
            sample_by_lowest_hash(
                self.vectors, draw, min(TUNING_SAMPLE_SIZE, self.capacity)
            )
        )
        return HashTables.tuned(
            askers.units[np.searchsorted(askers.ids, query_ids)],
            neighbours.units[np.searchsorted(neighbours.ids, vec_ids)],
            recall,
            sample.units,
            self.count,
        )

    def compare_with_all(self, queries: DataFrame) -> DataFrame:
        """The exact neighbours. Queries that fit one task are broadcast, and more of them meet the vectors in tiles."""
        if queries.count() <= self.capacity:
            return self._scan(self._fetch(queries))
        one_bucket = array(lit(0).cast("long"))
        return self._meet_in_buckets(
            *(
                rows.withColumn("buckets", one_bucket)
                for rows in (self.vectors, queries)
            )
        )

    def _fetch(self, few: DataFrame) -> Vectors:
        return Vectors.of(few.toArrow().sort_by("vec_id"), self.dimension)

    def _with_buckets(
        self, rows: DataFrame, buckets_of: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        dimension = self.dimension

        @arrow_udf("array<long>")
        def buckets(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            keys = buckets_of(
                Vectors.of(
                    pa.table({"vec_id": ids, "embedding": embeddings}), dimension
                ).units
            )
            return to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

        return rows.withColumn("buckets", buckets("vec_id", "embedding"))

    def _scan(self, queries: Vectors) -> DataFrame:
        k = self.k
        dimension = self.dimension
        shared = share(self.vectors.sparkSession, queries)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from top_k_per_tile(
                    shared.value, Vectors.of(pa.table(batch), dimension), k
                ).to_batches()

        return self._merged(self.vectors.mapInArrow(search, _NEIGHBOURS_SCHEMA))

    def _meet_in_buckets(self, index: DataFrame, probes: DataFrame) -> DataFrame:
        k, dimension = self.k, self.dimension

        def search(cell: pa.Table) -> pa.Table:
            rows = Vectors.of(cell, dimension)
            is_query = cell["is_query"].to_numpy()
            return top_k_per_tile(rows.take(is_query), rows.take(~is_query), k)

        return self._merged(
            partition_into_cells(index, probes, self.capacity)
            .groupBy("cell")
            .applyInArrow(search, _NEIGHBOURS_SCHEMA)
        )

    def _merged(self, found: DataFrame) -> DataFrame:
        """The best per query. A vector that several tables gave takes one rank."""
        rank = dense_rank().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = found.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= self.k).distinct()


def partition_into_cells(
    index: DataFrame, probes: DataFrame, capacity: int
) -> DataFrame:
    """Copy the rows of both sides to their ``buckets``, and partition them into cells of about ``capacity`` rows.

    A vector and a query meet in one ``tile`` for each bucket that they share. A bucket is a single tile unless one of
    its sides exceeds ``capacity``. That side is then cut into parts by id, and each pair of parts is a tile.
    """
    entries = _union_vectors_and_queries(index, probes).select(
        "vec_id", "embedding", "is_query", explode("buckets").alias("bucket")
    )
    sizes = entries.groupBy("bucket").agg(
        count_if(~col("is_query")).alias("vectors"),
        count_if("is_query").alias("queries"),
    )
    cuts = {
        f"{side}_cut": greatest(ceil(col(side) / capacity), lit(1))
        for side in ("vectors", "queries")
    }
    sizes = checkpoint(sizes.withColumns(cuts))
    cells = (
        sizes.selectExpr("sum(vectors * queries_cut + queries * vectors_cut)").first()[
            0
        ]
        or 0
    ) // capacity + 1
    crowded = broadcast_if_small(
        sizes.filter("vectors_cut * queries_cut > 1").select("bucket", *cuts)
    )

    def parts(is_own_side: Column, cut: str) -> Column:
        count = coalesce(cut, lit(1))
        own = array(pmod(xxhash64("vec_id"), count))
        return explode(when(is_own_side, own).otherwise(sequence(lit(0), count - 1)))

    tile = xxhash64("bucket", "vector_part", "query_part")
    return (
        entries.join(crowded, "bucket", "left")
        .withColumn("vector_part", parts(~col("is_query"), "vectors_cut"))
        .withColumn("query_part", parts(col("is_query"), "queries_cut"))
        .select("vec_id", "embedding", "is_query", tile.alias("tile"))
        .withColumn("cell", pmod("tile", lit(cells)).cast("int"))
        .repartitionById(cells, "cell")
    )


def _union_vectors_and_queries(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    return vectors.withColumn("is_query", lit(False)).union(
        queries.withColumn("is_query", lit(True))
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return checkpoint(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
