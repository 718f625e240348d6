import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gradtrail.llm.cosines import Vectors, top_k_per_tile
from gradtrail.llm.multiprobe import PROBE_COST, NUM_TABLES, HashTables
from gradtrail.llm.neighbours import (
    partition_into_cells,
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from tests.llm.corpora import create_test_df
from tests.support import values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def find_candidates(
    tables: HashTables, points: np.ndarray, queries: np.ndarray
) -> list[np.ndarray]:
    keys = tables.keys(points)
    return [
        np.flatnonzero(np.isin(keys, probed_keys).any(axis=1))
        for probed_keys in tables.probe_sequences(queries)
    ]


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return l2_normalize(
        np.repeat(rng.normal(size=(count // 10, 32)), 10, axis=0)
        + rng.normal(0, 0.2, (count, 32))
    )


def test_recall_and_exact_scores_across_multiple_tiles(spark):
    points = np.random.default_rng(0).normal(size=(1200, 32))
    points[800:] = points[0]
    vectors_df = create_test_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    similarities = np.round(
        l2_normalize(points) @ l2_normalize(points).T, 12
    ) - 9 * np.eye(len(points))
    nearest_ids = np.argsort(-similarities, kind="stable")[:, :5]

    exact_df = exact_neighbours(vectors_df, queries_df, max_vectors=500)
    expected = [
        (query_id, rank + 1, nearest_ids[query_id, rank])
        for query_id in range(0, 1200, 2)
        for rank in range(5)
    ]
    assert values(exact_df, "query_id", "rank", "vec_id") == expected
    approx_df = nearest_neighbours(vectors_df, queries_df, max_vectors=500)
    assert measure_recall(approx_df, exact_df) >= 0.9
    assert all(
        row.score == pytest.approx(similarities[row.query_id, row.vec_id], abs=1e-11)
        for row in approx_df.collect()
    )


def test_multiprobe_finds_close_neighbours_with_few_candidates():
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(5000, 32)))
    queries = l2_normalize(points[:400] + rng.normal(0, 0.08, (400, 32)))
    tables = HashTables.tuned(
        queries[:200], points[:200], 0.97, sample=points, population=10**9
    )
    candidates = find_candidates(tables, points, queries)
    assert tables.probes > NUM_TABLES
    assert (
        np.mean([query_id in candidates[query_id] for query_id in range(200, 400)])
        >= 0.9
    )
    assert np.mean(list(map(len, candidates))) < len(points) / 50
    assert set(tables.probe_sequences(queries)[0, :NUM_TABLES]) == set(
        tables.keys(queries)[0]
    )


def test_query_cost_grows_sublinearly_with_table_size():
    def estimate_query_cost(count: int) -> float:
        points = make_clustered_vectors(count)
        tables = HashTables.tuned(
            points[:5000:10], points[1:5000:10], 0.97, points[:: count // 2000], count
        )
        return PROBE_COST * tables.probes + np.mean(
            list(map(len, find_candidates(tables, points, points[-300::10])))
        )

    assert estimate_query_cost(80_000) < 2.5 * estimate_query_cost(20_000)


def test_finds_neighbours_in_clusters_that_sampling_would_split(spark):
    vectors_df = create_test_df(
        spark, enumerate(make_clustered_vectors(6000).tolist()), VECTOR_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    approx_df = nearest_neighbours(vectors_df, queries_df, max_vectors=1000)
    assert measure_recall(approx_df, exact_neighbours(vectors_df, queries_df)) >= 0.9
    assert values(approx_df, "query_id", "rank") == [
        (query_id, rank) for query_id in range(0, 6000, 20) for rank in range(1, 6)
    ]


def test_skewed_bucket_is_split_across_cells_without_losing_pairs(spark):
    index_df = spark.range(900).selectExpr(
        "id AS vec_id", "array(1d) AS embedding", "array(if(id < 600, 0, id)) buckets"
    )
    partitioned_df = partition_into_cells(
        index_df, index_df.filter("vec_id % 3 = 0"), capacity=100
    )
    pairs_df = (
        partitioned_df.filter("is_query")
        .select("tile", col("vec_id").alias("query_id"))
        .join(partitioned_df.filter("NOT is_query"), "tile")
    )
    skewed_pairs = [
        (query_id, vec_id) for query_id in range(0, 600, 3) for vec_id in range(600)
    ]
    assert values(pairs_df, "query_id", "vec_id") == skewed_pairs + [
        (query_id, query_id) for query_id in range(600, 900, 3)
    ]
    assert (
        partitioned_df.groupBy("tile", "is_query")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
    assert partitioned_df.filter("vec_id < 600").select("cell").distinct().count() > 6


def test_reranking_matches_brute_force_per_tile():
    rng = np.random.default_rng(3)
    # Use few distinct vectors to force ties, and skew tile sizes from large to nearly empty.
    points = rng.choice([-1.0, 1.0], (400, 4))
    tiles = rng.geometric(0.3, 400)
    vectors = Vectors.of(
        pa.table({"vec_id": range(400), "embedding": points.tolist(), "tile": tiles}), 4
    )
    expected = [
        (query_id, vec_id, points[query_id] @ points[vec_id] / 4)
        for query_id in range(400)
        for vec_id in sorted(
            (
                vec_id
                for vec_id in np.flatnonzero(tiles == tiles[query_id])
                if vec_id != query_id
            ),
            key=lambda vec_id: -points[query_id] @ points[vec_id],
        )[:3]
    ]
    assert sorted(
        zip(*top_k_per_tile(vectors, vectors, 3).to_pydict().values(), strict=True)
    ) == sorted(expected)


def test_skips_invalid_vectors_and_returns_all_neighbours_for_small_table(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1e300]),
        (3, [0.0, -1e-300]),
        (4, [-2.0, 0.0]),
        (4, [5.0, 0.0]),
    ]
    vectors_df = create_test_df(
        spark,
        [*valid_rows, *enumerate(invalid_embeddings, 5), (None, [1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert values(result_df, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 0),
        (1, 2, 3, 0),
        (1, 3, 4, -1),
    ]


def test_searches_vectors_with_mixed_dimensions(spark):
    rows_2d = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(10)]
    vectors_df = create_test_df(
        spark,
        [*rows_2d, (50, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.1]), (100, [1.0] * 4)],
        VECTOR_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=1
    )
    assert values(result_df, "query_id", "vec_id") == [(0, 1), (50, 51)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_test_df(spark, rows, VECTOR_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
