"""Subtree sums over a forest using centroid decomposition. The number of iterations is independent of tree depth.

A *component* is a connected part of the forest, identified by its root (``top``). A node's ``weight`` is the weight of
its subtree within the component. The nodes with more than half the root's weight form a path down from the root that
ends at the centroid. Removing the edges below the centroid leaves components of at most about half the weight. Their
totals are added to exactly the nodes on that path, after which the components are independent. Spark splits the
components that are too large for one task, and each task applies the same algorithm in memory to the rest.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gradtrail.operators.skew import broadcast_if_small, get_max_group_rows
from gradtrail.session import PersistFn, get_shuffle_partitions

# Components up to this weight are not split just to increase parallelism.
SMALL_COMPONENT_WEIGHT = 500


def add_subtree_sums(
    nodes: DataFrame, paths: DataFrame, values: Mapping[str, Column], keep: PersistFn
) -> DataFrame:
    """Add a bigint column for each entry of ``values``, summed over each node's subtree. Drop ``top`` and ``weight``.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``top`` (the root), a ``weight`` greater than the sum of its
    children's weights, and the id of a ``path`` from the root through the node. ``paths`` lists the ``node`` and its
    ``parent`` at each ``depth`` of each ``path``, so an ancestor can be looked up with a single join.
    """
    spark, names = nodes.sparkSession, list(values)
    exprs = {name: value.cast("long") for name, value in values.items()}
    pending = keep(
        nodes.withColumns(
            {
                **exprs,
                **{_own_column_name(name): value for name, value in exprs.items()},
            }
        )
    )
    total_weight = pending.filter("node = top").agg(F.sum("weight")).first()[0] or 0
    limit = min(
        get_max_group_rows(spark),
        max(total_weight // get_shuffle_partitions(spark), SMALL_COMPONENT_WEIGHT),
    )

    small_components = []
    while not (roots := pending.filter(f"node = top AND weight > {limit}")).isEmpty():
        large_roots = broadcast_if_small(
            roots.select("top", col("weight").alias("top_weight"))
        )
        small_components.append(pending.join(large_roots, "top", "anti"))
        pending = _split(pending.join(large_roots, "top"), paths, names, keep)

    result = pending.drop("top", "weight", *map(_own_column_name, names))
    columns = result.columns
    num_tasks = total_weight // limit + 1

    def sum_in_memory(rows: pa.Table) -> pa.Table:
        parents = pc.if_else(
            pc.equal(rows["node"], rows["top"]),
            -1,
            pc.index_in(rows["parent"], rows["node"]),
        )
        own_values = np.column_stack(
            [rows[_own_column_name(name)].to_numpy() for name in names]
        )
        descendant_sums = sum_descendants(
            parents.to_numpy(), rows["weight"].to_numpy(), own_values
        )
        sums = {
            name: pc.add(rows[name], descendant_sums[:, i])
            for i, name in enumerate(names)
        }
        return pa.table({name: sums.get(name, rows[name]) for name in columns})

    bucketed = reduce(DataFrame.unionByName, small_components, pending).withColumn(
        "task", pmod(xxhash64("top"), lit(num_tasks))
    )
    return bucketed.groupBy("task").applyInArrow(sum_in_memory, result.schema)


def _own_column_name(name: str) -> str:
    return f"own_{name}"


def _split(
    nodes: DataFrame, paths: DataFrame, names: list[str], keep: PersistFn
) -> DataFrame:
    """Split each component below its centroid and add the detached totals to the nodes from centroid to root."""
    nodes = nodes.withColumn("on_path", 2 * col("weight") > col("top_weight")).drop(
        "top_weight"
    )
    centroids = (
        nodes.filter("on_path")
        .groupBy("top")
        .agg(F.max(struct("depth", "node", "weight")).alias("centroid"))
    )
    edges = paths.selectExpr(
        "path", "depth - 1 AS level", "parent AS fork", "node AS branch"
    )
    with_centroid = nodes.join(broadcast_if_small(centroids), "top").withColumn(
        "level", col("centroid.depth")
    )
    split_nodes = keep(
        with_centroid.join(edges, ["path", "level"], "left").select(
            *nodes.drop("weight").columns,
            expr("if(on_path, weight - centroid.weight + 1, weight) AS weight"),
            expr("if(depth > level AND fork = centroid.node, branch, top) AS new_top"),
        )
    )
    totals = struct(
        *(F.sum(_own_column_name(name)).alias(name) for name in names)
    ).alias("cut_off")
    detached_totals = broadcast_if_small(
        split_nodes.filter("new_top <> top").groupBy("top").agg(totals)
    )
    sums = {
        name: col(name) + zeroifnull(when(col("on_path"), col("cut_off")[name]))
        for name in names
    }
    updated = split_nodes.join(detached_totals, "top", "left").withColumns(
        {**sums, "top": col("new_top")}
    )
    return updated.drop("on_path", "new_top", "cut_off")


def sum_descendants(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum each column of ``values`` over the descendants of every node in an in-memory forest.

    ``parents`` holds parent indices, with -1 for a root. All components are split together until each is a single node.
    """
    parents = parents.astype(np.int64)
    weights = weights.copy()
    sums = np.zeros_like(values)
    roots = _tops(parents)
    while len(children := np.flatnonzero(parents >= 0)):
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[children[on_path[children]]]] = False
        parents[children[is_centroid[parents[children]]]] = -1

        new_roots = _tops(parents)
        detached_totals = np.zeros_like(values)
        detached_weights = np.zeros_like(weights)
        detached = np.flatnonzero(new_roots != roots)
        np.add.at(detached_totals, roots[detached], values[detached])
        detached_weights[roots[is_centroid]] = weights[is_centroid] - 1
        sums[on_path] += detached_totals[roots[on_path]]
        weights[on_path] -= detached_weights[roots[on_path]]
        roots = new_roots
    return sums


def _tops(parents: np.ndarray) -> np.ndarray:
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(ancestors := roots[roots], roots):
        roots = ancestors
    return roots
