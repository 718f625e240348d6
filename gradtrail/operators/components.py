"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    explode,
    greatest,
    least,
)

from gradtrail.session import checkpoint, write_and_reread


def find_component_roots(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves are omitted.

    ``links_df`` must have two non-null columns of the same type.
    """
    edges_df = checkpoint(_orient_edges(links_df))
    while not _is_star_forest(edges_df):
        edges_df = write_and_reread(_small_star(_large_star(edges_df)))
    return edges_df


def _orient_edges(links_df: DataFrame) -> DataFrame:
    """Direct edges from the larger endpoint (``node``) to the smaller (``root``), dropping self-loops and duplicates."""
    oriented_df = links_df.select(
        greatest(*links_df.columns).alias("node"),
        least(*links_df.columns).alias("root"),
    )
    return oriented_df.filter("node <> root").distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    return _orient_edges(
        joined_df.select(explode(array("node", "root")).alias("end"), "least")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("edges"), bool_or("points").alias("points")
    )
    return degrees_df.filter("points AND edges > 1").isEmpty()
