"""Connected components of a graph given as an edge list.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and
small-star steps alternate until each component is a star centred on its minimum node. Long paths
shrink geometrically and the number of edges never grows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, least, lit, stack, when

from loanlens.operators.joins import with_group_aggregates
from loanlens.session import add_package_to_worker_path
from loanlens.sources.scratch import materialize, temporary_tables


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "node", "other", "other", "node")
    return edges.select(endpoints.alias("node", "other"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("other") > col("node")
    )
    return (
        larger_neighbours.select("other", least("node", "least"))
        .toDF("node", "other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        _with_min_neighbour(edges)
        .select(new_source, "least")
        .toDF("node", "other")
        .distinct()
    )


def _contract_to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["node"], edges["other"]]), sort=True)
    endpoints = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"node": nodes[leaves], "other": nodes[root[leaves]]})


def _contract_edge_chunks(
    edges: DataFrame, num_partitions: int, chunk_edges: int
) -> DataFrame:
    """Contract each chunk of edges to stars within its task, reducing the number of iterations."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk: list[pd.DataFrame] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                yield _contract_to_stars(pd.concat(chunk))
                chunk = []
        if chunk:
            yield _contract_to_stars(pd.concat(chunk))

    add_package_to_worker_path(edges.sparkSession)
    return edges.repartition(num_partitions).mapInPandas(
        contract_partition, edges.schema
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_leaf = bool_or(col("other") < col("node")).alias("is_leaf")
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), is_leaf)
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()


def connected_components(pairs: DataFrame, chunk_edges: int = 500_000) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the minimum reachable node.

    Args:
        pairs: Edge list with two non-null columns of the same type. Direction, duplicate edges
            and self-loops are ignored.
        chunk_edges: Approximate maximum number of edges a task holds in memory at once.
    """
    source_col, target_col = pairs.columns
    edges = pairs.where(col(source_col) != col(target_col)).toDF("node", "other")
    with temporary_tables(pairs.sparkSession) as materialize_temp:
        edges = materialize_temp(edges)
        num_partitions = edges.count() // chunk_edges + 1
        edges = materialize_temp(
            _contract_edge_chunks(edges, num_partitions, chunk_edges)
        )
        while not _is_star_forest(edges):
            edges = materialize_temp(
                _contract_edge_chunks(
                    _small_star(materialize_temp(_large_star(edges))),
                    num_partitions,
                    chunk_edges,
                )
            )
        centres = edges.select("other").distinct().select("other", "other")
        return materialize(edges.union(centres).toDF("node", "component"), "components")
