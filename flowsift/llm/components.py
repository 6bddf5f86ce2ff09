"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from flowsift.llm.joins import join_salted
from flowsift.session import materialize_as_parquet

EDGES_PER_BLOCK = 1 << 20


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest ID in its component, given edges as two bigint ID columns.

    Roots get no row of their own. Each iteration contracts blocks of edges into stars, then applies pointer jumping
    (linking every node to its grandparent), which at least halves path lengths. Edges are partitioned by their larger
    endpoint, never by root, so that a very large component stays spread across all tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, links_per_block):
            children, parents = (column.to_numpy() for column in block.columns)
            nodes, roots = local_connected_components(children, parents)
            non_root = nodes != roots
            yield pa.record_batch(
                [nodes[non_root], roots[non_root]], names=["node", "root"]
            )

    def contract_to_stars(df: DataFrame) -> DataFrame:
        return df.mapInArrow(contract_partition, "node long, root long")

    forest = materialize_as_parquet(contract_to_stars(edges), "stars")
    num_partitions = (
        forest.count() // links_per_block
        + edges.sparkSession.sparkContext.defaultParallelism
    )
    while True:
        forest = materialize_as_parquet(
            contract_to_stars(forest.repartition(num_partitions, "node")), "stars"
        )
        if _is_flat(forest):
            return forest
        parents = (
            forest.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        with_grandparents = join_salted(forest, parents, "root", "node", "left")
        forest = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest ID in each node's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return nodes, nodes[roots]


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles = forest.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) as (id, parents, has_child)"
    )
    role_counts = roles.groupBy("id").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows_per_block:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
