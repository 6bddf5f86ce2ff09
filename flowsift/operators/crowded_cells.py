"""Split skewed neighbour-search cells level by level until each fits in a single task.

Each skewed cell is split by its own k-d tree, built from a sample. The cell's rows are hash-partitioned into shards,
and each shard builds the same tree from a replicated sample, so no machine has to hold the trees for all cells.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowsift.functions.arrays import to_matrix
from flowsift.functions.kd_tree import BoundingBoxTree, build_kd_tree
from flowsift.functions.randomness import random_fraction
from flowsift.operators.bounded import join_lookup
from flowsift.schema import FLOW_ID
from flowsift.session import materialize_as_parquet

POINT, QUERY, _SAMPLE = "point", "query", "sample"
# Size of the replicated sample as a fraction of a shard's rows.
_SAMPLE_FRACTION = 0.25


def split_skewed_cells(df: DataFrame, rows_per_shard: int) -> DataFrame:
    """Split cells to at most ``rows_per_shard`` points, replicating queries to every subcell within ``reach``.

    Expects ``flow_id``, ``features``, ``cell`` and ``role``, with at most ``rows_per_shard`` identical points per cell.
    """
    for level in itertools.count():
        df = materialize_as_parquet(df, "neighbour-cells")
        cell_sizes = df.groupBy("cell").agg(
            count_if(col("role") == POINT).alias("points"),
            ceil(count("*") / rows_per_shard).alias("shards"),
        )
        skewed_cells = materialize_as_parquet(
            cell_sizes.filter(col("points") > rows_per_shard), "crowded-cells"
        )
        if skewed_cells.isEmpty():
            return df
        joined = join_lookup(df, skewed_cells, ["cell"], FLOW_ID, how="left")
        non_skewed = joined.filter(col("points").isNull()).select(df.columns)
        df = non_skewed.unionByName(
            _split_one_level(
                joined.filter(col("points").isNotNull()), rows_per_shard, level
            )
        )


def _split_one_level(df: DataFrame, rows_per_shard: int, level: int) -> DataFrame:
    def assign_leaves(shard: pa.Table) -> pa.Table:
        points, queries, sample = (
            shard.filter(pc.equal(shard["role"], role))
            for role in (POINT, QUERY, _SAMPLE)
        )
        sample_points = np.unique(to_matrix(sample["features"]), axis=0)
        leaf_size = max(
            len(sample_points) * rows_per_shard // (2 * shard["points"][0].as_py()), 1
        )
        tree = build_kd_tree(sample_points, leaf_size, 1)
        regions = BoundingBoxTree.of_regions(tree, len(shard["features"][0]))
        tables = [
            points.append_column(
                "leaf", pa.array(tree.leaves(to_matrix(points["features"]))[0])
            )
        ]
        if len(queries):
            for leaf, indices in regions.leaves_in_reach(
                to_matrix(queries["features"]), queries["reach"].to_numpy(), 1
            ):
                tables.append(
                    queries.take(indices).append_column(
                        "leaf", pa.array(np.full(len(indices), leaf))
                    )
                )
        return pa.concat_tables(tables)

    is_sampled = (
        random_fraction(f"cell level {level}", FLOW_ID) * col("points")
        < _SAMPLE_FRACTION * rows_per_shard
    )
    sample = df.filter((col("role") == POINT) & is_sampled).withColumn(
        "role", lit(_SAMPLE)
    )
    sharded = df.withColumn(
        "shard", pmod(xxhash64(FLOW_ID), col("shards"))
    ).unionByName(
        sample.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    )
    assigned = sharded.groupBy("cell", "shard").applyInArrow(
        assign_leaves, f"{sharded.schema.toDDL()}, leaf long"
    )
    return assigned.withColumn("cell", xxhash64("cell", "leaf")).drop(
        "points", "shards", "shard", "leaf"
    )
