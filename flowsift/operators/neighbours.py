"""A distributed k-nearest-neighbour join that avoids an all-pairs comparison.

The feature space is partitioned into cells of similar size. Each query first searches its own cell to bound its
search radius, then searches only the cells whose bounding box is within that radius. The cells are built from a
sample and only affect how work is distributed; the bounding boxes are computed from all rows, so the result is exact.

Skewed cells are handled in two steps. First, identical flows are capped to the k + 1 with the smallest ids, since
the rest can never be returned as neighbours (they still run as queries). Cells that remain too large are then
subdivided; see ``crowded_cells``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from flowsift.functions.arrays import to_matrix, to_vectors
from flowsift.functions.kd_tree import (
    BoundingBoxTree,
    find_nearest_neighbours,
    build_kd_tree,
)
from flowsift.functions.randomness import random_fraction
from flowsift.functions.trees import Trees
from flowsift.operators.bounded import collect_bounded, join_lookup
from flowsift.operators.crowded_cells import POINT, QUERY, split_skewed_cells
from flowsift.operators.labels import label_code
from flowsift.operators.ordering import top_n
from flowsift.schema import FLOW_ID, LABEL
from flowsift.session import checkpoint_dataframe, materialize_as_parquet
from flowsift.sources.tables import get_parquet_options, create_small_dataframe

# First-level bounding boxes are serialised with every task, so larger tables get more levels instead of more boxes.
_FIRST_LEVEL_CELLS = 8_192
_SAMPLE_ROWS_PER_CELL = 32
_SEARCH_RESULT_SCHEMA = f"""
    {FLOW_ID} long, {LABEL} string, features array<double>, reach double, other_cells array<long>,
    neighbours array<struct<neighbour_flow_id: long, neighbour_label: string, distance: double>>
"""


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Neighbour count, approximation factor and partition sizes for a nearest-neighbour search.

    With ``slack`` 1 the search is exact. A larger value prunes boxes that could improve the k-th neighbour's distance
    by less than that factor (Arya et al., 1998), so each distance is at most ``slack`` times the exact result.
    """

    count: int = 10
    slack: float = 1.0
    cell_rows: int = 8_000
    shard_rows: int = 100_000

    def __post_init__(self):
        if self.shard_rows < 4 * (self.count + 1):
            raise ValueError(
                "a shard must hold several times the neighbours that are wanted"
            )


def nearest_neighbours(
    flows_df: DataFrame, is_query: Column, config: NeighbourSearchConfig
) -> DataFrame:
    """Find the nearest neighbours of each flow matching ``is_query``, excluding the flow itself.

    Distance is Euclidean, with ties broken by the smaller id. ``flows_df`` must have ``flow_id``, ``label`` and
    finite ``features``. The result has ``flow_id``, ``label``, ``neighbour_flow_id``, ``neighbour_label``,
    ``distance`` and ``place``.
    """
    tree = _build_cell_tree(flows_df, config)

    @arrow_udf("long")
    def find_cell(features: pa.Array) -> pa.Array:
        return pa.array(tree.leaves(to_matrix(features))[0])

    assigned_df = _assign_cells(flows_df, is_query, find_cell("features"))
    return _search_neighbours(
        assigned_df, config, *_compute_cell_stats(assigned_df, tree)
    )


def find_same_label_neighbours(
    flows_df: DataFrame,
    is_query: Column,
    labels: Sequence[str],
    config: NeighbourSearchConfig,
) -> DataFrame:
    """Like ``nearest_neighbours``, but within each given label. Each label is one cell, with no cross-cell search."""
    assigned_df = _assign_cells(
        flows_df.filter(col(LABEL).isin(list(labels))),
        is_query,
        label_code(labels).cast("long"),
    )
    counts = (
        assigned_df.groupBy("cell").agg(F.count("*"), count_if("is_query")).collect()
    )
    return _search_neighbours(
        assigned_df,
        config,
        None,
        *({row.cell: row[index] for row in counts} for index in (1, 2)),
    )


def _assign_cells(flows_df: DataFrame, is_query: Column, cell: Column) -> DataFrame:
    assigned_df = flows_df.select(
        FLOW_ID, LABEL, "features", is_query.alias("is_query"), cell.alias("cell")
    )
    return materialize_as_parquet(
        assigned_df, "located", get_parquet_options(assigned_df)
    )


def _search_neighbours(
    assigned_df: DataFrame,
    config: NeighbourSearchConfig,
    box_tree: BoundingBoxTree | None,
    point_counts: dict[int, int],
    query_counts: dict[int, int],
) -> DataFrame:
    """Bound each query's search radius in its own cell (sampled if skewed), then search its candidate cells."""
    points_df, point_counts = _drop_excess_duplicates(
        assigned_df.drop("is_query"), point_counts, config
    )
    has_skew = max(point_counts.values(), default=0) > config.shard_rows
    points_df = points_df.withColumns({"role": lit(POINT), "reach": lit(0.0)})

    def union_with_points(queries_df: DataFrame) -> DataFrame:
        return points_df.unionByName(
            queries_df.withColumn("role", lit(QUERY)).select(points_df.columns)
        )

    def broadcast_cell_sizes(queries_per_cell: dict[int, int]) -> DataFrame:
        rows = [
            (cell, point_counts[cell], count)
            for cell, count in queries_per_cell.items()
            if count
        ]
        return broadcast(
            create_small_dataframe(
                assigned_df.sparkSession, rows, "cell long, points long, queries long"
            )
        )

    own_cell_df = union_with_points(
        assigned_df.filter("is_query").withColumn("reach", lit(math.inf))
    ).join(broadcast_cell_sizes(query_counts), "cell")
    is_sampled = random_fraction("home", FLOW_ID) * col("points") < config.shard_rows
    first_pass_df = checkpoint_dataframe(
        _search_cells(
            own_cell_df.filter((col("role") == QUERY) | is_sampled), config, box_tree
        )
    )

    probes_df = first_pass_df.withColumn("cell", explode("other_cells"))
    if has_skew:
        search_input_df = split_skewed_cells(
            union_with_points(probes_df), config.shard_rows
        )
        count_aggs = (
            count_if(col("role") == role).alias(name)
            for role, name in ((POINT, "points"), (QUERY, "queries"))
        )
        search_input_df = join_lookup(
            search_input_df,
            search_input_df.groupBy("cell").agg(*count_aggs).filter("queries > 0"),
            ["cell"],
            FLOW_ID,
        )
    else:
        search_input_df = union_with_points(probes_df).join(
            broadcast_cell_sizes(_cell_counts(probes_df)), "cell"
        )
    candidates_df = first_pass_df.unionByName(
        _search_cells(search_input_df, config, None)
    ).select(FLOW_ID, LABEL, inline("neighbours"))
    return top_n(
        candidates_df.distinct() if has_skew else candidates_df,
        config.count,
        ["distance", "neighbour_flow_id"],
        [FLOW_ID],
    )


def _build_cell_tree(flows_df: DataFrame, config: NeighbourSearchConfig) -> Trees:
    row_count = max(flows_df.count(), 1)
    leaf_size = max(_SAMPLE_ROWS_PER_CELL, 2 * (config.count + 1))
    sample_size = leaf_size * min(
        math.ceil(row_count / config.cell_rows), _FIRST_LEVEL_CELLS
    )
    sample_df = flows_df.filter(
        random_fraction("cells", FLOW_ID) < sample_size / row_count
    ).select("features")
    sample = to_matrix(
        collect_bounded(sample_df, 2 * sample_size + 1_000, "sampled flows")["features"]
    )
    # Every cell holds enough sampled flows to give its queries a finite search radius.
    return build_kd_tree(np.unique(sample, axis=0), leaf_size, config.count + 1)


def _compute_cell_stats(
    assigned_df: DataFrame, tree: Trees
) -> tuple[BoundingBoxTree, dict[int, int], dict[int, int]]:
    """Compute the bounding box, flow count and query count of each cell."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        box_tree = None
        counts = np.zeros((2, len(tree.levels)), dtype=np.int64)
        for batch in batches:
            features = to_matrix(batch["features"])
            cells = batch["cell"].to_numpy()
            box_tree = box_tree or BoundingBoxTree.empty(tree, features.shape[1])
            box_tree.add(features, cells)
            np.add.at(counts[0], cells, 1)
            np.add.at(
                counts[1], cells[batch["is_query"].to_numpy(zero_copy_only=False)], 1
            )
        if box_tree:
            occupied_cells = np.flatnonzero(counts[0])
            columns = [
                occupied_cells,
                *counts[:, occupied_cells],
                to_vectors(box_tree.lows[occupied_cells]),
                to_vectors(box_tree.highs[occupied_cells]),
            ]
            yield pa.record_batch(
                columns, names=["cell", "points", "queries", "lows", "highs"]
            )

    stats_df = (
        assigned_df.select("features", "cell", "is_query")
        .mapInArrow(
            compute_partition_stats,
            "cell long, points long, queries long, lows array<double>, highs array<double>",
        )
        .select("*", posexplode("lows").alias("feature", "low"))
        .groupBy("cell", "feature")
        .agg(
            F.min("low"),
            F.max(col("highs")[col("feature")]),
            F.sum("points"),
            F.sum("queries"),
        )
    )
    cell, feature, low, high, point_counts, query_counts = (
        column.to_numpy() for column in stats_df.toArrow().columns
    )
    box_tree = BoundingBoxTree.empty(tree, feature.max(initial=0) + 1)
    box_tree.lows[cell, feature], box_tree.highs[cell, feature] = low, high
    box_tree.enclose()
    return (
        box_tree,
        dict(zip(cell.tolist(), point_counts.tolist())),
        dict(zip(cell.tolist(), query_counts.tolist())),
    )


def _cell_counts(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("cell").count().collect())


def _drop_excess_duplicates(
    points_df: DataFrame, point_counts: dict[int, int], config: NeighbourSearchConfig
) -> tuple[DataFrame, dict[int, int]]:
    skewed_cells = [
        cell
        for cell, count in point_counts.items()
        if count > min(4 * config.cell_rows, config.shard_rows)
    ]
    if not skewed_cells:
        return points_df, point_counts
    is_skewed = col("cell").isin(skewed_cells)
    hashed_df = points_df.filter(is_skewed).withColumn(
        "fingerprint", xxhash64("features")
    )
    capped_df = checkpoint_dataframe(
        top_n(
            hashed_df, config.count + 1, [FLOW_ID], ["fingerprint", "features"]
        ).select(points_df.columns)
    )
    return points_df.filter(~is_skewed).unionByName(
        capped_df
    ), point_counts | _cell_counts(capped_df)


def _search_cells(
    df: DataFrame, config: NeighbourSearchConfig, box_tree: BoundingBoxTree | None
) -> DataFrame:
    """Shard each cell's queries, replicate its points to every shard, and search each shard."""
    # Points are replicated to every shard, so use small shards only for cells with few points.
    shard_rows = least(
        greatest("points", lit(config.cell_rows)), lit(config.shard_rows)
    )
    num_shards = ceil(col("queries") / shard_rows)
    query_shard = array(pmod(xxhash64(FLOW_ID), num_shards))
    all_shards = sequence(lit(0), num_shards - 1)
    sharded_df = df.withColumn(
        "shard", explode(when(col("role") == QUERY, query_shard).otherwise(all_shards))
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, config, box_tree)

    return sharded_df.groupBy("cell", "shard").applyInArrow(
        search_shard, _SEARCH_RESULT_SCHEMA
    )


def _search_shard(
    shard: pa.Table, config: NeighbourSearchConfig, box_tree: BoundingBoxTree | None
) -> pa.Table:
    """Find each query's neighbours among the shard's points, and the candidate cells left to search."""
    points, queries = (
        shard.filter(pc.equal(shard["role"], role)) for role in (POINT, QUERY)
    )
    points = points.sort_by(FLOW_ID)
    query_matrix = to_matrix(queries["features"])
    own_cell = shard["cell"][0].as_py()
    self_indices = (
        pc.index_in(queries[FLOW_ID], points[FLOW_ID]).fill_null(-1).to_numpy()
    )
    indices, squared_distances = find_nearest_neighbours(
        to_matrix(points["features"]),
        query_matrix,
        self_indices,
        config.count,
        queries["reach"].to_numpy(),
        config.slack,
    )
    matches = points.select([FLOW_ID, LABEL]).take(indices[indices >= 0])
    neighbours = pa.StructArray.from_arrays(
        [
            matches[FLOW_ID].combine_chunks(),
            matches[LABEL].combine_chunks(),
            np.sqrt(squared_distances[indices >= 0]),
        ],
        ["neighbour_flow_id", "neighbour_label", "distance"],
    )

    squared_radii = squared_distances[:, -1].copy()
    probes = _find_candidate_cells(
        box_tree, own_cell, query_matrix, squared_radii, config.slack
    )
    if shard["points"][0].as_py() > config.shard_rows:
        probes = np.hstack(
            [
                probes,
                [np.arange(len(query_matrix)), np.full(len(query_matrix), own_cell)],
            ]
        )
    query_indices, candidate_cells = probes
    probe_counts = np.bincount(query_indices, minlength=len(query_matrix))
    return pa.table(
        {
            FLOW_ID: queries[FLOW_ID],
            LABEL: queries[LABEL],
            "features": _to_list_array(
                query_matrix[probe_counts > 0].ravel(),
                (probe_counts > 0) * query_matrix.shape[1],
            ),
            "reach": squared_radii,
            "other_cells": _to_list_array(
                candidate_cells[np.argsort(query_indices)], probe_counts
            ),
            "neighbours": _to_list_array(neighbours, (indices >= 0).sum(axis=1)),
        }
    )


def _find_candidate_cells(
    box_tree: BoundingBoxTree | None,
    own_cell: int,
    queries: np.ndarray,
    squared_radii: np.ndarray,
    slack: float,
) -> np.ndarray:
    """Return a 2 x N array of (query index, cell) pairs for all other cells within each query's search radius."""
    probes = [np.empty((2, 0), dtype=np.int64)]
    if box_tree is not None and len(queries):
        for cell, query_indices in box_tree.leaves_in_reach(
            queries, squared_radii, slack
        ):
            if cell != own_cell:
                probes.append(
                    np.stack([query_indices, np.full(len(query_indices), cell)])
                )
    return np.hstack(probes)


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
