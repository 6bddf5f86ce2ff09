"""Build a cosine nearest-neighbour graph with NN-descent (Dong et al., WWW 2011), by comparing neighbours of neighbours.

``points`` is a materialized table of distinct, finite, non-zero ``vector`` values with a bigint ``id``. The graph has
one ``id``, ``other``, ``cosine`` row per neighbour list entry. An entry at or above the threshold is a link. Rows with
a null cosine are component edges (see ``NeighbourGraph.ties``): they record that two vectors are in the same connected
component, preserving connectivity when links are dropped from a full list.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    log2,
    max_by,
    nvl,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowsift.functions.arrays import group_indices, run_starts
from flowsift.functions.randomness import random_key
from flowsift.llm.components import connected_components, local_connected_components
from flowsift.llm.joins import join_numeric_lookup
from flowsift.llm.projection_trees import find_oversized_branches, leaves, tree_count
from flowsift.llm.vectors import group_by_dimension, normalize_vectors
from flowsift.schema import SEED
from flowsift.session import materialize_as_parquet

log = logging.getLogger(__name__)

TILE_ROWS = 8192
_CANDIDATE_SCHEMA = pa.schema(
    [("id", pa.int64()), ("other", pa.int64()), ("cosine", pa.float64())]
)
_COSINES_PER_BATCH = 1 << 21
_MIN_GAIN = 0.002


@dataclass(frozen=True)
class DescentSettings:
    """NN-descent configuration.

    Neighbour lists start with a capacity of ``neighbours``, which doubles whenever links fill them, up to
    ``max_neighbours``.

    A descent ends when a pass finds no new close neighbours, or after ``max_passes``. Recall is then estimated by
    comparing ``audit_queries`` sampled vectors with all others. If it is below ``target_recall``, additional trees
    seed another descent, up to ``max_descents`` in total, after which the search falls back to exact comparison.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 64
    leaf_size: int = 512
    max_passes: int = 8
    audit_queries: int = 2000
    target_recall: float = 0.98
    max_descents: int = 3
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.target_recall < 1
            and 0 < self.neighbours <= self.max_neighbours
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and lists must have room to start with"
            )


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph stored as an edge list. A full list's last entry holds ``bar``, the cosine a candidate must exceed."""

    rows: DataFrame
    settings: DescentSettings

    def links(self) -> DataFrame:
        """Return every link once in each direction."""
        above_threshold = self.rows.where(col("cosine") >= self.settings.threshold)
        return above_threshold.selectExpr(
            "stack(2, id, other, other, id) as (id, other)"
        ).distinct()

    def ties(self) -> DataFrame:
        return self.rows.where(col("cosine").isNull()).select("id", "other")

    def saturated(self) -> DataFrame:
        """Return the ``id`` of each vector whose neighbour list is filled with links at maximum capacity."""
        return self.rows.where(col("bar") == math.inf).select("id")


def build_graph(
    points: DataFrame, settings: DescentSettings, tile_rows: int = TILE_ROWS
) -> tuple[NeighbourGraph, float]:
    """Build and refine the neighbour graph, and return it with its audited recall."""
    num_points, graph = points.count(), None
    num_trees = tree_count(
        num_points, settings.leaf_size, settings.threshold, settings.target_recall
    )
    for descent in range(settings.max_descents):
        forest_args = (
            points,
            num_points,
            range(descent * num_trees, (descent + 1) * num_trees),
            settings.leaf_size,
            settings.seed,
        )
        graph = compare_blocks(points, leaves(*forest_args), graph, settings)
        graph = run_nn_descent(
            points,
            compare_large_groups(
                points, find_oversized_branches(*forest_args), graph, tile_rows
            ),
        )
        recall = audit_recall(points, graph)
        log.info("descent %d reached a recall of %.3f", descent + 1, recall)
        if recall >= settings.target_recall:
            return graph, recall
    log.warning(
        "the recall of %.3f is short of the target %.3f; comparing all pairs",
        recall,
        settings.target_recall,
    )
    graph = compare_large_groups(
        points, points.select(F.size("vector").alias("crowd"), "id"), graph, tile_rows
    )
    return graph, audit_recall(points, graph)


def run_nn_descent(points: DataFrame, graph: NeighbourGraph) -> NeighbourGraph:
    """Iteratively refine the graph by comparing each vector's neighbours with each other.

    Passes cover all vectors while the number of linked vectors grows by more than ``_MIN_GAIN``. After that they only
    cover vectors with a new neighbour within twice the threshold angle, since only such a neighbour can be linked to
    one of their linked neighbours.
    """
    settings = graph.settings
    cosine = col("cosine")
    prev_linked_count = -1
    is_near = cosine >= 2 * settings.threshold**2 - 1
    for _ in range(settings.max_passes):
        linked_count_expr = count_distinct(
            when(cosine >= settings.threshold, col("id"))
        )
        linked_count, new_near_count = (
            graph.rows.where(is_near).agg(linked_count_expr, count_if("fresh")).first()
        )
        is_full_pass = linked_count > (1 + _MIN_GAIN) * prev_linked_count
        if not is_full_pass and not new_near_count:
            break
        entries = graph.rows.withColumn("news", col("fresh") & (is_near | is_full_pass))
        graph = compare_blocks(
            points, _build_neighbourhood_blocks(entries, settings), graph, settings
        )
        prev_linked_count = linked_count
    return graph


def compare_blocks(
    points: DataFrame,
    blocks: DataFrame,
    graph: NeighbourGraph | None,
    settings: DescentSettings,
) -> NeighbourGraph:
    """Compare the vectors within each bounded ``block`` of ids and merge the candidates into the neighbour lists."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_blocks(batches):
            for indices in _batch_blocks_by_shape(batch):
                yield from _generate_candidates(
                    batch.take(indices.ravel()), indices.shape, settings
                )

    if graph:
        members = points.join(
            graph.rows.where(col("bar").isNotNull()).select("id", "bar"), "id", "left"
        )
    else:
        members = points.withColumn("bar", lit(None))
    members = members.join(blocks, "id").select(
        "block", "id", "vector", nvl("bar", lit(-math.inf)).alias("bar")
    )
    sorted_members = members.repartition("block").sortWithinPartitions("block", "id")
    entries = sorted_members.mapInArrow(
        find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    ).withColumn("fresh", lit(True))
    if graph:
        entries = entries.union(graph.rows.select("id", "other", "cosine", lit(False)))
    return NeighbourGraph(
        materialize_as_parquet(_prune_neighbours(entries, settings), "neighbour-graph"),
        settings,
    )


def compare_large_groups(
    points: DataFrame,
    groups: DataFrame,
    graph: NeighbourGraph,
    tile_rows: int = TILE_ROWS,
) -> NeighbourGraph:
    """Find every link within each group (keyed by ``crowd``) of any size, in tiles of about ``tile_rows`` per side.

    Comparing two saturated vectors in the same component adds nothing to the graph. Each group's largest set of such
    vectors is therefore only compared with the remaining members, which avoids quadratic cost on near duplicates.
    """
    if groups.isEmpty():
        return graph
    settings = graph.settings

    def compare_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        targets = tile.filter(pc.invert(tile["asks"]))
        return pa.Table.from_batches(
            _find_tile_edges(queries, targets, settings), _CANDIDATE_SCHEMA
        )

    roots = connected_components(graph.ties()).withColumnRenamed("node", "id")
    annotated_points = points.join(roots, "id", "left").join(
        graph.saturated().withColumn("saturated", lit(True)), "id", "left"
    )
    members = annotated_points.join(groups, "id").selectExpr(
        "crowd",
        "id",
        "vector",
        "nvl(root, id) AS root",
        "nvl(saturated, false) AS saturated",
    )
    tiles = _build_tiles(
        materialize_as_parquet(members, "crowd-members"), tile_rows
    ).groupBy("crowd", "asker_shards", "shards")
    entries = tiles.applyInArrow(
        compare_tile, from_arrow_schema(_CANDIDATE_SCHEMA)
    ).withColumn("fresh", lit(True))
    entries = entries.union(graph.rows.select("id", "other", "cosine", "fresh"))
    return NeighbourGraph(
        materialize_as_parquet(_prune_neighbours(entries, settings), "neighbour-graph"),
        settings,
    )


def audit_recall(points: DataFrame, graph: NeighbourGraph) -> float:
    """Estimate recall as the mean fraction of each sampled vector's true links that the graph contains.

    Linked vectors are weighted equally so that large groups cannot mask missed pairs. Links beyond
    ``max_neighbours`` are not required, as they are counted exactly later. Returns 1 if no sampled vector has a link,
    so a table with very few near duplicates needs more ``audit_queries``.
    """
    settings = graph.settings
    shuffled = points.select("id", "vector").orderBy(
        random_key("audit", "id", seed=settings.seed)
    )
    sample = shuffled.limit(settings.audit_queries).toArrow()
    ids = sample["id"].to_numpy()
    queries_by_dim = {
        vectors.shape[1]: (ids[indices], vectors)
        for indices, vectors in group_by_dimension(sample["vector"])
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors in group_by_dimension(batch["vector"]):
                if vectors.shape[1] in queries_by_dim:
                    query_ids, query_vectors = queries_by_dim[vectors.shape[1]]
                    chunks = np.array_split(
                        vectors, len(vectors) * len(query_ids) // _COSINES_PER_BATCH + 1
                    )
                    counts = sum(
                        (chunk @ query_vectors.T >= settings.threshold).sum(axis=0)
                        for chunk in chunks
                    )
                    yield pa.record_batch(
                        [query_ids[counts > 0], counts[counts > 0]],
                        names=["id", "matches"],
                    )

    matches = points.select("vector").mapInArrow(count_links, "id long, matches long")
    ground_truth = (
        matches.groupBy("id")
        .agg((F.sum("matches") - 1).alias("links"))
        .where("links > 0")
        .collect()
    )
    if not ground_truth:
        return 1.0
    sampled_links = graph.links().where(
        col("id").isin([row.id for row in ground_truth])
    )
    found_counts = dict(sampled_links.groupBy("id").count().collect())
    max_links = settings.max_neighbours
    return float(
        np.mean(
            [
                min(found_counts.get(row.id, 0) / min(row.links, max_links), 1.0)
                for row in ground_truth
            ]
        )
    )


def _build_neighbourhood_blocks(
    entries: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Build a block for each vector with new entries: the vector, its neighbours and its nearest reverse neighbours."""
    rank = row_number().over(Window.partitionBy("other").orderBy(desc("cosine"), "id"))
    nearest = entries.where(col("cosine").isNotNull()).withColumn("place", rank)
    nearest = nearest.where(col("place") <= settings.max_neighbours)
    nearest = nearest.where(
        (col("place") <= settings.neighbours) | (col("cosine") >= settings.threshold)
    )
    symmetric_edges = nearest.selectExpr(
        "stack(2, id, other, other, id) as (block, id)", "news"
    )
    blocks = (
        symmetric_edges.groupBy("block")
        .agg(collect_set("id").alias("ids"), F.max("news").alias("news"))
        .where("news")
    )
    return blocks.select(
        "block", explode(array_append("ids", col("block"))).alias("id")
    )


def _prune_neighbours(entries: DataFrame, settings: DescentSettings) -> DataFrame:
    """Keep each vector's component edges and top-k neighbours.

    The list capacity k doubles until it exceeds the vector's link count, up to ``max_neighbours``.
    """
    deduplicated = (
        entries.repartition("id")
        .groupBy("id", "other", col("cosine").isNull().alias("is_tie"))
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
    )
    rank_window = Window.partitionBy("id").orderBy(desc_nulls_last("cosine"), "other")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    link_count = col("links")
    rank = col("place")
    cosine = col("cosine")
    ranked = deduplicated.withColumns(
        {
            "place": row_number().over(rank_window),
            "links": count_if(cosine >= settings.threshold).over(full_window),
        }
    )
    doublings = greatest(ceil(log2((link_count + 0.5) / settings.neighbours)), lit(0))
    capacity = least(
        settings.neighbours * F.pow(2, doublings), lit(settings.max_neighbours)
    )
    cutoff = when(
        rank == capacity, when(link_count >= capacity, math.inf).otherwise(cosine)
    )
    return ranked.where(col("is_tie") | (rank <= capacity)).select(
        "id", "other", cosine, "fresh", cutoff.alias("bar")
    )


def _build_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Pair every query shard with every target shard within each group.

    All members are targets. All are also queries, except the largest set of saturated vectors sharing a component.
    """
    saturated_root = when(col("saturated"), col("root"))
    root_counts = members.groupBy("crowd", saturated_root.alias("heap")).agg(
        count("*").alias("rows"), count(saturated_root).alias("heaped")
    )
    group_sizes = root_counts.groupBy("crowd").agg(
        max_by("heap", "heaped").alias("largest_heap"),
        ceil((F.sum("rows") - F.max("heaped")) / tile_rows).alias("asker_shards"),
        ceil(F.sum("rows") / tile_rows).alias("shards"),
    )
    targets = join_numeric_lookup(
        members,
        materialize_as_parquet(group_sizes.where("asker_shards > 0"), "crowd-sizes"),
        "crowd",
        "id",
    )

    def assign_tiles(
        df: DataFrame, shard_col: str, other_shard_col: str, is_query: bool
    ) -> DataFrame:
        return df.select(
            *members.columns,
            lit(is_query).alias("asks"),
            pmod(xxhash64("id"), col(shard_col)).alias(shard_col),
            explode(sequence(lit(0), col(other_shard_col) - 1)).alias(other_shard_col),
        )

    queries = targets.where(
        saturated_root.isNull() | (saturated_root != col("largest_heap"))
    )
    return assign_tiles(queries, "asker_shards", "shards", True).unionByName(
        assign_tiles(targets, "shards", "asker_shards", False)
    )


def _find_tile_edges(
    queries: pa.Table, targets: pa.Table, settings: DescentSettings
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``max_neighbours`` links per unsaturated query, and component edges for all cross-component links."""
    if not (len(queries) and len(targets)):
        return
    ids, roots, saturated = (
        queries[name].to_numpy() for name in ("id", "root", "saturated")
    )
    target_ids, target_roots = (targets[name].to_numpy() for name in ("id", "root"))
    query_vectors = normalize_vectors(queries["vector"])
    target_vectors = normalize_vectors(targets["vector"])
    for chunk in np.array_split(
        np.arange(len(ids)), len(ids) * len(target_ids) // _COSINES_PER_BATCH + 1
    ):
        cosines = query_vectors[chunk] @ target_vectors.T
        row_idx, target_idx = np.divmod(
            np.flatnonzero(cosines >= settings.threshold), len(target_ids)
        )
        not_self = ids[chunk[row_idx]] != target_ids[target_idx]
        row_idx = row_idx[not_self]
        target_idx = target_idx[not_self]
        query_idx = chunk[row_idx]
        position = (
            np.arange(len(row_idx))
            - np.searchsorted(row_idx, np.arange(len(chunk)))[row_idx]
        )
        has_capacity = (position < settings.max_neighbours) & ~saturated[query_idx]
        yield pa.record_batch(
            [
                ids[query_idx[has_capacity]],
                target_ids[target_idx[has_capacity]],
                cosines[row_idx[has_capacity], target_idx[has_capacity]],
            ],
            _CANDIDATE_SCHEMA,
        )

        cross_component = roots[query_idx] != target_roots[target_idx]
        yield _build_component_edges(
            roots[query_idx[cross_component]], target_roots[target_idx[cross_component]]
        )


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by block so that no block spans two batches."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_block_start = run_starts(rows["block"].to_numpy())[-1]
        yield rows[:last_block_start]
        remainder = rows[last_block_start:]
    if remainder is not None:
        yield remainder


def _batch_blocks_by_shape(members: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield (blocks x members) row indices for same-shaped blocks, sized for one batched matrix multiplication."""
    starts = run_starts(members["block"].to_numpy())
    sizes = np.diff(starts, append=members.num_rows)
    dimensions = pc.list_value_length(members["vector"]).to_numpy()[starts]
    for block_indices in group_indices(sizes << 32 | dimensions):
        size = sizes[block_indices[0]]
        step = max(_COSINES_PER_BATCH // size**2, 1)
        for offset in range(0, len(block_indices) if size > 1 else 0, step):
            yield starts[block_indices[offset : offset + step], None] + np.arange(size)


def _generate_candidates(
    members: pa.RecordBatch, shape: tuple[int, int], settings: DescentSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each member's in-block nearest neighbours and links above its ``bar`` cutoff, then component edges."""
    ids, cutoffs = (members[name].to_numpy().reshape(shape) for name in ("id", "bar"))
    unit_vectors = normalize_vectors(members["vector"]).reshape(*shape, -1)
    block_size = shape[1]
    cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1)
    cosines[:, np.arange(block_size), np.arange(block_size)] = -np.inf

    is_link = cosines >= settings.threshold
    is_candidate = is_link & (
        is_link.cumsum(axis=2, dtype=np.int32) <= settings.max_neighbours
    )
    k = min(settings.neighbours, block_size - 1)
    np.put_along_axis(
        is_candidate, cosines.argpartition(-k, axis=2)[..., -k:], True, axis=2
    )
    block, src, dst = np.nonzero(is_candidate & (cosines > cutoffs[..., None]))
    yield pa.record_batch(
        [ids[block, src], ids[block, dst], cosines[block, src, dst]], _CANDIDATE_SCHEMA
    )

    block, src, dst = np.nonzero(np.triu(is_link | is_link.transpose(0, 2, 1)))
    yield _build_component_edges(ids[block, src], ids[block, dst])


def _build_component_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node of the given links to the smallest node in its connected component."""
    nodes, roots = local_connected_components(left, right)
    non_root = nodes != roots
    return pa.record_batch(
        [nodes[non_root], roots[non_root], pa.nulls(non_root.sum(), pa.float64())],
        _CANDIDATE_SCHEMA,
    )
