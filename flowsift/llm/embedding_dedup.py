"""Near-duplicate embedding detection: link counts and connected components from an NN-descent graph."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowsift.llm.components import connected_components
from flowsift.llm.expressions import let, total
from flowsift.llm.joins import join_numeric_lookup, join_salted
from flowsift.llm.nn_descent import TILE_ROWS, DescentSettings, build_graph
from flowsift.llm.vectors import normalize_vectors
from flowsift.session import materialize_as_parquet

_BATCH_ROWS = 256
# Prevents rounding error from classifying a vector just outside the core as a core vector.
_CORE_MARGIN = 1e-9


def near_duplicate_vectors(
    embeddings: DataFrame,
    settings: DescentSettings = DescentSettings(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the graph's ``audited_recall`` for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least the threshold. The search may miss
    links but has no false positives. ``component_id`` is the smallest id in the connected component, and only that
    vector is marked ``kept``. Identical vectors are deduplicated before the search and are all linked. Links are
    counted exactly in components with a saturated neighbour list. Oversized branches of the search trees are compared
    exhaustively, as is the whole table if the recall audit keeps failing.

    Vectors that are null, empty or zero, or have a null or non-finite element, get no links. Vectors of different
    dimensions are never linked. Rows with a null id are dropped, a duplicate row counts as another identical vector,
    other columns are ignored, and empty input returns an empty result. Each id must map to a single distinct vector.
    """
    rows = embeddings.select(
        col(vec_id).cast("long").alias("vec_id"), col(embedding).alias("vector")
    )
    rows = rows.filter(col("vec_id").isNotNull())
    vector = col("vector")
    distinct_vectors = (
        rows.filter(_is_valid_vector(vector))
        .groupBy(vector)
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    points = materialize_as_parquet(
        distinct_vectors.withColumn("digest", _hash_vector(vector)), "distinct-vectors"
    )

    graph, recall = build_graph(points, settings, tile_rows)
    roots = connected_components(graph.ties()).withColumnRenamed("node", "id")

    def with_component_id(df: DataFrame) -> DataFrame:
        return (
            df.join(roots, "id", "left")
            .withColumn("component_id", coalesce("root", "id"))
            .drop("root")
        )

    weights = points.select("id", col("copies").alias("near"))
    graph_counts = (
        graph.links()
        .join(weights.withColumnRenamed("id", "other"), "other")
        .select("id", "near")
        .union(weights)
    )
    counts = graph_counts.withColumn("exact", lit(False))
    dense_components = materialize_as_parquet(
        with_component_id(graph.saturated()).select("component_id").distinct(),
        "dense-groups",
    )
    if not dense_components.isEmpty():
        members = join_numeric_lookup(
            with_component_id(points.drop("digest")),
            dense_components,
            "component_id",
            "id",
        )
        counts = counts.union(
            _count_exact_neighbours(members, settings.threshold, tile_rows).withColumn(
                "exact", lit(True)
            )
        )
    neighbour_count = coalesce(F.sum(when(col("exact"), col("near"))), F.sum("near"))
    link_counts = counts.groupBy("id").agg((neighbour_count - 1).alias("n_links"))

    results_by_digest = (
        with_component_id(points.select("id", "digest"))
        .join(link_counts, "id")
        .drop("id")
    )
    row_digests = rows.select(
        "vec_id", when(_is_valid_vector(vector), _hash_vector(vector)).alias("digest")
    )
    component_id = coalesce("component_id", "vec_id")
    return join_salted(
        row_digests, results_by_digest, "digest", "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _count_exact_neighbours(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return partial counts ``near`` that sum, per ``id``, to its neighbours in its component, including itself.

    Core vectors lie within half the threshold angle of the component's centroid, so they are all linked to each other
    and need no comparison. Only non-core vectors are compared with the rest, in bounded tiles that emit counts rather
    than pairs.
    """
    members = materialize_as_parquet(members, "dense-members")
    by_dimension = members.select(
        "component_id", posexplode(_l2_normalize(col("vector")))
    ).groupBy("component_id", "pos")
    by_component = by_dimension.agg(F.sum("col").alias("col")).groupBy("component_id")
    centroids = by_component.agg(
        _l2_normalize(sort_array(collect_list(struct("pos", "col")))["col"]).alias(
            "centre"
        )
    )
    centroid_similarity = total(
        zip_with(_l2_normalize(col("vector")), "centre", lambda a, b: a * b)
    )
    within_core_radius = (
        centroid_similarity >= math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    )
    classified = (
        join_salted(members, centroids, "component_id", "id")
        .withColumn("core", within_core_radius)
        .drop("centre")
    )
    classified = materialize_as_parquet(classified, "dense-members")
    is_core = col("core")

    component_sizes = classified.groupBy("component_id").agg(
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        ceil(count_if(~is_core) / tile_rows).alias("rim_shards"),
        ceil(count("*") / tile_rows).alias("shards"),
    )
    classified = join_numeric_lookup(
        classified,
        materialize_as_parquet(component_sizes, "dense-sizes"),
        "component_id",
        "id",
    )

    def assign_tiles(
        df: DataFrame, shard_col: str, other_shard_col: str, is_query: bool
    ) -> DataFrame:
        return df.select(
            *("component_id", "id", "vector", "copies", "core"),
            lit(is_query).alias("asks"),
            pmod(xxhash64("id"), col(shard_col)).alias(shard_col),
            explode(sequence(lit(0), col(other_shard_col) - 1)).alias(other_shard_col),
        )

    def count_tile_neighbours(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        targets = tile.filter(pc.invert(tile["asks"]))
        query_counts = np.zeros(len(queries), np.int64)
        target_counts = np.zeros(len(targets), np.int64)
        if len(queries) and len(targets):
            query_vectors = normalize_vectors(queries["vector"])
            target_vectors = normalize_vectors(targets["vector"])
            for start in range(0, len(queries), _BATCH_ROWS):
                batch_slice = slice(start, start + _BATCH_ROWS)
                is_link = query_vectors[batch_slice] @ target_vectors.T >= threshold
                query_counts[batch_slice] = is_link @ targets["copies"].to_numpy()
                target_counts += queries["copies"].to_numpy()[batch_slice] @ is_link
        ids = np.concatenate([queries["id"].to_numpy(), targets["id"].to_numpy()])
        return pa.table(
            {
                "id": ids,
                "near": np.concatenate(
                    [query_counts, target_counts * targets["core"].to_numpy()]
                ),
            }
        )

    tiles = assign_tiles(
        classified.filter(~is_core), "rim_shards", "shards", True
    ).unionByName(
        assign_tiles(classified.filter("rim_shards > 0"), "shards", "rim_shards", False)
    )
    tile_counts = tiles.groupBy("component_id", "rim_shards", "shards").applyInArrow(
        count_tile_neighbours, "id long, near long"
    )
    return tile_counts.union(classified.filter(is_core).select("id", "core_copies"))


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a vector for use as a join key."""
    return array(xxhash64(vector), xxhash64(lit(1), vector))


def _l2_normalize(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda scalar: transform(values, lambda value: value / scalar)
        )

    scaled = divide(
        vector.cast("array<double>"), greatest(array_max(vector), -array_min(vector))
    )
    return let(
        scaled,
        lambda values: divide(
            values, sqrt(total(transform(values, lambda value: value * value)))
        ),
    )
