"""Random projection trees, whose leaves provide the initial neighbours for NN-descent."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, pmod, shiftright, struct, xxhash64

from flowsift.llm.joins import join_numeric_lookup, join_salted
from flowsift.llm.vectors import group_by_dimension
from flowsift.session import materialize_as_parquet

# Levels beyond the depth needed for uniformly distributed vectors, used to split skewed branches.
_EXTRA_LEVELS = 8
_MAX_TREES = 256


def tree_count(num_points: int, leaf_size: int, threshold: float, recall: float) -> int:
    """Return the number of trees needed for vectors at the threshold to share a branch with probability ``recall``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _tree_depth(
        num_points, leaf_size
    )
    return (
        1
        if collision_prob == 1
        else min(
            math.ceil(math.log(1 - recall) / math.log1p(-collision_prob)), _MAX_TREES
        )
    )


def leaves(
    points: DataFrame, num_points: int, trees: range, leaf_size: int, seed: int
) -> DataFrame:
    """Assign each ``id`` one ``block`` per tree: a leaf of at most about ``2 * leaf_size`` vectors of equal dimension.

    Each level splits on a random hyperplane. Large branches are divided into leaves in path order. A full-depth node
    (``twig``) that is still too large, such as a cluster of near duplicates, is split into hash buckets, independently
    in each tree. Pairs separated this way still need to be compared; ``find_oversized_branches`` locates them.
    """
    paths = _assign_tree_paths(points, num_points, trees, leaf_size, seed)
    branch_key = _branch_key()
    size = col("count")
    offset = (
        F.sum(size).over(Window.partitionBy(*branch_key).orderBy("twig.path")) - size
    )
    nodes = paths.groupBy("twig").count()
    nodes = nodes.select(
        "twig",
        floor(offset / leaf_size).alias("leaf"),
        ceil(size / leaf_size).alias("hands"),
    )
    bucket = pmod(xxhash64("id", "twig.tree"), col("hands"))
    return join_salted(paths, nodes, "twig", "id").select(
        xxhash64(*branch_key, "leaf", bucket).alias("block"), "id"
    )


def find_oversized_branches(
    points: DataFrame, num_points: int, trees: range, leaf_size: int, seed: int
) -> DataFrame:
    """Return each ``id`` in a branch larger than ``leaf_size``, with the hashed branch key in the ``crowd`` column."""
    members = _assign_tree_paths(points, num_points, trees, leaf_size, seed).select(
        xxhash64(*_branch_key()).alias("crowd"), "id"
    )
    members = materialize_as_parquet(members, "branches")
    oversized = (
        members.groupBy("crowd")
        .count()
        .filter(col("count") > leaf_size)
        .select("crowd")
    )
    return join_numeric_lookup(
        members, materialize_as_parquet(oversized, "crowded-branches"), "crowd", "id"
    )


def _assign_tree_paths(
    points: DataFrame, num_points: int, trees: range, leaf_size: int, seed: int
) -> DataFrame:
    """Assign each ``id`` its full-depth node in each tree, as a ``twig`` struct of ``tree`` and ``path``."""
    levels = _tree_depth(num_points, leaf_size) + _EXTRA_LEVELS

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in group_by_dimension(batch["vector"]):
                for tree in trees:
                    planes = np.random.default_rng([seed, tree]).standard_normal(
                        (unit_vectors.shape[1], levels)
                    )
                    paths = (unit_vectors @ planes > 0) @ (1 << np.arange(levels))
                    tree_keys = np.full(len(rows), tree << 32 | unit_vectors.shape[1])
                    yield pa.record_batch(
                        [batch["id"].take(rows), tree_keys, paths],
                        names=["id", "tree", "path"],
                    )

    assignments = points.select("id", "vector").mapInArrow(
        compute_paths, "id long, tree long, path long"
    )
    return assignments.select("id", struct("tree", "path").alias("twig"))


def _branch_key() -> list[Column]:
    return [col("twig.tree"), shiftright("twig.path", _EXTRA_LEVELS)]


def _tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the depth at which uniformly distributed vectors produce half-full leaves."""
    return (
        0
        if num_points <= leaf_size
        else math.ceil(math.log2(2 * num_points / leaf_size))
    )
