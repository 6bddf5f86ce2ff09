"""Model explainability: split-gain importance, permutation importance, and per-flow Shapley values."""

import math
from collections.abc import Iterator, Mapping
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from flowsift.functions.arrays import to_matrix, to_vectors
from flowsift.functions.numeric import name_at_position
from flowsift.functions.randomness import random_key
from flowsift.functions.trees import Trees
from flowsift.learning.calibration import Calibrated
from flowsift.learning.classifier import Classifier, SoftVote
from flowsift.learning.examples import Examples, task_count
from flowsift.learning.screening import Screened, by_importance, named_importances
from flowsift.operators.labels import decode_label
from flowsift.operators.metrics import LOG_LOSS_EPSILON
from flowsift.operators.ordering import with_row_index
from flowsift.operators.profile import add_missing_column_rows, aggregate_per_column
from flowsift.schema import FLOW_ID, LABEL, SEED
from flowsift.sources.tables import create_small_dataframe

TOP_FEATURES = 20
EXPLAINED_FLOWS = 1_000
BACKGROUND_FLOWS = 100
_EXPLAIN_BATCH_SIZE = 2_500
_SHORT_PATH_FEATURES = 6
_MAX_CACHED_COMPARISONS = 4_096
_SHAPLEY_SUMS_SCHEMA = pa.schema(
    {"position": pa.int32(), "code": pa.int32(), "rows": pa.int64()}
    | dict.fromkeys(("absolute", "signed", "base", "output"), pa.float64())
)

# Precomputed ``_leaf_shares`` results for all patterns, keyed by leaf.
_LeafTables = dict[int, tuple[np.ndarray, float]]


def top_importances(
    spark: SparkSession,
    models: Mapping[str, Classifier],
    feature_names: list[str],
    count: int = TOP_FEATURES,
) -> DataFrame:
    """Return each model's top features, ranked by their share of the total split gain."""
    rows = [
        (name, *ranked)
        for name, model in models.items()
        for ranked in by_importance(named_importances(model, feature_names))[:count]
    ]
    return create_small_dataframe(
        spark, rows, "model string, place int, column_name string, importance double"
    )


def permutation_importance(
    model: Classifier, test: Examples, seed: int = SEED
) -> DataFrame:
    """Compute the log loss on the full test set before and after randomly permuting each feature on its own.

    Rows are indexed in a seeded random order, and each takes its values from the next row (a circular shift).
    The permutation is therefore global, independent of partitioning and batching, and needs one join for all features.
    """

    def total_log_loss(features: np.ndarray, codes: np.ndarray) -> float:
        true_class_probs = model.probabilities(features)[np.arange(len(codes)), codes]
        return -np.log(np.maximum(true_class_probs, LOG_LOSS_EPSILON)).sum()

    def score_permutations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"]).copy()
            codes = batch["label_code"].to_numpy()
            losses = []
            for column, permuted in zip(features.T, to_matrix(batch["donated"]).T):
                original = column.copy()
                column[:] = permuted
                losses.append(total_log_loss(features, codes))
                column[:] = original
            yield pa.record_batch(
                {
                    "rows": [len(codes)],
                    "baseline": [total_log_loss(features, codes)],
                    "shuffled": [losses],
                }
            )

    keyed = test.rows.select(
        "features",
        "label_code",
        random_key("permutation", FLOW_ID, seed=seed).alias("key"),
    )
    indexed, count = with_row_index(keyed, ["key"])
    shifted = indexed.selectExpr(
        f"pmod(row_index - 1, {max(count, 1)}) AS row_index", "features AS donated"
    )
    num_partitions = task_count(test.spark, test.size * len(test.feature_names))
    loss_sums = (
        indexed.repartition(num_partitions, "row_index")
        .join(shifted.repartition(num_partitions, "row_index"), "row_index")
        .mapInArrow(
            score_permutations, "rows long, baseline double, shuffled array<double>"
        )
        .select("rows", "baseline", posexplode("shuffled").alias("position", "loss"))
    )
    mean_losses = aggregate_per_column(
        loss_sums,
        test.feature_names,
        baseline_loss=F.sum("baseline") / F.sum("rows"),
        shuffled_loss=F.sum("loss") / F.sum("rows"),
    )
    increase = col("shuffled_loss") - col("baseline_loss")
    return add_missing_column_rows(mean_losses, test.feature_names, []).withColumn(
        "loss_increase", increase
    )


def sample_rows(
    examples: Examples, count: int, purpose: str, seed: int = SEED
) -> DataFrame:
    """Return a small random sample of rows. Only the IDs are sampled, then joined back to fetch the features."""
    sampled_ids = (
        examples.keys.select(FLOW_ID)
        .orderBy(random_key(purpose, FLOW_ID, seed=seed))
        .limit(count)
    )
    return examples.rows.join(broadcast(sampled_ids), FLOW_ID)


def explain_sample(
    model: Classifier,
    test: Examples,
    sample_size: int = EXPLAINED_FLOWS,
    background: int = BACKGROUND_FLOWS,
) -> DataFrame:
    """Compute ``shapley_values`` for a random sample of test rows, using a second sample as the background."""
    rows = sample_rows(test, sample_size, "explained").repartition(
        test.spark.sparkContext.defaultParallelism, FLOW_ID
    )
    return shapley_values(
        model,
        rows,
        _sample_background(test, background),
        test.feature_names,
        test.classes,
    )


def shapley_summary(
    model: Classifier, test: Examples, background: int = BACKGROUND_FLOWS
) -> DataFrame:
    """Compute the mean absolute and signed ``shapley_values`` over all test rows, per ``label`` and feature.

    A label's signed means sum to ``mean_output - base_value``. Tasks emit partial sums, never per-flow values.
    """
    background_rows = _sample_background(test, background)
    names = test.feature_names
    position, code = np.indices((len(names), len(test.classes)), np.int32).reshape(
        2, -1
    )

    def sum_attributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_cache = {}
        for batch in batches:
            for start in range(0, batch.num_rows, _EXPLAIN_BATCH_SIZE):
                flows = to_matrix(batch["features"].slice(start, _EXPLAIN_BATCH_SIZE))
                values, base = _compute_attributions(
                    model, flows, background_rows, leaf_cache
                )
                output = len(flows) * base + values.sum(axis=(0, 1))
                sums = [
                    np.abs(values).sum(axis=1).ravel(),
                    values.sum(axis=1).ravel(),
                    base[code],
                    output[code],
                ]
                yield pa.record_batch(
                    [position, code, np.full(len(code), len(flows)), *sums],
                    _SHAPLEY_SUMS_SCHEMA,
                )

    rows = test.rows.select(FLOW_ID, "features").repartition(
        task_count(test.spark, test.size * background), FLOW_ID
    )
    row_count = F.sum("rows")
    return (
        rows.mapInArrow(sum_attributions, from_arrow_schema(_SHAPLEY_SUMS_SCHEMA))
        .groupBy(
            decode_label(test.classes, "code").alias(LABEL), name_at_position(names)
        )
        .agg(
            (F.sum("absolute") / row_count).alias("mean_abs_shapley"),
            (F.sum("signed") / row_count).alias("mean_shapley"),
            F.max("base").alias("base_value"),
            (F.sum("output") / row_count).alias("mean_output"),
        )
    )


def _sample_background(test: Examples, count: int) -> np.ndarray:
    return to_matrix(
        sample_rows(test, count, "background").toArrow().sort_by(FLOW_ID)["features"]
    )


def shapley_values(
    model: Classifier,
    rows: DataFrame,
    background: np.ndarray,
    feature_names: list[str],
    classes: list[str],
) -> DataFrame:
    """Compute exact interventional Shapley values (Lundberg et al., 2020) per flow, ``class_name`` and ``column_name``.

    A flow's values for a class sum to ``model_output - base_value``, where the base is the mean background output.
    The output is the raw, uncalibrated tree output: a probability for a forest, a margin for boosted trees.
    """

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_cache = {}
        for batch in batches:
            for start in range(0, batch.num_rows, _EXPLAIN_BATCH_SIZE):
                flows = batch.slice(start, _EXPLAIN_BATCH_SIZE)
                values, base = _compute_attributions(
                    model, to_matrix(flows["features"]), background, leaf_cache
                )
                per_class = flows.take(np.arange(flows.num_rows).repeat(len(classes)))
                columns = dict(zip(per_class.column_names, per_class.columns))
                yield pa.record_batch(
                    columns
                    | {
                        "code": np.tile(
                            np.arange(len(classes), dtype=np.int32), flows.num_rows
                        ),
                        "base_value": np.tile(base, flows.num_rows),
                        "model_output": (base + values.sum(axis=0)).ravel(),
                        "values": to_vectors(values.reshape(len(values), -1).T),
                    }
                )

    inputs = rows.select(FLOW_ID, LABEL, "features")
    output_schema = f"{inputs.schema.toDDL()}, code int, base_value double, model_output double, values array<double>"
    return (
        inputs.mapInArrow(explain_batches, output_schema)
        .select("*", posexplode("values").alias("position", "shapley_value"))
        .select(
            FLOW_ID,
            LABEL,
            decode_label(classes, "code").alias("class_name"),
            name_at_position(feature_names),
            col("features")[col("position")].alias("feature_value"),
            "shapley_value",
            "base_value",
            "model_output",
        )
    )


def mean_attributions(values: DataFrame) -> DataFrame:
    """Return the mean absolute Shapley value per class and feature, for a summary bar chart."""
    return values.groupBy("class_name", "column_name").agg(
        avg(F.abs("shapley_value")).alias("mean_abs_value")
    )


def _compute_attributions(
    model: Classifier,
    rows: np.ndarray,
    background: np.ndarray,
    memo: dict[Trees, _LeafTables],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Shapley values (features x rows x classes) and the base value of each class.

    ``memo`` caches row-independent leaf tables across calls with the same model and background.
    """
    if isinstance(model, Calibrated):
        return _compute_attributions(model.base, rows, background, memo)
    if isinstance(model, SoftVote):
        values, bases = zip(
            *(
                _compute_attributions(member, rows, background, memo)
                for member in model.members
            )
        )
        return np.mean(values, axis=0), np.mean(bases, axis=0)
    if isinstance(model, Screened):
        selected, base = _compute_attributions(
            model.base, model.screen(rows), model.screen(background), memo
        )
        values = np.zeros((rows.shape[1], *selected.shape[1:]))
        values[model.screen.positions] = selected
        return values, base
    return _tree_attributions(
        model.trees,
        model.node_outputs(),
        rows,
        background,
        memo.setdefault(model.trees, {}),
    )


def _tree_attributions(
    trees: Trees,
    outputs: np.ndarray,
    rows: np.ndarray,
    background: np.ndarray,
    leaf_tables: _LeafTables,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Shapley values and base values of a tree ensemble, one leaf at a time.

    A row's pattern is a bitmask of the features that violate the leaf's bounds; equal patterns get equal attributions.
    Short paths have few patterns, so all are computed once and cached. Longer paths compute only the observed ones.
    """
    columns = rows.T.copy()

    @lru_cache(_MAX_CACHED_COMPARISONS)
    def is_out_of_bounds(feature: int, low: float, high: float) -> np.ndarray:
        return ((columns[feature] <= low) | (columns[feature] > high)).view(np.uint8)

    values = np.zeros((outputs.shape[1], rows.shape[1], len(rows)))
    base = np.zeros(outputs.shape[1])
    for leaf, limits in _iter_leaf_bounds(trees):
        is_short_path = len(limits) <= _SHORT_PATH_FEATURES
        pattern = np.zeros(len(rows), np.uint8 if is_short_path else np.int64)
        for feature, interval in reversed(limits.items()):
            pattern += pattern
            pattern += is_out_of_bounds(feature, *interval)
        if is_short_path:
            if leaf not in leaf_tables:
                leaf_tables[leaf] = _leaf_shares(
                    limits, np.arange(1 << len(limits)), background
                )
            (shares, base_share), pattern = leaf_tables[leaf], pattern.astype(np.intp)
        else:
            unique_patterns, pattern = np.unique(pattern, return_inverse=True)
            shares, base_share = _leaf_shares(limits, unique_patterns, background)
        for code in outputs[leaf].nonzero()[0]:
            for feature, contributions in zip(limits, shares * outputs[leaf, code]):
                attributions = values[code, feature]
                attributions += contributions.take(pattern, mode="wrap")
        base += base_share * outputs[leaf]
    return values.transpose(1, 2, 0), base


def _leaf_shares(
    limits: dict[int, tuple[float, float]], patterns: np.ndarray, background: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the shares of a leaf's output attributed to each feature (features x patterns) and to the base value.

    Bit i of a pattern is set if feature i is out of bounds. A hybrid of a row and a background row reaches the leaf if
    every feature on the path comes from a source that is in bounds. With a features in bounds only for the row and b
    only for the background, each of the a gains the leaf's output in a fraction (a-1)! b! / (a+b)! of all feature
    permutations, and each of the b loses it in a fraction a! (b-1)! / (a+b)!.
    """
    features, (lows, highs) = (
        list(limits),
        np.array(list(limits.values())).reshape(-1, 2).T,
    )
    weights = _shapley_weights(len(features))
    row_violations = patterns[:, None] >> np.arange(len(features)) & 1
    background_violations = (background[:, features] <= lows) | (
        background[:, features] > highs
    )
    reachable = (row_violations.astype(float) @ background_violations.T == 0) / len(
        background
    )
    a = background_violations.sum(axis=1)
    b = row_violations.sum(axis=1, keepdims=True)
    positive = (reachable * weights[a, b]) @ background_violations
    negative = (reachable * weights[b, a]).sum(axis=1, keepdims=True) * row_violations
    return (positive - negative).T.copy(), np.mean(a == 0)


@cache
def _shapley_weights(features: int) -> np.ndarray:
    sizes = range(features + 1)
    return np.array(
        [[1 / (a * math.comb(a + b, a)) if a else 0.0 for b in sizes] for a in sizes]
    )


def _iter_leaf_bounds(
    trees: Trees,
) -> Iterator[tuple[int, dict[int, tuple[float, float]]]]:
    """Yield each leaf with the (low, high] bounds of every feature on its decision path."""
    is_split = trees.is_split
    stack = [(root, {}) for root in trees.roots]
    while stack:
        node, limits = stack.pop()
        if not is_split[node]:
            yield node, limits
            continue
        feature, threshold = trees.features[node], trees.thresholds[node]
        low, high = limits.get(feature, (-np.inf, np.inf))
        intervals = ((low, min(high, threshold)), (max(low, threshold), high))
        stack += [
            (child, limits | {feature: interval})
            for child, interval in zip(trees.children[node], intervals)
        ]
