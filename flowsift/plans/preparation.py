"""Data preparation phase: clean, split and rebalance raw labelled flows, and save the training and test tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import NumericType, StringType

from flowsift.errors import InvalidDataError
from flowsift.functions.numeric import feature_columns, quoted
from flowsift.learning.examples import Examples
from flowsift.learning.isolation import fit_outlier_detector
from flowsift.learning.screening import FeatureSelection
from flowsift.operators.cleaning import deduplicate, get_retained_columns
from flowsift.operators.features import (
    Align,
    Caps,
    DegreeTwo,
    MarkMissing,
    ParseNumbers,
    Ratios,
    SinglePrecision,
    ZeroFill,
    apply_steps,
    assemble_features,
)
from flowsift.operators.imputation import Imputer
from flowsift.operators.labels import collect_class_counts, label_code, labelled
from flowsift.operators.oversampling import oversampling_plan, synthetic_flows
from flowsift.operators.sampling import SplitSizes, assign_holdout, stratified_sample
from flowsift.plans import outputs
from flowsift.plans.presets import Preset
from flowsift.schema import FLOW_ID, LABEL
from flowsift.session import (
    checkpoint_dataframe,
    run_concurrently,
    materialize_as_parquet,
    apply_tuning_defaults,
)
from flowsift.sources.tables import get_parquet_options, create_small_dataframe
from flowsift.sources.workspace import Workspace

log = logging.getLogger(__name__)

_CLASS_COUNTS_SCHEMA = """
    label string, label_code int, distinct_rows long, test_rows long, train_rows long, target_rows long,
    synthetic_rows long
"""


def prepare_datasets(
    workspace: Workspace, flows_df: DataFrame, preset: Preset
) -> DataFrame:
    """Save the training and test tables along with all fitted artifacts, and return their class counts.

    Flows are deduplicated before the split to prevent train/test leakage. Only the training set is oversampled.
    """
    apply_tuning_defaults(workspace.spark)
    deduped_df = _materialise_flows(_deduplicate_labelled(flows_df))
    holdout = assign_holdout(deduped_df)
    classes = list(holdout.sizes)
    is_test = holdout.part == 0
    if not classes:
        raise InvalidDataError("there are no labelled flows to prepare")
    fit_filter = lit(True) if preset.fit_on_all_rows else ~is_test

    raw_features = feature_columns(deduped_df, (NumericType, StringType))
    parser = ParseNumbers(feature_columns(deduped_df, StringType))
    imputer = Imputer.fit(parser.transform(deduped_df.filter(fit_filter)), raw_features)
    feature_steps = [
        Align(raw_features),
        parser,
        imputer,
        *([Ratios(), DegreeTwo()] if preset.engineered else []),
    ]
    features_df = _materialise_flows(apply_steps(deduped_df, feature_steps))
    features, capping_steps = feature_columns(features_df), []
    if features and preset.engineered:
        features = get_retained_columns(features_df.filter(fit_filter), features)
        capping_steps = [Caps.fit(features_df.filter(fit_filter), features)]
    if not features:
        raise InvalidDataError("every feature is sparse or constant")
    final_steps = [*capping_steps, SinglePrecision(features)]
    prepared_df = apply_steps(
        features_df.selectExpr(FLOW_ID, LABEL, *map(quoted, features)), final_steps
    )

    workspace.save(outputs.IMPUTER, imputer)
    workspace.save(outputs.PREPARATION_STEPS, feature_steps + final_steps)
    workspace.save(outputs.CLASSES, classes)
    (max_flow_id,) = flows_df.agg(F.max(FLOW_ID)).first()
    jobs = [
        lambda: _save_training_table(
            workspace, prepared_df.filter(~is_test), holdout.sizes, preset, max_flow_id
        ),
        lambda: workspace.save_table(
            outputs.TEST, _with_label_code(prepared_df.filter(is_test), classes)
        ),
    ]
    if preset.engineered:
        jobs += [
            lambda: select_features(workspace, prepared_df.filter(fit_filter)),
            lambda: detect_outliers(
                workspace, features_df.filter(fit_filter), features
            ),
        ]
    return workspace.save_table(
        outputs.report("class_counts"), run_concurrently(workspace.spark, *jobs)[0]
    )


def detect_outliers(
    workspace: Workspace, flows_df: DataFrame, features: list[str]
) -> DataFrame:
    """Fit and save the outlier detector, report the outlier count, and return each flow's score and outlier flag."""
    detector, scores_df = fit_outlier_detector(flows_df, features)
    total, outlier_count = scores_df.agg(count("*"), count_if("is_outlier")).first()
    log.info("%d of %d flows are outliers", outlier_count, total)
    workspace.save(outputs.OUTLIER_DETECTOR, detector)
    workspace.save(
        outputs.report("outliers"),
        {
            "flows": total,
            "outliers": outlier_count,
            "share": outlier_count / max(total, 1),
        },
    )
    return scores_df


def select_features(workspace: Workspace, flows_df: DataFrame) -> DataFrame:
    """Fit and save the importance-based feature selection, and return its report."""
    selection = FeatureSelection.fit(Examples.from_flows(flows_df))
    log.info(
        "selection keeps %d of %d features",
        len(selection.kept),
        len(selection.importances),
    )
    workspace.save(outputs.FEATURE_SELECTION, selection)
    workspace.save(outputs.report("selected_features"), selection.kept)
    return selection.report(workspace.spark)


def build_feature_table(workspace: Workspace, flows_df: DataFrame) -> DataFrame:
    """Build features using only fixed rules: deduplicate, add ratios, prune columns, winsorize, impute 0 and encode labels."""
    # Every subsequent pass reads all columns, so materialising as Parquet would not be worth the encoding cost.
    features_df = apply_steps(
        checkpoint_dataframe(_deduplicate_labelled(flows_df)),
        [MarkMissing(feature_columns(flows_df)), Ratios()],
    )
    candidate_features = feature_columns(features_df)
    features, candidate_winsorizer, class_counts = run_concurrently(
        workspace.spark,
        lambda: get_retained_columns(features_df, candidate_features),
        lambda: Caps.fit(features_df, candidate_features),
        lambda: collect_class_counts(flows_df),
    )
    winsorizer = Caps(
        {
            name: bounds
            for name, bounds in candidate_winsorizer.bounds.items()
            if name in features
        }
    )
    workspace.save(outputs.FEATURE_NAMES, features)
    workspace.save(outputs.CAPS, winsorizer)
    workspace.save(outputs.CLASSES, list(class_counts))
    prepared_df = _with_label_code(
        apply_steps(features_df, [winsorizer, ZeroFill(features)]), list(class_counts)
    )
    return workspace.save_table(
        "data/features",
        assemble_features(prepared_df, [FLOW_ID, "label_code"], features),
    )


def _deduplicate_labelled(flows_df: DataFrame) -> DataFrame:
    return deduplicate(labelled(flows_df)).drop("copies")


def _materialise_flows(flows_df: DataFrame) -> DataFrame:
    return materialize_as_parquet(flows_df, "flows", get_parquet_options(flows_df))


def _with_label_code(flows_df: DataFrame, classes: list[str]) -> DataFrame:
    return flows_df.withColumn("label_code", label_code(classes))


def _save_training_table(
    workspace: Workspace,
    train_df: DataFrame,
    split_sizes: SplitSizes,
    preset: Preset,
    max_flow_id: int,
) -> DataFrame:
    """Oversample with ids above ``max_flow_id``, downsample for trial runs, and save. Return class counts before downsampling."""
    target_counts = {
        label: train_rows for label, (_, train_rows) in split_sizes.items()
    }
    if preset.oversampling:
        features = feature_columns(train_df)
        target_counts |= dict(
            oversampling_plan(train_df, preset.oversampling)
            .select(LABEL, "target_rows")
            .collect()
        )
        synthetic_df = SinglePrecision(features).transform(
            synthetic_flows(train_df, features, preset.oversampling, max_flow_id)
        )
        train_df = train_df.unionByName(
            synthetic_df.selectExpr(*map(quoted, train_df.columns))
        )
    train_df = _with_label_code(train_df, list(split_sizes))
    if preset.train_share < 1:
        train_df = _materialise_flows(train_df)
        workspace.save_table(
            outputs.TRAIN, stratified_sample(train_df, preset.train_share)
        )
    else:
        train_df = workspace.save_table(outputs.TRAIN, train_df)

    rebalanced_counts = collect_class_counts(train_df)
    rows = [
        (
            label,
            code,
            test_rows + train_rows,
            test_rows,
            train_rows,
            target_counts[label],
            rebalanced_counts[label] - train_rows,
        )
        for code, (label, (test_rows, train_rows)) in enumerate(split_sizes.items())
    ]
    return create_small_dataframe(workspace.spark, rows, _CLASS_COUNTS_SCHEMA)
