"""Jobs that clean flows and derive features from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from flowsift.functions.numeric import feature_columns, quoted
from flowsift.operators import labels
from flowsift.operators.cleaning import column_pruning_report, deduplicate
from flowsift.operators.features import (
    Caps,
    DegreeTwo,
    Ratios,
    Scaling,
    SinglePrecision,
    ZeroFill,
    apply_steps,
    assemble_features,
)
from flowsift.operators.imputation import Imputer, MostFrequent
from flowsift.operators.narrowing import cast_columns, infer_narrowest_types
from flowsift.plans import outputs, preparation
from flowsift.schema import FLOW_ID, LABEL, POLYNOMIAL_FEATURES, RECORD_ID
from flowsift.session import checkpoint_dataframe, map_concurrently
from flowsift.sources.tables import read_table, create_small_dataframe
from flowsift.sources.workspace import Workspace

log = logging.getLogger(__name__)


def narrow_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrowest safe type for each column of both flow tables, and save the downcast tables."""
    workspace = Workspace.fresh(spark, "narrow_column_types")

    def downcast_table(table_name: str) -> list[tuple[str, str, str]]:
        df = read_table(spark, data_dir, table_name, spread=True)
        column_types = infer_narrowest_types(df, feature_columns(df, DataType))
        workspace.save_table(f"data/{table_name}", cast_columns(df, column_types))
        return [(table_name, *name_and_type) for name_and_type in column_types.items()]

    type_rows = [
        row
        for rows in map_concurrently(spark, downcast_table, ("flows", "new_flows"))
        for row in rows
    ]
    return create_small_dataframe(
        spark, type_rows, "table_name string, column_name string, narrow_type string"
    )


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the uploaded flows without sparse, constant or high-cardinality columns, and return the pruning report."""
    new_flows = read_table(spark, data_dir, "new_flows")
    pruning_report = checkpoint_dataframe(
        column_pruning_report(new_flows, feature_columns(new_flows, DataType))
    )
    dropped_columns = {
        row.column_name for row in pruning_report.collect() if row.verdict != "kept"
    }
    pruned_flows = new_flows.selectExpr(
        *[quoted(name) for name in new_flows.columns if name not in dropped_columns]
    )
    Workspace.fresh(spark, "prune_columns").save_table(
        "data/pruned_flows", pruned_flows
    )
    return pruning_report


def deduplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each distinct flow with its count, and save the full deduplicated table."""
    workspace = Workspace.fresh(spark, "deduplicate_flows")
    distinct_flows = workspace.save_table(
        "data/distinct_flows", deduplicate(read_table(spark, data_dir, "flows"))
    )
    counts = distinct_flows.selectExpr(
        "count(*) AS kept_rows", "coalesce(sum(copies - 1), 0) AS dropped_rows"
    ).first()
    log.info("kept %d flows and dropped %d repeats", *counts)
    workspace.save(outputs.report("deduplication"), counts.asDict())
    return distinct_flows.select(FLOW_ID, LABEL, "copies")


def model_ready_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a float32 feature vector for each labelled flow, replacing missing and infinite values with 0."""
    flows = labels.labelled(read_table(spark, data_dir, "flows"))
    features = feature_columns(flows)
    matrix = assemble_features(
        SinglePrecision(features).transform(flows), [FLOW_ID, LABEL], features
    )
    return matrix.select(FLOW_ID, "features", LABEL)


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values by chained regression and return them. Save the imputer and the imputed table."""
    workspace = Workspace.fresh(spark, "impute_iterative")
    flows = read_table(spark, data_dir, "flows")
    imputer = Imputer.fit(flows, feature_columns(flows))
    workspace.save(outputs.IMPUTER, imputer)
    workspace.save_table(
        "data/completed_flows",
        imputer.complete(read_table(spark, data_dir, "flows", spread=True)),
    )
    return imputer.filled_cells(flows, [FLOW_ID])


def impute_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an imputer on the training flows, and return the values it imputes for the uploaded flows."""
    workspace = Workspace.fresh(spark, "impute_new_flows")
    flows = read_table(spark, data_dir, "flows")
    workspace.save(outputs.IMPUTER, Imputer.fit(flows, feature_columns(flows)))
    return workspace.load(outputs.IMPUTER).filled_cells(
        read_table(spark, data_dir, "new_flows"), [RECORD_ID]
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null protocol and service values in the uploaded flows with each column's mode, and save the imputer."""
    columns = ["protocol", "service"]
    new_flows = read_table(spark, data_dir, "new_flows").select(RECORD_ID, *columns)
    imputer = MostFrequent.fit(new_flows, columns)
    Workspace.fresh(spark, "impute_most_frequent").save("fitted/fill_values", imputer)
    return imputer.transform(new_flows)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's bytes per packet and forward/backward packet ratio, which help detect floods and scans."""
    ratios = Ratios().transform(read_table(spark, data_dir, "flows"))
    return ratios.select(FLOW_ID, "flow_bytes_per_packet", "fwd_bwd_packet_ratio")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's duration, packet counts and rates, with their squares and pairwise products."""
    return DegreeTwo().transform(
        read_table(spark, data_dir, "flows").select(FLOW_ID, *POLYNOMIAL_FEATURES)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the zero-imputed features to zero mean and unit variance, and save the fitted scaler."""
    flows = read_table(spark, data_dir, "flows")
    features = feature_columns(flows)
    imputed = ZeroFill(features).transform(flows)
    scaler = Scaling.fit(imputed, features)
    Workspace.fresh(spark, "standardize_features").save("fitted/scaling", scaler)
    return assemble_features(scaler.transform(imputed), [FLOW_ID], features)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs for the uploaded flows, using the saved winsorizer and scaler fitted on the training flows."""
    workspace = Workspace.fresh(spark, "serving_features")
    flows = read_table(spark, data_dir, "flows")
    features = feature_columns(flows)
    imputed = ZeroFill(features).transform(flows)
    winsorizer = Caps.fit(imputed, features)
    workspace.save(
        outputs.PREPARATION_STEPS,
        [
            ZeroFill(features),
            winsorizer,
            Scaling.fit(winsorizer.transform(imputed), features),
        ],
    )
    prepared = apply_steps(
        read_table(spark, data_dir, "new_flows"),
        workspace.load(outputs.PREPARATION_STEPS),
    )
    return assemble_features(prepared, [RECORD_ID], features)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's class index and one-hot encoding, plus its label decoded with the saved class list."""
    workspace = Workspace.fresh(spark, "encode_labels")
    flows = read_table(spark, data_dir, "flows")
    classes = list(labels.collect_class_counts(flows))
    workspace.save(outputs.CLASSES, classes)
    decoded = labels.decode_label(workspace.load(outputs.CLASSES), "label_code").alias(
        "decoded_label"
    )
    return labels.encode_labels(flows, classes).select(
        FLOW_ID, "label_code", "indicators", decoded
    )


def clean_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return training data: a pruned, winsorized feature vector and class index per distinct labelled flow."""
    workspace = Workspace.fresh(spark, "clean_feature_table")
    return preparation.build_feature_table(
        workspace, read_table(spark, data_dir, "flows")
    )
