"""Jobs that split, sample, weight and rebalance the flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsift.functions.numeric import feature_columns, feature_vector
from flowsift.operators import oversampling, sampling
from flowsift.operators.features import ZeroFill
from flowsift.operators.labels import labelled, with_balanced_weights
from flowsift.operators.neighbours import NeighbourSearchConfig, nearest_neighbours
from flowsift.schema import BENIGN, FLOW_ID, LABEL
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace

SAMPLE_SIZES = {"fit": 500_000, "explain": 1_000, "background": 100}


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a training weight for each labelled flow so that all classes have the same total weight."""
    return with_balanced_weights(read_table(spark, data_dir, "flows")).select(
        FLOW_ID, LABEL, "weight"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled flow's assignment in a stratified 70/30 train/test split, and save both sets in full."""
    splits = sampling.stratified_split(read_table(spark, data_dir, "flows"))
    tables = {
        f"data/{split}": splits.filter(col("side") == split).drop("side")
        for split in ("train", "test")
    }
    Workspace.fresh(spark, "stratified_split").save_tables(tables)
    return splits.select(FLOW_ID, LABEL, "side")


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign each labelled flow to a stratified cross-validation fold."""
    return sampling.stratified_folds(
        read_table(spark, data_dir, "flows"), folds
    ).select(FLOW_ID, LABEL, "fold")


def stratified_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.005
) -> DataFrame:
    """Return a small stratified sample of labelled flows for trial training runs."""
    return sampling.stratified_sample(
        read_table(spark, data_dir, "flows"), fraction
    ).select(FLOW_ID, LABEL)


def random_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw fixed-size random samples from all flows, for fitting detectors and explaining models."""
    samples = sampling.named_samples(read_table(spark, data_dir, "flows"), SAMPLE_SIZES)
    return samples.select("sample_name", FLOW_ID, LABEL)


def oversampling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows oversampling would add to each class, or the reason the class is skipped."""
    return oversampling.oversampling_plan(
        read_table(spark, data_dir, "flows"), oversampling.Oversampling()
    )


def borderline_danger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess how close each minority-class flow is to a class boundary, using its ten exact nearest neighbours."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    return oversampling.borderline_rows(
        flows, feature_columns(flows), oversampling.Oversampling()
    )


def borderline_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample minority classes, save the rebalanced table, and return the synthetic flows with their provenance."""
    flows = labelled(read_table(spark, data_dir, "flows", spread=True))
    features = feature_columns(flows)
    synthetic = oversampling.synthetic_flows(
        flows, features, oversampling.Oversampling()
    )
    rebalanced = (
        ZeroFill(features)
        .transform(flows)
        .unionByName(synthetic, allowMissingColumns=True)
    )
    saved = Workspace.fresh(spark, "borderline_oversample").save_table(
        "data/rebalanced_flows", rebalanced
    )
    return saved.filter(col("synthetic_no").isNotNull()).select(
        LABEL, *oversampling.PROVENANCE, "flow_duration", "packet_length_mean"
    )


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, approx_factor: float = 1.5
) -> DataFrame:
    """Find ten approximate nearest neighbours per attack flow, each within ``approx_factor`` times the exact distance."""
    flows = labelled(read_table(spark, data_dir, "flows", spread=True))
    vectors = flows.select(
        FLOW_ID, LABEL, feature_vector(flows, feature_columns(flows)).alias("features")
    )
    neighbours = nearest_neighbours(
        vectors, col(LABEL) != BENIGN, NeighbourSearchConfig(slack=approx_factor)
    )
    same_label = (col(LABEL) == col("neighbour_label")).alias("same_label")
    return neighbours.select(
        FLOW_ID, "place", "neighbour_flow_id", "distance", same_label
    )
