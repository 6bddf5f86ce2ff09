"""Jobs that profile the raw ``flows`` and ``new_flows`` tables, including duplicate and unlabelled rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from flowsift.functions.numeric import feature_columns, union_all
from flowsift.operators import correlation, labels, profile, sketches
from flowsift.operators.ordering import with_rank
from flowsift.schema import FLOW_ID, LABEL, RECORD_ID, SHAPE_FEATURES
from flowsift.sources.tables import read_table


def flow_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's null, NaN and infinity counts and finite range, to guide data cleaning."""
    flows = read_table(spark, data_dir, "flows")
    return profile.column_profile(flows, feature_columns(flows))


def missing_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features that contain nulls or NaN by descending missing-value count."""
    missing_counts = flow_column_profile(spark, data_dir).selectExpr(
        "column_name", "null_count + nan_count AS missing_count", "missing_percent"
    )
    return with_rank(
        missing_counts.filter("missing_count > 0"),
        [desc("missing_count"), "column_name"],
    )


def distinct_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact distinct count and flag constant features."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    return profile.distinct_value_profile(flows, feature_columns(flows))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts in both flow tables to cheaply detect constant and high-cardinality columns."""

    def estimate_cardinality(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name).drop(FLOW_ID, RECORD_ID)
        return sketches.approximate_distinct(df, df.columns).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(map(estimate_cardinality, ("flows", "new_flows")))


def percentile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact percentile caps and count the values they would clip."""
    flows = read_table(spark, data_dir, "flows")
    return profile.cap_profile(flows, feature_columns(flows))


def approx_percentile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentile caps and median in a single pass."""
    flows = read_table(spark, data_dir, "flows")
    return sketches.approximate_caps(flows, feature_columns(flows))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute pairwise feature correlations, flagging pairs above 0.95 as redundant."""
    flows = read_table(spark, data_dir, "flows")
    return correlation.pairwise_correlations(flows, feature_columns(flows))


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that are highly correlated with an earlier feature, as candidates for removal."""
    return correlation.find_redundant_features(feature_correlations(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class imbalance: each label's count, share of labelled flows and share of attacks."""
    return labels.label_distribution(read_table(spark, data_dir, "flows"))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness and kurtosis of the duration, length and timing features to identify heavy tails."""
    moments = profile.moment_profile(
        read_table(spark, data_dir, "flows"), SHAPE_FEATURES
    )
    return moments.select("column_name", "value_count", "skewness", "kurtosis")


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels by the mean, stddev, skewness and kurtosis of the duration, length and timing features."""
    return profile.moment_profile(
        labels.labelled(read_table(spark, data_dir, "flows")), SHAPE_FEATURES, [LABEL]
    )


def new_flow_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and uploaded flows, which can signal a need to retrain."""
    flows = read_table(spark, data_dir, "flows")
    new_flows = read_table(spark, data_dir, "new_flows")
    common_features = [
        name for name in feature_columns(flows) if name in new_flows.columns
    ]
    return profile.feature_drift(flows, new_flows, common_features)
