"""Jobs that train, tune and explain individual models on the labelled flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsift.functions.numeric import feature_columns, union_all
from flowsift.functions.verdicts import most_probable_code
from flowsift.learning import explain
from flowsift.learning.boosting import BoostingSettings, fit_boosted, fit_boosted_models
from flowsift.learning.classifier import Classifier, predict_probabilities
from flowsift.learning.examples import Examples
from flowsift.learning.forest import ForestSettings, fit_forest, fit_forests
from flowsift.learning.search import draw
from flowsift.operators.labels import decode_label
from flowsift.plans import modeling, outputs, preparation
from flowsift.plans.presets import ModelPlan, Preset, boosting_grid, forest_grid
from flowsift.schema import FLOW_ID, LABEL
from flowsift.session import run_concurrently
from flowsift.sources.tables import read_table
from flowsift.sources.workspace import Workspace

_SEARCH_SCORE_COLUMNS = (
    "fold_f1",
    "mean_f1",
    "std_f1",
    "mean_precision",
    "mean_recall",
    "place",
)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest on 70% of the labelled flows and return class probabilities for all."""
    return _train_and_score(
        spark, data_dir, ModelPlan("forest", fit_forests, [ForestSettings()])
    )


def train_calibrated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``train_random_forest``, but with shallower trees and two-fold isotonic probability calibration."""
    plan = ModelPlan(
        "forest", fit_forests, [ForestSettings(max_depth=5)], calibrated=True
    )
    return _train_and_score(spark, data_dir, plan)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on 70% of the labelled flows and return class probabilities for all."""
    return _train_and_score(
        spark, data_dir, ModelPlan("boosted", fit_boosted_models, [BoostingSettings()])
    )


def train_balanced_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``train_boosted_trees``, but with balanced class weights and probability calibration."""
    plan = ModelPlan(
        "boosted_balanced",
        fit_boosted_models,
        [BoostingSettings(balanced=True)],
        calibrated=True,
    )
    return _train_and_score(spark, data_dir, plan)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores from a random forest grid search. Saves the results and refitted best model."""
    workspace = Workspace.fresh(spark, "forest_grid_search")
    candidates = forest_grid(20, (3, 5))
    results = modeling.search_and_refit(
        workspace, "forest", _examples(spark, data_dir), fit_forests, candidates, 2
    )
    return results.selectExpr(
        "int(max_depth)", "int(min_split)", *_SEARCH_SCORE_COLUMNS
    )


def boosting_random_search(
    spark: SparkSession, data_dir: str, draws: int = 3
) -> DataFrame:
    """Return cross-validation scores from a boosting random search. Saves the results and refitted best model."""
    workspace = Workspace.fresh(spark, "boosting_random_search")
    examples = _examples(spark, data_dir)
    candidates = draw(boosting_grid(20, (3, 5)), draws)
    results = modeling.search_and_refit(
        workspace, "boosted", examples, fit_boosted_models, candidates, 2
    )
    param_exprs = ("int(max_depth)", "learning_rate", "row_share", "column_share")
    return results.selectExpr("int(draw_no)", *param_exprs, *_SEARCH_SCORE_COLUMNS)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's importance in a class-balanced forest and whether it is in the saved selection."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    return preparation.select_features(Workspace.fresh(spark, "select_features"), flows)


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unsupervised anomaly score per flow, flagging the top 1% as outliers. Saves the detector."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    return preparation.detect_outliers(
        Workspace.fresh(spark, "isolation_outliers"), flows, feature_columns(flows)
    )


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of a forest and a boosted model trained on all labelled flows."""
    examples = _examples(spark, data_dir)
    forest_model, boosted_model = run_concurrently(
        spark,
        lambda: fit_forest(examples, ForestSettings(max_depth=5)),
        lambda: fit_boosted(examples, BoostingSettings()),
    )
    return explain.top_importances(
        spark,
        {"forest": forest_model, "boosted": boosted_model},
        examples.feature_names,
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in a random forest's test loss when each feature is permuted."""
    train, test, _ = _examples(spark, data_dir).split()
    return explain.permutation_importance(fit_forest(train, ForestSettings()), test)


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forest's Shapley values per feature and class for 1,000 test flows, using 100 background flows."""
    train, test, _ = _examples(spark, data_dir).split()
    return explain.explain_sample(fit_forest(train, ForestSettings()), test)


def mean_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return mean test-set Shapley values per feature and class for a forest and a boosted model."""
    workspace = Workspace.fresh(spark, "mean_shapley_importance")
    train, test, _ = _examples(spark, data_dir).split()

    def save_shapley_summary(model_name: str, model: Classifier) -> DataFrame:
        summary_df = explain.shapley_summary(model, test).select(
            lit(model_name).alias("model"), "*"
        )
        return workspace.save_table(outputs.report(f"shapley/{model_name}"), summary_df)

    return union_all(
        run_concurrently(
            spark,
            lambda: save_shapley_summary(
                "forest", fit_forest(train, ForestSettings(max_depth=5))
            ),
            lambda: save_shapley_summary(
                "boosted", fit_boosted(train, BoostingSettings())
            ),
        )
    )


def _examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.from_flows(read_table(spark, data_dir, "flows", spread=True))


def _train_and_score(spark: SparkSession, data_dir: str, plan: ModelPlan) -> DataFrame:
    """Fit the model on the training split and save it, then score both splits with the reloaded model."""
    workspace = Workspace.fresh(spark, f"train_{plan.name}")
    examples = _examples(spark, data_dir)
    train, _, is_test = examples.split()
    modeling.train_models(workspace, train, Preset([plan], tuned=False))
    probabilities = predict_probabilities(
        modeling.load_model(workspace, plan.name).classifier
    )
    scored_df = examples.rows.select(
        FLOW_ID, LABEL, is_test.alias("is_test"), probabilities.alias("probabilities")
    )
    return scored_df.withColumn(
        "predicted", decode_label(examples.classes, most_probable_code())
    )
