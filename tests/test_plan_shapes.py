"""Test the physical plan properties that jobs need to scale to large tables."""

import pytest

from flowsift.operators.cleaning import deduplicate
from flowsift.queries import balancing, cleaning, dashboard, evaluation
from flowsift.sources.tables import read_table
from tests.helpers import get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        balancing.balanced_class_weights,
        balancing.random_samples,
        balancing.stratified_folds,
        cleaning.encode_labels,
        cleaning.impute_new_flows,
        cleaning.serving_features,
        evaluation.pad_probabilities,
    ],
)
def test_fitted_transforms_do_not_shuffle(spark, tiny_dir, query):
    assert " Exchange " not in get_executed_plan(query(spark, tiny_dir))


def test_attack_summary_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_executed_plan(dashboard.attack_type_summary(spark, tiny_dir))
    assert "GreaterThanOrEqual(confidence,0.7)" in plan
    assert "ReadSchema: struct<predicted_attack_type:string,confidence:double>" in plan


def test_model_filter_is_pushed_down(spark, tiny_dir):
    assert "PushedFilters: [In(model" in get_executed_plan(
        evaluation.compare_models(spark, tiny_dir)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        dashboard.most_confident_attacks(spark, tiny_dir)
    )
    for query in (dashboard.top_addresses_per_run, dashboard.dashboard_refresh):
        assert "row_number(), 10, Partial" in get_executed_plan(query(spark, tiny_dir))


def test_deduplication_uses_partial_aggregation_and_single_shuffle(spark, tiny_dir):
    plan = get_executed_plan(deduplicate(read_table(spark, tiny_dir, "flows")))
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2
