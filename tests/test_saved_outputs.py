"""Read back and verify the side outputs saved by the built-in jobs."""

import numpy as np

from flowsift.plans import outputs
from flowsift.queries import balancing, cleaning, evaluation, evaluation_sql
from flowsift.sources.tables import read_table
from tests.helpers import assert_same_rows, load, collect_sorted_rows, run_sql


def assert_saved_flows_match(spark, data_dir: str, saved_df, ids_df) -> None:
    flows = read_table(spark, data_dir, "flows")
    assert_same_rows(
        saved_df.select(flows.columns), flows.join(ids_df, "flow_id", "semi").toArrow()
    )


def test_split_saves_complete_train_and_test_sets(spark, tiny_dir, job_workspace):
    split_df = balancing.stratified_split(spark, tiny_dir)
    class_counts = load(tiny_dir, "flows")["label"].value_counts()
    is_test_by_label = (
        split_df.toPandas()
        .assign(is_test=lambda df: df.side == "test")
        .groupby("label")["is_test"]
    )
    assert (
        is_test_by_label.size().to_dict() == class_counts.to_dict()
        and is_test_by_label.sum().to_dict() == ((3 * class_counts + 5) // 10).to_dict()
    )
    for side in ("train", "test"):
        assert_saved_flows_match(
            spark,
            tiny_dir,
            job_workspace.load_table(f"data/{side}"),
            split_df.where(split_df.side == side),
        )


def test_stratified_folds_and_sample_preserve_class_proportions(spark, typical_dir):
    class_counts = load(typical_dir, "flows")["label"].value_counts()
    folds = balancing.stratified_folds(spark, typical_dir).toPandas()
    fold_counts = folds.value_counts(["label", "fold"]).unstack(fill_value=0)
    assert fold_counts.sum(axis=1).to_dict() == class_counts.to_dict()
    assert fold_counts.shape[1] == 5 and np.ptp(fold_counts.values, axis=1).max() <= 1
    sample = balancing.stratified_sample(spark, typical_dir).toPandas()
    assert sample["flow_id"].is_unique
    assert (
        sample["label"].value_counts().reindex(class_counts.index, fill_value=0)
        - 0.005 * class_counts
    ).abs().max() <= 1


def test_deduplication_saves_distinct_flows_and_row_counts(
    spark, tiny_dir, job_workspace
):
    deduplicated_df = cleaning.deduplicate_flows(spark, tiny_dir)
    assert_saved_flows_match(
        spark,
        tiny_dir,
        job_workspace.load_table("data/distinct_flows"),
        deduplicated_df,
    )
    expected_counts = {
        "kept_rows": deduplicated_df.count(),
        "dropped_rows": len(load(tiny_dir, "flows")) - deduplicated_df.count(),
    }
    assert job_workspace.load(outputs.report("deduplication")) == expected_counts


def test_downcast_tables_are_saved_with_selected_types(spark, tiny_dir, job_workspace):
    selected_types = cleaning.narrow_column_types(spark, tiny_dir).collect()
    for name in ("flows", "new_flows"):
        saved_df = job_workspace.load_table(f"data/{name}")
        numeric_types = {
            row[1]: row[2]
            for row in selected_types
            if row[0] == name and row[2] not in ("string", "category")
        }
        assert numeric_types.items() <= dict(saved_df.dtypes).items()
        integer_columns = [
            column for column, dtype in numeric_types.items() if dtype.endswith("int")
        ]
        assert collect_sorted_rows(saved_df, *integer_columns) == collect_sorted_rows(
            read_table(spark, tiny_dir, name), *integer_columns
        )


def test_pruning_saves_retained_columns(spark, tiny_dir, job_workspace):
    retained_columns = {
        row.column_name
        for row in cleaning.prune_columns(spark, tiny_dir).collect()
        if row.verdict == "kept"
    }
    saved_df = job_workspace.load_table("data/pruned_flows")
    assert set(saved_df.columns) == retained_columns | {"record_id"}
    assert_same_rows(
        saved_df,
        read_table(spark, tiny_dir, "new_flows").select(saved_df.columns).toArrow(),
    )


def test_imputation_saves_imputed_table_and_imputer(spark, tiny_dir, job_workspace):
    imputations = (
        cleaning.impute_iterative(spark, tiny_dir)
        .toPandas()
        .pivot(index="flow_id", columns="column_name")
    )
    flows = (
        load(tiny_dir, "flows")
        .select_dtypes("number")
        .drop(columns=job_workspace.load(outputs.IMPUTER).sparse)
    )
    expected = flows.where(np.isfinite(flows)).fillna(imputations["imputed_value"])
    saved_df = (
        job_workspace.load_table("data/completed_flows")
        .drop("label")
        .toPandas()
        .set_index("flow_id")
        .sort_index()
    )
    assert list(saved_df) == list(expected) and (saved_df == expected).all(axis=None)


def test_evaluation_saves_detailed_reports(spark, tiny_dir, job_workspace):
    evaluation.evaluation_run(spark, tiny_dir)
    report_queries = {
        "classes": evaluation_sql.CLASSIFICATION_REPORT,
        "confusion": evaluation_sql.CONFUSION_MATRIX,
        "roc_curves": evaluation_sql.ROC_CURVES,
        "precision_recall_curves": evaluation_sql.PRECISION_RECALL_CURVES,
    }
    for name, sql in report_queries.items():
        expected = run_sql(sql, tiny_dir)
        assert_same_rows(
            job_workspace.load_table(outputs.report(name)).select(
                expected.column_names
            ),
            expected,
        )


def test_error_analysis_saves_recommended_model_reports(spark, tiny_dir, job_workspace):
    evaluation.recommended_model_errors(spark, tiny_dir)
    recommended_model_sql = (
        f"SELECT model FROM ({evaluation_sql.MODEL_RANKING}) WHERE is_recommended"
    )
    assert [job_workspace.load(outputs.report("recommended/model"))] == run_sql(
        recommended_model_sql, tiny_dir
    )["model"].to_pylist()
    for name, sql in {
        "confusion": evaluation_sql.CONFUSION_MATRIX,
        "roc_curves": evaluation_sql.ROC_CURVES,
    }.items():
        expected = run_sql(
            f"FROM ({sql}) WHERE model IN ({recommended_model_sql})", tiny_dir
        )
        assert_same_rows(
            job_workspace.load_table(outputs.report(f"recommended/{name}")), expected
        )
