import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flowsift.operators import chained_regression
from flowsift.operators.imputation import Imputer, MostFrequent
from flowsift.queries import cleaning
from flowsift.schema import FEATURES
from flowsift.sources.tables import read_table
from tests.helpers import INF, NAN, make_dataframe, load, collect_sorted_rows


def impute_row_by_row(
    train_pdf: pd.DataFrame, new_pdf: pd.DataFrame, iterations: int = 10
) -> pd.Series:
    """Return in-memory reference imputations for missing values in ``new_pdf``, in training standard deviations."""
    train_pdf, new_pdf = (pdf.where(np.isfinite(pdf)) for pdf in (train_pdf, new_pdf))
    missing_rates = train_pdf.isna().mean()
    columns = missing_rates.index[(missing_rates > 0) & (missing_rates <= 0.7)]
    x_train = train_pdf[columns].to_numpy()
    x_new = new_pdf.reindex(columns=columns).to_numpy()
    train_missing = np.isnan(x_train)
    new_missing = np.isnan(x_new)
    means = np.nanmean(x_train, axis=0)
    x_train = np.where(train_missing, means, x_train)
    x_new = np.where(new_missing, means, x_new)
    for target in np.tile(
        np.argsort(train_missing.sum(axis=0), kind="stable"), iterations
    ):
        observed = x_train[~train_missing[:, target]]
        predictor_mask = (np.ptp(observed, axis=0) > 0) & (
            np.arange(len(columns)) != target
        )
        centre = observed.mean(axis=0)
        scale = observed[:, predictor_mask].std(axis=0)
        observed = observed - centre
        coefficients = (
            np.linalg.lstsq(
                observed[:, predictor_mask] / scale,
                observed[:, target],
                rcond=1e-13**0.5,
            )[0]
            / scale
        )
        for matrix, missing in (
            (x_train, train_missing[:, target]),
            (x_new, new_missing[:, target]),
        ):
            matrix[missing, target] = (
                centre[target]
                + (matrix[missing] - centre)[:, predictor_mask] @ coefficients
            )
    imputed_pdf = (
        pd.DataFrame(x_new, new_pdf.index, columns).where(new_missing)
        / deviations(train_pdf)[columns]
    )
    return imputed_pdf[columns.intersection(new_pdf.columns)].stack().sort_index()


def deviations(train_pdf: pd.DataFrame) -> pd.Series:
    return train_pdf.where(np.isfinite(train_pdf)).std().replace(0, 1)


def assert_same_imputed_values(
    imputed_df, train_pdf: pd.DataFrame, expected: pd.Series
) -> None:
    actual = (
        imputed_df.toPandas()
        .set_index(imputed_df.columns[:2])["imputed_value"]
        .sort_index()
    )
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        actual.div(deviations(train_pdf), level=1), expected, atol=1e-6, rtol=0
    )


def test_iterative_imputation_matches_reference_on_sample_flows(spark, typical_dir):
    flows, new_flows = (
        load(typical_dir, name).select_dtypes("number")
        for name in ("flows", "new_flows")
    )
    assert_same_imputed_values(
        cleaning.impute_iterative(spark, typical_dir),
        flows,
        impute_row_by_row(flows, flows),
    )
    assert_same_imputed_values(
        cleaning.impute_new_flows(spark, typical_dir),
        flows,
        impute_row_by_row(flows, new_flows),
    )


def test_imputation_is_independent_of_partitioning_when_most_features_have_missing_values(
    spark, odd_dir
):
    flows = load(odd_dir, "flows").select_dtypes("number")
    expected = impute_row_by_row(flows, flows)
    repartitioned_df = read_table(spark, odd_dir, "flows").repartition(3)
    for imputed_df in (
        cleaning.impute_iterative(spark, odd_dir),
        Imputer.fit(repartitioned_df, FEATURES).filled_cells(
            repartitioned_df, ["flow_id"]
        ),
    ):
        actual = (
            imputed_df.toPandas()
            .set_index(imputed_df.columns[:2])["imputed_value"]
            .sort_index()
        )
        is_close = np.isclose(
            actual.div(deviations(flows), level=1), expected, atol=1e-6, rtol=1e-6
        )
        # Allow a few mismatches because the reference implementation is itself sensitive to row order.
        assert np.count_nonzero(~is_close) <= 5


@pytest.mark.parametrize(
    "local_cells", [10**6, 150], ids=["one scan", "a scan per run of steps"]
)
def test_handles_collinear_constant_and_large_offset_predictors(
    spark, scattered, monkeypatch, local_cells
):
    monkeypatch.setattr(chained_regression, "_TASKS_PER_MERGE", 4)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(800, 3)) @ rng.normal(size=(3, 3))
    pdf = pd.DataFrame(base * [1, 1, 1e8] + [0, 1e6, 0], columns=list("abc")).assign(
        constant=5.0, sparse=1.0
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0.1, 0.2, 0.3, 0.1, 0.9]).fillna({"c": INF})
    pdf = pdf.assign(copy=2 * pdf["a"], whole=base[:, 0])
    flows = make_dataframe(spark, flow_id=pdf.index, **pdf)
    imputer = Imputer.fit(flows, list(pdf), sweeps=2, local_cells=local_cells)
    assert (imputer.chained, imputer.sparse) == (
        ["a", "b", "c", "constant", "copy"],
        ["sparse"],
    )
    assert_same_imputed_values(
        imputer.filled_cells(flows, ["flow_id"]), pdf, impute_row_by_row(pdf, pdf, 2)
    )
    imputed_without_b_df = imputer.filled_cells(flows.drop("b"), ["flow_id"])
    assert_same_imputed_values(
        imputed_without_b_df, pdf, impute_row_by_row(pdf, pdf.drop(columns="b"), 2)
    )


def test_integer_columns_keep_their_type_only_if_imputed_values_are_integral(spark):
    df = make_dataframe(
        spark,
        whole=[2**60, None, 2**60, 2**60],
        halved=[1, 2, None, None],
        sparse=[1, None, None, None],
    )
    imputed_df = Imputer.fit(df, df.columns).complete(df)
    assert imputed_df.dtypes == [("whole", "bigint"), ("halved", "double")]
    assert collect_sorted_rows(imputed_df) == [
        (2**60, 1.0),
        (2**60, 1.5),
        (2**60, 1.5),
        (2**60, 2.0),
    ]


def test_falls_back_to_mean_for_feature_without_missing_training_values(spark):
    imputer = Imputer.fit(make_dataframe(spark, a=[1, 3]), ["a"])
    new_df = make_dataframe(spark, a=[NAN, 7.0])
    assert collect_sorted_rows(imputer.transform(new_df)) == [(2.0,), (7.0,)]
    assert imputer.filled_cells(new_df).isEmpty()


def test_mode_imputer_uses_most_frequent_value_and_breaks_ties_by_sort_order(spark):
    df = make_dataframe(
        spark, tie=["b", "B", None], blank=["", "", None], none=pa.nulls(3, pa.string())
    )
    assert MostFrequent.fit(df, df.columns).transform(df).collect()[2] == (
        "B",
        "",
        None,
    )
