"""Score new flows with a saved model and store the predictions for the dashboard."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from flowsift.functions.numeric import feature_columns
from flowsift.functions.randomness import random_fraction
from flowsift.learning.examples import Examples
from flowsift.learning.forest import ForestSettings, fit_forest
from flowsift.operators.features import (
    Align,
    Caps,
    Ratios,
    FeatureTransformer,
    apply_steps,
)
from flowsift.operators.imputation import Imputer
from flowsift.operators.ingest import numeric_columns, read_uploads
from flowsift.operators.labels import labelled
from flowsift.plans import outputs
from flowsift.plans.modeling import Fitted, load_model, save_model
from flowsift.schema import CAPTURE_COLUMNS, ExpectedColumn
from flowsift.session import checkpoint_dataframe
from flowsift.sources.csv_files import CsvFiles
from flowsift.sources.merged_table import MergedTable, keep_latest
from flowsift.sources.workspace import Workspace


def train_forest_detector(
    workspace: Workspace,
    name: str,
    flows: DataFrame,
    imputed: bool = False,
    engineered: bool = False,
) -> None:
    """Fit a class-balanced random forest on all labelled flows and save it, with its preprocessing steps, as ``name``.

    Missing values default to 0 unless ``imputed`` is set. ``engineered`` adds ratio features and winsorization.
    """
    flows, features = labelled(flows), feature_columns(flows)
    steps: list[FeatureTransformer] = [Align(features)]
    if imputed:
        steps.append(Imputer.fit(flows, features))
    prepared = apply_steps(flows, steps)
    if engineered:
        prepared = checkpoint_dataframe(Ratios().transform(prepared))
        winsorizer = Caps.fit(prepared, feature_columns(prepared))
        steps = [*steps, Ratios(), winsorizer]
        prepared = winsorizer.transform(prepared)
    examples = Examples.from_flows(prepared)
    settings = ForestSettings()
    save_model(
        workspace,
        name,
        Fitted(fit_forest(examples, settings), {"learner": asdict(settings)}),
        examples,
        steps,
    )


def score_flows(workspace: Workspace, model_name: str, flows: DataFrame) -> DataFrame:
    """Classify flows with a saved model and save them with prediction and confidence, overwriting earlier results."""
    return workspace.save_table(
        outputs.PREDICTIONS, load_model(workspace, model_name).score(flows)
    )


def score_uploads(
    workspace: Workspace,
    model_name: str,
    uploads: CsvFiles,
    expected_columns: Sequence[ExpectedColumn] = CAPTURE_COLUMNS,
) -> DataFrame:
    """Score every row of the uploaded CSV files as ``score_flows`` does, and list unreadable files in a report.

    Schemas vary between files, so each row's original fields are stored in the ``uploaded`` map column.
    """
    model = load_model(workspace, model_name)
    headers = checkpoint_dataframe(uploads.readable_headers())
    scored = model.score(read_uploads(uploads, headers, expected_columns))
    saved_tables = workspace.save_tables(
        {
            outputs.PREDICTIONS: scored.drop(
                *[column.column_name for column in numeric_columns(expected_columns)]
            ),
            outputs.report("rejected_uploads"): uploads.files.join(
                headers, "file_id", "anti"
            ),
        }
    )
    return saved_tables[outputs.PREDICTIONS]


def get_prediction_store(workspace: Workspace) -> MergedTable:
    """Return the table of each flow's latest prediction, regardless of the order in which scoring runs arrive."""
    return MergedTable(
        workspace,
        outputs.PREDICTION_STORE,
        keep_latest(["detection_id"], ["scored_at", "run_id"]),
    )


def backfill(store: MergedTable, history: DataFrame, num_batches: int) -> None:
    """Upsert historical results in batches of complete runs, so an interruption loses at most one batch.

    Backfills are idempotent and can run in any order, because the store keeps only the latest result per flow.
    """
    batch_id_expr = floor(random_fraction("backfill", "run_id") * num_batches)
    for batch_id in range(num_batches):
        store.deliver(history.filter(batch_id_expr == batch_id))
