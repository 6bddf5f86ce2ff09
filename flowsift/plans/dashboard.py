"""Rebuild all analyst dashboard tables from the saved predictions."""

from pyspark.sql import DataFrame

from flowsift.functions.verdicts import CONFIDENCE_THRESHOLD
from flowsift.operators import dashboard
from flowsift.plans import outputs
from flowsift.plans.review import read_stored_runs
from flowsift.schema import RECORD_ID
from flowsift.session import materialize_as_parquet
from flowsift.sources.workspace import Workspace

_ROW_ID_COLUMNS = ("detection_id", "run_id", RECORD_ID, "line_id")


def refresh_dashboard(
    workspace: Workspace,
    threshold: float = CONFIDENCE_THRESHOLD,
    top_addresses: int = dashboard.TOP_ADDRESSES,
    run_id: int | None = None,
) -> dict[str, DataFrame]:
    """Save the dashboard tables and return them by name. The timeline is skipped if there is no ``flow_time`` column.

    Reads the whole prediction store or a single run. Falls back to the last saved predictions if there is no store.
    """
    if workspace.has(outputs.PREDICTION_STORE):
        predictions_df = materialize_as_parquet(
            read_stored_runs(workspace, run_id), "runs"
        )
    else:
        predictions_df = workspace.load_table(outputs.PREDICTIONS)
    id_columns = [name for name in _ROW_ID_COLUMNS if name in predictions_df.columns]
    tables = {
        "overview": dashboard.overview_metrics(predictions_df, threshold),
        "panels": dashboard.build_count_panels(
            predictions_df, threshold, top_addresses
        ),
        "attack_types": dashboard.attack_types(predictions_df, threshold),
        "confidence_histogram": dashboard.confidence_histogram(
            predictions_df, threshold
        ),
        "confidence_summary": dashboard.confidence_summary(predictions_df, threshold),
        "most_confident": dashboard.top_attacks_by_confidence(
            predictions_df, id_columns, threshold
        ),
    }
    if "flow_time" in predictions_df.columns:
        tables["timeline"] = dashboard.timeline(predictions_df, threshold)
    return workspace.save_tables(
        {f"dashboard/{name}": df for name, df in tables.items()}
    )
