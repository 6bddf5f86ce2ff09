"""Workspace paths of the outputs shared between the phases of a training run."""

VALIDATED_FLOWS = "data/understood"
TRAIN = "data/train"
TEST = "data/test"
TEST_SCORES = "data/test_scores"
PREDICTIONS = "data/predictions"
PREDICTION_STORE = "data/prediction_store"

CLASSES = "fitted/classes"
FEATURE_NAMES = "fitted/feature_names"
PREPARATION_STEPS = "fitted/preparation_steps"
IMPUTER = "fitted/imputer"
CAPS = "fitted/caps"
OUTLIER_DETECTOR = "fitted/outlier_detector"
FEATURE_SELECTION = "fitted/feature_selection"
MODEL_NAMES = "fitted/model_names"

PERFORMANCE = "reports/performance_summary"
REPORT = "reports/summary"


def model(name: str) -> str:
    return f"models/{name}"


def report(name: str) -> str:
    return f"reports/{name}"


def run_results_path(run_id: int) -> str:
    return f"data/runs/{run_id}"


def export_path(name: str) -> str:
    """Return the path of an output's CSV export."""
    return f"exports/{name}"
