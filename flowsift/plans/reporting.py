"""Reporting phase: summarise data volume, class balance and model performance in one Markdown document."""

from pyspark.sql import DataFrame

from flowsift.operators.bounded import collect_bounded
from flowsift.operators.labels import collect_class_counts
from flowsift.plans import outputs
from flowsift.schema import FLOW_ID
from flowsift.session import run_concurrently
from flowsift.sources.tables import create_small_dataframe
from flowsift.sources.workspace import Workspace

TOP_LABELS = 5
_MAX_MODELS = 10_000
_SECTION_TITLES = {
    "volume": "Data volume",
    "label_share": "Class balance: shares of the most frequent labels",
    "accuracy": "Accuracy by model",
    "f1_macro": "Macro F1 by model",
    "best_model": "Best model by macro F1",
}

Sections = dict[str, dict[str, float]]


def write_report(
    workspace: Workspace, flows_df: DataFrame | None, performance_df: DataFrame | None
) -> DataFrame:
    """Save the report and return its values by ``section`` and ``item``. Sections with no input are marked unavailable."""
    data_sections, model_sections = run_concurrently(
        workspace.spark,
        lambda: {} if flows_df is None else _build_data_sections(flows_df),
        lambda: {} if performance_df is None else _build_model_sections(performance_df),
    )
    sections = data_sections | model_sections
    workspace.save_text(outputs.REPORT, "report.md", _render_markdown(sections))
    rows = [
        (section, item, float(value))
        for section, items in sections.items()
        for item, value in items.items()
    ]
    return create_small_dataframe(
        workspace.spark, rows, "section string, item string, figure double"
    )


def _build_data_sections(flows_df: DataFrame) -> Sections:
    class_counts = collect_class_counts(flows_df)
    top_labels = sorted(class_counts, key=lambda label: -class_counts[label])[
        :TOP_LABELS
    ]
    return {
        "volume": {
            "rows": flows_df.count(),
            "columns": len(flows_df.drop(FLOW_ID).columns),
        },
        "label_share": {
            label: class_counts[label] / sum(class_counts.values())
            for label in top_labels
        },
    }


def _build_model_sections(performance_df: DataFrame) -> Sections:
    metrics_table = collect_bounded(
        performance_df.select("model", "accuracy", "f1_macro"), _MAX_MODELS, "models"
    )
    ranked_models = metrics_table.sort_by(
        [("f1_macro", "descending"), ("model", "ascending")]
    ).to_pylist()
    return {
        "accuracy": {row["model"]: row["accuracy"] for row in ranked_models},
        "f1_macro": {row["model"]: row["f1_macro"] for row in ranked_models},
        "best_model": {row["model"]: row["f1_macro"] for row in ranked_models[:1]},
    }


def _render_markdown(sections: Sections) -> str:
    lines = ["# Attack detection summary"]
    for section, title in _SECTION_TITLES.items():
        lines += ["", f"## {title}", ""]
        if not sections.get(section):
            lines.append("_Unavailable: the input of this section is absent._")
            continue
        lines += ["| Item | Figure |", "| --- | ---: |"]
        for item, value in sections[section].items():
            name = item.replace("|", r"\|")
            lines.append(
                f"| {name} | {value:,} |"
                if isinstance(value, int)
                else f"| {name} | {value:.4f} |"
            )
    return "\n".join(lines) + "\n"
