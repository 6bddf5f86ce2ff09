"""Command-line interface to train on capture files, score uploads, and summarise, paginate and export the results."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from flowsift.errors import MissingOutputError, PhaseFailedError
from flowsift.functions.verdicts import CONFIDENCE_THRESHOLD
from flowsift.operators.dashboard import PAGE_SIZES, TOP_ADDRESSES
from flowsift.plans import outputs, review
from flowsift.plans.dashboard import refresh_dashboard
from flowsift.plans.evaluation import get_recommended_model
from flowsift.plans.modeling import load_model
from flowsift.plans.presets import PRESETS
from flowsift.plans.training_run import PHASES, TrainingRun
from flowsift.session import build_session
from flowsift.sources.csv_files import CsvFiles
from flowsift.sources.workspace import Workspace

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowsift").setLevel(logging.INFO)
    try:
        options.command(Workspace(build_session(), options.workspace), options)
    except (PhaseFailedError, MissingOutputError) as exc:
        log.error("stopped: %s", exc)
        return 1
    return 0


def _run_train(workspace: Workspace, options: argparse.Namespace) -> None:
    preset = PRESETS[options.preset]
    if options.whole_grid:
        preset = replace(preset, draws=None)
    captures = (
        CsvFiles.from_paths(workspace.spark, options.captures)
        if options.captures
        else None
    )
    TrainingRun(workspace, preset, captures).run(options.phases, options.skip_report)


def _run_score(workspace: Workspace, options: argparse.Namespace) -> None:
    model_name = _resolve_model_name(workspace, options)
    uploads = review.assign_new_run_ids(
        workspace, CsvFiles.from_paths(workspace.spark, options.uploads)
    )
    review.review_uploads(
        workspace, model_name, uploads, time_formats=options.time_formats
    )
    run_counts_df = (
        workspace.load_table(outputs.PREDICTIONS)
        .groupBy("file_id")
        .count()
        .join(uploads.files, "file_id")
    )
    for run in run_counts_df.sort("file_id").collect():
        log.info(
            "run %d: '%s' scored %d flows of %s",
            run.file_id,
            model_name,
            run["count"],
            run.file_name,
        )


def _run_dashboard(workspace: Workspace, options: argparse.Namespace) -> None:
    for name in refresh_dashboard(
        workspace, options.threshold, options.top_addresses, options.run
    ):
        log.info("saved %s", workspace.location(name))


def _run_page(workspace: Workspace, options: argparse.Namespace) -> None:
    page_df = review.read_run_page(
        workspace, options.run, options.page, options.page_size, options.threshold
    )
    page_df.sort("line_no").show(options.page_size, truncate=40)


def _run_export(workspace: Workspace, options: argparse.Namespace) -> None:
    log.info("wrote %s", review.export_output(workspace, options.output))


def _run_settings(workspace: Workspace, options: argparse.Namespace) -> None:
    print(
        json.dumps(
            load_model(workspace, _resolve_model_name(workspace, options)).settings,
            indent=2,
        )
    )


def _resolve_model_name(workspace: Workspace, options: argparse.Namespace) -> str:
    return options.model or get_recommended_model(
        workspace.load_table(outputs.PERFORMANCE)
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--workspace", required=True, help="the folder that holds all saved outputs"
    )
    model_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    model_parser.add_argument(
        "--model",
        help="a saved model; by default the one that the evaluation recommends",
    )
    parser = argparse.ArgumentParser(prog="flowsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train",
        parents=[common_parser],
        help="run phases from capture files to models and report",
    )
    train.add_argument(
        "--captures",
        nargs="+",
        metavar="CSV",
        help="labelled capture files, in loading order",
    )
    train.add_argument(
        "--phases",
        nargs="+",
        choices=PHASES,
        default=PHASES,
        help="others are loaded, not run",
    )
    train.add_argument("--preset", choices=PRESETS, default="baseline")
    train.add_argument(
        "--whole-grid",
        action="store_true",
        help="try every setting instead of drawing some",
    )
    train.add_argument("--skip-report", action="store_true")
    train.set_defaults(command=_run_train)

    score = subparsers.add_parser(
        "score",
        parents=[model_parser],
        help="classify CSV files and store each as a run",
    )
    score.add_argument("--uploads", nargs="+", metavar="CSV", required=True)
    score.add_argument(
        "--time-formats",
        nargs="+",
        default=(),
        help="further patterns, such as 'd/M/yyyy H:mm'",
    )
    score.set_defaults(command=_run_score)

    dashboard = subparsers.add_parser(
        "dashboard", parents=[common_parser], help="summarise the saved predictions"
    )
    dashboard.add_argument("--threshold", type=float, default=CONFIDENCE_THRESHOLD)
    dashboard.add_argument("--top-addresses", type=int, default=TOP_ADDRESSES)
    dashboard.add_argument("--run", type=int, help="one run instead of all")
    dashboard.set_defaults(command=_run_dashboard)

    page = subparsers.add_parser(
        "page", parents=[common_parser], help="show a page of a stored run"
    )
    page.add_argument("--run", type=int, required=True)
    page.add_argument("--page", type=int, default=1)
    page.add_argument("--page-size", type=int, choices=PAGE_SIZES, default=25)
    page.add_argument("--threshold", type=float, default=CONFIDENCE_THRESHOLD)
    page.set_defaults(command=_run_page)

    export = subparsers.add_parser(
        "export", parents=[common_parser], help="write a saved table as CSV"
    )
    export.add_argument(
        "--output",
        default=outputs.PREDICTION_STORE,
        help=f"such as {outputs.PERFORMANCE}",
    )
    export.set_defaults(command=_run_export)

    settings = subparsers.add_parser(
        "settings", parents=[model_parser], help="show how a saved model was fitted"
    )
    settings.set_defaults(command=_run_settings)
    return parser
