"""Training pipeline from capture files to report. Phases share only the workspace, so each can be rerun on its own."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from flowsift.errors import PhaseFailedError, InvalidDataError
from flowsift.learning.examples import Examples
from flowsift.plans import outputs
from flowsift.plans.evaluation import evaluate_models
from flowsift.plans.modeling import load_model, train_models
from flowsift.plans.preparation import prepare_datasets
from flowsift.plans.presets import Preset
from flowsift.plans.reporting import write_report
from flowsift.plans.understanding import profile_and_validate
from flowsift.schema import CAPTURE_COLUMNS, ExpectedColumn
from flowsift.sources.csv_files import CsvFiles
from flowsift.sources.workspace import Workspace

log = logging.getLogger(__name__)

PHASES = ("understanding", "preparation", "modeling", "evaluation", "report")


@dataclass(frozen=True)
class TrainingRun:
    """Phased training run. Each phase loads its workspace inputs first and raises ``MissingOutputError`` if one is absent."""

    workspace: Workspace
    preset: Preset
    captures: CsvFiles | None = None
    expected: Sequence[ExpectedColumn] = CAPTURE_COLUMNS

    def run(self, phases: Collection[str] = PHASES, skip_report: bool = False) -> None:
        """Run the selected phases in pipeline order, raising on the first failure."""
        if unknown := set(phases) - set(PHASES):
            raise ValueError(f"unknown phases {sorted(unknown)}; choose from {PHASES}")
        steps = (
            self.understanding,
            self.preparation,
            self.modeling,
            self.evaluation,
            self.report,
        )
        for name, step in zip(PHASES, steps):
            if name in phases and not (skip_report and name == "report"):
                log.info("starting the %s phase", name)
                step()

    def understanding(self) -> None:
        if self.captures is None:
            raise PhaseFailedError("no capture files were given")
        if validation_error := profile_and_validate(
            self.workspace, self.captures, self.expected
        ).objection:
            raise InvalidDataError(validation_error)

    def preparation(self) -> None:
        prepare_datasets(
            self.workspace,
            self.workspace.load_table(outputs.VALIDATED_FLOWS),
            self.preset,
        )

    def modeling(self) -> None:
        steps = self.workspace.load(outputs.PREPARATION_STEPS)
        train_models(self.workspace, self._examples(outputs.TRAIN), self.preset, steps)

    def evaluation(self) -> None:
        model_names = self.workspace.load(outputs.MODEL_NAMES)
        models = {name: load_model(self.workspace, name) for name in model_names}
        test = self._examples(outputs.TEST)
        if any(
            (model.feature_names, model.classes) != (test.feature_names, test.classes)
            for model in models.values()
        ):
            raise PhaseFailedError(
                "the saved models were trained on another preparation; run modeling again"
            )
        classifiers = {name: model.classifier for name, model in models.items()}
        evaluate_models(self.workspace, classifiers, test, self.preset.explained)

    def report(self) -> None:
        flows, performance = (
            self.workspace.load_table(name) if self.workspace.has(name) else None
            for name in (outputs.VALIDATED_FLOWS, outputs.PERFORMANCE)
        )
        write_report(self.workspace, flows, performance)

    def _examples(self, table_name: str) -> Examples:
        return Examples.from_flows(
            self.workspace.load_table(table_name),
            classes=self.workspace.load(outputs.CLASSES),
        )
