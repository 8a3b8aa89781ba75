"""Weekly pipeline: run all four jobs in order, resuming from the first incomplete stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from termwatch.models.boosting import Boosting
from termwatch.models.tuning import Search
from termwatch.plans.extraction import read_extracts, run_extraction
from termwatch.plans.features import run_features
from termwatch.plans.modelling import run_model
from termwatch.plans.profiling import run_profile
from termwatch.schemas import EXTRACT_SCHEMAS, INT, LONG, TEXT, build_schema
from termwatch.session import run_concurrently
from termwatch.settings import Settings
from termwatch.sources.files import HadoopPath
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import create_small_dataframe
from termwatch.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

STAGES = ("extract_all", "build_features", "profile_latest_snapshot", "train_and_score")
MAIN_OUTPUTS = (*EXTRACT_SCHEMAS, "snapshot", "profile", "predictions")
RUN_SUMMARY_SCHEMA = build_schema(
    output_name=TEXT, stage_name=TEXT, row_count=LONG, launch=INT
)


class _StageOutput(NamedTuple):
    path: str
    rows: DataFrame


class WeeklyRun:
    """Resumable pipeline from student records to predictions for one as-of date and week.

    All output is written under ``<folder>/as_of=<date>/week=<n>``, which isolates runs from each
    other, and stages communicate only through those files. On success, a stage writes a manifest
    to ``_receipts``. A stage is complete if its manifest matches the current source and parameters,
    is no older than the previous stage's manifest, and all its listed outputs are fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        records: StudentRecords,
        folder: str,
        settings: Settings,
        search: Search = Search(),
        base: Boosting = Boosting(),
        snapshot_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._records = records
        self._settings = settings
        self._search = search
        self._base = base
        self._format = snapshot_format
        self.folder = (
            HadoopPath(spark, folder) / f"as_of={settings.as_of}/week={settings.week}"
        )

    def launch(self, stop_after: str = STAGES[-1], redo: bool = False) -> list[str]:
        """Run the incomplete stages up to and including ``stop_after``, and return their names.

        Set ``redo`` to rerun from the first stage, as needed after source records are corrected.
        """
        requested_stages = STAGES[: STAGES.index(stop_after) + 1]
        launch_id = len((self.folder / "_launches").names()) + 1
        (self.folder / f"_launches/{launch_id}").touch()

        jobs = dict(
            zip(STAGES, (self._extract, self._build, self._profile, self._model))
        )
        pending_stages = list(
            requested_stages if redo else requested_stages[len(self._finished()) :]
        )
        for stage in pending_stages:
            log.info("launch %d: running %s in %s", launch_id, stage, self.folder)
            self._run_stage(stage, jobs[stage], launch_id)
        return pending_stages

    def summary(self) -> DataFrame:
        """List the main outputs of completed stages with their stage, row count and launch ID."""
        rows = (
            (name, stage, output["rows"], manifest["launch"])
            for stage, manifest in self._finished().items()
            for name, output in manifest["outputs"].items()
            if name in MAIN_OUTPUTS
        )
        return create_small_dataframe(self._spark, rows, RUN_SUMMARY_SCHEMA)

    def _run_stage(
        self, stage: str, job: Callable[[], dict[str, _StageOutput]], launch_id: int
    ) -> None:
        self._receipt(stage).write_json(None)
        outputs = job()
        row_counts = run_concurrently(
            self._spark, [output.rows.count for output in outputs.values()]
        )
        self._receipt(stage).write_json(
            {
                "launch": launch_id,
                "parameters": self._parameters(stage),
                "outputs": {
                    name: {"path": output.path, "rows": row_count}
                    for (name, output), row_count in zip(outputs.items(), row_counts)
                },
            }
        )

    def _finished(self) -> dict[str, dict[str, Any]]:
        """Return the manifests of all stages before the first incomplete one."""
        manifests, previous_launch_id = {}, 0
        for stage in STAGES:
            manifest = self._receipt(stage).read_json()
            if (
                manifest is None
                or manifest["parameters"] != self._parameters(stage)
                or manifest["launch"] < previous_launch_id
                or not all(map(self._is_whole, manifest["outputs"].values()))
            ):
                break
            manifests[stage], previous_launch_id = manifest, manifest["launch"]
        return manifests

    def _is_whole(self, output: Mapping[str, Any]) -> bool:
        return (self.folder / output["path"]).is_finished()

    def _receipt(self, stage: str) -> HadoopPath:
        return self.folder / f"_receipts/{stage}.json"

    def _parameters(self, stage: str) -> list[str]:
        model_params = [self._search, self._base] if stage == STAGES[-1] else []
        snapshot_params = [self._format] if stage != STAGES[0] else []
        return list(
            map(
                repr,
                (self._records.source, self._settings, *snapshot_params, *model_params),
            )
        )

    def _extract(self) -> dict[str, _StageOutput]:
        run_extraction(self._records, self._path("extracts"), self._settings)
        return _build_stage_outputs(
            "extracts", read_extracts(self._spark, self._path("extracts"))._asdict()
        )

    def _build(self) -> dict[str, _StageOutput]:
        snapshot_folder = self._path("snapshots")
        week = self._settings.week
        run_features(
            self._spark,
            self._path("extracts"),
            snapshot_folder,
            self._settings,
            self._format,
        )
        snapshot = SnapshotStore(self._spark, snapshot_folder, self._format).read(week)
        return {"snapshot": _StageOutput(f"snapshots/week_number={week}", snapshot)}

    def _profile(self) -> dict[str, _StageOutput]:
        folders = self._path("snapshots"), self._path("profile")
        return _build_stage_outputs(
            "profile", run_profile(self._spark, *folders, self._format)
        )

    def _model(self) -> dict[str, _StageOutput]:
        folders = self._path("snapshots"), self._path("model")
        model_args = self._settings, self._search, self._base
        report = run_model(
            self._spark, *folders, *model_args, snapshot_format=self._format
        )
        return _build_stage_outputs("model", report)

    def _path(self, name: str) -> str:
        return str(self.folder / name)


def _build_stage_outputs(
    folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, _StageOutput]:
    return {name: _StageOutput(f"{folder}/{name}", df) for name, df in tables.items()}
