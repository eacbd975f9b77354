"""Run the extract, transform and load stages from one entry point, with support for resuming.

Each completed stage writes a checkpoint next to its output, so a partially written stage has none.
Each checkpoint records its input version, which identifies stale outputs from an older extract.
"""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import filesystem, schema
from orderloom.errors import SourceUnavailable
from orderloom.plans.extract import OrderSources, extract, read_raw_stage
from orderloom.plans.load import load
from orderloom.plans.transform import transform
from orderloom.sources.mart import open_mart
from orderloom.sources.stages import get_current_folder

# Output folder for each stage, in execution order.
STAGE_OUTPUTS = {"extract": "raw", "transform": "staging", "load": "mart"}
STAGES = tuple(STAGE_OUTPUTS)
_PREVIOUS_STAGE = dict(zip(STAGES[1:], STAGES))
_RUN_LOG_SCHEMA = schema.layout(
    stage=schema.STRING,
    finished_in_run=schema.INT,
    rows_in=schema.LONG,
    rows_out=schema.LONG,
)


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed stage."""

    stage: str
    finished_in_run: int
    rows_in: int
    rows_out: int
    version: str
    input_version: str | None


@dataclass(frozen=True)
class MartBuild:
    """The three-stage ETL pipeline. All state is persisted under `folder`, not in this object."""

    spark: SparkSession
    folder: str

    def path(self, stage: str) -> str:
        """Return the output folder of a stage."""
        return filesystem.join(self.folder, STAGE_OUTPUTS[stage])

    def run(
        self, sources: OrderSources | None = None, stages: Collection[str] = STAGES
    ) -> list[StageCheckpoint]:
        """Run the selected stages in order, overwriting their outputs; only extract needs `sources`."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        checkpoints = filter(None, map(self.receipt, STAGES))
        run_no = 1 + max(
            (checkpoint.finished_in_run for checkpoint in checkpoints), default=0
        )
        return [
            self._run_stage(stage, sources, run_no)
            for stage in STAGES
            if stage in stages
        ]

    def resume(self, sources: OrderSources | None = None) -> list[StageCheckpoint]:
        """Run only the stages that are missing, incomplete or stale."""
        return self.run(sources, STAGES[len(self.finished()) :])

    def receipt(self, stage: str) -> StageCheckpoint | None:
        """Return the stage's checkpoint, or None if its output is missing or incomplete."""
        path = self._receipt_path(stage)
        if path and filesystem.exists(self.spark, path):
            return StageCheckpoint(**filesystem.read_json(self.spark, path))
        return None

    def finished(self) -> list[StageCheckpoint]:
        """Return checkpoints in stage order, stopping at the first missing or stale one."""
        checkpoints, upstream_version = [], None
        for checkpoint in map(self.receipt, STAGES):
            if checkpoint is None or checkpoint.input_version != upstream_version:
                break
            checkpoints.append(checkpoint)
            upstream_version = checkpoint.version
        return checkpoints

    def ledger(self) -> DataFrame:
        """Return the run log: the run number and input and output row counts of each completed stage."""
        run_log = pa.Table.from_pylist(
            [asdict(checkpoint) for checkpoint in self.finished()],
            to_arrow_schema(_RUN_LOG_SCHEMA),
        )
        return self.spark.createDataFrame(run_log, _RUN_LOG_SCHEMA)

    def mart(self) -> DataFrame:
        """Read the orders from the published mart."""
        return open_mart(self.spark, self.path("load")).select(*schema.MART.names)

    def _run_stage(
        self, stage: str, sources: OrderSources | None, run_no: int
    ) -> StageCheckpoint:
        if stage == "extract":
            if sources is None:
                raise SourceUnavailable("the extract stage needs sources")
            report = extract(self.spark, sources, self.path(stage))
            rows_in = sum(report.rows_in.values())
            rows_out = sum(report.rows_kept.values())
            input_version = None
        else:
            upstream_stage = _PREVIOUS_STAGE[stage]
            if (upstream_checkpoint := self.receipt(upstream_stage)) is None:
                raise SourceUnavailable(
                    f"{self.path(upstream_stage)} is missing or half written; run the {upstream_stage} job first"
                )
            rows_in = upstream_checkpoint.rows_out
            input_version = upstream_checkpoint.version
            if stage == "transform":
                rows_out = transform(
                    read_raw_stage(self.spark, self.path(upstream_stage)),
                    self.path(stage),
                ).rows_kept
            else:
                rows_out = load(self.spark, self.path(upstream_stage), self.path(stage))
        checkpoint = StageCheckpoint(
            stage, run_no, rows_in, rows_out, uuid.uuid4().hex, input_version
        )
        filesystem.create_json(
            self.spark, self._receipt_path(stage), asdict(checkpoint)
        )
        return checkpoint

    def _receipt_path(self, stage: str) -> str | None:
        folder = get_current_folder(self.spark, self.path(stage))
        return folder and filesystem.join(folder, "_receipt.json")
