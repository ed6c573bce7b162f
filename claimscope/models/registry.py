"""Model registry that stores training runs and model versions in warehouse tables.

Model artifacts are written first, to a unique path. A model is registered only when its run is appended
to ``model_runs`` in a single commit, so a job that fails before then leaves no partial registration.
"""

import operator
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimscope.estimators.base import get_stage_params
from claimscope.execution import run_concurrently
from claimscope.functions.columns import all_of
from claimscope.models.holdout import ErrorMetrics
from claimscope.models.portable import build_portable_pipeline
from claimscope.models.severity import FittedModel
from claimscope.models.signature import Signature
from claimscope.operators.features import Encoding
from claimscope.operators.layout import Layout
from claimscope.sources import files
from claimscope.sources.schemas import SCHEMAS, to_ddl
from claimscope.sources.scratch import new_scratch_path
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import create_small_dataframe

# Extends the standard run log schema with registry columns, so run reports can still read the table.
RUN_COLUMNS = {
    **SCHEMAS["model_runs"],
    "parameters": "map<string,string>",
    "converged": "boolean",
    "test_rows": "bigint",
    "unscored_rows": "bigint",
    "baseline_rmse": "double",
    "validation_rmse": "double",
    "model_version": "int",
    "signature_inputs": "array<string>",
    "artifact": "string",
    "run_key": "string",
}

EMPTY_METRICS = ErrorMetrics(0, None, None, None)

# FittedModel fields that are serialized without conversion.
_MODEL_METADATA_FIELDS = ("train_rows", "baseline")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the run log."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Metadata for one training run. ``errors`` are always measured on the test set, so runs are comparable."""

    name: str
    started_at: datetime
    model_type: str
    max_iter: int | None
    max_depth: int | None
    train_rows: int
    errors: ErrorMetrics
    validation_rmse: float | None = None
    parameters: Mapping[str, str] | None = None
    converged: bool | None = None
    unscored_rows: int = 0

    @classmethod
    def of(
        cls,
        name: str,
        started_at: datetime,
        model: FittedModel,
        errors: ErrorMetrics | None = None,
    ) -> "Run":
        """Build a run from a fitted model. Omit ``errors`` if it was trained on all claims with no holdout set."""
        run_fields = (
            model.kind,
            model.max_iter,
            model.max_depth,
            model.train_rows,
            errors or EMPTY_METRICS,
        )
        return cls(
            name,
            started_at,
            *run_fields,
            parameters=get_stage_params(model.regressor),
            converged=model.converged,
        )


@dataclass(frozen=True)
class StoredModel:
    """A model with its signature and any associated ``settings``, such as a triage cutoff."""

    model: FittedModel
    signature: Signature
    settings: Mapping[str, Any] = field(default_factory=dict)

    def score(self, claims: DataFrame) -> DataFrame:
        """Validate raw claims (batch or streaming) against the signature and add ``prediction``."""
        self.signature.require(claims)
        return self.model.score(claims)


def save_model(spark: SparkSession, stored: StoredModel, path: str) -> None:
    """Write the ``vocabulary`` table, ``regressor`` and ``model.json`` (signature and metadata) to a new directory."""
    model = stored.model
    write_tasks = [
        lambda: model.encoding.vocabulary.write.parquet(f"{path}/vocabulary"),
        lambda: model.regressor.write().session(spark).save(f"{path}/regressor"),
    ]
    run_concurrently(spark, operator.call, write_tasks)
    metadata = {
        "model": {name: getattr(model, name) for name in _MODEL_METADATA_FIELDS},
        "layout": model.encoding.layout.to_json(),
        "signature": asdict(stored.signature),
        "settings": stored.settings,
    }
    files.write_json(spark, f"{path}/model.json", metadata)


def load_model(spark: SparkSession, path: str) -> StoredModel:
    metadata = files.read_json(spark, f"{path}/model.json")
    encoding = Encoding.load(
        spark, Layout.from_json(metadata["layout"]), f"{path}/vocabulary"
    )
    regressor = DefaultParamsReader.loadParamsInstance(f"{path}/regressor", spark)
    model = FittedModel(encoding, regressor, **metadata["model"])
    return StoredModel(model, Signature(**metadata["signature"]), metadata["settings"])


def export_model(spark: SparkSession, stored: StoredModel, path: str) -> None:
    """Export to a new directory that ``PipelineModel.load`` can read without this library, plus ``signature.json``."""
    build_portable_pipeline(stored.model).write().session(spark).save(path)
    files.write_json(spark, f"{path}/signature.json", asdict(stored.signature))


class ModelRegistry:
    """Tracks model versions, their training runs and the champion version of each model."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._runs = warehouse.table("model_runs")
        self._champions = warehouse.table("model_champions")

    def runs(self) -> DataFrame:
        return (
            self._runs.read()
            if self._runs.exists()
            else create_small_dataframe(self._spark, [], to_ddl(RUN_COLUMNS))
        )

    def record(self, runs: Sequence[Run]) -> None:
        """Log runs without saving their models."""
        self._append([self._describe(run) for run in runs])

    def register(
        self,
        name: str,
        model: FittedModel,
        run: Run,
        settings: Mapping[str, Any] | None = None,
        run_key: str | None = None,
    ) -> int:
        """Save a model as the next version of ``name``, log its run and return the version.

        A restarted job can pass ``run_key`` to ``version_for`` to check whether it already registered the model.
        """
        stored = StoredModel(model, Signature.of(model), settings or {})
        artifact_path = f"models/{uuid.uuid4().hex}"
        save_model(self._spark, stored, self._warehouse.folder(artifact_path))
        version = (self._highest("model_version", model_name=name) or 0) + 1
        registration = {
            "model_name": name,
            "model_version": version,
            "signature_inputs": list(stored.signature.inputs),
            "artifact": artifact_path,
            "run_key": run_key,
        }
        self._append([self._describe(run) | registration])
        return version

    def version_for(self, name: str, run_key: str) -> int | None:
        return self._highest("model_version", model_name=name, run_key=run_key)

    def run_of(self, name: str, version: int) -> DataFrame:
        """Return the single run record for a model version."""
        return self._runs_with(model_name=name, model_version=version)

    def promote(self, name: str, version: int) -> None:
        """Promote a registered version to champion, which ``load`` returns by default."""
        self._registration(name, version)
        champion_df = create_small_dataframe(
            self._spark, [(name, version)], "model_name string, model_version int"
        )
        self._champions.upsert(champion_df, ["model_name"])

    def champion(self, name: str) -> int | None:
        if not self._champions.exists():
            return None
        champion_row = self._champions.read().filter(col("model_name") == name).first()
        return champion_row.model_version if champion_row else None

    def load(self, name: str, version: int | None = None) -> StoredModel:
        """Load the given model version, defaulting to the champion."""
        version = self.champion(name) if version is None else version
        if version is None:
            raise LookupError(f"No version of {name} has been promoted")
        return load_model(self._spark, self.folder_of(name, version))

    def folder_of(self, name: str, version: int) -> str:
        return self._warehouse.folder(self._registration(name, version).artifact)

    def export(self, name: str, version: int) -> str:
        """Return the path to a version's standalone Spark pipeline, exporting it on the first request."""
        model_dir = self.folder_of(name, version)
        if signature_paths := files.glob_paths(
            self._spark, f"{model_dir}/portable-*/signature.json"
        ):
            return signature_paths[0].rpartition("/")[0]
        export_path = new_scratch_path(self._spark, "portable", within=model_dir)
        export_model(self._spark, load_model(self._spark, model_dir), export_path)
        return files.qualify_path(self._spark, export_path)

    def _registration(self, name: str, version: int) -> Row:
        registration = self.run_of(name, version).first()
        if registration is None:
            raise LookupError(f"{name} has no version {version}")
        return registration

    def _runs_with(self, **values: Any) -> DataFrame:
        return self.runs().filter(
            all_of(col(column) == value for column, value in values.items())
        )

    def _highest(self, column: str, **values: Any) -> int | None:
        return (
            self._runs_with(**values).agg(F.max(column)).first()[0]
            if self._runs.exists()
            else None
        )

    def _append(self, records: Sequence[dict[str, Any]]) -> None:
        next_run_id = (self._highest("run_id") or 0) + 1
        records_with_ids = [
            record | {"run_id": run_id}
            for run_id, record in enumerate(records, next_run_id)
        ]
        rows = [
            [record.get(column) for column in RUN_COLUMNS]
            for record in records_with_ids
        ]
        self._runs.append(
            create_small_dataframe(self._spark, rows, to_ddl(RUN_COLUMNS)).coalesce(1)
        )

    @staticmethod
    def _describe(run: Run) -> dict[str, Any]:
        return {
            "run_name": run.name,
            "status": "FINISHED",
            "started_at": run.started_at,
            "params": {
                name: getattr(run, name)
                for name in ("model_type", "max_iter", "max_depth", "train_rows")
            },
            "metrics": {"rmse": run.errors.rmse, "mae": run.errors.mae},
            "test_rows": run.errors.test_rows,
            "baseline_rmse": run.errors.baseline_rmse,
            **{
                name: getattr(run, name)
                for name in (
                    "validation_rmse",
                    "parameters",
                    "converged",
                    "unscored_rows",
                )
            },
        }
