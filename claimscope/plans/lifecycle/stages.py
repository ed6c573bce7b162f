"""Resumable end-to-end pipeline from raw incidents to a registered model."""

import logging
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimscope import policy
from claimscope.models.feature_table import FeatureTable
from claimscope.models.holdout import Holdout
from claimscope.models.registry import ModelRegistry, Run, utc_now
from claimscope.models.severity import FittedModel, fit_gbt
from claimscope.plans.features.tables import write_feature_table
from claimscope.plans.intake.incidents import write_claims_table
from claimscope.plans.training.bakeoff import run_bakeoff
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "run_label string, stage_no int, stage string, rows_in bigint, rows_out bigint, rmse double"


def run_all_stages(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    run_label: str = "initial",
) -> DataFrame:
    """Build claims and features from incidents, run the model bake-off, and register the GBT model.

    Each stage reads only the persisted output of earlier stages and is recorded in ``stage_progress`` on
    completion. Rerunning with the same ``run_label`` resumes from the first incomplete stage and never registers
    a duplicate version. Use a new label, such as the date, to start over on new incidents. Returns the input and
    output row counts of each stage, and the test RMSE of the last two.
    """
    warehouse = Warehouse.at(spark, output_dir)
    progress = warehouse.table("stage_progress").create(_PROGRESS_SCHEMA)
    is_current_run = col("run_label") == run_label
    completed_stages = {
        row.stage for row in progress.read().filter(is_current_run).collect()
    }

    pipeline = _ResumablePipeline(source, warehouse, run_label)
    stages = {
        "claims": pipeline.claims,
        "features": pipeline.features,
        "bakeoff": pipeline.bakeoff,
        "register": pipeline.register,
    }
    for stage_no, (stage, run_stage) in enumerate(stages.items(), 1):
        if stage not in completed_stages:
            log.info("Starting stage %d, %s", stage_no, stage)
            progress.append(
                create_small_dataframe(
                    spark,
                    [(run_label, stage_no, stage, *run_stage())],
                    _PROGRESS_SCHEMA,
                )
            )
    return progress.read().filter(is_current_run).drop("run_label").orderBy("stage_no")


class _StageResult(NamedTuple):
    rows_in: int
    rows_out: int
    rmse: float | None = None


class _ResumablePipeline:
    """The four pipeline stages. Each is idempotent, so it can be rerun after an interruption at any point."""

    def __init__(self, source: str, warehouse: Warehouse, run_label: str):
        self._source = source
        self._warehouse = warehouse
        self._features = FeatureTable(warehouse)
        self._run_key = f"stages:{run_label}"
        self._started_at = utc_now()
        self._models: dict[str, FittedModel] = {}

    def claims(self) -> _StageResult:
        accepted_count = write_claims_table(self._source, self._warehouse).count()
        return _StageResult(
            accepted_count + self._warehouse.table("rejected_incidents").read().count(),
            accepted_count,
        )

    def features(self) -> _StageResult:
        claims = self._warehouse.table("claims").read()
        return _StageResult(
            claims.count(), write_feature_table(claims, self._warehouse).count()
        )

    def bakeoff(self) -> _StageResult:
        self._models = self._holdout.fit_standard_models()
        lift = run_bakeoff(
            self._holdout, self._models, self._feature_rows, self._warehouse
        ).collect()
        return _StageResult(
            self._feature_rows, len(lift), lift[0][f"{lift[0].winner}_rmse"]
        )

    def register(self) -> _StageResult:
        """Register the GBT model from the bake-off, refitting it only after a restart."""
        registry = ModelRegistry(self._warehouse)
        name = policy.PRODUCTION_MODEL
        version = registry.version_for(name, self._run_key)
        if version is None:
            model = self._models.get("gbt") or fit_gbt(self._holdout.training)
            run = Run.of(
                policy.PRODUCTION_RUN,
                self._started_at,
                model,
                *self._holdout.test_errors(model),
            )
            version = registry.register(name, model, run, run_key=self._run_key)
        records = registry.run_of(name, version).collect()
        return _StageResult(self._feature_rows, len(records), records[0].metrics.rmse)

    @cached_property
    def _feature_rows(self) -> int:
        return self._features.vectors.read().count()

    @cached_property
    def _holdout(self) -> Holdout:
        return Holdout.of_features(
            self._features.vectors.read(), self._features.encoding()
        )
