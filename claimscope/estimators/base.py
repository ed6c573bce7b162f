"""Shared support for ML stages: keyword params, training data aggregation, and model persistence."""

import time
from abc import abstractmethod
from collections.abc import Callable
from typing import Any, Self

from pyspark.ml import PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasWeightCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from claimscope.functions.numeric import is_finite, weighted_mean
from claimscope.operators.layout import FEATURES
from claimscope.sources import files
from claimscope.sources.scratch import materialize

# Claim count and mean label of each cell (a group of claims with the same feature vector).
WEIGHT_COL = "claims"
LABEL_COL = "mean_label"


def make_param(name: str, doc: str, type_converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


def get_stage_params(stage: Params) -> dict[str, str]:
    """Return the params of a stage, or of all stages in a fitted pipeline, as strings. Omits ``*Col`` params."""
    if isinstance(stage, PipelineModel):
        child_params = (
            (type(child).__name__, get_stage_params(child)) for child in stage.stages
        )
        return {
            f"{kind}.{name}": value
            for kind, params in child_params
            for name, value in params.items()
        }
    params = {
        param.name: str(value) for param, value in stage.extractParamMap().items()
    }
    return {name: params[name] for name in sorted(params) if not name.endswith("Col")}


class ParamsOnlyStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages with no state other than their params."""

    def __init__(self, **params: Any):
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)


class FittedStage(Params, MLReadable, MLWritable):
    """Base class for stages with fitted tables, saved in Spark ML's format for use in a ``PipelineModel``."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    @abstractmethod
    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write the fitted tables under ``path`` and return any other state that ``load_state`` needs."""

    @classmethod
    @abstractmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Load a stage written by ``save_state``, without restoring its params."""


class RegressorParams(HasFeaturesCol, HasLabelCol, HasWeightCol, HasPredictionCol):
    def cells_of(self, dataset: DataFrame, label_condition: str = "true") -> DataFrame:
        """Aggregate to one weighted row (cell) per distinct feature vector, which leaves these models' fit unchanged.

        Rows without a vector or a positive weight are dropped. A label that is not finite or fails the SQL predicate
        ``label_condition`` makes its cell's mean label NaN, so averaging cannot mask invalid labels.
        """
        weight = col(self.getWeightCol()) if self.isDefined(self.weightCol) else lit(1)
        label = col(self.getLabelCol()).cast("double").alias("label")
        df = dataset.select(
            col(self.getFeaturesCol()).alias(FEATURES), label, weight.alias(WEIGHT_COL)
        )
        label_or_nan = when(
            is_finite("label") & expr(label_condition), col("label")
        ).otherwise(float("nan"))
        cells = df.filter(col(WEIGHT_COL) > 0).groupBy(FEATURES)
        cells = cells.agg(
            weighted_mean(label_or_nan, WEIGHT_COL).alias(LABEL_COL),
            F.sum(WEIGHT_COL).alias(WEIGHT_COL),
        )
        return materialize(cells).filter(isnotnull(FEATURES))


class _Writer(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage, spark = self._stage, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {
                param.name: value for param, value in stage.extractParamMap().items()
            },
            "facts": stage.save_state(spark, path),
        }
        files.write_json(spark, f"{path}/metadata/part-00000", metadata, indent=None)


class _Reader(MLReader):
    def __init__(self, kind: type[FittedStage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> FittedStage:
        metadata = files.read_json(self.sparkSession, f"{path}/metadata/part-00000")
        stage = self._kind.load_state(self.sparkSession, path, metadata["facts"])
        return stage._resetUid(metadata["uid"])._set(**metadata["paramMap"])
