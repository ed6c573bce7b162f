"""Pipeline stages that convert raw claims to feature vectors."""

from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasOutputCol,
    HasOutputCols,
    HasWeightCol,
)
from pyspark.sql import DataFrame, SparkSession

from claimscope import policy
from claimscope.estimators.base import FittedStage, ParamsOnlyStage, make_param
from claimscope.operators.features import Encoding, with_calendar_flags, fit_features
from claimscope.operators.layout import FEATURES, Layout


class _CalendarParams(HasInputCol, HasOutputCols):
    weekendDays = make_param(
        "weekendDays",
        "the days of the weekend, where 1 is Sunday",
        TypeConverters.toListInt,
    )
    winterMonths = make_param(
        "winterMonths", "the months of winter", TypeConverters.toListInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCol="incident_date", outputCols=["is_weekend", "is_winter"]
        )
        self._setDefault(
            weekendDays=policy.WEEKEND_DAYS, winterMonths=policy.WINTER_MONTHS
        )


class CalendarFlags(ParamsOnlyStage, Transformer, _CalendarParams):
    """Transformer that adds weekend and winter flags for a date column. Both are 0 for null dates."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        calendar_params = self.getOrDefault(self.weekendDays), self.getOrDefault(
            self.winterMonths
        )
        return with_calendar_flags(
            dataset, self.getInputCol(), *calendar_params, self.getOutputCols()
        )


class _EncoderParams(HasOutputCol, HasWeightCol):
    categoryCols = make_param(
        "categoryCols",
        "the columns that get a block of indicators",
        TypeConverters.toListString,
    )
    numberCols = make_param(
        "numberCols",
        "the columns that get one unscaled slot",
        TypeConverters.toListString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            categoryCols=policy.CATEGORICAL_FEATURES,
            numberCols=policy.NUMERIC_FEATURES,
            outputCol=FEATURES,
        )


class SlotEncoder(ParamsOnlyStage, Estimator, _EncoderParams):
    """Replacement for ``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler`` backed by a vocabulary table."""

    def _fit(self, dataset: DataFrame) -> "SlotEncoderModel":
        feature_cols = self.getOrDefault(self.categoryCols), self.getOrDefault(
            self.numberCols
        )
        weight_col = self.getWeightCol() if self.isDefined(self.weightCol) else None
        return self._copyValues(
            SlotEncoderModel(fit_features(dataset, *feature_cols, weight_col))
        )


class SlotEncoderModel(FittedStage, Model, _EncoderParams):
    """Model that adds a sparse feature vector using ``encoding``, or null if any numeric feature is not finite."""

    def __init__(self, encoding: Encoding):
        super().__init__()
        self.encoding = encoding

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoding.vectors(dataset, self.getOutputCol())

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.encoding.vocabulary.write.parquet(f"{path}/vocabulary")
        return self.encoding.layout.to_json()

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        return cls(Encoding.load(spark, Layout.from_json(state), f"{path}/vocabulary"))
