"""Feature encoding and both cost models as ``pyspark.ml`` stages that support pipelines, tuning and persistence."""

from claimscope.estimators.features import CalendarFlags, SlotEncoder, SlotEncoderModel
from claimscope.estimators.glm import RidgeGLM, RidgeGLMModel
from claimscope.estimators.trees import BundledTrees, BundledTreesModel

__all__ = [
    "BundledTrees",
    "BundledTreesModel",
    "CalendarFlags",
    "RidgeGLM",
    "RidgeGLMModel",
    "SlotEncoder",
    "SlotEncoderModel",
]
