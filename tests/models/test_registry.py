"""Test that registered models round-trip unchanged and that registration is atomic."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from claimscope.models import registry as registry_module
from claimscope.models.registry import ModelRegistry, Run, utc_now
from claimscope.sources.schemas import SchemaError
from claimscope.sources.tables import load
from tests.support import predict_claims, read_rows, collect_sorted_rows


@pytest.fixture
def registry(warehouse):
    return ModelRegistry(warehouse)


def register(registry, name, model, **options):
    return registry.register(name, model, Run.of("trial", utc_now(), model), **options)


@pytest.mark.parametrize("kind", ["glm", "gbt"])
def test_reloaded_model_gives_identical_predictions_on_raw_notices(
    spark, registry, models, planted_book, kind
):
    notices = read_rows(planted_book, "claim_notices")
    loaded = registry.load(
        "cost", register(registry, "cost", models[kind], settings={"cutoff": 1.5})
    )
    np.testing.assert_array_equal(
        predict_claims(spark, loaded.model, notices),
        predict_claims(spark, models[kind], notices),
    )
    assert loaded.settings == {"cutoff": 1.5}
    assert loaded.signature.outputs == {"prediction": "double"}
    with pytest.raises(SchemaError, match="incident_date is missing"):
        loaded.score(load(spark, planted_book, "claim_notices").drop("incident_date"))


@pytest.mark.parametrize("kind", ["glm", "gbt"])
def test_exported_model_scores_raw_notices_as_native_spark_pipeline(
    spark, registry, models, planted_book, kind
):
    export_path = registry.export("cost", register(registry, "cost", models[kind]))
    assert registry.export("cost", 1) == export_path
    pipeline = PipelineModel.load(export_path)
    notices_df = load(spark, planted_book, "claim_notices")
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
    )
    columns = "notice_id", "prediction"
    assert collect_sorted_rows(
        pipeline.transform(notices_df), *columns
    ) == collect_sorted_rows(models[kind].score(notices_df), *columns)


def test_versions_increment_per_name_and_only_promotion_changes_champion(
    registry, models
):
    assert [register(registry, name, models["glm"]) for name in ("a", "b", "a")] == [
        1,
        1,
        2,
    ]
    assert collect_sorted_rows(
        registry.runs(), "run_id", "model_name", "model_version"
    ) == [(1, "a", 1), (2, "b", 1), (3, "a", 2)]
    with pytest.raises(LookupError, match="promoted"):
        registry.load("a")
    registry.promote("a", 2)
    registry.promote("a", 1)
    with pytest.raises(LookupError, match="no version 3"):
        registry.promote("a", 3)
    assert (registry.champion("a"), registry.champion("b")) == (1, None)


def test_interruption_after_saving_model_registers_nothing(
    registry, models, monkeypatch
):
    save_model = registry_module.save_model

    def save_and_interrupt(*args):
        save_model(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(registry_module, "save_model", save_and_interrupt)
        register(registry, "cost", models["glm"])
    assert registry.runs().isEmpty()
    assert register(registry, "cost", models["glm"]) == 1
