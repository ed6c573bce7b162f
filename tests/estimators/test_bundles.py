"""Test category bundling for GBTs on 20,000 synthetic claim types: mostly singletons, a few rare and expensive."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from claimscope.models.cells import WEIGHT_COL, TrainingSet, aggregate_cells
from claimscope.models.registry import ModelRegistry, Run, utc_now
from claimscope.models.severity import fit_gbt
from claimscope.models.tree_table import predict_from_table, build_tree_table
from claimscope.operators.features import fit_features
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

CLAIM_TYPE_SQL = """CASE WHEN id < 10000 THEN concat('common ', id % 100) WHEN id < 10030 THEN concat('dear ', id % 3)
    WHEN id = 10030 THEN 'zz the rarest' ELSE concat('one-off ', id) END"""
COST_SQL = """1000 + 100 * age + pmod(hash(id, 1), 400) - 200 + CASE WHEN claim_type LIKE 'dear%' THEN 2000
    WHEN claim_type LIKE 'zz%' THEN 9000 WHEN claim_type IN ('common 1', 'common 99') THEN -700 ELSE 0 END"""


@pytest.fixture(scope="module")
def model(spark):
    claims = spark.range(30_000).selectExpr(
        "id", f"{CLAIM_TYPE_SQL} AS claim_type", "pmod(hash(id), 5) AS age"
    )
    cells = aggregate_cells(
        claims.withColumn("cost", expr(COST_SQL).cast("double")),
        ["claim_type", "age"],
        "cost",
    )
    return fit_gbt(
        TrainingSet.of(cells, fit_features(cells, ["claim_type"], ["age"], WEIGHT_COL)),
        max_iter=8,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    claim_types = [
        "common 1",
        "common 2",
        "common 99",
        "dear 0",
        "zz the rarest",
        "one-off 20000",
        "unseen",
        None,
    ]
    return create_small_dataframe(
        spark, [(name, 2) for name in claim_types], "claim_type string, age int"
    )


def test_bundling_caps_feature_count_and_preserves_rare_category_signal(
    model, profiles
):
    assert (
        model.encoding.layout.size > 20_000
        and model.regressor.booster.numFeatures == 64 + 1 + 1
    )
    predicted = dict(
        collect_sorted_rows(model.predict(profiles), "claim_type", "prediction")
    )
    expected = {
        "common 1": 500,
        "common 99": 500,
        "dear 0": 3_200,
        "zz the rarest": 10_200,
    }
    assert predicted == pytest.approx(
        dict.fromkeys(predicted, 1_200) | expected, rel=0.15
    )
    assert predicted["one-off 20000"] == predicted["unseen"] == predicted[None]


def test_tree_table_stores_bundles_as_category_lists(model, profiles):
    tree_df = materialize(build_tree_table(model))
    assert any(
        {"dear 0", "dear 1", "dear 2"} <= set(row.categories or ())
        for row in tree_df.collect()
    )
    table_predictions = predict_from_table(profiles, tree_df, ["claim_type"], ["age"])
    assert_same_rows(table_predictions.collect(), model.predict(profiles).collect())


def test_registration_and_export_preserve_bundles(model, profiles, warehouse):
    registry = ModelRegistry(warehouse)
    columns = ("claim_type", "prediction")
    version = registry.register("wide", model, Run.of("wide", utc_now(), model))
    expected = collect_sorted_rows(model.predict(profiles), *columns)
    assert (
        collect_sorted_rows(registry.load("wide", version).score(profiles), *columns)
        == expected
    )
    assert (
        collect_sorted_rows(
            PipelineModel.load(registry.export("wide", version)).transform(profiles),
            *columns,
        )
        == expected
    )
