"""Tests for custom-feature, custom-model and model-audit jobs, checked against row-level reference calculations."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MaxAbsScaler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit

from claimscope import policy
from claimscope.estimators import BundledTrees, RidgeGLM, SlotEncoder
from claimscope.jobs import JOBS
from claimscope.models.cells import is_trainable
from claimscope.models.registry import ModelRegistry
from claimscope.plans.lifecycle import inputs
from claimscope.sources.schemas import SchemaError
from claimscope.sources.tables import load
from tests import brute_force
from tests.brute_force import costs, build_design_matrix, mae, rmse, slots, split
from tests.support import (
    assert_same_rows,
    predict_claims,
    read_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize("source", ["planted_book", "awkward_book"])
def test_store_level_model_encodes_each_store_and_matches_reference_fit(
    spark, request, source, warehouse
):
    source = request.getfixturevalue(source)
    claims = sorted(read_rows(source, "claims"), key=lambda claim: claim["claim_id"])
    train, _ = split(brute_force.filter_trainable(claims))
    slot_names = slots(train, [*brute_force.CATEGORICAL_FEATURES, "store_id"])
    beta = brute_force.fit_gamma_log(
        build_design_matrix(train, slot_names), costs(train), 50 / len(train)
    )
    scorable = [
        brute_force.add_calendar_flags(claim)
        for claim in claims
        if claim["store_age_years"] is not None
    ]
    features = build_design_matrix(scorable, slot_names)

    rows = sorted(JOBS["store_level_severity"](spark, source, warehouse.root).collect())
    assert [row[:4] for row in rows] == [
        (
            claim["claim_id"],
            len(slot_names),
            np.flatnonzero(vector).tolist(),
            vector[vector != 0].tolist(),
        )
        for claim, vector in zip(scorable, features)
    ]
    assert [row.prediction for row in rows] == pytest.approx(
        brute_force.predict_gamma(beta, features), rel=1e-7
    )
    stored = sorted(
        warehouse.table("store_level_coefficients")
        .read()
        .select("slot", "coefficient")
        .collect()
    )
    assert [row.coefficient for row in stored] == pytest.approx(beta, abs=1e-7)
    assert (
        warehouse.table("store_level_vocabulary").read().count() == len(slot_names) - 3
    )
    assert warehouse.table("store_level_fit").read().first().converged


def test_empty_training_set_yields_no_predictions(spark, empty_book):
    assert JOBS["store_level_severity"](spark, empty_book).isEmpty()


def test_default_candidate_metrics_match_reference_fits(
    spark, planted_book, warehouse, usable
):
    train, test = split(usable)
    x_train = build_design_matrix(train, slots(train))
    x_test = build_design_matrix(test, slots(train))
    y_test = costs(test)
    inverse_beta = brute_force.fit_gamma_inverse(x_train, costs(train), 0.3)
    records = JOBS["run_model_experiment"](
        spark, planted_book, warehouse.root
    ).collect()
    registry = ModelRegistry(warehouse)
    predicted = {
        ("gamma_log", "log"): brute_force.predict_gamma(
            brute_force.fit_gamma_log(x_train, costs(train), 0.3), x_test
        ),
        ("gamma_inverse", "inverse"): 1 / (inverse_beta[0] + x_test @ inverse_beta[1:]),
        ("gbt", None): predict_claims(spark, registry.load("gbt", 1).model, test),
    }
    expected = [
        (*name, len(train), len(test), 0, rmse(y_test, pred), mae(y_test, pred))
        for name, pred in predicted.items()
    ]
    assert_same_rows(records, expected, tolerance=1e-6)
    assert collect_sorted_rows(
        registry.runs(),
        "run_name",
        "converged",
        "parameters.regParam",
        "parameters.maxDepth",
    ) == [
        ("gamma_inverse", True, "0.3", None),
        ("gamma_log", True, "0.3", None),
        ("gbt", None, None, "5"),
    ]


def test_accepts_spark_ml_estimators_and_pipelines_as_candidates(
    spark, planted_book, warehouse, usable
):
    stages = [
        MaxAbsScaler(inputCol="features", outputCol="scaled"),
        LinearRegression(featuresCol="scaled", regParam=2),
    ]
    candidates = {
        "tree": {"model": "DecisionTreeRegressor", "maxDepth": 4},
        "scaled": Pipeline(stages=stages),
    }
    records = JOBS["run_model_experiment"](
        spark, planted_book, warehouse.root, candidates
    ).collect()
    registry, (_, test) = ModelRegistry(warehouse), split(usable)
    for record in records:
        predicted = predict_claims(
            spark, registry.load(record.candidate, 1).model, test
        )
        assert (
            record.rmse == pytest.approx(rmse(costs(test), predicted))
            and record.rmse < 0.6 * costs(test).std()
        )
    logged = {run.run_name: run.parameters for run in registry.runs().collect()}
    assert (
        logged["tree"]["maxDepth"],
        logged["scaled"]["LinearRegressionModel.regParam"],
    ) == ("4", "2.0")


def test_model_with_extra_feature_registers_reloads_and_enforces_signature(
    spark, planted_book, warehouse, usable
):
    bare, enriched = sorted(
        JOBS["register_with_inferred_signature"](
            spark, planted_book, warehouse.root
        ).collect()
    )
    string_inputs = [
        f"{name}:string" for name in ("brand", "claim_type", "fryer_model", "region")
    ]
    signature = sorted([*string_inputs, "incident_date:date", "store_age_years:int"]), [
        "prediction:double"
    ]
    train, _ = split(usable)
    scorable_ids = {
        row["notice_id"]
        for row in read_rows(planted_book, "claim_notices")
        if row["store_age_years"] is not None
    }
    assert tuple(bare) == (
        "bare",
        len(train),
        *signature,
        ["fryer_model:missing"],
        0,
        None,
    )
    assert tuple(enriched)[:-1] == (
        "enriched",
        len(train),
        *signature,
        [],
        len(scorable_ids),
    )
    assert enriched.mean_prediction == pytest.approx(costs(train).mean(), rel=0.15)
    assert (
        warehouse.table("enriched_predictions").exists()
        and not warehouse.table("bare_predictions").exists()
    )

    notices = inputs.build_scoring_inputs(spark, planted_book, inputs.EQUIPMENT_INPUTS)[
        "enriched"
    ]
    with pytest.raises(SchemaError, match="fryer_model is int, not string"):
        ModelRegistry(warehouse).load(inputs.EQUIPMENT_MODEL, 1).score(
            notices.withColumn("fryer_model", lit(1))
        )


def test_infers_signature_from_selected_columns(spark, planted_book, warehouse):
    input_cols = ["initial_reserve", "store_id"]
    bare, _ = sorted(
        JOBS["register_with_inferred_signature"](
            spark, planted_book, warehouse.root, input_cols
        ).collect()
    )
    notices = read_rows(planted_book, "claim_notices")
    scorable_ids = {
        row["notice_id"]
        for row in notices
        if brute_force.is_finite(row["initial_reserve"])
    }
    assert (bare.signature_inputs, bare.scored_rows) == (
        ["initial_reserve:double", "store_id:bigint"],
        len(scorable_ids),
    )


def test_supports_arbitrary_input_column_names(
    spark, planted_book, warehouse, tmp_path
):
    aliases = {
        "claim_type": "type.of `claim`",
        "incident_date": "día 1",
        "store_age_years": "claims",
        "brand": "subset",
    }
    aliased_cols = {alias: col(original) for original, alias in aliases.items()}
    source = str(tmp_path)
    claims = (
        load(spark, planted_book, "claims")
        .filter(is_trainable())
        .withColumns(aliased_cols)
    )
    claims.write.parquet(f"{source}/claims.parquet")
    load(spark, planted_book, "stores").write.parquet(f"{source}/stores.parquet")
    registered = inputs.train_and_register_model(
        source, warehouse, list(aliases.values()), "renamed"
    )
    assert registered.signature.inputs == dict(
        zip(aliases.values(), ["string", "date", "int", "string"])
    )
    assert registered.signature.faults(claims.withColumn("día 1", lit(1))) == {
        "día 1": "wrong_type"
    }

    exported = PipelineModel.load(ModelRegistry(warehouse).export("renamed", 1))
    scored = exported.transform(registered.model.score(claims, "own"))
    actual, native_pred, exported_pred = np.array(
        scored.select(policy.COST_COLUMN, "own", "prediction").collect()
    ).T
    assert (
        native_pred == pytest.approx(exported_pred)
        and rmse(actual, native_pred) < 0.7 * actual.std()
    )


@pytest.mark.parametrize(
    "regressor", [RidgeGLM(), BundledTrees(maxIter=2, ownInputs=1)], ids=["glm", "gbt"]
)
def test_feature_names_do_not_affect_pipeline_predictions(
    spark, planted_book, regressor
):
    def fit_and_predict(category_col, numeric_col):
        claims = (
            load(spark, planted_book, "claims")
            .filter(is_trainable())
            .withColumn("label", col(policy.COST_COLUMN))
        )
        claims = claims.withColumnsRenamed(
            {"claim_type": category_col, "store_age_years": numeric_col}
        )
        model = Pipeline(
            stages=[
                SlotEncoder(categoryCols=[category_col], numberCols=[numeric_col]),
                regressor,
            ]
        ).fit(claims)
        return collect_sorted_rows(model.transform(claims), "claim_id", "prediction")

    assert_same_rows(
        fit_and_predict("type.of `claim`", "age (years)"),
        fit_and_predict("category", "slot"),
    )


@pytest.mark.parametrize(
    ("categories", "numbers"), [([], ["is_litigated"]), (["is_litigated"], [])]
)
def test_single_binary_feature_predicts_group_means(
    spark, planted_book, categories, numbers
):
    claims = load(spark, planted_book, "claims").filter(
        is_trainable() & col("is_litigated").isin(0, 1)
    )
    means = dict(claims.groupBy("is_litigated").avg(policy.COST_COLUMN).collect())
    encoded = (
        SlotEncoder(categoryCols=categories, numberCols=numbers)
        .fit(claims)
        .transform(claims)
    )
    for regressor in RidgeGLM(regParam=0.0), BundledTrees(maxIter=1):
        predicted = (
            regressor.setParams(labelCol=policy.COST_COLUMN)
            .fit(encoded)
            .transform(encoded)
        )
        assert dict(
            predicted.select("is_litigated", "prediction").distinct().collect()
        ) == pytest.approx(means)


@pytest.mark.parametrize(
    ("name", "reason"),
    [
        (policy.COST_COLUMN, "the label"),
        ("colour", "missing"),
        ("prediction", "output"),
    ],
)
def test_rejects_label_output_and_missing_columns_as_inputs(
    spark, planted_book, name, reason
):
    with pytest.raises(SchemaError, match=reason):
        inputs.prepare_predictors(
            load(spark, planted_book, "claims").withColumn("prediction", lit(1.0)),
            [name],
        )


def test_published_tree_nodes_match_claim_counts_and_residuals(spark, book):
    nodes = {row[:2]: row for row in JOBS["publish_gbt_trees"](spark, book).collect()}
    train, test = split(brute_force.filter_trainable(read_rows(book, "claims")))
    columns = {
        name: np.array([claim[name] for claim in train + test])
        for name in policy.PREDICTORS
    }
    residuals = costs(train + test)
    is_train = np.arange(len(train + test)) < len(train)
    node_masks = defaultdict(lambda: np.ones(len(residuals), bool))
    for (tree, node_id), node in sorted(nodes.items()):
        mask = node_masks[tree, node_id]
        assert node.train_rows == (mask & is_train).sum() > 0 and node_id < 64
        assert (
            ((tree, 2 * node_id) in nodes)
            == ((tree, 2 * node_id + 1) in nodes)
            == (node.feature is not None)
        )
        assert [node.categories, node.threshold, node.leaf_value].count(None) == 2
        if node.feature is None:
            mean = residuals[mask & is_train].mean()
            assert node.leaf_value == pytest.approx(
                mean if tree == 1 else 0.2 * mean, abs=1e-6
            )
            residuals[mask] -= node.leaf_value
            continue
        values = columns[node.feature]
        is_right = (
            np.isin(values, np.array(node.categories, object))
            if node.categories
            else values > node.threshold
        )
        node_masks[tree, 2 * node_id], node_masks[tree, 2 * node_id + 1] = (
            mask & ~is_right,
            mask & is_right,
        )
    assert {tree for tree, _ in nodes} == set(range(1, 21))
    assert rmse(residuals[~is_train], 0.0) < 0.75 * rmse(
        costs(test), costs(train).mean()
    )
