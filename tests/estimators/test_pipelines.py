"""Test the custom stages with Spark ML pipelines, tuning and persistence."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import col, count, lit, when

from claimscope import policy
from claimscope.estimators import BundledTrees, CalendarFlags, RidgeGLM, SlotEncoder
from claimscope.models.cells import is_trainable
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import load
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def claims(spark, planted_book):
    return load(spark, planted_book, "claims").filter(is_trainable())


@pytest.fixture(scope="module")
def encoded(claims):
    encoder = Pipeline(stages=[CalendarFlags(), SlotEncoder()]).fit(claims)
    return materialize(
        encoder.transform(claims).select(
            "claim_id", "features", col(policy.COST_COLUMN).alias("label")
        )
    )


@pytest.mark.parametrize("kind", ["glm", "gbt"])
def test_pipeline_save_load_round_trip_before_and_after_fit(
    spark, claims, planted_book, tmp_path, kind
):
    regressor = (
        RidgeGLM(link="inverse")
        if kind == "glm"
        else BundledTrees(maxIter=2, ownInputs=2)
    )
    stages = [
        CalendarFlags(winterMonths=[1]),
        SlotEncoder(),
        regressor.setParams(labelCol=policy.COST_COLUMN),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "unfitted"))
    fitted = Pipeline.load(str(tmp_path / "unfitted")).fit(claims)
    fitted.save(str(tmp_path / "fitted"))
    notices = load(spark, planted_book, "claim_notices")
    columns = ("notice_id", "store_age_years", "prediction")
    scored = PipelineModel.load(str(tmp_path / "fitted")).transform(notices)
    assert collect_sorted_rows(scored, *columns) == collect_sorted_rows(
        fitted.transform(notices), *columns
    )
    assert scored.columns == [
        *notices.columns,
        "is_weekend",
        "is_winter",
        "features",
        "prediction",
    ]
    assert scored.filter("isnull(prediction) != isnull(store_age_years)").isEmpty()
    assert scored.filter("is_winter = 1 AND month(incident_date) > 1").isEmpty()


def test_train_validation_split_tunes_reg_param(encoded):
    glm = RidgeGLM()
    grid = ParamGridBuilder().addGrid(glm.regParam, [10.0, 0.001]).build()
    tuner = TrainValidationSplit(
        estimator=glm, estimatorParamMaps=grid, evaluator=RegressionEvaluator(), seed=1
    )
    assert tuner.fit(encoded).bestModel.getRegParam() == 0.001
    assert glm.getRegParam() == policy.GLM_PENALTY


def test_unregularized_fit_matches_spark_glm_on_assembled_vectors(claims):
    train_df = claims.selectExpr(
        "*",
        "int(claim_type <=> 'Fall on Ice') AS ice",
        f"{policy.COST_COLUMN} / 1e4 AS label",
    )
    train_df = materialize(
        VectorAssembler(
            inputCols=["store_age_years", "ice"], outputCol="features"
        ).transform(train_df)
    )
    model = RidgeGLM(regParam=0.0).fit(train_df)
    reference = GeneralizedLinearRegression(
        family="gamma", link="log", tol=1e-10, maxIter=50
    ).fit(train_df)
    assert [model.intercept, *model.slopes] == pytest.approx(
        [reference.intercept, *reference.coefficients], rel=1e-6
    )


def test_inverse_link_matches_reference_and_nulls_negative_predictions(
    encoded, claims, usable
):
    model = RidgeGLM(link="inverse").fit(encoded)
    features = brute_force.build_design_matrix(usable, brute_force.slots(usable))
    beta = brute_force.fit_gamma_inverse(features, brute_force.costs(usable), 0.3)
    predicted = dict(
        collect_sorted_rows(model.transform(encoded), "claim_id", "prediction")
    )
    assert model.solution.converged
    assert [predicted[claim["claim_id"]] for claim in usable] == pytest.approx(
        1 / (beta[0] + features @ beta[1:])
    )

    extreme_age_df = claims.withColumn("store_age_years", lit(int(-1 / beta[-3])))
    extreme_age_df = (
        Pipeline(stages=[CalendarFlags(), SlotEncoder()])
        .fit(claims)
        .transform(extreme_age_df)
    )
    assert model.transform(extreme_age_df).agg(count("prediction")).first()[0] == 0


def test_fit_reports_non_convergence_at_max_iter(encoded):
    solution = RidgeGLM(maxIter=1).fit(encoded).solution
    assert (solution.converged, solution.steps) == (False, 1)


@pytest.mark.parametrize(
    ("estimator", "label"), [(RidgeGLM, -1.0), (RidgeGLM, None), (BundledTrees, np.inf)]
)
def test_single_invalid_label_is_not_masked_by_aggregation(
    encoded, usable, estimator, label
):
    corrupted_label = when(
        col("claim_id") == usable[0]["claim_id"], lit(label)
    ).otherwise(col("label"))
    with pytest.raises(ValueError, match="finite"):
        estimator().fit(encoded.withColumn("label", corrupted_label).union(encoded))
