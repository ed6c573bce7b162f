"""Test feature encoding against MLlib's feature transformers and on unseen values."""

import json
import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    format_string,
    lit,
    spark_partition_id,
)

from claimscope import policy
from claimscope.models.feature_table import to_dense_features
from claimscope.operators import joins
from claimscope.operators.features import (
    Encoding,
    calendar_features,
    with_derived_predictors,
    fit_features,
)
from claimscope.operators.layout import Layout
from claimscope.sources.tables import load, create_small_dataframe
from tests.support import collect_sorted_rows, get_slot_names

FEATURE_SCHEMA = "at int, brand string, region string, age double"


@pytest.fixture(scope="module")
def encoding(spark):
    """Fit an encoding on the brands 'b', '' and 'a', an all-null region and a numeric age."""
    train_df = create_small_dataframe(
        spark,
        [(0, brand, None, 1.0) for brand in ("a", "b", "", "b", None)],
        FEATURE_SCHEMA,
    )
    return fit_features(train_df, ["brand", "region"], ["age"])


def test_vectors_match_mllib_pipeline(spark, small_book):
    """Compare with MLlib, excluding empty-string categories because it cannot use them as slot names."""
    claims_df = calendar_features(
        load(spark, small_book, "claims").dropna(subset=["store_age_years"])
    )
    claims_df = claims_df.filter(
        ~array_contains(array_compact(array(*policy.CATEGORICAL_FEATURES)), "")
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in policy.CATEGORICAL_FEATURES]
        for suffix in ("index", "block")
    )
    stages = [
        StringIndexer(
            inputCols=list(policy.CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *policy.NUMERIC_FEATURES], outputCol="vector"
        ),
    ]
    comparison_df = fit_features(claims_df).vectors(
        Pipeline(stages=stages).fit(claims_df).transform(claims_df)
    )
    assert comparison_df.count() > 2000
    assert comparison_df.filter(
        ~vector_to_array("features").eqNullSafe(vector_to_array("vector"))
    ).isEmpty()


def test_null_or_unseen_categories_give_zeros_and_missing_numerics_give_null_vector(
    spark, encoding
):
    rows = [
        ("a", None, 3),
        ("", None, 0),
        ("A", None, -1),
        (None, "new", 0),
        ("b", None, None),
        ("b", None, math.nan),
    ]
    claims_df = create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], FEATURE_SCHEMA
    )
    encoded_df = encoding.indexed(to_dense_features(encoding.vectors(claims_df)))
    encoded_df = encoded_df.select(
        "at", "features", encoding.index("brand"), encoding.has_unseen()
    )
    assert [
        tuple(row)[1:] for row in sorted(encoded_df.collect(), key=lambda row: row.at)
    ] == [
        ([0.0, 0.0, 1.0, 3.0], 2, False),
        ([0.0, 1.0, 0.0, 0.0], 1, False),
        ([0.0, 0.0, 0.0, -1.0], 3, True),
        ([0.0, 0.0, 0.0, 0.0], 3, True),
        (None, 0, False),
        (None, 0, False),
    ]


def test_numeric_features_keep_full_precision_in_vectors_and_dense_arrays(
    spark, encoding
):
    ages = [5e-324, -1.7976931348623157e308, 0.1 + 0.2, 2e23, math.pi]
    vectors_df = encoding.vectors(
        create_small_dataframe(
            spark, [(i, None, None, age) for i, age in enumerate(ages)], FEATURE_SCHEMA
        )
    )
    for df in (vectors_df, to_dense_features(vectors_df)):
        assert [row.features[3] for row in df.orderBy("at").collect()] == ages


def test_encoding_round_trips_through_storage(spark, encoding, tmp_path):
    encoding.vocabulary.write.parquet(str(tmp_path / "vocabulary"))
    layout = Layout.from_json(json.loads(json.dumps(encoding.layout.to_json())))
    assert layout == encoding.layout
    loaded = Encoding.load(spark, layout, str(tmp_path / "vocabulary"))
    assert get_slot_names(loaded) == [
        ("brand", "b"),
        ("brand", ""),
        ("brand", "a"),
        ("age", None),
    ]


def test_high_cardinality_feature_produces_sparse_vectors(spark):
    claims_df = spark.range(20_000).select(
        format_string("b%05d", "id").alias("brand"), lit(7).alias("age")
    )
    vector = (
        fit_features(claims_df, ["brand"], ["age"])
        .vectors(claims_df.filter("brand = 'b12345'"))
        .first()
        .features
    )
    assert (vector.size, vector.indices.tolist(), vector.values.tolist()) == (
        20_001,
        [12_345, 20_000],
        [1.0, 7.0],
    )


def test_frequency_ties_sort_integers_numerically_and_strings_by_code_point(spark):
    stores_df = create_small_dataframe(
        spark,
        [(store, str(store)) for store in (10, 9, -5, 100, 100)],
        "store bigint, name string",
    )
    categories = [
        category
        for _, category in get_slot_names(
            fit_features(stores_df, ["store", "name"], [])
        )
    ]
    assert categories == ["100", "-5", "9", "10", "100", "-5", "10", "9"]


def test_vocabulary_too_large_to_broadcast_is_joined_without_skew(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    brand_sql = "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN format_string('b%05d', id) END AS brand"
    claims_df = spark.range(0, 9_000, numPartitions=64).selectExpr("id", brand_sql)
    encoding = fit_features(claims_df.filter("id < 8000"), ["brand"], [])
    indexed_df = encoding.indexed(claims_df).select(
        "id", encoding.index("brand"), spark_partition_id().alias("task")
    )
    rows = collect_sorted_rows(indexed_df)
    assert {row[:2] for row in rows} == {
        (i, 0 if i % 3 == 0 else i // 3 + 1 if i % 3 == 1 and i < 8_000 else 2_668)
        for i in range(9_000)
    }
    assert (
        len(rows) == 9_000
        and max(
            sum(row[2] == partition_id for row in rows) for partition_id in range(8)
        )
        < 2_500
    )


def test_layout_tracks_source_columns_of_derived_predictors(spark, small_book):
    claims_df = calendar_features(load(spark, small_book, "claims"))
    claims_df = with_derived_predictors(
        claims_df, {"size": "log1p(initial_reserve)"}, ["initial_reserve"]
    )
    layout = fit_features(claims_df, ["store_id", "day_of_week"], ["size"]).layout
    assert layout.inputs == {
        "incident_date": "date",
        "initial_reserve": "double",
        "store_id": "bigint",
    }
    assert list(layout.derived) == ["day_of_week", "size"]
