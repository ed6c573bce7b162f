"""Test that the stored feature table is sparse, readable without this library, and consistent with its vocabulary."""

from pathlib import Path

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, get

from claimscope.functions.vectors import nonzero_entries
from claimscope.models.feature_table import FeatureTable
from claimscope.plans.features.tables import write_feature_table
from claimscope.sources.stored import StoredTable
from tests.support import collect_sorted_rows, get_slot_names


def make_claims_df(spark, num_rows: int, claim_type_sql: str):
    return spark.range(num_rows).selectExpr(
        "id AS claim_id",
        "'Grillvane' AS brand",
        "string(NULL) AS region",
        f"{claim_type_sql} AS claim_type",
        "int(id % 3) AS store_age_years",
        "date '2025-01-01' AS incident_date",
        "100D + 5 * (id % 3) AS total_claim_cost",
        "0 AS is_litigated",
    )


def test_high_cardinality_feature_is_stored_sparsely_without_collecting(
    spark, warehouse, collected
):
    stored_df = write_feature_table(
        make_claims_df(spark, 1_000_000, "format_string('t%07d', id)"), warehouse
    )
    assert sum(collected) < 20_000

    slots_df = stored_df.select("claim_id", *nonzero_entries("features"))
    has_expected_slots = (col("slot_count") == 1_000_004) & (
        get("slot_indices", 1) == col("claim_id") + 1
    )
    assert slots_df.filter(has_expected_slots).count() == 1_000_000
    files = Path(warehouse.folder("_tables/claim_vectors")).rglob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 30 * 1_000_000
    assert len(str(stored_df.schema["features"].metadata)) < 1_000


def test_stored_features_are_readable_as_mllib_vectors_and_sql_arrays(spark, warehouse):
    write_feature_table(
        make_claims_df(spark, 30, "if(id < 20, 'common', 'rare')"), warehouse
    )
    vectors_df = spark.table(f"{warehouse.database}.claim_vectors")
    assert LinearRegression(labelCol="total_claim_cost").fit(vectors_df).coefficients[
        3
    ] == pytest.approx(5, abs=1e-3)
    dense_df = spark.sql(
        f"SELECT features FROM {warehouse.database}.claim_features WHERE claim_id = 29"
    )
    assert dense_df.first().features == [1.0, 0.0, 1.0, 2.0, 0.0, 1.0]


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_interrupted_write_keeps_vectors_and_vocabulary_consistent(
    spark, warehouse, monkeypatch, writes_before_the_stop
):
    table = FeatureTable(warehouse)
    original_replace = StoredTable.replace
    written_tables = []
    write_feature_table(make_claims_df(spark, 3, "'old'"), warehouse)

    def replace_or_interrupt(stored_table, df):
        if "rejected" not in stored_table.name:
            if len(written_tables) == writes_before_the_stop:
                raise InterruptedError
            written_tables.append(stored_table.name)
        return original_replace(stored_table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", replace_or_interrupt)
        write_feature_table(make_claims_df(spark, 4, "'new'"), warehouse)
    expected = (3, "old") if writes_before_the_stop == 1 else (4, "new")
    assert (
        table.vectors.read().count(),
        get_slot_names(table.encoding())[1][1],
    ) == expected
    write_feature_table(make_claims_df(spark, 5, "'newest'"), warehouse)
    assert collect_sorted_rows(table.vocabulary.read(), "slot", "category") == [
        (0, "Grillvane"),
        (1, "newest"),
    ]
