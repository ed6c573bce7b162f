"""Tests for reading tables by path or catalog name, schema validation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from claimscope.sources import scratch
from claimscope.sources.schemas import SchemaError
from claimscope.sources.tables import load, read_table, write_table
from tests.support import assert_same_rows


def test_loads_from_catalog_database_without_duplicates_after_rerun(
    spark, awkward_book
):
    spark.sql("CREATE DATABASE IF NOT EXISTS register")
    stores_df = load(spark, awkward_book, "stores")
    write_table(stores_df, "register.stores")
    write_table(stores_df, "register.stores")
    assert_same_rows(load(spark, "register", "stores").collect(), stores_df.collect())
    write_table(stores_df, "register.stores", mode="append")
    assert read_table(spark, "register.stores").count() == 2 * stores_df.count()


def test_schema_error_reports_all_mismatches(spark, awkward_book, tmp_path):
    stores_df = load(spark, awkward_book, "stores")
    invalid_df = stores_df.drop("region").withColumn(
        "store_id", stores_df.store_id.cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "stores.parquet"))
    with pytest.raises(
        SchemaError, match="store_id is string, not bigint; region is missing"
    ):
        load(spark, str(tmp_path), "stores")


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_uses_checkpoint_dir_and_removes_only_short_lived_files(spark):
    retained_files = get_input_files(scratch.materialize(spark.range(3)))
    with scratch.short_lived(spark):
        temp_files = get_input_files(scratch.materialize(spark.range(3)))
    assert all(
        path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
        for path in retained_files + temp_files
    )
    assert all(path.exists() for path in retained_files)
    assert temp_files and not any(path.exists() for path in temp_files)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(cluster_session)
