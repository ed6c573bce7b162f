"""Tests that stored tables stay consistent across reruns, batch replays and interrupted writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from claimscope.sources import catalog, stored
from claimscope.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("claims")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, "key int, value string")


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_create_initializes_empty_table_and_preserves_existing_rows(table, rows):
    assert table.create("key int, value string").read().collect() == []
    table.append(rows((1, "a")))
    assert collect_sorted_rows(table.create("key int, value string").read()) == [
        (1, "a")
    ]


def test_replace_accepts_dataframe_derived_from_same_table(table, rows):
    before_df = table.replace(rows((1, "a")))
    after_df = table.replace(before_df.withColumn("value", upper("value")))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(1, "a")],
        [(1, "A")],
    )


def test_reruns_do_not_duplicate_rows_or_accumulate_files(spark, table, rows, tmp_path):
    for value in "abcde":
        table.replace(rows((1, "old")).coalesce(1))
        table.upsert(rows((1, value)).coalesce(1), ["key"])
        assert collect_sorted_rows(spark.table(table.name)) == [(1, value)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 4


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_preserves_existing_data(spark, table, rows, write):
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        getattr(table, write)(
            rows((2, "b")).withColumn("value", raise_error("value").cast("string"))
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [(1, "a")]
    )
    assert collect_sorted_rows(table.replace(rows((3, "c")))) == [(3, "c")]


def test_missing_or_stale_view_is_repaired(spark, table, rows, monkeypatch):
    table.replace(rows((1, "a")))
    original_point_view = catalog.point_view

    def fail_before_view_switch(session, name, statement):
        if "/b`" in statement:
            raise InterruptedError
        original_point_view(session, name, statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "point_view", fail_before_view_switch)
        table.replace(rows((2, "b")))
    assert collect_sorted_rows(spark.table(table.name)) == [(1, "a")]
    with pytest.raises(PySparkException):
        table.replace(
            rows((3, "c")).withColumn("value", raise_error("value").cast("string"))
        )
    assert collect_sorted_rows(spark.table(table.name)) == [(2, "b")]
    spark.sql(f"DROP VIEW {table.name}")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [(2, "b")]
    )


def test_warehouse_supports_custom_database(spark, rows):
    stored.Warehouse.at(spark, "chosen").table("claims").append(
        rows((1, "a")), partition_by=["value"]
    )
    assert collect_sorted_rows(spark.sql("SELECT key, value FROM chosen.claims")) == [
        (1, "a")
    ]


def test_empty_upsert_is_noop(spark, table, rows):
    table.replace(rows((1, "a")))
    original_ddl = spark.sql(f"SHOW CREATE TABLE {table.name}").collect()
    table.upsert(rows(), ["key"])
    assert spark.sql(f"SHOW CREATE TABLE {table.name}").collect() == original_ddl


def test_batch_replay_is_idempotent(table, rows):
    for batch_id, key in [(1, 1), (1, 1), (2, 2), (1, 1), (2, 2)]:
        table.append(rows((key, "a")), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "a")]


def compact(table):
    table.replace(table.read(with_deleted=True))


@pytest.mark.parametrize(
    "between", [lambda table: None, compact], ids=["as_written", "compacted"]
)
def test_upsert_keeps_latest_row_per_key_with_or_without_compaction(
    table, rows, between
):
    table.replace(rows((1, "kept"), (2, "old"), (None, "old")))
    table.upsert(rows((2, "second"), (3, "new")), ["key"])
    between(table)
    table.upsert(rows((2, "first"), (None, None)), ["key"])
    table.upsert(rows(), ["key"])
    table.spark.sql(f"DROP VIEW {table.name}")
    assert dict(table.read().collect()) == {1: "kept", 2: "first", 3: "new", None: None}
    assert table.read().count() == 4
    assert collect_sorted_rows(table.spark.table(table.name)) == collect_sorted_rows(
        table.read()
    )


@pytest.mark.parametrize(
    "between", [lambda table: None, compact], ids=["as_written", "compacted"]
)
def test_soft_deleted_rows_are_hidden_but_retained(table, rows, between):
    table.replace(
        rows((1, "kept"), (2, "old"), (3, "old")).withColumn(
            "is_deleted", lit(None).cast("boolean")
        )
    )
    table.upsert(
        rows((2, None), (3, None)).withColumn("is_deleted", lit(True)), ["key"]
    )
    between(table)
    table.upsert(rows((3, "back")).withColumn("is_deleted", lit(False)), ["key"])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.spark.table(table.name))
        == [(1, "kept"), (3, "back")]
    )
    assert collect_sorted_rows(table.read(with_deleted=True), "key", "is_deleted") == [
        (1, None),
        (2, True),
        (3, False),
    ]


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(table, rows):
    table.create("key int, value string").append(rows((1, "a")), 1)
    writer_without_success_marker = rows((2, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_success_marker.parquet(f"{table.path}/a/_since/batches/batch=2")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(rows((2, "whole")), 2)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "whole")]


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(ValueError, match="replace it"):
        table.append(rows((2, "b")).drop("value"))
