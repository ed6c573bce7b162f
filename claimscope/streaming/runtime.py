"""Helpers for reading streaming sources and writing to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from claimscope.sources import files, scratch
from claimscope.sources.catalog import is_path
from claimscope.sources.schemas import SCHEMAS, to_ddl, require_columns
from claimscope.sources.stored import StoredTable, Warehouse
from claimscope.sources.tables import resolve_table_location

# State grows with the input, so keep it on disk and checkpoint only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These streams pass only numbers and a brand to Python, so Spark's row limit per Arrow batch is sufficient.
# With any byte limit other than this maximum, Spark recomputes the size of the whole batch after each row.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Set ``every`` (e.g. '1 minute') to keep running after the available data is processed."""

    every: str | None = None
    files_per_batch: int | None = None


def read_stream(
    spark: SparkSession, source: str, table_name: str, trigger: Pace
) -> DataFrame:
    """Read an input table as a stream of incoming files, using its declared schema."""
    location = resolve_table_location(source, table_name)
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    if not is_path(location):
        stream = reader.table(location)
        require_columns(stream, SCHEMAS[table_name], location)
        return stream.select(*SCHEMAS[table_name])
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so pass a single file as a glob that matches it.
        parent_dir, _, file_name = location.rpartition("/")
        location = f"{parent_dir}/{{{file_name}}}"
    return reader.schema(to_ddl(SCHEMAS[table_name])).parquet(location)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, no matter how late a duplicate arrives. Only the keys are kept in state."""
    return stream.dropDuplicates([key])


def run_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, batch_number)`` for each micro-batch. A restart may replay the last batch.

    Batch numbers start at 1 and are meant to be passed to stored tables, which ignore replayed batches. Each batch
    is first materialized in the shared scratch directory, so streaming state is updated once however often the rows
    are reused. Joins also see a regular table of known size, which lets adaptive query execution split skewed keys.
    A batch's scratch files are all deleted when it finishes.
    """
    spark = warehouse.spark

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.short_lived(spark):
            process_batch(scratch.materialize(batch_df, reader=spark), batch_id + 1)

    run(
        stream.writeStream.outputMode(output_mode).foreachBatch(stage_and_process),
        warehouse,
        stream_name,
        trigger,
    )


def update_totals_idempotently(
    table: StoredTable, batch_number: int, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``update_fn`` to the running totals, unless their ``batch`` column shows this batch was already applied."""
    totals = table.read()
    if totals.filter(col("batch") >= batch_number).isEmpty():
        totals = table.replace(
            update_fn(totals.drop("batch")).withColumn(
                "batch", lit(batch_number).cast("bigint")
            )
        )
    return totals.drop("batch")


def run(
    writer: DataStreamWriter, warehouse: Warehouse, stream_name: str, trigger: Pace
) -> None:
    """Run a streaming query with the given trigger, checkpointing in the warehouse alongside its output tables."""
    writer = writer.option(
        "checkpointLocation", warehouse.folder(f"_streams/{stream_name}")
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(
        warehouse.spark, STATE_STORE_SETTINGS | ARROW_SETTINGS
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query started in this context copies them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
