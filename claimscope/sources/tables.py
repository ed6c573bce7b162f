"""Reading and writing tables by path or catalog name."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimscope.sources.catalog import is_path, point_view, view_matches_sql
from claimscope.sources.schemas import SCHEMAS, require_columns
from claimscope.sources.stored import Warehouse


def resolve_table_location(source: str, name: str) -> str:
    """Return the location of the table ``name`` in ``source``, which is a directory or a catalog database."""
    source = str(source)
    return (
        f"{source.rstrip('/')}/{name}.parquet"
        if is_path(source)
        else f"{source}.{name}"
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet path or a catalog table."""
    return spark.read.parquet(location) if is_path(location) else spark.table(location)


def write_table(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    mode: str = "overwrite",
    path: str | None = None,
    buckets: int | None = None,
    key: str = "claim_id",
) -> DataFrame:
    """Save a catalog table in any installed format and return it. By default a rerun overwrites it.

    The table is managed unless ``path`` is given, in which case it is external.
    Tables with the same number of ``buckets`` can be joined on ``key`` without a shuffle.
    """
    spark = df.sparkSession
    writer = (
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        if buckets
        else df.write
    )
    options = {"path": path} if path else {}
    writer.saveAsTable(name, format=format, mode=mode, **options)
    return spark.table(name)


def publish_table(
    df: DataFrame, name: str, base_path: str, **options: Any
) -> DataFrame:
    """Write a table like ``write_table``, but atomically: readers see the old rows until the write completes.

    ``name`` is a view over ``<name>_a`` or ``<name>_b``. The inactive table is overwritten, then the view switches to it.
    """
    spark = df.sparkSession
    inactive_table = (
        f"{name}_b"
        if view_matches_sql(spark, name, f"SELECT * FROM {name}_a")
        else f"{name}_a"
    )
    write_table(df, inactive_table, path=f"{base_path}/{inactive_table}", **options)
    point_view(spark, name, f"SELECT * FROM {inactive_table}")
    return spark.table(name)


def read_source_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table without validation. In a directory, a job's stored table takes precedence over a Parquet file."""
    if (
        is_path(str(source))
        and (stored_table := Warehouse.at(spark, source).table(name)).exists()
    ):
        return stored_table.read()
    return read_table(spark, resolve_table_location(source, name))


def load(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Load an input table, validate it against its expected schema and select only those columns."""
    df = read_source_table(spark, source, name)
    require_columns(df, SCHEMAS[name], f"{name} in {source}")
    return df.select(*SCHEMAS[name])


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients. Uses Arrow to avoid a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
