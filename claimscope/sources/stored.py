"""Named result tables with atomic replacement on plain Parquet.

Overwriting Parquet in place deletes the old files first, so a job that fails midway destroys the table. Here each
table is a catalog view over one of two alternating snapshot directories. A replacement overwrites the inactive
snapshot and only then switches the view to it. Incremental writes go to a plain table partitioned by ``batch``,
which the view merges on read. There is no other metadata: a directory is committed once Spark writes ``_SUCCESS``.
"""

import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimscope.sources import catalog, files, scratch

log = logging.getLogger(__name__)

DELETED_COLUMN = "is_deleted"

# Path prefix of a table's batch directory. The upsert key columns, if any, are appended to it.
_BATCHES_PATH = "_since/batches"


@dataclass(frozen=True)
class StoredTable:
    """The view ``name`` and its data files. Supports ``replace`` plus either ``append`` or ``upsert``, not both.

    Writes are idempotent per ``batch_id``, so a stream that passes its batch ID can safely replay a batch.
    Assumes a single writer. A DataFrame read from the table stays valid until the second subsequent replacement.
    """

    spark: SparkSession
    name: str
    path: str

    def exists(self) -> bool:
        return self._live_copy() is not None

    def create(self, ddl: str) -> "StoredTable":
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in StructType.fromDDL(ddl)
            )
            self.replace(self.spark.range(0).select(*columns))
        return self

    def read(self, with_deleted: bool = False) -> DataFrame:
        """Read the table. ``with_deleted`` includes tombstone rows and the ``is_deleted`` column."""
        if not (snapshot_path := self._live_copy()):
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        columns = self.spark.read.parquet(snapshot_path).columns
        if with_deleted:
            return self.spark.sql(self._statement(snapshot_path, columns))
        self._point_view(snapshot_path, columns)
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored data."""
        if active_path := self._live_copy():
            # An interrupted replacement may have left the view pointing at the snapshot that is about to be overwritten.
            self._point_view(active_path, self.spark.read.parquet(active_path).columns)
        inactive_path = (
            f"{self.path}/b"
            if active_path and active_path.endswith("/a")
            else f"{self.path}/a"
        )
        df.write.parquet(inactive_path, mode="overwrite")
        self._point_view(inactive_path, df.columns)
        return self.spark.read.schema(df.schema).parquet(inactive_path)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows, which must have the table's columns."""
        self._add(df, (), batch_id, partition_by)

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert rows, which must have the table's columns and unique keys. The view shows the latest row per key."""
        self._add(df, key_columns, batch_id, ())

    def _add(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        batch_id: int | None,
        partition_by: Sequence[str],
    ) -> None:
        if not self.exists():
            write_as_snapshot = batch_id is None and not partition_by
            self.replace(df if write_as_snapshot else df.limit(0))
            if write_as_snapshot:
                return
        snapshot_path = self._live_copy()
        columns = self.spark.read.parquet(snapshot_path).columns
        last_batch_id = max(self._batches(snapshot_path, "_SUCCESS"), default=0)
        if set(df.columns) != set(columns):
            raise ValueError(
                f"{self.name} has the columns {columns}, not {df.columns}; replace it to change them"
            )
        if (
            batch_id := last_batch_id + 1 if batch_id is None else batch_id
        ) > last_batch_id:
            batch_path = f"{snapshot_path}/{'-'.join([_BATCHES_PATH, *key_columns])}/batch={batch_id}"
            df.write.parquet(
                batch_path, mode="overwrite", partitionBy=list(partition_by) or None
            )
            if not self.spark.read.schema(df.schema).parquet(batch_path).isEmpty():
                self._point_view(snapshot_path, columns)

    def _live_copy(self) -> str | None:
        """Return the latest committed snapshot's path, if any. This also works in a session with a new catalog."""
        success_marker = files.get_latest_file(
            self.spark, [f"{self.path}/{snapshot}/_SUCCESS" for snapshot in "ab"]
        )
        return success_marker and success_marker.rpartition("/")[0]

    def _batches(self, snapshot_path: str, file_pattern: str) -> dict[int, str]:
        """Map the ID of each batch that has a file matching ``file_pattern`` to its partition's base path."""
        path_parts = (
            path.rsplit("/", 2)
            for path in files.glob_paths(
                self.spark, f"{snapshot_path}/{_BATCHES_PATH}*/batch=*/{file_pattern}"
            )
        )
        return {
            int(partition.removeprefix("batch=")): base_path
            for base_path, partition, _ in path_parts
        }

    def _point_view(self, snapshot_path: str, columns: Sequence[str]) -> None:
        all_rows_sql = self._statement(snapshot_path, columns)
        active_rows_sql = f"SELECT * EXCEPT ({DELETED_COLUMN}) FROM ({all_rows_sql}) WHERE {DELETED_COLUMN} IS NOT TRUE"
        catalog.point_view(
            self.spark,
            self.name,
            active_rows_sql if DELETED_COLUMN in columns else all_rows_sql,
        )

    def _statement(self, snapshot_path: str, columns: Sequence[str]) -> str:
        """Build SQL that merges a snapshot with its committed batches. Keyed tables keep the latest row per key."""
        select_list = ", ".join(f"`{name}`" for name in columns)
        snapshot_sql = f"SELECT {select_list} FROM parquet.`{snapshot_path}`"
        batches_with_data = self._batches(snapshot_path, "[^_.]*")
        if not (
            last_batch_id := max(
                batches_with_data.keys() & self._batches(snapshot_path, "_SUCCESS"),
                default=0,
            )
        ):
            return snapshot_sql
        batches_sql = f"parquet.`{batches_with_data[last_batch_id]}` WHERE batch <= {last_batch_id}"
        key_columns = batches_with_data[last_batch_id].rpartition("/")[2].split("-")[1:]
        if not key_columns:
            return f"{snapshot_sql} UNION ALL SELECT {select_list} FROM {batches_sql}"
        join_condition = " AND ".join(
            f"old.{name} <=> new.{name}" for name in key_columns
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY batch DESC)"
        return (
            f"WITH new AS (SELECT * FROM {batches_sql}) {snapshot_sql} old ANTI JOIN new ON {join_condition} "
            f"UNION ALL SELECT {select_list} FROM (SELECT *, {row_number_sql} AS _age FROM new) WHERE _age = 1"
        )


@dataclass(frozen=True)
class Warehouse:
    """The catalog ``database`` for job output tables, and the directory for their files, models and stream checkpoints."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Warehouse":
        """Open the warehouse in a database or directory, or a new one if None. A directory's database is named after it."""
        if location and not catalog.is_path(str(location)):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {location}")
            return cls(spark, spark.catalog.getDatabase(location).locationUri, location)
        root = str(location or scratch.new_scratch_path(spark, "warehouse")).rstrip("/")
        qualified_path = files.qualify_path(spark, root)
        prefix = re.sub("[^a-z0-9]", "_", qualified_path.rpartition("/")[2].lower())[
            :20
        ]
        database = f"{prefix}_{hashlib.sha256(qualified_path.encode()).hexdigest()[:8]}"
        if not location:
            log.info(
                "No output folder was given, so tables are stored in %s, as the database %s",
                root,
                database,
            )
        return cls(spark, root, database)

    def table(self, name: str) -> StoredTable:
        path = files.qualify_path(self.spark, self.folder(f"_tables/{name}"))
        return StoredTable(self.spark, f"{self.database}.{name}", path)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"
