"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves to the same location in every session."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_latest_file(spark: SparkSession, paths: Iterable[str]) -> str | None:
    """Return the most recently modified file in ``paths``, or None if none exists."""
    modification_times = {}
    for path in paths:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        if file_system.isFile(hadoop_path):
            modification_times[path] = file_system.getFileStatus(
                hadoop_path
            ).getModificationTime()
    return max(modification_times, key=modification_times.get, default=None)


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 1
) -> None:
    """Write a small JSON file atomically by renaming a completed temporary file over any existing one."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(content, indent=indent).encode())
    finally:
        stream.close()
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, hadoop_path, options)


def remove_scratch_folder(
    spark: SparkSession, path: str, at_exit: bool = False
) -> None:
    """Delete a scratch directory created by this application, either immediately or on application exit."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if at_exit:
        file_system.deleteOnExit(hadoop_path)
    else:
        file_system.delete(hadoop_path, True)
