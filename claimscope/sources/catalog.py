"""Helpers for Spark catalog names and views."""

from pyspark.sql import SparkSession


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path, not a catalog name. Paths contain a slash (use ``./data`` if relative)."""
    return "/" in location


def view_matches_sql(spark: SparkSession, name: str, statement: str) -> bool:
    """Return whether ``name`` is a view defined by exactly this SQL statement."""
    if not spark.catalog.tableExists(name):
        return False
    return (
        spark.sql(f"SHOW CREATE TABLE {name}")
        .first()[0]
        .rstrip()
        .endswith(f"AS {statement}")
    )


def point_view(spark: SparkSession, name: str, statement: str) -> None:
    """Define the view ``name`` as ``statement``. An existing view is altered atomically, so it is never missing."""
    if not spark.catalog.tableExists(name):
        if database := name.rpartition(".")[0]:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.sql(f"CREATE VIEW {name} AS {statement}")
    elif not view_matches_sql(spark, name, statement):
        spark.sql(f"ALTER VIEW {name} AS {statement}")
