"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimscope.models.severity import FittedModel
from claimscope.operators.features import Encoding
from claimscope.sources.schemas import SCHEMAS, to_ddl
from claimscope.sources.tables import create_small_dataframe

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    SCHEMAS["model_runs"]["params"]: pa.struct(
        {
            "model_type": pa.string(),
            "max_iter": pa.int32(),
            "max_depth": pa.int32(),
            "train_rows": pa.int64(),
        }
    ),
    SCHEMAS["model_runs"]["metrics"]: pa.struct(
        {"rmse": pa.float64(), "mae": pa.float64()}
    ),
}

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def write_rows(
    base_dir: Path,
    table_name: str,
    rows: Iterable[Mapping[str, Any]],
    part: str = "part-0",
) -> str:
    """Write rows to a Parquet part file of an input table. Columns missing from a row are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{part}.parquet"
    )
    return str(base_dir)


def read_rows(source: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def predict_claims(
    spark: SparkSession, model: FittedModel, claims: Iterable[Mapping[str, Any]]
) -> np.ndarray:
    """Return one prediction per claim in input order, with NaN for missing predictions."""
    schema = SCHEMAS["claims"]
    rows = [
        (index, *(claim.get(column) for column in schema))
        for index, claim in enumerate(claims)
    ]
    scored_df = model.score(
        create_small_dataframe(spark, rows, f"at int, {to_ddl(schema)}")
    ).select("at", "prediction")
    return np.array(
        [row.prediction for row in sorted(scored_df.collect(), key=lambda row: row.at)],
        float,
    )


def get_slot_names(encoding: Encoding) -> list[tuple]:
    """Return the feature and category of each feature vector slot, in slot order."""
    return [tuple(row)[1:] for row in sorted(encoding.slots.collect())]


def coefficients(model: FittedModel) -> list[float]:
    """Return a GLM's intercept followed by its coefficients in slot order."""
    return [
        coefficient
        for _, coefficient in sorted(
            model.terms().select("slot", "coefficient").collect()
        )
    ]


def database(source: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``source``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(source) / f"{table_name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order.

    Doubles are compared within ``tolerance`` because summation order can vary. NaN equals NaN.
    """
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    expected = database(source).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error does not affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
