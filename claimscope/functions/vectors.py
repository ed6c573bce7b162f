"""Helpers for building and reading MLlib vectors at a cost proportional to the number of non-zero entries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    transform,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type

from claimscope.functions.columns import ColumnOrName


def sparse_vector_struct(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector's underlying struct from SQL expressions for its ascending ``indices`` and ``values``."""
    return expr(
        f"named_struct('type', 0Y, 'size', {size}, 'indices', {indices}, 'values', {values})"
    )


def sparse_vector(
    size: int, one_hot_exprs: Sequence[str], numeric_exprs: Sequence[str]
) -> Column:
    """Build an MLlib vector from SQL for its ascending one-hot indices (null if unset) and trailing numeric values.

    Uses an Arrow UDF because Spark cannot cast a struct to ``VectorUDT`` and MLlib's stages build per-feature metadata
    on the driver. The UDF takes flat columns, which Spark transfers faster than arrays.
    """
    arrow_type = to_arrow_type(VectorUDT())
    num_one_hot = len(one_hot_exprs)

    def build_vectors(sizes: pa.Array, *columns: pa.Array) -> pa.Array:
        indices = np.tile(
            np.arange(size - len(columns), size, dtype=np.int32), (len(sizes), 1)
        )
        values = np.empty(indices.shape)
        for i, column in enumerate(columns):
            if i < num_one_hot:
                indices[:, i], column = (
                    column.fill_null(0).to_numpy(),
                    column.is_valid(),
                )
            values[:, i] = column.to_numpy(zero_copy_only=False)
        is_nonzero = values != 0
        offsets = np.append(0, is_nonzero.sum(axis=1).cumsum())
        list_arrays = (
            pa.ListArray.from_arrays(
                offsets, entries[is_nonzero], arrow_type.field(name).type
            )
            for name, entries in {"indices": indices, "values": values}.items()
        )
        return pa.StructArray.from_arrays(
            [np.zeros(len(sizes), np.int8), sizes, *list_arrays],
            fields=list(arrow_type),
        )

    return arrow_udf(build_vectors, VectorUDT())(
        lit(size), *map(expr, [*one_hot_exprs, *numeric_exprs])
    )


def unwrap_vector(df: DataFrame, column: str) -> Column:
    """Return a vector column's underlying struct, or the column itself if it is already unwrapped."""
    return (
        unwrap_udt(column)
        if isinstance(df.schema[column].dataType, VectorUDT)
        else col(column)
    )


def nonzero_entries(vector: ColumnOrName) -> list[Column]:
    """Return ``slot_count``, ``slot_indices`` and ``slot_values`` of a sparse or dense vector (nulls if it is null)."""
    vector_struct = unwrap_udt(vector)
    values = vector_struct["values"]
    indices = coalesce(vector_struct["indices"], transform(values, lambda _, i: i))
    return [
        coalesce(vector_struct["size"], array_size(values)).alias("slot_count"),
        F.filter(indices, lambda _, i: values[i] != 0).alias("slot_indices"),
        array_remove(values, 0.0).alias("slot_values"),
    ]


def unwrap_vector_sql(vector: str) -> str:
    """Emulate ``unwrap_udt``, which is unavailable in SQL, with a slower JSON round trip. Intended for views."""
    return f"from_json(to_json(array({vector})), 'array<struct<size:int,indices:array<int>,values:array<double>>>')[0]"


def dense_array_sql(struct_sql: str, max_entries: int) -> str:
    """All slots as ``array<double>``, from the ``fields`` of a sparse vector with at most so many entries."""
    segments, prev_index = [], "-1"
    for i in range(max_entries):
        index = f"get({struct_sql}.indices, {i})"
        segments += [
            f"array_repeat(0D, coalesce({index} - ({prev_index}) - 1, 0))",
            f"slice({struct_sql}.values, {i + 1}, 1)",
        ]
        prev_index = index
    segments.append(
        f"array_repeat(0D, {struct_sql}.size - 1 - coalesce(array_max({struct_sql}.indices), -1))"
    )
    return f"concat({', '.join(segments)})"
