"""A warehouse feature table made up of sparse vectors, their vocabulary and a dense view for SQL users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unwrap_udt

from claimscope.functions.vectors import dense_array_sql, unwrap_vector_sql
from claimscope.operators.features import Encoding, select_modeling_columns
from claimscope.operators.layout import FEATURES, Layout
from claimscope.sources.catalog import point_view
from claimscope.sources.stored import StoredTable, Warehouse


@dataclass(frozen=True)
class FeatureTable:
    """Two catalog tables and a view whose names start with ``prefix``.

    ``_vectors`` stores rows that MLlib estimators can read directly and whose size is independent of the slot
    count. ``_vocabulary`` maps slots to names. ``_features`` is a view that exposes each vector as an array.
    """

    warehouse: Warehouse
    prefix: str = "claim"

    @property
    def vectors(self) -> StoredTable:
        return self.warehouse.table(f"{self.prefix}_vectors")

    @property
    def vocabulary(self) -> StoredTable:
        return self.warehouse.table(f"{self.prefix}_vocabulary")

    @property
    def dense_name(self) -> str:
        return f"{self.warehouse.database}.{self.prefix}_features"

    def replace(self, encoded: DataFrame, encoding: Encoding) -> DataFrame:
        """Overwrite the tables with ``select_modeling_columns`` output and its encoding, and return the stored rows.

        The old vocabulary is kept until its vectors are replaced, so a failure at any point leaves a consistent pair.
        """
        new_vocabulary = _vocabulary_with_encoding_id(encoding)
        vectors_exist = self.vectors.exists()
        self.vocabulary.replace(
            new_vocabulary.unionByName(
                _vocabulary_with_encoding_id(self.encoding())
            ).distinct()
            if vectors_exist
            else new_vocabulary
        )
        stored = self.vectors.replace(encoded)
        if vectors_exist:
            self.vocabulary.replace(_vocabulary_with_encoding_id(self.encoding()))
        columns = ", ".join(_dense_select_exprs(select_modeling_columns(stored)))
        unwrap_query = f"SELECT *, {unwrap_vector_sql(FEATURES)} AS _fields FROM {self.vectors.name}"
        point_view(
            self.warehouse.spark,
            self.dense_name,
            f"SELECT {columns} FROM ({unwrap_query})",
        )
        return stored

    def encoding(self) -> Encoding:
        """Load the encoding that produced the stored vectors."""
        layout = Layout.of(self.vectors.read())
        return Encoding(
            layout,
            self.vocabulary.read()
            .filter(col("encoding") == layout.id)
            .drop("encoding"),
        )


def to_dense_features(vectors: DataFrame) -> DataFrame:
    """Convert the ``features`` column to a dense array, matching the dense view."""
    return vectors.withColumn("_fields", unwrap_udt(FEATURES)).selectExpr(
        *_dense_select_exprs(vectors)
    )


def _dense_select_exprs(vectors: DataFrame) -> list[str]:
    dense_expr = dense_array_sql("_fields", len(Layout.of(vectors).predictors))
    return [
        f"{dense_expr} AS {name}" if name == FEATURES else name
        for name in vectors.columns
    ]


def _vocabulary_with_encoding_id(encoding: Encoding) -> DataFrame:
    return encoding.vocabulary.withColumn("encoding", lit(encoding.layout.id))
