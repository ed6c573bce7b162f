"""Model signatures: the input and output schemas of a model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimscope.functions.columns import first_match, quoted
from claimscope.models.severity import FittedModel
from claimscope.sources.schemas import Schema, to_ddl, require_columns
from claimscope.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Signature:
    """Input and output column names mapped to their Spark SQL types."""

    inputs: Schema
    outputs: Schema

    @classmethod
    def infer(cls, input_df: DataFrame, scored_df: DataFrame) -> "Signature":
        """Infer a signature from the input columns, sorted by name, and the columns added by scoring."""
        return cls(
            dict(sorted(input_df.dtypes)),
            dict(scored_df.drop(*input_df.columns).dtypes),
        )

    @classmethod
    def of(cls, model: FittedModel) -> "Signature":
        """Build a signature from the predictors' source columns and training-time types, excluding the label."""
        input_df = create_small_dataframe(
            model.encoding.vocabulary.sparkSession,
            [],
            to_ddl(model.encoding.layout.inputs),
        )
        return cls.infer(input_df, model.score(input_df))

    def faults(self, df: DataFrame) -> dict[str, str]:
        """Map each invalid input column to 'missing' or 'wrong_type'. Nulls and extra columns are allowed."""
        actual_types = dict(df.dtypes)
        invalid_cols = (
            name
            for name, data_type in self.inputs.items()
            if actual_types.get(name) != data_type
        )
        return {
            name: "wrong_type" if name in actual_types else "missing"
            for name in invalid_cols
        }

    def require(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` unless ``df`` (batch or streaming) has every input column with the expected type."""
        require_columns(df, self.inputs, "The table to score")


def check_signature(df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Validate ``df`` against an expected schema given as rows of ``column_name``, ``data_type`` and ``is_required``.

    Adds ``actual_type``, ``null_rows`` and a ``status``: 'missing', 'wrong_type', 'has_nulls' or 'ok'. Names
    and types must match exactly. Nulls are counted in a single pass that reads only the listed columns.
    """
    actual_types = dict(df.dtypes)
    matched_df = (
        expected_df.filter(col("column_name").isin(list(actual_types)))
        .select("column_name")
        .distinct()
    )
    matched_cols = [row.column_name for row in matched_df.collect()]
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(quoted(name)) for name in matched_cols)
    ).first()
    actual_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, actual_types[name], row_count - count)
            for name, count in zip(matched_cols, non_null_counts)
        ],
        "column_name string, actual_type string, null_rows bigint",
    )
    status = first_match(
        [
            (col("actual_type").isNull(), "missing"),
            (col("actual_type") != col("data_type"), "wrong_type"),
            (col("is_required") & (col("null_rows") > 0), "has_nulls"),
        ],
        default="ok",
    )
    return expected_df.join(actual_df, "column_name", "left").withColumn(
        "status", status
    )
