"""Calendar features, category vocabularies and feature vector encoding."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from claimscope import policy
from claimscope.functions.columns import any_of, first_match, quoted
from claimscope.functions.dates import weekend_flag_sql, winter_flag_sql
from claimscope.functions.vectors import sparse_vector_struct, sparse_vector
from claimscope.operators.bands import rank_by_bands
from claimscope.operators.joins import lookup_join
from claimscope.operators.layout import FEATURES, OneHotBlock, Layout
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import create_small_dataframe

VOCABULARY_SCHEMA = "slot int, feature string, category string, claims bigint"


def with_derived_predictors(
    df: DataFrame, predictors: Mapping[str, str], input_cols: Sequence[str]
) -> DataFrame:
    """Add predictors defined as SQL expressions over ``input_cols``, recording their lineage in column metadata.

    A model trained on them requires the input columns in its signature and recomputes the predictors when scoring.
    """
    input_types = {name: df.schema[name].dataType.simpleString() for name in input_cols}
    derived_cols = (
        expr(sql).alias(name, metadata={"sql": sql, "inputs": input_types})
        for name, sql in predictors.items()
    )
    return df.drop(*predictors).select("*", *derived_cols)


def with_calendar_flags(
    df: DataFrame,
    date_col: str = "incident_date",
    weekend_days: Sequence[int] = policy.WEEKEND_DAYS,
    winter_months: Sequence[int] = policy.WINTER_MONTHS,
    names: Sequence[str] = ("is_weekend", "is_winter"),
) -> DataFrame:
    """Add 0/1 weekend and winter flags. Both are 0 for a null date."""
    return with_derived_predictors(
        df,
        dict(
            zip(
                names,
                (
                    weekend_flag_sql(date_col, weekend_days),
                    winter_flag_sql(date_col, winter_months),
                ),
            )
        ),
        [date_col],
    )


def calendar_features(
    df: DataFrame,
    date_col: str = "incident_date",
    weekend_days: Sequence[int] = policy.WEEKEND_DAYS,
    winter_months: Sequence[int] = policy.WINTER_MONTHS,
) -> DataFrame:
    """Add ``incident_month``, ``day_of_week`` (1 is Sunday), ``is_weekend`` and ``is_winter``."""
    date_parts = {
        "incident_month": f"month({quoted(date_col)})",
        "day_of_week": f"dayofweek({quoted(date_col)})",
    }
    return with_calendar_flags(
        with_derived_predictors(df, date_parts, [date_col]),
        date_col,
        weekend_days,
        winter_months,
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count ``claims`` per ``feature`` and non-null ``category`` (cast to string) in a single pass."""
    pairs = array(
        *(
            struct(lit(name), col(quoted(name)).cast("string").alias("category"))
            for name in columns
        )
    )
    exploded_pairs = inline(pairs.cast("array<struct<feature:string,category:string>>"))
    return (
        df.select(exploded_pairs, (col(weight) if weight else lit(1)).alias("claims"))
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(F.sum("claims").alias("claims"))
    )


def index_categories(
    df: DataFrame, columns: Sequence[str] = policy.CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign a 0-based index to the categories of each column, in ``fit_features`` order.

    ``unknown_index`` is one past the last index and is reserved for null and unseen values.
    """
    encoding = fit_features(df, columns, numbers=())
    category_index = (
        col("slot") - _lookup_block_field(encoding.layout.blocks, "start")
    ).alias("category_index")
    unknown_index = _lookup_block_field(encoding.layout.blocks, "width").alias(
        "unknown_index"
    )
    return encoding.vocabulary.select(
        "feature", "category", "claims", category_index, unknown_index
    )


@dataclass(frozen=True)
class Encoding:
    """A feature vector layout and the ``vocabulary`` table that maps each category to its ``slot``.

    No known category is dropped, and null or unseen values encode as all zeros. The vocabulary is joined to the input
    and never collected to the driver, so it can be arbitrarily large. Streaming input is supported.
    """

    layout: Layout
    vocabulary: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, layout: Layout, path: str) -> "Encoding":
        return cls(layout, spark.read.schema(VOCABULARY_SCHEMA).parquet(path))

    @property
    def slots(self) -> DataFrame:
        """The ``feature`` and ``category`` of every ``slot``. Numeric features have a null category."""
        numeric_slots = [
            (*slot, None)
            for slot in enumerate(self.layout.numbers, self.layout.first_number)
        ]
        numeric_df = create_small_dataframe(
            self.vocabulary.sparkSession,
            numeric_slots,
            "slot int, feature string, category string",
        )
        return self.vocabulary.select(numeric_df.columns).union(numeric_df)

    def vectors(
        self, df: DataFrame, output_col: str = FEATURES, missing_as_zero: bool = False
    ) -> DataFrame:
        """Add sparse MLlib vectors. Rows with a non-finite numeric feature get null, unless ``missing_as_zero``."""
        vector = sparse_vector(self.layout.size, *self.layout.predictors_sql)
        return self._encoded(df, vector, output_col, missing_as_zero)

    def fields(
        self, df: DataFrame, output_col: str = FEATURES, missing_as_zero: bool = False
    ) -> DataFrame:
        """Like ``vectors``, but add plain structs to avoid a Python UDF. This library's regressors accept either."""
        return self._encoded(
            df,
            sparse_vector_struct(self.layout.size, *self.layout.entries_sql),
            output_col,
            missing_as_zero,
        )

    def has_encoded(self, df: DataFrame) -> bool:
        """Return whether ``df`` has a ``features`` column produced by this encoding."""
        expected_layout = self.layout.metadata["layout"]
        return (
            FEATURES in df.columns
            and df.schema[FEATURES].metadata.get("layout") == expected_layout
        )

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add the intermediate index columns required by ``index``, ``one_hot`` and ``has_unseen``."""
        for block in self.layout.blocks:
            index_exprs = (
                f"slot - {block.start} AS {name}"
                for name in ("place", block.index_column)
            )
            lookup_df = self.vocabulary.filter(block.holds_sql()).selectExpr(
                "category AS key", *index_exprs
            )
            df = lookup_join(
                df,
                f"string({quoted(block.name)})",
                lookup_df,
                block.width,
                block.longest,
            )
        return df

    def index(self, column: str) -> Column:
        """Return the category index, or the column's vocabulary size for null and unseen values."""
        block = self._block(column)
        return coalesce(block.index_column, lit(block.width))

    def one_hot(self, column: str) -> Column:
        """The column's block of indicators as ``array<double>``."""
        index = self.index(column)
        width = self._block(column).width
        segments = (
            (0.0, index),
            (1.0, (index < width).cast("int")),
            (0.0, width - index - 1),
        )
        return concat(*(array_repeat(lit(value), count) for value, count in segments))

    def has_unseen(self) -> Column:
        """Return whether any categorical column has a non-null, out-of-vocabulary value."""
        return any_of(
            isnotnull(quoted(block.name)) & isnull(block.index_column)
            for block in self.layout.blocks
        )

    def _encoded(
        self, df: DataFrame, vector: Column, output_col: str, missing_as_zero: bool
    ) -> DataFrame:
        vector = (
            vector
            if missing_as_zero
            else when(expr(self.layout.has_numbers_sql), vector)
        )
        encoded_df = self.indexed(df.drop(output_col)).select(
            "*", vector.alias(output_col, metadata=self.layout.metadata)
        )
        return encoded_df.drop(*(block.index_column for block in self.layout.blocks))

    def _block(self, column: str) -> OneHotBlock:
        return {block.name: block for block in self.layout.blocks}[column]


def fit_features(
    df: DataFrame,
    categorical_cols: Sequence[str] = policy.CATEGORICAL_FEATURES,
    numbers: Sequence[str] = policy.NUMERIC_FEATURES,
    weight: str | None = None,
) -> Encoding:
    """Fit vocabularies for ``categorical_cols``. For pre-aggregated rows, ``weight`` names the claim count column.

    Categories are ordered by descending frequency. Ties are broken by code point, or numerically for integer columns.
    Only the block sizes and a bounded sample of band boundaries are collected to the driver.
    """
    counts_df = materialize(count_categories(df, categorical_cols, weight))
    sizes = counts_df.groupBy("feature").agg(
        F.count("*"), F.max(octet_length("category"))
    )
    sizes, blocks = {name: size for name, *size in sizes.collect()}, []
    for name in categorical_cols:
        blocks.append(
            OneHotBlock(
                name, sum(block.width for block in blocks), *sizes.get(name, (0, 0))
            )
        )
    layout = Layout(
        blocks,
        list(numbers),
        *_get_predictor_lineage(df, [*categorical_cols, *numbers]),
        uuid.uuid4().hex,
    )

    integer_cols = [
        name
        for name in categorical_cols
        if isinstance(df.schema[name].dataType, IntegralType)
    ]
    sort_keys = {
        "_rarity": -col("claims"),
        "_size": when(col("feature").isin(integer_cols), col("category").cast("long")),
    }
    ranked_df = rank_by_bands(
        counts_df.withColumns(sort_keys),
        [*sort_keys, "category"],
        ["feature"],
        layout.first_number,
    )
    slot = (
        (_lookup_block_field(blocks, "start") + col("rank") - 1)
        .cast("int")
        .alias("slot")
    )
    return Encoding(
        layout,
        materialize(
            ranked_df.select(slot, "feature", "category", col("claims").cast("long"))
        ),
    )


def _get_predictor_lineage(
    df: DataFrame, predictors: Sequence[str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the predictors' source columns with their types, and the SQL expression of each derived predictor."""
    input_types, derived_sql = {}, {}
    for name in predictors:
        field = df.schema[name]
        input_types |= field.metadata.get(
            "inputs", {name: field.dataType.simpleString()}
        )
        derived_sql |= (
            {name: field.metadata["sql"]} if "inputs" in field.metadata else {}
        )
    return dict(sorted(input_types.items())), derived_sql


def _lookup_block_field(blocks: Sequence[OneHotBlock], field: str) -> Column:
    return first_match(
        (col("feature") == block.name, getattr(block, field)) for block in blocks
    )


def select_modeling_columns(
    df: DataFrame,
    key_col: str = "claim_id",
    label_cols: Sequence[str] = (policy.COST_COLUMN, "is_litigated"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the key, labels, feature vector and any ``keep`` columns from encoded claims."""
    return df.select(key_col, *label_cols, FEATURES, *keep)
