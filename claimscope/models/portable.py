"""Export a fitted model as a pipeline of built-in Spark stages, for sessions without this library.

Those stages cannot join, so this is the only place where categories and coefficients are collected and inlined.
"""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from claimscope.estimators import BundledTreesModel, RidgeGLMModel
from claimscope.estimators.trees import NEUTRAL_BIN, TREE_INPUTS, TREE_SUM
from claimscope.functions.columns import quoted
from claimscope.functions.numeric import finite_or_null_sql
from claimscope.models.severity import PREDICTION, FittedModel
from claimscope.operators.features import Encoding
from claimscope.operators.layout import FEATURES, OneHotBlock, temp_column_name

# MLlib names slots after their categories and rejects empty names, so every category gets this prefix.
_CATEGORY_MARKER = "="


def build_portable_pipeline(model: FittedModel) -> PipelineModel:
    """Reproduce ``model.score`` with built-in Spark stages, also adding derived predictors and sparse ``features``."""
    layout = model.encoding.layout
    empty_df = model.encoding.vocabulary.sparkSession.range(0)
    empty_df = empty_df.selectExpr(
        *(
            f"cast(NULL AS {data_type}) AS {quoted(name)}"
            for name, data_type in layout.inputs.items()
        )
    )
    stages = _build_encoder_stages(model.encoding, empty_df)
    if isinstance(model.regressor, RidgeGLMModel):
        prediction_sql = model.regressor.chosen_family().mean.format(
            _linear_sql(model.regressor)
        )
    elif isinstance(model.regressor, BundledTreesModel):
        stages = [*stages, *_build_tree_stages(model.regressor)]
        prediction_sql = TREE_SUM
    else:
        stages = [*stages, model.regressor]
        prediction_sql = PREDICTION
    temp_cols = (
        PipelineModel(stages)
        .transform(empty_df)
        .drop(*empty_df.columns, *layout.derived, FEATURES)
        .columns
    )
    columns = f"* EXCEPT ({', '.join(temp_cols)}), if({layout.has_numbers_sql}, {prediction_sql}, NULL) AS {PREDICTION}"
    return PipelineModel(
        [*stages, SQLTransformer(statement=f"SELECT {columns} FROM __THIS__")]
    )


def _build_encoder_stages(encoding: Encoding, empty_df: DataFrame) -> list[Transformer]:
    """Build the stages that produce ``features``. Null and unseen categories map to one past the last index."""
    layout = encoding.layout
    blocks = [block for block in layout.blocks if block.width]
    category_exprs = {
        temp_column_name(
            block.name, "marked"
        ): f"concat('{_CATEGORY_MARKER}', string({quoted(block.name)}))"
        for block in blocks
    }
    numeric_exprs = {
        temp_column_name(name, "value"): f"coalesce({finite_or_null_sql(name)}, 0D)"
        for name in layout.numbers
    }
    one_hot_cols = [temp_column_name(block.name, "block") for block in blocks]
    stages = [_build_sql_transformer(layout.derived, category_exprs | numeric_exprs)]
    if blocks:
        categories = (
            encoding.vocabulary.select("slot", "category")
            .toArrow()
            .sort_by("slot")["category"]
            .to_pylist()
        )
        labels = [
            [_CATEGORY_MARKER + categories[slot] for slot in block.slots]
            for block in blocks
        ]
        index_cols = [block.index_column for block in blocks]
        stages += [
            StringIndexerModel.from_labels(*indexer_args, "keep")
            for indexer_args in zip(labels, category_exprs, index_cols)
        ]
        # The encoder reads category sizes from the indexers' metadata, so fitting it does not trigger a Spark job.
        stages.append(
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols).fit(
                PipelineModel(stages).transform(empty_df)
            )
        )
    return [
        *stages,
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_exprs], outputCol=FEATURES),
    ]


def _linear_sql(glm: RidgeGLMModel) -> str:
    coefficients = _collect_slot_values(
        glm.solution.coefficients, "coefficient", glm.layout.size, 0.0
    )
    categorical_terms = [
        _lookup_sql(block, coefficients, 0.0)
        for block in glm.layout.blocks
        if block.width
    ]
    numeric_terms = [
        f"{slope!r}D * {temp_column_name(name, 'value')}"
        for name, slope in zip(glm.layout.numbers, glm.slopes)
    ]
    return " + ".join([f"{glm.intercept!r}D", *categorical_terms, *numeric_terms])


def _build_tree_stages(model: BundledTreesModel) -> list[Transformer]:
    bin_exprs = {}
    bundled_features = {
        tree_input.feature for tree_input in model.inputs if tree_input.kind == "bundle"
    }
    if bundled_features:
        slot_bins = _collect_slot_values(
            model.grades, "grade", model.layout.size, NEUTRAL_BIN
        )
        blocks = (
            block for block in model.layout.blocks if block.name in bundled_features
        )
        bin_exprs = {
            temp_column_name(block.name, "grade"): _lookup_sql(
                block, slot_bins, NEUTRAL_BIN
            )
            for block in blocks
        }
    input_exprs = {
        f"_input_{i}": tree_input.sql for i, tree_input in enumerate(model.inputs)
    }
    return [
        _build_sql_transformer(bin_exprs, input_exprs),
        VectorAssembler(inputCols=list(input_exprs), outputCol=TREE_INPUTS),
        model.booster,
    ]


def _build_sql_transformer(*projections: Mapping[str, str]) -> Transformer:
    """Build a stage that adds columns from SQL expressions. Each projection may reference columns from earlier ones."""
    source = "__THIS__"
    for columns in projections:
        select_exprs = (f"{sql} AS {quoted(name)}" for name, sql in columns.items())
        source = f"(SELECT {', '.join(['*', *select_exprs])} FROM {source})"
    return SQLTransformer(statement=source[1:-1])


def _collect_slot_values(
    df: DataFrame, column: str, size: int, default: float
) -> list[float]:
    rows = df.filter("slot >= 0").select("slot", column).toArrow()
    values = np.full(size, float(default))
    values[rows["slot"].to_numpy()] = rows[column].to_numpy()
    return values.tolist()


def _lookup_sql(block: OneHotBlock, values: Sequence[float], default: float) -> str:
    block_values = [*values[block.start : block.start + block.width], default]
    return f"from_json('{json.dumps(block_values)}', 'array<double>')[int({block.index_column})]"
