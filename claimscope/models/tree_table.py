"""Export boosted trees as a table of splits and leaves, and score rows using only that table."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sequence,
    sort_array,
    when,
)

from claimscope import policy
from claimscope.estimators.trees import NUM_BINS, NEUTRAL_BIN, TreeInput
from claimscope.functions.columns import first_match
from claimscope.models.severity import FittedModel
from claimscope.sources import files, scratch
from claimscope.sources.tables import create_small_dataframe

_NODE_KEY = ["tree_no", "node_no"]
_NODE_SCHEMA = (
    "tree_no int, node_no int, train_rows bigint, leaf_value double, "
    "feature string, threshold double, slot int, grades array<double>"
)


def build_tree_table(model: FittedModel) -> DataFrame:
    """Return one row per tree node. The root is ``node_no`` 1, and the children of node n are 2n and 2n + 1.

    A claim goes right (2n + 1) if its ``feature`` is in ``categories`` or exceeds ``threshold``, and left (2n)
    otherwise. Null and unseen categories always go left. The prediction is the sum of the ``leaf_value`` reached in
    each tree. ``train_rows`` is the number of training claims at the node.
    """
    regressor = model.regressor
    vocabulary = model.encoding.vocabulary
    spark = vocabulary.sparkSession
    # MLlib does not expose tree nodes to Python, so save the model and read them back.
    tmp_dir = scratch.new_scratch_path(spark, "trees")
    regressor.booster.write().session(spark).save(tmp_dir)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{tmp_dir}/data").collect()
    }
    files.remove_scratch_folder(spark, tmp_dir)
    rows = [
        row
        for id_and_weight in enumerate(regressor.booster.treeWeights)
        for row in _iter_node_rows(nodes, regressor.inputs, *id_and_weight)
    ]
    nodes_df = create_small_dataframe(spark, rows, _NODE_SCHEMA)

    categories_df = (
        nodes_df.select(*_NODE_KEY, "slot")
        .join(vocabulary, "slot")
        .select(*_NODE_KEY, "category")
    )
    if regressor.grades is not None:
        bundled_df = nodes_df.select(
            *_NODE_KEY, "feature", explode("grades").alias("grade")
        )
        bundled_df = bundled_df.join(
            regressor.grades.join(vocabulary, "slot"), ["feature", "grade"]
        )
        categories_df = categories_df.union(bundled_df.select(categories_df.columns))
    category_lists_df = categories_df.groupBy(*_NODE_KEY).agg(
        sort_array(collect_list("category")).alias("categories")
    )
    output_cols = "feature", "categories", "threshold", "train_rows", "leaf_value"
    return nodes_df.join(category_lists_df, _NODE_KEY, "left").select(
        *_NODE_KEY, *output_cols
    )


def predict_from_table(
    profiles_df: DataFrame,
    nodes_df: DataFrame,
    categorical_cols: Sequence[str] = policy.CATEGORICAL_FEATURES,
    numeric_cols: Sequence[str] = policy.NUMERIC_FEATURES,
    output_col: str = "prediction",
) -> DataFrame:
    """Add predictions from a ``build_tree_table`` result, with one join per tree level. Input rows must be distinct."""
    num_trees, max_node_no = nodes_df.agg(F.max("tree_no"), F.max("node_no")).first()
    category = first_match(
        (col("feature") == name, col(name).cast("string")) for name in categorical_cols
    ).cast("string")
    numeric_value = first_match(
        (col("feature") == name, col(name).cast("double")) for name in numeric_cols
    )
    goes_right = coalesce(
        array_contains("categories", category),
        numeric_value > col("threshold"),
        lit(False),
    )
    next_node = when(isnull("feature"), col("node_no")).otherwise(
        2 * col("node_no") + goes_right.cast("int")
    )
    traversal_df = profiles_df.withColumns(
        {"tree_no": explode(sequence(lit(1), lit(num_trees))), "node_no": lit(1)}
    )
    for _ in range(max_node_no.bit_length() - 1):
        traversal_df = (
            traversal_df.join(nodes_df, _NODE_KEY)
            .withColumn("node_no", next_node)
            .select(traversal_df.columns)
        )
    return (
        traversal_df.join(nodes_df, _NODE_KEY)
        .groupBy(*profiles_df.columns)
        .agg(F.sum("leaf_value").alias(output_col))
    )


def _iter_node_rows(
    nodes: Mapping[tuple, Row], inputs: Sequence[TreeInput], tree_id: int, weight: float
) -> Iterator[tuple]:
    stack = [(1, 0)]
    while stack:
        node_no, mllib_node_id = stack.pop()
        node = nodes[tree_id, mllib_node_id]
        common_fields = tree_id + 1, node_no, round(node.impurityStats[0])
        if node.leftChild < 0:
            yield *common_fields, weight * node.prediction, None, None, None, None
            continue
        split_input = inputs[node.split.featureIndex]
        children = [node.leftChild, node.rightChild]
        if split_input.kind == "number":
            yield *common_fields, None, split_input.feature, node.split.leftCategoriesOrThreshold[
                0
            ], None, None
        else:
            neutral_bin, bins = (
                (NEUTRAL_BIN, range(NUM_BINS))
                if split_input.kind == "bundle"
                else (0, ())
            )
            right_bins = [
                float(bin_id)
                for bin_id in bins
                if _goes_left(node.split, bin_id) != _goes_left(node.split, neutral_bin)
            ]
            children = (
                children if _goes_left(node.split, neutral_bin) else children[::-1]
            )
            yield *common_fields, None, split_input.feature, None, split_input.slot, right_bins
        stack += zip((2 * node_no, 2 * node_no + 1), children)


def _goes_left(split: Row, value: float) -> bool:
    split_values = split.leftCategoriesOrThreshold
    return (
        value in split_values if split.numCategories > 0 else value <= split_values[0]
    )
