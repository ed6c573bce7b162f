"""Bounded samples of labelled documents, for fitting classifiers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, xxhash64


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    extract_features: Callable[[Column], Column],
    max_rows: int,
    seed: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` examples as ``draw``, ``description`` and ``labels`` (an array in ``label_cols`` order).

    ``draw`` is a seeded hash of the key. The lowest hashes are selected, so the sample does not depend on
    partitioning. ``description`` is the output of ``extract_features``, which runs only on the sampled texts. Rows
    with a null key, label or text are dropped. Duplicate keys are resolved by taking the maximum of each label and
    the minimum description.
    """
    labels_by_key = labels.dropna(subset=[key, *label_cols]).groupBy(
        col(key).alias("key")
    )
    labels_by_key = labels_by_key.agg(
        array(*(F.max(col(name).cast("int")) for name in label_cols)).alias("labels")
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    candidates = labels_by_key.join(texts.select("key"), "key", "semi").withColumn(
        "draw", xxhash64(lit(seed), "key")
    )
    sample = broadcast(candidates.orderBy("draw").limit(max_rows))
    features = (
        texts.dropna()
        .join(sample, "key")
        .select("draw", "labels", extract_features(col("text")).alias("own"))
    )
    return features.groupBy("draw", "labels").agg(F.min("own").alias("description"))
