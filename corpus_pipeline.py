"""Pipeline that turns raw documents into a tokenised training mix.

Filters out toxic documents, then documents in no identified language, then near duplicates. The remaining
documents are resampled to the target source weights and tokenised. Each stage is materialized as Parquet,
so downstream stages never recompute upstream ones.

Every stage processes texts without truncation, handles empty input, and preserves extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimscope.llm import language, mixing, pieces, simhash, toxicity
from claimscope.llm.batches import limit_arrow_batch_size
from claimscope.llm.columns import private_name, word_count
from claimscope.llm.pigeonring import Ring
from claimscope.llm.queries import SOURCE_WEIGHTS, length_odds, table
from claimscope.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labelled subset of ``docs``.

    Null texts, empty texts and scores equal to the threshold are kept. Duplicate rows are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, tie between languages, or fit the most likely language poorly.

    A null ``lang`` does not cause a row to be dropped. Duplicate rows are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest id, even if that row is duplicated.

    Null texts and texts without words form a single cluster.
    """
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, ring=Ring(max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that each source's word count approximates its target.

    Null and empty texts count as zero words, and null is a separate source. Duplicate rows are sampled equally often.
    """
    size_name = private_name("size")
    sized_docs = materialize(docs.withColumn(size_name, word_count("text")))
    size_col = col(size_name)
    weights = mixing.assign_cyclic_weights(sized_docs, SOURCE_WEIGHTS)
    return mixing.sample_mix(
        sized_docs, weights, size_col, odds=length_odds(size_col)
    ).drop(size_name)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids: an empty array for empty text and null for null text.

    Duplicate rows are kept. The token id and count columns overwrite existing columns of the same names.
    """
    limit_arrow_batch_size(spark)
    return pieces.encode_documents(docs, pieces.load_piece_model(spark)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
