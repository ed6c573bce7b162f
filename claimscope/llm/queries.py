"""Jobs that apply the corpus operators, with their standard settings, to a whole source table.

A source is a directory or a catalog database with ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) for a subset of documents, ``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text).

Jobs that run Python on the executors configure their session with ``limit_arrow_batch_size``. Operators never do.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, log

from claimscope.llm import (
    context_mixing,
    conversations,
    extraction,
    language,
    licenses,
    mixing,
    negatives,
    neighbours,
    pieces,
    quality,
    sharding,
    simhash,
    toxicity,
    unigrams,
)
from claimscope.llm.batches import limit_arrow_batch_size
from claimscope.llm.columns import in_fold, null_to_empty, word_count
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import resolve_table_location, read_table

# Mixture weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_table(spark, resolve_table_location(source, name))


def length_odds(size: Column) -> Column:
    """Return sampling odds that slightly favour longer documents."""
    return log(size + 2)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Learn rules from the quality labels, and report whether each document is kept and any rejection reason."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    evaluated = quality.evaluate_quality(
        docs, quality.learn_rules(docs, table(spark, source, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "broken_rule")


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licences it declares."""
    return licenses.scan_licenses(
        table(spark, source, "documents").select("doc_id", "text")
    ).drop("text", "matches")


def nearest_neighbours(
    spark: SparkSession, source: str, query_stride: int = 100, k: int = 10
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``query_stride``."""
    limit_arrow_batch_size(spark)
    vectors = table(spark, source, "embeddings")
    return neighbours.find_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    limit_arrow_batch_size(spark)
    return simhash.find_near_duplicates(table(spark, source, "documents"))


def sentencepiece_tokens(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids, and check that they decode to the original text."""
    limit_arrow_batch_size(spark)
    docs = table(spark, source, "documents").select("doc_id", "text")
    return pieces.encode_documents(
        docs, pieces.load_piece_model(spark, model_path)
    ).drop("text")


def stratified_shards(
    spark: SparkSession, source: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source."""
    text_bytes = null_to_empty("text").cast("binary")
    size = (length(text_bytes).cast("long") + 1).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    docs = table(spark, source, "documents").select("doc_id", "source", size, checksum)
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(docs, n_shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a classifier chain on the toxicity labels, and score each document in every category."""
    limit_arrow_batch_size(spark)
    docs = table(spark, source, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, table(spark, source, "labels"))
    ).drop("text")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with context-mixing and unigram models, both trained with one of seven folds held out."""
    limit_arrow_batch_size(spark)
    docs = table(spark, source, "documents").select(
        "doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "text"
    )
    is_train = ~col("held_out")
    train_docs = docs.filter(is_train)
    token_counts = unigrams.count_tokens(train_docs)
    model = context_mixing.fit_context_model(train_docs)
    scored = unigrams.score_unigrams(
        docs.withColumn("digest", context_mixing.text_digest(is_train)), token_counts
    )
    scored = scored.join(
        context_mixing.score_texts(docs, model, is_train), "digest", "left"
    )
    baseline_cols = "n_tokens", "n_known", "train_tokens", "base_score"
    return scored.select(
        "doc_id", "held_out", *baseline_cols, "score", "n_bytes", "bits_per_byte"
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using a model trained with one of three folds held out."""
    limit_arrow_batch_size(spark)
    docs = table(spark, source, "documents").select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mixture weighted by ``SOURCE_WEIGHTS``."""
    docs = materialize(
        table(spark, source, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed = mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        "size",
        length_odds(col("size")),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text using the template shared by pages from the same host."""
    limit_arrow_batch_size(spark)
    extracted = extraction.extract_main_text(table(spark, source, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def hard_negatives(
    spark: SparkSession, source: str, query_stride: int = 100
) -> DataFrame:
    """Mine training triples for the embeddings whose id is divisible by ``query_stride``."""
    limit_arrow_batch_size(spark)
    return negatives.mine_hard_negatives(
        table(spark, source, "embeddings"), lambda key: key % query_stride == 0
    )


def conversation_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Count the errors in each conversation, and report the minimum-cost edits that repair it."""
    limit_arrow_batch_size(spark)
    return conversations.summarise_repairs(
        conversations.repair_conversations(table(spark, source, "conversations"))
    )
