"""A word unigram model with add-one smoothing, used as the baseline for evaluating a language model.

The vocabulary grows with the corpus, so it stays in a DataFrame. The number of frequent words is bounded, so they
are broadcast to score most tokens map-side. The remaining tokens are joined to the vocabulary; none are dropped.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from claimscope.llm import batches
from claimscope.llm.columns import private_name, expand_struct
from claimscope.sources.scratch import materialize

# Appended to every text. Cannot collide with a lowercased word.
END_TOKEN = "END"

_MAX_BROADCAST_WORD_LENGTH = 32


class FrequentTokenScorer(NamedTuple):
    words: pa.Array
    log_counts: np.ndarray

    def settle(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, sum of log10(count + 1) over frequent tokens, and remaining rare tokens."""
        token_lists = tokens(texts)
        offsets = batches.list_offsets(token_lists)
        flat_tokens = token_lists.flatten()
        indices = pc.index_in(flat_tokens, self.words).fill_null(-1).to_numpy()
        return batches.struct_array(
            n_tokens=np.diff(offsets),
            log_counts=batches.segment_sums(
                np.append(self.log_counts, 0.0)[indices], offsets
            ),
            rare=batches.list_array(
                flat_tokens.filter(indices < 0),
                batches.lengths_to_offsets(indices < 0)[offsets],
            ),
        )


def tokens(texts: pa.Array) -> pa.Array:
    """Split each text into ASCII-lowercased words followed by ``END_TOKEN``. Null text is treated as empty."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("")), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the ``value`` and ``count`` of each distinct token across all documents."""
    return materialize(
        batches.count_values(
            docs.select(text), lambda texts: tokens(texts).flatten(), "string"
        )
    )


def score_unigrams(
    docs: DataFrame, counts: DataFrame, max_broadcast: int = 2**20, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    ``base_score`` is the sum over tokens of log10((count + 1) / (N + V + 1)), where N and V are the total and
    distinct token counts in ``counts``. Null or empty text contains only the end token. Only words with a relative
    frequency of at least 1 / ``max_broadcast`` are broadcast, which caps their number at ``max_broadcast``.
    """
    spark = docs.sparkSession
    total, vocab_size = counts.agg(coalesce(F.sum("count"), lit(0)), count("*")).first()
    is_frequent = (col("count") >= total / max_broadcast) & (
        octet_length("value") <= _MAX_BROADCAST_WORD_LENGTH
    )
    frequent = counts.filter(is_frequent).toArrow()
    get_model = batches.broadcast_model(
        spark,
        FrequentTokenScorer(
            frequent["value"].combine_chunks(),
            np.log10(frequent["count"].to_numpy() + 1),
        ),
    )
    return_type = "struct<n_tokens:long,log_counts:double,rare:array<string>>"
    score_udf = batches.text_udf(lambda texts: get_model().settle(texts), return_type)

    # The generated row IDs are stable because they are materialized with the rows.
    id_col, freq_col, rare_col = map(private_name, ("row", "own", "rest"))
    rows = materialize(
        docs.withColumn(freq_col, score_udf(text))
        .drop(text)
        .withColumn(id_col, monotonically_increasing_id())
    )
    rare = rows.select(id_col, explode(col(freq_col).rare).alias("value")).join(
        counts.filter(~is_frequent), "value"
    )
    rare_stats = struct(
        count("*").alias("n_known"), F.sum(log10(col("count") + 1)).alias("log_counts")
    )
    freq_stats = (
        col(freq_col)
        .withField("n_frequent", col(freq_col).n_tokens - size(col(freq_col).rare))
        .dropFields("rare")
    )
    joined = rows.withColumn(freq_col, freq_stats).join(
        rare.groupBy(id_col).agg(rare_stats.alias(rare_col)), id_col, "left"
    )

    n_tokens = col(freq_col).n_tokens
    log_counts = col(freq_col).log_counts + coalesce(col(rare_col).log_counts, lit(0.0))
    fields = struct(
        n_tokens.alias("n_tokens"),
        (col(freq_col).n_frequent + coalesce(col(rare_col).n_known, lit(0))).alias(
            "n_known"
        ),
        lit(total).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * float(np.log10(total + vocab_size + 1))).alias(
            "base_score"
        ),
    )
    return expand_struct(joined, fields).drop(id_col, freq_col, rare_col)
