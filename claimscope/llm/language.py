"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from claimscope.llm import batches
from claimscope.llm.columns import expand_struct

UNDETERMINED = "und"

_BLOCK_SIZE = 1 << 17

# A language's rarest n-grams, up to this fraction of its total training count, are treated as unfamiliar.
_RARE_NGRAM_FRACTION = 0.002

# Smooth familiarity with this pseudo-count of typical n-grams, so very short texts are not penalised.
_PRIOR_NGRAMS = 10


class LanguageModel(NamedTuple):
    """A sparse matrix of log probabilities, with one row per language and one column per hash bucket (``width``).

    Each row is a baseline for unseen n-grams (``log_floors``) plus ``gains`` at the indices in ``columns``. An n-gram
    is familiar in a language if its gain exceeds the ``familiar_gains`` threshold. ``typical_shares`` is the expected
    fraction of highest-order n-grams that are familiar in texts of that language.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_floors: np.ndarray
    columns: list[np.ndarray]
    gains: list[np.ndarray]
    familiar_gains: np.ndarray
    typical_shares: np.ndarray
    is_seen: np.ndarray
    longest: int

    @property
    def width(self) -> int:
        return len(self.is_seen)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, with its posterior probability and familiarity score."""
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        valid_idx = np.flatnonzero(has_letter & bool(self.languages))
        lang_ids, (posterior, familiarity) = np.full(
            len(texts), len(self.languages)
        ), np.zeros((2, len(texts)))
        if len(valid_idx):
            log_likelihoods, familiar_counts, lengths = self._sums(texts)
            log_joint = log_likelihoods[valid_idx] + self.log_priors
            lang_ids[valid_idx] = log_joint.argmax(axis=1)
            posterior[valid_idx] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            scaled_counts = (
                familiar_counts[valid_idx, lang_ids[valid_idx]]
                / self.typical_shares[lang_ids[valid_idx]]
            )
            familiarity[valid_idx] = np.minimum(
                (scaled_counts + _PRIOR_NGRAMS) / (lengths[valid_idx] + _PRIOR_NGRAMS),
                1,
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return batches.struct_array(
            lang_pred=labels,
            score=posterior,
            familiarity=familiarity,
            has_letter=has_letter,
        )

    def _sums(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log likelihoods, familiar highest-order n-gram counts and text lengths.

        The first two are indexed by text and language. Lengths are measured in n-gram positions.
        """
        gain_sums, familiar_counts = np.zeros((2, len(texts), len(self.languages)))
        (seen_counts, lengths), dense_row = np.zeros((2, len(texts))), np.zeros(
            self.width, np.float32
        )
        for rows, offsets, hashes in hashed_ngrams(texts, self.longest, self.width):
            lengths[rows] += np.diff(offsets)
            seen_counts[rows] += batches.segment_sums(
                self.is_seen.take(hashes).sum(axis=0, dtype=np.uint8), offsets
            )
            for lang_id, (columns, gains) in enumerate(zip(self.columns, self.gains)):
                dense_row[columns] = gains
                ngram_gains, dense_row[columns] = dense_row.take(hashes), 0
                gain_sums[rows, lang_id] += batches.segment_sums(
                    ngram_gains.sum(axis=0), offsets
                )
                familiar_counts[rows, lang_id] += batches.segment_sums(
                    ngram_gains[-1] > self.familiar_gains[lang_id], offsets
                )
        # Ignore n-grams unseen in every language, which would otherwise favour the one with the least training data.
        return (
            gain_sums + np.outer(seen_counts, self.log_floors),
            familiar_counts,
            lengths,
        )


def hashed_ngrams(
    texts: pa.Array, max_n: int, num_buckets: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the hashed n-grams of the lower-cased texts, in blocks with a bounded number of characters.

    Each block is a tuple of the slice of texts it overlaps, their offsets within the block, and a matrix with one
    column per position, holding the hashes of the n-grams of length 1 to ``max_n`` that end there. Each text is
    padded with spaces on both sides.
    """
    padding = " " * (max_n - 1)
    data, offsets = batches.text_bytes(texts)
    lowered = [
        data[start:stop].tobytes().decode(errors="replace").lower()
        for start, stop in zip(offsets, offsets[1:])
    ]
    code_points = np.frombuffer(
        padding.join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
    )
    offsets = batches.lengths_to_offsets(
        np.array([len(text) + len(padding) for text in lowered], np.int64)
    )
    shift = np.uint64(65 - num_buckets.bit_length())
    for start in range(0, offsets[-1], _BLOCK_SIZE):
        stop = min(start + _BLOCK_SIZE, offsets[-1])
        block = code_points[start : stop + len(padding)].astype(np.uint64)
        hashes = np.empty((max_n, stop - start), np.uint64)
        state = np.ones(stop - start, np.uint64)
        for lag in range(max_n):
            state += block[len(padding) - lag : len(block) - lag]
            state *= batches.GOLDEN_RATIO_64
            np.right_shift(state, shift, out=hashes[lag])
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        yield slice(first, last + 1), offsets[first : last + 2].clip(
            start, stop
        ) - start, hashes.view(np.int64)


def fit_language_model(
    docs: DataFrame,
    max_n: int = 3,
    hash_bits: int = 18,
    smoothing: float = 0.1,
    max_cells: int = 2**24,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit the model on n-gram counts from all documents with a non-null text and language.

    Only non-zero cells are stored, so a spurious label adds almost no overhead. The model is broadcast, so more than
    ``max_cells`` non-zero cells raises a ``ValueError``. A model with no languages predicts ``und`` for every text.
    """
    examples = docs.select(
        col(lang).cast("string").alias("lang"), col(text).alias("text")
    )
    num_buckets = 2**hash_bits
    lang_counts = sorted(
        examples.dropna().groupBy("lang").count().limit(max_cells + 1).collect()
    )
    languages = [row.lang for row in lang_counts]
    doc_counts = np.array([row["count"] for row in lang_counts], float)
    cells = batches.sum_counts(
        examples.dropna(), _make_ngram_counter(languages, max_n, num_buckets), "long"
    )
    cells = cells.limit(max_cells + 1).toArrow().sort_by("value")
    if len(cells) > max_cells:
        raise ValueError(
            f"The {len(languages)} values of {lang} have over {max_cells} n-grams; are they languages?"
        )

    (lang_ids, columns), counts = (
        np.divmod(cells["value"].to_numpy(), num_buckets),
        cells["count"].to_numpy(),
    )
    is_seen = np.bincount(columns, minlength=num_buckets) > 0
    gains = np.log1p(counts / smoothing).astype(np.float32)
    row_slices = [
        slice(*bounds)
        for bounds in pairwise(np.searchsorted(lang_ids, np.arange(len(languages) + 1)))
    ]
    rare_cutoffs, rare_fractions = np.reshape(
        [_rare_ngram_cutoff(counts[row]) for row in row_slices], (-1, 2)
    ).T
    return LanguageModel(
        languages,
        log_priors=np.log(doc_counts / max(doc_counts.sum(), 1)),
        log_floors=-np.log(
            np.bincount(lang_ids, counts, len(languages)) / smoothing
            + max(is_seen.sum(), 1)
        ),
        columns=[columns[row].astype(np.int32) for row in row_slices],
        gains=[gains[row] for row in row_slices],
        familiar_gains=np.log1p(rare_cutoffs / smoothing).astype(np.float32),
        # Assume the worst case, where every unfamiliar n-gram is of the highest order.
        typical_shares=np.maximum(1 - max_n * rare_fractions, _RARE_NGRAM_FRACTION),
        is_seen=is_seen,
        longest=max_n,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, ``familiarity`` and ``has_letter``, using the full text.

    The posterior only compares the trained languages, so it is near 1 even for a long text in an unknown language.
    Such texts have low ``familiarity``: the fraction of highest-order n-grams that are familiar, divided by the
    expected fraction. Null texts, texts with no letters, and all texts under a model with no languages get ``und``
    and zero scores. Ties go to the first language in code point order. Duplicate rows get identical results, empty
    input returns no rows, and existing columns with the same names are overwritten.
    """
    return expand_struct(docs, _make_predict_udf(docs.sparkSession, model)(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    min_familiarity: float = 0.65,
    wanted: Iterable[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows that are in a ``wanted`` language (by default, any trained language) and meet both thresholds.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    prediction = _make_predict_udf(docs.sparkSession, model)(text)
    if not model.languages:
        return docs.filter(prediction.has_letter)
    is_confident = (prediction.score >= min_score) & (
        prediction.familiarity >= min_familiarity
    )
    return docs.filter(
        prediction.lang_pred.isin(list(wanted or model.languages)) & is_confident
    )


def _rare_ngram_cutoff(counts: np.ndarray) -> tuple[float, float]:
    """Return the count at or below which a language's n-grams are unfamiliar, and their fraction of the total count.

    N-grams seen only once are always unfamiliar.
    """
    sorted_counts = np.sort(counts)
    total = max(sorted_counts.sum(), 1)
    cutoff = max(
        sorted_counts[np.cumsum(sorted_counts) > _RARE_NGRAM_FRACTION * total].min(
            initial=total
        )
        - 1,
        1,
    )
    return cutoff, sorted_counts[sorted_counts <= cutoff].sum() / total


def _make_predict_udf(
    spark: SparkSession, model: LanguageModel
) -> Callable[..., Column]:
    get_model = batches.broadcast_model(spark, model)
    return_type = (
        "struct<lang_pred:string,score:double,familiarity:double,has_letter:boolean>"
    )
    return batches.text_udf(lambda texts: get_model().predict(texts), return_type)


def _make_ngram_counter(languages: list[str], max_n: int, num_buckets: int) -> Callable:
    def count_ngrams(examples: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        lang_ids = pc.index_in(examples["lang"], pa.array(languages, pa.string()))
        for lang_id in lang_ids.drop_null().unique().to_pylist():
            counts = np.zeros(num_buckets, np.int64)
            for text_slice in batches.iter_slices(
                examples["text"].filter(pc.equal(lang_ids, lang_id))
            ):
                for _, _, hashes in hashed_ngrams(text_slice, max_n, num_buckets):
                    counts += np.bincount(hashes.ravel(), minlength=num_buckets)
            yield [lang_id * num_buckets + np.flatnonzero(counts), counts[counts > 0]]

    return count_ngrams
