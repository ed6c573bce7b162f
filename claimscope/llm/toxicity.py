"""Toxicity detection with a classifier chain (Read et al., 2011).

The chain has one linear model per category. Each model's features are the text's words, stems and length, plus
the probabilities predicted by earlier models. Training uses out-of-fold probabilities, so that they come from
models that have not seen the example, just as at inference time. The last category is the overall toxicity label.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    element_at,
    inline,
    sqrt,
    struct,
    xxhash64,
)

from claimscope.functions.columns import any_of, array_literal
from claimscope.llm import batches
from claimscope.llm.columns import expand_struct
from claimscope.llm.labelled import sample_labelled_docs
from claimscope.llm.logistic import SparseColumn, fit_lasso, sigmoid
from claimscope.sources.scratch import materialize

# Common English seed words per abuse category. Used only to categorise toxic examples, never to score a text.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab"),
}

# Word prefixes of these lengths are also features, so that unseen forms of a known word are recognised.
STEM_BYTES = (4, 5, 6, 7, 8)

# Candidate lasso penalties, strongest first, and candidate decision thresholds, in tie-break order.
PENALTIES = (4.0, 2.0, 1.0, 0.5)
THRESHOLDS = (0.3, 0.2, 0.4, 0.5)

# Cost of a false negative relative to a false positive. Toxic examples are the minority class.
FALSE_NEGATIVE_COST = 2

# A feature is passed to the lasso only if it clears this z-score (a one-sided test at 5%) and this odds ratio for
# some category. This excludes common words of a language that happens to have a higher rate of abuse.
_Z_CRITICAL = 1.645
_MIN_ODDS_RATIO = 3

# A fit has converged once no weight update could reduce the total loss by this much.
_TOLERANCE = 0.01

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Curly quotes, dashes, guillemets and other non-ASCII punctuation and whitespace.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSEGMENTED_SCRIPTS = r"[\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"


class ToxicityChain(NamedTuple):
    """A fitted classifier chain.

    Row i of ``weights`` holds model i's coefficients for ``features``, followed by the one for text length. Row i of
    ``links`` holds its coefficients for earlier categories. Counts are scaled as log2(1 + n). A text is toxic if the
    probability of the last category exceeds ``threshold``.
    """

    categories: list[str]
    features: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    intercepts: np.ndarray
    threshold: float = THRESHOLDS[0]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per text and one column per category. Texts without words get zeros."""
        rows, hashes, n_words = word_features(texts)
        columns = pc.index_in(hashes, pa.array(self.features)).fill_null(-1).to_numpy()
        is_known = columns >= 0
        width = max(len(self.features), 1)
        flat_indices, counts = np.unique(
            rows[is_known] * width + columns[is_known], return_counts=True
        )
        rows, columns = np.divmod(flat_indices, width)
        probs = np.zeros((len(texts), len(self.categories)))
        for i, weights in enumerate(self.weights):
            logits = np.bincount(
                rows, weights[columns] * _log_scale(counts), len(texts)
            ) + weights[-1] * _log_scale(n_words)
            probs[:, i] = sigmoid(logits + probs @ self.links[i] + self.intercepts[i])
        return probs * (n_words > 0)[:, None]


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and 64-bit hashes of all lowercased words, then all stems, and each text's word count."""
    spaced = pc.replace_substring_regex(
        texts.fill_null(""), f"{_UNICODE_PUNCTUATION}|({_UNSEGMENTED_SCRIPTS})", r" \1 "
    )
    data, offsets = batches.text_bytes(
        pc.utf8_replace_slice(pc.utf8_lower(spaced), 0, 0, " ")
    )
    data = np.append(data, np.zeros(8, np.uint8))
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[data])) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    word_offsets = np.searchsorted(starts, offsets)

    byte_windows = batches.sliding_uint64(data)
    prefixes = byte_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    rows = [batches.segment_ids(word_offsets)]
    hashes = [prefixes + _hash_suffixes(byte_windows, starts, lengths)]
    for stem_length in STEM_BYTES:
        longer_words = np.flatnonzero(lengths > stem_length)
        rows.append(rows[0][longer_words])
        hashes.append(~(prefixes[longer_words] & _PREFIX_MASKS[stem_length]))
    return (
        np.concatenate(rows),
        np.concatenate(hashes).view(np.int64),
        np.diff(word_offsets),
    )


def _hash_suffixes(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word's bytes after the first eight, in 8-byte chunks mixed with their offsets."""
    offsets = batches.lengths_to_offsets((lengths - 1) // 8)
    word_ids = batches.segment_ids(offsets)
    byte_pos = 8 * (np.arange(len(word_ids)) - offsets[word_ids] + 1)
    chunks = (
        byte_windows[starts[word_ids] + byte_pos]
        & _PREFIX_MASKS[np.minimum(lengths[word_ids] - byte_pos, 8)]
    )
    hashes = np.zeros(len(starts), np.uint64)
    np.add.at(
        hashes,
        word_ids,
        batches.mix64(batches.mix64(chunks) + byte_pos.astype(np.uint64)),
    )
    return hashes


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    max_examples: int = 20_000,
    folds: int = 3,
    penalties: Sequence[float] = PENALTIES,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityChain:
    """Fit the classifier chain on at most ``max_examples`` labelled documents.

    ``categories`` names the binary columns of ``labels`` in chain order, with the overall label last. For labels
    that don't distinguish types of abuse, ``seeds`` prepends extra categories: a toxic example belongs to each one
    whose seed words it contains, or to 'other' if it contains none (e.g. in another language). The lasso selects
    from all words and stems significantly associated with a category, with no cap on their number. The penalty and
    decision threshold are chosen by cross-validation. Unless the sample has both toxic and non-toxic examples,
    the returned chain classifies everything as non-toxic.
    """
    featurize = batches.text_udf(
        _bag_of_words, "struct<features:array<long>,counts:array<int>,n_words:long>"
    )
    sample = sample_labelled_docs(
        docs, labels, categories, featurize, max_examples, seed, key, text
    )
    # Deduplicate texts to prevent leakage across folds.
    first = F.min(struct("draw", "description")).alias("first")
    sample = sample.groupBy(xxhash64("description"), "labels").agg(first)
    sample = sample.select("first.draw", "first.description.*", "labels")
    seed_labels = _seeded_categories(seeds)
    flags = array(*seed_labels.values()).cast("array<int>")
    sample = materialize(sample.withColumn("labels", concat(flags, "labels")))
    names = [*seed_labels, *categories]

    examples = sample.select("draw", "labels", "n_words").toArrow().sort_by("draw")
    targets = pc.list_flatten(examples["labels"]).to_numpy().reshape(-1, len(names)) > 0
    if targets[:, -1].all() or not targets[:, -1].any():
        empty_params = (
            np.zeros(0, np.int64),
            np.zeros((len(names), 1)),
            np.zeros((len(names), len(names))),
        )
        return ToxicityChain(names, *empty_params, np.full(len(names), -np.inf))
    features, columns = _select_significant_features(
        sample, examples["draw"].to_numpy(), targets.mean(axis=0)
    )
    return _fit_chain(
        names,
        features,
        columns,
        _log_scale(examples["n_words"].to_numpy()),
        targets,
        folds,
        penalties,
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, text: str = "text"
) -> DataFrame:
    """Add ``p_<category>`` per category, ``score`` (the last probability) and ``is_toxic`` (score above threshold).

    Neither words nor texts are truncated. Null text or text without words scores 0. Duplicate rows get the same
    scores, empty input returns no rows, and existing columns with these names are overwritten.
    """
    return expand_struct(docs, _make_score_udf(docs.sparkSession, chain)(text))


def drop_toxic(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving the input schema."""
    return docs.filter(~_make_score_udf(docs.sparkSession, chain)(text).is_toxic)


def _make_score_udf(spark: SparkSession, chain: ToxicityChain) -> Callable[..., Column]:
    get_model = batches.broadcast_model(spark, chain)
    threshold = chain.threshold
    names = [f"p_{name}" for name in chain.categories]

    def score(texts: pa.Array) -> pa.Array:
        probs = get_model().probabilities(texts).T.copy()
        return batches.struct_array(
            is_toxic=probs[-1] > threshold, score=probs[-1], **dict(zip(names, probs))
        )

    return_fields = ",".join(
        ["is_toxic:boolean", "score:double", *(f"`{name}`:double" for name in names)]
    )
    return batches.text_udf(score, f"struct<{return_fields}>")


def _log_scale(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _bag_of_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct features, their counts and the total word count."""
    rows, hashes, n_words = word_features(texts)
    vocab, feature_ids = np.unique(hashes, return_inverse=True)
    flat_indices, counts = np.unique(
        rows * len(vocab) + feature_ids, return_counts=True
    )
    rows, feature_ids = np.divmod(flat_indices, max(len(vocab), 1))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    features = batches.list_array(vocab[feature_ids], offsets)
    counts = batches.list_array(counts.astype("i4"), offsets)
    return batches.struct_array(features=features, counts=counts, n_words=n_words)


def _seeded_categories(seeds: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Build a membership flag per category. Every toxic example gets at least one, so all abuse types are modelled."""
    has_seed = {
        name: arrays_overlap("features", _seed_features(words))
        for name, words in seeds.items()
    }
    fallback = {"other": ~any_of(has_seed.values())} if seeds else {}
    return {
        name: condition & (element_at("labels", -1) > 0)
        for name, condition in (has_seed | fallback).items()
    }


def _seed_features(words: Sequence[str]) -> Column:
    return array_literal(
        word_features(pa.array(words, pa.string()))[1][: len(words)].tolist(), "long"
    )


def _select_significant_features(
    sample: DataFrame, sample_keys: np.ndarray, base_rates: np.ndarray
) -> tuple[np.ndarray, list[SparseColumn]]:
    """Return the sorted features significantly associated with any category, and a sparse column for each."""

    def is_above_chance(label_index: int, rate: float) -> Column:
        precision = count_if(col("labels")[label_index] > 0) / count("*")
        z_score = (precision - rate) * sqrt(count("*") / (rate * (1 - rate)))
        return (z_score > _Z_CRITICAL) & (
            precision * (1 - rate) >= _MIN_ODDS_RATIO * rate * (1 - precision)
        )

    tests = [
        is_above_chance(i, rate)
        for i, rate in enumerate(base_rates.tolist())
        if 0 < rate < 1
    ]
    entries = sample.select(
        "draw",
        "labels",
        inline(arrays_zip("features", "counts")).alias("feature", "count"),
    )
    is_significant = (count("*") > 1) & any_of(tests)
    significant = (
        entries.groupBy("feature")
        .agg(is_significant.alias("is_significant"))
        .filter("is_significant")
    )
    entries = (
        entries.join(materialize(significant.select("feature")), "feature", "semi")
        .drop("labels")
        .toArrow()
    )
    entries = entries.sort_by([("feature", "ascending"), ("draw", "ascending")])
    features, starts = np.unique(entries["feature"].to_numpy(), return_index=True)
    rows = sample_keys.searchsorted(entries["draw"].to_numpy())
    values = _log_scale(entries["count"].to_numpy())
    return features, list(zip(np.split(rows, starts)[1:], np.split(values, starts)[1:]))


def _fit_chain(
    names: list[str],
    features: np.ndarray,
    columns: list[SparseColumn],
    lengths: np.ndarray,
    targets: np.ndarray,
    folds: int,
    penalties: Sequence[float],
) -> ToxicityChain:
    # Centre the length feature to decorrelate it from the intercept, so the fit converges in a few iterations.
    all_rows = np.arange(len(targets))
    mean_length = lengths.sum() / max(len(lengths), 1)
    columns, width = [*columns, (all_rows, lengths - mean_length)], len(columns) + 1
    weights = np.zeros((len(names), width + len(names)))
    intercepts = np.zeros(len(names))
    # Constrain word weights to be non-negative. Otherwise padding with benign words could mask abuse.
    fitters = [
        partial(fit_lasso, penalty=p, non_negative=len(features), tolerance=_TOLERANCE)
        for p in penalties
    ]
    fit = _select_fit_by_cv(columns, targets[:, -1].astype(float), folds, fitters)
    for i, labels in enumerate(targets.T.astype(float)):
        weights[i, : len(columns)], intercepts[i], _ = fit(
            columns, labels, all_rows >= 0
        )
        columns.append(
            (all_rows, probs := predict_out_of_fold(columns, labels, folds, fit))
        )
    intercepts -= mean_length * weights[:, width - 1]
    threshold = min(
        THRESHOLDS,
        key=lambda t: np.where(
            labels, FALSE_NEGATIVE_COST * (probs <= t), probs > t
        ).sum(),
    )
    return ToxicityChain(
        names, features, weights[:, :width], weights[:, width:], intercepts, threshold
    )


def _select_fit_by_cv(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    folds: int,
    fitters: Sequence[Callable],
) -> Callable:
    """Try the fitters in order until the out-of-fold squared error increases, and return the best one so far."""
    best_fit, best_error = fitters[0], np.inf
    for fit in fitters:
        if (
            error := np.square(
                predict_out_of_fold(columns, labels, folds, fit) - labels
            ).sum()
        ) > best_error:
            break
        best_fit, best_error = fit, error
    return best_fit


def predict_out_of_fold(
    columns: Sequence[SparseColumn], labels: np.ndarray, folds: int, fit: Callable
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    probs = np.zeros(len(labels))
    for fold in range(folds):
        held_out = np.arange(len(labels)) % folds == fold
        probs[held_out] = sigmoid(fit(columns, labels, ~held_out)[2][held_out])
    return probs
