"""Quality rules: a decision list learned from labelled documents and evaluated as one SQL ``CASE``.

Rules are learned by sequential covering, as in RIPPER (Cohen, 1995). A conjunction of thresholds is grown on
two thirds of the examples and pruned on the rest. The examples it covers are then removed, and the next rule
is learned from the remainder. A document is rejected by the first rule it matches.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, struct

from claimscope.functions.columns import all_of, first_match
from claimscope.llm.columns import bind, expand_struct
from claimscope.llm.labelled import sample_labelled_docs
from claimscope.llm.text_statistics import text_statistics

# Metrics available to rules: a single count from text_statistics, or the ratio of two counts.
METRICS = {
    "n_words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


class Threshold(NamedTuple):
    """The condition ``measure > value`` if ``above``, else ``measure <= value``."""

    measure: str
    above: bool
    value: float

    def holds(self, values):
        """Evaluate the condition on a Spark column or a NumPy array."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    min_precision: float = 0.7,
    min_cover: int = 3,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> list[Rule]:
    """Learn ordered rules that reject documents labelled 0, using at most ``max_examples`` labelled documents.

    Learning stops at the first rule that covers fewer than ``min_cover`` bad examples or has precision below
    ``min_precision``. Returns no rules if either class has no examples. Ties in information gain are broken by
    the widest margin between values, then by metric order.
    """

    def extract_features(column: Column) -> Column:
        return bind(
            text_statistics(column),
            lambda counts: array(*(_compute_metric(counts, name) for name in METRICS)),
        )

    rows = sorted(
        sample_labelled_docs(
            docs, labels, [label], extract_features, max_examples, seed, key, text
        ).collect()
    )
    features = np.array([row.description for row in rows]).reshape(-1, len(METRICS))
    is_bad = np.array([row.labels[0] == 0 for row in rows], bool)
    return sequential_covering(
        dict(zip(METRICS, features.T)), is_bad, min_precision, min_cover
    )


def sequential_covering(
    metrics: dict[str, np.ndarray],
    is_bad: np.ndarray,
    min_precision: float,
    min_cover: int,
) -> list[Rule]:
    """Learn rules by sequential covering. The examples must already be in random order."""
    rules: list[Rule] = []
    remaining = np.ones(len(is_bad), bool)
    while (remaining & is_bad).any() and (remaining & ~is_bad).any():
        prune_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(metrics, is_bad, remaining & ~prune_mask),
            metrics,
            is_bad,
            prune_mask,
        )
        covered_is_bad = (
            is_bad[remaining & _matches_rule(rule, metrics)] if rule else is_bad[:0]
        )
        if (
            covered_is_bad.sum() < max(min_cover, 1)
            or covered_is_bad.mean() < min_precision
        ):
            break
        rules.append(rule)
        remaining &= ~_matches_rule(rule, metrics)
    return rules


def first_violated_rule(rules: Sequence[Rule], counts: Column) -> Column:
    """Return the text of the first rule matching a ``text_statistics`` struct, or null if none matches."""
    cases = [
        (
            all_of(
                threshold.holds(_compute_metric(counts, threshold.measure))
                for threshold in rule
            ),
            " AND ".join(map(str, rule)),
        )
        for rule in rules
    ]
    return first_match(cases).cast("string")


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add the ``text_statistics`` counts and the ``base_failed``, ``broken_rule`` and ``kept`` columns.

    Regardless of the learned rules, a text fails if it has fewer than ``min_words`` words (null and empty texts have
    none) or over ``max_repeat_percent`` percent of them in repeated windows. Others are kept if they violate no rule.
    Duplicate rows get the same result, an empty input gives no rows, and columns with these names are overwritten.
    """
    with_stats = expand_struct(docs, text_statistics(text))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    count_cols = {name for pair in METRICS.values() for name in pair if name}
    violated_rule = first_violated_rule(rules, struct(*sorted(count_cols)))
    return with_stats.withColumns(
        {
            "base_failed": base_failed,
            "broken_rule": violated_rule,
            "kept": ~base_failed & violated_rule.isNull(),
        }
    )


def _compute_metric(counts: Column, name: str) -> Column:
    numerator, denominator = METRICS[name]
    return counts[numerator] / (
        greatest(counts[denominator], lit(1)) if denominator else 1
    )


def _matches_rule(rule: Rule, metrics: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [threshold.holds(metrics[threshold.measure]) for threshold in rule]
    )


def _grow_rule(
    metrics: dict[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add the highest-gain threshold until no good example is covered or no threshold has positive gain."""
    rule: Rule = ()
    while (covered & ~is_bad).any():
        candidates = (
            _find_best_threshold(name, values[covered], is_bad[covered])
            for name, values in metrics.items()
        )
        gain, _, threshold = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule += (threshold,)
        covered = covered & threshold.holds(metrics[threshold.measure])
    return rule


def _find_best_threshold(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Threshold | None]:
    """Return (gain, margin, threshold) for the midpoint split with the highest FOIL gain. The margin breaks ties."""
    levels, level_idx = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, 0.0, None
    n_below = np.cumsum(np.bincount(level_idx))[:-1]
    n_bad_below = np.cumsum(np.bincount(level_idx, is_bad))[:-1]
    n_covered = np.stack([n_below, len(is_bad) - n_below])
    n_bad_covered = np.stack([n_bad_below, is_bad.sum() - n_bad_below])
    gains = n_bad_covered * np.log2(
        np.maximum(n_bad_covered, 1) / n_covered / is_bad.mean()
    )
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = levels[split_idx : split_idx + 2]
    return (
        gains[above, split_idx],
        (high - low) / values.std(),
        Threshold(name, bool(above), float(low + high) / 2),
    )


def _prune_rule(
    rule: Rule,
    metrics: dict[str, np.ndarray],
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule with the highest accuracy on the held-out pruning set."""

    def score_prefix(prefix: Rule) -> int:
        covered_is_bad = is_bad[prune_mask & _matches_rule(prefix, metrics)]
        return 2 * covered_is_bad.sum() - len(covered_is_bad)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
