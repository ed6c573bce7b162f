import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from claimscope.llm import queries
from claimscope.llm.quality import (
    Threshold,
    sequential_covering,
    evaluate_quality,
    learn_rules,
)
from claimscope.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    get_physical_plan,
    generate_text,
    split_words,
    with_colliding_columns,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def get_quality_counts(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_quality_counts_match_reference(spark):
    unique_words = [f"w{i}" for i in range(300_000)]
    half_repeated = " ".join(unique_words[:15] * 2 + unique_words[15:45])
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3_000),
        "a a a a",
        half_repeated,
        half_repeated + " w0 w1 w2",
        "spam " * 100_000,
    ]
    # This many trigrams produce partial hash collisions, which must not be counted as repeats.
    texts.append(" ".join(unique_words))
    rows = collect_sorted_by_id(
        evaluate_quality(make_documents_from_texts(spark, texts), [])
    )
    assert [get_quality_counts(row) for row in rows] == [
        reference_quality_counts(text) for text in texts
    ]
    assert [row.kept for row in rows] == [not row.base_failed for row in rows]


def test_sequential_covering_learns_conjunction_and_single_condition_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3_000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = sequential_covering(
        features,
        true_labels ^ (rng.random(3_000) < 0.02),
        min_precision=0.7,
        min_cover=10,
    )
    assert {frozenset(condition.measure for condition in rule) for rule in rules} == {
        frozenset("ab"),
        frozenset("c"),
    }
    predictions = np.any(
        [
            np.all(
                [condition.holds(features[condition.measure]) for condition in rule],
                axis=0,
            )
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.99


def test_first_matching_rule_is_reported_as_rejection_reason(spark):
    rules = [
        (Threshold("symbols_per_word", True, 0.5),),
        (Threshold("capital_share", True, 0.5),),
    ]
    text = generate_text(2, 80)
    texts = [text, text.upper(), text.upper().replace(" ", "## "), "TOO SHORT"]
    evaluated_df = evaluate_quality(make_documents_from_texts(spark, texts), rules)
    assert [
        (row.kept, row.broken_rule) for row in collect_sorted_by_id(evaluated_df)
    ] == [
        (True, None),
        (False, "capital_share > 0.5"),
        (False, "symbols_per_word > 0.5"),
        (False, "capital_share > 0.5"),
    ]


def test_learned_rules_generalise_to_held_out_documents(spark, book):
    docs = queries.table(spark, book, "documents")
    labels_df = queries.table(spark, book, "labels")
    evaluated_df = evaluate_quality(
        docs, learn_rules(docs, labels_df.filter("doc_id % 3 != 0"))
    )
    rows = (
        evaluated_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.98
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.2


def test_job_evaluates_all_documents_without_python_udfs_or_shuffle(spark, small_book):
    result = queries.quality_rules(spark, small_book)
    texts = [
        row.text
        for row in collect_sorted_by_id(queries.table(spark, small_book, "documents"))
    ]
    assert [get_quality_counts(row) for row in collect_sorted_by_id(result)] == [
        reference_quality_counts(text) for text in texts
    ]
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, 0)], [(0, None), (None, 0), (7, 0)]]
)
def test_learns_no_rules_without_both_label_classes(spark, labels):
    docs = make_documents_from_texts(
        spark, [generate_text(1, 60), generate_text(2, 60)]
    )
    assert (
        learn_rules(
            docs, create_small_dataframe(spark, labels, "doc_id bigint, quality int")
        )
        == []
    )


def test_handles_duplicates_null_keys_column_collisions_and_empty_input(spark):
    docs = with_colliding_columns(
        make_documents(
            spark, [(1, generate_text(1, 60)), (1, generate_text(1, 60)), (None, None)]
        )
    )
    rows = collect_sorted_by_id(evaluate_quality(docs, []))
    assert [(row.doc_id, row.kept, row.score) for row in rows] == [
        (1, True, "own")
    ] * 2 + [(None, False, "own")]
    assert evaluate_quality(docs.limit(0), []).isEmpty()


def reference_first_rule(examples):
    """Grow a rule by trying all thresholds on two thirds of each class; return the prefix scoring best on the rest."""
    pruning_set = [
        row
        for label in (True, False)
        for row in [row for row in examples if row["bad"] == label][2::3]
    ]
    covered, rule = [row for row in examples if row not in pruning_set], ()

    def filter_rows(conditions, rows):
        return [
            row
            for row in rows
            if all(condition.holds(row[condition.measure]) for condition in conditions)
        ]

    def compute_foil_gain(condition):
        labels = [row["bad"] for row in filter_rows([condition], covered)]
        base_rate = np.mean([row["bad"] for row in covered])
        return sum(labels) and sum(labels) * math.log2(np.mean(labels) / base_rate)

    while not all(row["bad"] for row in covered):
        intervals = [
            (name, pair)
            for name in "xy"
            for pair in pairwise(sorted(row[name] for row in covered))
        ]
        best = max(
            (
                Threshold(name, above, sum(pair) / 2)
                for name, pair in intervals
                for above in (False, True)
            ),
            key=compute_foil_gain,
        )
        rule, covered = (*rule, best), filter_rows([best], covered)
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: sum(
            1 if row["bad"] else -1 for row in filter_rows(prefix, pruning_set)
        ),
    )


@pytest.mark.parametrize("seed", range(3))
def test_rule_growing_and_pruning_match_exhaustive_threshold_search(seed):
    x, y, noise = np.random.default_rng(seed).random((3, 300))
    is_bad = ((x > 0.6) & (y <= 0.5)) ^ (noise < 0.05)
    examples = [dict(zip(("x", "y", "bad"), values)) for values in zip(x, y, is_bad)]
    assert sequential_covering({"x": x, "y": y}, is_bad, 0.7, 3)[
        0
    ] == reference_first_rule(examples)
