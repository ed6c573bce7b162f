import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from claimscope.llm import context_mixing, queries
from claimscope.llm.context_mixing import (
    ORDERS,
    byte_windows,
    fit_context_model,
    score_documents,
)
from claimscope.llm.unigrams import count_tokens, score_unigrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    generate_text,
    split_words,
    with_colliding_columns,
    write_source,
)
from tests.support import assert_same_rows

TRAINING_TEXTS = [generate_text(seed, 300) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        make_documents_from_texts(spark, TRAINING_TEXTS), stream_windows=3_000
    )


@pytest.fixture(scope="module")
def whole(model):
    return load_model_counts(model)


def load_model_counts(model):
    """Return a local model with the counts collected from all partitions."""
    rows = model.parts.collect()
    columns = (b"".join(row[name] for row in rows) for name in ("windows", "numbers"))
    return model.shared.with_windows(
        *(np.frombuffer(column, np.int64) for column in columns)
    )


def reference_bit_counts(windows, training_texts):
    def get_context_keys(window):
        *context, last_byte = int(window).to_bytes(ORDERS, "little")
        return [
            [(bytes(context[5 - order :]), f"{last_byte:08b}"[:i]) for i in range(8)]
            for order in range(ORDERS)
        ]

    counts = Counter()
    for window, frequency in Counter(
        byte_windows(pa.array(training_texts))[0].tolist()
    ).items():
        for keys in get_context_keys(window):
            for key, bit in zip(keys, f"{window >> 40:08b}"):
                counts[key, bit] += frequency
    bit_counts = [
        [
            [[counts[key, bit] for bit in "01"] for key in keys]
            for keys in get_context_keys(w)
        ]
        for w in windows
    ]
    return np.array(bit_counts).transpose(3, 1, 0, 2)


def reference_score(model, text, in_training):
    """Compute a text's log10 probability bit by bit from raw counts, the learned weights and the probability map."""
    windows = byte_windows(pa.array([text]))[0]
    score = 0.0
    counts = reference_bit_counts(windows, TRAINING_TEXTS)
    for i, window in enumerate(windows):
        node = 1
        for bit_index, bit in enumerate(map(int, f"{window >> 40:08b}")):
            context_counts = counts[:, :, i, bit_index].T - in_training * np.array(
                [1 - bit, bit]
            )
            weights = model.weights[:, 8 * sum(map(any, context_counts)) + bit_index]
            logits = [
                np.clip(math.log((ones + 0.2) / (zeros + 0.2)), -12, 12)
                for zeros, ones in context_counts
            ]
            mixed = np.clip(weights @ logits, -12, 12)
            refined = mixed + np.interp(
                mixed, range(-12, 13), model.shifts.reshape(256, 25)[node]
            )
            score = score - math.log10(1 + math.exp(-refined if bit else refined))
            node = 2 * node + bit
    return score


def tokens_by_hand(text):
    return [*split_words(ascii_lower(text)), None]


def reference_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_by_hand(text))
    total = counts.total()
    return [
        (
            doc_id,
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in enumerate(map(tokens_by_hand, texts))
    ]


def collect_unigram_scores(df):
    return df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    ).collect()


def bits_per_byte(model, texts):
    return np.mean(
        [
            model.cost(byte_windows(pa.array([text]))[0]).mean(dtype=float)
            for text in texts
        ]
    )


@pytest.mark.parametrize("max_broadcast", [1, 200, 2**20])
def test_unigram_scores_are_independent_of_broadcast_limit(spark, max_broadcast):
    training_texts = [*EDGE_CASE_TEXTS, *TRAINING_TEXTS[:5], "END end"]
    texts = [*training_texts, generate_text(99, 200, "fr"), generate_text(98, 20_000)]
    scored_df = score_unigrams(
        make_documents_from_texts(spark, texts),
        count_tokens(make_documents_from_texts(spark, training_texts)),
        max_broadcast,
    )
    assert_same_rows(
        collect_unigram_scores(scored_df),
        reference_unigram_scores(texts, training_texts),
    )


def test_byte_windows_contain_each_byte_and_five_preceding_bytes():
    windows, offsets = byte_windows(pa.array(["  Ab \t cdefg\n", None, "é"]))
    window_bytes = [int(window).to_bytes(ORDERS, "little") for window in windows]
    padded = [b"\n" * 5 + text for text in (b"ab cdefg\n", b"\n", "é\n".encode())]
    assert window_bytes == [
        text[i : i + ORDERS] for text in padded for i in range(len(text) - 5)
    ]
    assert offsets.tolist() == [0, 9, 10, 13]


def test_byte_windows_do_not_cross_document_boundaries():
    texts = [
        *EDGE_CASE_TEXTS,
        *("abcdefg"[:length] for length in range(8)),
        "",
        "é",
        "\0",
        None,
        "last",
    ]
    padded = [
        b"\n" * 5 + " ".join(split_words(ascii_lower(text))).encode() + b"\n"
        for text in texts
    ]
    expected = [
        int.from_bytes(text[i : i + ORDERS], "little")
        for text in padded
        for i in range(len(text) - 5)
    ]
    assert byte_windows(pa.array(texts))[0].tolist() == expected


def test_bit_counts_match_reference_for_all_contexts(whole):
    windows = np.unique(byte_windows(pa.array(TRAINING_TEXTS))[0])
    assert np.array_equal(
        whole.bit_counts(windows), reference_bit_counts(windows, TRAINING_TEXTS)
    )


def test_unseen_contexts_have_zero_counts_in_high_cardinality_corpus(spark):
    # Synthetic noise in which nearly every window is unique. Only the scored text contains digits.
    rng = np.random.default_rng(0)
    noise = [
        rng.integers(97, 123, 10_000, np.uint8).tobytes().decode() for _ in range(40)
    ]
    noise_model = fit_context_model(make_documents_from_texts(spark, noise))
    assert noise_model.n_parts > 1 and noise_model.spectrum[:, 1].sum() > 2**18
    digits = "".join(map(str, rng.integers(0, 10, 2_000)))
    assert (
        not load_model_counts(noise_model)
        .bit_counts(byte_windows(pa.array([digits]))[0][1:])[:, 1:]
        .any()
    )


@pytest.mark.parametrize("context", [b"ering", b"\n\n\n\n\n", b"\xff\x00zq#"])
def test_next_byte_probabilities_sum_to_one(whole, context):
    windows = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    assert (2.0 ** -whole.cost(windows)).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("max_broadcast", [1, 256, 2**21])
def test_scores_match_local_model_regardless_of_broadcast_limit(
    spark, model, whole, max_broadcast
):
    texts = [
        generate_text(1, 20_000),
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(2, 300, "de"),
        "\0" * 9,
    ]
    bit_costs = [
        whole.cost(byte_windows(pa.array([text], pa.string()))[0]).sum(dtype=float)
        for text in texts
    ]
    rows = collect_sorted_by_id(
        score_documents(
            make_documents_from_texts(spark, texts), model, max_broadcast=max_broadcast
        )
    )
    assert [row.score for row in rows] == [-cost * math.log10(2) for cost in bit_costs]


def test_scores_match_reference_when_partitions_span_multiple_tasks(
    spark, model, monkeypatch
):
    monkeypatch.setattr(context_mixing, "ASKED_PER_TASK", 100)
    texts = [
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[1],
        TRAINING_TEXTS[0],
        generate_text(2, 50, "de"),
    ]
    rows = collect_sorted_by_id(
        score_documents(
            make_documents_from_texts(spark, texts),
            model,
            col("doc_id") < 2,
            max_broadcast=500,
        )
    )
    expected = [
        reference_score(model.shared, text, doc_id < 2)
        for doc_id, text in enumerate(texts)
    ]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-4)


def test_training_and_held_out_noise_cost_the_same_and_more_than_prose(spark):
    # Synthetic noise.
    noise = [
        np.random.default_rng(seed)
        .integers(33, 127, 1_000, np.uint8)
        .tobytes()
        .decode()
        for seed in range(12)
    ]
    docs = make_documents_from_texts(spark, noise + TRAINING_TEXTS)
    in_training = col("doc_id") >= 6
    costs = [
        row.bits_per_byte
        for row in collect_sorted_by_id(
            score_documents(
                docs, fit_context_model(docs.filter(in_training)), in_training
            )
        )
    ]
    assert np.mean(costs[6:12]) == pytest.approx(np.mean(costs[:6]), rel=0.02)
    assert min(costs[:12]) > 2 * max(costs[12:])


def test_online_learning_lowers_held_out_cost_and_other_languages_cost_more(whole):
    held_out = [generate_text(seed, 300) for seed in range(100, 120)]
    unrefined = whole._replace(shifts=np.zeros_like(whole.shifts))
    untrained = unrefined._replace(weights=np.full_like(whole.weights, 1.5 / ORDERS))
    assert (
        bits_per_byte(whole, held_out)
        < bits_per_byte(unrefined, held_out)
        < bits_per_byte(untrained, held_out)
        < 2.5
    )
    assert bits_per_byte(whole, [generate_text(1, 300, "de")]) > 2 * bits_per_byte(
        whole, held_out
    )


def test_fit_is_independent_of_partitioning(spark, model):
    refitted = fit_context_model(
        make_documents_from_texts(spark, TRAINING_TEXTS).repartition(5),
        stream_windows=3_000,
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(
            load_model_counts(model), load_model_counts(refitted)
        )
    )


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, model):
    long_text = generate_text(7, 500_000)
    docs = with_colliding_columns(
        make_documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (98, long_text),
                (99, "th"),
                (99, "th"),
                (None, "TH "),
            ],
        )
    )
    rows = collect_sorted_by_id(score_documents(docs, model))
    assert all(-math.inf < row.score < 0 and row.rank == "own" for row in rows)
    assert (
        len({row.score for row in rows[:3]})
        == len({row.score for row in rows[-3:]})
        == 1
    )
    assert rows[-4].n_bytes == len(long_text) + 1
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(score_unigrams(docs, count_tokens(docs)))[-3:]
    ] == [2, 2, 2]


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_df = make_documents_from_texts(spark, [])
    docs = make_documents_from_texts(spark, ["some text"])
    assert score_documents(
        docs, fit_context_model(empty_df)
    ).first().bits_per_byte == pytest.approx(8)
    assert_same_rows(
        collect_unigram_scores(score_unigrams(docs, count_tokens(empty_df))),
        [(0, 3, 0, 0, 0.0)],
    )
    assert score_documents(empty_df, fit_context_model(docs)).isEmpty()
    assert score_unigrams(empty_df, count_tokens(empty_df)).isEmpty()


def test_job_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(40)]
    texts = [
        generate_text(doc_id, 100, "fr" if is_held_out else "en")
        for doc_id, is_held_out in enumerate(held_out)
    ]
    result = queries.language_model_scores(
        spark, write_source(spark, tmp_path, enumerate(texts))
    )
    training_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    assert_same_rows(
        collect_unigram_scores(result), reference_unigram_scores(texts, training_texts)
    )
    assert [
        (row.held_out, row.bits_per_byte > 5) for row in collect_sorted_by_id(result)
    ] == list(zip(held_out, held_out))
