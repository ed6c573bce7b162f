import math
import os
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from claimscope.llm import queries
from claimscope.llm.pieces import (
    DEFAULT_MODEL,
    UNKNOWN_TEXT,
    WHITESPACE_MARKER,
    decode_documents,
    encode_documents,
    load_piece_model,
)
from claimscope.llm.trie import build_trie, find_prefix_matches
from claimscope.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark)


def build_unigram_model_file(scores):
    """Serialise a unigram model from synthetic pieces, with byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    pieces += [
        encode_piece(text.replace(" ", WHITESPACE_MARKER), score, 1)
        for text, score in scores.items()
    ]
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, unigram_with_fallback),
            encode_field(3, preserve_whitespace),
        ]
    )


def test_trie_finds_every_key_at_every_position():
    rng = random.Random(0)
    keys = sorted(
        {bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 5))) for _ in range(300)}
    )
    data = bytes(rng.choices(b"\x00abc\xff", k=400))
    trie = build_trie({key: i for i, key in enumerate(keys)})
    matches = find_prefix_matches(
        trie, np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (start, keys[i])
        for _, starts, values in matches
        for start, i in zip(starts, values)
    }
    assert actual == {
        (start, key)
        for key in keys
        for start in range(len(data))
        if data.startswith(key, start)
    }


def test_unigram_token_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    vocab = (
        {"".join(rng.choices("ab é", k=rng.randint(1, 4))) for _ in range(120)}
        | set("ab é")
        | {"a漢"}
    )
    # Multiples of 1/64 sum without rounding error, so both implementations see the same ties.
    model_proto = build_unigram_model_file(
        {text: -rng.randint(64, 640) / 64 for text in sorted(vocab)}
    )
    (tmp_path / "made_up.model").write_bytes(model_proto)
    texts = [
        "".join(rng.choices("aabb  é漢\n🙂", k=rng.randint(1, 60))) for _ in range(300)
    ]
    piece_model = load_piece_model(spark, str(tmp_path / "made_up.model"))
    assert piece_model.encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_encode_selects_highest_scoring_segmentation(model):
    pieces = model.spellings.to_pylist()
    byte_ids = set(model.byte_ids.tolist())
    scores = {
        text: model.scores[i]
        for i, text in enumerate(pieces)
        if i not in byte_ids and i > 2
    }
    texts = [
        generate_text(seed, 15, lang).replace("\n", "   ")
        for seed in range(10)
        for lang in ("en", "de", "fr")
    ]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        data, best_scores = f" {text}".encode(), [0]
        for end in range(1, len(data) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(data[start:end], -math.inf)
                    for start in range(end)
                )
            )
        assert model.scores[ids].sum() == best_scores[-1]


@pytest.mark.parametrize("units", [" ", "-", "=-*", "etao", ["ов", "на"]])
def test_long_run_without_split_points_matches_reference_viterbi(model, units):
    pieces = model.spellings.to_pylist()
    byte_ids = set(model.byte_ids.tolist())
    vocab = {text: i for i, text in enumerate(pieces) if i not in byte_ids and i > 2}
    max_length = max(map(len, vocab))
    scores = model.scores.tolist()
    text = "first " + "".join(random.Random(2).choices(units, k=40_001)) + " last"
    data = f" {text}".encode()
    best = {0: (0, 0, None)}
    for end in range(1, len(data) + 1):
        edges = (
            (start, vocab.get(data[start:end]))
            for start in range(max(end - max_length, 0), end)
            if start in best
        )
        if paths := [
            (best[start][0] + scores[piece_id], end - start, piece_id)
            for start, piece_id in edges
            if piece_id is not None
        ]:
            best[end] = max(paths)
    expected, end = [], len(data)
    while end:
        expected.append(best[end][2])
        end -= best[end][1]
    assert model.encode(pa.array(["short", text, None, text])).to_pylist()[1:] == [
        expected[::-1],
        None,
        expected[::-1],
    ]


@pytest.mark.parametrize("character", " -")
def test_megabyte_run_encodes_in_bounded_memory_and_round_trips(model, character):
    texts = pa.array([character * 2**20])
    tracemalloc.start()
    try:
        ids = model.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 64 * 2**20
    finally:
        tracemalloc.stop()
    assert model.decode(ids) == texts


def test_encode_decode_round_trip_is_lossless(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000, "de"),
        "<s> <0x41> <unk>",
        " " * 300,
    ]
    encoded_df = encode_documents(make_documents_from_texts(spark, texts), model)
    rows = collect_sorted_by_id(decode_documents(encoded_df.drop("text"), model))
    assert [row.text for row in rows] == texts and all(row.round_trip for row in rows)
    assert [(row.token_ids, row.n_tokens) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert all(row.n_tokens == len(row.token_ids) for row in rows[1:])


def test_sentencepiece_decodes_encoded_ids(model):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    text = "Claims are settled.\nÜber 🦩 ꙮ"
    (ids,) = model.encode(pa.array([text])).to_pylist()
    assert processor.decode(ids) == text and any(map(processor.is_byte, ids))
    assert len(ids) <= 1.2 * len(processor.encode(text))


def test_unknown_ids_and_invalid_utf8_decode_to_placeholders(spark, model):
    rows = [(0, [1, 2]), (1, [int(model.byte_ids[0xFF])]), (2, [-5, None, 10**6])]
    decoded_df = decode_documents(
        create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>"), model
    )
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        "",
        "\N{REPLACEMENT CHARACTER}",
        (UNKNOWN_TEXT * 3)[1:],
    ]


def test_job_encodes_all_documents(spark, small_book):
    rows = queries.sentencepiece_tokens(spark, small_book).collect()
    assert len(rows) == queries.table(spark, small_book, "documents").count()
    assert all(row.round_trip and row.n_tokens for row in rows)


def test_handles_duplicates_null_keys_column_collisions_and_empty_input(spark, model):
    docs = with_colliding_columns(
        make_documents(spark, [(1, "the"), (1, "the"), (None, None)])
    ).withColumnRenamed("size", "n_tokens")
    rows = collect_sorted_by_id(encode_documents(docs, model))
    assert [(row.n_tokens, row.score) for row in rows] == [
        (1, "own"),
        (1, "own"),
        (0, "own"),
    ]
    assert encode_documents(docs.limit(0), model).isEmpty()


def test_arrow_batch_limit_is_set_by_job_but_not_by_encode_documents(
    spark, model, small_book
):
    spark.conf.unset(conf_key := "spark.sql.execution.arrow.maxBytesPerBatch")
    encode_documents(queries.table(spark, small_book, "documents"), model)
    assert spark.conf.get(conf_key, None) is None
    queries.sentencepiece_tokens(spark, small_book)
    assert spark.conf.get(conf_key) == "8m"
