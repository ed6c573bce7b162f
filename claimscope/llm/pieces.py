"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie, with byte fallback.

Each text is prefixed with a space, spaces stand in for the whitespace marker, and the segmentation with the
highest total log score is selected. No normalisation is applied, so every text round-trips exactly. This
includes texts containing the marker character itself, which is encoded with byte fallback.
"""

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from claimscope.llm import batches
from claimscope.llm.columns import expand_struct
from claimscope.llm.long_runs import IMPOSSIBLE, viterbi_backpointers
from claimscope.llm.trie import build_trie, find_prefix_matches

DEFAULT_MODEL = "piece_bpe_32k.model"
WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# A character encoded with byte fallback scores this much below the rarest piece.
FALLBACK_PENALTY = 10.0

# Scores are summed as integer multiples of this unit, so ties do not depend on summation order.
_SCORE_UNIT = 2.0**-16
_LATTICE_BYTES = 1 << 17

# Viterbi is vectorised across spans, one byte per step. Spans longer than this are split into blocks and
# vectorised across those instead, with the same result.
_LONG_RUN_BYTES = 1 << 12


class PieceModel(NamedTuple):
    """``spellings`` and ``scores`` are indexed by id. ``joined[a, b]`` is true if any piece contains that byte pair."""

    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    trie: np.ndarray
    joined: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. An empty text gives an empty list, and null gives null.

        No piece crosses a byte pair that is not ``joined``, so texts are split at those boundaries into spans that
        are segmented independently. Each distinct span, typically a word, is segmented once.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = batches.text_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.ravel()[
            data[:-1].astype(np.uint16) * 256 + data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = batches.binary_array(data, boundaries).dictionary_encode()
        ids = self._segment(spans.dictionary).take(spans.indices)
        token_offsets = batches.list_offsets(ids)[np.searchsorted(boundaries, offsets)]
        return batches.list_array(ids.flatten(), token_offsets, texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. A null list gives null.

        Control pieces produce no text, and null or out-of-range ids decode as the unknown piece. Invalid
        UTF-8 is replaced with U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.unknown_id,
        )
        data, byte_offsets = batches.text_bytes(self.spellings.take(valid_ids))
        raw_texts = batches.binary_array(
            data, byte_offsets[batches.list_offsets(ids)]
        ).to_pylist()
        texts = [raw.removeprefix(b" ").decode(errors="replace") for raw in raw_texts]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _segment(self, spans: pa.Array) -> pa.Array:
        """Return the highest-scoring segmentation of each span, breaking ties by the longest last piece."""
        is_long = pc.binary_length(spans).to_numpy() > _LONG_RUN_BYTES
        short_spans = spans.filter(~is_long)
        ids = [
            self._viterbi(short_spans[chunk])
            for chunk in batches.runs(
                batches.text_bytes(short_spans)[1], _LATTICE_BYTES
            )
        ]
        ids += [
            self._viterbi_in_blocks(np.frombuffer(span.as_buffer(), np.uint8))
            for span in spans.filter(is_long)
        ]
        return pa.concat_arrays(ids).take(
            np.where(
                is_long, len(short_spans) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )

    def _viterbi(self, spans: pa.Array) -> pa.Array:
        data, offsets = batches.text_bytes(spans)
        span_ids = batches.segment_ids(offsets)
        lengths, *columns = zip(*self._edges(data, offsets[1:][span_ids]))
        lengths = np.repeat(lengths, list(map(len, columns[0])))
        starts, ids, scores = map(np.concatenate, columns)

        # Each span has a lattice node before every byte and one at its end.
        source = starts + span_ids[starts]
        target = source + lengths
        depths = starts + lengths - offsets[span_ids[starts]]
        node_offsets = offsets + np.arange(len(offsets))
        best_scores = np.full(node_offsets[-1], np.iinfo(np.int64).min // 2)
        best_scores[node_offsets[:-1]] = 0
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for edges in np.split(depth_order, np.cumsum(np.bincount(depths))):
            np.maximum.at(
                best_scores, target[edges], best_scores[source[edges]] + scores[edges]
            )

        best_edges = np.flatnonzero(best_scores[source] + scores == best_scores[target])
        backpointers = np.full(len(best_scores), -1)
        np.maximum.at(backpointers, target[best_edges], best_edges)
        on_path = np.zeros(len(best_scores), bool)
        nodes = node_offsets[1:] - 1
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = source[backpointers[nodes]]
        return batches.list_array(
            ids[backpointers[on_path]],
            batches.lengths_to_offsets(on_path)[node_offsets],
        )

    def _viterbi_in_blocks(self, span: np.ndarray) -> pa.Array:
        """Return the token ids of one long span, building its lattice one window at a time to limit memory use."""
        max_piece_len = pc.max(pc.binary_length(self.spellings)).as_py()
        prev_scores = np.append(np.full(max_piece_len - 1, IMPOSSIBLE), 0)
        lengths = []
        last_ids = []
        for window_start in range(0, len(span), window_size := _LATTICE_BYTES // 8):
            overlap = min(window_start, max_piece_len)
            data = span[window_start - overlap : window_start + window_size]
            edge_scores = np.full((max_piece_len, len(data)), IMPOSSIBLE)
            piece_ids = np.empty((max_piece_len, len(data)), np.int32)
            for length, starts, ids, scores in self._edges(
                data, np.full(len(data), len(data))
            ):
                ends = starts + length - 1
                edge_scores[-length, ends], piece_ids[-length, ends] = scores, ids
            backpointers, prev_scores = viterbi_backpointers(
                edge_scores.T[overlap:], prev_scores
            )
            lengths += (max_piece_len - backpointers).tolist()
            last_ids.append(piece_ids[backpointers, np.arange(overlap, len(data))])

        on_path = np.zeros(len(span), bool)
        pos = len(span) - 1
        while pos >= 0:
            on_path[pos] = True
            pos -= lengths[pos]
        return pa.array([np.concatenate(last_ids)[on_path]])

    def _edges(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield edges as (length, starts, ids, scores), shortest first. Byte fallback is scored once per character."""
        yield 1, np.arange(len(data)), self.byte_ids[data], self.scores[
            self.byte_ids[data]
        ] * ((data & 0xC0) != 0x80)
        for length, starts, ids in find_prefix_matches(self.trie, data, limits):
            yield length, starts, ids, self.scores[ids]


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a SentencePiece model with byte pieces from any path that Spark can read.

    Defaults to the local file ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. A unigram model's log
    scores are used unchanged. A BPE model has only merge ranks, which ``to_log_probs`` converts to log scores.
    """
    # Import lazily: only model loading needs this package, so the other operators work without it.
    from sentencepiece import SentencePieceProcessor

    if path is None:
        processor = SentencePieceProcessor(
            model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
    else:
        processor = SentencePieceProcessor(
            model_proto=bytes(
                spark.read.format("binaryFile").load(path).first().content
            )
        )
    ids = range(processor.get_piece_size())
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if not all(map(processor.is_byte, byte_ids.tolist())):
        raise ValueError("The model has no byte pieces to fall back on")

    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    piece_bytes = dict.fromkeys(ids, b"") | {processor.unk_id(): UNKNOWN_TEXT.encode()}
    piece_bytes |= {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
    }
    piece_bytes |= {
        piece_id: processor.id_to_piece(piece_id)
        .replace(WHITESPACE_MARKER, " ")
        .encode()
        for piece_id in normal_ids
    }

    log_probs = to_log_probs(
        np.array([processor.get_score(piece_id) for piece_id in normal_ids])
    )
    scores = np.full(len(ids), log_probs.min() - FALLBACK_PENALTY)
    scores[normal_ids] = log_probs
    has_byte_pair = np.zeros((256, 256), bool)
    has_byte_pair[
        tuple(
            zip(
                *{
                    pair
                    for piece_id in normal_ids
                    for pair in zip(piece_bytes[piece_id], piece_bytes[piece_id][1:])
                }
            )
        )
    ] = True
    return PieceModel(
        pa.array(piece_bytes.values(), pa.large_binary()),
        np.rint(scores / _SCORE_UNIT).astype(np.int64),
        byte_ids,
        processor.unk_id(),
        build_trie({piece_bytes[piece_id]: piece_id for piece_id in normal_ids}),
        has_byte_pair,
    )


def to_log_probs(scores: np.ndarray) -> np.ndarray:
    """Convert all-integer scores (ranks) to Zipf log probabilities. Return any other scores unchanged."""
    if (scores != np.rint(scores)).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


def encode_documents(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip`` (whether the ids decode to the text).

    An empty text has no tokens. A null text has null ids and zero counts, and decodes back to null. Texts are
    never truncated, and ties between segmentations are broken by the longest last piece. Duplicate rows get the
    same ids, an empty input gives no rows, and existing columns with these names are overwritten.
    """
    get_model = batches.broadcast_model(docs.sparkSession, model)

    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = get_model()
        ids = tokenizer.encode(texts)
        offsets = batches.list_offsets(ids)
        is_byte = np.isin(ids.flatten().to_numpy(), tokenizer.byte_ids, kind="table")
        return batches.struct_array(
            token_ids=ids,
            n_tokens=np.diff(offsets),
            n_byte_tokens=batches.segment_sums(is_byte, offsets).astype(np.int64),
            round_trip=pc.equal(tokenizer.decode(ids), texts).fill_null(True),
        )

    return_type = "struct<token_ids:array<int>,n_tokens:long,n_byte_tokens:long,round_trip:boolean>"
    return expand_struct(docs, batches.text_udf(encode, return_type)(text))


def decode_documents(
    docs: DataFrame, model: PieceModel, ids: str = "token_ids"
) -> DataFrame:
    """Add ``text`` by decoding the ``ids`` column with ``PieceModel.decode``."""
    get_model = batches.broadcast_model(docs.sparkSession, model)

    def decode(token_ids: pa.Array) -> pa.Array:
        return get_model().decode(token_ids)

    return expand_struct(docs, struct(arrow_udf(decode, "string")(ids).alias("text")))
