"""Language-model scoring by logistic context mixing, as in PAQ (Mahoney, 2005).

Text is predicted bit by bit. For each context of 0 to 5 preceding bytes, exact counts record how often the bit
was 0 or 1. A mixer takes a weighted sum of their log odds, and a gate selects the weight set from the bit position
and the number of known contexts. An adaptive probability map (APM) then refines the result.

Each prediction depends only on a six-byte window, so the corpus is first aggregated into a table of distinct
windows and counts, which grows with the corpus. Contexts of up to two bytes have bounded cardinality and are
broadcast. The table is partitioned by the last three context bytes, which co-locates the counts of longer contexts.

The mixer and APM are trained online in each partition, predicting each window before updating on it, and their
parameters are then averaged. They are frozen during scoring, so scores do not depend on text order. Training and
scoring both use leave-one-out counts, which exclude the byte being predicted. The costs of the most frequent
windows are broadcast. All other windows are shuffled to their partition and scored there.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from claimscope.functions.columns import ColumnOrName
from claimscope.llm import batches
from claimscope.llm.columns import null_to_empty, private_name, expand_struct
from claimscope.llm.logistic import sigmoid
from claimscope.llm.tiles import RequestHandler, cogroup_tiles
from claimscope.sources.scratch import materialize

ORDERS = 6
END = "\n"

_NUM_WEIGHT_SETS = 8 * (ORDERS + 1)
_LOGIT_LIMIT = 12.0
_KNOTS = np.linspace(-_LOGIT_LIMIT, _LOGIT_LIMIT, 25, dtype=np.float32)
_BLOCK_SIZE = 2048
_CONTEXT_BITS = 8 * (ORDERS - 1)

# Bit flag marking a window from the training data, whose own occurrence must be subtracted from the counts.
IN_TRAINING_FLAG = 1 << 8 * ORDERS

# Partitions that receive more window lookups than this are served by multiple tasks.
ASKED_PER_TASK = 2**23

# Number of low orders to broadcast. They have at most 2**8 + 2**16 + 2**24 (context, byte) pairs.
_SHORT_ORDERS = 3

# Number of windows looked up at a time, to keep intermediate arrays small.
_CHUNK_SIZE = 2**14

# Costs are quantized to multiples of this many bits, so their sums are order-independent.
_COST_UNIT = 2.0**-16

# Packed windows of one partition. ``numbers`` holds each window's training count or requesting row ID.
_PACKED_SCHEMA = "part int, windows binary, numbers binary"

# For each byte value, its bits (most significant first) and the prefix-tree node (1 to 255) preceding each bit.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float32
)
_NODES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.intp)


class PredictionState(NamedTuple):
    """Intermediate values from the forward pass over a block of bits."""

    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    upper_share: np.ndarray
    refined: np.ndarray


class ContextModel(NamedTuple):
    """Context counts, mixer ``weights`` (one column per gate) and APM ``shifts``.

    ``keys`` holds sorted (context, byte) pairs, and ``totals`` holds the exclusive prefix sums of their counts.
    """

    keys: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    shifts: np.ndarray

    def with_counts(self, keys: np.ndarray, counts: np.ndarray) -> "ContextModel":
        """Return a copy with counts added for orders above those already present. Duplicate keys are summed."""
        keys, counts = _sum_by_key(keys, counts)
        totals = np.append(self.totals, self.totals[-1] + np.cumsum(counts))
        return self._replace(keys=np.append(self.keys, keys), totals=totals)

    def with_windows(self, windows: np.ndarray, counts: np.ndarray) -> "ContextModel":
        """Return a copy of a low-order model extended with the windows' high-order context counts."""
        for order in range(_SHORT_ORDERS, ORDERS):
            self = self.with_counts(_context_keys(windows, order), counts)
        return self

    def bit_counts(self, windows: np.ndarray) -> np.ndarray:
        """Return the counts of 0 and 1 at each bit, indexed by (bit value, order, window, bit position)."""
        counts = np.empty((2, ORDERS, len(windows), 8), np.float32)
        for order in range(ORDERS):
            keys, inverse = np.unique(
                _context_keys(windows, order), return_inverse=True
            )
            key_counts = np.empty((2, len(keys), 8), np.float32)
            # Bytes sharing a bit prefix form a contiguous key range, with those whose next bit is 1 at the upper end.
            low, high = (
                self.totals[self.keys.searchsorted((keys >> 8) + bound << 8)]
                for bound in (0, 1)
            )
            for bit_pos, shift in enumerate(range(7, -1, -1)):
                middle = self.totals[
                    self.keys.searchsorted((keys >> shift | 1) << shift)
                ]
                key_counts[0, :, bit_pos], key_counts[1, :, bit_pos] = (
                    middle - low,
                    high - middle,
                )
                is_one = keys >> shift & 1 == 1
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
            counts[:, order] = key_counts.take(inverse, axis=1)
        return counts

    def blocks(
        self, windows: np.ndarray, size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive slices of at most ``size`` windows, with their ``bit_counts``."""
        for chunk_start in range(0, len(windows), _CHUNK_SIZE):
            counts = self.bit_counts(windows[chunk_start : chunk_start + _CHUNK_SIZE])
            for start in range(0, counts.shape[2], size):
                block_counts = counts[:, :, start : start + size]
                yield slice(
                    chunk_start + start, chunk_start + start + block_counts.shape[2]
                ), block_counts

    def predict(
        self, windows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, PredictionState]:
        """Return the bits of each window's last byte and their log odds of being 1, given their ``bit_counts``.

        Windows marked with ``IN_TRAINING_FLAG`` have one occurrence subtracted, so they are scored as held-out text.
        """
        last_bytes = windows >> _CONTEXT_BITS & 255
        in_training = np.repeat(windows >= IN_TRAINING_FLAG, 8)
        nodes = _NODES[last_bytes].ravel()
        bits = _BITS[last_bytes].ravel()
        zeros, ones = counts.reshape(2, ORDERS, -1)
        zeros = np.maximum(zeros - in_training * (1 - bits), 0)
        ones = np.maximum(ones - in_training * bits, 0)
        inputs = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2))).clip(
            -_LOGIT_LIMIT, _LOGIT_LIMIT
        )
        gates = (zeros + ones > 0).sum(axis=0) * 8 + np.tile(np.arange(8), len(windows))
        mixed = (
            (self.weights.take(gates, axis=1) * inputs)
            .sum(axis=0)
            .clip(-_LOGIT_LIMIT, _LOGIT_LIMIT - 1e-3)
        )
        upper_share, lower_knot = np.modf(
            (mixed + _LOGIT_LIMIT) / (_KNOTS[1] - _KNOTS[0])
        )
        knots = nodes * len(_KNOTS) + lower_knot.astype(np.intp)
        refined = (
            mixed
            + self.shifts[knots] * (1 - upper_share)
            + self.shifts[knots + 1] * upper_share
        )
        return bits, PredictionState(inputs, gates, mixed, knots, upper_share, refined)

    def cost(self, windows: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of each window's last byte."""
        costs = np.empty(len(windows))
        for block, counts in self.blocks(windows, _BLOCK_SIZE):
            bits, state = self.predict(windows[block], counts)
            nats = np.log1p(np.exp(state.refined * (1 - 2 * bits)))
            costs[block] = nats.reshape(-1, 8).sum(axis=1, dtype=np.float64) / math.log(
                2
            )
        return (np.rint(costs / _COST_UNIT) * _COST_UNIT).astype(np.float32)


class CorpusModel(NamedTuple):
    """A fitted model: ``shared`` holds the low-order counts, mixer and APM, and ``parts`` holds all window counts.

    ``spectrum`` is the frequency spectrum: rows of (count, number of windows), sorted by descending count.
    """

    shared: ContextModel
    parts: DataFrame
    n_parts: int
    spectrum: np.ndarray


class FrequentWindowCosts(NamedTuple):
    """Cost lookup for frequent ``windows``. ``costs`` has a held-out and a training row, ending in 0 for misses."""

    windows: pd.Index
    costs: np.ndarray

    def settle(self, texts: pa.Array, counted: np.ndarray) -> pa.Array:
        """Return each text's byte count, the total cost of its frequent windows, and its unscored rare windows."""
        windows, offsets = byte_windows(texts)
        indices = self.windows.get_indexer(windows)
        in_training = np.repeat(counted, np.diff(offsets))
        rare = np.flatnonzero(indices < 0)
        return batches.struct_array(
            n_bytes=np.diff(offsets),
            bits=batches.segment_sums(
                self.costs[in_training.view(np.uint8), indices], offsets
            ),
            rare=_as_binary(
                windows[rare] | in_training[rare] * IN_TRAINING_FLAG,
                rare.searchsorted(offsets),
            ),
        )


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one integer per predicted byte, with the byte packed above its context, and each text's offset.

    Texts are normalized first: A-Z is lowercased, words are joined by single spaces, and ``END`` is appended.
    """
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    )
    data, offsets = batches.text_bytes(
        pc.binary_join_element_wise(pc.binary_join(words, " "), END, "")
    )
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = (batches.sliding_uint64(padded) >> np.uint64(8 * (8 - ORDERS))).view(
        np.int64
    )

    # A text's first windows overlap the previous text. Replace the overlapping bytes with ``END``.
    starts, lengths = offsets[:-1], np.diff(offsets)
    for pos in range(ORDERS - 1):
        overlap = ORDERS - 1 - pos
        indices = starts[lengths > pos] + pos
        windows[indices] = windows[
            indices
        ] >> 8 * overlap << 8 * overlap | int.from_bytes(END.encode() * overlap)
    return windows, offsets


def fit_context_model(
    docs: DataFrame, stream_windows: int = 250_000, text: str = "text"
) -> CorpusModel:
    """Fit a model on every byte of all documents. An empty corpus gives every bit a probability of 0.5.

    Counts are exact and collision-free at any scale. Each partition holds about ``stream_windows`` windows.
    """
    window_counts = materialize(
        batches.sum_counts(docs.select(text), _count_windows, "long")
    )
    spectrum = (
        window_counts.groupBy("count")
        .agg(count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    spectrum = np.column_stack([column.to_numpy() for column in spectrum.columns])
    n_parts = max(math.ceil(spectrum[:, 1].sum() / stream_windows), 1)
    low_order_counts = batches.sum_counts(
        window_counts, _count_short_contexts, "long"
    ).toArrow()
    untrained = ContextModel(
        np.zeros(0, np.int64),
        np.zeros(1, np.int64),
        np.full((ORDERS, _NUM_WEIGHT_SETS), 1.5 / ORDERS, np.float32),
        np.zeros(256 * len(_KNOTS), np.float32),
    ).with_counts(
        low_order_counts["value"].to_numpy(), low_order_counts["count"].to_numpy()
    )
    get_model = batches.broadcast_model(docs.sparkSession, untrained)

    def pack_counts(counted: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_windows(batch["value"].to_numpy(), batch["count"].to_numpy(), n_parts)
            for batch in counted
        )

    def train_partition(partition: pa.Table) -> pa.Table:
        values, counts = _unpack_windows(partition)
        permutation = np.argsort(batches.mix64(values))
        trained = learn_online(
            get_model().with_windows(values, counts),
            values[permutation],
            counts[permutation],
        )
        values = np.concatenate([trained.weights.ravel(), trained.shifts]).astype(float)
        return pa.table({"place": np.arange(len(values)), "value": values})

    model = CorpusModel(
        untrained,
        window_counts.mapInArrow(pack_counts, _PACKED_SCHEMA),
        n_parts,
        spectrum,
    )
    if not len(spectrum):
        return model
    # Decimal sums are order-independent, so reruns are bit-for-bit reproducible.
    params = (
        model.parts.groupBy("part")
        .applyInArrow(train_partition, "place long, value double")
        .groupBy("place")
    )
    params = params.agg(
        avg(col("value").cast("decimal(18,9)")).cast("float").alias("value")
    )
    weights, shifts = np.split(
        params.toArrow().sort_by("place")["value"].to_numpy(),
        [ORDERS * _NUM_WEIGHT_SETS],
    )
    return model._replace(
        shared=untrained._replace(
            weights=weights.reshape(ORDERS, _NUM_WEIGHT_SETS), shifts=shifts
        )
    )


def learn_online(
    model: ContextModel,
    windows: np.ndarray,
    counts: np.ndarray,
    learning_rate: float = 0.05,
    block_size: int = 256,
) -> ContextModel:
    """Train the mixer and APM in one pass, predicting each mini-batch of windows before updating on it.

    Minimizes coding cost with AdaGrad, so each parameter's step size shrinks as its squared gradients accumulate.
    """
    model = model._replace(weights=model.weights.copy(), shifts=model.shifts.copy())
    weight_grad_sq_sum = np.ones(model.weights.shape)
    shift_grad_sq_sum = np.ones(model.shifts.shape)
    for block, bit_counts in model.blocks(windows, block_size):
        bits, state = model.predict(windows[block] | IN_TRAINING_FLAG, bit_counts)
        sample_weights = np.repeat(counts[block], 8)

        error = (bits - sigmoid(state.mixed)) * sample_weights
        gradient = np.array(
            [
                np.bincount(state.gates, error * logits, _NUM_WEIGHT_SETS)
                for logits in state.inputs
            ]
        )
        weight_grad_sq_sum += gradient**2
        model.weights[:] += learning_rate * gradient / np.sqrt(weight_grad_sq_sum)

        error = (bits - sigmoid(state.refined)) * sample_weights
        gradient = np.bincount(
            state.knots, error * (1 - state.upper_share), len(model.shifts)
        )
        gradient += np.bincount(
            state.knots + 1, error * state.upper_share, len(model.shifts)
        )
        shift_grad_sq_sum += gradient**2
        model.shifts[:] += learning_rate * gradient / np.sqrt(shift_grad_sq_sum)
    return model


def text_digest(counted: Column | bool, text: ColumnOrName = "text") -> Column:
    """Return the join key that matches a document to its row in the ``score_texts`` output."""
    return unhex(
        sha2(
            concat(_is_true(counted).cast("string"), null_to_empty(text)).cast(
                "binary"
            ),
            256,
        )
    )


def score_texts(
    docs: DataFrame,
    model: CorpusModel,
    counted: Column | bool,
    max_broadcast: int = 2**21,
    text: str = "text",
) -> DataFrame:
    """Return ``digest``, ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte`` for each distinct text.

    ``counted`` marks the rows the model was fitted on. Their bytes are scored leave-one-out, using all other
    occurrences of their contexts, including those in the same text. Null or empty text consists of just the ``END``
    byte, and empty input returns no rows. The costs of at most ``max_broadcast`` windows are broadcast, which
    affects shuffle volume but never the scores.
    """
    spark, n_parts = docs.sparkSession, model.n_parts
    get_frequent_costs = batches.broadcast_model(
        spark, _compute_frequent_costs(model, max_broadcast)
    )

    @arrow_udf("struct<n_bytes:long,bits:double,rare:binary>")
    def score_frequent(texts: pa.Array, training_flags: pa.Array) -> pa.Array:
        chunks = batches.runs(batches.text_bytes(texts)[1], batches.SLICE_BYTES)
        in_training = np.array(training_flags)
        return pa.concat_arrays(
            [
                get_frequent_costs().settle(texts[chunk], in_training[chunk])
                for chunk in chunks
            ]
        )

    # Materialize the rows so their generated IDs stay stable.
    rows = docs.select(
        text_digest(counted, text).alias("digest"),
        score_frequent(text, _is_true(counted)).alias("own"),
    )
    rows = materialize(
        rows.select("digest", "own.*", monotonically_increasing_id().alias("row"))
    )

    def pack_requests(
        rare_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rare_batches:
            data, offsets = batches.text_bytes(batch["rare"])
            yield _pack_windows(
                data.view(np.int64),
                np.repeat(batch["row"].to_numpy(), np.diff(offsets) // 8),
                n_parts,
            )

    rare_costs = _compute_partitioned_costs(
        model, rows.select("row", "rare").mapInArrow(pack_requests, _PACKED_SCHEMA)
    )
    totals = (
        rows.drop("rare")
        .unionByName(rare_costs, allowMissingColumns=True)
        .groupBy("row")
    )
    totals = totals.agg(
        F.max("digest").alias("digest"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum("bits").alias("bits"),
    )
    score = -col("bits") * math.log10(2)
    bits_per_byte = col("bits") / col("n_bytes")
    scores = totals.select(
        "digest", score.alias("score"), "n_bytes", bits_per_byte.alias("bits_per_byte")
    )
    return materialize(scores.dropDuplicates(["digest"]))


def score_documents(
    docs: DataFrame,
    model: CorpusModel,
    counted: Column | bool = False,
    max_broadcast: int = 2**21,
    text: str = "text",
) -> DataFrame:
    """Add or replace the ``score``, ``n_bytes`` and ``bits_per_byte`` columns, as computed by ``score_texts``."""
    digest_col, result_col = map(private_name, ("digest", "own"))
    fields = struct("score", "n_bytes", "bits_per_byte").alias(result_col)
    scores = score_texts(docs, model, counted, max_broadcast, text).select(
        col("digest").alias(digest_col), fields
    )
    joined = docs.withColumn(digest_col, text_digest(counted, text)).join(
        scores, digest_col, "left"
    )
    return expand_struct(joined, col(result_col)).drop(digest_col, result_col)


def _is_true(condition: Column | bool) -> Column:
    return lit(condition).eqNullSafe(True)


def _compute_frequent_costs(
    model: CorpusModel, max_broadcast: int
) -> FrequentWindowCosts:
    """Compute costs for frequent windows, using the lowest count threshold that keeps at most ``max_broadcast``."""
    eligible_counts = model.spectrum[
        np.cumsum(model.spectrum[:, 1]) <= max_broadcast, 0
    ]
    if not len(eligible_counts):
        return FrequentWindowCosts(
            pd.Index(np.zeros(0, np.int64)), np.zeros((2, 1), np.float32)
        )
    get_model = batches.broadcast_model(model.parts.sparkSession, model.shared)
    min_count = eligible_counts[-1]

    def compute_costs(partition: pa.Table) -> pa.Table:
        windows, counts = _unpack_windows(partition)
        frequent = np.sort(windows[counts >= min_count])
        local_model = get_model().with_windows(windows, counts)
        held_out, training = (
            local_model.cost(
                np.column_stack([frequent, frequent | IN_TRAINING_FLAG]).ravel()
            )
            .reshape(-1, 2)
            .T
        )
        return pa.table({"window": frequent, "new": held_out, "counted": training})

    result = (
        model.parts.groupBy("part")
        .applyInArrow(compute_costs, "window long, new float, counted float")
        .toArrow()
    )
    windows, *costs = (column.to_numpy() for column in result.columns)
    return FrequentWindowCosts(
        pd.Index(windows), np.pad(np.array(costs), [(0, 0), (0, 1)])
    )


def _compute_partitioned_costs(model: CorpusModel, requests: DataFrame) -> DataFrame:
    """Return partial sums of ``bits`` per ``row``. Hot partitions are replicated and their requests salted."""
    get_model = batches.broadcast_model(requests.sparkSession, model.shared)

    def make_handler(counted: pa.RecordBatch) -> RequestHandler:
        local_model = get_model().with_windows(*_unpack_windows(pa.table(counted)))

        def handle_requests(packed: pa.RecordBatch) -> pa.RecordBatch:
            windows, row_ids = _unpack_windows(pa.table(packed))
            distinct, inverse = np.unique(windows, return_inverse=True)
            return pa.record_batch(
                list(
                    _sum_by_key(
                        row_ids, local_model.cost(distinct).astype(float)[inverse]
                    )
                ),
                ["row", "bits"],
            )

        return handle_requests

    replicas = requests.groupBy("part").agg(
        ceil(F.sum(length("windows")) / 8 / ASKED_PER_TASK).alias("copies")
    )
    hot_partitions = materialize(replicas.where("copies > 1"))
    n_replicas = coalesce("copies", lit(1))

    def assign_tiles(packed: DataFrame, salt: Column) -> DataFrame:
        salted = packed.join(hot_partitions, "part", "left").withColumn("copy", salt)
        return salted.select(
            "windows", "numbers", expr("part * 2147483647L + copy").alias("tile")
        )

    tiled_counts = assign_tiles(model.parts, explode(sequence(lit(0), n_replicas - 1)))
    tiled_requests = assign_tiles(requests, pmod(xxhash64("numbers"), n_replicas))
    n_tiles = model.n_parts + (hot_partitions.agg(F.sum("copies")).first()[0] or 0)
    return cogroup_tiles(
        tiled_counts, tiled_requests, make_handler, "row long, bits double", n_tiles
    )


def _pack_windows(
    windows: np.ndarray, numbers: np.ndarray, n_parts: int
) -> pa.RecordBatch:
    """Hash-partition the windows and their ``numbers``, packing them into one row per non-empty partition."""
    part_ids = (
        batches.mix64(_context_keys(windows, _SHORT_ORDERS) >> 8) >> 32
    ) * np.uint64(n_parts) >> 32
    order = np.argsort(part_ids.astype(np.min_scalar_type(n_parts)), kind="stable")
    sizes = np.bincount(part_ids.view(np.int64))
    non_empty = np.flatnonzero(sizes)
    blobs = (
        _as_binary(values[order], batches.lengths_to_offsets(sizes[non_empty]))
        for values in (windows, numbers)
    )
    return pa.record_batch(
        [non_empty.astype(np.int32), *blobs], ["part", "windows", "numbers"]
    )


def _unpack_windows(packed: pa.Table) -> list[np.ndarray]:
    return [
        batches.text_bytes(packed[name].combine_chunks())[0].view(np.int64)
        for name in ("windows", "numbers")
    ]


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return batches.binary_array(values.view(np.uint8), 8 * offsets).cast(pa.binary())


def _context_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Pack the order, ``order`` bytes of context and the last byte into one integer key per window."""
    context = (windows & 2**_CONTEXT_BITS - 1) >> _CONTEXT_BITS - 8 * order
    return order << 8 * ORDERS | context << 8 | windows >> _CONTEXT_BITS & 255


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each. Keys must be non-negative."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def _count_windows(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Yield the distinct windows and their counts for each slice of a batch of texts."""
    for texts in batches.iter_slices(batch.column(0)):
        yield list(np.unique(byte_windows(texts)[0], return_counts=True))


def _count_short_contexts(counted: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    for order in range(_SHORT_ORDERS):
        yield list(
            _sum_by_key(
                _context_keys(counted["value"].to_numpy(), order),
                counted["count"].to_numpy(),
            )
        )
