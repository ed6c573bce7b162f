"""Minimum-cost repair of chat transcripts, so that roles alternate and no turn is blank or duplicated.

The unit of work is a size-bounded chunk of a conversation, identified by the ``piece`` column. Most conversations fit
in one chunk. Longer ones are sorted across many tasks and split into several. Each of those chunks is reduced to a
4x4 transition matrix, and the matrices determine the states at the chunk boundaries. Every chunk is then repaired
independently. The Python solver receives one symbol per turn and no text.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    unhex,
    upper,
    when,
)

from claimscope.functions.columns import first_match
from claimscope.functions.numeric import integer_divide
from claimscope.llm import batches, min_plus
from claimscope.llm.min_plus import (
    DELETE,
    END,
    INSERT,
    OPENING,
    REROLE,
    EditCosts,
    RunSolver,
    EditPath,
)
from claimscope.operators.joins import null_safe_join
from claimscope.operators.ordered import (
    RunningAggregate,
    running_max,
    running_sum,
    with_running_aggregates,
)
from claimscope.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORT_COLUMNS = ("turn", "role", "text")
# Per-turn memory overhead, excluding the role and text.
_TURN_OVERHEAD_BYTES = 128


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_bytes: int = 2**20,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Compute the minimum-cost repair of each conversation and return one row per edit.

    Each row has ``conv_id``, a zero-based ``step``, the ``edit`` and its ``cost``. An edit is K (keep a turn), R
    (reassign its role), D (delete it) or I (insert an empty turn). ``role`` and ``text`` hold the repaired values, so
    the non-D rows ordered by step form the repaired conversation. The remaining columns describe the input turn:
    ``turn``, ``original_role``, ``fault`` (the first match among blank, duplicate and truncated), ``missing_before``
    (how many turn numbers were skipped before it) and ``is_illegal`` (its role may not follow the previous one).

    Roles are identified by their first letter. A null role or text becomes a single space, null turn numbers sort
    first, and a null key is treated as a regular conversation. Turns with the same number are ordered by role and
    then text, so a repeated row is flagged as a duplicate. Cost ties are broken by the ASCII order of the edits.
    Texts may have any length, empty input returns no rows, other columns are ignored, and ``piece_bytes`` does not
    affect the result.
    """
    content_cols = [
        coalesce(name, lit(" ")).alias(alias)
        for name, alias in ((role, "role"), (text, "text"))
    ]
    turns_df = turns.select(
        col(key).alias("conv_id"), col(turn).cast("long").alias("turn"), *content_cols
    )
    sizes = turns_df.groupBy("conv_id").agg(F.sum(_size()).alias("size"))
    large_ids = materialize(sizes.filter(col("size") > piece_bytes).select("conv_id"))

    chunks = _split_into_chunks(
        _add_history_local(null_safe_join(turns_df, large_ids, ["conv_id"], "anti")),
        piece_bytes,
    )
    chunks = chunks.withColumns(
        {"start": lit(OPENING), "finish": lit(None).cast("int"), "first_step": lit(0)}
    )
    if not large_ids.isEmpty():
        split_df = _split_into_chunks(
            _add_history_distributed(
                null_safe_join(turns_df, large_ids, ["conv_id"], "semi")
            ),
            piece_bytes,
        )
        chunks = chunks.unionByName(
            null_safe_join(
                split_df,
                _compute_boundary_states(split_df, costs),
                ["conv_id", "piece"],
            )
        )
    return _edits(chunks, costs)


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired turns: ``conv_id``, ``role``, ``text`` and the sort key ``step``."""
    return edits.filter(col("edit") != DELETE).select("conv_id", "step", "role", "text")


def summarise_repairs(edits: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation with ``COUNT_COLUMNS``, the edit sequence ``audit`` and ``repaired_sha256``.

    The digest covers the repaired ``role:text`` lines. SHA-256 cannot be parallelised, so a single task streams each
    conversation, holding one batch in memory at a time. If ``expected`` is given, the result has one row per
    ``conv_id`` in it. Conversations with no turns get zero counts, an empty audit and the digest of empty input.
    """
    fault_flags = (col("fault") == name for name in FAULTS)
    count_exprs = zip(
        COUNT_COLUMNS,
        [col("missing_before"), *fault_flags, col("is_illegal"), col("cost")],
    )
    line = when(
        col("edit") != DELETE, concat(lit("\n"), "role", lit(":"), "text")
    ).alias("line")
    count_cols = (
        coalesce(value.cast("long"), lit(0)).alias(name) for name, value in count_exprs
    )
    steps_df = edits.select("conv_id", *count_cols, "step", "edit", line)
    schema = (
        steps_df.select("conv_id", *COUNT_COLUMNS)
        .schema.add("audit", "string")
        .add("repaired_sha256", "string")
    )
    summary = (
        steps_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(_summarise_batches, schema)
    )
    if expected is None:
        return summary
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return null_safe_join(
        expected.select("conv_id").distinct(), summary, ["conv_id"], "left"
    ).fillna(defaults)


def _size() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )


def _running_aggregates() -> dict[str, RunningAggregate]:
    """Return the running aggregates to compute over the turns preceding each turn."""
    latest_turn = running_max(struct("turn", "role"))
    return {
        "position": running_sum(lit(1)),
        "offset": running_sum(_size()),
        "previous": latest_turn,
    }


def _add_history_local(df: DataFrame) -> DataFrame:
    """Add ``_running_aggregates`` and ``first_said`` for conversations that fit in one task.

    ``first_said`` is the position of the first turn with the same role and text.
    """
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding)
            for name, agg in _running_aggregates().items()
        }
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    return df.fillna(0, ["position", "offset"]).withColumn("first_said", first_position)


def _add_history_distributed(df: DataFrame) -> DataFrame:
    """Add the same columns as ``_add_history_local`` for conversations of any size.

    A unique row ID in the sort key lets even identical rows be distributed across partitions.
    """
    df = materialize(df.withColumn("copy", monotonically_increasing_id()))
    df = with_running_aggregates(
        df,
        [*_SORT_COLUMNS, "copy"],
        _running_aggregates(),
        ["conv_id"],
        include_current=False,
    )
    df = materialize(
        df.fillna(0, ["position", "offset"]).withColumn(
            "digest", unhex(sha2("text", 256))
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    first_occurrences = df.groupBy(*dedup_keys).agg(
        F.min("position").alias("first_said"), count("*").alias("times")
    )
    return null_safe_join(
        df, materialize(first_occurrences.filter("times > 1")), dedup_keys, "left"
    )


def _split_into_chunks(df: DataFrame, piece_bytes: int) -> DataFrame:
    """Return one row per chunk (``piece``) with its sorted ``turns`` and their ``symbols``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    role_initial = substring("role", 1, 1)
    fault = first_match(
        zip(
            [
                last_char == "",
                col("first_said") < col("position"),
                ~last_char.isin(*".!?"),
            ],
            FAULTS,
        )
    )
    role_symbol = when(role_initial.isin(*"sua"), role_initial).otherwise(
        min_plus.OTHER_ROLE
    )
    symbol_cases = [
        (col("fault").isNull(), role_symbol),
        (col("fault") == "truncated", upper(role_symbol)),
    ]
    is_legal = concat(substring("previous.role", 1, 1), role_initial).isin(
        "su", "ua", "au"
    )
    turn_struct = struct(
        "position",
        *_SORT_COLUMNS,
        "fault",
        first_match(symbol_cases, min_plus.UNUSABLE).alias("symbol"),
        greatest(try_subtract("turn", "previous.turn") - 1, lit(0)).alias(
            "missing_before"
        ),
        is_legal.eqNullSafe(False).alias("is_illegal"),
    )
    chunks = df.withColumn("fault", fault).groupBy(
        "conv_id", integer_divide("offset", piece_bytes).alias("piece")
    )
    chunks = chunks.agg(sort_array(collect_list(turn_struct)).alias("turns"))
    return chunks.withColumn("symbols", array_join("turns.symbol", ""))


def _compute_boundary_states(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each chunk's ``start`` and ``finish`` states on the optimal path, and the step of its first edit."""
    solver = RunSolver(costs)

    def compute_transitions(symbols: pa.Array) -> pa.Array:
        return pa.array(
            [np.ravel(solver.transition(seq)) for seq in symbols.to_pylist()],
            pa.list_(pa.float64()),
        )

    def resolve_boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        entries = (
            table["transition"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), 4, 4, -1)
        )
        matrices = [
            [[EditPath(*entry) for entry in row] for row in matrix.tolist()]
            for matrix in entries
        ]
        states = min_plus.backtrack_states(
            [*matrices, solver.transition(END)], OPENING, OPENING
        )[:-1]
        edit_counts = (
            int(matrix[start][finish].edits)
            for matrix, (start, finish) in zip(matrices, pairwise(states))
        )
        boundaries = {
            "start": pa.array(states[:-1], pa.int32()),
            "finish": pa.array([*states[1:-1], None], pa.int32()),
        }
        first_steps = [0, *accumulate(edit_counts)][:-1]
        return pa.table(
            {
                "conv_id": table["conv_id"],
                "piece": table["piece"],
                **boundaries,
                "first_step": first_steps,
            }
        )

    transition = arrow_udf(compute_transitions, "array<double>")("symbols")
    transitions_df = chunks.select("conv_id", "piece", transition.alias("transition"))
    schema = (
        chunks.select("conv_id", "piece")
        .schema.add("start", "integer")
        .add("finish", "integer")
    )
    return materialize(
        transitions_df.groupBy("conv_id").applyInArrow(
            resolve_boundaries, schema.add("first_step", "long")
        )
    )


def _edits(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Expand each chunk into the edits from state ``start`` to ``finish`` (null for a conversation's last chunk)."""
    solver = RunSolver(costs)
    edit_type = pa.struct(
        {"edit": pa.string(), "at": pa.int32(), "new_role": pa.string()}
    )

    def solve_chunks(
        symbols: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        problems = list(
            zip(symbols.to_pylist(), start_states.to_pylist(), end_states.to_pylist())
        )
        solutions = {
            problem: list(_choices(solver, *problem)) for problem in set(problems)
        }
        return pa.array(
            [solutions[problem] for problem in problems], pa.list_(edit_type)
        )

    chunk_edits = arrow_udf(
        solve_chunks, "array<struct<edit:string,at:int,new_role:string>>"
    )("symbols", "start", "finish")
    with_turns = transform(
        "chosen", lambda x: x.withField("given", get("turns", x["at"]))
    )
    edits = chunks.withColumn("chosen", chunk_edits).select(
        "conv_id", "first_step", posexplode(with_turns).alias("at", "own")
    )
    edit = col("own.edit")
    input_turn = col("own.given")
    cost_by_edit = {REROLE: costs.rerole, DELETE: costs.delete, INSERT: costs.insert}
    base_cost = first_match(
        ((edit == name, cost) for name, cost in cost_by_edit.items()), 0
    )
    truncation_penalty = when(
        (edit != DELETE) & (input_turn["fault"] == "truncated"), costs.truncated
    ).otherwise(0)
    return edits.select(
        "conv_id",
        (col("first_step") + col("at")).cast("long").alias("step"),
        edit.alias("edit"),
        (base_cost + truncation_penalty).cast("long").alias("cost"),
        coalesce("own.new_role", input_turn["role"]).alias("role"),
        coalesce(input_turn["text"], lit("")).alias("text"),
        input_turn["role"].alias("original_role"),
        *(
            input_turn[name].alias(name)
            for name in ("turn", "fault", "missing_before", "is_illegal")
        ),
    )


def _choices(
    solver: RunSolver, symbols: str, state: int, end_state: int | None
) -> Iterator[tuple]:
    """Yield ``(edit, turn index within the chunk, assigned role)`` for each edit in a chunk."""
    pos = 0
    symbols = symbols + END * (end_state is None)
    for edit in solver.audit(
        symbols, state, OPENING if end_state is None else end_state
    ):
        yield edit, None if edit == INSERT else pos, (
            min_plus.expected_role(state)[0] if edit in (INSERT, REROLE) else None
        )
        state = min_plus.after(state, symbols[pos], edit)
        pos = pos + (edit != INSERT)


class _RepairSummary:
    """Accumulator for one conversation's counts, audit string and digest."""

    def __init__(self, key: pa.Scalar):
        self._key = key
        self._counts = 0
        self._audit = []
        self._digest = hashlib.sha256()
        self._has_lines = False

    def add(self, counts: np.ndarray, edits: np.ndarray, lines: np.ndarray) -> None:
        """Accumulate a slice of edits. Every line has a leading newline, which is stripped from the first line."""
        self._counts = self._counts + counts
        self._audit.append(edits.tobytes())
        self._digest.update(lines if self._has_lines else lines[1:])
        self._has_lines |= len(lines) > 0

    def row(self) -> tuple:
        return (
            self._key.as_py(),
            *self._counts.tolist(),
            b"".join(self._audit).decode(),
            self._digest.hexdigest(),
        )


def _summarise_batches(edits: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, column_types = None, []

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*rows), column_types)
        ]
        return pa.record_batch(
            columns, ["conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"]
        )

    for batch in filter(len, edits):
        keys = batch["conv_id"]
        is_first_step = batch["step"].to_numpy() == 0
        completed_rows = []
        column_types = [
            keys.type,
            *[pa.int64()] * len(COUNT_COLUMNS),
            pa.string(),
            pa.string(),
        ]
        starts = np.union1d(0, np.flatnonzero(is_first_step))
        counts = np.add.reduceat(
            np.column_stack([batch[name].to_numpy() for name in COUNT_COLUMNS]), starts
        )
        edit_codes, (lines, offsets) = batches.text_bytes(batch["edit"])[
            0
        ], batches.text_bytes(batch["line"])
        for segment_counts, (start, stop) in zip(
            counts, pairwise([*starts.tolist(), len(batch)])
        ):
            if is_first_step[start]:
                completed_rows += [summary.row()] if summary else []
                summary = _RepairSummary(keys[start])
            summary.add(
                segment_counts,
                edit_codes[start:stop],
                lines[offsets[start] : offsets[stop]],
            )
        yield from [to_record_batch(completed_rows)] if completed_rows else []
    yield from [to_record_batch([summary.row()])] if summary else []
