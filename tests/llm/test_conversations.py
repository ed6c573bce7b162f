"""Test conversation repair against a brute-force search over all edits. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from claimscope.llm import min_plus, queries
from claimscope.llm.conversations import (
    repair_conversations,
    get_repaired_turns,
    summarise_repairs,
)
from claimscope.llm.min_plus import END, EditCosts, RunSolver
from claimscope.sources.tables import create_small_dataframe
from tests.llm.corpus import with_colliding_columns
from tests.support import read_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def brute_force_repair(
    symbols: str, costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return the cost, edit script and role initials of the optimal repair by trying every edit at every turn."""

    @cache
    def search(position: int, roles: str, consecutive_inserts: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", roles):
            return float("inf"), "", ""
        is_done = position == len(symbols) and re.fullmatch("(s?(ua)+)?", roles)
        transitions = [
            ("I", costs.insert, role) for role in "ua" if consecutive_inserts < 3
        ]
        if position < len(symbols):
            transitions.append(("D", costs.delete, ""))
            if symbols[position] != "x":
                penalty = costs.truncated * symbols[position].isupper()
                transitions += [
                    ("K", penalty, symbols[position].lower()),
                    *(("R", costs.rerole + penalty, role) for role in "ua"),
                ]
        candidates = [(0 if is_done else float("inf"), "", "")]
        for edit, cost, role in transitions:
            suffix = search(
                position + (edit != "I"),
                (roles + role).replace("uaua", "ua"),
                consecutive_inserts + 1 if edit == "I" else 0,
            )
            candidates.append((cost + suffix[0], edit + suffix[1], role + suffix[2]))
        return min(candidates)

    return search(0, "", 0)


def reference_summaries(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (
                turn is not None,
                turn or 0,
                *(" " if value is None else value for value in (role, text)),
            )
        )
    return {
        conv_id: compute_expected_summary(sorted(turns))
        for conv_id, turns in conversations.items()
    }


def compute_expected_summary(turns: list[tuple]) -> tuple:
    turn_numbers = {turn for has_number, turn, *_ in turns if has_number}
    messages = [turn[2:] for turn in turns]
    faults, symbols = [], ""
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        initial = role[0] if role[:1] in tuple("sua") else "o"
        faults.append(
            "b"
            if not last_char
            else (
                "d"
                if (role, text) in messages[:i]
                else "t" if last_char not in ".!?" else ""
            )
        )
        symbols += {"": initial, "t": initial.upper()}.get(faults[-1], "x")
    cost, edit_script, initials = brute_force_repair(symbols)
    lines = []
    message_iter = iter(messages)
    initials = iter(initials)
    for edit in edit_script:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit != "D":
            initial = next(initials)
            lines.append(f"{role if edit == 'K' else ROLE_NAMES[initial]}:{text}")
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    return (
        missing_turns,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def collect_summaries(df) -> dict:
    rows = df.collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: tuple(row)[1:] for row in rows}


@pytest.fixture(scope="module")
def odd_turns():
    rng = random.Random(4)
    roles = (
        ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "User", "agent", "", None]
    )
    texts = [
        None,
        "",
        " \t\n",
        "Fine.",
        "Fine",
        "Is it? \x0b",
        "No!\xa0",
        "漢字。",
        "a\nb.\n",
        "x" * 3_000 + ".",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, -3, i, i, i, 2 * i]),
            rng.choice(roles),
            rng.choice([*texts, *[f"{i}."] * 12]),
        )
        for conv_id, length in [
            (None, 6),
            (-1, 90),
            *((conv_id, rng.randrange(1, 9)) for conv_id in range(40)),
        ]
        for i in range(length)
    ]
    return rows + rows[::7]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=9, insert=1, truncated=2)]
)
def test_solver_matches_brute_force_on_all_short_sequences(costs):
    solver = RunSolver(costs)
    for symbols in (
        "".join(chars)
        for length in range(5)
        for chars in product("suaoSUAx", repeat=length)
    ):
        assert solver.audit(symbols + END) == brute_force_repair(symbols, costs)[1]


def test_solver_matches_brute_force_on_repeated_symbols():
    rng = random.Random(1)
    solver = RunSolver(EditCosts())
    for _ in range(100):
        symbols = "".join(
            rng.choice("suaoSUAOx") * rng.choice([1, 2, 3, 8, 21]) for _ in range(4)
        )
        assert solver.audit(symbols + END) == brute_force_repair(symbols)[1]


def test_matrix_multiplication_count_is_logarithmic_in_run_length(monkeypatch):
    calls, multiply = [], min_plus.multiply
    monkeypatch.setattr(
        min_plus, "multiply", lambda *factors: calls.append(1) or multiply(*factors)
    )
    solver = RunSolver(EditCosts())
    assert solver.audit("u" * 2**20 + END) == "KR" * 2**19
    assert solver.audit("u" * 1_000 + END) == "KR" * 500
    assert len(calls) == 20


@pytest.mark.parametrize("piece_bytes", [1, 700, 2**20])
def test_edge_case_repairs_are_independent_of_chunk_size(
    spark, odd_turns, many_slices, configure, piece_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    turns = with_colliding_columns(
        create_small_dataframe(spark, odd_turns, TURN_SCHEMA)
    ).withColumns({"edit": lit(1), "position": lit(2)})
    edits = repair_conversations(turns.repartition(5), piece_bytes=piece_bytes)
    assert collect_summaries(summarise_repairs(edits)) == reference_summaries(odd_turns)


def test_sample_conversation_repairs_match_reference(spark, book):
    rows = [tuple(row.values()) for row in read_rows(book, "conversations")]
    assert collect_summaries(
        queries.conversation_repairs(spark, book)
    ) == reference_summaries(rows)


def test_repairs_example_conversation_with_long_text(spark):
    long_text = "word " * 600_000 + "end."
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello!"),
        ("user", long_text),
        ("user", long_text),
        ("user", "Quite so"),
    ]
    edits = repair_conversations(
        create_small_dataframe(
            spark, [(1, i, *message) for i, message in enumerate(messages)], TURN_SCHEMA
        )
    )
    assert [
        (row.edit, row.cost, row.fault)
        for row in edits.orderBy("step").drop("text").collect()
    ] == [
        ("K", 0, None),
        ("I", 3, None),
        ("K", 0, None),
        ("K", 0, None),
        ("D", 4, "duplicate"),
        ("R", 6, "truncated"),
    ]
    repaired = [row[2:] for row in sorted(get_repaired_turns(edits).collect())]
    assert repaired == [
        messages[0],
        ("user", ""),
        messages[1],
        messages[2],
        ("assistant", "Quite so"),
    ]


def test_skewed_conversation_is_repaired_across_partitions(spark, many_slices):
    turns = spark.range(30_000).selectExpr(
        "if(id < 20000, 0, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "concat(id, '.') AS text",
    )
    edits = repair_conversations(turns, piece_bytes=50_000).filter("conv_id = 0")
    rows = (
        edits.select("step", "edit", spark_partition_id().alias("task"))
        .toArrow()
        .sort_by("step")
    )
    assert (
        rows["step"].to_pylist() == list(range(20_000))
        and "".join(rows["edit"].to_pylist()) == "KR" * 10_000
    )
    assert len(rows["task"].unique()) > 4


def test_empty_conversations_have_zero_counts(spark):
    edits = repair_conversations(create_small_dataframe(spark, [], TURN_SCHEMA))
    assert edits.isEmpty() and summarise_repairs(edits).isEmpty()
    expected_ids = create_small_dataframe(
        spark, [(1,), (1,), (None,)], "conv_id bigint"
    )
    assert collect_summaries(summarise_repairs(edits, expected_ids)) == dict.fromkeys(
        [1, None], compute_expected_summary([])
    )
