"""Minimum-cost edits that make a conversation well formed, using dynamic programming over runs of turns.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs, which is
modeled as a four-state automaton. Each symbol encodes a turn's role and defect, and has a transition matrix of
minimum-cost paths between states. The matrices are multiplied in the (min, +) semiring, so a run of n identical
symbols needs log2(n) cached matrix powers.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

STATES = OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# One-letter edit codes. Ties between equal-cost edit scripts go to the first in ASCII order.
DELETE, INSERT, KEEP, REROLE = "DIKR"

# A symbol is either a role's first letter (uppercase if the turn is truncated) or one of these special values.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"


class EditCosts(NamedTuple):
    """Positive integer edit costs. ``truncated`` is an extra penalty for a truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class EditPath(NamedTuple):
    """The minimum-cost path between two states.

    ``edits`` is the edit count and ``via`` is the intermediate state in the matrix product. ``rank`` orders the edit
    scripts of all paths from the same state, so ties can be broken without building the scripts.
    """

    cost: float
    rank: int
    edits: int
    via: int = 0


Transition = Sequence[Sequence[EditPath]]


def multiply(first: Transition, second: Transition) -> Transition:
    product = []
    for row in first:
        best_paths = [
            min(
                (a.cost + b.cost, (a.rank, b.rank), a.edits + b.edits, via)
                for via, a, b in zip(STATES, row, column)
            )
            for column in zip(*second)
        ]
        product.append(_rank_paths(best_paths))
    return product


def backtrack_states(
    transitions: Sequence[Transition], start: int, finish: int
) -> list[int]:
    """Return the states before and after each transition on the minimum-cost path from ``start`` to ``finish``."""
    suffix_costs = [[0 if state == finish else math.inf for state in STATES]]
    for transition in transitions[:0:-1]:
        suffix_costs.append(
            [
                min(path.cost + cost for path, cost in zip(row, suffix_costs[-1]))
                for row in transition
            ]
        )
    states = [start]
    for transition, costs in zip(transitions, reversed(suffix_costs)):
        states.append(
            min(
                (path.cost + costs[j], path.rank, j)
                for j, path in enumerate(transition[states[-1]])
            )[2]
        )
    return states


def expected_role(state: int) -> tuple[str, int]:
    """Return the role assigned to an inserted or relabeled turn in ``state``, and the next state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def after(state: int, symbol: str, edit: str) -> int:
    if edit == DELETE:
        return state
    return AFTER_SYSTEM if edit == KEEP and symbol in "sS" else expected_role(state)[1]


class RunSolver:
    """Edit solver for fixed costs that caches the repeated squares of each symbol's transition matrix."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._choices: dict[str, list[list[tuple[float, str]]]] = {}
        self._powers: dict[str, list[Transition]] = {}
        self._unrolled: dict[tuple, str] = {}

    def transition(self, symbols: str) -> Transition:
        return reduce(multiply, (self._power(*factor) for factor in _factors(symbols)))

    def audit(self, symbols: str, start: int = OPENING, finish: int = OPENING) -> str:
        """Return the optimal edit script between two states. ``END`` ends a conversation and resets to ``OPENING``."""
        factors = list(_factors(symbols))
        states = backtrack_states(
            [self._power(*factor) for factor in factors], start, finish
        )
        return "".join(
            self._unroll(*factor, *endpoints)
            for factor, endpoints in zip(factors, pairwise(states))
        )

    def _power(self, symbol: str, exponent: int) -> Transition:
        if symbol not in self._powers:
            choices = self._choices[symbol] = [
                self._best_choices(symbol, state) for state in STATES
            ]
            self._powers[symbol] = [
                [
                    _rank_paths([(cost, ops, len(ops), 0) for cost, ops in row])
                    for row in choices
                ]
            ]
        powers = self._powers[symbol]
        while len(powers) <= exponent:
            powers.append(multiply(powers[-1], powers[-1]))
        return powers[exponent]

    def _unroll(self, symbol: str, exponent: int, start: int, finish: int) -> str:
        if not exponent:
            return self._choices[symbol][start][finish][1]
        if (key := (symbol, exponent, start, finish)) not in self._unrolled:
            halves = pairwise(
                (start, self._powers[symbol][exponent][start][finish].via, finish)
            )
            self._unrolled[key] = "".join(
                self._unroll(symbol, exponent - 1, *endpoints) for endpoints in halves
            )
        return self._unrolled[key]

    def _best_choices(self, symbol: str, state: int) -> list[tuple[float, str]]:
        """Return the minimum cost and edit script for reaching each state by consuming one symbol.

        At most two insertions are tried, since a third would only complete a cycle.
        """
        best = [(math.inf, "")] * len(STATES)
        for n_inserts in range(3):
            for edit, cost, target in self._edits(symbol, state):
                best[target] = min(
                    best[target],
                    (n_inserts * self._costs.insert + cost, INSERT * n_inserts + edit),
                )
            state = expected_role(state)[1]
        return best

    def _edits(self, symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
        if symbol == END:
            yield from [("", 0, OPENING)] if state in (OPENING, AFTER_ASSISTANT) else []
            return
        yield DELETE, self._costs.delete, state
        if symbol != UNUSABLE:
            truncation_penalty = self._costs.truncated * symbol.isupper()
            yield REROLE, self._costs.rerole + truncation_penalty, after(
                state, symbol, REROLE
            )
            if (
                symbol.lower() == expected_role(state)[0][0]
                or symbol in "sS"
                and state == OPENING
            ):
                yield KEEP, truncation_penalty, after(state, symbol, KEEP)


def _factors(symbols: str) -> Iterator[tuple[str, int]]:
    """Decompose the length of each run of identical symbols into powers of two, yielding (symbol, exponent)."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, exponent)
            for exponent in range(length.bit_length())
            if length >> exponent & 1
        )


def _rank_paths(paths: Sequence[tuple]) -> list[EditPath]:
    """Convert tuples to ``EditPath``, replacing the second field (a sort key for the edit script) with its rank."""
    sorted_keys = sorted(path[1] for path in paths)
    return [
        EditPath(cost, sorted_keys.index(sort_key), edits, via)
        for cost, sort_key, edits, via in paths
    ]
