"""A double-array trie (Aoe, 1989) with vectorised prefix search from every position of a byte array."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np


def build_trie(values: Mapping[bytes, int]) -> np.ndarray:
    """Build a trie rooted at state 0, as an array with the rows ``base``, ``check`` and ``value``.

    Byte b transitions from state s to t = base[s] + b if check[t] == s. value[t] is -1 for non-terminal states.
    """
    states = {0: [0, -1, -1]}
    # Bit i is set while state i is free, so ANDing the shifted masks gives every base at which all children fit.
    free_mask = ~1
    queue = deque([(0, 0, sorted(values))])
    while queue:
        state, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            states[state][2], keys = values[keys[0]], keys[1:]
        branches = {
            byte: list(child_keys)
            for byte, child_keys in groupby(keys, lambda key: key[depth])
        }
        if not branches:
            continue
        valid_bases = -1
        for byte in branches:
            valid_bases &= free_mask >> byte
        states[state][0] = base = (valid_bases & -valid_bases).bit_length() - 1
        free_mask &= ~(sum(1 << byte for byte in branches) << base)
        for byte, child_keys in branches.items():
            states[base + byte] = [0, state, -1]
            queue.append((base + byte, depth + 1, child_keys))
    trie = np.full((3, max(states) + 257), -1, np.int32)
    trie[:, list(states)] = np.array(list(states.values())).T
    return trie


def find_prefix_matches(
    trie: np.ndarray, data: np.ndarray, limits: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, starting at 1, with the start positions and values of the matching keys of that length.

    A match starting at position i must end at or before ``limits[i]``.
    """
    base, check, value = trie
    starts = np.arange(len(data), dtype=np.int32)
    states = np.zeros(len(data), np.int32)
    length = 0
    while len(starts):
        next_states = base[states] + data[starts + length]
        has_transition = check[next_states] == states
        starts = starts[has_transition]
        states = next_states[has_transition]
        length = length + 1
        state_values = value[states]
        yield length, starts[state_values >= 0], state_values[state_values >= 0]
        in_bounds = starts + length < limits[starts]
        starts = starts[in_bounds]
        states = states[in_bounds]
