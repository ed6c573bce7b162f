"""Blockwise, vectorized Viterbi recurrence for a single long byte sequence.

The best score at each byte depends only on the previous ``width`` scores, where ``width`` is the longest piece's
length in bytes. The sequence is split into blocks, and the path scores from each block's initial positions are
computed for all blocks at once. Chaining the blocks then takes one step per block, for a total of about
2 * sqrt(n) steps for n bytes. The scores are exact.
"""

from math import isqrt

import numpy as np

# Sentinel score for a missing edge or path. Two of these can be added without overflow.
IMPOSSIBLE = -(2**60)


def viterbi_scores(edge_scores: np.ndarray, prev_scores: np.ndarray) -> np.ndarray:
    """Compute the best path score at each byte, given ``prev_scores`` for the ``width`` bytes preceding the first.

    ``edge_scores[i, j]`` is the score of the edge of length ``width - j`` that ends at byte i. Every byte must have
    an edge of length 1.
    """
    n_bytes, width = edge_scores.shape
    block_size = max(isqrt(n_bytes), width)
    blocks = np.pad(edge_scores, ((0, -n_bytes % block_size), (0, 0))).reshape(
        -1, block_size, width
    )

    # path_scores[width + i, j, b] is the best score to byte i of block b from the j-th of the bytes preceding it.
    path_scores = np.empty((width + block_size, width, len(blocks)), np.int64)
    path_scores[:width] = np.where(np.eye(width), 0, IMPOSSIBLE)[:, :, None]
    for i, edges in enumerate(np.ascontiguousarray(blocks.transpose(1, 2, 0))):
        path_scores[width + i] = (path_scores[i : width + i] + edges[:, None]).max(
            axis=0
        )

    initial_scores = np.empty((width, len(blocks)), np.int64)
    for block in range(len(blocks)):
        initial_scores[:, block] = prev_scores
        prev_scores = (path_scores[-width:, :, block] + prev_scores).max(axis=1)
    return (path_scores[width:] + initial_scores).max(axis=1).T.ravel()[:n_bytes]


def viterbi_backpointers(
    edge_scores: np.ndarray, prev_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's backpointer (a column index into ``edge_scores``) and the next chunk's ``prev_scores``.

    Ties are broken in favor of the longest edge.
    """
    width = len(prev_scores)
    first_used = (edge_scores != IMPOSSIBLE).any(axis=0).argmax()
    scores = np.concatenate(
        [
            prev_scores,
            viterbi_scores(edge_scores[:, first_used:], prev_scores[first_used:]),
        ]
    )
    return (
        np.lib.stride_tricks.sliding_window_view(scores[:-1], width) + edge_scores
    ).argmax(axis=1), scores[-width:]
