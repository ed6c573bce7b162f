"""Near-duplicate search over 64-bit fingerprints using pigeonring filtering (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a start segment
from which every chain of l consecutive segments differs in at most l * d / m bits. This is used twice. For
candidate generation, the first few segments of such a chain allow only a few difference patterns, each giving a
mask of bits that must match: only fingerprints that match under a mask are compared. The longer chain then prunes
the candidate pairs before the full Hamming distance check. Neither step produces false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from claimscope.functions.columns import array_literal
from claimscope.llm import batches
from claimscope.sources.scratch import materialize


@dataclass(frozen=True)
class Ring:
    """Filter settings: ``key_chain`` segments generate candidate pairs, and ``chain`` segments prune them.

    The defaults give 24 masks of 32 bits. A ``key_chain`` of 7 gives 56 masks of 40 bits, for corpora far
    beyond four billion distinct fingerprints.
    """

    max_distance: int = 3
    segments: int = 8
    key_chain: int = 5
    chain: int = 7

    def __post_init__(self):
        if not (
            0 <= self.max_distance < self.segments <= 64
            and 1 <= self.key_chain <= self.chain <= self.segments
        ):
            raise ValueError(
                f"Needs more segments than differing bits, and chains that fit in the ring: {self}"
            )

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def span(self, start: int, offsets: Iterable[int]) -> int:
        """Return the bitmask covering the segments at the given offsets from ``start``."""
        segments = ((start + offset) % self.segments for offset in offsets)
        return sum(
            2 ** ((idx + 1) * 64 // self.segments) - 2 ** (idx * 64 // self.segments)
            for idx in segments
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return (start, mask) pairs. A chain within its distance budgets matches under one of its start's masks."""
        offsets = range(self.key_chain)
        diff_patterns = [
            pattern
            for pattern in combinations(offsets, self.budget(self.key_chain))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(pattern, 1)
            )
        ]
        starts = range(self.segments)
        return [
            (start, self.span(start, set(offsets) - set(pattern)))
            for start in starts
            for pattern in diff_patterns
        ]

    def prefixes(self) -> np.ndarray:
        """Return the bitmask of every chain prefix, indexed by ``[length - 1, start]``."""
        lengths = range(1, self.chain + 1)
        starts = range(self.segments)
        return np.array(
            [
                [self.span(start, range(length)) for start in starts]
                for length in lengths
            ],
            np.uint64,
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame, ring: Ring = Ring(), block_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each connected component of distinct, near-duplicate ``fingerprint`` values.

    Buckets with more than ``block_size`` fingerprints are split into blocks, and each pair of blocks forms its own
    group, so group size does not grow with the corpus. Each group emits a spanning forest instead of all its pairs.
    """
    starts, masks = zip(*ring.keys())
    masks = array_literal(np.array(masks, np.uint64).view(np.int64).tolist(), "long")
    keyed = fingerprints.select("fingerprint", posexplode(masks).alias("table", "mask"))
    keyed = keyed.select(
        "table", col("fingerprint").bitwiseAND(col("mask")).alias("key"), "fingerprint"
    )
    buckets = keyed.groupBy("table", "key").count().filter("count > 1")
    buckets = materialize(
        buckets.select("table", "key", ceil(col("count") / block_size).alias("blocks"))
    )

    block_id = pmod(xxhash64("fingerprint"), "blocks")
    other_block_id = col("other")
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated = keyed.join(buckets, ["table", "key"]).withColumn(
        "other", all_block_ids
    )
    groups = replicated.groupBy(
        "table",
        "key",
        least(block_id, other_block_id),
        greatest(block_id, other_block_id),
    )
    groups = groups.agg(collect_list("fingerprint").alias("members"))

    def find_edges(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield _find_spanning_edges(
                batch["members"], np.array(starts)[batch["table"].to_numpy()], ring
            )

    return groups.select("table", "members").mapInArrow(find_edges, "a long, b long")


def _find_spanning_edges(
    groups: pa.Array, starts: np.ndarray, ring: Ring
) -> pa.RecordBatch:
    """Build a spanning forest by comparing group members ``gap`` positions apart, vectorised across all groups."""
    offsets = batches.list_offsets(groups)
    members = groups.flatten().to_numpy()
    group_ids = batches.segment_ids(offsets)
    prefix_masks = ring.prefixes()
    distinct, node_ids = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(distinct))
    group_ends = offsets[1:][group_ids]
    starts = starts[group_ids]

    left, gap = np.arange(len(members)), 1
    while len(left := left[left + gap < group_ends[left]]):
        pairs = left[roots[node_ids[left]] != roots[node_ids[left + gap]]]
        diff_bits = bits[pairs] ^ bits[pairs + gap]
        for length, masks in enumerate(prefix_masks, 1):
            within_budget = np.bitwise_count(
                diff_bits & masks[starts[pairs]]
            ) <= ring.budget(length)
            pairs = pairs[within_budget]
            diff_bits = diff_bits[within_budget]
        pairs = pairs[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_roots(roots, node_ids[pairs], node_ids[pairs + gap])
        gap += 1
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": distinct[has_parent], "b": distinct[roots[has_parent]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components using union-find with path compression, keeping the smaller root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
