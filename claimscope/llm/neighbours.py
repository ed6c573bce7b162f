"""Approximate nearest neighbour search using a hierarchical k-means tree, calibrated to a target recall.

The top of the tree is fitted on a bounded sample, and every row is assigned to a leaf. Tasks then split oversized
leaves, so the tree scales with the table. Leaves are concatenated and partitioned into large, evenly sized tiles. Each
query traverses the tree in best-bin-first order and is routed to the tiles of the leaves it visits. A task holds one
tile in memory and streams its queries, and only the top k results per query are shuffled.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    get,
    lit,
    shiftrightunsigned,
    size,
    try_mod,
    xxhash64,
)

from claimscope.functions.columns import array_literal
from claimscope.functions.numeric import is_finite
from claimscope.llm import batches
from claimscope.llm.kmeans_tree import KMeansTree, build_tree
from claimscope.llm.tiles import (
    RequestHandler,
    rows_per_tile,
    cogroup_tiles,
    assign_tile,
)
from claimscope.operators.keys import top_per_group
from claimscope.sources.scratch import materialize

log = logging.getLogger(__name__)

_PROBE_SCHEMA = "id long, vector array<double>, tile long, leaves array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, leaf int, score double"

# Maximum number of distances a task computes at once.
_BLOCK_SIZE = 2**20


class VectorIndex(NamedTuple):
    """A tree and its ``rows`` (``id``, ``vector``, ``leaf``). ``starts[i]`` is the offset of node i's first row."""

    tree: KMeansTree
    rows: DataFrame
    starts: np.ndarray


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall measured against brute force."""

    visits: int
    recall: float


def find_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build an index and ``search`` it. Vectors of different dimensions are incomparable and searched separately."""
    column_args = {"key": key, "vector": vector}
    dim_col = size(vector)
    results = [
        search(
            build_index(vectors.filter(dim_col == dim), **column_args),
            queries.filter(dim_col == dim),
            k,
            **column_args,
        )
        for dim in _count_by_dimension(_filter_valid_vectors(queries, key, vector))
        or [0]
    ]
    return reduce(lambda acc, df: acc.union(df), results)


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_rows: int = 64,
    sample_rows: int = 20_000,
    tree_components: int = 2**23,
    seed: int = 42,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Index the vectors into leaves of about ``leaf_rows`` rows. Each fit uses at most about ``sample_rows`` rows.

    The tree is broadcast, so the leaf size is increased if the centroids would exceed ``tree_components`` values.
    Rows are dropped if their key is null, or their vector is null, zero or has a null or non-finite component.
    Rows are deduplicated by key, keeping the smallest vector, and other columns are ignored. Mixed vector dimensions
    raise a ``ValueError``.
    """
    rows = _deduplicate_by_id(_filter_valid_vectors(vectors, key, vector))
    if len(counts_by_dim := _count_by_dimension(rows) or {1: 0}) > 1:
        raise ValueError(
            f"An index takes vectors of one length, but the rows by length are {counts_by_dim}"
        )
    ((dim, n_rows),) = counts_by_dim.items()
    sample = (
        rows.orderBy(xxhash64(lit(seed), "id"))
        .limit(sample_rows)
        .select("vector")
        .toArrow()
    )
    index = _index_from_assignments(
        rows,
        build_tree(
            _to_matrix(sample["vector"].combine_chunks(), dim),
            branching,
            leaf_rows,
            seed,
        ),
    )

    # A tree has up to three nodes per leaf_rows rows. Try each leaf only once, as identical vectors cannot be split.
    leaf_rows = max(leaf_rows, math.ceil(3 * n_rows * dim / tree_components))
    n_checked = 0
    while (
        oversized := (np.diff(index.starts) > 2 * leaf_rows)
        & (np.arange(len(index.tree.centres)) >= n_checked)
    ).any():
        n_checked = len(oversized)
        subtrees = _build_subtrees(
            index, oversized, branching, leaf_rows, sample_rows, seed
        )
        index = (
            _index_from_assignments(rows, index.tree.grafted(subtrees))
            if subtrees
            else index
        )
    return index


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    calibration_queries: int = 256,
    tile_components: int = 2**23,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance in double precision, and ties go to the smaller ``vec_id``. The row with
    the query's own key is excluded. If fewer than ``k`` rows remain, all are returned, so an empty index gives no rows.
    Queries are filtered and deduplicated like the indexed rows, and must have the same dimension. ``leaves_visited``
    and ``calibrated_recall`` come from ``calibrate``. A tile holds at most about ``tile_components`` values.
    """
    dim = index.tree.centres.shape[1]
    n_rows = int(index.starts[-1])
    queries = _deduplicate_by_id(
        _filter_valid_vectors(queries, key, vector).filter(lit(n_rows > 0))
    )
    if n_mismatched := queries.filter(size("vector") != dim).count():
        raise ValueError(
            f"{n_mismatched} queries do not have the index's length of {dim}"
        )
    visits, recall = calibrate(index, queries, k, target_recall, calibration_queries)
    n_leaves = np.count_nonzero(np.diff(index.starts))
    log.info(
        "Visiting %d of %d leaves gives a recall of %.3f", visits, n_leaves, recall
    )

    tile_rows = rows_per_tile(queries.sparkSession, n_rows, tile_components // dim)
    rows = index.rows.withColumn(
        "tile", assign_tile(col("leaf"), col("id"), index.starts, tile_rows)
    )
    n_tiles = max(math.ceil(n_rows / tile_rows), 1)
    probes = queries.repartition(n_tiles, "id").mapInArrow(
        _make_router(index, k, visits, tile_rows), _PROBE_SCHEMA
    )
    top_k = _top_k_per_query(
        cogroup_tiles(
            rows, probes, _make_tile_searcher(k, dim), _RESULT_SCHEMA, n_tiles, ["leaf"]
        ),
        k,
    )
    calibration_cols = lit(visits).alias("leaves_visited"), lit(recall).alias(
        "calibrated_recall"
    )
    return top_k.select("query_id", "rank", "vec_id", "score", *calibration_cols)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    max_queries: int,
) -> Calibration:
    """Increase the number of leaves visited until recall reaches ``target_recall``.

    The ground truth comes from a brute-force search for a sample of at most ``max_queries`` queries.
    """
    sample = (
        queries.orderBy(xxhash64("id")).limit(max_queries).toArrow().combine_chunks()
    )
    dim = index.tree.centres.shape[1]
    ids = sample["id"].to_numpy()
    vectors = _to_matrix(sample["vector"].combine_chunks(), dim)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast((ids, vectors))

    def search_brute_force(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            top_k = _TopKNeighbours(*broadcast_queries.value, batch, k)
            top_k.compare(np.arange(len(broadcast_queries.value[0])), 0, len(batch))
            yield top_k.found()

    ground_truth = (
        _top_k_per_query(index.rows.mapInArrow(search_brute_force, _RESULT_SCHEMA), k)
        .select("query_id", "leaf")
        .toArrow()
    )
    query_ids, leaves = (column.to_numpy() for column in ground_truth.columns)
    ranks_per_query = (
        _leaf_visit_ranks(index.tree, vector, leaves[query_ids == query_id].tolist())
        for query_id, vector in zip(ids, vectors)
    )
    visit_ranks = np.array([rank for ranks in ranks_per_query for rank in ranks])
    visits = 1
    while (
        recall := float((visit_ranks < visits).mean()) if len(visit_ranks) else 1.0
    ) < min(target_recall, 1):
        visits = math.ceil(1.1 * visits)
    return Calibration(visits, recall)


def _leaf_visit_ranks(
    tree: KMeansTree, query: np.ndarray, target_leaves: list[int]
) -> list[int]:
    """Return the zero-based rank of each target leaf in the query's best-bin-first traversal."""
    ranks = {}
    traversal = enumerate(tree.best_bins(query))
    for leaf in target_leaves:
        while leaf not in ranks:
            rank, visited_leaf = next(traversal)
            ranks[visited_leaf] = rank
    return [ranks[leaf] for leaf in target_leaves]


def _index_from_assignments(rows: DataFrame, tree: KMeansTree) -> VectorIndex:
    get_tree = batches.broadcast_model(rows.sparkSession, tree)
    dim = tree.centres.shape[1]

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(get_tree().leaves_of(_to_matrix(vectors, dim)))

    rows = materialize(
        rows.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector"))
    )
    leaf_counts = (
        column.to_numpy() for column in rows.groupBy("leaf").count().toArrow().columns
    )
    return VectorIndex(
        tree,
        rows,
        batches.lengths_to_offsets(
            np.bincount(*leaf_counts, len(tree.centres)).astype(np.int64)
        ),
    )


def _build_subtrees(
    index: VectorIndex,
    oversized: np.ndarray,
    branching: int,
    leaf_rows: int,
    sample_rows: int,
    seed: int,
) -> list[tuple[int, KMeansTree]]:
    """Build a subtree for each oversized leaf that can be split, fitted in a task on a sample of that leaf's rows."""
    dim = index.tree.centres.shape[1]
    leaf_sizes = array_literal((np.diff(index.starts) * oversized).tolist(), "long")

    def fit_subtree(rows: pa.Table) -> pa.Table:
        sample = _to_matrix(rows["vector"].combine_chunks(), dim)
        tree = build_tree(
            sample,
            branching,
            max(leaf_rows * len(rows) // rows["size"][0].as_py(), branching),
            seed,
        )
        return pa.table(
            [rows["leaf"][:1], *([field.ravel()] for field in tree)],
            ["leaf", *tree._fields],
        )

    sampled = index.rows.withColumn("size", get(leaf_sizes, "leaf"))
    sampled = sampled.filter(
        try_mod(shiftrightunsigned(xxhash64("id", "leaf"), 1), "size") < sample_rows
    )
    subtrees = sampled.groupBy("leaf").applyInArrow(
        fit_subtree, "leaf int, centres array<double>, children array<long>"
    )
    return [
        (
            leaf.as_py(),
            KMeansTree(
                np.reshape(centres.values, (-1, dim)),
                np.reshape(children.values, (-1, 2)),
            ),
        )
        for leaf, centres, children in zip(
            *subtrees.filter(size("children") > 2).toArrow().sort_by("leaf").columns
        )
    ]


def _count_by_dimension(rows: DataFrame) -> dict[int, int]:
    return dict(sorted(rows.groupBy(size("vector")).count().collect()))


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    return rows.filter(
        col("id").isNotNull()
        & forall("vector", is_finite)
        & exists("vector", _is_not_zero)
    )


def _is_not_zero(component: Column) -> Column:
    return component != 0


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy("id").agg(F.min("vector").alias("vector")))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dim)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")


def _make_router(index: VectorIndex, k: int, visits: int, tile_rows: int) -> Callable:
    """Return a function that emits one row per query and tile, listing the leaves to search in that tile."""
    get_tree = batches.broadcast_model(index.rows.sparkSession, index.tree)
    starts = index.starts.tolist()

    def find_leaves_by_tile(
        query: np.ndarray, tree: KMeansTree
    ) -> dict[int, list[int]]:
        leaves_by_tile, n_candidates = {}, 0
        for rank, leaf in enumerate(tree.best_bins(query)):
            if rank >= visits and n_candidates > k:
                break
            start, stop = starts[leaf : leaf + 2]
            n_candidates += stop - start
            for tile in (
                range(start // tile_rows, -(-stop // tile_rows)) if stop > start else ()
            ):
                leaves_by_tile.setdefault(tile, []).append(leaf)
        return leaves_by_tile

    def route(queries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = get_tree()
        for batch in queries:
            for query_idx, query in enumerate(
                _to_matrix(batch["vector"], tree.centres.shape[1])
            ):
                leaves_by_tile = find_leaves_by_tile(query, tree)
                probes = batch.take(
                    np.full(len(leaves_by_tile), query_idx)
                ).append_column("tile", pa.array(leaves_by_tile, pa.int64()))
                yield probes.append_column(
                    "leaves",
                    pa.array(list(leaves_by_tile.values()), pa.list_(pa.int32())),
                )

    return route


def _make_tile_searcher(k: int, dim: int) -> Callable[[pa.RecordBatch], RequestHandler]:
    def search_tile(rows: pa.RecordBatch, probes: pa.RecordBatch) -> pa.RecordBatch:
        top_k = _TopKNeighbours(
            probes["id"].to_numpy(), _to_matrix(probes["vector"], dim), rows, k
        )
        probed_leaves = probes["leaves"].flatten().to_numpy()
        leaf_order = np.argsort(probed_leaves, kind="stable")
        leaves, group_starts = np.unique(probed_leaves[leaf_order], return_index=True)
        queries_per_leaf = np.split(
            batches.segment_ids(batches.list_offsets(probes["leaves"]))[leaf_order],
            group_starts[1:],
        )
        for compare_args in zip(
            queries_per_leaf,
            *rows["leaf"].to_numpy().searchsorted([leaves, leaves + 1]),
        ):
            top_k.compare(*compare_args)
        return top_k.found()

    return lambda rows: lambda probes: search_tile(rows, probes)


class _TopKNeighbours:
    """Accumulator for each query's exact ``k`` nearest neighbours among the rows compared so far.

    A matrix product gives approximate distances. Exact distances are computed only for rows that could be in a
    query's top k, allowing for rounding error.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, rows: pa.RecordBatch, k: int
    ):
        self._query_ids = ids
        self._queries = queries
        self._k = k
        self._ids = rows["id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], queries.shape[1])
        # Track k + 1 distance bounds, since one may belong to the query's own row.
        self._limits = np.full((len(ids), k + 1), np.inf)
        self._measured = [(ids[:0], ids[:0], np.zeros(0))]
        self._count = 0

    def compare(self, query_indices: np.ndarray, start: int, stop: int) -> None:
        """Compare the selected queries with the rows in ``[start, stop)`` and update their candidates."""
        queries = self._queries[query_indices]
        dim = self._queries.shape[1]
        block_rows = max(_BLOCK_SIZE // max(len(query_indices), 1), 1)
        for block_start in range(start, stop, block_rows):
            vectors = self._vectors[block_start : min(block_start + block_rows, stop)]
            with np.errstate(over="ignore", invalid="ignore"):
                sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(
                    vectors
                ).sum(axis=1)
                approx_sq_dists, tolerance = (
                    sq_norms - 2 * queries @ vectors.T,
                    4 * (dim + 2) * np.finfo(float).eps * sq_norms,
                )
                upper_bounds = np.partition(
                    np.hstack(
                        [self._limits[query_indices], approx_sq_dists + tolerance]
                    ),
                    self._k,
                )[:, : self._k + 1]
                query_idx, row_idx = np.nonzero(
                    ~(approx_sq_dists - tolerance > upper_bounds[:, -1:])
                )
                chunks = np.array_split(
                    np.arange(len(row_idx)), len(row_idx) * dim // _BLOCK_SIZE + 1
                )
                sq_dists = [
                    np.square(queries[query_idx[chunk]] - vectors[row_idx[chunk]]).sum(
                        axis=1
                    )
                    for chunk in chunks
                ]
            self._measured.append(
                (
                    query_indices[query_idx],
                    block_start + row_idx,
                    np.concatenate(sq_dists) ** 0.5,
                )
            )
            self._limits[query_indices], self._count = upper_bounds, self._count + len(
                row_idx
            )
            if self._count > _BLOCK_SIZE:
                self._measured, self._count = [self._first_k()], 0

    def found(self) -> pa.RecordBatch:
        query_idx, row_idx, scores = self._first_k()
        columns = (
            self._query_ids[query_idx],
            self._ids[row_idx],
            self._leaves[row_idx],
            scores,
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "leaf", "score"])

    def _first_k(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, row_idx, scores = map(np.concatenate, zip(*self._measured))
        order = np.lexsort((self._ids[row_idx], scores, query_idx))
        order = order[self._query_ids[query_idx[order]] != self._ids[row_idx[order]]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self._k
        ]
        return query_idx[order], row_idx[order], scores[order]
