"""Hard negative mining for contrastive training: find rows of other labels scoring just below an anchor's positives.

Rows are stored in an inverted multi-index whose cells are packed, in order, into tiles of bounded size. A large cell
can span several tiles. Each anchor first searches its own tile to tighten the lower bound of each score window, and
is then routed only to tiles whose upper bound reaches that lower bound. Results match a brute-force search exactly.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    desc,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from claimscope.functions.numeric import is_finite
from claimscope.llm import batches
from claimscope.llm.multi_index import (
    Codebook,
    Tile,
    fit_centres,
    split_subvectors,
    nearest,
)
from claimscope.llm.tiles import (
    RequestHandler,
    rows_per_tile,
    cogroup_tiles,
    assign_tile,
)
from claimscope.operators.keys import top_per_group
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import create_small_dataframe

# Codebook size grows with the row count up to this limit, which bounds the size of the cell directory.
MAX_CODEWORDS = 512

_LOWEST, _HIGHEST = -(2**63) + 1, 2**63 - 1
_RESULT_COLUMNS = ("anchor_id", "window", "id", "score")
_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class CellDirectory(NamedTuple):
    """The two codebooks, the non-empty ``cells`` and their row offsets (``before``), ending with the total count."""

    codebooks: list[Codebook]
    cells: np.ndarray
    before: np.ndarray
    tile_rows: int
    component_type: str

    @property
    def n_tiles(self) -> int:
        return -(-int(self.before[-1]) // self.tile_rows)

    def unpack(self, vectors: pa.Array) -> np.ndarray:
        return (
            batches.text_bytes(vectors)[0]
            .view(self.component_type)
            .reshape(len(vectors), -1)
        )

    def tile_bounds(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each tile in order, yield an upper bound on each query's score in that tile."""
        row_bounds, col_bounds = (
            cb.bounds(subvec)
            for cb, subvec in zip(self.codebooks, split_subvectors(queries))
        )
        for start in range(0, int(self.before[-1]), self.tile_rows):
            first_cell, last_cell = (
                np.searchsorted(
                    self.before[:-1], [start, start + self.tile_rows - 1], "right"
                )
                - 1
            )
            rows, columns = np.divmod(
                self.cells[first_cell : last_cell + 1], MAX_CODEWORDS
            )
            bounds = [
                row_bounds[:, row] + col_bounds[:, columns[rows == row]].max(axis=1)
                for row in np.unique(rows)
            ]
            yield np.max(bounds, axis=0)


class MultiIndex(NamedTuple):
    """A distributed multi-index. ``rows`` has ``id``, ``label``, the packed ``vector``, ``cell`` and ``tile``."""

    rows: DataFrame
    directory: CellDirectory


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Callable[[Column], Column],
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    **index_options,
) -> DataFrame:
    """Find the top ``n_negatives`` negatives for each of the top ``n_positives`` positives of every anchor.

    Anchors are rows whose id satisfies ``is_anchor``. Scores are inner products of quantized vectors. Positives are
    other rows with the anchor's label. Negatives have a different label and a score within ``percent_range`` of the
    positive's score. Results are ranked by descending score, with ties broken by smaller id.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores. Pairs without
    negatives are omitted, and empty input returns no rows. See ``build_index`` for which rows are indexed.
    """
    index = build_index(embeddings, **index_options)
    if index is None:
        return create_small_dataframe(embeddings.sparkSession, [], _TRIPLET_SCHEMA)
    anchors = index.rows.filter(is_anchor(F.col("id")))
    bounds = lit(_LOWEST).alias("floor"), lit(_HIGHEST).alias("ceiling")
    unbounded_windows = anchors.select(
        F.col("id").alias("anchor_id"), F.col("id").alias("window"), *bounds
    )
    pairs = materialize(
        search_windows(index, unbounded_windows, n_positives, same_label=True)
    )
    pairs = pairs.select(
        "anchor_id", F.col("id").alias("window"), F.col("score").alias("positive_score")
    )

    low, high = (
        F.col("positive_score").cast("decimal(20)") * percent / 100
        for percent in percent_range
    )
    bounds = _clamp_score(ceil(low)).alias("floor"), _clamp_score(floor(high)).alias(
        "ceiling"
    )
    negatives = search_windows(
        index,
        pairs.select("anchor_id", "window", *bounds),
        n_negatives,
        same_label=False,
    )
    return negatives.join(pairs, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "window AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def build_index(
    embeddings: DataFrame,
    scale: float = 256,
    rows_per_cell: int = 64,
    sample_components: int = 2**20,
    tile_components: int = 2**23,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> MultiIndex | None:
    """Build a multi-index, quantizing each component x to floor(``scale`` * x). Return None if no rows are valid.

    Rows with a null key, label or vector, or a non-finite component, are dropped. Rows are deduplicated by key,
    keeping the lowest label and vector. Shorter vectors are zero-padded, and other columns are ignored. Codebooks
    are trained on a sample of at most ``sample_components`` values, and each tile holds about ``tile_components``.
    Neither setting affects the results. Raises ``ValueError`` if scores would overflow 64 bits.
    """
    spark = embeddings.sparkSession
    record = struct(
        F.col(label).cast("string").alias("label"), F.col(vector).alias("vector")
    )
    df = embeddings.select(F.col(key).cast("long").alias("id"), record.alias("own"))
    df = df.filter(
        isnotnull("id")
        & isnotnull("own.label")
        & forall("own.vector", lambda x: is_finite(x))
    )
    quantized = transform(
        "own.vector", lambda x: floor(x.cast("double") * scale)
    ).alias("vector")
    df = materialize(
        df.groupBy("id")
        .agg(F.min("own").alias("own"))
        .select("id", "own.label", quantized)
    )
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    count, dim, max_sq_norm = df.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(2)), F.max(sq_norm)
    ).first()
    if not count:
        return None
    if max_sq_norm >= _HIGHEST * (1 - 1e-9):
        raise ValueError(
            f"At a scale of {scale}, scores of up to {max_sq_norm:g} do not fit 64 bits"
        )

    sample = (
        df.orderBy(xxhash64("id"))
        .limit(max(sample_components // dim, 1))
        .select("vector")
        .toArrow()
    )
    n_codewords = min(math.ceil(math.sqrt(count / rows_per_cell)), MAX_CODEWORDS)
    centres = [
        fit_centres(subvectors, n_codewords)
        for subvectors in split_subvectors(
            _pad_vectors(sample["vector"].combine_chunks(), dim)
        )
    ]
    component_type = np.min_scalar_type(-math.isqrt(int(max_sq_norm)) - 2).name
    schema = (
        "id long, label string, vector binary, cell int, first double, second double"
    )
    indexed_df = materialize(
        df.mapInArrow(_make_cell_assigner(centres, dim, component_type), schema)
    )

    cell_stats = (
        indexed_df.groupBy("cell")
        .agg(F.count("*"), F.max("first"), F.max("second"))
        .toArrow()
        .sort_by("cell")
    )
    cells, cell_sizes, *max_distances = (
        column.to_numpy() for column in cell_stats.columns
    )
    codebooks = [
        Codebook(subspace_centres, np.zeros(len(subspace_centres)))
        for subspace_centres in centres
    ]
    for codebook, codes, distances in zip(
        codebooks, np.divmod(cells, MAX_CODEWORDS), max_distances
    ):
        np.maximum.at(codebook.radii, codes, distances)
    tile_rows = rows_per_tile(spark, count, tile_components // dim)
    directory = CellDirectory(
        codebooks,
        cells,
        batches.lengths_to_offsets(cell_sizes),
        tile_rows,
        component_type,
    )

    cell_offsets = batches.lengths_to_offsets(
        np.bincount(cells, cell_sizes).astype(np.int64)
    )
    tile = assign_tile(F.col("cell"), F.col("id"), cell_offsets, tile_rows).alias(
        "tile"
    )
    return MultiIndex(
        indexed_df.select("id", "label", "vector", "cell", tile), directory
    )


def search_windows(
    index: MultiIndex, windows: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the ``id``, ``score`` and ``rank`` of the top ``k`` rows in each score window.

    Each row of ``windows`` has an ``anchor_id``, a numeric ``window`` id, and the score bounds ``floor`` and
    ``ceiling``. ``same_label`` selects whether to search rows with the anchor's label or with other labels.
    """
    keys = ["anchor_id", "window"]
    windows = windows.filter("floor <= ceiling")
    local_hits = materialize(
        _search_tiles(index, _build_requests(index, windows), k, same_label)
    )
    kth_scores = local_hits.groupBy(*keys).agg(
        when(F.count("*") == k, F.min("score")).alias("reached")
    )
    requests = _build_requests(
        index,
        windows.join(kth_scores, keys, "left").withColumn(
            "floor", greatest("floor", "reached")
        ),
    )
    remote_hits = _search_tiles(
        index,
        requests.mapInArrow(_make_router(index.directory), requests.schema),
        k,
        same_label,
    )
    return top_per_group(
        local_hits.unionByName(remote_hits), keys, [desc("score"), "id"], k, "rank"
    )


def _clamp_score(score: Column) -> Column:
    return least(greatest(score, lit(_LOWEST)), lit(_HIGHEST)).cast("long")


def _build_requests(index: MultiIndex, windows: DataFrame) -> DataFrame:
    """Build one request per anchor with all its ``windows``, so they share a single index traversal."""
    window_list = collect_list(struct("window", "floor", "ceiling")).alias("windows")
    return index.rows.drop("cell").join(
        windows.groupBy(F.col("anchor_id").alias("id")).agg(window_list), "id"
    )


def _pad_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _make_cell_assigner(
    centres: list[np.ndarray], dim: int, component_type: str
) -> Callable:
    def assign_cells(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = max(batches.SLICE_BYTES // dim, 1)
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in record_batches
            for i in range(0, len(batch), chunk_size)
        ):
            matrix = _pad_vectors(chunk["vector"], dim).astype(component_type)
            (row, row_dist), (col, col_dist) = map(
                nearest, split_subvectors(matrix), centres
            )
            packed = pa.array([vector.tobytes() for vector in matrix], pa.binary())
            assignments = {
                "cell": (row * MAX_CODEWORDS + col).astype(np.int32),
                "first": row_dist,
                "second": col_dist,
            }
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "label": chunk["label"],
                    "vector": packed,
                    **assignments,
                }
            )

    return assign_cells


def _make_router(directory: CellDirectory) -> Callable:
    def route(requests: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, requests):
            min_scores = batch["windows"].flatten().field("floor").to_numpy()
            thresholds = np.minimum.reduceat(
                min_scores, batches.list_offsets(batch["windows"])[:-1]
            )
            local_tiles = batch["tile"]
            for tile, bounds in enumerate(
                directory.tile_bounds(directory.unpack(batch["vector"]))
            ):
                if len(
                    routed := batch.filter(
                        (bounds >= thresholds) & (local_tiles.to_numpy() != tile)
                    )
                ):
                    yield routed.set_column(
                        routed.schema.get_field_index("tile"),
                        "tile",
                        pa.repeat(tile, len(routed)),
                    )

    return route


def _search_tiles(
    index: MultiIndex, requests: DataFrame, k: int, same_label: bool
) -> DataFrame:
    directory = index.directory
    centres = [codebook.centres for codebook in index.directory.codebooks]

    def load_tile(rows: pa.RecordBatch) -> RequestHandler | None:
        if not len(rows):
            return None
        codes = np.array(np.divmod(rows["cell"].to_numpy(), MAX_CODEWORDS))
        labels = rows["label"].dictionary_encode()
        tile = Tile(
            rows["id"].to_numpy(), codes, directory.unpack(rows["vector"]), centres
        )
        return lambda batch: _search_tile(
            tile, labels, batch, directory.unpack(batch["vector"]), k, same_label
        )

    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    return cogroup_tiles(
        index.rows, requests, load_tile, schema, directory.n_tiles, ["cell"]
    )


def _search_tile(
    tile: Tile,
    labels: pa.DictionaryArray,
    requests: pa.RecordBatch,
    queries: np.ndarray,
    k: int,
    same_label: bool,
) -> pa.RecordBatch:
    label_codes = labels.indices.to_numpy()
    results = [np.zeros((len(_RESULT_COLUMNS), 0), np.int64)]
    anchor_labels = (
        pc.index_in(requests["label"], labels.dictionary).fill_null(-1).to_numpy()
    )
    windows = np.array(
        [field.to_numpy() for field in requests["windows"].flatten().flatten()]
    )
    spans = pairwise(batches.list_offsets(requests["windows"]))
    for anchor_id, label, query, (start, stop) in zip(
        requests["id"].to_numpy(), anchor_labels, queries, spans
    ):
        eligible = ((label_codes == label) == same_label) & (tile.ids != anchor_id)
        if eligible.any():
            window_ids, min_scores, max_scores = windows[:, start:stop]
            for window_id, top_k in zip(
                window_ids, tile.search(query, eligible, min_scores, max_scores, k)
            ):
                results.append(
                    np.array(np.broadcast_arrays(anchor_id, window_id, *top_k))
                )
    return pa.record_batch(list(np.hstack(results)), _RESULT_COLUMNS)
