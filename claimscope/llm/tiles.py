"""Processing any number of requests against a table partitioned into tiles that each fit in a task's memory."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, pmod, xxhash64

from claimscope.functions.columns import array_literal
from claimscope.functions.numeric import integer_divide

RequestHandler = Callable[[pa.RecordBatch], pa.RecordBatch]


def rows_per_tile(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Return the largest allowed tile size that keeps all cores busy, since requests are replicated per tile."""
    return max(
        min(max_rows, math.ceil(n_rows / spark.sparkContext.defaultParallelism)), 1
    )


def assign_tile(
    group: Column, key: Column, group_offsets: np.ndarray, tile_rows: int
) -> Column:
    """Return a row's tile ID, with groups laid out contiguously at ``group_offsets``. Large groups span tiles."""
    offsets = array_literal(group_offsets.tolist(), "long")
    start = get(offsets, group)
    stop = get(offsets, group + 1)
    return integer_divide(start + pmod(xxhash64(key), stop - start), tile_rows)


def cogroup_tiles(
    rows: DataFrame,
    requests: DataFrame,
    make_handler: Callable[[pa.RecordBatch], RequestHandler | None],
    schema: str,
    n_tiles: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Cogroup rows and requests by ``tile``. ``n_tiles`` is the approximate number of tiles.

    ``make_handler`` receives all rows of a tile, possibly none, sorted by ``order_by``. It returns a handler for the
    tile's request batches, or None to produce no output. A task buffers one tile at a time and streams the requests.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), lambda run: run["tile"][0].as_py()):
            buffered, handler = [], None
            for run in runs:
                if not run["is_request"][0].as_py():
                    buffered.append(run)
                elif handler := handler or make_handler(
                    pa.concat_batches([run[:0], *buffered])
                ):
                    yield handler(run)

    tagged = rows.withColumn("is_request", lit(False)), requests.withColumn(
        "is_request", lit(True)
    )
    n_tasks = min(
        n_tiles,
        max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            n_tiles // 4,
        ),
    )
    combined = (
        tagged[0]
        .unionByName(tagged[1], True)
        .repartitionById(n_tasks, (col("tile") % n_tasks).cast("int"))
    )
    return combined.sortWithinPartitions("tile", "is_request", *order_by).mapInArrow(
        process_partition, schema
    )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into contiguous runs with the same ``tile`` and ``is_request`` values."""
    for batch in filter(len, batches):
        run_keys = 2 * batch["tile"].to_numpy() + batch["is_request"].to_numpy(
            zero_copy_only=False
        )
        boundaries = [0, *(np.flatnonzero(np.diff(run_keys)) + 1).tolist(), len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))
