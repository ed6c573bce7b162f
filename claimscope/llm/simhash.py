"""Near-duplicate removal by SimHash fingerprints of word shingles (Charikar, 2002)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    size,
    struct,
    transform,
    xxhash64,
)

from claimscope.functions.columns import ColumnOrName
from claimscope.llm import batches
from claimscope.llm.columns import ascii_lower, bind, index_range, private_name, words
from claimscope.llm.components import connected_components
from claimscope.llm.pigeonring import Ring, find_near_duplicate_edges
from claimscope.sources.scratch import materialize

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def shingle_hashes(text: ColumnOrName, shingle_words: int) -> Column:
    """Return the XXH64 hash of every shingle in the ASCII-lowercased text, including duplicates.

    Text with fewer than ``shingle_words`` words produces one shingle. Null text or text without words produces none.
    """

    def hash_shingles(tokens: Column) -> Column:
        n_shingles = greatest(
            size(tokens) - shingle_words + 1, least(size(tokens), lit(1))
        )
        return transform(
            index_range(n_shingles),
            lambda i: xxhash64(
                concat_ws(
                    " ", *(get(tokens, i + offset) for offset in range(shingle_words))
                )
            ),
        )

    return bind(words(ascii_lower(text)), hash_shingles)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: Ring = Ring(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, hex ``fingerprint``, ``component_id`` and ``is_kept`` for each input row.

    A fingerprint bit is set if it is set in more than half of the ``shingle_hashes``, so null or empty text has
    fingerprint 0. Fingerprints are connected if their Hamming distance is at most ``ring.max_distance``.
    ``component_id`` is the smallest key in the row's connected component and identifies the row to keep. Null keys
    sort last. Identical fingerprints share one graph node, so exact duplicates cost no more than a single text.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, ring, key, text)
    return grouped.select(
        col("identity.key").alias(key),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.key").alias("component_id"),
        (col("identity") == col("first")).alias("is_kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: Ring = Ring(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, even if it is duplicated, with the input schema."""
    id_col = private_name("identity")
    grouped = _assign_duplicate_groups(docs, shingle_words, ring, key, text)
    canonical_ids = (
        grouped.filter(col("identity") == col("first"))
        .groupBy(col("identity").alias(id_col))
        .count()
    )
    canonical_ids = materialize(canonical_ids)

    def join_docs(ids: DataFrame) -> DataFrame:
        return docs.join(ids.select(id_col), _row_identity(key, text) == col(id_col))

    # Only exact duplicate rows need a second shuffle to deduplicate, and most corpora have none.
    deduplicated = join_docs(canonical_ids.filter("count = 1"))
    duplicate_ids = canonical_ids.filter("count > 1")
    if not duplicate_ids.isEmpty():
        deduplicated = deduplicated.union(
            join_docs(duplicate_ids).dropDuplicates([id_col])
        )
    return deduplicated.drop(id_col)


def _row_identity(key: str, text: str) -> Column:
    """Build a row identifier that sorts by key and uses a text hash to disambiguate null or duplicate keys."""
    return struct(
        col(key).isNull().alias("no_key"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, ring: Ring, key: str, text: str
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, and the smallest identity in its group as ``first``."""
    hashed = docs.select(
        _row_identity(key, text).alias("identity"),
        shingle_hashes(text, shingle_words).alias("hashes"),
    )
    schema = f"identity {dict(hashed.dtypes)['identity']}, fingerprint long"
    fingerprinted = materialize(hashed.mapInArrow(_compute_fingerprints, schema))
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), ring)
    ).toDF("fingerprint", "component")

    connected_nodes = materialize(nodes.join(components, "fingerprint"))
    canonical_ids = materialize(
        connected_nodes.groupBy("component").agg(F.min("first").alias("linked_first"))
    )
    merged = nodes.join(
        components.join(canonical_ids, "component"), "fingerprint", "left"
    )
    merged = merged.select(
        "fingerprint", coalesce("linked_first", "first").alias("first")
    )
    return fingerprinted.join(materialize(merged), "fingerprint")


def _compute_fingerprints(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "fingerprint": _majority_bits(batch["hashes"]),
            }
        )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each text's hashes from a histogram of the values at each byte position."""
    offsets = batches.list_offsets(hashes)
    hash_bytes = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bin_offsets = batches.segment_ids(offsets) * 256
    votes = []
    for byte_index in range(8):
        counts = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(hashes)
        )
        votes.append(
            2 * counts.reshape(-1, 256) @ _BITS_OF_BYTE > np.diff(offsets)[:, None]
        )
    return pa.array(
        np.packbits(np.hstack(votes), axis=1, bitorder="little").view("<i8").ravel()
    )
