import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from claimscope.llm import queries
from claimscope.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    with_colliding_columns,
    write_source,
)

SIZES = {"hot": 700, "b": 333, None: 160, "": 7, "rare": 1}


@pytest.fixture
def docs(spark):
    sources = [name for name, size in SIZES.items() for _ in range(size)]
    return make_documents(
        spark, [(doc_id, "text", None, name) for doc_id, name in enumerate(sources)]
    )


def assert_shards_balanced_and_contiguous(rows, n_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    expected_slots = {
        (shard, slot) for shard, size in counts.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_shards_and_slots_match_reference_interleaving(docs, many_slices):
    shuffled = sorted(docs.select(xxhash64(lit(42), "doc_id"), "*").collect())
    source_counts = Counter()
    sort_keys = []
    for row in shuffled:
        source_counts[row.source] += 1
        sort_keys.append(
            (
                (source_counts[row.source] - 0.5) / SIZES[row.source],
                row.source is not None,
                row.source,
                row.doc_id,
            )
        )
    shards = np.array_split([sort_key[-1] for sort_key in sorted(sort_keys)], 16)
    expected = {
        doc_id: (shard, slot)
        for shard, doc_ids in enumerate(shards)
        for slot, doc_id in enumerate(doc_ids)
    }
    assert {
        row.doc_id: (row.shard, row.slot) for row in assign_shards(docs, 16).collect()
    } == expected


def test_full_and_half_shards_preserve_source_proportions(docs, many_slices):
    rows = assign_shards(docs, 16).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    for length in (37, 75):
        counts = Counter((row.shard, row.source) for row in rows if row.slot < length)
        for shard in range(16):
            assert all(
                abs(counts[shard, name] - length * size / len(rows)) < 2
                for name, size in SIZES.items()
            )


def test_assignment_depends_on_seed_but_not_partitioning(docs):
    baseline = collect_sorted_by_id(assign_shards(docs, 4))
    assert (
        collect_sorted_by_id(assign_shards(docs.repartition(7), 4))
        == baseline
        != collect_sorted_by_id(assign_shards(docs, 4, seed=1))
    )
    assert len({row.shard for row in baseline[:20]}) == 4


def test_written_shards_are_sorted_by_slot(docs, tmp_path, many_slices):
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(400))


def test_assigns_unique_slots_with_duplicates_null_keys_and_column_collisions(spark):
    docs = with_colliding_columns(
        make_documents(spark, [(1, "same")] * 4 + [(None, None)] * 3)
    )
    rows = assign_shards(docs, 16).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    assert Counter(row.doc_id for row in rows) == {1: 4, None: 3}
    assert {(row.rank, row["a.b"]) for row in rows} == {("own", "own")}


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents_from_texts(spark, []), 16).isEmpty()


def test_job_reports_full_text_sizes_and_checksums(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 1_000_000] * 3
    rows = collect_sorted_by_id(
        queries.stratified_shards(
            spark, write_source(spark, tmp_path, enumerate(texts))
        )
    )
    assert_shards_balanced_and_contiguous(rows, 16)
    encoded = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
