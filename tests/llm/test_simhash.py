import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from claimscope.llm import queries
from claimscope.llm.components import connected_components
from claimscope.llm.pigeonring import Ring, find_near_duplicate_edges
from claimscope.llm.simhash import drop_near_duplicates, find_near_duplicates
from claimscope.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    generate_text,
    split_words,
    with_colliding_columns,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_component_ids(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return find_connected_components(len(fingerprints), edges)


def assert_matches_reference(rows, texts):
    fingerprints = [reference_fingerprint(text) for text in texts]
    assert [row.fingerprint for row in rows] == [
        f"{bits:016x}" for bits in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_component_ids(fingerprints)


@pytest.mark.parametrize(
    "ring", [Ring(), Ring(3, 8, 7, 8), Ring(3, 4, 2, 4), Ring(2, 7, 5, 7)]
)
def test_filters_have_no_false_negatives_within_max_distance(ring):
    bit_combinations = (
        bits
        for distance in range(ring.max_distance + 1)
        for bits in combinations(range(64), distance)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    is_candidate = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        within_budget = [
            np.bitwise_count(differences & prefix[start]) <= ring.budget(length)
            for length, prefix in enumerate(ring.prefixes(), 1)
        ]
        is_candidate |= (differences & np.uint64(mask) == 0) & np.all(
            within_budget, axis=0
        )
    assert is_candidate.all()


def test_finds_edges_across_blocks_of_large_buckets(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample([*range(0, 64, 7), *range(50, 63, 2)], 5))
        for _ in range(500)
    )
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        create_small_dataframe(spark, zip(signed_fingerprints), "fingerprint long"),
        block_size=4,
    ).collect()
    index_pairs = [
        (signed_fingerprints.index(a), signed_fingerprints.index(b)) for a, b in edges
    ]
    assert find_connected_components(
        len(fingerprints), index_pairs
    ) == reference_component_ids(fingerprints)


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(1_000, i) for i in range(1_000, 1_300)]
        + [(-1, -2), (-2, -1)]
    )
    nodes_by_component = {}
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(range(201)),
        set(range(1_000, 1_300)),
    ]


def test_fingerprints_and_groups_match_reference(spark, many_slices):
    original = generate_text(1, 1_500)
    near_duplicates = [f"{original} ending {i}" for i in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        "tie of four words",
        generate_text(2, 60_000),
        original.upper(),
        *near_duplicates,
        *[generate_text(3, 40)] * 25,
    ]
    rows = collect_sorted_by_id(
        find_near_duplicates(make_documents_from_texts(spark, texts))
    )
    assert_matches_reference(rows, texts)
    assert len({row.component_id for row in rows[-56:]}) == 2
    assert [row.is_kept for row in rows] == [
        row.doc_id == row.component_id for row in rows
    ]


def test_simhash_groups_query_covers_all_documents(spark, book):
    texts = [
        row.text
        for row in collect_sorted_by_id(queries.table(spark, book, "documents"))
    ]
    assert_matches_reference(
        collect_sorted_by_id(queries.simhash_groups(spark, book)), texts
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_keys(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    third = generate_text(3, 50)
    rows = [
        (5, first),
        (5, first),
        (6, first),
        (5, second),
        (None, second),
        (None, third),
        (None, third),
        (8, None),
    ]
    docs_df = with_colliding_columns(make_documents(spark, [*rows, (9, "")]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        map(repr, ((row.doc_id, row.text) for row in deduplicated_df.collect()))
    ) == sorted(map(repr, [(5, first), (5, second), (None, third), (8, None)]))


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicates(make_documents_from_texts(spark, [])).isEmpty()
