from collections import Counter

import pytest

import corpus_pipeline
from claimscope.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    with_colliding_columns,
    write_source,
)

CLEAN_DOCS = [
    (i, generate_text(i, 120, lang), lang, f"src{i % 3}")
    for i, lang in enumerate([*SYLLABLES] * 30)
]
# The insult is synthetic test data.
TOXIC_DOCS = [
    (100 + i, f"{generate_text(100 + i, 120)} you idiot", "en", "src0")
    for i in range(20)
]
NON_ALPHABETIC_DOCS = [
    (200, None, None, None),
    (201, "", "en", "src1"),
    (202, "12 34 !!", "en", "src1"),
]
LONG_TEXT = generate_text(300, 50_000)
DUPLICATE_DOCS = [
    (300, LONG_TEXT, "en", None),
    (300, LONG_TEXT, "en", None),
    (301, f"{LONG_TEXT} more", None, "src2"),
    (302, *CLEAN_DOCS[0][1:]),
]
LABELS = [(row[0], 1, 0) for row in CLEAN_DOCS[:60]] + [
    (row[0], 1, 1) for row in TOXIC_DOCS[:15]
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + NON_ALPHABETIC_DOCS + DUPLICATE_DOCS,
        LABELS,
    )


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_outputs_expected_rows_and_preserves_schema(spark, source):
    docs = with_colliding_columns(
        make_documents(
            spark, CLEAN_DOCS + TOXIC_DOCS + NON_ALPHABETIC_DOCS + DUPLICATE_DOCS
        )
    )
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, source))
        outputs.append(docs.collect())
    non_toxic, language_identified, deduplicated, mixed, encoded = outputs
    assert ids(non_toxic) == ids(CLEAN_DOCS + NON_ALPHABETIC_DOCS + DUPLICATE_DOCS)
    assert ids(language_identified) == ids(CLEAN_DOCS + DUPLICATE_DOCS)
    assert ids(deduplicated) == ids(CLEAN_DOCS + DUPLICATE_DOCS[:1])
    assert set(ids(mixed)) <= set(ids(deduplicated)) and max(ids(mixed).values()) == 3
    assert ids(encoded) == ids(mixed) and all(
        row.round_trip and row.n_tokens for row in encoded
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, source, name):
    edge_case_rows = [
        (400 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, None, None, None)]
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *edge_case_rows,
        *edge_case_rows,
        *DUPLICATE_DOCS[:2],
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_colliding_columns(make_documents(spark, rows)), source
    ).collect()
    assert {row.rank for row in result} == {"own"}
    # Expected output row counts for the null, empty and very long texts. Each appears twice in the input.
    expected_counts = {"language_id": [0, 0, 2], "simhash_dedup": [1, 0, 1]}.get(
        name, [2, 2, 2]
    )
    actual_counts = [ids(result)[doc_id] for doc_id in (400, 401, 300)]
    assert (
        set(actual_counts) <= {0, 2, 4, 6}
        if name == "source_mixing"
        else actual_counts == expected_counts
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_source(spark, tmp_path, []))
    assert result.isEmpty() and "token_ids" in result.columns
