import json
import random
import re

import pytest

from claimscope.llm import queries
from claimscope.llm.license_notices import BASE_PHRASES, STANDARD_NOTICES, Notice
from claimscope.llm.licenses import (
    compute_idf,
    build_postings,
    select_prefix_postings,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    get_physical_plan,
    generate_text,
    with_colliding_columns,
)


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_baseline(text):
    words = tokenize_license_text(text)
    matches = [
        (start, notice.label)
        for notice in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(notice.wording.split())] == notice.wording.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def get_baseline_fields(row):
    return row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels


def test_base_phrases_match_consecutive_words_at_any_position(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc by, cc cc\nby. All rights\treserved",
        "general public licenses; all rights reservedé; acc by",
        "by cc",
        generate_text(1, 50_000) + " General Public License",
        "cc by " * 20_000,
    ]
    rows = collect_sorted_by_id(scan_licenses(make_documents_from_texts(spark, texts)))
    assert [get_baseline_fields(row) for row in rows] == [
        reference_baseline(text) for text in texts
    ]
    assert [(row.labels, row.score) for row in rows[: len(EDGE_CASE_TEXTS)]] == [
        ("", 0.0)
    ] * len(EDGE_CASE_TEXTS)


def test_notices_add_labels_and_require_key_phrases(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Licensed under the Apache helicopter, Version 2.0.": "",
        "Released under the MIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "the GNU General Public License, version 3": "gpl,gpl-3.0",
        "Creative Commons Attribution 4.0 International License": "cc-by",
        "Permission is NOW granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, at a charge, to any person obtaining a copy of this software": "",
        "software this of copy a obtaining person any to charge of free granted hereby is permission": "",
    }
    rows = collect_sorted_by_id(
        scan_licenses(make_documents_from_texts(spark, expected))
    )
    assert [row.labels for row in rows] == list(expected.values())
    assert rows[0].score == 1 and 0.6 < rows[6].score < 1


def test_prefix_filtering_matches_brute_force_search(spark):
    rng = random.Random(3)
    catalogue = [*BASE_PHRASES, *STANDARD_NOTICES]

    def perturb_notice(notice):
        return " ".join(
            "other" if rng.random() < 0.15 else word
            for word in tokenize_license_text(notice.wording)
        )

    texts = [
        " ".join(perturb_notice(rng.choice(catalogue)) for _ in range(4))
        for _ in range(60)
    ]
    docs = make_documents_from_texts(spark, texts)
    idf = compute_idf(docs, catalogue)
    for text, row in zip(texts, collect_sorted_by_id(scan_licenses(docs))):
        words, expected = dict(enumerate(tokenize_license_text(text))), []
        for notice in catalogue:
            postings = build_postings(notice, idf)
            for start in range(-20, len(words)):
                missing = [
                    posting
                    for posting in postings
                    if words.get(start + posting.offset) != posting.word
                ]
                if (
                    not any(posting.required for posting in missing)
                    and 1 - sum(posting.weight for posting in missing) >= 0.6
                ):
                    expected.append((max(start, 0), notice.label))
        assert [(match.start, match.label) for match in row.matches] == sorted(expected)


def test_prefix_postings_are_selected_by_corpus_idf(spark):
    notice = Notice("own", "alpha beta")
    idf = compute_idf(
        make_documents_from_texts(spark, ["alpha alpha", "alpha", "beta", None]),
        [notice],
    )
    assert [
        posting.word
        for posting in select_prefix_postings(build_postings(notice, idf), 0.6)
    ] == ["beta"]
    with pytest.raises(ValueError, match="not part of"):
        build_postings(notice._replace(key_phrases=("gamma",)), idf)


def test_job_scans_all_documents_without_python_udfs_or_shuffle(spark, book):
    result = queries.license_scan(spark, book)
    texts = [
        row.text
        for row in collect_sorted_by_id(queries.table(spark, book, "documents"))
    ]
    assert [get_baseline_fields(row) for row in collect_sorted_by_id(result)] == [
        reference_baseline(text) for text in texts
    ]
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_handles_duplicates_null_keys_column_collisions_and_empty_input(spark):
    docs = with_colliding_columns(
        make_documents(spark, [(1, "cc by"), (1, "cc by"), (None, None)])
    )
    rows = collect_sorted_by_id(scan_licenses(docs))
    assert [(row.doc_id, row.score, row.rank) for row in rows] == [
        (1, 1.0, "own")
    ] * 2 + [(None, 0.0, "own")]
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_streaming_scan_with_serialised_idf_matches_batch(spark, tmp_path):
    docs = make_documents_from_texts(
        spark,
        [
            *(notice.wording.rpartition(" ")[0] for notice in STANDARD_NOTICES),
            "cc by",
            None,
        ],
    )
    idf = json.loads(json.dumps(compute_idf(docs, [*BASE_PHRASES, *STANDARD_NOTICES])))
    docs.write.parquet(input_path := str(tmp_path / "feed"))
    writer = scan_licenses(
        spark.readStream.schema(docs.schema).parquet(input_path), idf=idf
    ).writeStream
    output_path = str(tmp_path / "scanned")
    writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_by_id(
        spark.read.parquet(output_path)
    ) == collect_sorted_by_id(scan_licenses(docs))
