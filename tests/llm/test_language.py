import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimscope.llm import queries
from claimscope.llm.language import (
    fit_language_model,
    hashed_ngrams,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_colliding_columns,
)

TRAINING_SAMPLES = [
    (generate_text(seed, 60, lang), lang)
    for lang, count in zip(SYLLABLES, (9, 4, 2))
    for seed in range(count)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text, lang) for doc_id, (text, lang) in enumerate(TRAINING_SAMPLES)
    ]
    return fit_language_model(
        make_documents(spark, [*rows, (98, "no language", None), (99, None, "xx")]),
        hash_bits=20,
    )


def reference_ngrams(text):
    padded = f"  {text.lower()}  "
    return [
        padded[end - length : end]
        for end in range(3, len(padded) + 1)
        for length in (1, 2, 3)
    ]


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark, model):
    counts = {lang: Counter() for lang in SYLLABLES}
    for text, lang in TRAINING_SAMPLES:
        counts[lang].update(reference_ngrams(text))
    vocabulary = set().union(*counts.values())
    priors = Counter(lang for _, lang in TRAINING_SAMPLES)
    texts = ["e", "U", "au", "g", "n t", "qq"]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            identify_languages(make_documents_from_texts(spark, texts), model)
        ),
    ):
        ngrams = [ngram for ngram in reference_ngrams(text) if ngram in vocabulary]
        joint = {
            lang: priors[lang]
            * math.prod(
                (lang_counts[ngram] + 0.1)
                / (lang_counts.total() + 0.1 * len(vocabulary))
                for ngram in ngrams
            )
            for lang, lang_counts in counts.items()
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-4
        )


def test_chunking_preserves_all_ngrams_of_long_texts():
    texts = [generate_text(1, 60_000), "", "ab", generate_text(2, 30_000, "fr")]
    lengths = np.zeros(len(texts), int)
    for rows, offsets, _ in hashed_ngrams(pa.array(texts), 3, 1024):
        lengths[rows] += np.diff(offsets)
    assert lengths.tolist() == [len(text) + 2 for text in texts]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, 'en')} {generate_text(2, 100_000, 'de')}"
    assert (
        identify_languages(make_documents_from_texts(spark, [text]), model)
        .first()
        .lang_pred
        == "de"
    )


def test_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    assert model.languages == ["de", "en", "fr"]
    docs = with_colliding_columns(
        make_documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (99, generate_text(5, 9, "fr")),
                (99, generate_text(5, 9, "fr")),
            ],
        )
    )
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, row.text or "")) for row in rows
    ]
    assert all(0 <= row.score <= 1 and row.rank == "own" for row in rows)
    filtered_docs = filter_by_language(docs, model, wanted=["fr"], min_score=0.99)
    assert (
        filtered_docs.dtypes == docs.dtypes
        and filtered_docs.filter("doc_id = 99").count() == 2
    )
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, [(0, "same", "zz"), (1, "same", "aa")])
    tied_model = fit_language_model(docs)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, tied_model).collect()
    } == {("aa", 0.5)}
    assert filter_by_language(docs, tied_model).isEmpty()


def test_fit_with_many_labels_preserves_hash_width_and_enforces_max_cells(spark):
    docs = make_documents(spark, [(i, f"text {i}", f"l{i}") for i in range(100)])
    model = fit_language_model(docs)
    assert (
        model.width == 2**18
        and len(model.languages) == 100
        and sum(map(len, model.gains)) < 3_000
    )
    with pytest.raises(ValueError, match="are they languages"):
        fit_language_model(docs, max_cells=1_000)


def test_filters_out_unknown_languages_even_if_mislabelled_in_training(spark, book):
    # Synthetic samples: Russian, Chinese, Finnish and random letters, all mislabelled as English.
    mislabelled_texts = [
        "Сегодня утром в городе прошёл сильный дождь, и многие жители остались дома.",
        "今天早上城里下了一场大雨，很多居民都待在家里。到了晚上天气转好，人们纷纷出门散步。",
        "Tänä aamuna kaupungissa satoi rankasti, ja monet asukkaat jäivät kotiin. Illalla sää parani.",
        "".join(
            np.random.default_rng(0).choice(list("abcdefghijklmnopqrstuvwxyz    "), 400)
        ),
    ]
    clean_docs = queries.table(spark, book, "documents").drop("n_chars")
    docs = clean_docs.union(
        make_documents(spark, [(-1, text, "en") for text in mislabelled_texts])
    )
    retained_ids = [
        row.doc_id
        for row in filter_by_language(docs, fit_language_model(docs))
        .select("doc_id")
        .collect()
    ]
    assert -1 not in retained_ids and len(retained_ids) >= 0.99 * clean_docs.count()


def test_empty_model_rejects_only_texts_without_letters(spark):
    docs = make_documents_from_texts(spark, ["words", "123", None])
    empty_model = fit_language_model(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        0
    ]


def test_language_predictions_are_accurate_on_holdout(spark, book):
    rows = (
        queries.language_predictions(spark, book)
        .join(queries.table(spark, book, "documents"), "doc_id")
        .collect()
    )
    assert 0.25 < np.mean([row.held_out for row in rows]) < 0.42
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
