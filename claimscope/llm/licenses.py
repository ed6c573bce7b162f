"""License detection with a positional inverted index of rare words, using only Spark SQL functions.

The index maps each word to its postings: the notices that contain it and its offsets within them. Each index
hit in a document yields a candidate start position for a notice. The notice's remaining postings are then
checked at their relative offsets, and its key phrases are verified. The index size depends on the notice
catalog rather than the corpus, so it is embedded in the query plan and no text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    explode,
    flatten,
    get,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from claimscope.functions.columns import array_literal
from claimscope.llm.columns import ascii_lower, bind, expand_struct, words
from claimscope.llm.license_notices import BASE_PHRASES, STANDARD_NOTICES, Notice

# Matches a sequence of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WILDCARD = "?"

_NOTICE_SCHEMA = "struct<label:string,postings:array<struct<word:string,offset:int,weight:double,required:boolean>>>"
_LOOKUP_SCHEMA = "array<struct<notice:int,offset:int>>"


class Posting(NamedTuple):
    """A word in a notice, weighted by its fraction of the notice's total IDF. Key phrase words are ``required``."""

    word: str
    offset: int
    weight: float
    required: bool


def compute_idf(
    docs: DataFrame, notices: Sequence[Notice], text_col: str = "text"
) -> dict[str, float]:
    """Compute the inverse document frequency over ``docs`` of each notice word. Values are always positive."""
    vocabulary = sorted(
        {word for notice in notices for word in _tokenize_notice(notice.wording)}
        - {WILDCARD}
    )
    doc_words = array_intersect(
        _license_words(text_col), array_literal(vocabulary, "string")
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    counts = dict(
        docs.select(explode(array_append(doc_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log1p((counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def build_postings(notice: Notice, idf: Mapping[str, float]) -> list[Posting]:
    tokens = _tokenize_notice(notice.wording)
    required_offsets = set()
    for phrase in map(_tokenize_notice, notice.key_phrases or [notice.wording]):
        starts = [
            offset
            for offset in range(len(tokens))
            if tokens[offset : offset + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"The key phrase '{' '.join(phrase)}' is not part of '{notice.wording}'"
            )
        required_offsets.update(range(starts[0], starts[0] + len(phrase)))
    literal_tokens = [
        (offset, word) for offset, word in enumerate(tokens) if word != WILDCARD
    ]
    total_idf = sum(idf[word] for _, word in literal_tokens)
    return [
        Posting(word, offset, idf[word] / total_idf, offset in required_offsets)
        for offset, word in literal_tokens
    ]


def select_prefix_postings(
    postings: Sequence[Posting], min_score: float
) -> list[Posting]:
    """Return the shortest prefix of postings, by descending IDF, that every match is guaranteed to overlap."""
    prefix = []
    for posting in sorted(
        postings, key=lambda posting: (-posting.weight, posting.offset)
    ):
        prefix.append(posting)
        if posting.required or sum(p.weight for p in prefix) > 1 - min_score:
            break
    return prefix


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = STANDARD_NOTICES,
    base_notices: Sequence[Notice] = BASE_PHRASES,
    min_score: float = 0.6,
    text_col: str = "text",
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add each document's license notice matches, along with summary columns.

    A candidate's score is the fraction of the notice's IDF found at the expected offsets. A match must score at
    least ``min_score`` and contain every key phrase in full. Case, punctuation and line breaks are ignored.

    ``matches`` lists ``start`` (0-based word offset), ``label``, ``score`` and ``is_base``. ``labels`` holds the
    distinct labels, sorted and comma-separated, and ``score`` is the highest score. ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` summarize only the ``base_notices`` matches. Text with no match, including
    null or empty text, gets empty labels, a score of 0, and null ``first_word`` and ``last_word``. Duplicate rows
    get identical results, empty input returns no rows, and existing columns with these names are overwritten.

    IDF values are computed from ``docs`` unless ``idf`` supplies an earlier ``compute_idf`` result covering
    ``base_notices`` and ``notices``. In that case ``docs`` is read only once, may be a streaming DataFrame, and is
    scored as if it were part of the earlier corpus.
    """
    catalog = [*base_notices, *notices]
    idf = compute_idf(docs, catalog, text_col) if idf is None else idf
    postings_by_notice = [build_postings(notice, idf) for notice in catalog]
    index = defaultdict(list)
    for notice_id, postings in enumerate(postings_by_notice):
        for posting in select_prefix_postings(postings, min_score):
            index[posting.word].append({"notice": notice_id, "offset": posting.offset})
    notice_records = [
        {"label": notice.label, "postings": [posting._asdict() for posting in postings]}
        for notice, postings in zip(catalog, postings_by_notice)
    ]

    def scan(tokens: Column) -> Column:
        scored_candidates = transform(
            _find_candidates(tokens, index, len(catalog)),
            lambda c: _score_candidate(
                tokens,
                array_literal(notice_records, _NOTICE_SCHEMA),
                c,
                len(base_notices),
            ),
        )
        matches = sort_array(
            F.filter(scored_candidates, lambda c: c.score >= min_score)
        )
        return bind(matches, lambda matches: _summarise_matches(tokens, matches))

    return expand_struct(docs, bind(_license_words(text_col), scan))


def _tokenize_notice(wording: str) -> list[str]:
    lowered = wording.encode().lower().decode()
    return re.findall(f"{LICENSE_WORD}|{re.escape(WILDCARD)}", lowered)


def _license_words(text_col: str) -> Column:
    return words(ascii_lower(text_col), LICENSE_WORD)


def _find_candidates(
    tokens: Column, index: Mapping[str, list[dict]], n_notices: int
) -> Column:
    """Return the distinct (``start``, ``notice``) pairs. Each is temporarily encoded as a long so Spark can hash it."""
    lookup = map_from_arrays(
        array_literal(index, "string"), array_literal(index.values(), _LOOKUP_SCHEMA)
    )

    def encode_hits(word: Column, position: Column) -> Column:
        codes = transform(
            lookup[word],
            lambda hit: (position - hit.offset).cast("long") * n_notices + hit.notice,
        )
        return when(word.isin(list(index)), codes)

    def decode_hit(code: Column) -> Column:
        notice = pmod(code, lit(n_notices))
        return struct(
            ((code - notice) / n_notices).cast("int").alias("start"),
            notice.cast("int").alias("notice"),
        )

    return transform(
        array_distinct(flatten(array_compact(transform(tokens, encode_hits)))),
        decode_hit,
    )


def _score_candidate(
    tokens: Column, catalog: Column, candidate: Column, n_base: int
) -> Column:
    """Build the match struct for a candidate. The score is null if a key phrase is incomplete."""
    notice = catalog[candidate.notice]
    missing = F.filter(
        notice.postings,
        lambda p: ~get(tokens, candidate.start + p.offset).eqNullSafe(p.word),
    )
    score = aggregate(
        missing, lit(1.0), lambda acc, p: when(~p.required, acc - p.weight)
    )
    return struct(
        greatest(candidate.start, lit(0)).cast("long").alias("start"),
        notice.label.alias("label"),
        score.alias("score"),
        (candidate.notice < n_base).alias("is_base"),
    )


def _summarise_matches(tokens: Column, matches: Column) -> Column:
    def join_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array.label)), ",")

    base_matches = F.filter(matches, lambda match: match.is_base)
    return struct(
        size(tokens).cast("long").alias("n_words"),
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
        matches.alias("matches"),
    )
