"""Text quality statistics that separate low-quality text from prose, computed per row with only SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from claimscope.functions.columns import ColumnOrName
from claimscope.llm.columns import WORD, bind, null_to_empty, index_range, words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null or empty text.

    ``n_words`` and ``n_distinct_words`` count words, and ``word_chars`` counts their code points.
    ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_marks`` (! and ?) count characters. ``n_lines`` counts
    lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any trigram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_marks": regexp_count(text, lit("[!?]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(
        words(text),
        lambda tokens: bind(lines, lambda lines: build_counts(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams by sorting on hashes, which is cheap, then sorting the few candidates as text.

    Each n-gram is packed into a long: its hash, with its position in the low bits. Sorting makes equal n-grams
    adjacent. The second pass eliminates hash collisions, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

    position_mask = lit(2**31 - 1).cast("long")
    hash_mask = bitwise_not(position_mask)
    packed_hashes = transform(
        index_range(size(tokens) - WINDOW_WORDS + 1),
        lambda start: xxhash64(*get_ngram(start)).bitwiseAND(hash_mask) + start,
    )
    candidates = transform(
        _filter_duplicates_by_key(
            packed_hashes, lambda packed: packed.bitwiseAND(hash_mask)
        ),
        lambda packed: packed.bitwiseAND(position_mask).cast("int"),
    )
    candidate_ngrams = transform(
        candidates,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    covered_positions = transform(
        _filter_duplicates_by_key(candidate_ngrams, lambda ngram: ngram.window),
        lambda ngram: array(*(ngram.start + offset for offset in range(WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(get(ordered, i - 1)))
            | (key(item) == key(get(ordered, i + 1))),
        )

    return bind(sort_array(items), keep_adjacent_duplicates)
