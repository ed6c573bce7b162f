"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimscope.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": ("th", "er", "ing", "ou", "ea", "sh", "ly", "wh"),
    "de": ("sch", "ei", "ung", "ä", "keit", "pf", "ß", "zu"),
    "fr": ("eau", "é", "oi", "que", "ç", "aux", "è", "ment"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "A b C a B c a b c",
    "same line\n\nsame line\n \nsame line \nsame line",
    "no\xa0break spaces\x1cand\x85controls\x00 stay in words",
    "ÉCOLE \N{KELVIN SIGN}elvin İstanbul 漢字かな交じり文 🙂🙂 🙂",
    "#*$%&|<> 12345 !!! ???",
    "  \N{LOWER ONE EIGHTH BLOCK}marker  and   runs    of spaces  ",
    "x" * 5_000,
)

# Column names that could collide with an operator's output or temporary columns.
COLLIDING_COLUMNS = (
    "score",
    "rank",
    "group_size",
    "count",
    "value",
    "key",
    "row",
    "kept",
    "shard",
    "size",
    "_slice",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(word + rng.choice("            \n") for word in words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows; lang and source default to null."""
    return create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in COLLIDING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def write_source(
    spark: SparkSession,
    directory,
    docs: Iterable[Sequence],
    labels: Iterable[Sequence] = (),
) -> str:
    make_documents(spark, docs).write.parquet(f"{directory}/documents.parquet")
    create_small_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
