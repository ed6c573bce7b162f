"""Main text extraction from web pages by per-host template inference (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on every page of a host. Tokens generated by the same part of a template
share a vector and form an equivalence class. A frequent class is valid if its tokens appear in the same order on every
page and it nests within the other classes. The valid classes form the template, and the remaining tokens fill its
slots. The article is the element enclosing the slot with the most prose.

Vectors are never materialized. Each is fingerprinted by a sum of hashes which, like every other statistic here, is
partially aggregated before the shuffle. This avoids skew: even a host with a third of all pages is spread across all
tasks.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    row_number,
    struct,
    when,
    xxhash64,
)

from claimscope.llm import batches, slots
from claimscope.llm.html_tokens import TEXT, Token, tokenize
from claimscope.sources.scratch import materialize

_TOKENS_SCHEMA = "array<struct<id:long,element:long,kind:tinyint,tag:string,weight:int,text:string,count:int>>"
_TOKEN_TYPES = pa.int64(), pa.int64(), pa.int8(), pa.string(), pa.int32(), pa.string()
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def extract_main_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``page_id``, ``url``, the article's ``blocks`` in page order, and ``text`` (the space-joined blocks).

    Each input row produces one output row, including duplicates and rows with a null key, and empty input returns no
    rows. Pages are never truncated. Null HTML and pages without an article produce no blocks and empty text. A page
    with no host, or the only page of its host, is extracted from its own markup alone. Ties in slot weight go to the
    first slot. Other columns are ignored, regardless of their names.
    """
    parsed_df = parse_pages(pages, key, url, html)
    return apply_templates(parsed_df, infer_templates(parsed_df))


def parse_pages(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Materialize ``page_id``, ``url``, ``host`` and ``tokens``, so later passes read only the fields they need."""
    tokens = batches.text_udf(_tokenize_pages, _TOKENS_SCHEMA)(col(html).cast("binary"))
    host = nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))
    output_cols = {"page_id": col(key), "url": col(url), "host": host, "tokens": tokens}
    return materialize(
        pages.select(*(column.alias(name) for name, column in output_cols.items()))
    )


def find_equivalence_classes(
    parsed_df: DataFrame, min_support: float = 0.1
) -> DataFrame:
    """Return each host's frequent tokens, with a ``class_id`` identifying their occurrence vector.

    A token is frequent if it appears on at least two pages and at least a ``min_support`` fraction of its host's
    pages. A host therefore has at most (mean tokens per page) / ``min_support`` frequent tokens, regardless of its
    page count. Text-only classes are excluded: they are passages shared between articles, not part of a template.
    """
    pages = parsed_df.filter(col("host").isNotNull())
    fields = arrays_zip(
        *(
            col(f"tokens.{name}").alias(name)
            for name in ("id", "element", "kind", "count")
        )
    )
    tokens = pages.select(
        "host", xxhash64("page_id", "tokens.id").alias("page"), fields.alias("tokens")
    )
    tokens = tokens.select(
        "host", "page", posexplode("tokens").alias("position", "token")
    ).filter("token.count > 0")
    token_stats = tokens.groupBy("host", "token.id", "token.element", "token.kind").agg(
        xxhash64(F.sum(xxhash64("page", "token.count").cast("decimal(20)"))).alias(
            "class_id"
        ),
        F.count("*").alias("support"),
        bool_or(col("token.count") > 1).alias("repeats"),
        F.sum("position").alias("order"),
    )
    page_counts = materialize(pages.groupBy("host").agg(F.count("*").alias("pages")))
    shared_tokens = materialize(token_stats.filter("support > 1")).join(
        page_counts, "host"
    )
    frequent_tokens = shared_tokens.filter(col("support") >= min_support * col("pages"))
    has_tag = bool_or(col("kind") != TEXT).over(Window.partitionBy("host", "class_id"))
    return (
        frequent_tokens.withColumn("has_tag", has_tag).filter("has_tag").drop("has_tag")
    )


def infer_templates(parsed_df: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Return one row per ``host`` with its ``template`` tokens. The result can be saved and applied to a later crawl.

    A class that is invalid on any page is split into one class per element, since an element's start and end tags
    always nest correctly.
    """
    classes = materialize(find_equivalence_classes(parsed_df, min_support)).withColumn(
        "mean_weight", lit(0.0)
    )
    invalid_ids = _map_pages(slots.misfits, ["id"], pa.int64(), "long")
    violations = parsed_df.join(
        _group_tokens_by_host(classes, ["class_id"]), "host"
    ).select("host", explode(invalid_ids).alias("class_id"))
    invalid_df = violations.distinct().withColumn("is_invalid", lit(True))
    split_class_id = when(col("is_invalid"), xxhash64("class_id", "element")).otherwise(
        col("class_id")
    )
    valid_df = classes.join(invalid_df, ["host", "class_id"], "left").withColumn(
        "class_id", split_class_id
    )
    valid_df = materialize(valid_df.withColumn("is_text", col("kind") == TEXT))

    slot_type = pa.struct({"id": pa.int64(), "weight": pa.float64()})
    slot_weights = _map_pages(
        _nonzero_slot_weights,
        ["id", "kind", "tag", "weight"],
        slot_type,
        "struct<id:long,weight:double>",
    )
    weights = parsed_df.join(
        _group_tokens_by_host(valid_df, ["class_id", "is_text"]), "host"
    ).select("host", inline(slot_weights))
    weights = weights.groupBy("host", "id").agg(F.sum(ceil("weight")).alias("weight"))
    mean_weight = coalesce(col("weight") / col("pages"), lit(0.0))
    weighted_df = valid_df.join(weights, ["host", "id"], "left").withColumn(
        "mean_weight", mean_weight
    )
    return _group_tokens_by_host(weighted_df, ["class_id", "is_text"])


def apply_templates(
    parsed_df: DataFrame, templates: DataFrame, min_boilerplate_pages: int = 5
) -> DataFrame:
    """Extract articles from parsed pages, returning the same columns as ``extract_main_text``.

    Template text inside the article, such as a subscription prompt, is removed if it appears on at least
    ``min_boilerplate_pages`` pages. It is kept when it makes up most of the article, since such pages are
    near-duplicates.
    """

    def extract_blocks(page: slots.Page, template: slots.Template) -> list[str]:
        return slots.extract_article_blocks(page, template, min_boilerplate_pages)

    blocks = _map_pages(
        extract_blocks, ["id", "kind", "tag", "weight", "text"], pa.string(), "string"
    )
    extracted_df = parsed_df.join(templates, "host", "left").select(
        "page_id", "url", blocks.alias("blocks")
    )
    return extracted_df.withColumn("text", array_join("blocks", " "))


def _group_tokens_by_host(
    tokens: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Collect each host's tokens with their ``slots.TemplatePosition`` fields.

    Spark broadcasts the result only if its measured size is small enough.
    """
    window = Window.partitionBy("host", *partition_cols)
    position_cols = {
        "index": row_number().over(window.orderBy("order", "id")) - 1,
        "size": F.count("*").over(window),
    }
    by_host = tokens.repartition("host").withColumns(position_cols).groupBy("host")
    return materialize(
        by_host.agg(
            collect_list(struct("id", *slots.TemplatePosition._fields)).alias(
                "template"
            )
        )
    )


def _map_pages(
    func: Callable, fields: Sequence[str], item_type: pa.DataType, item_ddl: str
) -> Column:
    """Return an array column of ``func(page, host template)`` per page, passing only the given token ``fields``."""

    def process_batch(
        hosts: pa.Array, templates: pa.Array, *columns: pa.Array
    ) -> pa.Array:
        template_cache, results = {}, []
        for i, (host, *page) in enumerate(
            zip(hosts.cast(pa.binary()).to_pylist(), *map(_as_lists, columns))
        ):
            if host not in template_cache:
                template_cache[host] = {
                    token.pop("id"): slots.TemplatePosition(**token)
                    for token in templates[i].as_py() or ()
                }
            results.append(func(slots.Page(*page), template_cache[host]))
        return pa.array(results, pa.list_(item_type))

    return arrow_udf(process_batch, f"array<{item_ddl}>")(
        "host", "template", *(f"tokens.{name}" for name in fields)
    )


def _as_lists(lists: pa.Array) -> list[list]:
    values = lists.flatten().to_numpy(zero_copy_only=False).tolist()
    return [
        values[start:stop]
        for start, stop in pairwise(batches.list_offsets(lists).tolist())
    ]


def _nonzero_slot_weights(
    page: slots.Page, template: slots.Template
) -> list[tuple[int, float]]:
    return [
        (page.ids[pos], weight)
        for pos, weight in slots.compute_slot_weights(page, template).items()
        if weight
    ]


def _tokenize_pages(pages: pa.Array) -> pa.Array:
    tokenized = [
        tokenize((html or b"").decode(errors="replace")) for html in pages.to_pylist()
    ]
    fields = [
        pa.array([token[i] for page in tokenized for token in page], dtype)
        for i, dtype in enumerate(_TOKEN_TYPES)
    ]
    counts = pa.array(
        [count for page in tokenized for count in _counts(page)], pa.int32()
    )
    tokens = pa.StructArray.from_arrays([*fields, counts], [*Token._fields, "count"])
    return batches.list_array(
        tokens, batches.lengths_to_offsets([len(page) for page in tokenized])
    )


def _counts(page: Sequence[Token]) -> list[int]:
    """Return each token's count on the page at its first occurrence, and 0 at later occurrences."""
    counts = Counter(token.id for token in page)
    return [counts.pop(token.id, 0) for token in page]
