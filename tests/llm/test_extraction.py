"""Test article extraction from HTML pages. All pages are synthetic, including the malformed markup."""

import html
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, lit

from claimscope.llm import queries, slots
from claimscope.llm.extraction import (
    apply_templates,
    infer_templates,
    find_equivalence_classes,
    extract_main_text,
    parse_pages,
)
from claimscope.llm.html_tokens import TEXT, tokenize
from claimscope.sources.tables import create_small_dataframe
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import read_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def words(seed: int, count: int) -> str:
    return " ".join(generate_text(seed, count).split())


def extract_single_page_blocks(markup: str) -> list[str]:
    ids, _, *fields = zip(*tokenize(markup))
    return slots.extract_article_blocks(slots.Page(ids, *fields), {}, 5)


def make_unmarked_page(host: str, page_id: int) -> tuple[str, list[str]]:
    """Build a page without semantic hints whose terms of use, and sometimes comments, are longer than its article."""
    rng = random.Random(f"{host}{page_id}")

    def random_words(count: int) -> str:
        return words(rng.randrange(10**9), count)

    title, paragraphs = random_words(5), [
        random_words(rng.choice([3, 40, 80])) for _ in range(rng.randint(1, 5))
    ]
    paragraphs += ["A line that many articles quote."] * (page_id % 3 == 0)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    article = f"<div class=c><h1>{title}</h1>{body}<p>Read {host} every day.</p></div>"
    sections = [article, f"<div class=d><span>{random_words(12)}</span></div>"]
    rng.shuffle(sections) if host == "moving" else None
    comments = "".join(
        f"<div class=f><h4>{random_words(2)}</h4><p>{random_words(30)}</p></div>"
        for _ in range(rng.randint(0, 6))
    )
    terms = f"<div class=g><p>{words(1, 200)}</p><p>{words(2, 200)}</p></div>"
    markup = f"<body><div class=a><div class=b>{host}</div>{''.join(sections)}<div class=e>{comments}</div>{terms}</div>"
    if host == "moving":
        markup = markup.replace("<p>Read", "<p class=h>Read")
    return markup, [title, *paragraphs]


def make_site(host: str, page_ids: range) -> tuple[list[tuple], dict]:
    pages = {page_id: make_unmarked_page(host, page_id) for page_id in page_ids}
    rows = [
        (page_id, f"https://{host}.example/{page_id}", markup)
        for page_id, (markup, _) in pages.items()
    ]
    return rows, {page_id: blocks for page_id, (_, blocks) in pages.items()}


def collect_blocks(extracted) -> dict:
    return {row.page_id: row.blocks for row in extracted.collect()}


def test_extracts_exact_article_text_from_sample_pages(spark, book):
    expected = []
    for page in read_rows(book, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, queries.page_texts(spark, book).collect())) == sorted(
        expected
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark, many_slices):
    rows, _ = make_site("plain", range(30))
    pages = [tokenize(markup) for *_, markup in rows]
    page_counts = [Counter(token.id for token in page) for page in pages]
    classes = defaultdict(set)
    for token in {token for page in pages for token in page}:
        classes[tuple(counts[token.id] for counts in page_counts)].add(token)
    expected = {
        frozenset(token.id for token in tokens)
        for vector, tokens in classes.items()
        if sum(map(bool, vector)) >= 3 and any(token.kind != TEXT for token in tokens)
    }
    actual = find_equivalence_classes(
        parse_pages(create_small_dataframe(spark, rows, PAGE_SCHEMA).repartition(4)),
        0.099,
    )
    assert {
        frozenset(ids)
        for _, ids in actual.groupBy("class_id").agg(collect_list("id")).collect()
    } == expected


def test_only_ordered_and_nested_classes_are_valid():
    classes = {
        10 * class_id + i: slots.TemplatePosition(class_id, i, size, True)
        for class_id, size in [(1, 3), (2, 2)]
        for i in range(size)
    }
    assert slots.misfits(slots.Page([10, 20, 99, 21, 20, 21, 11, 12]), classes) == []
    assert slots.misfits(slots.Page([10, 20, 11, 21, 12]), classes) == [2]
    assert slots.misfits(slots.Page([11, 10, 20, 21, 12]), classes) == [1]


def test_templates_find_articles_missed_by_single_page_extraction(spark, many_slices):
    (fixed_rows, fixed_blocks), (shuffled_rows, shuffled_blocks) = make_site(
        "plain", range(40)
    ), make_site("moving", range(100, 130))
    assert not any(
        extract_single_page_blocks(markup) == fixed_blocks[page_id]
        for page_id, _, markup in fixed_rows
    )
    pages = with_colliding_columns(
        create_small_dataframe(spark, fixed_rows + shuffled_rows, PAGE_SCHEMA)
    ).withColumns({"host": lit(1), "text": lit(2)})
    assert (
        collect_blocks(extract_main_text(pages.repartition(5)))
        == fixed_blocks | shuffled_blocks
    )


def test_templates_generalise_to_unseen_pages(spark):
    templates = infer_templates(
        parse_pages(
            create_small_dataframe(spark, make_site("plain", range(20))[0], PAGE_SCHEMA)
        )
    )
    rows, expected = make_site("plain", range(500, 540))
    assert (
        collect_blocks(
            apply_templates(
                parse_pages(create_small_dataframe(spark, rows, PAGE_SCHEMA)), templates
            )
        )
        == expected
    )


def test_handles_edge_cases_duplicates_and_long_pages(spark):
    paragraphs = [words(3, 60), words(4, 60), words(5, 60)]
    render_page = "<nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{}<p>{}<p>{}</div><footer>Small print</footer>".format
    long_article = [f"Paragraph {i} of many." for i in range(60_000)]
    cases = [
        ((None, None, None), ""),
        ((1, "no address", ""), ""),
        ((2, None, "bare &amp; plain"), "bare & plain"),
        ((3, "http://a.example", "<nav>Menu</nav><footer>Only furniture</footer>"), ""),
        (
            (4, "http://long.example", "<p>" + "<p>".join(long_article)),
            " ".join(long_article),
        ),
        ((5, "http://deep.example", "<div>" * 20_000 + "deep"), "deep"),
        *[
            (
                (6, "http://same.example", render_page(*paragraphs)),
                " ".join(["Title", *paragraphs]),
            )
        ]
        * 3,
        *(
            (
                (page_id, "http://copies.example", render_page(*paragraphs)),
                " ".join(["Title", *paragraphs]),
            )
            for page_id in range(10, 18)
        ),
    ]
    for page_id in range(20, 28):
        near_duplicate = [*paragraphs[:2], words(page_id, 20)]
        cases.append(
            (
                (page_id, "HTTP://user@Near.example:80/", render_page(*near_duplicate)),
                " ".join(["Title", *near_duplicate]),
            )
        )
    extracted = (
        extract_main_text(
            create_small_dataframe(spark, [row for row, _ in cases], PAGE_SCHEMA)
        )
        .drop("blocks")
        .collect()
    )
    assert Counter(map(tuple, extracted)) == Counter(
        (*row[:2], text) for row, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_small_dataframe(spark, [], PAGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>un<b>bro</b>ken<br>line \n\t&lt;p&gt;&nbsp;&#233;&amp;amp;<p>next",
            ["unbroken line <p> é&amp;", "next"],
        ),
        (
            "<script>x='<p>no</p>'</script><style>p{}</style><!-- <p>no --><p>yes<span hidden>no</span>",
            ["yes"],
        ),
        (
            "<article><header><h1>Title</h1>By me</header><p>Text.<aside>No</aside></article>",
            ["Title", "Text."],
        ),
        (
            "<main><p>One.<div class='adBox'>Buy</div><form>Name <input></form><p>Two.</main>",
            ["One.", "Two."],
        ),
        (
            "<article><p>Short.</article><div id=comments><article><p>A much longer remark.</article></div>",
            ["Short."],
        ),
        (
            "<form><div class='page has-sidebar'><h1>Title</h1><p>Wrapped.</div></form>",
            ["Title", "Wrapped."],
        ),
        (
            "<h1>Title</h1><div><p>See <a>this</a>.<ul><li>One<li><a>Link</a></ul></div>",
            ["Title", "See this.", "One"],
        ),
        (
            "<div><section><p>First part.</section><section><p>Last part.</section></div>",
            ["First part.", "Last part."],
        ),
        (
            "<table><tr><td><a>Home</a> | <a>News</a><td><p>In a cell.<p>More.</table>",
            ["In a cell.", "More."],
        ),
        (
            f"<![if x]><![odd]><p>&#{'9' * 5_000};</div></p>",
            ["\N{REPLACEMENT CHARACTER}"],
        ),
        (
            """<p title="a>b" lang='>'>One < two<br/>three<a href=/>.</a><span hidden/>!""",
            ["One < two three.!"],
        ),
        (
            "<SCRIPT>a='</scripts>'</SCRIPT ><!--><p>Kept.<!-- a > b --!><?x y?><p CLASS = ad>No",
            ["Kept."],
        ),
        ('<p>Cut off in a <a href="http://a.exa', ["Cut off in a"]),
    ],
    ids=range(13),
)
def test_single_page_extraction_uses_markup_heuristics(markup, blocks):
    assert extract_single_page_blocks(markup) == blocks


@pytest.mark.parametrize(
    "unclosed",
    ["<a ", "<a b='", '<a b="c ', "<!--", "<!-- >", "</", "<?", "<![", "<script>"],
)
def test_unclosed_markup_is_parsed_in_linear_time(unclosed):
    start_time = time.process_time()
    assert extract_single_page_blocks("<p>The article." + unclosed * 200_000) == [
        "The article."
    ]
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p>,</p>,<div>,</div>,<li>,<td>,<a>,</a>,<h1>,</body>,<nav>,<,<!,&#,x, ".split(
                ","
            )
        )
    )
)
def test_arbitrary_markup_yields_balanced_tokens_and_trimmed_blocks(parts):
    assert sum(token.kind for token in tokenize("".join(parts))) == 0
    assert all(
        block and block == " ".join(block.split())
        for block in extract_single_page_blocks("".join(parts))
    )
