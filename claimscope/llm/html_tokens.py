"""Tokenization of HTML into a balanced sequence of start tags, text blocks and end tags.

A token's ID is a hash of its path from the root, so the same tag or text under two different paths yields two distinct
tokens. Only block elements produce tokens. Inline markup is flattened into the surrounding text.

Tags are matched with a single regex rather than ``html.parser``, which rescans the rest of the page for every unclosed
tag or comment. One such page in a crawl would stall its task for hours.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

START, TEXT, END = 1, 0, -1

# HTML block elements: prose containers, text structure such as lists and tables, and page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption figcaption p pre summary".split()
)
TEXT_LEVEL_TAGS = PARAGRAPH_TAGS | frozenset(
    "dd details dl dt figure hgroup li ol table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = TEXT_LEVEL_TAGS | frozenset(
    "article aside body center dialog div fieldset footer form header legend main menu nav section td".split()
)
# Void elements, and elements whose content is not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and common class name keywords that mark boilerplate (anything other than the article).
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# Class names such as "has-sidebar" and "tag-cookies" describe the page and not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")

# Matches a tag (capturing its slash, name and attributes), a comment or a declaration.
# As in a browser, end of input terminates any of them.
_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++|/\Z)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""", re.ASCII
)
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style")
}

# Link density (by characters) at which a block counts as a menu, unless it is a paragraph with at most two links.
_MENU_LINK_SHARE = 0.8


class Token(NamedTuple):
    """A start tag, text block or end tag.

    ``element`` and ``tag`` identify the token's element, or the enclosing element for a text block. ``text`` is None
    for tags and boilerplate. ``weight`` is the number of its characters outside links.
    """

    id: int
    element: int
    kind: int
    tag: str
    weight: int = 0
    text: str | None = None


def tokenize(html: str) -> list[Token]:
    """Tokenize HTML, tolerating malformed markup. The first and last tokens represent the document root."""
    html = _OVERLONG_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    tokenizer, pos = _HtmlTokenizer(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            tokenizer.add_text(unescape(html[pos : markup.start()]))
        (is_end_tag, tag, raw_attrs), pos = markup.groups(), markup.end()
        if is_end_tag:
            tokenizer.end_tag(tag.lower())
        elif tag:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attrs)
            }
            tokenizer.start_tag(tag := tag.lower(), attrs)
            if "/" in attrs:
                tokenizer.end_tag(tag)
            elif tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
    tokenizer.add_text(unescape(html[pos:]))
    return tokenizer.tokens()


def _hash(parent_hash: int, name: str) -> int:
    return int.from_bytes(
        blake2b(f"{parent_hash}{name}".encode(), digest_size=8).digest(), signed=True
    )


def _is_boilerplate_name(name: str) -> bool:
    return any(
        word.lower() in _BOILERPLATE_WORDS
        for word in _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", name))
    )


@dataclass(slots=True)
class _Block:
    """A block element. ``seems_furniture`` flags likely boilerplate by name alone; it may still wrap the article."""

    tag: str
    path: int
    parent: "_Block | None" = None
    is_furniture: bool = False
    seems_furniture: bool = False
    has_headline: bool = False
    characters: int = 0
    nameless: dict[str, int] = field(default_factory=lambda: defaultdict(int))


class _OpenElement(NamedTuple):
    tag: str
    block: _Block
    is_shown: bool


class _HtmlTokenizer:
    def __init__(self) -> None:
        self._root = _Block("body", 0)
        self._stack = [_OpenElement("", self._root, True)]
        self._open = defaultdict(int)
        self._events: list[tuple] = [(START, self._root, "", 0, False)]
        self._parts, self._linked, self._links = [], 0, 0

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_text()
            while (
                open_tag := self._stack[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(open_tag)
        if tag in _VOID_TAGS:
            self.add_text(" " if tag == "br" else "")
            return
        _, block, is_visible = self._stack[-1]
        is_visible &= not (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        name = f"{attrs.get('class', '')} {attrs.get('id', '')}".strip()
        has_boilerplate_name = bool(name) and _is_boilerplate_name(name)
        if tag in _BLOCK_TAGS:
            block = _Block(tag, _hash(block.path, self._step(tag, name, block)), block)
            block.is_furniture = (
                tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES
            )
            block.seems_furniture = (
                tag in ("form", "header")
                or has_boilerplate_name
                and tag not in ("body", "main", "h1")
            )
            block.has_headline = tag in ("h1", "main")
            self._events.append((START, block, "", 0, False))
        elif (
            has_boilerplate_name
            and not self._open["code"] + self._open["pre"]
            and block.tag not in HEADING_TAGS
        ):
            is_visible = False
        self._stack.append(_OpenElement(tag, block, is_visible))
        self._open[tag] += 1
        self._links += tag == "a"

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
        if self._open[tag]:
            while self._end_element() != tag:
                pass

    def add_text(self, data: str) -> None:
        if self._stack[-1].is_shown:
            self._parts.append(data)
            self._linked += len("".join(data.split())) if self._open["a"] else 0

    def tokens(self) -> list[Token]:
        """Close any open elements, classify boilerplate blocks and return the tokens."""
        while len(self._stack) > 1:
            self._end_element()
        self._end_text()
        tokens, article_depth = [], 0
        for kind, block, text, weight, is_menu in [
            *self._events,
            (END, self._root, "", 0, False),
        ]:
            if kind == START and block.parent:
                wraps_article = (
                    block.has_headline and 2 * block.characters > self._root.characters
                )
                is_exempt = wraps_article and block.tag != "header"
                block.is_furniture |= (
                    block.parent.is_furniture or block.seems_furniture and not is_exempt
                )
            if kind != TEXT:
                article_depth += kind * (
                    block.tag == "article" and not block.is_furniture
                )
                tokens.append(
                    Token(
                        block.path if kind == START else ~block.path,
                        block.path,
                        kind,
                        block.tag,
                    )
                )
                continue
            # Keep an article's headline even when it is inside the article's header.
            is_content = (
                not (block.is_furniture or is_menu)
                or article_depth
                and block.tag == "h1"
            )
            content = (weight, text) if is_content else ()
            tokens.append(
                Token(
                    _hash(block.path, f" {text}"), block.path, TEXT, block.tag, *content
                )
            )
        return tokens

    @staticmethod
    def _step(tag: str, name: str, parent: _Block) -> str:
        """Build a path segment from the first class or ID (minus digits), or the index among unnamed siblings."""
        if name and tag != "body":
            return f"/{tag}.{re.sub('[0-9]', '', name.split()[0])}"
        parent.nameless[tag] += tag not in TEXT_LEVEL_TAGS
        return f"/{tag}[{parent.nameless[tag]}]"

    def _end_element(self) -> str:
        tag, block, _ = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._end_text()
            self._events.append((END, block, "", 0, False))
            if not block.is_furniture:
                block.parent.characters += block.characters
                block.parent.has_headline |= block.has_headline
        self._open[self._stack.pop().tag] -= 1
        return tag

    def _end_text(self) -> None:
        if words := "".join(self._parts).split():
            block = self._stack[-1].block
            text = " ".join(words)
            char_count = len(text) - len(words) + 1
            is_link_dense = self._linked >= _MENU_LINK_SHARE * char_count
            is_menu = is_link_dense and (
                block.tag not in PARAGRAPH_TAGS or self._links > 2
            )
            self._events.append((TEXT, block, text, char_count - self._linked, is_menu))
            block.characters += char_count - self._linked
        self._parts, self._linked, self._links = [], 0, 0
