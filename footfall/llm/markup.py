"""Tokenize HTML into a balanced stream of block start, block end and text tokens."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Inline tags do not interrupt a line of text. Void tags break the line but are treated as having no content.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param track".split()
)

# The open elements that each start tag implicitly closes. Any block closes a paragraph or heading.
AUTO_CLOSED_TAGS = frozenset(["p", "h1", "h2", "h3", "h4", "h5", "h6"])
IMPLIED_END_TAGS = {
    "li": AUTO_CLOSED_TAGS | {"li"},
    "dt": AUTO_CLOSED_TAGS | {"dt", "dd"},
    "dd": AUTO_CLOSED_TAGS | {"dt", "dd"},
    "tr": AUTO_CLOSED_TAGS | {"tr", "td", "th"},
    "td": AUTO_CLOSED_TAGS | {"td", "th"},
    "th": AUTO_CLOSED_TAGS | {"td", "th"},
    "option": AUTO_CLOSED_TAGS | {"option"},
}

# Tags, and keywords in a class, id or role attribute, that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
BOILERPLATE_MARKER = "!"

# Blocks nested deeper than this still split the text, but get no start or end tokens.
MAX_NESTING_DEPTH = 64

_ATTRIBUTES = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
           |(?P<opaque>script|style|title|textarea|template|noscript|iframe|svg)(?![\w:-])
               (?:[^>]*/>|.*?(?:</(?P=opaque)\s*>|\Z))
           |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
           |[!?][^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""",
    re.IGNORECASE,
)
_HIDDEN = re.compile(
    r"""(?<!\S)hidden(?:=|\s+[\w-]+=|\s*/?$)|display\s*:\s*none|aria-hidden=.?true""",
    re.IGNORECASE,
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class TextBlock(NamedTuple):
    """A block of text with character references decoded and whitespace collapsed, plus the length of its link text."""

    content: str
    link_chars: int


CLOSE_TOKEN = None


def tokenize_html(html: str) -> list[str | TextBlock | None]:
    """Tokenize a page into each block's label, content and ``CLOSE_TOKEN``, skipping comments, scripts and styles.

    A label is the tag name and the first class. It ends in ``!`` if the block is marked as boilerplate.
    """
    tokens: list[str | TextBlock | None] = []
    open_tags: list[str] = []
    text_buffer, link_chars, in_link = "", 0, False
    # Append a sentinel end tag to flush the last text block.
    fragments = iter([*_MARKUP.split(html), None, "/", "html", ""])
    for text, _, slash, tag, attributes in zip(*[fragments] * 5):
        if text:
            text = (
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
                if "&" in text
                else text
            )
            text_buffer += text
            link_chars += len(text.strip()) if in_link else 0
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        if not tag or tag in INLINE_TAGS:
            continue
        if text_buffer:
            if content := " ".join(text_buffer.split()):
                tokens.append(TextBlock(content, min(link_chars, len(content))))
                in_link = False
            text_buffer, link_chars = "", 0
        if tag in VOID_TAGS:
            continue
        while open_tags and (
            tag in open_tags
            if slash
            else open_tags[-1] in IMPLIED_END_TAGS.get(tag, AUTO_CLOSED_TAGS)
        ):
            tokens.append(CLOSE_TOKEN)
            if open_tags.pop() == tag and slash:
                break
        if not slash and len(open_tags) < MAX_NESTING_DEPTH:
            open_tags.append(tag)
            tokens.append(_label(tag, attributes))
    return tokens + [CLOSE_TOKEN] * len(open_tags)


def get_tag(label: str) -> str:
    return label.rstrip(BOILERPLATE_MARKER).partition(".")[0]


def _label(tag: str, attributes: str) -> str:
    if not attributes:
        return tag + BOILERPLATE_MARKER if tag in BOILERPLATE_TAGS else tag
    name_attrs = {
        name.lower(): "".join(values)
        for name, *values in _NAME_ATTRIBUTE.findall(attributes)
    }
    words = {word.lower() for word in _NAME_PART.findall(" ".join(name_attrs.values()))}
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        or _HIDDEN.search(attributes)
    )
    # Drop digits, because they usually identify a specific page or item rather than a block type.
    class_or_id = (name_attrs.get("class", "").split() or [name_attrs.get("id", "")])[0]
    block_type = "-".join(_NAME_PART.findall(class_or_id))
    return (
        tag
        + (f".{block_type}" if block_type else "")
        + (BOILERPLATE_MARKER if is_boilerplate else "")
    )
