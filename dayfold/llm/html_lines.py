"""Split an HTML page into lines of visible text, each with flags derived from the enclosing markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bit flags for a line's context. FURNITURE (boilerplate) applies to all descendants. SUSPECT (likely boilerplate)
# is cleared by nested main content, because whole pages can be wrapped in a form or a layout named "sidebar".
MAIN, ARTICLE, PROSE, FURNITURE, SUSPECT, _INVISIBLE = (1 << bit for bit in range(6))

# HTML elements and ARIA roles, grouped by their effect on text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article body br center details div dl fieldset figure form header hr legend main ol section summary "
        "table tr ul".split()
    )
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Class and id tokens that indicate boilerplate, and tokens that indicate a name only describes a state.
_BOILERPLATE_NAMES = frozenset("comment comments disqus related replies".split())
_LIKELY_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice popup promo share sidebar social sponsor sponsored".split()
)
_STATE_NAMES = frozenset("category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>iframe|script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def _get_element_flags(parent_flags: int, tag: str, attribute_text: str) -> int:
    """Return the flags for an element's content, given its parent's flags."""
    if tag in ("html", "body"):
        return parent_flags
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    names = (
        re.findall("[a-z]+", name)
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )
    tokens = {
        token for name in names if _STATE_NAMES.isdisjoint(name) for token in name
    }
    role = attributes.get("role", tag)
    style = attributes.get("style", "").replace(" ", "")
    if tag in _INVISIBLE_TAGS or "hidden" in attributes or "display:none" in style:
        return parent_flags | _INVISIBLE
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or tokens & _BOILERPLATE_NAMES
    ):
        return parent_flags | FURNITURE
    if role in ("article", "main"):
        return parent_flags & ~SUSPECT | (ARTICLE if role == "article" else MAIN)
    if (
        tag == "form"
        or tokens & _LIKELY_BOILERPLATE_NAMES
        or "header" in {tag, *tokens}
        and not parent_flags & (ARTICLE | MAIN)
    ):
        return parent_flags | SUSPECT
    return parent_flags | PROSE if tag in _PROSE_TAGS else parent_flags


def _iter_text_fragments(page: str) -> Iterator[tuple[str | None, int]]:
    """Yield the text between tags with its flags, and None at each line boundary. Unclosed tags are tolerated."""
    stack = [("", 0)]
    open_tags = Counter()
    position = 0

    def close_tag(tag: str) -> None:
        target_count = open_tags[tag] - 1
        while open_tags[tag] > target_count >= 0:
            open_tags[stack.pop()[0]] -= 1

    for match in _MARKUP_PATTERN.finditer(page):
        yield page[position : match.start()], stack[-1][1]
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in _BLOCK_TAGS:
            yield None, 0
        elif tag not in _INVISIBLE_TAGS:
            continue
        if match["closing"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not match["attributes"].endswith("/"):
            if (
                stack[-1][0] == "p"
                and tag in _BLOCK_TAGS
                or stack[-1][0] == tag in _IMPLICITLY_CLOSED_TAGS
            ):
                close_tag(stack[-1][0])
            stack.append(
                (tag, _get_element_flags(stack[-1][1], tag, match["attributes"]))
            )
            open_tags[tag] += 1
    yield page[position:], stack[-1][1]
    yield None, 0


def extract_text_lines(page: str) -> list[tuple[str, int]]:
    """Return a page's non-empty text blocks and their flags in order, with entities decoded and whitespace collapsed."""
    lines, parts, line_flags = [], [], 0
    for text, flags in _iter_text_fragments(
        _OVERLONG_CHARREF_PATTERN.sub("\ufffd", page)
    ):
        if text and not flags & _INVISIBLE:
            parts.append(html.unescape(text))
            line_flags = flags
        elif text is None and parts:
            if line := " ".join("".join(parts).split()):
                lines.append((line, line_flags))
            parts.clear()
    return lines


def text_lines_column(page: Column) -> Column:
    """Apply :func:`extract_text_lines` to a non-null page, returning an array of ``text`` and ``marks`` structs."""

    @arrow_udf("array<struct<text string, marks tinyint>>")
    def extract_lines_udf(pages: pa.Array) -> pa.Array:
        line_type = pa.struct([("text", pa.string()), ("marks", pa.int8())])
        return pa.array(
            [
                extract_text_lines(page.as_py().decode("utf-8-sig", "replace"))
                for page in pages
            ],
            pa.list_(line_type),
        )

    return extract_lines_udf(page.cast("binary"))
