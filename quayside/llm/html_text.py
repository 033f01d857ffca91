"""Extract the main text of web pages using their line-block distribution.

Markup is stripped so that each text block becomes a line and container boundaries become empty lines. Text density is
the sum of text lengths over a sliding window of lines. The article starts where density rises sharply and ends where
it drops (Chen, "General Web Content Extraction Based on the Line-Block Distribution Function", 2010). Lines are derived
from tags rather than source newlines, so minification doesn't affect the result.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Void tags hold no text, container tags divide the page, and the remaining block tags only start a new line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table th tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog foot footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share social sponsor sponsored subscribe toolbar".split()
)
# Forms and sidebars are only probable boilerplate: some sites wrap a whole page in one, or name a wrapper after one.
_PROBABLY, _SURELY = 1, 2
# Class name prefixes that describe a layout or a topic, not the element itself.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A decimal character reference far outside the Unicode range. Python raises an error when converting very long ones.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")

# Semantic levels: how explicitly an element is marked as content. Text below the page's highest level is down-weighted.
_MAIN, _ARTICLE = 1, 2
_UNDECLARED_WEIGHT = 0.1
_MAX_LINK_DENSITY = 0.5
# The article is the highest-scoring region, with a boost for regions containing an h1. A region elsewhere on the page
# is included if its weighted length reaches both half of that score and the minimum length below.
_TITLED_WEIGHT = 5
_SECOND_PART_CHARS = 400


class _Element(NamedTuple):
    """An open element and its inherited state. Containers (``part``, ``outer_part``) are identified by start offset."""

    tag: str = ""
    block: str = ""
    part: int = -1
    outer_part: int = -1
    # Group key shared by similar sibling containers, such as the sections of one article.
    family: tuple = ()
    declared: int = 0
    furniture: int = 0
    is_link: bool = False


class _Line(NamedTuple):
    text: str
    is_links: bool
    element: _Element


def extract_main_text(
    html_col: Column | str, window: int = 3, density_threshold: int = 80
) -> Column:
    """Extract the article text from an HTML page, joining its blocks in document order with single spaces.

    A dense region starts where ``window`` lines contain at least ``density_threshold`` characters, or half of the
    page's peak density if that is lower. Character references are decoded and whitespace is collapsed. Null, empty and
    boilerplate-only pages return ''. Malformed markup is parsed much as in a browser, in time linear in page length.
    """

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_article(page.as_py() or "", window, density_threshold)
                for page in pages
            ],
            pa.string(),
        )

    return extract_articles(html_col)


def _extract_article(page: str, window: int, density_threshold: int) -> str:
    lines = _insert_structural_gaps(
        _group_implicit_paragraphs(list(_iter_text_lines(page))), window
    )
    max_semantic_level = max(
        (line.element.declared for line in lines if line and not line.is_links),
        default=0,
    )
    lengths = [_weighted_length(line, max_semantic_level) for line in lines]
    regions = list(_find_dense_regions(lengths, window, density_threshold))
    if not regions:
        return ""

    sizes = [sum(lengths[start:end]) for start, end in regions]
    groups = [
        lines[max(range(*region), key=lengths.__getitem__)].element.family
        for region in regions
    ]
    title_flags = [
        any(line and line.element.block == "h1" for line in lines[start:end])
        for start, end in regions
    ]
    scores = [
        size * (_TITLED_WEIGHT if has_title else 1)
        for size, has_title in zip(sizes, title_flags)
    ]
    main_group = groups[scores.index(max(scores))]
    min_size = max(max(scores) / 2, _SECOND_PART_CHARS)
    selected = (
        region
        for region, size, group in zip(regions, sizes, groups)
        if group == main_group or size >= min_size
    )
    return " ".join(
        line.text for start, end in selected for line in lines[start:end] if line
    )


def _weighted_length(line: _Line | None, max_semantic_level: int) -> float:
    if not line or (line.is_links and line.element.declared < _ARTICLE):
        return 0
    return len(line.text) * (
        1 if line.element.declared >= max_semantic_level else _UNDECLARED_WEIGHT
    )


def _find_dense_regions(
    lengths: list[float], window: int, density_threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) line range of each dense region, extended to include adjacent text."""
    density = [sum(lengths[start : start + window]) for start in range(len(lengths))]
    threshold = min(density_threshold, max(density, default=0) / 2)
    for has_text, indices in groupby(range(len(density)), lambda i: density[i] > 0):
        if has_text and (dense_idx := [i for i in indices if density[i] >= threshold]):
            nonempty_idx = [
                i
                for i in range(dense_idx[0], min(dense_idx[-1] + window, len(density)))
                if lengths[i]
            ]
            start, end = nonempty_idx[0], nonempty_idx[-1] + 1
            while start > 0 and lengths[start - 1]:
                start -= 1
            while end < len(lengths) and lengths[end]:
                end += 1
            yield start, end


def _insert_structural_gaps(lines: list[_Line], window: int) -> list[_Line | None]:
    """Insert empty lines (None) between consecutive lines, adding more the further apart they are in the DOM."""
    padded_lines: list[_Line | None] = lines[:1]
    for prev_line, line in pairwise(lines):
        left, right = prev_line.element, line.element
        if left.family == right.family:
            gap = 0
        elif left.part == right.outer_part or right.part == left.outer_part:
            gap = 0 if left.block in _HEADING_TAGS else window - 1
        else:
            gap = window
        padded_lines += [None] * gap + [line]
    return padded_lines


def _group_implicit_paragraphs(lines: list[_Line]) -> list[_Line]:
    """Treat single-line sibling divs as paragraphs by giving them the same group key."""
    line_counts = Counter(
        container
        for line in lines
        for container in (line.element.part, line.element.outer_part)
    )

    def regroup(element: _Element) -> _Element:
        is_paragraph = element.block == "div" and line_counts[element.part] == 1
        return (
            element._replace(family=(element.outer_part, "p"))
            if is_paragraph
            else element
        )

    return [line._replace(element=regroup(line.element)) for line in lines]


def _iter_text_lines(page: str) -> Iterator[_Line]:
    """Yield one line per text block, excluding boilerplate."""
    text_runs: list[tuple[str, _Element]] = []
    for text_run in _iter_text_runs(page):
        if text_run:
            text_runs.append(text_run)
        elif text_runs:
            if text := " ".join("".join(text for text, _ in text_runs).split()):
                link_chars = sum(
                    len(text.strip()) for text, element in text_runs if element.is_link
                )
                yield _Line(
                    text, link_chars > _MAX_LINK_DENSITY * len(text), text_runs[0][1]
                )
            text_runs = []


def _iter_text_runs(page: str) -> Iterator[tuple[str, _Element] | None]:
    """Yield each text run with its enclosing element, and None at each line boundary."""
    stack, open_tags, pos = [_Element()], Counter(), 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def emit_text_until(end: int) -> Iterator[tuple[str, _Element]]:
        if end > pos and not stack[-1].furniture:
            yield html.unescape(
                _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", page[pos:end])
            ), stack[-1]

    for match in _MARKUP.finditer(page):
        yield from emit_text_until(match.start())
        pos, tag = match.end(), (match["tag"] or "").lower()
        if tag in _BLOCK_TAGS:
            yield None
        if match["closing"]:
            close_tag(tag)
        elif tag and tag not in _VOID_TAGS:
            if tag == "a" or tag == stack[-1].block == "li":
                close_tag(tag)
            elif tag in _BLOCK_TAGS and stack[-1].block == "p":
                close_tag("p")
            if tag == "h1":
                _unflag_content_wrappers(stack)
            if tag != "svg" or not match["attributes"].endswith("/"):
                stack.append(_open_element(tag, match["attributes"], stack[-1], pos))
                open_tags[tag] += 1
    yield from emit_text_until(len(page))
    yield None


def _unflag_content_wrappers(stack: list[_Element]) -> None:
    """Clear the probable-boilerplate flag on an h1's ancestors, since they wrap the main content."""
    for depth in takewhile(
        lambda depth: stack[depth].furniture == _PROBABLY, reversed(range(len(stack)))
    ):
        stack[depth] = stack[depth]._replace(furniture=0)


def _open_element(
    tag: str, raw_attributes: str, parent: _Element, pos: int
) -> _Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    role = attributes.get("role")
    css_class = attributes.get("class")
    is_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    is_main = tag == "main" or role == "main"
    element = parent._replace(
        tag=tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        declared=max(parent.declared, _ARTICLE * is_article, _MAIN * is_main),
        furniture=(
            0
            if is_main
            else max(parent.furniture, _boilerplate_level(tag, attributes, parent))
        ),
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
    )
    if not is_article and (tag not in _CONTAINER_TAGS or parent.declared == _ARTICLE):
        return element
    group_key = (
        (parent.part, tag, css_class)
        if (css_class or tag == "section") and not is_article
        else (pos,)
    )
    return element._replace(part=pos, outer_part=parent.part, family=group_key)


def _boilerplate_level(tag: str, attributes: dict[str, str], parent: _Element) -> int:
    if tag in ("html", "body"):
        return 0
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = {
        word.lower()
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _NAME_PARTS.findall(name)
    }
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
        or ("header" in {tag, *words} and not parent.declared)
    )
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_boilerplate or is_hidden or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return _SURELY
    return _PROBABLY if tag == "form" or "sidebar" in words else 0
