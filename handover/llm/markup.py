"""Tokenize HTML into a flat sequence of tags and text, annotated with hints from the markup.

The parser is lenient: it handles unclosed and unmatched tags roughly as browsers do.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from html import unescape
from itertools import accumulate

WORD, LINK_WORD, TAG_IN_SENTENCE = "#word", "#link", "#inline"
# Token regions: inside the marked-up article, outside the main content container, in the body
# text of main content that is not marked up as an article, or anywhere else.
INSIDE = "inside"
BESIDE = "beside"
RUNNING = "running"
UNMARKED = "unmarked"

_MIN_PARAGRAPH_WORDS = 12

# Block tags end a line of text; void tags have no content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LIST_AND_TABLE_TAGS = frozenset("dl figure ol table ul".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tags and keywords that indicate content, where a header holds the title rather than boilerplate.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
_HEADER_NAMES = frozenset("banner header masthead".split())
# Boilerplate that often has more words than the article itself.
_TEXT_HEAVY_BOILERPLATE_NAMES = frozenset(
    """comment commentlist comments consent cookie cookies discussion disqus gdpr replies reply
    respond""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none|aria-hidden=["']?true"""
)


@dataclass(slots=True)
class Token:
    """A decoded text run (`kind` is `WORD` or `LINK_WORD`) or a tag (`kind` is the tag name).

    Inline tags within plain text all have the kind `TAG_IN_SENTENCE`. `place` is the token's
    region of the page, and `is_furniture` flags boilerplate.
    """

    kind: str
    text: str = ""
    words: int = 0
    place: str = UNMARKED
    is_furniture: bool = False


@dataclass(slots=True)
class _Element:
    name: str
    attributes: str
    start: int
    end: int = 0
    block_depth: int = 0
    parent_start: int = -1


def tokenize_page(html: str | None) -> list[Token]:
    """Tokenize a page, skipping scripts, styles, the <title> and HTML comments.

    Boilerplate inside the main content is also dropped, except for its line breaks.
    """
    tokens, elements = _parse_html(html or "")
    _mark_boilerplate(tokens, elements)
    main_span = _locate_main_content(
        tokens, [e for e in elements if not tokens[e.start].is_furniture]
    )
    tokens[main_span.start : main_span.stop] = [
        Token("br", place=INSIDE) if token.is_furniture else token
        for token in tokens[main_span.start : main_span.stop]
        if token.kind in BLOCK_TAGS or not token.is_furniture
    ]
    for span in _iter_block_spans(tokens):
        block = tokens[span.start : span.stop]
        if sum(t.words if t.kind == WORD else -t.words for t in block) > 1:
            for tag in (token for token in block if not token.text):
                tag.kind = TAG_IN_SENTENCE
    return tokens


def iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[range, str]]:
    """Yield each block's token span and whitespace-normalised non-boilerplate text, if any."""
    for span in _iter_block_spans(tokens):
        if words := "".join(
            tokens[i].text for i in span if not tokens[i].is_furniture
        ).split():
            yield span, " ".join(words)


def _iter_block_spans(tokens: Sequence[Token]) -> Iterator[range]:
    start = 0
    for end in [
        *(i for i, token in enumerate(tokens) if token.kind in BLOCK_TAGS),
        len(tokens),
    ]:
        if start < end:
            yield range(start, end)
        start = end + 1


def _parse_html(html: str) -> tuple[list[Token], list[_Element]]:
    tokens, elements = [], []
    stack = [_Element("", "", -1)]
    open_tag_counts = Counter()

    def add_text(raw_text: str) -> None:
        if text := _unescape_html(raw_text):
            tokens.append(
                Token(
                    LINK_WORD if open_tag_counts["a"] else WORD, text, len(text.split())
                )
            )

    def pop_until_closed(name: str) -> None:
        closed_name = None
        while closed_name != name:
            element = stack.pop()
            element.end, closed_name = len(tokens), element.name
            open_tag_counts[closed_name] -= 1

    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        add_text(html[position : match.start()])
        position = match.end()
        if not match["name"]:
            continue
        name, attributes = match["name"].lower(), match["attributes"]
        if match["end"]:
            tokens.append(Token(name))
            if open_tag_counts[name]:
                pop_until_closed(name)
            continue
        block_name = stack[stack[-1].block_depth].name
        ends_paragraph = block_name == "p" and name in BLOCK_TAGS and name != "br"
        if ends_paragraph or (block_name == name and name in _IMPLICITLY_CLOSED_TAGS):
            pop_until_closed(block_name)
        if name not in _VOID_TAGS and (
            name in BLOCK_TAGS or not attributes.endswith("/")
        ):
            depth = len(stack) if name in BLOCK_TAGS else stack[-1].block_depth
            stack.append(
                _Element(name, attributes, len(tokens), 0, depth, stack[-1].start)
            )
            elements.append(stack[-1])
            open_tag_counts[name] += 1
        tokens.append(Token(name))
    add_text(html[position:])
    pop_until_closed("")
    return tokens, elements


def _unescape_html(text: str) -> str:
    """Decode character references, including those that exceed Python's integer digit limit."""
    if "&" not in text:
        return text
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


class _TokenPrefixSum:
    """Prefix sums of a per-token value, giving the total for any element in constant time."""

    def __init__(self, values: Iterable[int]):
        self._running = list(accumulate(values, initial=0))
        self.total = self._running[-1]

    def __call__(self, element: _Element) -> int:
        return self._running[element.end] - self._running[element.start]


def _mark_boilerplate(tokens: list[Token], elements: list[_Element]) -> None:
    """Mark hidden, boilerplate-named and link-heavy elements, unless they wrap the article."""
    word_count = _TokenPrefixSum(token.words for token in tokens)
    link_word_count = _TokenPrefixSum(
        token.words * (token.kind == LINK_WORD) for token in tokens
    )
    link_count = _TokenPrefixSum(token.kind == LINK_WORD for token in tokens)
    h1_count = _TokenPrefixSum(token.kind == "h1" for token in tokens)
    heading_count = _TokenPrefixSum(token.kind in ("h1", "h2") for token in tokens)
    article_tag_count = _TokenPrefixSum(token.kind == "article" for token in tokens)
    main_tag_count = _TokenPrefixSum(token.kind == "main" for token in tokens)

    def wraps_article(element: _Element, hints: set[str]) -> bool:
        word_fraction = word_count(element) / max(word_count.total, 1)
        if main_tag_count(element) or not h1_count(element):
            return main_tag_count(element) > 0 or (
                element.name == "form" and word_fraction > 0.5
            )
        return article_tag_count(element) > 0 or word_fraction > (
            0.5 if hints & _HEADER_NAMES else 0.2
        )

    def is_menu(element: _Element) -> bool:
        if link_count(element) < 3:
            has_only_links = 0 < link_word_count(element) == word_count(element)
            return (
                element.name == "div" and has_only_links and not heading_count(element)
            )
        has_prose = (
            word_count(element) - link_word_count(element) >= _MIN_PARAGRAPH_WORDS
        )
        return (
            element.name != "p"
            and not has_prose
            and 2 * link_word_count(element) > word_count(element)
        )

    marked_end = content_end = article_end = 0
    name_only_matches = []
    for element in elements:
        if element.start < marked_end or element.name in ("html", "body"):
            continue
        names = _extract_attribute_names(element.attributes)
        hints = names & _BOILERPLATE_NAMES | {element.name} & _BOILERPLATE_TAGS
        if element.name == "article":
            # Per the HTML standard, a nested article is a comment on the outer one.
            if element.start < article_end:
                hints.add("comment")
            article_end = max(article_end, element.end)
        if element.name in _CONTENT_NAMES or (names & _CONTENT_NAMES and not hints):
            content_end = max(content_end, element.end)
        if element.start < content_end and heading_count(element):
            hints.discard("header")
        has_strong_signal = (
            element.name in hints
            or (element.name == "article" and "comment" in hints)
            or _HIDDEN_ATTRIBUTE_PATTERN.search(element.attributes)
            or is_menu(element)
        )
        if not (hints or has_strong_signal) or wraps_article(element, hints):
            continue
        if has_strong_signal:
            marked_end = element.end
            _mark_element_as_boilerplate(tokens, element)
        else:
            name_only_matches.append(element)
    _mark_boilerplate_by_name(tokens, elements, name_only_matches)


def _mark_boilerplate_by_name(
    tokens: list[Token], elements: list[_Element], candidates: list[_Element]
) -> None:
    """Mark elements flagged only by class, id or role, unless they hold most of the page's prose.

    A name such as `has-sidebar` may be on the article itself, so an element with most of the prose
    is boilerplate only if the page has content elsewhere: any paragraph outside a text-heavy
    element such as the comments, or a titled article outside any other element.
    """
    text_heavy = [
        e
        for e in candidates
        if _extract_attribute_names(e.attributes) & _TEXT_HEAVY_BOILERPLATE_NAMES
    ]
    if remaining := _discard_minor_elements(tokens, text_heavy):
        article_spans = [
            *_find_titled_articles(tokens, elements),
            *_find_paragraphs_outside(tokens, text_heavy),
        ]
        _discard_elements_outside_articles(tokens, remaining, article_spans)
    remaining = _discard_minor_elements(tokens, candidates)
    if remaining := [
        e
        for e in remaining
        if not _extract_attribute_names(e.attributes) & _CONTENT_NAMES
    ]:
        _discard_elements_outside_articles(
            tokens, remaining, list(_find_titled_articles(tokens, elements))
        )


def _mark_element_as_boilerplate(tokens: list[Token], element: _Element) -> None:
    if not tokens[element.start].is_furniture:
        for token in tokens[element.start : element.end]:
            token.is_furniture = True


def _discard_minor_elements(
    tokens: list[Token], candidates: list[_Element]
) -> list[_Element]:
    """Mark candidates that don't hold most of the prose as boilerplate, and return the rest."""
    if not candidates:
        return []
    prose_count = _TokenPrefixSum(map(_prose_word_count, tokens))
    for element in candidates:
        if (
            prose_count(element) < _MIN_PARAGRAPH_WORDS
            or 2 * prose_count(element) <= prose_count.total
        ):
            _mark_element_as_boilerplate(tokens, element)
    return [element for element in candidates if not tokens[element.start].is_furniture]


def _discard_elements_outside_articles(
    tokens: list[Token], candidates: list[_Element], article_spans: list[range]
) -> None:
    """Mark a candidate as boilerplate if any article span lies entirely before or after it."""
    first_end = min((span.stop for span in article_spans), default=len(tokens))
    last_start = max((span.start for span in article_spans), default=0)
    for element in candidates:
        if first_end <= element.start or element.end <= last_start:
            _mark_element_as_boilerplate(tokens, element)


def _find_titled_articles(
    tokens: list[Token], elements: list[_Element]
) -> Iterator[range]:
    """Yield the spans of article or main elements that contain an <h1> and additional prose."""
    prose_count = _TokenPrefixSum(map(_prose_word_count, tokens))
    title_words_by_start = {e.start: prose_count(e) for e in elements if e.name == "h1"}
    title_word_count = _TokenPrefixSum(
        title_words_by_start.get(i, 0) for i in range(len(tokens))
    )
    for element in elements:
        if 0 < title_word_count(element) < prose_count(element):
            names = {element.name, *_extract_attribute_names(element.attributes)}
            if names & {"main", *_ARTICLE_NAMES} and not names & _HEADER_NAMES:
                yield range(element.start, element.end)


def _find_paragraphs_outside(
    tokens: list[Token], excluded_elements: list[_Element]
) -> Iterator[range]:
    depth_deltas = [0] * (len(tokens) + 1)
    for element in excluded_elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    outside_counts = [
        0 if depth else _prose_word_count(token)
        for token, depth in zip(tokens, accumulate(depth_deltas))
    ]
    spans = _iter_block_spans(tokens)
    return (
        span
        for span in spans
        if sum(outside_counts[span.start : span.stop]) >= _MIN_PARAGRAPH_WORDS
    )


def _prose_word_count(token: Token) -> int:
    return token.words * (token.kind == WORD and not token.is_furniture)


def _extract_attribute_names(attributes: str) -> set[str]:
    return {
        part.lower()
        for part in _NAME_PART_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
    }


def _locate_main_content(tokens: list[Token], elements: list[_Element]) -> range:
    """Return the span of the main content and, if there is one, set each token's `place`.

    The main content is the article, or else the smallest element with the title and most words.
    """
    prose_count = _TokenPrefixSum(map(_prose_word_count, tokens))
    title_count = _TokenPrefixSum(is_title := _title_mask(tokens))
    articles = [e for e in elements if e.name == "article"]
    main = max(
        articles, key=lambda e: (title_count(e) > 0, prose_count(e)), default=None
    )
    if main and not title_count(main) and 3 * prose_count(main) <= prose_count.total:
        main = None
    main = main and _expand_article(tokens, elements, main)
    containers = [
        e
        for e in elements
        if e.name == "main" or (title_count(e) and not is_title[e.start])
    ]
    large_containers = (
        e for e in containers[::-1] if 2 * prose_count(e) > prose_count.total
    )
    if not (main := main or next(large_containers, None)):
        return range(0)

    span = range(main.start, main.end)
    if (
        main.name != "body"
        and {main.name, *_extract_attribute_names(main.attributes)} & _ARTICLE_NAMES
    ):
        region_by_index = dict.fromkeys(span, INSIDE)
    else:
        region_by_index = dict.fromkeys(span, UNMARKED)
        title_index = next((i for i in span if is_title[i]), main.end)
        for text_span in _find_running_text_spans(tokens, elements, main, title_index):
            region_by_index |= dict.fromkeys(text_span, RUNNING)
    for i, token in enumerate(tokens):
        token.place = region_by_index.get(i, BESIDE)
    return span


def _expand_article(
    tokens: list[Token], elements: list[_Element], article: _Element
) -> _Element:
    """Expand an article to cover adjacent sibling articles and the <h1> directly before it.

    Assumes that the full article has one <h1>, and that a sibling starting with a link is a teaser.
    """
    expanded = replace(article)
    siblings = [
        e
        for e in elements
        if (e.name, e.parent_start) == ("article", expanded.parent_start)
    ]
    preceding_h1s = [e for e in elements if e.name == "h1" and e.end <= expanded.start]
    if len(siblings) == 1 and not preceding_h1s:
        return expanded
    content_words = [0 if token.is_furniture else token.words for token in tokens]
    word_count = _TokenPrefixSum(content_words)
    h1_count = _TokenPrefixSum(
        token.kind == "h1" and not token.is_furniture for token in tokens
    )

    def are_adjacent(first: _Element, second: _Element) -> bool:
        return first.end <= second.start and not word_count(
            _Element("", "", first.end, second.start)
        )

    def starts_with_prose(part: _Element) -> bool:
        return (
            next(
                (
                    tokens[i].kind
                    for i in range(part.start, part.end)
                    if content_words[i]
                ),
                "",
            )
            == WORD
        )

    parts = list(filter(starts_with_prose, siblings))
    for part in parts:
        if are_adjacent(expanded, part) and not h1_count(part):
            expanded.end = part.end
    for part in [*parts[::-1], *preceding_h1s[::-1]]:
        if are_adjacent(part, expanded) and not h1_count(expanded):
            expanded.start = part.start
    return expanded


def _title_mask(tokens: list[Token]) -> list[bool]:
    """Return a mask of the non-boilerplate <h1> tags, falling back to the first <h2>."""
    kinds = [None if token.is_furniture else token.kind for token in tokens]
    fallback_index = kinds.index("h2") if "h2" in kinds and "h1" not in kinds else None
    return [kind == "h1" or i == fallback_index for i, kind in enumerate(kinds)]


def _find_running_text_spans(
    tokens: list[Token], elements: list[_Element], main: _Element, title_index: int
) -> Iterator[range]:
    """Yield the spans of the main content whose tags are only layout, not content boundaries.

    These are the span from the title to the first paragraph, and that paragraph's sibling simple
    blocks, lists and tables, up to the last sibling with the same tag as the paragraph.
    """
    paragraph_indices = (
        i
        for i in range(title_index + 2, main.end)
        if tokens[i].words >= _MIN_PARAGRAPH_WORDS
    )
    if (paragraph_index := next(paragraph_indices, None)) is None:
        return
    yield range(title_index, paragraph_index)
    ancestors = [e for e in elements if main.start < e.start < paragraph_index < e.end]
    *_, parent, first_paragraph = [
        main,
        main,
        *(e for e in ancestors if e.name in BLOCK_TAGS),
    ]
    block_tag_count = _TokenPrefixSum(
        token.kind in BLOCK_TAGS and token.kind != "br" for token in tokens
    )
    container_tag_count = _TokenPrefixSum(
        token.kind in ("div", "p") for token in tokens
    )
    position = max(parent.start + 1, title_index)
    pending_spans = []
    for child in elements:
        if position <= child.start < parent.end:
            position = child.end
            if block_tag_count(child) <= 2 or (
                child.name in _LIST_AND_TABLE_TAGS and not container_tag_count(child)
            ):
                pending_spans.append(range(child.start, child.end))
            if child.name == first_paragraph.name:
                yield from pending_spans
                pending_spans = []
