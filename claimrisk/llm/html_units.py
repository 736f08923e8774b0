"""Parse HTML, including malformed markup, into a flat sequence of units: text blocks and the tags between them."""

import html
import math
import re
from collections import Counter, defaultdict
from itertools import groupby
from typing import NamedTuple

# HTML elements grouped by kind. Unlisted elements are treated as containers.
_ELEMENTS_BY_KIND = {
    "inline": "abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var wbr",
    "link": "a",
    "paragraph": "blockquote br caption figcaption hr p pre",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "col colgroup tbody td tfoot th thead tr",
}
_KIND_BY_ELEMENT = {
    name: kind for kind, names in _ELEMENTS_BY_KIND.items() for name in names.split()
}
_INLINE_KINDS = ("inline", "link")
_PROSE_KINDS = ("paragraph", "heading", "list", "table")
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Elements that explicitly mark their contents as outside the main article.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)
# How strongly a word in a class, id or role indicates boilerplate. The weaker hints can also be article topics.
_BOILERPLATE_HINTS = {
    1.0: "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comments complementary contentinfo "
    "cookie disqus footer gdpr masthead menu menubar nav navbar navigation pagination popup sidebar signup topbar",
    0.7: "advertising alert banner comment consent cookies dialog header modal newsletter notice promo related replies "
    "reply share sharing social sponsor sponsored subscribe toolbar widget",
}
_HINT_STRENGTH_BY_WORD = {
    word: strength
    for strength, words in _BOILERPLATE_HINTS.items()
    for word in words.split()
}
# Words that only describe position or structure. They are ignored so that they do not dilute a hint in the same name.
_LAYOUT_WORDS = frozenset("""
    area article articles bar block body bottom box buttons container content entry fixed form global icons inline inner
    item left link links list main media page panel post posts primary reader right section site stories text thread top
    user wrap wrapper
    """.split())
# Hints are down-weighted on these elements, which themselves indicate content.
_HINT_WEIGHT_BY_ELEMENT = {
    "article": 0.4,
    **dict.fromkeys(_ELEMENTS_BY_KIND["table"].split(), 0.6),
    "html": 0,
    "body": 0,
    "main": 0,
}
_BOILERPLATE_THRESHOLD = 0.5
# Names such as 'has-sidebar' or 'tag-social' describe the article, so they are not boilerplate hints.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Elements that mark the start of a page's main content.
_TITLE_ELEMENTS = ("h1", "main")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_NUMBER = re.compile(r"&#0*+(\d{9})\d+|&#0{9,}(\d*)")


class Unit(NamedTuple):
    """A text block, or a tag (with empty ``text``). ``tokens`` counts its words and tags by kind.

    ``article`` is the id of the enclosing article element, or 0 if none. ``heading`` is the level (1-6) of heading text.
    """

    text: str
    tokens: dict[str, int]
    article: int
    heading: int | None = None


class _OpenElement(NamedTuple):
    """An open element and the state its descendants inherit. ``block`` is the stack depth of the innermost block."""

    name: str = ""
    block: int = 0
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    hidden_by: str | None = None


class _PageOffset(NamedTuple):
    """Counts of elements, titles, characters and body text characters preceding a position in the page."""

    elements: int
    titles: int
    chars: int
    running_chars: int


def parse_units(page: str) -> list[Unit]:
    """Parse a page into units in linear time.

    Scripts, styles and comments are dropped. An element marked up as boilerplate (a menu, ad, form, user comment, etc.)
    collapses to a single 'furniture' tag. Its class and id are scored as boilerplate hints; a score below the threshold
    only makes its tag a 'hinted container'. Headings and paragraphs in an article's own header are preserved.

    A form, or an element named like 'content-sidebar-wrap', may also wrap the whole page. If it contains the title and
    most of the page's text, the page is parsed a second time without treating that element as boilerplate.
    """
    first_pass = _UnitParser(page, wrappers=set())
    wrappers = first_pass.wrappers()
    return _exclude_side_articles(
        first_pass.units
        if wrappers.isdisjoint(first_pass.hidden)
        else _UnitParser(page, wrappers).units
    )


def _exclude_side_articles(units: list[Unit]) -> list[Unit]:
    """Replace each side article, such as a teaser or reply, with a single 'furniture' tag.

    An article is a side article if another has a higher-ranking heading, or if it has no h1 while the text outside all
    articles has one and is longer.
    """
    char_counts = Counter()
    heading_levels = defaultdict(lambda: math.inf)
    for unit in units:
        if unit.text and "menu word" not in unit.tokens:
            char_counts[unit.article] += len(unit.text)
            heading_levels[unit.article] = min(
                heading_levels[unit.article], unit.heading or math.inf
            )
    top_level = min(
        (heading_levels[article_id] for article_id in char_counts if article_id),
        default=math.inf,
    )

    def is_side_article(article_id: int) -> bool:
        return heading_levels[article_id] > top_level or (
            heading_levels[0] == 1 < heading_levels[article_id]
            and char_counts[0] > char_counts[article_id]
        )

    filtered_units = []
    for article_id, article_units in groupby(units, key=lambda unit: unit.article):
        filtered_units += (
            [Unit("", {"furniture": 1}, 0)]
            if article_id and is_side_article(article_id)
            else article_units
        )
    return filtered_units


class _UnitParser:
    """Parses a page into ``units``. Elements get sequential ids; ``hidden`` lists those classified as boilerplate."""

    def __init__(self, page: str, wrappers: set[int]) -> None:
        self.units: list[Unit] = []
        self.hidden: list[int] = []
        self._wrappers = wrappers
        self._stack = [_OpenElement()]
        self._starts = [_PageOffset(-1, 0, 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._n_articles = self._n_elements = self._n_titles = self._n_chars = (
            self._running_chars
        ) = 0
        self._running_chars_around_title: dict[int, int] = {}
        # Maps each element opened before any text to the unit indices of its direct child containers.
        self._outermost: dict[int, list[int]] = defaultdict(list)
        self._chars_at_end: dict[int, int] = {}
        self._texts: list[str] = []
        self._tokens: dict[str, int] = defaultdict(int)

        position = 0
        for markup in _MARKUP.finditer(page):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            closing, name, raw_attrs = markup.group("closing", "name", "attributes")
            if closing:
                self._close(name.lower())
            elif name:
                self._open(name.lower(), raw_attrs)
        self._add_text(page[position:])
        self._end_block()
        self._close_from(1)
        # If an element contains all of the page's text, its direct child containers are top-level page divisions.
        for element_id, unit_indices in self._outermost.items():
            for i in (
                unit_indices
                if self._chars_at_end.get(element_id, self._n_chars) == self._n_chars
                else ()
            ):
                self.units[i] = Unit("", {"page division": 1}, 0)

    def wrappers(self) -> set[int]:
        """Return the ids of elements that contain a title and whose body text is over half of the page's text."""
        return {
            element_id
            for element_id, n_chars in self._running_chars_around_title.items()
            if 2 * n_chars > self._n_chars
        }

    def _add_text(self, text: str) -> None:
        current = self._stack[-1]
        n_chars = len(text.strip())
        self._n_chars += n_chars
        if (
            not current.in_link
            and _KIND_BY_ELEMENT.get(self._stack[current.block].name) != "heading"
        ):
            self._running_chars += n_chars
        if not current.hidden_by:
            # Truncate numeric references: Python rejects thousands of digits, and nine already exceed the Unicode range.
            self._texts.append(
                html.unescape(_OVERLONG_NUMBER.sub(r"&#0\1\2", text))
                if "&" in text
                else text
            )
            if current.in_link:
                self._tokens["link word"] += len(text.split())

    def _open(self, name: str, raw_attrs: str) -> None:
        kind = _KIND_BY_ELEMENT.get(name, "container")
        if kind not in _INLINE_KINDS:
            self._end_block()
            block_name = self._stack[self._stack[-1].block].name
            if (block_name == "p" and name not in _VOID_ELEMENTS) or (
                block_name == name and name in _CLOSED_BY_SIBLING
            ):
                self._close_from(self._stack[-1].block)

        element = self._entered(name, kind, raw_attrs)
        if name not in _VOID_ELEMENTS and not (
            name == "svg" and raw_attrs.endswith("/")
        ):
            self._depths[name].append(len(self._stack))
            self._stack.append(element)
            self._starts.append(
                _PageOffset(
                    self._n_elements, self._n_titles, self._n_chars, self._running_chars
                )
            )
        self._n_elements += 1
        self._n_titles += name in _TITLE_ELEMENTS

    def _entered(self, name: str, kind: str, raw_attrs: str) -> _OpenElement:
        """Record an element's opening tag and return the state its descendants inherit."""
        _, block_depth, article_id, in_main, in_link, hidden_by = self._stack[-1]
        is_wrapper = self._n_elements in self._wrappers
        is_visible = hidden_by in (None, "form")
        attrs = _parse_attributes(raw_attrs) if is_visible else {}
        role = next(
            (
                role
                for role in (attrs.get("role", "").lower(), name)
                if role in ("article", "main")
            ),
            None,
        )
        boilerplate_score = (
            self._furniture_evidence(name, attrs)
            if is_visible and not is_wrapper
            else 0
        )
        if boilerplate_score >= _BOILERPLATE_THRESHOLD:
            self._add_tag(kind if kind in _INLINE_KINDS else "furniture")
            self.hidden.append(self._n_elements)
            hidden_by = (
                "header" if _extract_hints(name, attrs).keys() == {"header"} else name
            )
        elif role and is_visible:
            if role == "article" and not article_id:
                article_id = self._n_articles = self._n_articles + 1
            hidden_by = None
            in_main = in_main or role == "main"
            self.units.append(Unit("", {"landmark": 1}, article_id))
        else:
            self._add_tag(
                "hinted container"
                if boilerplate_score and kind == "container"
                else kind
            )
            if (
                kind in ("heading", "paragraph")
                and hidden_by == "header"
                and (article_id or in_main)
            ):
                hidden_by = None
        block_depth = block_depth if kind in _INLINE_KINDS else len(self._stack)
        return _OpenElement(
            name, block_depth, article_id, in_main, in_link or kind == "link", hidden_by
        )

    def _furniture_evidence(self, name: str, attrs: dict[str, str]) -> float:
        """Return an element's boilerplate score, from 0 to 1.

        Nested articles are treated as user comments. Hints inside code are ignored, as they are only syntax highlighting.
        """
        is_invisible = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).lower().replace(" ", "")
        hint_weight = _HINT_WEIGHT_BY_ELEMENT.get(name, 1)
        if (
            name in _BOILERPLATE_ELEMENTS
            or (is_invisible and hint_weight)
            or (name == "article" and self._depths[name])
        ):
            return 1
        if not attrs or self._depths["pre"] or self._depths["code"]:
            return 0
        return hint_weight * max(_extract_hints(name, attrs).values(), default=0)

    def _close(self, name: str) -> None:
        kind = _KIND_BY_ELEMENT.get(name, "container")
        depths = self._depths[name]
        previous = self._stack[-1]
        if kind not in _INLINE_KINDS:
            self._end_block()
        if depths and (kind not in _INLINE_KINDS or depths[-1] > previous.block):
            self._close_from(depths[-1])
        if (previous.article, previous.in_main) != (
            self._stack[-1].article,
            self._stack[-1].in_main,
        ):
            self.units.append(Unit("", {"landmark": 1}, previous.article))
        elif not previous.hidden_by:
            self._add_tag(kind)

    def _end_block(self) -> None:
        if not self._texts:
            return
        current = self._stack[-1]
        words = "".join(self._texts).split()
        tokens = self._tokens
        self._texts, self._tokens = [], defaultdict(int)
        if not words:
            return
        block_name = self._stack[current.block].name
        n_link_words = tokens.pop("link word", 0)
        heading_level = (
            int(block_name[1])
            if _KIND_BY_ELEMENT.get(block_name) == "heading"
            else None
        )
        if heading_level in (1, 2):
            kind = (
                "headline word"
                if heading_level == 1 and current.article
                else "prose word"
            )
        elif n_link_words and 3 * n_link_words >= 2 * sum(
            any(map(str.isalnum, word)) for word in words
        ):
            kind, tokens["menu link"] = "menu word", tokens.pop("link", 0)
        elif _KIND_BY_ELEMENT.get(block_name) in _PROSE_KINDS:
            kind = "prose word"
        else:
            kind = "loose word" if len(words) < 20 else "word of a long block"
        self.units.append(
            Unit(
                " ".join(words),
                {**tokens, kind: len(words)},
                current.article,
                heading_level,
            )
        )

    def _add_tag(self, kind: str) -> None:
        current = self._stack[-1]
        if current.hidden_by:
            return
        if kind in _INLINE_KINDS:
            self._tokens[kind] += 1
            return
        if kind == "container" and not (
            self._starts[-1].chars or current.article or current.in_main
        ):
            self._outermost[self._starts[-1].elements].append(len(self.units))
        self.units.append(Unit("", {kind: 1}, current.article))

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            name = self._stack.pop().name
            start = self._starts.pop()
            self._depths[name].pop()
            if not start.chars:
                self._chars_at_end[start.elements] = self._n_chars
            if self._n_titles > start.titles and (
                name == "form" or name not in _BOILERPLATE_ELEMENTS
            ):
                self._running_chars_around_title[start.elements] = (
                    self._running_chars - start.running_chars
                )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _extract_hints(name: str, attrs: dict[str, str]) -> dict[str, float]:
    """Map each hint word in a class, role or id to the mean strength of the non-layout words in that identifier."""
    # Ignore heading ids, which are usually generated from the heading text.
    keys = (
        ("class", "role")
        if _KIND_BY_ELEMENT.get(name) == "heading"
        else ("class", "role", "id")
    )
    hints: dict[str, float] = {}
    for identifier in (
        identifier for key in keys for identifier in attrs.get(key, "").split()
    ):
        # Tokenize with and without camelCase splitting: 'sideBar' is one word, but 'commentList' is two.
        for words in (
            re.findall("[a-z]+", identifier.lower()),
            map(str.lower, _NAME_PART.findall(identifier)),
        ):
            keywords = [word for word in words if word not in _LAYOUT_WORDS]
            if _MODIFIER_WORDS.isdisjoint(keywords):
                total = sum(_HINT_STRENGTH_BY_WORD.get(word, 0) for word in keywords)
                hints |= {
                    word: max(total / len(keywords), hints.get(word, 0))
                    for word in _HINT_STRENGTH_BY_WORD.keys() & keywords
                }
    return hints
