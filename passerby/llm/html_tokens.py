"""Tokenize HTML into a flat sequence of tags and text runs. Accepts any string and runs in linear time."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, takewhile

# Token kinds other than plain tags, whose kinds look like ``<p>`` and ``</p>``.
WORDS = "words"
# Text in a block that contains only links and separators.
LINK_WORDS = "link words"
# Text before the title or after the end of the prose.
OUTER_WORDS = "outer words"
# An entire element identified as non-content, such as a menu, advert, form or comment section.
BOILERPLATE = "furniture"
# The prose spans the container with the most direct words, others with the same DOM path, and subsequent sections.
END_OF_PROSE = "end of prose"
# The start tag of the last ``h1`` before the prose.
TITLE = "title"

# HTML elements grouped by layout role. Unknown elements are treated as ``span``.
TEXT_BLOCKS = frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption address summary "
    "caption thead tbody tfoot tr th td".split()
)
CONTAINERS = frozenset(
    "html head body main article section div center table details header footer nav aside menu form fieldset "
    "dialog".split()
)
_BLOCKS = TEXT_BLOCKS | CONTAINERS
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT_TAGS = frozenset(["html", "body"])
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu form dialog button select noscript template svg video audio object canvas".split()
)
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adbox adslot adsense adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar topnav sidenav navigation menu toolbar breadcrumb breadcrumbs pagination pager search "
    "masthead topbar foot footer contentinfo copyright disclaimer "
    "side aside sidebar complementary widget related recommended "
    "cookie cookies consent gdpr notice alert popup modal dialog overlay newsletter subscribe signup login "
    "share sharing social comment comments commentlist reply replies".split()
)
_COMMENT_WORDS = frozenset("comment comments commentlist reply replies".split())
# Boilerplate keywords that can also describe a topic, as in ``side-effects`` or ``related-work``.
_TOPIC_WORDS = frozenset(
    "advertising banner navigation menu search foot copyright side complementary related recommended "
    "cookie cookies consent notice alert modal dialog share sharing social".split()
)
# Keywords in a class, id or role that indicate content. A header inside content is not the page header.
_CONTENT_WORDS = frozenset("article entry post story".split())
# Keywords after these qualifiers do not describe the element itself, as in ``has-sidebar`` or ``tag-social``.
_QUALIFIERS = frozenset("has with without no tag category".split())
# Names ending in a state suffix, such as ``comments-open``, are ignored for the same reason.
_STATE_WORDS = frozenset(["open", "enabled"])
# Maximum word count for short text, such as a copyright notice or site tagline.
_SHORT_TEXT_WORDS = 40
# Minimum number of links for a link-only list to count as a menu.
_MENU_LINKS = 3
# Word count multiplier that favours containers starting with a title when selecting the prose.
_TITLE_BONUS = 10

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COPYRIGHT = re.compile(r"\s*+(?:©|copyright\s++(?:©|\(c\)|\d{4}))", re.IGNORECASE)
# Python rejects int conversions with thousands of digits, and valid code points have at most seven.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    # DOM path hash, shared by elements with the same tags and classes up to the root.
    sort: int
    hints: frozenset[str]
    start: int
    parent: "_Element | None"
    in_content: bool
    # Whether this element or an ancestor has boilerplate hints.
    in_doubt: bool
    # Whether all its hints are possible topic words that appear alongside other keywords.
    may_be_topic: bool
    # The nearest container, possibly the element itself. Non-heading words count towards its ``own_words``.
    container: "_Element | None" = None
    own_words: int = 0
    first_word: int = 0
    end: int = 0
    opens_with_copyright: bool = False


# Sums a per-token value over an element's subtree, or over the whole page when given None.
_SubtreeSum = Callable[[_Element | None], int]


class TokenizedPage:
    """A parsed page where token ``i`` has kind ``kinds[i]``, word count ``sizes[i]`` and text ``texts[i]``.

    A tag's text is a newline at block boundaries and empty otherwise. Scripts, styles and comments produce no
    tokens. Tokens inside boilerplate have kind None. ``declared`` is the token range of the page's main
    ``article`` element, if any, including its continuations and a title immediately before it.
    """

    def __init__(self, html: str):
        self.kinds: list[str | None] = []
        self.sizes: list[int] = []
        self.texts: list[str] = []
        self._elements: list[_Element] = []
        self._open: list[_Element] = []
        self._depths: Counter[str] = Counter()
        self._block_links: list[int] | None = []
        self._in_heading = False
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, slash, name, attributes = markup.groups()
            if slash:
                self._close(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._add_text(html[position:])
        self._add_tag("html", "/")
        for element in self._open:
            element.end = len(self.kinds) - 1
        self._fold_furniture()
        self._elements = [
            element
            for element in self._elements
            if self.kinds[element.start] not in (None, BOILERPLATE)
        ]
        self._mute_menus()
        self.declared = self._declared_article()
        self._mark_prose()

    def text(self, span: range) -> str:
        """Return the text of a token span, with one line per block and normalized whitespace."""
        blocks = "".join(self.texts[span.start : span.stop]).split("\n")
        return "\n".join(" ".join(words) for words in map(str.split, blocks) if words)

    def _add(self, kind: str, size: int, text: str) -> None:
        self.kinds.append(kind)
        self.sizes.append(size)
        self.texts.append(text)

    def _add_text(self, raw: str) -> None:
        text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        size = len(text.split())
        if size and self._depths["a"] and not self._depths["h1"]:
            if self._block_links is not None:
                self._block_links.append(len(self.kinds))
        elif size and self._block_links and not any(map(str.isalnum, text)):
            self._block_links.append(len(self.kinds))
        elif size:
            self._block_links = None
            if (
                self._open
                and (container := self._open[-1].container)
                and not self._in_heading
            ):
                if not container.own_words:
                    container.first_word, container.opens_with_copyright = len(
                        self.kinds
                    ), bool(_COPYRIGHT.match(text))
                container.own_words += size
        self._add(WORDS, size, text.replace("\n", " "))

    def _add_tag(self, name: str, slash: str = "") -> None:
        if name in _BLOCKS:
            for i in self._block_links or ():
                self.kinds[i] = LINK_WORDS
            self._block_links = []
            self._in_heading = (
                self._in_heading if name == "br" else name in _HEADINGS and not slash
            )
            self._add(f"<{slash}{name}>", 0, "\n")
        else:
            self._add(f"<{slash}a>" if name == "a" else f"<{slash}span>", 0, "")

    def _start(self, name: str, attributes: str) -> None:
        if self._open and _closes_implicitly(self._open[-1].name, name):
            self._close(self._open[-1].name)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            parent = self._open[-1] if self._open else None
            classes, keywords = (
                _parse_classes_and_keywords(attributes)
                if attributes and name not in _ROOT_TAGS
                else ("", frozenset())
            )
            path_hash = hash((parent and parent.sort, name, classes))
            in_content = bool(
                name in ("article", "main")
                or keywords & _CONTENT_WORDS
                or parent
                and parent.in_content
            )
            hints = self._furniture_hints(name, keywords, in_content)
            may_be_boilerplate = bool(hints or parent and parent.in_doubt)
            may_be_topic = bool(hints) and hints <= _TOPIC_WORDS and hints < keywords
            element = _Element(
                name,
                path_hash,
                hints,
                len(self.kinds),
                parent,
                in_content,
                may_be_boilerplate,
                may_be_topic,
            )
            element.container = (
                element
                if name in CONTAINERS or name == "td"
                else parent and parent.container
            )
            self._elements.append(element)
            self._open.append(element)
            self._depths[name] += 1
        self._add_tag(name)

    def _close(self, name: str) -> None:
        """Close the innermost element with this tag name, first closing any unclosed descendants."""
        while self._depths[name]:
            element = self._open.pop()
            self._depths[element.name] -= 1
            element.end = len(self.kinds) - (element.name != name)
            if element.name == name:
                break
        self._add_tag(name, "/")

    def _furniture_hints(
        self, name: str, keywords: frozenset[str], in_content: bool
    ) -> frozenset[str]:
        """Return the boilerplate hints for an element starting at the current position.

        Headings and code are flagged only when hidden, because their classes and ids describe their text.
        """
        if name in _HEADINGS or self._depths["pre"] or self._depths["code"]:
            return keywords & {BOILERPLATE}
        is_page_header = (name == "header" or "header" in keywords) and not in_content
        # The HTML spec recommends nested article elements for user comments.
        is_comment = name == "article" and self._depths["article"]
        has_markup_hint = (
            name in _BOILERPLATE_TAGS
            or is_page_header
            or is_comment
            or BOILERPLATE in keywords
        )
        return keywords & _BOILERPLATE_WORDS | (
            {BOILERPLATE} if has_markup_hint else set()
        )

    def _tags(self, *names: str) -> _SubtreeSum:
        start_tags = {f"<{name}>" for name in names}
        return _build_subtree_sum(kind in start_tags for kind in self.kinds)

    def _plain_words(self) -> _SubtreeSum:
        return _build_subtree_sum(
            size if kind == WORDS else 0 for kind, size in zip(self.kinds, self.sizes)
        )

    def _topic_sections(self) -> set[_Element]:
        """Return the prose sections whose boilerplate keyword matches are false positives.

        Requires two of three signals: a ``section`` tag, a heading containing the matched keywords, and more than
        ``_SHORT_TEXT_WORDS`` words.
        """
        candidates = [
            element
            for element in self._elements
            if element.may_be_topic and element.parent
        ]
        if not candidates:
            return set()
        count_words = _build_subtree_sum(self.sizes)
        count_plain_words = self._plain_words()
        count_excluded_tags = self._tags("article", "form")
        headings = [element for element in self._elements if element.name in _HEADINGS]
        first_headings = {heading.container: heading for heading in reversed(headings)}
        title_containers = {
            heading.container for heading in headings if heading.name == "h1"
        }

        def heading_matches_hints(element: _Element) -> bool:
            heading = first_headings.get(element)
            text = (
                self.text(range(heading.start, heading.end + 1)[:_SHORT_TEXT_WORDS])
                if heading
                else ""
            )
            return element.hints <= set(_NAME_PART.findall(text.lower()))

        return {
            el
            for el in candidates
            if (el.parent.in_content or el.parent in title_containers)
            and 2 * count_plain_words(el) > count_words(el)
            and not count_excluded_tags(el)
            if (el.name == "section")
            + heading_matches_hints(el)
            + (count_plain_words(el) > _SHORT_TEXT_WORDS)
            >= 2
        }

    def _fold_furniture(self) -> None:
        """Collapse each boilerplate element into a single token.

        An element that wraps the title or article and most of the page's words is preserved, unless text with a
        comparable heading exists outside all suspected boilerplate. Topic sections are scored as regular text.
        """
        count_words = _build_subtree_sum(self.sizes)
        count_titles = self._tags("h1", "main")
        count_articles = self._tags("article")
        count_headings = self._tags(*_HEADINGS)
        topic_sections = self._topic_sections()
        unflagged_headings = [
            el
            for el in self._elements
            if el.name in _HEADINGS and el.container and not el.in_doubt
        ]
        content_heading_tags = {
            el.name
            for el in unflagged_headings
            if el.container.own_words > _SHORT_TEXT_WORDS
        }

        def wraps_content(element: _Element) -> bool:
            if count_titles(element):
                return "h1" not in content_heading_tags
            if content_heading_tags or element.hints & _COMMENT_WORDS:
                return False
            is_layout = element.name == "form" or BOILERPLATE not in element.hints
            return (
                count_articles(element) > 0
                or is_layout
                and count_headings(element) > 0
                and not count_titles(None) + count_articles(None)
            )

        def is_footer(element: _Element) -> bool:
            is_notice = (
                element.opens_with_copyright
                and count_words(element) <= _SHORT_TEXT_WORDS
            )
            return is_notice and not (
                element.in_content
                or element.name in _ROOT_TAGS
                or count_headings(element)
            )

        for element in self._elements:
            start, stop = element.start, element.end + 1
            if (
                not (element.hints or is_footer(element))
                or self.kinds[start] is None
                or element in topic_sections
            ):
                continue
            if wraps_content(element) and 2 * count_words(element) > count_words(None):
                continue
            self.kinds[start:stop] = [BOILERPLATE] + [None] * (stop - start - 1)
            self.sizes[start:stop] = [0] * (stop - start)
            self.texts[start + 1 : stop] = [""] * (stop - start - 1)

    def _mute_menus(self) -> None:
        """Clear the text of link-only lists, keeping their tags so they still separate the surrounding content."""
        lists = [element for element in self._elements if element.name in ("ul", "ol")]
        if not lists:
            return
        count_plain_words = self._plain_words()
        count_links = self._tags("a")
        cleared_until = 0
        for element in lists:
            if (
                element.start >= cleared_until
                and count_links(element) >= _MENU_LINKS
                and not count_plain_words(element)
            ):
                cleared_until = element.end + 1
                self.texts[element.start + 1 : cleared_until] = [""] * (
                    element.end - element.start
                )

    def _declared_article(self) -> range:
        """Return the token range of the main ``article`` element, or an empty range if there is none.

        Candidates are ranked by presence of a title, then word count. Teasers next to other text are rejected.
        """
        articles = [element for element in self._elements if element.name == "article"]
        if not articles:
            return range(0)
        count_plain_words = self._plain_words()
        count_titles = self._tags("h1")
        best = max(
            articles, key=lambda el: (count_titles(el) > 0, count_plain_words(el))
        )
        is_largest = all(
            el.own_words <= count_plain_words(best) for el in self._elements
        )
        if count_titles(None):
            is_main_article = (
                count_titles(best) or is_largest and self._tags(*_HEADINGS)(best)
            )
        else:
            is_main_article = is_largest or len(articles) == 1
        if not (count_plain_words(best) and is_main_article):
            return range(0)
        siblings = [el for el in articles if el.parent is best.parent]

        def is_continuation(el: _Element) -> bool:
            """Check for a continuation, excluding separate stories (own title) and teasers (leading link)."""
            first_kind = next(
                (self.kinds[i] for i in range(el.start, el.end + 1) if self.sizes[i]),
                None,
            )
            return (
                first_kind == WORDS
                and not count_titles(el)
                and (el.sort == best.sort or count_plain_words(el) > _SHORT_TEXT_WORDS)
            )

        def is_adjacent_to_next(index: int) -> bool:
            gap = range(siblings[index].end + 1, siblings[index + 1].start)
            return not any(self.sizes[i] and self.kinds[i] == WORDS for i in gap)

        first = last = siblings.index(best)
        while (
            first
            and not count_titles(best)
            and is_continuation(siblings[first - 1])
            and is_adjacent_to_next(first - 1)
        ):
            first -= 1
        while (
            last + 1 < len(siblings)
            and is_continuation(siblings[last + 1])
            and is_adjacent_to_next(last)
        ):
            last += 1
        start = siblings[first].start
        preceding_titles = [
            el for el in self._elements if el.name == "h1" and el.end < start
        ]
        include_title = (
            preceding_titles
            and not count_titles(best)
            and not any(self.sizes[preceding_titles[-1].end + 1 : start])
        )
        return range(
            (preceding_titles[-1].start if include_title else start) + 1,
            siblings[last].end + 1,
        )

    def _mark_prose(self) -> None:
        """Mark the title and the end of the prose, and relabel words outside that span as ``OUTER_WORDS``."""
        titles = [element for element in self._elements if element.name == "h1"]
        title_containers = {
            el.container
            for el in titles
            if el.container and el.start < el.container.first_word
        }
        containers = [element for element in self._elements if element.own_words]
        containers = [
            element for element in containers if element.first_word in self.declared
        ] or containers
        start, end = len(self.kinds), len(self.kinds)
        if containers:
            path_hash = max(
                containers,
                key=lambda el: el.own_words
                * (_TITLE_BONUS if el in title_containers else 1),
            ).sort
            sections = [element for element in containers if element.sort == path_hash]
            start, last_section = sections[0].first_word, sections[-1]
            if any(
                title.start < start and title.container is last_section.parent
                for title in titles
            ):
                last_section = _find_last_section(last_section, containers)
            end = last_section.end
            if self.kinds[end] not in (None, WORDS, LINK_WORDS):
                self.kinds[end] = END_OF_PROSE
        titles = [title for title in titles if title.start < start]
        for title in titles[-1:]:
            self.kinds[title.start] = TITLE
            if not any(self.sizes[title.end + 1 : start]):
                # Ignore intervening tags so their penalties do not split the title from its text.
                self.kinds[title.end + 1 : start] = [None] * (start - title.end - 1)
        for i in (
            *range(titles[-1].start if titles else 0),
            *range(end + 1, len(self.kinds)),
        ):
            if self.kinds[i] == WORDS:
                self.kinds[i] = OUTER_WORDS


def _build_subtree_sum(values: Iterable[int]) -> _SubtreeSum:
    prefix_sums = [0, *accumulate(values)]
    return lambda el: (
        prefix_sums[-1]
        if el is None
        else prefix_sums[el.end + 1] - prefix_sums[el.start]
    )


def _find_last_section(prose: _Element, containers: list[_Element]) -> _Element:
    """Return the last sibling that continues ``prose`` under a shared title, or ``prose`` if there is none.

    Siblings with a repeated DOM path are treated as a discussion thread and end the prose.
    """
    if prose.parent is None or prose.parent.name in _ROOT_TAGS:
        return prose
    following = [element for element in containers if element.start > prose.end]
    path_counts = Counter(element.sort for element in following)
    sections = takewhile(
        lambda el: (el.parent, el.name, path_counts[el.sort])
        == (prose.parent, prose.name, 1),
        following,
    )
    return [prose, *sections][-1]


def _closes_implicitly(open_name: str, new_name: str) -> bool:
    if open_name == "p":
        return new_name in _BLOCKS and new_name != "br"
    return open_name == new_name and new_name in (
        "a",
        "li",
        "dt",
        "dd",
        "td",
        "th",
        "tr",
    )


def _parse_classes_and_keywords(attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's classes and its class, id and role keywords, adding ``BOILERPLATE`` if it is hidden."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    keywords = set()
    for name in " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if _STATE_WORDS.isdisjoint(parts[-1:]):
            keywords.update(takewhile(lambda part: part not in _QUALIFIERS, parts))
    keywords.discard(BOILERPLATE)
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        keywords.add(BOILERPLATE)
    return values.get("class", ""), frozenset(keywords)
