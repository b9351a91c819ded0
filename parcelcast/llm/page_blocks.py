"""Split a web page into the leaf text blocks of its DOM and annotate each block with its markup context."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe math noscript object script style svg template title video".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}

CONTENT, FURNITURE = "content", "furniture"
# Tags, and keywords in class, id and role attributes, that mark main content or boilerplate (`FURNITURE`).
ROLE_BY_TAG = {
    **dict.fromkeys("article main".split(), CONTENT),
    **dict.fromkeys(
        "aside button dialog footer form header label menu nav select textarea".split(),
        FURNITURE,
    ),
}
ROLE_BY_KEYWORD = {
    **dict.fromkeys("article content entry main post story".split(), CONTENT),
    **dict.fromkeys(
        """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
        consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation
        newsletter notice pager pagination popup promo related replies reply search share sharing sidebar social
        sponsor sponsored subscribe toolbar topbar widget""".split(),
        FURNITURE,
    ),
}
# Names with these prefixes, such as "has-sidebar", describe a layout or topic rather than the element itself.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
# Names that match both roles and end in one of these, such as "content-sidebar-wrap", are also ignored.
_WRAPPER_WORDS = frozenset("container layout wrap wrapper".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAX_ANCESTORS = 6
# Truncate numeric character references: eight digits already exceed Unicode, and `int()` rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


class DomContext(NamedTuple):
    """The context a block inherits from its DOM ancestors."""

    # The nearest enclosing block elements, innermost first.
    tags: tuple[str, ...] = ()
    # The tags (such as "<nav>") and attribute keywords that assign a role to any ancestor.
    landmarks: frozenset[str] = frozenset()
    role: str | None = None
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    text: str
    place: DomContext
    link_share: float


@lru_cache(maxsize=4096)
def _extract_role_keywords(names: str) -> frozenset[str]:
    keywords = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        roles = {
            word: ROLE_BY_KEYWORD[word] for word in words if word in ROLE_BY_KEYWORD
        }
        is_mixed_wrapper = len(set(roles.values())) > 1 and words[-1] in _WRAPPER_WORDS
        if roles and words[0] not in _QUALIFIER_WORDS and not is_mixed_wrapper:
            keywords.update(roles)
    return frozenset(keywords)


@lru_cache(maxsize=4096)
def _child_context(
    outer: DomContext, tag: str, words: frozenset[str], hidden: bool
) -> DomContext:
    """Return a child element's context. The boilerplate role is inherited, except from wrappers of the main element."""
    context = outer._replace(
        in_link=outer.in_link or tag == "a",
        unseen=outer.unseen or hidden or tag in _NON_TEXT_TAGS,
    )
    if tag in _INLINE_TAGS:
        is_boilerplate = (
            FURNITURE in map(ROLE_BY_KEYWORD.get, words) and "pre" not in context.tags
        )
        return context._replace(unseen=context.unseen or is_boilerplate)
    element_landmarks = words | {f"<{tag}>"} if tag in ROLE_BY_TAG else words
    if tag == "main" or (
        outer.landmarks == {"<form>"}
        and set(map(role_of, element_landmarks)) == {CONTENT}
    ):
        outer = DomContext(outer.tags)
    if tag == "h1" and "<article>" in outer.landmarks:
        outer = DomContext(outer.tags, outer.landmarks - {"<header>", "header"})
    landmarks = outer.landmarks | element_landmarks
    roles = set(map(role_of, landmarks))
    role = FURNITURE if FURNITURE in roles else CONTENT if roles else None
    return context._replace(
        tags=(tag, *outer.tags)[:_MAX_ANCESTORS], landmarks=landmarks, role=role
    )


def role_of(landmark: str) -> str:
    return (
        ROLE_BY_TAG[landmark[1:-1]]
        if landmark.startswith("<")
        else ROLE_BY_KEYWORD[landmark]
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, DomContext]] = [("", DomContext())]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._characters = Counter()

    def _depth_of(self, *tags: str) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            context = self._open[-1][1]._replace(in_link=False, unseen=False)
            self.blocks.append(
                Block(text, context, self._characters[True] / self._characters.total())
            )
        self._parts.clear()
        self._characters.clear()

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag, context = self._open[-1]
            if tag not in _INLINE_TAGS and not context.unseen:
                self.end_block()
            self._open.pop()
            self._depths[tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            if not self._open[-1][1].unseen:
                self.end_block()
            if self._open[-1][1].tags[:1] == ("p",):
                self._close_from(self._depth_of("p"))
            if (close_rule := _IMPLIED_END_TAGS.get(tag)) and self._depth_of(
                *close_rule[0]
            ) > self._depth_of(*close_rule[1]):
                self._close_from(self._depth_of(*close_rule[0]))
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        names = " ".join(
            value or "" for name, value in attrs if name in ("class", "id", "role")
        )
        hidden = any(
            name == "hidden"
            or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value or ""))
            for name, value in attrs
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            (
                tag,
                _child_context(
                    self._open[-1][1], tag, _extract_role_keywords(names), hidden
                ),
            )
        )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises an error for most forms."""
        return self.parse_bogus_comment(i)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth_of(tag)
        context = self._open[-1][1]
        if tag == "p" and not context.unseen:
            self.end_block()
        # A misnested formatting end tag, as in "<b><p>a</b>b", does not close the inner block.
        if (
            tag not in _INLINE_TAGS
            or context.in_link
            or context.unseen
            or self._open[depth][1].tags == context.tags
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.unseen:
            self._parts.append(data)
            self._characters[context.in_link] += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """Return the visible text blocks between block-level tags in document order, tolerating malformed HTML.

    Character references are decoded, and whitespace, including `<br>`, is collapsed to single spaces.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks
