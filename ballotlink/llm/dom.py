"""Parse possibly malformed HTML into a tree of block elements with visible text as leaves."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Keywords per cue, matched against tag names and the words in an element's class, id or role.
CUE_WORDS = {
    "article": "article main",
    "content": "content post entry story body text prose blog essay",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager toc skip",
    "header": "header masthead topbar head hdr logo",
    "footer": "footer foot ftr contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget widgets complementary",
    "teasers": "related recommended recommendations popular trending teaser more tags share social",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog overlay paywall",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner",
    "form": "form search login signup subscribe subscription newsletter",
    "comments": "comment comments reply replies respond responses discussion feedback disqus",
}
# Cue words that can also be an article's subject. Section and heading ids are usually generated
# from the heading text, so in those ids these words map only to the weak "topic" cue.
TOPIC_WORDS = (
    "navigation skip head foot copyright legal side rail complementary related recommended "
    "recommendations popular trending more tags share social consent notice alert dialog overlay "
    "advertising form search responses discussion feedback"
).split()
# Suffixes that can follow a cue word without a separator, as in "commentlist".
COMPOUND_SUFFIXES = (
    "list area box wrap wrapper section container block bar thread links form".split()
)
CUES = {cue: 1 << position for position, cue in enumerate([*CUE_WORDS, "topic"])}
CONTENT_CUES = CUES["article"] | CUES["content"]
BOILERPLATE_CUES = sum(CUES.values()) - CONTENT_CUES - CUES["topic"]
# Block-level tags, grouped by structural role.
KIND_TAGS = {
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figcaption caption address summary legend",
    "item": "li dt dd",
    "list": "ul ol dl menu",
    "cell": "td th",
    "table": "table thead tbody tfoot tr",
    "container": "div section center figure details hgroup fieldset",
    "landmark": "article main nav header footer aside form dialog search",
}
KINDS = {kind: code for code, kind in enumerate([*KIND_TAGS, "text", "page"])}

_CUE_BY_WORD = {
    word + suffix: CUES[cue]
    for suffix in [*COMPOUND_SUFFIXES, ""]
    for cue, words in CUE_WORDS.items()
    for word in words.split()
}
_ANCHOR_CUE_BY_WORD = _CUE_BY_WORD | dict.fromkeys(TOPIC_WORDS, CUES["topic"])
_ANCHOR_TARGET_TAGS = frozenset("section h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = frozenset({"code", "samp", "kbd", "tt"})
_KIND_BY_TAG = {
    tag: KINDS[kind] for kind, tags in KIND_TAGS.items() for tag in tags.split()
}
_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# End-tag patterns for raw text elements, whose content is neither parsed as markup nor visible.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noembed noframes".split()
}
# Open elements that each start tag implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """An element or a ``text`` block. Nodes are stored in document order, parents first."""

    parent: int
    depth: int
    kind: int
    cues: int = 0
    link_chars: int = 0
    text: str = ""


class _OpenElement(NamedTuple):
    """An open element and its nearest enclosing block element, which may be itself."""

    tag: str
    block_tag: str
    block: int
    is_hidden: bool
    is_link: bool


def _split_identifier(name: str) -> tuple[str, ...]:
    return tuple(map(str.lower, _NAME_WORD.findall(name)))


@lru_cache(maxsize=4096)
def _parse_attributes(
    attributes: str, is_anchor: bool
) -> tuple[int, int, tuple[str, ...], bool]:
    """Return an element's non-id cues, id cues, id words and whether it is hidden."""
    cues = 0
    id_cues = 0
    id_words = ()
    is_hidden = False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "id":
            for word in (id_words := _split_identifier(value)):
                id_cues |= (_ANCHOR_CUE_BY_WORD if is_anchor else _CUE_BY_WORD).get(
                    word, 0
                )
        elif name in ("class", "role", "itemprop", "aria-label"):
            for word in _split_identifier(value):
                cues |= _CUE_BY_WORD.get(word, 0)
        is_hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    return cues, id_cues, id_words, is_hidden


class _TreeBuilder:
    """Appends one page's nodes to a list, closing elements as a browser would."""

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._stack = [_OpenElement("", "", len(nodes), False, False)]
        self._n_open: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._link_chars = 0
        self._has_text = False
        # Elements opened since the last text block that have boilerplate cues in their id,
        # as (node index, id words, non-id cues).
        self._anchors: list[tuple[int, tuple[str, ...], int]] = []
        nodes.append(Node(len(nodes), 0, KINDS["page"]))

    def add_text(self, text: str) -> None:
        """Add character data to the current block."""
        if not self._stack[-1].is_hidden:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._has_text |= bool(text) and not text.isspace()
            self._link_chars += len(text) * self._stack[-1].is_link

    def end_block(self) -> None:
        """Flush the buffered text to a leaf node, unless it is blank."""
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            parent = self._stack[-1].block
            link_chars = min(self._link_chars, len(text))
            depth = self._nodes[parent].depth + 1
            self._nodes.append(Node(parent, depth, KINDS["text"], 0, link_chars, text))
            if self._anchors and self._nodes[parent].kind <= KINDS["heading"]:
                self._discount_anchors(_split_identifier(text))
            self._anchors = []
        self._parts, self._link_chars, self._has_text = [], 0, False

    def _discount_anchors(self, heading_words: tuple[str, ...]) -> None:
        """Downgrade ids that match the heading to the "topic" cue, unless it has only cue words."""
        if not all(word in _CUE_BY_WORD for word in heading_words):
            for node_idx, id_words, other_cues in self._anchors:
                if id_words == heading_words:
                    self._nodes[node_idx] = self._nodes[node_idx]._replace(
                        cues=other_cues | CUES["topic"]
                    )

    def is_within(self, *tags: str) -> bool:
        """Return whether an element with any of the given tags is open."""
        return any(self._n_open[tag] for tag in tags)

    def _is_in_prose(self) -> bool:
        kind = _KIND_BY_TAG.get(self._stack[-1].block_tag, KINDS["page"])
        return kind < KINDS["list"] or self._has_text or self.is_within(*_CODE_TAGS)

    def start(self, tag: str, attributes: str) -> None:
        """Open an element. Most inline elements are tracked only if they are hidden or links."""
        cues, id_cues, id_words, is_hidden = _parse_attributes(
            attributes, tag in _ANCHOR_TARGET_TAGS
        )
        # Outside prose, treat custom elements and elements with boilerplate cues as blocks too.
        may_be_block = "-" in tag or (cues | id_cues) & BOILERPLATE_CUES
        if tag in _KIND_BY_TAG or (may_be_block and not self._is_in_prose()):
            if not self._stack[-1].is_hidden:
                self.end_block()
            while self._stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end(self._stack[-1].block_tag)
            parent = self._stack[-1]
            for word in tag.split("-"):
                cues |= _CUE_BY_WORD.get(word, 0)
            kind = _KIND_BY_TAG.get(tag, KINDS["container"])
            depth = self._nodes[parent.block].depth + 1
            block_tag = tag
            block = len(self._nodes)
            is_hidden = is_hidden or tag in _NON_PROSE_TAGS
            self._nodes.append(Node(parent.block, depth, kind, cues | id_cues))
            if id_cues & BOILERPLATE_CUES:
                self._anchors.append((block, id_words, cues))
        else:
            if tag == "a" == self._stack[-1].tag:
                self.end(tag)
            # Hide inline ads so they are dropped without splitting the surrounding sentence.
            is_hidden = (
                is_hidden
                or tag in _NON_PROSE_TAGS
                or (cues == CUES["advert"] and tag != "a")
            )
            is_hidden = is_hidden and not attributes.endswith("/")
            if not (is_hidden or tag == "a" or tag in _CODE_TAGS or self._n_open[tag]):
                return
            parent = self._stack[-1]
            block_tag = "" if tag in _NON_PROSE_TAGS else parent.block_tag
            block = parent.block
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(
            _OpenElement(tag, block_tag, block, is_hidden or parent.is_hidden, is_link)
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An unmatched end tag closes no elements."""
        while self._n_open[tag]:
            if (
                self._stack[-1].tag == self._stack[-1].block_tag
                and not self._stack[-1].is_hidden
            ):
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return
        if tag in _KIND_BY_TAG:
            self.end_block()


def parse_page(html: str, nodes: list[Node]) -> None:
    """Parse a page in linear time and append its nodes to ``nodes``, root first."""
    builder, position = _TreeBuilder(nodes), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.end_block()
        elif is_end_tag:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        elif not (attributes.endswith("/") and builder.is_within("svg")):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_block()
