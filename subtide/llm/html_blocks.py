"""Parse a web page into text blocks, each with its root-to-leaf tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end a text block. All others, such as <b> and <a>, are treated as inline.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Boilerplate is identified by tag name, or by a keyword in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|copyright|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|share|sidebar|social"
    r"|sponsor[a-z]*|subscribe|toolbar|widget)(?![a-z])"
)

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|\d+")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path from the root, shared by all elements with the same sequence of tags and classes.

    ``furniture`` is true if the element's tag or attributes mark it as boilerplate.
    """

    tag: str
    parent: "TagPath | None" = None
    furniture: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Page:
    """A parsed page: its tag paths, parents first, and its (path, text) blocks in document order."""

    paths: list[TagPath] = field(default_factory=lambda: [TagPath("html")])
    blocks: list[tuple[TagPath, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into blocks. Link-heavy blocks get a path ending in ``a``."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser may reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page()
        self._known: dict[tuple[TagPath, str, str], TagPath] = {}
        self._open = [("html", self.page.paths[0], False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1][2]:
                self.end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self._in_link = "href" in attributes
        # Ignore heading ids: they mirror the heading text, which may contain boilerplate keywords.
        label_attrs = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        labels = " ".join(
            attributes[name] for name in label_attrs if name in attributes
        )
        labels = labels and _WORD_BOUNDARY.sub("-", labels).lower()
        skip_content = (
            tag in SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1][0]
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif not skip_content and not self._open[-1][2]:
            return
        _, path, parent_skipped = self._open[-1]
        if tag in BLOCK_TAGS:
            path = self._step(path, tag, labels)
        self._open.append((tag, path, parent_skipped or skip_content))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._linked += len(data.strip()) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1][1]
            if 2 * self._linked > len(text):
                path = self._step(path, "a", "")
            self.page.blocks.append((path, text))
        self._pieces, self._linked = [], 0

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        self._in_link = self._in_link and tag not in BLOCK_TAGS
        return tag

    def _step(self, parent: TagPath, tag: str, labels: str) -> TagPath:
        if (parent, tag, labels) not in self._known:
            boilerplate_markers = {
                *BOILERPLATE_PATTERN.findall(labels),
                *BOILERPLATE_TAGS & {tag},
            }
            if parent.in_article:
                boilerplate_markers.discard("header")
            path = TagPath(
                tag,
                parent,
                bool(boilerplate_markers),
                parent.in_article or tag == "article",
            )
            self._known[parent, tag, labels] = path
            self.page.paths.append(path)
        return self._known[parent, tag, labels]
