"""Lenient HTML parser that builds a tree of block elements and text runs."""

import re
from html import unescape

import xxhash

# Elements that start a new text block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Void elements have no end tag. The content of skipped elements is never rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = """
audio canvas iframe noscript object script select style svg template textarea title video
"""
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _SKIPPED_TAGS.split()
}

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Matches a comment, declaration or tag. Each may be unterminated, which keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)


class Element:
    """A block element.

    ``parent`` is an index into ``Page.elements``; ``digest`` hashes the subtree's tags and text.
    """

    __slots__ = ("tag", "attributes", "parent", "content", "digest")

    def __init__(self, tag: str, attributes: str, parent: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[str] = []
        self.digest: int | None = None


class TextRun:
    """The text between two block boundaries, with the number of characters inside links."""

    __slots__ = ("text", "element", "link_chars")

    def __init__(self, text: str, element: int, link_chars: int):
        self.text = text
        self.element = element
        self.link_chars = link_chars


class Page:
    """A parsed HTML page.

    ``elements`` lists parents before children, root first; ``runs`` is in document order.
    """

    def __init__(self, html: str):
        self.elements = [Element("html", "", 0)]
        self.runs: list[TextRun] = []
        self._open = [0]
        self._n_open = dict.fromkeys(BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in _SKIPPED_TAG_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
        self._add_text(html[position:])
        self._end_run()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(unescape(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag in BLOCK_TAGS:
            self._end_run()
            while self.elements[self._open[-1]].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close()
            if tag not in _VOID_TAGS:
                self.elements.append(Element(tag, attributes, self._open[-1]))
                self._open.append(len(self.elements) - 1)
                self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            self._end_run()
            while self._close() != tag:
                pass

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.runs.append(TextRun(text, self._open[-1], self._link_chars))
            self.elements[self._open[-1]].content.append(text)
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        """Close the innermost open element, hash any content and return its tag.

        The digest excludes attributes because a menu marks a different entry active on each page.
        """
        element = self.elements[self._open.pop()]
        self._n_open[element.tag] -= 1
        if element.content:
            serialized = "\n".join([element.tag, *element.content])
            element.digest = xxhash.xxh3_64_intdigest(serialized.encode()) - 2**63
            self.elements[element.parent].content.append(f"\t{element.digest}")
        return element.tag
