"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element gives a line. Furniture (menus, page headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments) gives none.
The text lengths of ``WINDOW`` neighbouring lines are summed: the main text starts where this
sum first surges and ends where it dives to nothing, and all lines between are kept in full,
however short. Links and labels, as menus and footers without a telling name have them, add
nothing to the sums. Headings and marked articles are a surge at any length, and sentences that
lead up to a surge without furniture between belong to the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from flowscope.llm.arrays import map_batches, schema_with

WINDOW = 3
#: Characters in a window that count as a surge.
SURGE = 80
#: A line of at most this many words that doesn't end like a sentence is a label.
LABEL_WORDS = 3

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = (
    r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice\w*|popup|modal|newsletter|subscribe|sidebar|"
    r"aside|menu|nav|navbar|navigation|breadcrumbs?|comments?|disqus|replies|share|sharing|social|related|footer|masthead|contentinfo|search)")
#: Words that say where a piece of furniture stands or how it looks, as in related-posts or google-ad-slot.
_SHAPE = (
    r"(?:area|articles?|bar|block|box|buttons?|container|content|form|google|icons?|inline|inner|item|links?|list|main|media|page|posts?|section|signup|"
    r"site|slot|stories|thread|top|unit|widget|wrapper)")
#: A furniture word somewhere in the names; has-sidebar and the like speak of the page around it.
_NAME_PART = re.compile(rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-]){_WORD}(?:$|[\s_-])", re.I)
#: A name with nothing else in it.
_WHOLE_NAME = re.compile(rf"(?:{_SHAPE}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_SHAPE}))*", re.I)
_COMMENTS = re.compile(r"comments?|disqus(?:_thread)?", re.I)
#: Elements whose content is code, not text.
_RAW = {"script", "style", "textarea", "title", "xmp", "noscript", "iframe", "noembed", "noframes"}
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "head", "template", "svg", "math", "button", "select", "dialog", "object", "canvas", "audio", "video"}
_BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul"} | _FURNITURE
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}
_IN_HEAD = {"head", "base", "basefont", "bgsound", "link", "meta", "template"}
#: Where a part of a table goes; its start tag ends all that is open inside of that.
_TABLE_PARTS = {tag: {"table", "template"} for tag in ("caption", "colgroup", "thead", "tbody", "tfoot")}
_TABLE_PARTS["tr"] = {"thead", "tbody", "tfoot"} | _TABLE_PARTS["tbody"]
_TABLE_PARTS["td"] = _TABLE_PARTS["th"] = {"tr"} | _TABLE_PARTS["tr"]
#: Elements whose inside can't end anything outside.
_WALLS = {"applet", "caption", "html", "marquee", "object", "table", "td", "template", "th"}
_ENDS_P = _BLOCKS - {"body", "button", "canvas", "audio", "video", "caption", "head", "html", "legend", "math", "object", "select", "svg", "template"} - set(_TABLE_PARTS)
_ITEMS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_ITEM_WALLS, _P_WALLS, _LI_WALLS = _BLOCKS - {"address", "div", "p"}, _WALLS | {"button"}, _WALLS | {"ul", "ol"}


class _Open:
    """Elements open at one place of a page, outermost first; many end without an end tag."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.roles: list[str] = []
        self.count: defaultdict[str, int] = defaultdict(int)
        self.furniture = self.articles = self.links = 0

    def push(self, tag: str, role: str = "") -> None:
        self.tags.append(tag)
        self.roles.append(role)
        self._add(tag, role, 1)

    def _add(self, tag: str, role: str, n: int) -> None:
        self.count[tag] += n
        self.furniture += n * (role == "furniture")
        self.articles += n * (role == "article")
        self.links += n * (role == "link")

    def _remove(self, start: int, end: int | None = None) -> None:
        for tag, role in zip(self.tags[start:end], self.roles[start:end], strict=True):
            self._add(tag, role, -1)
        del self.tags[start:end], self.roles[start:end]

    def _find(self, tags: set[str], walls: set[str] = frozenset()) -> int | None:
        """Place of the innermost element of these tags that no wall hides."""
        for tag in tags:
            if self.count[tag]:
                break
        else:
            return None
        for i in range(len(self.tags) - 1, -1, -1):
            if self.tags[i] in tags:
                return i
            if self.tags[i] in walls:
                break
        return None

    def _end(self, tags: set[str], walls: set[str]) -> None:
        if (at := self._find(tags, walls)) is not None:
            self._remove(at)

    def before(self, tag: str) -> None:
        """End what can't contain a new element of this tag."""
        if self.count["head"] and tag not in _IN_HEAD:
            self._end({"head"}, {"template"})
        if tag in _TABLE_PARTS:
            if self.count["table"] and (at := self._find(_TABLE_PARTS[tag])) is not None:
                self._remove(at + 1)
        elif tag == "a":
            self.close(tag)
        elif tag == "button":
            self._end({"button"}, _WALLS)
        elif tag in _ENDS_P:
            self._end({"svg", "math"}, {"foreignobject", "desc", "annotation-xml"})
            if tag in _ITEMS:
                self._end(_ITEMS[tag], _ITEM_WALLS)
            self._end({"p"}, _P_WALLS)
            if tag in _HEADINGS and self.tags and self.tags[-1] in _HEADINGS:
                self._remove(-1)

    def close(self, tag: str) -> None:
        """Apply an end tag; one without an open element does nothing."""
        if tag in _FORMATTING or tag == "form":  # blocks inside stay open
            if (at := self._find({tag}, _WALLS if tag != "form" else set())) is not None:
                self._remove(at, at + 1)
        elif tag in _TABLE_PARTS or tag == "table":
            self._end({tag}, {"table", "template"})
        elif tag in _BLOCKS:
            self._end(_HEADINGS if tag in _HEADINGS else {tag}, _LI_WALLS if tag == "li" else _WALLS)
        else:
            self._end({tag}, _BLOCKS)


def _named_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether class, role or id call an element furniture.

    Inside an article only whole names count. The ids of sections and text elements are mostly
    made from their headings, so there they tell little.
    """
    for attribute, *values in _NAMES.findall(attributes):
        names = "".join(values)
        if attribute.lower() == "id" and tag not in ("div", "ul", "ol", "table"):
            if tag == "section" and (_COMMENTS if in_article else _WHOLE_NAME).fullmatch(names.strip()):
                return True
        elif any(map(_WHOLE_NAME.fullmatch, names.split())) if in_article else _NAME_PART.search(names):
            return True
    return False


def _role(tag: str, attributes: str, in_article: bool) -> str:
    """furniture, article (headings too, as they mark text likewise), link, or nothing for any other element."""
    if tag in ("article", "main"):
        comment = tag == "article" and any(re.search(r"\bcomment", "".join(values), re.I) for _, *values in _NAMES.findall(attributes))
        return "furniture" if comment else "article"
    if tag in _FURNITURE or tag == "header" and not in_article:
        return "furniture"
    if attributes and tag not in ("html", "body") and _named_furniture(tag, attributes, in_article):
        return "furniture"
    if tag == "a" and re.search(r"\bhref\b", attributes, re.I):
        return "link"
    return "article" if tag in _HEADINGS else ""


_SENTENCE_END = re.compile(r"""[.!?:;…。！？]["'”’»)\]]*$""")
_COPYRIGHT = re.compile(r"©|\(c\)|copyright\b", re.I)


class _Line(NamedTuple):
    """A line of text, where it stands and how many pieces of furniture came before it."""
    text: str
    heading: bool
    article: bool
    passed: int
    unlinked: bool

    @property
    def weight(self) -> int:
        """What the line adds to the sums."""
        label = len(self.text.split()) <= LABEL_WORDS and not _SENTENCE_END.search(self.text)
        return 0 if label or self.surely_furniture else len(self.text)

    @property
    def surely_furniture(self) -> bool:
        return not self.unlinked or _COPYRIGHT.match(self.text) is not None


def _lines(html: str) -> list[_Line]:
    """All lines of a page that are not in furniture."""
    lines: list[_Line] = []
    parts: list[str] = []
    inside, at, passed, unlinked = _Open(), 0, 0, False

    def end_line() -> None:
        nonlocal unlinked
        if not parts:
            return
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            article = inside.count["article"] + inside.count["main"] > 0
            lines.append(_Line(text, inside.articles > 0 and not article, article, passed, unlinked))
        unlinked = False

    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at:token.start()] if token else html[at:]
        if inside.tags and inside.tags[-1] == "head" and text.strip():
            inside.close("head")
        if not inside.furniture:
            parts.append(text)
            # Signs between links, as in "Home | News", are no text of their own.
            unlinked = unlinked or not inside.links and any(map(str.isalnum, unescape(text)))
        if not token:
            break
        at = token.end()
        if token[1] and not inside.furniture:
            parts.append(token[1])
        if not token[3]:
            continue
        closing, tag = token[2], token[3].lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _BLOCKS:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if closing:
            inside.close(tag)
            continue
        inside.before(tag)
        if tag in _EMPTY or tag in ("svg", "math") and token[4].endswith("/") or tag == "form" and inside.count["form"]:
            continue
        role = "" if inside.furniture else _role(tag, token[4], inside.articles > 0)
        if role == "furniture":
            end_line()
            passed += 1
        inside.push(tag, role)
    end_line()
    return lines


def _surge(lines: list[_Line]) -> int:
    """Where the main text starts."""
    marked = next((i for i, line in enumerate(lines) if line.heading or line.article), len(lines))
    weight = [line.weight for line in lines[:marked]]
    start = next((i for i in range(marked) if weight[i] and sum(weight[i:i + WINDOW]) >= SURGE), marked if marked < len(lines) else 0)
    at_mark = start == marked
    while start and lines[start - 1].passed == lines[start].passed and lines[start - 1].weight:
        start -= 1
    # One label above unmarked text is its headline; several are a menu.
    if at_mark or not start or lines[start - 1].surely_furniture:
        return start
    menu = start > 1 and lines[start - 2].passed == lines[start - 1].passed
    return start if menu else start - 1


def _dive(lines: list[_Line], start: int) -> int:
    """Where the main text ends: behind the last line from which the sums are above zero."""
    end = len(lines)
    while end > start and not (lines[end - 1].weight or lines[end - 1].heading or lines[end - 1].article):
        end -= 1
    rest = lines[end:]
    if end == start or len(rest) == 1 and not rest[0].surely_furniture:  # all that the page says, or a short last paragraph
        return len(lines)
    if rest and not rest[0].unlinked and end > start + 1 and lines[end - 1].heading:  # title of a list of links
        end -= 1
    return end


def main_text(html: str | None) -> str:
    """The page's main text, blocks joined by an empty line; empty for null and for pages without any."""
    if not html:
        return ""
    lines = _lines(html)
    if not lines:
        return ""
    start = _surge(lines)
    return "\n\n".join(line.text for line in lines[start:_dive(lines, start)])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add text and n_chars (code points) to every page; columns of these names are replaced."""
    kept = pages.drop("text", "n_chars")
    html_at = kept.columns.index(html_col)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [main_text(h) for h in batch.column(html_at).to_pylist()]
        new = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "text", "n_chars"])
    return map_batches(kept, run, schema_with(kept, "text string, n_chars long"))
