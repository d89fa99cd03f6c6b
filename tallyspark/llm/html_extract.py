"""Main text of web pages, by wrappers inferred for each host.

A wrapper is a regular expression without alternatives that all pages of a host match: elements in order, groups
that repeat, groups that may be missing, and texts, each either the same on every page or a slot. It starts as one
page and is aligned with the next, over and over: a text that differs becomes a slot, neighbours alike become a
repeated group, and what one side lacks becomes optional. Tasks infer wrappers of their own pages, and those are
aligned in rounds until one per host is left, so all pages count and none of the hosts gathers in one task.

An article or main element gives all its text, unchanging lines and lists of links too. On pages without one, lists of
links are the host's, not the page's, and so is a text that two different pages or more have and that never changes.
Pages that share most of their texts rarely count as different.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize

FAN_IN = 64      # wrappers of one host aligned per round and task
GROUP = 4        # elements in a repeated group at most
TEMPLATE = 2     # different pages that show that a text outside articles never changes
DEPTH = 200      # elements inside one another that are told apart; those further in only break the text into blocks

#: Elements whose content is no text of the page.
RAW = "script style noscript template textarea iframe object title annotation annotation-xml"
#: Elements that break the text into blocks; all others are part of the text around them.
BLOCKS = frozenset("""html head body main article section div nav header footer aside form fieldset address blockquote
    dialog figure figcaption details summary p pre h1 h2 h3 h4 h5 h6 hr ul ol li dl dt dd menu table caption thead tbody tfoot
    tr td th button select option label legend""".split())
#: Blocks that end an open block of the same kind when they start, and what shields an outer one.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
SHIELDS = frozenset("ul ol dl table article section div body main form nav aside select blockquote".split())
#: Elements, and words that whole names in class, id or role consist of, that mark what is no part of the article.
ASIDE_TAGS = frozenset("head nav footer aside form dialog menu button select label".split())
AROUND_TAGS = frozenset("form dialog menu".split())  # those of them that may stand around an article
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer form gdpr hidden login menu modal nav navbar navigation newsletter notice notices notification pager
    pagination popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
#: The same outside the article only: an article may have a header of its own.
SITE_WORDS = frozenset(("header", "masthead"))

_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{'|'.join(RAW.split())})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
    r"(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)|\s(hidden)\b", re.IGNORECASE)


@dataclass
class Part:
    """A part of a page or wrapper: an element, a text (``name`` is ``#``) or a repeated group of several parts."""

    name: str
    parts: list[Part] = field(default_factory=list)
    text: str | None = None   # None in a wrapper: a slot
    linked: bool = False      # a text that is all links
    many: bool = False
    maybe: bool = False
    seen: set[int] = field(default_factory=set)  # checksums of pages with this text, up to about TEMPLATE

    @property
    def pages(self) -> int:
        return len(self.seen)


@lru_cache(maxsize=4096)
def _symbol(tag: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role names, of names that consist of telling words only."""
    names = [name for value, hidden in _NAMED.findall(attributes) for name in (value or hidden).lower().strip("\"'").split()]
    words = [{word for word in re.split("[^a-z]+", name) if word} for name in names]
    return " ".join([tag, *sorted(set().union(*(found for found in words if found <= ASIDE_WORDS | SITE_WORDS)))])


def _telling(name: str) -> bool:
    """Whether an element's name says that it is the article or none of it."""
    tag, *words = name.split(" ")
    return tag in ASIDE_TAGS or tag in ("article", "main") or not ASIDE_WORDS.isdisjoint(words)


def parse(page: str) -> list[Part]:
    """The blocks of a page as a tree, lenient about missing end tags, with white space in texts collapsed."""
    root = Part("")
    open_parts, tags = [root], [""]
    texts, links, plain = [], 0, False
    seen: set[int] = set()  # shared by all texts of the page

    def flush() -> None:
        nonlocal plain
        if texts and (text := " ".join(html.unescape("".join(texts)).split())):
            part = Part("#", text=text, linked=not plain, seen=seen)
            if len(open_parts) > DEPTH:
                open_parts[DEPTH - 1].parts.append(Part(open_parts[-1].name, [part]))
            else:
                open_parts[-1].parts.append(part)
        texts.clear()
        plain = False

    for token in _TOKENS.finditer(page):
        if text := token["text"]:
            texts.append(text)
            plain = plain or not links and not text.isspace()
        elif tag := (token["tag"] or "").lower():
            if tag not in BLOCKS:
                if tag == "a":
                    links = 0 if token["end"] else 1
                elif tag in ("br", "img"):
                    texts.append(" ")
                continue
            flush()
            if token["end"]:
                if tag in tags:
                    at = len(tags) - 1 - tags[::-1].index(tag)
                    del open_parts[at:], tags[at:]
                continue
            closes = CLOSES.get(tag, ())
            for i in range(len(tags) - 1, 0, -1):
                if tags[i] in closes or tags[i] == "p" and tag not in ("button", "label", "select"):
                    del open_parts[i:], tags[i:]
                elif tags[i] in SHIELDS:
                    break
            part = Part(_symbol(tag, token["attributes"] or ""))
            if len(open_parts) < DEPTH:
                open_parts[-1].parts.append(part)
            elif not _telling(part.name):
                part = Part(open_parts[-1].name)  # judged by the element around it
            if tag != "hr":
                open_parts.append(part)
                tags.append(tag)
    flush()
    # One text chosen by checksum stands for the page: near copies mostly have the same.
    seen.add(min((zlib.crc32(part.text.encode(errors="replace")) for part in _article(root.parts, []) if not part.linked), default=0))
    return root.parts


def _join(a: Part, b: Part) -> Part:
    text = a.text if a.text == b.text else None
    seen = set() if text is None else a.seen if a.pages >= TEMPLATE else a.seen | b.seen
    return Part(a.name, align(a.parts, b.parts), text, a.linked and b.linked, a.many or b.many, a.maybe or b.maybe, seen)


def fold(parts: list[Part]) -> list[Part]:
    """Neighbouring parts that repeat as one repeated part or group."""
    for part in parts:
        if len(part.parts) > 1 or part.parts and part.parts[0].parts:
            part.parts = fold(part.parts)
    names = [part.name for part in parts]
    for width in range(1, GROUP + 1):
        i = 0
        while i + 2 * width <= len(parts):
            own, end = names[i:i + width], i + width
            if names[end:end + width] != own:
                i += 1
                continue
            unit = parts[i:end]
            while names[end:end + width] == own:
                unit = [_join(a, b) for a, b in zip(unit, parts[end:end + width], strict=True)]
                end += width
            group = replace(unit[0], many=True) if width == 1 else Part(f"({' '.join(own)})", unit, many=True)
            parts[i:end], names[i:end] = [group], [group.name]
            i += 1
    return parts


def _grouped(parts: list[Part], like: list[Part]) -> list[Part]:
    """``parts`` with single runs put into the groups that repeat in ``like``."""
    for group in like:
        names = [part.name for part in group.parts]
        if group.name[:1] == "(" and all(part.name != group.name for part in parts):
            for i in range(len(parts) - len(names) + 1):
                if [part.name for part in parts[i:i + len(names)]] == names:
                    parts = [*parts[:i], Part(group.name, parts[i:i + len(names)]), *parts[i + len(names):]]
                    break
    return parts


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """The parts that match both: common ones joined in order, the others optional."""
    a, b = _grouped(a, b), _grouped(b, a)
    if [x.name for x in a] == [x.name for x in b]:
        return [_join(x, y) for x, y in zip(a, b, strict=True)]
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if a[i].name == b[j].name else max(common[i + 1][j], common[i][j + 1])
    found, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].name == b[j].name:
            found.append(_join(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and common[i + 1][j] >= common[i][j + 1]:
            found.append(replace(a[i], maybe=True))
            i += 1
        else:
            found.append(replace(b[j], maybe=True))
            j += 1
    return fold(found) if any(x.name == y.name for x, y in zip(found, found[1:])) else found


def _dump(parts: list[Part]) -> list:
    return [[p.name, _dump(p.parts), p.text, p.linked, p.many, p.maybe, [*p.seen]] for p in parts]


def _load(parts: list) -> list[Part]:
    return [Part(name, _load(inner), *rest, set(seen)) for name, inner, *rest, seen in parts]


def _contains(parts: list[Part], tags: tuple[str, ...]) -> bool:
    return any(part.name.split(" ")[0] in tags or _contains(part.parts, tags) for part in parts)


def _size(parts: list[Part], counts: bool) -> int:
    """Characters of text outside links, of articles only unless ``counts``."""
    return sum(_size(part.parts, counts or part.name.split(" ")[0] in ("article", "main")) if part.name != "#"
               else len(part.text) if counts and not part.linked else 0 for part in parts)


def _aside(part: Part, inside: bool, only: bool, size: int) -> bool:
    """Whether an element is a menu, advert or the like, judged by its name; never if the article is in it.

    An element with all of the article's ``size`` holds it. On a page without an article element half the page's text
    is enough, except for elements that never stand around one.
    """
    tag, *words = part.name.split(" ")
    marked = tag in ASIDE_TAGS or ASIDE_WORDS & {*words} or not inside and (tag == "header" or SITE_WORDS & {*words})
    if not marked or tag in ("html", "body"):
        return False
    never = tag in ASIDE_TAGS - AROUND_TAGS
    if not inside and size and _size([part], not only) >= (size if only or never else size / 2):
        return False
    return never or not _contains(part.parts, ("article", "main"))


def _texts(parts: list[Part], wrapper: list[Part], inside: bool, only: bool, size: int) -> Iterator[Part]:
    """Texts of the article in page order. ``only``: nothing outside an article or main element counts."""
    flat = [inner for part in wrapper for inner in (
        [replace(x, many=True) for x in part.parts] if part.name[:1] == "(" else [part])]
    at = 0
    for part in parts:
        # The wrapper's part of that name that comes next, or in a repeated group comes again.
        at = next((i for i in [*range(at, len(flat)), *range(at)] if flat[i].name == part.name), at)
        own = flat[at] if at < len(flat) and flat[at].name == part.name else None
        if part.name == "#":
            if inside or not only and not (own and own.text == part.text and own.pages >= TEMPLATE):
                yield part
        elif not _aside(part, inside, only, size) and (
                inside or not (own and own.many and part.parts and _links(own.parts))):
            yield from _texts(part.parts, own.parts if own else [], inside or part.name.split(" ")[0] in ("article", "main"),
                              only, size)


def _links(parts: list[Part]) -> bool:
    """Whether all texts of a repeated part are links, on every page."""
    return bool(parts) and all(part.linked if part.name == "#" else _links(part.parts) for part in parts)


def _article(parts: list[Part], wrapper: list[Part]) -> Iterator[Part]:
    """The texts of a page's article, or of the whole page if no element is marked as such."""
    only = _contains(parts, ("article", "main"))
    return _texts(parts, wrapper, False, only, _size(parts, not only))


def extract(page: str, wrapper: list[Part]) -> str:
    """The page's main text, one line per block."""
    return "\n".join(part.text for part in _article(parse(page), wrapper))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and its ``wrapper`` as JSON, from all pages (``host``, ``html``)."""
    schema = "host string, run long, wrapper string"

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[Part]] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                parts = fold(parse(page or ""))
                found[host] = align(found[host], parts) if host in found else parts
        run = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([run] * len(found), pa.int64()),
                                          pa.array([json.dumps(_dump(x)) for x in found.values()], pa.string())],
                                         ["host", "run", "wrapper"])

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first, *others = (_load(json.loads(wrapper)) for wrapper in group.sort_values("run")["wrapper"])
        for other in others:
            first = align(first, other)
        return pd.DataFrame({"host": [key[0]], "run": [key[1]], "wrapper": [json.dumps(_dump(first))]})

    wrappers = materialize(pages.select("host", "html").mapInArrow(infer, schema))
    width = (wrappers.agg(F.max("run")).first()[0] or 0) + 1
    while width > 1:
        wrappers = wrappers.groupBy("host", F.floor(F.col("run") / FAN_IN).alias("next")).applyInPandas(meet, schema)
        width = -(-width // FAN_IN)
    return wrappers.select("host", "wrapper")


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    ``pages`` has ``page_id``, ``url`` and ``html``. NULL and empty pages have an empty text. Pages without a host in their
    URL share one wrapper. Repeated rows are returned each; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    wrappers = materialize(host_wrappers(pages))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded: dict[str, list[Part]] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
                if wrapper not in loaded:
                    loaded = {wrapper: _load(json.loads(wrapper))} if len(loaded) >= 256 else {
                        **loaded, wrapper: _load(json.loads(wrapper))}
                texts.append(extract(page or "", loaded[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.join(wrappers, "host").select("page_id", "url", "html", "wrapper").mapInArrow(take, schema)
