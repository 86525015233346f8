"""Main text of web pages, found by a vote on where each host keeps its articles.

1. Every page names the smallest container that holds nearly all of its running text by its
   generalised path: tags with their first class, digits removed (``body/div.post``).
2. Spark adds up the votes per host; the path with the most text behind it wins.
3. Every page is read again and gives the text under its host's winning path. A page that has most
   of its running text elsewhere gives the text under its own best container.

Menus, adverts and other page furniture are left out in both passes. Names of classes and forms
only suggest furniture: where such elements hold most of the running text, they are layout. A name
counts only if all of its words speak of furniture or layout, and never that of a heading or paragraph.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.operators.joins import checked_broadcast
from charseq.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<!\[CDATA\[(?P<cdata>.*?)\]\]>"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+|[^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr nobr br img "
    "math semantics mi mn mo ms mtext mspace mrow msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle "
    "mpadded mphantom menclose mmultiscripts mtable mtr mtd".split())
"""Elements that don't begin a block of text."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

RAW = frozenset("script style textarea title noscript iframe template svg object select xmp noembed annotation annotation-xml".split())
"""Elements whose whole content is not text of the page."""

FURNITURE = frozenset("head nav footer aside button dialog menu fieldset".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar".split())
FURNITURE_WORD = re.compile(
    r"(?:ad|ads|adv|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|sidebar|side|widgets?|"
    r"comments?|disqus|replies|respond|breadcrumbs?|pagination|pager|menu|nav|navbar|navigation|toolbar|footer|"
    r"copyright|masthead|skip|header)\d*$")
"""Words in names of menus, sidebars, adverts, notices and reader comments."""
LAYOUT_WORD = re.compile(
    r"(?:\d*|area|articles?|bar|block|body|bottom|box|btns?|buttons?|col|column|container|content|desktop|fixed|float|form|grid|"
    r"group|icons?|inner|items?|label|layout|left|links?|lists?|main|mobile|module|outer|page|panel|posts?|primary|rail|right|row|"
    r"secondary|section|site|slot|small|stories|story|sticky|text|thread|title|top|tray|unit|wide|wrap|wrapper|zone)\d*$")
"""Words that go with them."""
COMMENTS_CLASS = re.compile(r"(?:.*[-_])?(?:comments?|disqus|replies|respond)(?:[-_]|$)")
"""Those of reader comments, which may well be longer than the article."""

_CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li ul ol dd dt dl td th tr tbody thead table figure figcaption".split())
"""Elements that are parts of a text rather than its container."""

MAX_DEPTH = 200
"""Elements nested deeper count as siblings, so that tags that are never closed don't slow a page down."""

NEARLY_ALL = 0.95
"""The share of a page's running text that its container holds at least."""

MOST = 0.5
"""The share that the container of its host must hold of a page to be used for it."""


class _Element:
    __slots__ = ("tag", "path", "hidden", "suspect", "inside", "parent", "depth")

    def __init__(self, tag: str, path: str, hidden: bool, suspect: frozenset[str], inside: bool, parent: _Element | None):
        self.tag, self.path, self.hidden, self.inside, self.parent = tag, path, hidden, inside, parent
        self.depth = parent.depth + 1 if parent else 0
        self.suspect = suspect  # names that suggest furniture, of this element and those around it


def _is_furniture(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """``inside``: within an article, whose own header holds its title."""
    if tag in FURNITURE or (tag == "header" and not inside) or "hidden" in attributes:
        return True
    if attributes.get("role", "").lower() in FURNITURE_ROLES or attributes.get("aria-hidden", "").lower() == "true":
        return True
    return bool(re.search(r"display\s*:\s*none", attributes.get("style", "").lower()))


def _names_furniture(name: str) -> bool:
    words = re.split(r"[-_]+", name)
    found = [bool(FURNITURE_WORD.match(w)) for w in words]
    if words[-1].startswith("header") and sum(found) == 1:  # other headers than the page's may hold a title
        return words[0] in ("header", "site", "page", "main", "top") and len(words) <= 2
    return any(found) and all(f or LAYOUT_WORD.match(w) for f, w in zip(found, words))


def _suspect_name(tag: str, attributes: dict[str, str]) -> str | None:
    """The name, without digits, that suggests that an element is furniture."""
    if tag in ("html", "body", "main", "article", "p", "h1", "h2", "h3", "h4", "h5", "h6"):
        return None
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split()
    found = next((x for x in names if _names_furniture(x)), None)
    return re.sub(r"\d+", "", found) if found else "<form>" if tag == "form" else None


def text_blocks(page: str) -> list[tuple[_Element, str, int]]:
    """Blocks of text in page order: innermost element, text with its markup references, and how
    many of its characters are in links. Blocks in page furniture are left out.

    Elements with a name of furniture, and forms, are kept if all of that name together hold most of
    the running text: of that in articles, if the page marks any. Reader comments don't count for
    this, and are only kept if they hold a main heading.
    """
    blocks = list(_all_blocks(page))
    if not any(e.suspect for e, _, _ in blocks):
        return blocks
    headed = {x for e, text, _ in blocks if e.tag == "h1" and text.strip() for x in e.suspect}
    comments = {x for e, _, _ in blocks for x in e.suspect if COMMENTS_CLASS.match(x)} - headed
    blocks = [b for b in blocks if not b[0].suspect & comments]
    running = [(e, max(0, len(text.strip()) - 2 * linked)) for e, text, linked in blocks]
    running = [(e, n) for e, n in running if e.inside and n] or running
    held: dict[str, int] = {}
    for e, n in running:
        for name in e.suspect:
            held[name] = held.get(name, 0) + n
    total = sum(n for _, n in running)
    layout = {name for name, n in held.items() if 2 * n > total}
    return [b for b in blocks if b[0].suspect <= layout]


def _all_blocks(page: str) -> Iterator[tuple[_Element, str, int]]:
    """As :func:`text_blocks`, with those that only a name or a form makes suspect."""
    top = _Element("", "", False, frozenset(), False, None)
    now, parts, linked, in_link, at = top, [], 0, False, 0
    size, ends_of = len(page), {}
    while at < size:
        token = _TOKEN.search(page, at)
        start = token.start() if token else size
        if start > at and not now.hidden:
            parts.append(page[at:start])
            linked += (start - at) * in_link
        if not token:
            break
        at = token.end()
        if token["cdata"] and not now.hidden:
            parts.append(html.escape(token["cdata"]))
        if not token["tag"]:
            continue
        tag, ends = token["tag"].lower(), bool(token["end"])
        if tag in RAW and not ends:
            if not token["attributes"].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else size
            continue
        if tag in INLINE:
            attributes = token["attributes"]
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not ends
            if ends or not attributes.strip() or tag in VOID:
                continue
            found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
            if not _is_furniture(tag, found, now.inside) and not _suspect_name(tag, found):
                continue
            if tag not in ends_of:
                ends_of[tag] = _ends(page, tag)
            at = ends_of[tag].get(at, at)  # hidden or advertising text within a line
            continue
        if parts:
            yield now, "".join(parts), linked
            parts, linked = [], 0
        if ends:
            e = now
            while e is not top and e.tag != tag:
                e = e.parent
            if e is not top:
                now = e.parent
            continue
        closes = {"p"} if tag in _CLOSES_P else _CLOSES.get(tag, set())
        e, scope = now, _SCOPE.get(tag, _CLOSES_P - {"p"})
        while e is not top and closes and (e.tag in closes or e.tag not in scope):
            if e.tag in closes:
                now = e.parent
            e = e.parent
        if tag in VOID:
            continue
        found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(token["attributes"])}
        name = re.sub(r"\d+", "", next(iter(found.get("class", "").lower().split()), ""))
        while now.depth >= MAX_DEPTH:
            now = now.parent
        inside = now.inside or tag in ("article", "main")
        suspect = _suspect_name(tag, found)
        now = _Element(tag, f"{now.path}/{tag}{'.' if name else ''}{name}",
                       now.hidden or _is_furniture(tag, found, now.inside),
                       now.suspect | {suspect} if suspect else now.suspect, inside, now)
    if parts:
        yield now, "".join(parts), linked


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where each element ``tag`` of ``page`` ends, by the place behind its first tag. Unclosed ones are left out."""
    ends, is_open = {}, []
    for m in re.finditer(rf"<(/?){re.escape(tag)}\b[^>]*>", page, re.I):
        if not m[1]:
            is_open.append(m.end())
        elif is_open:
            ends[is_open.pop()] = m.end()
    return ends


def best_container(page: str) -> tuple[str, int]:
    """Path and score of the smallest container that holds nearly all of the running text of ``page``.

    A block counts for all elements around its paragraph. The container grows to the nearest
    element that also holds a main heading, since titles often stand beside the body of a text.
    """
    scores: dict[_Element, int] = {}
    headings = []
    for element, text, linked in text_blocks(page):
        if not text.strip():
            continue
        if element.tag == "h1":
            headings.append(element)
        holder = element
        while holder.parent is not None and holder.tag in _PARTS:
            holder = holder.parent
        scores[holder] = scores.get(holder, 0) + max(0, len(text.strip()) - 2 * linked)
    if not scores:
        return "", 0
    total = sum(scores.values())
    inner: dict[_Element, list[_Element]] = {}
    seen, top = set(), None
    for e in scores:
        while e not in seen:
            seen.add(e)
            if e.parent is None:
                top = e
                break
            inner.setdefault(e.parent, []).append(e)
            e = e.parent
    # Elements come behind those around them, so that the sums of inner ones are ready first.
    order = [top]
    for e in order:
        order += inner.get(e, [])
    sums = dict.fromkeys(order, 0) | scores
    for e in reversed(order[1:]):
        sums[e.parent] += sums[e]
    best = top
    while total and (step := next((e for e in inner.get(best, []) if sums[e] >= NEARLY_ALL * total), None)):
        best = step
    above, e = [], best
    while e is not None:
        above.append(e)
        e = e.parent
    for heading in headings:
        e = heading
        while e not in above:
            e = e.parent
        best = above[max(above.index(e), above.index(best))]
    return best.path, max(total, 1)


def container_text(page: str, path: str) -> tuple[str, float]:
    """The blocks under ``path``, white space joined, with a blank line between them, and their share of
    the page's running text."""
    blocks, below, held, total = [], path + "/", 0, 0
    for element, text, linked in text_blocks(page):
        running = max(0, len(text.strip()) - 2 * linked)
        total += running
        if element.path == path or element.path.startswith(below):
            held += running
            block = " ".join(html.unescape(text).split())
            if block:
                blocks.append(block)
    return "\n\n".join(blocks), held / total if total else float(bool(blocks))


def page_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col``, ``text`` and the ``path`` it was taken from.

    Blocks stand in page order with a blank line between them. White space inside a block
    becomes one space, and character references are decoded.

    Null, empty and text-free pages give an empty text and an empty path. Pages without a host
    in their url have no say and use their own best container. Repeated rows are kept, and
    each counts as a vote. Other columns aren't read. An empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(host, F.lit("")).alias("host"), F.col(html_col).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_container(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.int64())],
                ["host", "path", "score"])

    votes = rows.where("host <> '' and html is not null").select("host", "html").mapInArrow(
        vote, "host string, path string, score long").where("score > 0")
    winners = materialize(votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
                          .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")), "host_paths")

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "url")}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, paths = [], []
            for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                text, share = container_text(page, path) if page and path else ("", 0)
                if page and share < MOST:
                    path = best_container(page)[0]
                    text, _ = container_text(page, path)
                texts.append(text)
                paths.append(path if text else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(paths, pa.string())],
                ["id", "url", "text", "path"])

    # Pages stay where they are as long as the list of hosts is small enough to send around.
    found = rows.join(checked_broadcast(winners), "host", "left").select("id", "url", "html", "path").mapInArrow(
        extract, f"id {kinds['id']}, url {kinds['url']}, text string, path string")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
