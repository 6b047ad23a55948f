"""Extracts the main text of web pages with a wrapper inferred for each host.

A wrapper is a tree of the elements that a host's pages share. Pages of one host are
aligned one after the other: siblings with equal text are merged first, those between
them by name and order. An element that some pages lack counts fewer pages, surplus
siblings of one name are merged into one, and text that differs becomes a slot. Tasks
infer wrappers from their own pages, which are then aligned with each other, so a host
of any size is reduced to a few wrappers before they meet.

The wrapper then tells which element holds the host's articles and which text is the
same on most pages. Every page gives its other text from there, and the headings and
paragraphs that stand beside it.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table
from tidemark.llm.url_verdicts import split_url

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table td th tr ul".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("head title nav aside footer form script style noscript template button select option textarea "
                    "iframe svg canvas object menu dialog".split())
#: Words in an element's class, id or role that mark it as no part of the article.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "consent footer header menu modal nav navbar navigation newsletter notice pagination popup promo "
                  "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold the article, whatever their class, id or role says.
HOLDERS = frozenset("html body main article".split())
#: Class names that tell what else the page has, such as ``with-sidebar``.
_ELSEWHERE = re.compile(r"(?<![a-z0-9_-])(?:no|with|without|has)[-_]+[a-z0-9_-]+")
#: Elements of running text: beside text that differs they belong to the article, even if all pages share them.
PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
TEXT = "#"
#: Groups of partial wrappers per host that are aligned before the last step.
SHARDS = 32
#: Pages that must agree before their text counts as the host's own.
LEAST_PAGES = 3


class Page(HTMLParser):
    """A tree of ``[name, children]`` elements with strings as text.

    Names of elements outside the article start with ``!``, and with ``?`` if only a
    word in their class, id or role says so.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root: list = ["", []]
        self.open = [self.root]
        self.articles: list[tuple[str, list]] = []
        self.feed(html)
        self.close()
        mains = [around for name, around in self.articles if name == "main"]
        # the page's only article is no comment or teaser, so what is around it is no sidebar
        for around in mains or ([self.articles[0][1]] if len(self.articles) == 1 else []):
            for element in around:
                element[0] = element[0].lstrip("?")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end("p", stop=BLOCKS - {"p"})
        if tag in ("li", "dd", "dt", "tr", "td", "th", "option"):
            self._end(tag, stop=frozenset(("ul", "ol", "dl", "table", "select")))
        given = dict(attrs)
        named = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()
        words = re.split(r"[^a-z0-9]+", named)
        marked = tag not in HOLDERS and not MARKS.isdisjoint(words) and not MARKS.isdisjoint(
            re.split(r"[^a-z0-9]+", _ELSEWHERE.sub("", named)))
        outside = tag in OUTSIDE
        outside |= tag == "header" and all(e[0].strip("!") != "article" for e in self.open)
        main = tag == "main" or "main" in words or "articlebody" in (given.get("itemprop") or "").lower()
        main &= tag not in ("html", "body", "article")
        element = ["!" + tag if outside else "?" + tag if marked else "main" if main else tag, []]
        if element[0] in ("article", "main"):
            self.articles.append((element[0], [e for e in self.open if e[0][:1] == "?"]))
        self.open[-1][1].append(element)
        if tag not in VOID:
            self.open.append(element)
            element.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, stop=frozenset() if tag in BLOCKS else BLOCKS)

    def _end(self, tag: str, stop: frozenset) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][2] == tag:
                del self.open[at:]
                return
            if self.open[at][2] in stop:
                return

    def handle_data(self, data: str) -> None:
        children = self.open[-1][1]
        if children and isinstance(children[-1], str):
            children[-1] += data
        elif data.strip():
            children.append(data)
        elif children and data:
            children.append(" ")


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(text.split()))


def summarize(root: list) -> list:
    """The wrapper of one page: a tree of ``[name, digest, size, pages, inner]``.

    The digest stands for all text in the element. Elements without blocks inside
    have no inner items. Every element of the page gets its item as last entry.
    """
    top = [root[0], 0, 0, 1, []]
    found, stack = [], [(root, top)]
    while stack:  # no recursion: unclosed elements can nest deeply
        node, item = stack.pop()
        found.append(item)
        node.append(item)
        for child in node[1]:
            if isinstance(child, str):
                text = " ".join(child.split())
                if text:
                    item[4].append([TEXT, xxhash.xxh3_64_intdigest(text), len(text), 1, []])
            elif child[0][:1] != "!":
                inside = [child[0], 0, 0, 1, []]
                item[4].append(inside)
                stack.append((child, inside))
    for item in reversed(found):
        item[2] = sum(i[2] for i in item[4])
        item[1] = xxhash.xxh3_64_intdigest(" ".join(str(i[1]) for i in item[4] if i[2]))
        if not any(i[4] or i[0] in BLOCKS or i[0][:1] == "?" for i in item[4]):
            item[4] = []
    return top


def align(known: list, other: list) -> list:
    """Merge the wrapper ``other`` into ``known``."""
    todo = [(known, other, True)]
    while todo:
        same, item, counts = todo.pop()
        same[1] = same[1] if same[1] == item[1] else None  # a slot
        same[2] += item[2]
        same[3] += item[3] if counts else 0
        if same[4] or item[4]:
            todo += _matches(same[4], item[4], counts)
    return known


def _matches(known: list[list], other: list[list], counts: bool) -> list[tuple[list, list, bool]]:
    """Pairs of siblings to merge, and whether the second one counts as a further page.

    Siblings without a partner are added to ``known``: at most one of a name at a time,
    and none if a slot of that name can take them.
    """
    texts = {item[1]: i for i, item in reversed(list(enumerate(known))) if item[1] is not None and item[2]}
    names: dict[str, list[int]] = {}
    slots: dict[str, list] = {}
    for i, item in enumerate(known):
        if item[1] is None or item[3] < LEAST_PAGES:  # text known as constant only meets its equal
            names.setdefault(item[0], []).append(i)
        if item[1] is None:
            slots[item[0]] = item
    partner: list[int | None] = []
    low = 0
    for item in other:
        i = texts.get(item[1])
        partner.append(i if i is not None and i >= low and known[i][0] == item[0] else None)
        low = low if partner[-1] is None else i + 1
    ends, end = [], len(known)
    for i in reversed(partner):
        end = end if i is None else i
        ends.append(end)
    pairs, new, low = [], [], 0
    for item, i, end in zip(other, partner, reversed(ends)):
        if i is None:
            places = names.get(item[0], [])
            at = bisect_left(places, low)
            i = places[at] if at < len(places) and places[at] < end else None
        if i is not None:
            pairs.append((known[i], item, counts))
            low = i + 1
        elif item[0] in slots:
            pairs.append((slots[item[0]], item, False))
        else:
            slots[item[0]] = item
            new.append((low, item))
    for i, item in reversed(new):
        known.insert(i, item)
    return pairs


def dump(wrapper: list) -> str:
    """The wrapper as flat JSON, however deep it is: each item with its number of inner items."""
    flat, stack = [], [wrapper]
    while stack:
        item = stack.pop()
        flat.append([*item[:4], len(item[4])])
        stack += reversed(item[4])
    return json.dumps(flat, separators=(",", ":"))


def load(text: str) -> list:
    done: list[list] = []
    for *item, inner in reversed(json.loads(text)):
        children = [done.pop() for _ in range(inner)]
        done.append([*item, children])
    return done[0]


def constant_texts(wrapper: list) -> set[int]:
    """Digests of the text that is the same on most of the host's pages."""
    found, stack = set(), list(wrapper[4])
    while stack:
        item = stack.pop()
        if item[1] is not None and item[2] and item[3] >= LEAST_PAGES and 2 * item[3] > wrapper[3]:
            found.add(item[1])
        else:
            stack += item[4]
    return found


def article_path(wrapper: list, marked: bool = False) -> list[str]:
    """Names from the root down to the element that holds the articles.

    An article or main element wins; otherwise it is the innermost element with
    most of the text that is not constant. Elements with a marking word are only
    looked at if ``marked``.
    """
    constant = constant_texts(wrapper)
    items, parents, stack = [], [], [(wrapper, -1)]
    while stack:
        item, parent = stack.pop()
        items.append(item)
        parents.append(parent)
        if item[1] not in constant:
            stack += [(i, len(items) - 1) for i in reversed(item[4]) if marked or i[0][:1] != "?"]
    for name in ("article", "main"):
        at = next((i for i, item in enumerate(items) if item[0] == name), 0)
        if at:
            path = []
            while at:
                path.append(items[at][0])
                at = parents[at]
            return path[::-1]
    sizes = [0 if item[1] in constant or item[4] else item[2] for item in items]
    inner: list[list[int]] = [[] for _ in items]
    for i in range(len(items) - 1, 0, -1):
        sizes[parents[i]] += sizes[i]
        inner[parents[i]].append(i)
    path, at = [], 0
    while inner[at]:
        best = max(reversed(inner[at]), key=sizes.__getitem__)
        if items[best][0] in (TEXT, "p") or sizes[best] <= 0.6 * sizes[at]:
            break
        path.append(items[best][0])
        at = best
    return path


def text_at(root: list, path: list[str], constant: set[int] = frozenset(), marked: bool = False) -> str:
    """The blocks of text in the elements at ``path``, one line each, without ``constant`` text.

    ``root`` has been summarized. Elements with a marking word are left out unless ``marked``.
    Headings and paragraphs of an element below the body are kept, constant or not.
    """
    kept = PARAGRAPHS if path and path[-1] not in ("html", "body") else frozenset()
    nodes = [root]
    for name in path:
        nodes = [child for node in nodes for child in node[1] if child[0] == name and not isinstance(child, str)
                 and child[-1][1] not in constant]
    if path[-1:] == ["article"]:
        constant = frozenset()  # a heading or licence that all articles share is still part of them
    blocks, parts = [], []

    def end() -> None:
        block = " ".join("".join(parts).split())
        if block:
            blocks.append(block)
        parts.clear()

    stack = [(iter([node]), True, False) for node in reversed(nodes)]
    while stack:  # no recursion: unclosed elements can nest deeply
        children, closing, compared = stack[-1]
        node = next(children, None)
        if node is None:
            stack.pop()
            if closing:
                end()
        elif isinstance(node, str):
            if not (compared and constant and _digest(node) in constant):
                parts.append(node)
        elif node[0] == "br":
            parts.append(" ")
        elif node[0][:1] != "!" and (marked or node[0][:1] != "?") and not (
                compared and node[-1][1] in constant and node[0] not in kept):
            block = node[0].lstrip("?") in BLOCKS
            if block:
                end()
            stack.append((iter(node[1]), block, bool(node[-1][4])))
    return "\n".join(blocks)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` from all ``host, html`` rows: JSON of the path to the articles and the constant texts."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                page = summarize(Page(html).root)
                wrappers[host] = align(wrappers[host], page) if host in wrappers else page
        yield pa.RecordBatch.from_pydict({"host": list(wrappers), "wrapper": list(map(dump, wrappers.values()))},
                                         pa.schema([("host", pa.string()), ("wrapper", pa.string())]))

    def merged(group: pd.DataFrame) -> list:
        texts = sorted(group["wrapper"])
        wrapper = load(texts[0])
        for text in texts[1:]:
            wrapper = align(wrapper, load(text))
        return wrapper

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"][:1], "wrapper": [dump(merged(group))]})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = merged(group)
        found = json.dumps([article_path(wrapper), sorted(constant_texts(wrapper))])
        return pd.DataFrame({"host": group["host"][:1], "wrapper": [found]})

    found = pages.where("html is not null").select("host", "html").mapInArrow(local, "host string, wrapper string")
    shard = F.pmod(F.xxhash64("wrapper"), F.lit(SHARDS)).alias("shard")
    found = found.groupBy("host", shard).applyInPandas(merge, "host string, wrapper string")
    return found.groupBy("host").applyInPandas(finish, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every input row.

    A page without the element that holds its host's articles is read by a
    wrapper of its own. Null or empty HTML, and a page without an article, give an
    empty text. A null URL belongs to the host with the empty name. Repeated rows
    are read one by one and other columns are ignored.
    """
    host = F.coalesce(split_url(F.col("url"))[0], F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(infer_wrappers(pages), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[str], set[int]]] = {}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist()):
                text = ""
                if html:
                    root = Page(html).root
                    own = summarize(root)
                    if wrapper not in known:
                        path, constant = json.loads(wrapper)
                        known[wrapper] = path, set(constant)
                    path, constant = known[wrapper]
                    text = text_at(root, path, constant) or text_at(root, article_path(own), constant)
                    if not text:  # the article itself has a marking word, or all pages of the host are the same
                        text = (text_at(root, article_path(own, True), constant, True) or text_at(root, article_path(own))
                                or text_at(root, [], constant, True))
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])
    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
