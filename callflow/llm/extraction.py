"""The article of an HTML page, by a style tree of its site.

Pages of one host are merged into a style tree: every element outside the article is a node, named by
the tags and classes above it. For each node, Spark counts over all distinct pages of the host how many have
it and with how many different contents. A node's importance is that of its presentation (the entropy of
the ways in which its pages lay it out) and of its content (the normalised entropy of its texts): furniture
repeats itself, an article does not. Branches of low importance are cut from each page, except one that
holds nearly all of the page's text outside links: that is an article which other pages repeat.

Some things hold without any statistics, also for a host with a single page: scripts, styles, forms,
menus, headers, footers, sidebars and the like are no article, by their tag, role, class or id; and if a
page has ``article`` or ``main`` elements, its text is theirs. Inside those, nothing is cut by frequency,
so articles that are copied over a site stay whole.

Null html counts as empty, and a null or odd url as a host of its own; both give a row. Repeated rows get
equal texts; other columns are not read.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import map_texts, texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
DROPPED = frozenset("head nav footer aside form dialog button select menu template svg canvas object audio video "
                    "script style textarea title noscript iframe noembed noframes".split())
MAIN = frozenset({"article", "main"})
#: Words in a class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                      "cookie cookies copyright disqus footer gdpr header masthead menu menubar modal nav navbar navigation "
                      "newsletter notice notices pagination pager popup promo promoted promotion related reply replies "
                      "respond search share sharing sidebar social sponsor sponsored subscribe subscription toolbar "
                      "widget complementary contentinfo".split())
#: Beginnings of class words that tell a page's layout ("has-sidebar", "no-comments"), not what the element is.
STATES = frozenset("no not has with without".split())
#: Classes of ``article`` elements that hold a reader's comment.
REMARKS = frozenset("comment comments reply replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.DOTALL)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
LINK = re.compile(r"/a(?=[./]|$)")
#: A paragraph ends where one of these begins.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                   "h6 header hr main menu nav ol p pre section table ul".split())
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SALTS = 16
#: Share of a page's text that no furniture has, even beside a short article.
NEARLY_ALL = 0.9


class Element(NamedTuple):
    tag: str
    path: str        # tags and classes from the top
    furniture: bool  # this element or one above it
    main: bool       # likewise


class Piece(NamedTuple):
    """Text between two tags, or a break between blocks (text None)."""

    text: str | None
    owner: Element


def pieces(page: str) -> Iterator[Piece]:
    """The text of a page in order, with the element that holds it."""
    top = Element("", "", False, False)
    stack, at = [top], 0
    while at < len(page):
        m = TOKEN.search(page, at)
        end = m.start() if m else len(page)
        if end > at:
            yield Piece(entities.unescape(page[at:end]), stack[-1])
        if not m:
            return
        at = m.end()
        if not m[2]:
            if m[0].startswith("<![CDATA["):
                yield Piece(m[0][9:].removesuffix("]]>"), stack[-1])
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            yield Piece(None, stack[-1])
        if m[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if stack[k].tag in MAIN and tag in INLINE | {"p"}:
                    break
            continue
        if tag in ENDS_P:
            _close(stack, {"p"})
        elif tag in SAME_ENDS:
            _close(stack, SAME_ENDS[tag])
        if tag in VOID or m[3].endswith("/") and tag in ("path", "rect", "circle"):
            continue
        element = _element(stack[-1], tag, m[3])
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        stack.append(element)


def _close(stack: list[Element], tags: set[str]) -> None:
    """End an open element of ``tags`` unless another block was opened in it."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in tags:
            del stack[k:]
            return
        if stack[k].tag not in INLINE:
            return


def _element(above: Element, tag: str, attributes: str) -> Element:
    names, whole, classes = set(), set(), ""
    if attributes:
        for name, *value in NAMED.findall(attributes):
            words = "".join(value).lower().split()
            if name.lower() == "class":
                classes = "." + ".".join(sorted(words))
                whole.update(words)
            if name.lower() != "id" or tag not in HEADINGS:  # a heading's id is its anchor, made from its words
                for parts in (re.split("[_-]+", word) for word in words):
                    names.update(parts if parts[0] not in STATES else ())
    main = above.main or tag in MAIN or "main" in names and tag == "div" and "role" in attributes.lower()
    furniture = above.furniture or tag in DROPPED or tag == "header" and not above.main \
        or tag not in ("html", "body", "article", "main") and not names.isdisjoint(FURNITURE) \
        or tag == "article" and not whole.isdisjoint(REMARKS) \
        or bool(attributes) and bool(HIDDEN.search(attributes))
    return Element(tag, f"{above.path}/{tag}{classes}", furniture, main)


def _inside(path: str, branches: Iterable[str]) -> bool:
    return any(path == x or path.startswith(x + "/") for x in branches)


def _main_branches(found: list[Piece], paths: frozenset[str]) -> set[str]:
    """Those of ``paths`` that hold more than ``NEARLY_ALL`` of a page's text outside links."""
    sizes = Counter()
    for text, owner in found:
        if text and not owner.furniture and not LINK.search(owner.path):
            sizes[owner.path] += len("".join(text.split()))
    return {x for x in paths if sum(n for path, n in sizes.items() if _inside(path, (x,))) > NEARLY_ALL * sizes.total()}


def article(page: str, unimportant: frozenset[str]) -> str:
    """The text of a page without furniture and without the branches at ``unimportant`` paths."""
    found = list(pieces(page))
    in_main = any(p.text and p.owner.main and not p.owner.furniture and not p.text.isspace() for p in found)
    cut = frozenset() if in_main else unimportant
    whole = _main_branches(found, cut) if cut else set()
    kept = []
    for text, owner in found:
        if owner.furniture or in_main and not owner.main:
            continue
        if cut and _inside(owner.path, cut) and not _inside(owner.path, whole):
            continue
        kept.append(" " if text is None else text)
    return " ".join("".join(kept).split())


def branches(page: str) -> dict[str, tuple[int, int]]:
    """For each element path outside the article that holds text: hashes of its text and of its layout."""
    text, layout = {}, {}
    for piece, owner in pieces(page):
        if owner.furniture or owner.main:
            continue
        steps = owner.path.split("/")
        for k in range(4, len(steps) + 1):  # below html and body
            path = "/".join(steps[:k])
            if piece and not piece.isspace():
                text.setdefault(path, []).append(piece)
            layout.setdefault(path, []).append(owner.path)
    return {p: (xxhash.xxh3_64_intdigest(" ".join(t)) - (1 << 63), xxhash.xxh3_64_intdigest(" ".join(layout[p])) - (1 << 63))
            for p, t in text.items()}


def unimportant_branches(pages: DataFrame, threshold: float) -> DataFrame:
    """(host, paths): the branches of each host whose importance is below ``threshold``."""
    def rows(batch):
        found = [(h, xxhash.xxh3_128_digest(page), p, *v)
                 for h, page in zip(batch.column("host").to_pylist(), texts(batch), strict=True)
                 for p, v in branches(page.decode()).items()]
        host, page, path, text, layout = zip(*found, strict=True) if found else ((),) * 5
        return {"host": host, "page": page, "path": path, "text": text, "layout": layout}

    nodes = map_texts(pages, {"host": "host", "text": "html"},
                      "host string, page binary, path string, text bigint, layout bigint", rows).distinct()  # copies count once
    node = ["host", "path"]
    kinds = nodes.groupBy(*node, "text", "layout").agg(F.count(F.lit(1)).alias("n"))

    def entropy(of: str) -> DataFrame:
        parts = kinds.groupBy(*node, of).agg(F.sum("n").alias("n"))
        # -sum(n/N log(n/N)) = log N - sum(n log n) / N, so one aggregate does it
        return parts.groupBy(*node).agg(F.sum("n").alias("pages"), (
            F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(f"{of}_entropy"))

    importance = F.greatest("text_entropy", "layout_entropy") / F.log("pages")
    return entropy("text").join(entropy("layout").drop("pages"), node).where((F.col("pages") >= 3) & (importance < threshold)) \
        .groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("paths"))


def extract_articles(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                     threshold: float = 0.3) -> DataFrame:
    """(id, url, text, n_chars): the main text of every page; white space runs are one space."""
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_column).cast("string"), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                         host.alias("host"))
    cut = unimportant_branches(pages, threshold).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # a host may own a third of all pages: its pages are spread over SALTS keys, its few paths copied to each
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    joined = salted.join(cut, ["host", "salt"], "left")

    def rows(batch):
        found = [article(page.decode(), frozenset(paths or ())) for page, paths
                 in zip(texts(batch), batch.column("paths").to_pylist(), strict=True)]
        return {"id": batch.column("id"), "url": batch.column("url"), "found": found, "n_chars": list(map(len, found))}

    kind = pages.schema["id"].dataType.simpleString()
    return map_texts(joined, {"id": "id", "url": "url", "text": "html", "paths": "paths"},
                     f"id {kind}, url string, found string, n_chars bigint", rows) \
        .withColumnsRenamed({"id": id_column, "found": "text"})
