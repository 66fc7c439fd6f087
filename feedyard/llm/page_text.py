"""Main text of web pages by a style tree of their site.

The pages of a host are merged into one tree of styles: a node is a chain of elements with their classes.
How much the content of a node varies between pages (its entropy, as a share of the most possible) is its
content importance; elements made for articles or for navigation set its presentation importance. Branches
of low importance are removed from each page, and the text of what is left is its main text.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import text_slices
from feedyard.session import checkpoint_root

#: A self-closed svg is empty, and only raw text reaches to the page's end when nobody closes it.
RAW = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<svg\b[^>]*/>"
    r"|<(noscript|template|svg|object)\b[^>]*>.*?</\2\s*>",
    re.I | re.S,
)
TAG = re.compile(
    r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']*+(?:"[^"]*"|'[^']*')?+)*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>"""
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr td th".split()
)
MAIN = {"article", "main"}
#: Elements that hold anything but the article, and names that elements with anything else often have.
ASIDE = set("head nav footer aside button select textarea dialog menu".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promos promotion banner banners cookie "
    "cookies consent notice notices alert alerts popup modal menu menus nav navbar navigation breadcrumb breadcrumbs sidebar "
    "widget widgets footer masthead comment comments replies respond disqus share sharing social related recommended "
    "newsletter subscribe signup login search contentinfo complementary".split()
)
#: Words that such names are joined with, as in site-footer; any other word gives a name a meaning of its own.
JOINED_NAMES = set(
    "site page main global top bottom left right first last primary secondary side box bar bars list item items wrap wrapper "
    "container section area block slot unit link links button buttons icons header content panel inner outer post article "
    "story text label title group row col column overlay inline sticky fixed mobile desktop thread widget form".split()
)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HEADINGS = {f"h{level}": level for level in range(1, 7)}
#: Elements whose names tell of the page, not of their own part in it.
WHOLE = {"html", "body", *MAIN}
#: Text in an element with such a name counts as this many times less of it.
NAME_WEIGHT = 32


@lru_cache(maxsize=10_000)
def speaks_against(names: str) -> bool:
    """Whether one of an element's class names, ids and roles, as a whole, belongs to no article."""
    for name in names.split():
        parts = {part.lower() for part in NAME_PARTS.findall(name)}
        if not parts.isdisjoint(ASIDE_NAMES) and parts <= ASIDE_NAMES | JOINED_NAMES:
            return True
    return False


@dataclass
class Block:
    """Text between two block borders: its style (elements with class names), and where it stands.

    asides counts the forms and the elements around it whose names speak against an article; forms that hold
    the whole article don't count. level is that of a heading, and 0 for other text.
    """

    style: str
    text: str
    in_main: bool
    linked: int
    asides: int
    level: int


def blocks_of(page: str) -> list[Block]:
    """Text blocks outside elements that are no content, in page order, with white space made single."""
    page = RAW.sub(" ", page)
    stack: list[tuple[str, str, bool, int]] = []
    blocks: list[Block] = []
    parts: list[str] = []
    hidden = links = linked = 0
    main = asides = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(markup.unescape("".join(parts)).split())
            if text:
                style = ">".join(label for name, label, *_ in stack if name not in INLINE)
                level = max((HEADINGS.get(name, 0) for name, *_ in stack), default=0)
                blocks.append(Block(style, text, main > 0, linked, asides, level))
        parts.clear()
        linked = 0

    def close(upto: int) -> None:
        nonlocal hidden, links, main, asides
        while len(stack) > upto:
            name, _, aside, named = stack.pop()
            hidden -= aside
            asides -= named
            links -= name == "a"
            main -= name in MAIN

    at = 0
    for tag in TAG.finditer(page):
        if not hidden and tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * (links > 0)
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name in ("br", "td", "th") and not hidden:
            parts.append(" ")
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    close(depth)
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            if name not in INLINE:
                # A new block ends an open paragraph and the inline elements that nobody closed in it.
                open_p = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), -1)
                if open_p >= 0 and stack[open_p][0] in ("p", name if name in ("li", "tr", "dt", "dd") else "p"):
                    close(open_p)
            names = " ".join(n.strip("\"'") for n in NAMES.findall(tag[3])) if "=" in tag[3] else ""
            named = int(name == "form" or name not in WHOLE and speaks_against(names))
            # Inline elements have no node of their own, so their names decide at once.
            aside = name in ASIDE or name == "header" and not main or named > 0 and name in INLINE
            if name in MAIN and not main:
                named = -sum(outer == "form" for outer, *_ in stack)
            stack.append((name, f"{name}.{'.'.join(sorted(names.split()))}" if names else name, aside, named))
            hidden += aside
            asides += named
            links += name == "a"
            main += name in MAIN
    if not hidden:
        parts.append(page[at:])
    end_block()
    return blocks


def node_id(url: str | None, style: str) -> int:
    """A node of a host's style tree as a 64-bit number; digits in class names don't count."""
    try:
        host = (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        host = ""
    return _number(f"{host} {re.sub('[0-9]+', '0', style)}")


def leaf_id(url: str | None, block: Block) -> int:
    """The node of a block; in an article each text of a node is a leaf of its own."""
    node = node_id(url, block.style)
    return _number(f"{node} {block.text}") if block.in_main else node


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def main_text(url: str | None, page: str, removed: set[int]) -> str:
    """Blocks of the article, or without one all blocks that are not mostly links, joined by two line ends.

    Names such as sidebar lower the importance of what they enclose, so that it stays only where the page
    has little else.
    """
    blocks: list[Block] = []
    headed = 0
    for b in reversed(blocks_of(page)):
        # Many articles may share a heading: it goes only if nothing that stands under it stays.
        if leaf_id(url, b) not in removed or b.in_main and 0 < b.level < headed:
            blocks.append(b)
            headed = b.level or 7
    blocks = [b for b in reversed(blocks) if b.in_main or 2 * b.linked <= len(b.text)]
    if any(b.in_main and not b.asides for b in blocks):
        blocks = [b for b in blocks if b.in_main]
    sizes: Counter[tuple[bool, int]] = Counter()
    for b in blocks:
        sizes[b.in_main, b.asides] += len(b.text)
    in_main, asides = max(sizes, key=lambda place: sizes[place] / NAME_WEIGHT ** min(place[1], 99), default=(False, 0))
    return "\n\n".join(b.text for b in blocks if b.in_main == in_main and b.asides <= asides)


def unimportant_nodes(pages: DataFrame, min_pages: int = 10, importance: float = 0.3) -> DataFrame:
    """Nodes (node) of the sites' style trees whose content hardly varies over at least min_pages pages.

    The importance of a node is the entropy of its content over the pages that have it, divided by the
    logarithm of their number. In articles each text of a node is scored by itself, as a notice may stand
    between paragraphs of the same style: its importance falls with the share of the site's articles that
    have it. Articles with the same longest block count once, so that repeated ones are not taken for notices.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = []
            for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
                texts: dict[str, list[str]] = {}
                blocks = blocks_of(page or "")
                article = _number(max((b.text for b in blocks if b.in_main), key=len, default=""))
                leaves: set[tuple[int, int | None, int]] = set()
                for block in blocks:
                    if block.in_main:
                        node = node_id(url, block.style)
                        leaves |= {(node, None, article), (node, leaf_id(url, block), article)}
                    else:
                        texts.setdefault(block.style, []).append(block.text)
                found += [(node_id(url, style), _number("\n".join(text)), None) for style, text in texts.items()]
                found += leaves
            columns = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["node", "content", "article"]
    found = pages.select("url", "html").mapInArrow(nodes, "node long, content long, article long")
    found = found.groupBy(*names).count().checkpoint()
    counts = found.where("article IS NULL")
    n, terms = F.sum("count"), F.sum(F.col("count") * F.log("count"))
    # sum -(c/n) log(c/n) over contents is log(n) - sum(c log c) / n.
    entropy = counts.groupBy("node").agg(n.alias("n"), ((F.log(n) - terms / n) / F.log(n)).alias("importance"))
    nodes_gone = entropy.where((F.col("n") >= min_pages) & (F.col("importance") < importance)).select("node")
    # A row without content counts the articles that have the node.
    parts = found.where("article IS NOT NULL").groupBy("node", "content").agg(F.count("*").alias("articles"))
    totals = parts.where("content IS NULL").select("node", F.col("articles").alias("n")).where(F.col("n") >= min_pages)
    # Texts in fewer articles than this are important on any site.
    often = parts.where(F.col("content").isNotNull() & (F.col("articles") >= min_pages ** (1 - importance)))
    shared = often.join(totals, "node").where(1 - F.log("articles") / F.log("n") < importance)
    return nodes_gone.union(shared.select("content"))


def extract_main_text(pages: DataFrame, max_shared: int = 1_000_000) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null html has no text; a null url belongs to a site without a name. Repeated rows give a row each.
    Up to max_shared unimportant nodes are sent to every task; beyond, each page gets those that it has
    by a join, with the same result.
    """
    checkpoint_root(pages.sparkSession)
    removed = unimportant_nodes(pages).checkpoint()
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    shared = None
    if removed.count() <= max_shared:
        shared = pages.sparkSession.sparkContext.broadcast({row["node"] for row in removed.collect()})
        pages = pages.withColumn("removed", F.lit(None).cast("array<long>"))
    else:
        pages = _with_removed(pages, removed)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = zip(*(batch.column(c).to_pylist() for c in ("url", "html", "removed")), strict=True)
            texts = [main_text(url, page or "", shared.value if shared else set(gone or ())) for url, page, gone in rows]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def _with_removed(pages: DataFrame, removed: DataFrame) -> DataFrame:
    """Add to each page the unimportant nodes that it has."""
    key = F.xxhash64("page_id", "url", "html")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = zip(*(batch.column(c).to_pylist() for c in ("key", "url", "html")), strict=True)
            found = [(k, node) for k, url, page in rows for node in {leaf_id(url, b) for b in blocks_of(page or "")}]
            keys, ids = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64())], ["key", "node"])

    held = pages.select(key.alias("key"), "url", "html").mapInArrow(nodes, "key long, node long").distinct()
    gone = held.join(removed, "node").groupBy("key").agg(F.collect_set("node").alias("removed"))
    return pages.withColumn("key", key).join(gone, "key", "left").drop("key")
