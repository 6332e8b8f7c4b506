"""Main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host share a template. Its *wrapper* is a union-free regular
expression over elements: a sequence in which an element may be optional or
repeated, and text is either fixed or a slot. The token streams of pages are
aligned one after the other; an element that only some of them have becomes
optional, neighbours of the same kind become one repeated element, and text that
differs becomes a slot. Wrappers of parts of a host's pages are aligned in the same
way, so a large host is inferred by many tasks.

The main text is what stands in a page's article, or else in its body, without menus
and other elements around it and without text that is fixed on the host's pages. Blocks
of text that stand in the article of every page are fixed too, wherever they stand in it,
but for headings of text that stays and items of lists and tables that stay in part.
Pages of equal text count as one, since nothing tells their template from their text.
"""

import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PAGES = 3  # pages of different text that must agree before text counts as fixed
PARTS = 32  # groups of tasks whose wrappers are aligned first
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MAIN_TAG = re.compile(r"<(?:article|main)[\s/>]", re.I)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {tag: re.compile(rf"</{tag}\s*>|\Z", re.I) for tag in "script style textarea title noscript template iframe".split()}
_BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
              "header hr html li main menu nav ol p pre section table tbody td tfoot th thead tr ul summary caption".split())
_CLOSES = {tag: {"p"} for tag in _BLOCKS} | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
                                              "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_AROUND = set("head nav header footer aside form script style noscript template iframe menu dialog button select textarea title svg object".split())
# Names of elements around the text. Those of the first kind may hold articles of their own, such as a reader's comment.
_OTHER_TEXT_NAME = re.compile(r"\b(?:ads?|advert\w*|comments?|promo\w*|related|sponsor\w*|widget)\b", re.I)
_AROUND_NAME = re.compile(r"\b(?:banner|breadcrumbs?|cookies?|consent|footer|header|login|menu|nav\w*|newsletter|notice|popup|share|sharing|sidebar|social|subscribe|toolbar)\b", re.I)
_HEADINGS = set("h1 h2 h3 h4 h5 h6 dt caption summary".split())
_ITEMS = set("li dd td th".split())


class Node:
    """An element of a page or of a wrapper. ``text``: its own text, None once it is a slot.
    ``pages``: digests of the text of pages that have it, ``MIN_PAGES`` at most. ``blocks``: digests
    of the blocks of text that all of them have in it, for articles and the whole page."""

    __slots__ = ("key", "text", "optional", "repeated", "pages", "blocks", "children")

    def __init__(self, key: str, text: str | None = "", optional=False, repeated=False, pages=(), blocks=(), children=()):
        self.key, self.text, self.optional, self.repeated = key, text, optional, repeated
        self.pages, self.blocks, self.children = frozenset(pages), frozenset(blocks), list(children)

    def packed(self) -> list:
        return [self.key, self.text, int(self.optional), int(self.repeated), sorted(self.pages), sorted(self.blocks), [c.packed() for c in self.children]]

    @classmethod
    def unpacked(cls, row: list) -> "Node":
        return cls(row[0], row[1], bool(row[2]), bool(row[3]), row[4], row[5], map(cls.unpacked, row[6]))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=7).digest())


def _key(tag: str, attributes: str) -> str:
    names = sorted({word for m in _ATTRIBUTE.finditer(attributes) for word in (m[2] or m[3] or m[4] or "").split() if not any(c.isdigit() for c in word)})
    return " ".join([tag, *names])


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """The stream of ("open", key), ("close", tag) and ("text", text), with implied closings of
    paragraphs and list items left to the reader. Scripts and the like count as one text."""
    at = 0
    while at < len(page):
        found = _TOKEN.match(page, at)
        at = found.end()
        tag = (found[2] or "").lower()
        if found[4]:
            yield "text", found[4]
        elif tag and found[1]:
            yield "close", tag
        elif tag:
            yield "open", _key(tag, found[3]) if "=" in found[3] else tag
            if tag in _RAW:
                end = _RAW[tag].search(page, at)
                yield "close", tag
                at = end.end()
            elif tag in _EMPTY or found[3].endswith("/"):
                yield "close", tag


def _walk(page: str) -> Iterator[tuple[str, str]]:
    """The token stream with every element closed, in order."""
    open_tags: list[str] = []
    for kind, value in tokens(page):
        if kind == "text":
            yield kind, value
            continue
        tag = value.split(" ", 1)[0]
        ends = _CLOSES.get(tag, ()) if kind == "open" else {tag}
        # An opening tag ends open paragraphs or items, but none outside the nearest block around it.
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth] in ends:
                for name in reversed(open_tags[depth:]):
                    yield "close", name
                del open_tags[depth:]
                break
            if kind == "open" and open_tags[depth] in _BLOCKS:
                break
        if kind == "open":
            open_tags.append(tag)
            yield kind, value
    for name in reversed(open_tags):
        yield "close", name


def page_wrapper(page: str) -> Node:
    """The wrapper of a single page."""
    root = Node("")
    path = [root]
    walk = list(_walk(page))
    for kind, value in walk:
        if kind == "open":
            path.append(Node(value))
        elif kind == "text":
            path[-1].text += value
        else:
            node = path.pop()
            node.text = " ".join(node.text.split())
            siblings = path[-1].children
            if siblings and siblings[-1].key == node.key:
                siblings[-1] = align(siblings[-1], node)
                siblings[-1].repeated = True
            else:
                siblings.append(node)
    blocks = _blocks(walk, None, False)
    digests: dict[str, set[int]] = {"": set()}
    for text, main, *_ in blocks:
        digests[""].add(_digest(text))
        digests.setdefault(main, set()).add(_digest(text))
    pages = frozenset([_digest("\n".join(text for text, *_ in blocks))])
    nodes = [root]
    while nodes:
        node = nodes.pop()
        node.pages, node.blocks = pages, frozenset(digests.get(node.key, ()))
        nodes += node.children
    return root


def _merge_siblings(left: list[Node], right: list[Node]) -> list[Node]:
    """Align two sequences; elements without a partner become optional. The partner of an
    element is the next of its kind on the other side."""
    out, at = [], 0
    for node in right:
        match = next((k for k in range(at, len(left)) if left[k].key == node.key), None)
        if match is None:
            node.optional = True
            if out and out[-1].key == node.key:
                out[-1] = align(out[-1], node)
                out[-1].repeated = True
            else:
                out.append(node)
            continue
        for skipped in left[at:match]:
            skipped.optional = True
            out.append(skipped)
        out.append(align(left[match], node))
        at = match + 1
    for rest in left[at:]:
        rest.optional = True
        out.append(rest)
    return _fold(out)


def _fold(nodes: list[Node]) -> list[Node]:
    """Turn a sequence that repeats its kinds into one repeated run: a kind that has come
    before is aligned with its first occurrence. Wrappers thus never outgrow a host's kinds."""
    first: dict[str, Node] = {}
    for node in nodes:
        if node.key in first and first[node.key] is not node:
            kept = first[node.key]
            merged = align(kept, node)
            kept.text, kept.children, kept.repeated, kept.pages, kept.blocks = merged.text, merged.children, True, merged.pages, merged.blocks
        else:
            first[node.key] = node
    return list(first.values())


def align(a: Node, b: Node) -> Node:
    """The wrapper of all that ``a`` and ``b`` stand for; both have the same key."""
    return Node(a.key, a.text if a.text == b.text else None, a.optional or b.optional, a.repeated or b.repeated,
                sorted(a.pages | b.pages)[:MIN_PAGES], a.blocks & b.blocks, _merge_siblings(a.children, b.children))


def _around(key: str, holds_main: bool = False) -> bool:
    """Whether an element is left out. One that holds the article may be named for what else it holds, as in "content-sidebar-wrap"."""
    tag, _, names = key.partition(" ")
    if tag in _AROUND or not names or tag in ("html", "body", "article", "main"):
        return tag in _AROUND
    names = names.replace("_", " ")
    return bool(_OTHER_TEXT_NAME.search(names)) or not holds_main and bool(_AROUND_NAME.search(names))


def _is_main(key: str) -> bool:
    return key.split(" ", 1)[0] in ("article", "main")


def _has_text(node: Node) -> bool:
    return node.text != "" or any(_has_text(c) for c in node.children if not _around(c.key))


def _has_main(node: Node) -> bool:
    return any(_has_text(c) if _is_main(c.key) else _has_main(c) for c in node.children if not _around(c.key, True))


def _around_main(walk: list[tuple[str, str]]) -> set[int]:
    """Places in the token stream where the elements around the first article open."""
    path: list[tuple[int, bool]] = []
    for at, (kind, value) in enumerate(walk):
        if kind == "open":
            out = path[-1][1] if path else False
            if _is_main(value) and not out:
                return {place for place, _ in path}
            path.append((at, out or _around(value, True)))
        elif kind == "close":
            path.pop()
    return set()


class Text(NamedTuple):
    """A block of text, with white space as single spaces, the key of the article it stands in ("" outside
    one), the wrapper's node for that, and the element that it is the text of."""

    text: str
    main: str
    node: Node | None
    tag: str


def _blocks(walk: list[tuple[str, str]], wrapper: Node | None, has_main: bool) -> list[Text]:
    """Blocks of text that can be main text."""
    blocks, block, around_main = [], [], _around_main(walk)
    # Of each open element: its node, whether it is left out, whether it holds main text, the article around it, its node, and the tag for blocks.
    path: list[tuple[Node | None, bool, bool, str, Node | None, str]] = [(wrapper, False, not has_main, "", wrapper, "")]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            blocks.append(Text(text, *path[-1][3:]))
        block.clear()

    for at, (kind, value) in enumerate(walk):
        node, out, inside, main, main_node, outer = path[-1]
        if kind == "text":
            fixed = not has_main and node is not None and len(node.pages) >= MIN_PAGES and node.text == " ".join(value.split())
            if inside and not out and not fixed:
                block.append(value)
            continue
        tag = value.split(" ", 1)[0]
        if tag in _BLOCKS:
            end_block()
        elif tag == "br":
            block.append(" ")
        if kind == "open":
            child = next((c for c in node.children if c.key == value), None) if node is not None else None
            if not main and _is_main(value):
                main, main_node = value, child
            named = tag if tag in _BLOCKS and not (tag == "p" and outer in _ITEMS) else outer
            path.append((child, out or _around(value, at in around_main), inside or _is_main(value), main, main_node, named))
        else:
            path.pop()
    end_block()
    return blocks


def _own(blocks: list[Text]) -> list[str]:
    """Texts that not all pages have, with the headings above them and the other items of their lists."""
    keep = [b.node is None or len(b.node.pages) < MIN_PAGES or _digest(b.text) not in b.node.blocks for b in blocks]
    for is_item, run in groupby(range(len(blocks)), key=lambda k: blocks[k].tag in _ITEMS):
        run = list(run)
        if is_item and any(keep[k] for k in run):
            keep[run[0]:run[-1] + 1] = [True] * len(run)
    for k in range(len(blocks) - 2, -1, -1):
        keep[k] |= blocks[k].tag in _HEADINGS and keep[k + 1]
    return [b.text for b, kept in zip(blocks, keep) if kept]


def main_text(page: str, wrapper: Node, has_main: bool) -> str:
    """Blocks of main text, one a line, with white space inside a block as single spaces.

    If most of an article, by blocks and by letters, stands on all pages, they are versions
    of one text, and all of it stays.
    """
    has_main = has_main and _MAIN_TAG.search(page) is not None  # else a page of its own kind
    blocks = _blocks(list(_walk(page)), wrapper, has_main)
    own = _own(blocks)
    texts = [text for text, *_ in blocks]
    if has_main and 2 * len(own) < len(texts) and 2 * sum(map(len, own)) < sum(map(len, texts)):
        own = texts
    return "\n".join(own)


def _pack(node: Node) -> str:
    return json.dumps(node.packed(), ensure_ascii=False, separators=(",", ":"))


@lru_cache(maxsize=256)
def _load(wrapper: str) -> tuple[Node, bool]:
    node = Node.unpacked(json.loads(wrapper))
    return node, _has_main(node)


def _align_all(nodes: Iterable[Node]) -> Node:
    nodes = iter(nodes)
    out = next(nodes)
    for node in nodes:
        out = align(out, node)
    return out


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from pages with ``host`` and ``html``."""
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Node] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                node = page_wrapper(page)
                found[host] = align(found[host], node) if host in found else node
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(map(_pack, found.values()), pa.string())], ["host", "wrapper"])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        node = _align_all(Node.unpacked(json.loads(w)) for w in group["wrapper"])
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [_pack(node)]})

    partial = (pages.select("host", "html").where("html is not null").mapInArrow(infer, "host string, wrapper string")
               .withColumn("part", F.spark_partition_id() % PARTS))
    return (partial.groupBy("host", "part").applyInPandas(join, "host string, wrapper string")
            .groupBy("host").applyInPandas(join, "host string, wrapper string"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with their main text in ``out_col``.

    A null or empty page, and one without main text, has an empty text. Pages without
    a host share a wrapper.
    """
    @F.arrow_udf("string")
    def text_of(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([main_text(p, *_load(w)) if p else "" for p, w in zip(page.to_pylist(), wrapper.to_pylist())], pa.string())

    host = host_of(F.col(url_col))
    wrappers = infer_wrappers(pages.select(host.alias("host"), F.col(html_col).alias("html")))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"))
    columns = [F.col("row").getField(c).alias(c) for c in pages.columns if c != out_col]
    return rows.join(wrappers, "host", "left").select(*columns, text_of(F.col("row").getField(html_col), F.col("wrapper")).alias(out_col))
