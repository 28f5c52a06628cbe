"""Main text of web pages, with the help of each site's style tree.

The pages of one host are laid over each other: elements with the same chain
of tags and classes become one node.  A node whose content hardly differs from
page to page is part of the site's frame; its importance is the entropy of its
content over the host's pages, from 0 (always the same) to 1 (always new).
Branches of low importance are removed from each page.  Elements that say what
they are (``nav``, ``footer``, an ``ad`` class, ``article``) need no statistics:
frame elements always go, and where a page has an ``article`` or ``main``, its
text is taken from there, without the branches that the site repeats in it.
Copies of a page say nothing about the frame, and count as one page.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_blocks

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_FRAME_TAGS = frozenset("""nav footer aside form button select option dialog head script style template noscript svg
    math canvas object audio video menu""".split()) | _RAW
_FRAME_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo related share
    sharing sidebar social sponsor sponsored subscribe widget""".split())
_HEADER_NAMES = frozenset("header masthead".split())
# Words that say where or how such an element is shown, not what it holds.
_PLACE_NAMES = frozenset("""area bar block bottom box button buttons container content global inner left list main outer page right
    section site top widget wrap wrapper""".split())
# Elements that hold the article, whatever their names say about the page.
_NEVER_FRAME = frozenset("html body article main".split())
_MAIN_TAGS = frozenset("article main".split())
_SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}


class Block:
    """One run of text between block elements: its chain of elements, and what those say about it."""

    __slots__ = ("path", "frame", "main", "text")

    def __init__(self, path: tuple[int, ...], frame: bool, main: bool, text: str):
        self.path, self.frame, self.main, self.text = path, frame, main, text


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single.

    Missing end tags close where a browser would close them: a paragraph at the
    next block element, a list item or table cell at the next one.
    """
    stack: list[tuple[str, int, bool, bool]] = []  # tag, branch, in frame, in main text
    blocks, parts, at = [], [], 0

    hidden: list = []  # an open inline frame element: its tag, how deep it nests, and where its text begins

    def flush():
        if hidden:
            del parts[hidden[2]:]
            hidden[2] = 0
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            _, _, frame, main = stack[-1] if stack else ("", "", False, False)
            blocks.append(Block(tuple(s[1] for s in stack), frame, main, text))
        parts.clear()

    while found := _MARKUP.search(page, at):
        parts.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif hidden and hidden[0] == tag:
                hidden[1] += -1 if found[1] else 1
                if not hidden[1]:
                    del parts[hidden[2]:]
                    hidden.clear()
            elif not hidden and not found[1] and tag not in _VOID and _is_named(found[3], _FRAME_NAMES):
                hidden += [tag, 1, len(parts)]
            continue
        flush()
        if found[1]:
            hidden.clear()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if tag in _VOID:
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in _SAME_KIND.get(tag, ())):
            stack.pop()
        frame, main = (stack[-1][2], stack[-1][3]) if stack else (False, False)
        names = {word for name in _names_of(found[3]) for word in name}
        frame = frame or tag in _FRAME_TAGS or tag not in _NEVER_FRAME and (
            _is_named(found[3], _FRAME_NAMES) or not main and (tag == "header" or _is_named(found[3], _HEADER_NAMES)))
        branch = _branch(stack[-1][1] if stack else 0, ".".join([tag, *sorted(names)]))
        stack.append((tag, branch, frame, main or tag in _MAIN_TAGS or "main" in names))
        if tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>|\\Z", re.IGNORECASE).search(page, at)
            at = end.end()
            stack.pop()
    parts.append(page[at:])
    flush()
    return blocks


def _names_of(attributes: str) -> list[list[str]]:
    """The classes, id and role of an element, each as its words."""
    if not attributes or "=" not in attributes:
        return []
    names = [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    return [words for name in names if (words := [w for w in re.split(r"[^a-z]+", name) if w])]


def _is_named(attributes: str, kinds: frozenset[str]) -> bool:
    """Whether a name says that an element is of these kinds: ``site-footer`` does, ``has-sidebar`` and ``related-work`` don't."""
    return any(not kinds.isdisjoint(words) and all(w in kinds or w in _PLACE_NAMES for w in words) for words in _names_of(attributes))


def _branch(parent: int, name: str) -> int:
    """A branch is known by its elements from the root down."""
    return int.from_bytes(hashlib.blake2b(f"{parent}\n{name}".encode(), digest_size=8).digest(), "little", signed=True)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _signed(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def branch_contents(blocks: list[Block]) -> dict[int, int]:
    """What each branch of a page holds, as the sum of the hashes of its blocks."""
    content, parent, depth = defaultdict(int), {}, {}
    for block in blocks:
        for k in range(len(block.path) - 1, -1, -1):
            if block.path[k] in parent:
                break
            parent[block.path[k]], depth[block.path[k]] = block.path[k - 1] if k else None, k
        if block.path:
            content[block.path[-1]] += _digest(block.text)
    for branch in sorted(parent, key=depth.get, reverse=True):
        if parent[branch] is not None:
            content[parent[branch]] += content[branch]
    return content


def style_tree(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """The importance of each branch of each host: ``host``, ``branch``, ``pages`` and ``importance``.

    Takes ``host`` and ``html``.  Pages with the same text outside elements that
    name themselves frame count as one.  Branches on fewer than ``min_pages`` pages are
    left out, as their entropy says little.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column(0)
            for first, texts in text_blocks(batch.column(1)):
                rows = []
                for host, page in zip(hosts.slice(first, len(texts)).to_pylist(), texts):
                    blocks = page_blocks(page)
                    key = sum(_digest(b.text) for b in blocks if not b.frame)
                    rows += [(host, branch, _signed(held), _signed(key)) for branch, held in branch_contents(blocks).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                        ["host", "branch", "content", "page"])

    held = pages.where("host is not null and html is not null").select("host", "html")
    return (held.mapInArrow(run, "host string, branch long, content long, page long")
            .groupBy("host", "branch", "content").agg(F.count_distinct("page").alias("n"))
            .groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
            .where(F.col("pages") >= min_pages)
            .select("host", "branch", "pages", (1 - F.col("same") / (F.col("pages") * F.log("pages"))).alias("importance")))


def main_text(blocks: list[Block], unimportant: set[int]) -> str:
    inside = any(b.main and not b.frame for b in blocks)
    kept = []
    for block in blocks:
        if block.frame or inside and not block.main:
            continue
        if not unimportant.isdisjoint(block.path):
            continue
        kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, min_importance: float = 0.3, copies: int = 16) -> DataFrame:
    """The main text of each page: ``page_id``, ``url`` and ``text``, one row per input row.

    Blocks are joined by one line break.  A null page, or one without main
    text, gives an empty text; other columns are dropped.  A page whose ``url`` is null or has no host is
    judged by its own elements only.  Each host's list of unimportant branches
    is repeated ``copies`` times, which spreads the pages of a very large host.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.expr("try_parse_url(url, 'HOST')")).alias("host"))
    weak = (style_tree(pages).where(F.col("importance") < min_importance)
            .groupBy("host").agg(F.collect_list("branch").alias("weak"))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                part = batch.slice(first, len(texts))
                found = [main_text(page_blocks(page or ""), set(weak or ()))
                         for page, weak in zip(texts, part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.string())],
                                                 ["page_id", "url", "text"])

    spread = pages.withColumn("copy", F.pmod(F.xxhash64("page_id", "url"), F.lit(copies)).cast("int"))
    return (spread.join(weak, ["host", "copy"], "left").select("page_id", "url", "html", "weak")
            .mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"))


def page_texts_query(spark, sf_dir: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    texts = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
