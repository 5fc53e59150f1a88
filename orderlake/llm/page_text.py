"""Main text of web pages: markup says what is article or menu, repeats across a host's pages settle the rest."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.repeated_passages import window_hashes
from orderlake.llm.store import materialize
from orderlake.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
# Used once a tag or quote is left open for the rest of a page: reads no further than the next tag.
NEXT_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][\w:-]*)([^<>]*)>", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose text is code, not markup.
RAW = frozenset("script style noscript template iframe textarea title svg".split())
# Elements and names of classes, ids and roles that stand for page furniture.
FURNITURE = frozenset("nav footer aside form button select dialog menu".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice notices "
    "popup promo related search share sharing sidebar social sponsored subscribe toolbar widget".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
# Elements that hold a page's text whatever their classes say.
WHOLE = frozenset(("html", "body", "main"))
# Parts that a furniture name may have besides, as in cookie-bar; any other part makes it a name of content, as in related-work.
FITTINGS = frozenset(
    "area bar block bottom box button buttons center column container content footer group header icons inner item items left "
    "link links list main media menu middle outer page panel post posts right section side site slot space top unit widget "
    "wrap wrapper".split())
# Elements whose end tag may be left out: tags that end them, and elements inside which such tags belong to others.
ROWS = frozenset("tr tbody thead tfoot".split())
OPEN_ENDED = {
    "p": (BLOCKS, frozenset()),
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
    **dict.fromkeys(("td", "th"), (ROWS | {"td", "th"}, frozenset(("table",)))),
    "tr": (ROWS, frozenset(("table",))),
}

# Tokens that a repeated run has at least, and pages of a host that must share it.
RUN_TOKENS = 8
RUN_PAGES = 3


def is_furniture(name: str, attributes: str) -> bool:
    """Whether an element is page furniture by its name, or by a class, id or role.

    A name of several parts must be about furniture as a whole. An article's
    classes often list what it is about, so for it only single words count.
    """
    if name in FURNITURE:
        return True
    if name in WHOLE or not attributes:
        return False
    names = " ".join(m[2].strip("\"'") for m in ATTRIBUTE.finditer(attributes)).lower().split()
    if not FURNITURE_NAMES.isdisjoint(names):
        return True
    parts = [] if name == "article" else [{y for y in re.split(r"[-_]+", x) if not y.isdigit()} for x in names]
    return any(x & FURNITURE_NAMES and x <= FURNITURE_NAMES | FITTINGS for x in parts)


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page, and whether they lie in an article or main element.

    Such an element, if there is one, is all of the result. A ``header``
    counts as furniture outside of it. Elements that are never closed end
    with the page, but furniture ends where an article begins, and where HTML
    ends an element whose end tag may be left out.
    """
    inside: list[str] = []
    outside: list[str] = []
    words: list[str] = []
    depth, at = 0, 0
    skipping: list[str | int] = []  # name of the furniture element and how many elements around other ends are open in it

    pattern = TAG
    unclosed: set[str] = set()      # elements without any further end tag

    def next_tag(at: int) -> re.Match | None:
        """The next tag; each part of a page is read a fixed number of times, whatever is left open in it."""
        nonlocal pattern
        while (at := page.find("<", at)) >= 0:
            found = pattern.match(page, at)
            if not found and pattern is TAG and page[at + 1:at + 2].strip(" \t\n<=0123456789"):
                pattern = NEXT_TAG
                found = pattern.match(page, at)
            if found:
                return found
            at += 1
        return None

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            (inside if depth else outside).append(text)

    while True:
        tag = next_tag(at)
        if not skipping:
            words.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            close()
            return (inside, True) if inside else (outside, False)
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            if name == "svg" and (tag[3].endswith("/") or name in unclosed):
                continue
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if end or name != "svg":
                at = end.end() if end else len(page)
            else:
                unclosed.add(name)
            continue
        if skipping:
            ends, around = OPEN_ENDED.get(skipping[0], ((), (skipping[0],)))
            if not skipping[1] and (name in ends or closing and name in around):
                own = closing and name == skipping[0]
                skipping.clear()
                if own:
                    continue
            elif name in around:
                skipping[1] += -1 if closing else 1
                continue
            elif closing or name not in MAIN or depth or is_furniture(name, tag[3]):
                continue
            skipping.clear()
        if name in BLOCKS:
            close()
        elif name == "br":
            words.append(" ")
        if not closing and name not in EMPTY and (is_furniture(name, tag[3]) or name == "header" and not depth):
            close()
            skipping[:] = [name, 0]
        elif name in MAIN:
            depth = max(0, depth - 1) if closing else depth + 1


def block_runs(block: str) -> np.ndarray:
    """Hashes of all runs of RUN_TOKENS tokens in a block, by their first token. A shorter block is one run."""
    words = block.encode("utf-8", "surrogatepass").split(b" ")
    return window_hashes(words, min(RUN_TOKENS, len(words)))[:, 0].view(np.int64)


def without_runs(text: str, shared: np.ndarray) -> str:
    """Blocks of a text without the tokens that lie in one of the ``shared`` runs."""
    kept = []
    for block in text.split("\n\n"):
        words = block.split(" ")
        starts = np.flatnonzero(np.isin(block_runs(block), shared))
        steps = np.zeros(len(words) + 1, np.int64)
        steps[starts] += 1
        steps[starts + min(RUN_TOKENS, len(words))] -= 1
        left = " ".join(compress(words, (np.cumsum(steps[:-1]) == 0).tolist()))
        if left:
            kept.append(left)
    return "\n\n".join(kept)


def without_templates(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of ``pages`` without the runs that RUN_PAGES or more pages of the same host share.

    Pages are counted per host and run over the whole host, however large it
    is; rows that repeat a page count once. Only counts and hashes meet by
    key, so no task holds a host.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.concatenate([block_runs(b) for b in t.split("\n\n")])) for t in batch["text"].to_pylist()]
            sizes = np.array([len(x) for x in found], np.int64)
            at = pa.array(np.repeat(np.arange(len(found)), sizes))
            yield pa.record_batch([batch["host"].take(at), batch["page"].take(at),
                                   pa.array(np.concatenate([np.empty(0, np.int64), *found]))], names=["host", "page", "run"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_runs(t, np.array(shared, np.int64)) if shared else t
                     for t, shared in zip(batch["text"].to_pylist(), batch["shared"].to_pylist())]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit(""))
    rows = pages.select("page_id", "url", "text", host.alias("host"), F.xxhash64("page_id", "url", "text").alias("page"))
    found = rows.select("host", "page", "text").mapInArrow(runs, "host string, page long, run long").distinct()
    common = found.groupBy("host", "run").agg(F.count("*").alias("pages")).where(F.col("pages") >= RUN_PAGES)
    shared = found.join(common, ["host", "run"]).groupBy("host", "page").agg(F.collect_list("run").alias("shared"))
    return rows.join(shared, ["host", "page"], "left").select("page_id", "url", "text", "shared").mapInArrow(
        cut, "page_id long, url string, text string")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. Where a page marks its
    article, that is its text, whole, even if other pages carry the same
    article. Of pages that do not, whatever is no furniture by its markup is
    compared with all other pages of its host: shared runs are template text
    and go. Null and empty pages have an empty text; repeated rows return as
    often as they came.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(x.as_py() or "") for x in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(["\n\n".join(b) for b, _ in found], pa.string()),
                                   pa.array([settled or not b for b, settled in found], pa.bool_())],
                                  names=["page_id", "url", "text", "settled"])

    schema = "page_id long, url string, text string"
    rows = materialize(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, f"{schema}, settled boolean"), "page-text")
    settled = rows.where("settled").select("page_id", "url", "text")
    return settled.unionByName(without_templates(rows.where("not settled")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for each page under ``root``."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
