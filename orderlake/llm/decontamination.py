"""Find documents that contain benchmark items, also with small edits, by q-gram counts and alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import documents
from orderlake.sources.tables import read_table

GRAM = 8  # characters; one gram is one 64-bit number
EDIT_RATE = 0.05
# Benchmarks are searched in blocks of this many characters, each in a pass of its own over the documents.
BLOCK_CHARACTERS = 20_000_000
BATCH_CHARACTERS = 2_000_000
FILTER_BITS = 22
BETWEEN = re.compile(r"[\W_]+")
GAP = "\0" * GRAM


def plain(text: str | None) -> str:
    """Lower-case letters and digits, with one space for whatever stands between them."""
    return BETWEEN.sub(" ", (text or "").lower()).strip()


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def grams(text: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """All runs of ``gram`` characters. Each is folded into a byte, which can add matches but loses none."""
    data = (text ^ (text >> 8)).astype(np.uint8).tobytes() + bytes(GRAM - gram)
    runs = np.ndarray((max(0, len(data) - GRAM + 1),), "<u8", data, 0, (1,))
    return runs if gram == GRAM else runs & np.uint64((1 << 8 * gram) - 1)


def slot(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


class ItemIndex:
    """The grams of a block of benchmark items, with their places."""

    def __init__(self, items: list[tuple[int | None, str]], edit_rate: float, gram: int = GRAM) -> None:
        self.gram = gram
        self.ids = [i for i, _ in items]
        self.texts = [characters(t) for _, t in items]
        sizes = np.array([len(t) for t in self.texts])
        self.budget = np.floor(sizes * edit_rate).astype(np.int64)
        # An edit destroys at most ``gram`` grams, so a text within the budget keeps at least this many.
        self.needed = sizes - gram + 1 - gram * self.budget
        found = [grams(t, gram) for t in self.texts]
        values = np.concatenate(found)
        item = np.repeat(np.arange(len(items)), [len(x) for x in found])
        place = np.concatenate([np.arange(len(x)) for x in found])
        order = np.argsort(values, kind="stable")
        self.values, first = np.unique(values[order], return_index=True)
        self.first, self.item, self.place = np.append(first, len(values)), item[order], place[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[slot(self.values)] = True

    def regions(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(items, diagonals) where enough grams fall in one band of diagonals.

        A match within the budget k stays within k + 1 diagonals (text place
        minus item place). Bands are 2(k + 1) wide and start every k + 1, so
        one of them holds the whole match.
        """
        all_grams = grams(text, self.gram)
        at = np.flatnonzero(self.filter[slot(all_grams)])
        found = np.searchsorted(self.values, all_grams[at])
        found[found == len(self.values)] = 0
        same = self.values[found] == all_grams[at]
        at, found = at[same], found[same]
        uses = self.first[found + 1] - self.first[found]
        entry = np.repeat(self.first[found] - (np.cumsum(uses) - uses), uses) + np.arange(uses.sum())
        item = self.item[entry]
        width = self.budget[item] + 1
        band = (np.repeat(at, uses) - self.place[entry]) // width + 1
        keys, counts = np.unique((item.astype(np.int64) << 40) + band + (1 << 30), return_counts=True)
        # A band is two halves, and the second half of one is the first half of the next.
        follows = keys[1:] == keys[:-1] + 1
        both = counts + np.append(np.where(follows, counts[1:], 0), 0)[:len(keys)]
        lone = np.append(True, ~follows)[:len(keys)]  # nothing in the band's first half
        keys, both = np.append(keys, keys[lone] - 1), np.append(both, counts[lone])
        item = keys >> 40
        good = both >= self.needed[item]
        item = item[good]
        return item, ((keys[good] & ((1 << 40) - 1)) - (1 << 30) - 1) * (self.budget[item] + 1)


def item_indexes(items: list[tuple[int | None, str]], edit_rate: float) -> list[ItemIndex]:
    """Indexes of the items by gram length: GRAM, or less for short items of which the allowed edits could leave no such gram."""
    by_gram: dict[int, list[tuple[int | None, str]]] = {}
    for item in items:
        size = len(item[1])
        by_gram.setdefault(min(GRAM, size // (int(size * edit_rate) + 1)), []).append(item)
    return [ItemIndex(group, edit_rate, gram) for gram, group in by_gram.items()]


def banded_distance(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text`` on diagonals low to low + width, and where that part ends."""
    far = len(item) + 1
    offsets = np.arange(width + 1)
    row = np.where((offsets + low >= 0) & (offsets + low <= len(text)), 0, far)
    for i, letter in enumerate(item):
        at = i + low + offsets  # place of the text's next character on each diagonal
        inside = (at >= 0) & (at < len(text))
        step = row + ~(inside & (text[at.clip(0, len(text) - 1)] == letter))
        step[~inside] = far
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        row = np.minimum(np.minimum.accumulate(step - offsets) + offsets, far)
        row[(at + 1 < 0) | (at + 1 > len(text))] = far
    best = int(row.argmin())
    return int(row[best]), len(item) + low + best


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Benchmark items as plain text, in blocks of bounded size."""
    block, size = [], 0
    for r in benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        text = plain(r.text)
        if len(text) >= GRAM:
            block.append((r.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Documents that contain benchmark items: (doc_id, item_id, edits, end_at).

    Case, punctuation and white space do not count. An item is found if some
    part of the document turns into it with at most ``edit_rate`` times its
    length in edits (inserted, deleted or changed characters); ``end_at`` is
    where that part ends, in characters of the document's plain text. Each
    document and item appears once, with the fewest edits. Items of fewer than
    8 letters and digits are too short to tell a leak and are passed over. Items
    without item_id are found like others. Null and empty documents contain
    nothing.
    """
    return leaked_texts(docs, benchmark, edit_rate).drop("text_hash")


def leaked_texts(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``benchmark_leaks`` with ``text_hash``, Spark's xxhash64 of the text, to tell documents of one doc_id apart."""
    if not 0 <= edit_rate <= 0.08:
        raise ValueError("edit_rate must be from 0 to 0.08, so that a match keeps some grams")
    context = docs.sparkSession.sparkContext
    schema = "doc_id long, text_hash long, item_id long, edits int, end_at long"

    def search(indexes) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, held, size = [], [], 0
                for doc_id, text_hash, text in zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                    ids.append((doc_id, text_hash))
                    held.append(plain(text.as_py()))
                    size += len(held[-1])
                    if size >= BATCH_CHARACTERS:
                        yield from (leaks(items, ids, held) for items in indexes.value)
                        ids, held, size = [], [], 0
                if ids:
                    yield from (leaks(items, ids, held) for items in indexes.value)

        def leaks(items: ItemIndex, ids: list[tuple[int | None, int]], held: list[str]) -> pa.RecordBatch:
            text = characters(GAP.join(held))
            sizes = np.array([len(x) for x in held])
            starts = np.cumsum(sizes + GRAM) - sizes - GRAM
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for item, diagonal in zip(*(x.tolist() for x in items.regions(text))):
                k = int(items.budget[item])
                # The middle of the match lies in the document.
                middle = diagonal + k + len(items.texts[item]) // 2
                doc = max(0, int(np.searchsorted(starts, middle, side="right")) - 1)
                own = text[starts[doc]:starts[doc] + sizes[doc]]
                if len(own) + k < len(items.texts[item]):
                    continue
                edits, end = banded_distance(items.texts[item], own, diagonal - int(starts[doc]) - k, 4 * k + 2)
                if edits <= k:
                    best[doc, item] = min(best.get((doc, item), (edits, end)), (edits, end))
            return pa.record_batch({
                "doc_id": pa.array([ids[d][0] for d, _ in best], pa.int64()),
                "text_hash": pa.array([ids[d][1] for d, _ in best], pa.int64()),
                "item_id": pa.array([items.ids[i] for _, i in best], pa.int64()),
                "edits": pa.array([e for e, _ in best.values()], pa.int32()),
                "end_at": pa.array([e for _, e in best.values()], pa.int64())})
        return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)

    found = [search(context.broadcast(item_indexes(block, edit_rate))) for block in item_blocks(benchmark)]
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the corpus under ``root`` with the benchmark items that they contain."""
    return benchmark_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
