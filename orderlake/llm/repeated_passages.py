"""Remove passages that already stand in an earlier document, found by exact 13-word windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import documents

WINDOW_WORDS = 13
# The count-min sketch: rows of 2 ** COLUMN_BITS counters. Counters stop at two, because only repeats
# matter, so the merged sketch takes one bit per counter: 32 MB a row, whatever the size of the corpus.
# Few windows pass by chance while a corpus has fewer windows than a row has counters; beyond that
# more pass to the exact step, which costs time and no correctness. Give large executors more bits.
SKETCH_ROWS = 2
COLUMN_BITS = 28
SLICE_BITS = 22
# Windows that one task holds at a time.
SKETCH_BATCH = 6_000_000
EXACT_BATCH = 1_500_000
# Windows that the exact step compares at a time, on average. A corpus is dealt out over as many parts as that takes.
PART_WINDOWS = 4_000_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Two 64-bit hashes of every run of ``window`` words, as an array of shape (runs, 2)."""
    runs = len(words) - window + 1
    if runs < 1:
        return np.empty((0, 2), np.uint64)
    single = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8").reshape(-1, 2)
    total = single[:runs].copy()
    for i in range(1, window):
        total *= MULTIPLIERS
        total += single[i:i + runs]
    return total * MULTIPLIERS


def cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return (hashes[:, row] >> np.uint64(64 - COLUMN_BITS)).astype(np.uint32)


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def estimate_repeats(texts: DataFrame, window: int) -> tuple[list[np.ndarray], int]:
    """Merge the sketches of all partitions: per row, one bit for each counter that reached two. Also counts all windows.

    Every task counts its own windows and sends its counters slice by slice;
    equal slices meet in one task, which adds them up in place. No count is
    ever too low, so no repeated window is lost.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for text in batch["text"]:
                held.append(window_hashes((text.as_py() or b"").split(), window))
                size += len(held[-1])
                if size >= SKETCH_BATCH:
                    yield from slices(held)
                    held, size = [], 0
        if size:
            yield from slices(held)

    def slices(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row in range(SKETCH_ROWS):
            found = np.sort(np.concatenate([cells(x, row) for x in held]))
            bounds = np.searchsorted(found, np.arange((1 << COLUMN_BITS - SLICE_BITS) + 1, dtype=np.int64) << SLICE_BITS)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                part = found[a:b] & np.uint32((1 << SLICE_BITS) - 1)
                one = np.zeros(1 << SLICE_BITS, np.uint8)
                two = one.copy()
                one[part] = 1
                two[part[1:][part[1:] == part[:-1]]] = 1
                yield pa.record_batch({
                    "slice": pa.array([row << COLUMN_BITS - SLICE_BITS | i], pa.int32()),
                    "windows": pa.array([0 if row else b - a], pa.int64()),
                    "one": pa.array([pack(np.packbits(one))], pa.binary()),
                    "two": pa.array([pack(np.packbits(two))], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        counts: Counter[int] = Counter()
        for batch in batches:
            for name, windows, one, two in zip(*(batch[c].to_pylist() for c in ("slice", "windows", "one", "two"))):
                counts[name] += windows
                one, two = unpack(one, np.uint8), unpack(two, np.uint8)
                if name in sums:
                    seen, again = sums[name]
                    again |= two | (seen & one)
                    seen |= one
                else:
                    sums[name] = one.copy(), two.copy()
        for name, (_, again) in sums.items():
            yield pa.record_batch({"slice": pa.array([name], pa.int32()), "windows": pa.array([counts[name]], pa.int64()),
                                   "two": pa.array([again.tobytes()], pa.binary())})

    merged = (texts.select("text").mapInArrow(sketch, "slice int, windows long, one binary, two binary")
              .repartition("slice").mapInArrow(merge, "slice int, windows long, two binary"))
    total = 0
    rows = [np.zeros(1 << COLUMN_BITS - 3, np.uint8) for _ in range(SKETCH_ROWS)]
    per_row, width = 1 << COLUMN_BITS - SLICE_BITS, 1 << SLICE_BITS - 3
    for r in merged.toLocalIterator():
        total += r["windows"]
        row, place = divmod(r["slice"], per_row)
        rows[row][place * width:(place + 1) * width] = np.frombuffer(r["two"], np.uint8)
    return rows, total


def first_in_group(hashes: np.ndarray, tails: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every window, the smallest document id among windows with the same hashes."""
    order = np.lexsort((tails, hashes))
    h, t = hashes[order], tails[order]
    start = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (t[1:] != t[:-1]))))
    lowest = np.empty(len(ids), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(ids[order], start), np.diff(np.append(start, len(ids))))
    return lowest


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Windows that also start in a document with a smaller doc_id: (doc_id, mark, starts).

    ``mark`` is a hash of the text, to tell rows with the same doc_id apart;
    ``starts`` packs word positions, and a document may have several rows.
    A task first settles the windows that its own documents repeat. What it
    sends on is at most one document's share of each different window, so a
    passage that stands in a third of all documents arrives once per task.
    The parts answer batch by batch, not document by document, and each batch
    then gives one row per document, however many parts its windows went to.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("doc_id"),
                        F.hash("text").alias("mark"), F.col("text").cast("binary").alias("text"))
    spark = docs.sparkSession
    bits, total = estimate_repeats(texts, window)
    sketch = spark.sparkContext.broadcast(bits)
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_WINDOWS))

    def repeats(hashes: np.ndarray) -> np.ndarray:
        """Positions of windows whose counters all reached two."""
        at = np.arange(len(hashes))
        for row, bits in enumerate(sketch.value):
            cell = cells(hashes[at], row)
            at = at[(bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)]
        return at

    def record(part: int, batch: int, ids: np.ndarray, marks: np.ndarray, doc: np.ndarray, starts: np.ndarray,
               hashes: np.ndarray, tails: np.ndarray) -> pa.RecordBatch:
        own, counts = np.unique(doc, return_counts=True)
        fields = {"ids": pack(ids[own]), "marks": marks[own].tobytes(), "counts": pack(counts.astype(np.int32)),
                  "starts": pack(np.diff(starts, prepend=np.int32(0))), "hashes": hashes.tobytes(), "tails": tails.tobytes()}
        return pa.record_batch({"part": pa.array([part], pa.int32()), "batch": pa.array([batch], pa.int64()),
                                **{k: pa.array([v], pa.binary()) for k, v in fields.items()}})

    def settle(number: int, ids: list[int], marks: list[int], held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Split a batch of windows into those that it shows to be repeated and those to compare with other tasks."""
        found = [repeats(x) for x in held]
        doc = np.repeat(np.arange(len(held), dtype=np.int32), [len(x) for x in found])
        if not len(doc):
            return
        hashes = np.concatenate([x[f] for x, f in zip(held, found)])
        starts = np.concatenate(found).astype(np.int32)
        ids, marks = np.array(ids, np.int64), np.array(marks, np.int32)
        head, tail = hashes[:, 0].copy(), hashes[:, 1].astype(np.uint32)
        later = ids[doc] > first_in_group(head, tail, ids[doc])
        if later.any():
            # Any part will do; the sum differs between batches even if they start with the same passage.
            yield record(int(head[later].sum() % np.uint64(parts)), number, ids, marks, doc[later], starts[later], head[:0], tail[:0])
        open_, place = np.flatnonzero(~later), head[~later] % np.uint64(parts)
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(parts + 1))
        for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                x = open_[order[a:b]]
                yield record(part, number, ids, marks, doc[x], starts[x], head[x], tail[x])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        marks: list[int] = []
        held: list[np.ndarray] = []
        size = 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, mark, text in zip(batch["doc_id"].to_pylist(), batch["mark"].to_pylist(), batch["text"]):
                x = window_hashes((text.as_py() or b"").split(), window)
                if len(x):
                    ids.append(doc_id)
                    marks.append(mark)
                    held.append(x)
                    size += len(x)
                if size >= EXACT_BATCH:
                    yield from settle(number, ids, marks, held)
                    ids, marks, held, size = [], [], [], 0
                    number += 1
        yield from settle(number, ids, marks, held) if held else ()

    def compare(group: pa.Table) -> pa.Table:
        """Among all windows of one part, those with an earlier document, as one row per batch that sent some."""
        batches, ids, marks, starts, settled, heads, tails = [], [], [], [], [], [], []
        for r in group.to_pylist():
            counts = unpack(r["counts"], np.int32)
            ids.append(np.repeat(unpack(r["ids"], np.int64), counts))
            marks.append(np.repeat(np.frombuffer(r["marks"], np.int32), counts))
            starts.append(np.cumsum(unpack(r["starts"], np.int32), dtype=np.int32))
            batches.append(np.full(len(starts[-1]), r["batch"]))
            settled.append(np.full(len(starts[-1]), not r["hashes"]))
            heads.append(np.frombuffer(r["hashes"], np.uint64))
            tails.append(np.frombuffer(r["tails"], np.uint32))
        batches, ids, marks, starts, later = map(np.concatenate, (batches, ids, marks, starts, settled))
        unsettled = np.flatnonzero(~later)
        if len(unsettled):
            own = ids[unsettled]
            later[unsettled] = own > first_in_group(np.concatenate(heads), np.concatenate(tails), own)
        order = np.flatnonzero(later)[np.argsort(batches[later], kind="stable")]
        names, first = np.unique(batches[order], return_index=True)
        rows = np.split(order, first[1:]) if len(first) else []
        return pa.table({"batch": pa.array(names, pa.int64()), **{
            name: pa.array([pack(values[x]) for x in rows], pa.binary())
            for name, values in (("ids", ids), ("marks", marks), ("starts", starts))}})

    def by_document(group: pa.Table) -> pa.Table:
        """The answers of all parts to one batch, as one row per document."""
        ids, marks, starts = (np.concatenate([unpack(x, kind) for x in group[name].to_pylist()])
                              for name, kind in (("ids", np.int64), ("marks", np.int32), ("starts", np.int32)))
        order = np.lexsort((marks, ids))
        ids, marks, starts = ids[order], marks[order], starts[order]
        first = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]))))
        return pa.table({"doc_id": pa.array(ids[first]), "mark": pa.array(marks[first]),
                         "starts": pa.array([x.tobytes() for x in np.split(starts, first[1:])], pa.binary())})

    sent = texts.mapInArrow(candidates, "part int, batch long, ids binary, marks binary, counts binary, starts binary, "
                                        "hashes binary, tails binary")
    answers = sent.groupBy("part").applyInArrow(compare, "batch long, ids binary, marks binary, starts binary")
    return answers.groupBy("batch").applyInArrow(by_document, "doc_id long, mark int, starts binary")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document, what is left without passages of earlier documents: (doc_id, n_words, n_removed, kept_text).

    A word goes if a window of ``window`` words that covers it also starts in
    a document with a smaller doc_id. All windows are judged on the texts as
    they came. Words are separated by space or \\t \\n \\v \\f \\r, are compared
    unchanged, and the kept ones are joined by one space. Null and empty texts
    have no words. Rows without doc_id count as last. Repeated rows with one
    doc_id do not remove each other's words; other columns are ignored.
    """
    found = repeated_windows(docs, window).groupBy("doc_id", "mark").agg(F.collect_list("starts").alias("starts"))
    texts = docs.select(F.col("doc_id").cast("long").alias("own_id"), F.col("text").cast("binary").alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("doc_id"),
                        F.hash("text").alias("mark"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, starts in zip(batch["text"], batch["starts"].to_pylist()):
                words = (text.as_py() or b"").split()
                sizes.append(len(words))
                if starts:
                    steps = np.zeros(len(words) + 1, np.int32)
                    at = np.frombuffer(b"".join(starts), np.int32)
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + window, -1)
                    stays = np.cumsum(steps[:-1]) == 0
                    words = list(compress(words, stays.tolist()))
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch["own_id"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept_text"])

    joined = texts.join(found, ["doc_id", "mark"], "left").select("own_id", "text", "starts")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what each document of the corpus under ``root`` keeps."""
    return remove_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
