"""Token ids of a corpus in compact files: canonical Huffman codes, readable from any checkpoint."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence, Set
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.store import documents, materialize, parts
from orderlake.llm.tokenizer_files import tokenizer_json
from orderlake.plans.context import work_dir

END_ID = 1
LONGEST_CODE = 18
# Ids between two checkpoints, which hold the bit where decoding can start.
CHECKPOINT_IDS = 256
BATCH_IDS = 500_000
# Bounds on what a Python worker remembers, and on the text that it encodes at a time.
CACHED_WORDS = 300_000
BATCH_BYTES = 3_000_000
SEPARATORS = "|~^"
# Marks that end a word: no token spans the place before them.
CLOSING = ".,;:!?#$%&*)"


class WordIds:
    """Encodes texts word by word, and remembers the ids of words.

    Only for tokenizers that drop white space and case and part letters from
    punctuation, so that a text's ids are those of its words in turn. Plain
    words go straight to the tokenizer's model. Others are encoded many at a
    time, with a separator between them that has one id of its own. Memory is
    bounded: once full, it keeps the words seen first, which are the frequent
    ones, and new words last for one call.
    """

    def __init__(self, tokenizer: str, separator: str) -> None:
        self.tokenizer, self.separator = Tokenizer.from_str(tokenizer), separator
        self.model = self.tokenizer.model
        self.mark = self.tokenizer.encode(separator, add_special_tokens=False).ids[0]
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of each text."""
        # Case and closing marks would make many forms of one word.
        lower = pc.ascii_lower(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, rf"([a-z0-9])([{re.escape(CLOSING)}]+[ \n])", r"\1 \2"))
        found = split.flatten().dictionary_encode()
        words = found.dictionary.cast(pa.large_binary()).to_pylist()
        new = dict.fromkeys(w for w in words if w not in self.words)
        room = max(0, CACHED_WORDS - len(self.words))
        self.words |= self.encode(new.keys())
        packed = pa.array(map(self.words.__getitem__, words), pa.large_binary(), size=len(words)).take(found.indices)
        for word in islice(new, room, None):
            del self.words[word]
        _, offsets, data = packed.buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        out = [data[a:b] for a, b in zip(ends, ends[1:])]
        for i, text in enumerate(lower.cast(pa.large_binary()).to_pylist()):
            if any(token in text for token in self.special):  # these tokens depend on case
                out[i] = np.array(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, np.uint32).tobytes()
        return out

    def encode(self, words: Set[bytes]) -> dict[bytes, bytes]:
        tokenize, apart = self.model.tokenize, self.separator.encode()
        out = {w: array("I", [t.id for t in tokenize(w.decode())]).tobytes() for w in words if w.isalpha()}
        rest = [w for w in words if w not in out and apart not in w]
        groups = [rest[i:i + 500] for i in range(0, len(rest), 500)]
        joined = [f" {self.separator} ".join(map(bytes.decode, g)) for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark)
            data, start = ids.tobytes(), 0
            for word, cut in zip(group, [*cuts.tolist(), len(ids)], strict=True):
                out[word] = data[4 * start:4 * cut]
                start = cut + 1
        for word in words - out.keys():
            out[word] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, np.uint32).tobytes()
        return out


@lru_cache(maxsize=1)
def word_ids(tokenizer: str, separator: str) -> WordIds:
    """Shared by the tasks that a Python worker runs one after another."""
    return WordIds(tokenizer, separator)


def word_separator(tokenizer: Tokenizer) -> str | None:
    """A separator for ``WordIds``, or None if the tokenizer does not treat words as it needs."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if any([t.id for t in tokenizer.model.tokenize(x)] != ids(x) for x in ("a", "one", "wordswithoutspaces")):
        return None
    for mark in SEPARATORS:
        if len(ids(mark)) == 1 and all(ids(f"{a}{gap}{b}") == ids(a) + ids(b) for a in ("One", mark, "é,") for b in (
                "two's", mark, ".") for gap in (" ", "\n", " \t ")) and not ids(" \n") and all(
                ids(a + b) == ids(a.lower()) + ids(b) for a in ("One", "NO2", "é") for b in (*CLOSING, CLOSING, "!!")):
            return mark
    return None


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID, kind: str = "<u4",
              order: Sequence[str] = ()) -> DataFrame:
    """(doc_id, ids: packed numbers of ``kind``) of every whole text, each closed by ``end_id``; null texts are empty.

    The columns named in ``order``, whole numbers, are kept too.
    """
    separator = word_separator(Tokenizer.from_str(tokenizer))
    names = [f"order_{i}" for i in range(len(order))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None if separator else Tokenizer.from_str(tokenizer)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for rows in parts(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), BATCH_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts = [x or b"" for x in part["text"].to_pylist()]
                if model is None:
                    ids = [x + end for x in word_ids(tokenizer, separator).ids(texts)]
                else:
                    found = model.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)
                    ids = [np.array(x.ids, np.uint32).tobytes() + end for x in found]
                if kind != "<u4":
                    ids = [np.frombuffer(x, "<u4").astype(kind).tobytes() for x in ids]
                yield pa.record_batch([*(part[c] for c in kept), pa.array(ids, pa.binary())], names=[*kept, "ids"])

    kept = ["doc_id", *names]
    return docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("long").alias(n) for c, n in zip(order, names)],
                       F.col("text").cast("binary").alias("text")).mapInArrow(run, "".join(f"{c} long, " for c in kept) + "ids binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits per symbol that code the counted symbols in the fewest bits, none longer than ``longest``.

    Package-merge: ``longest`` times, neighbours in the sorted list are paired
    and merged with the single symbols again. A symbol's length is how often
    it is among the cheapest 2n - 2 entries, counted back from the last list.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of over {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    rows, weights = [np.ones(len(single), bool)], single
    for _ in range(longest - 1):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((single, pairs))
        order = np.argsort(both, kind="stable")
        weights = both[order]
        rows.append(order < len(single))
    take = 2 * len(used) - 2
    for row in reversed(rows):
        symbols = int(row[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol, so that the lengths alone define them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    # Place of each code among all bit strings of the greatest length.
    steps = np.left_shift(1, LONGEST_CODE - sizes)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - sizes)
    return codes


def encode_blocks(ids: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Code each document's ids as a block of 32-bit words, with the bit offsets of its checkpoints."""
    sizes = np.array([len(x) for x in ids])
    flat = np.concatenate(ids)
    bits = lengths[flat].astype(np.int64)
    firsts = np.cumsum(sizes) - sizes
    place = np.cumsum(bits) - bits
    place -= np.repeat(place[firsts], sizes)
    words = (place[firsts + sizes - 1] + bits[firsts + sizes - 1] + 31) // 32
    base = np.concatenate(([0], np.cumsum(words)))
    at = place + np.repeat(base[:-1] * 32, sizes)
    values = codes[flat] << (64 - (at & 31) - bits).astype(np.uint64)
    word = at >> 5
    new = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    sums = np.add.reduceat(values, new)  # codes do not overlap, so adding sets their bits
    out = np.zeros(base[-1] + 1, np.uint64)
    out[word[new]] += sums >> np.uint64(32)
    out[word[new] + 1] += sums & np.uint64(0xFFFFFFFF)
    stream = out.astype(">u4")
    return ([stream[a:b].tobytes() for a, b in zip(base, base[1:])],
            [place[f:f + n:CHECKPOINT_IDS].astype("<u4").tobytes() for f, n in zip(firsts, sizes)])


def decode_blocks(blocks: list[bytes], checkpoints: list[bytes], sizes: np.ndarray,
                  symbols: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Ids of all blocks in turn. Reads on from every checkpoint at once, one id each per step.

    ``symbols`` and ``bits`` give, for the next LONGEST_CODE bits of a stream,
    the id that they start with and the length of its code.
    """
    stream = np.frombuffer(b"".join(blocks) + bytes(8), ">u4").astype(np.uint64)
    pairs = (stream[:-1] << np.uint64(32)) | stream[1:]
    base = np.cumsum([0, *(8 * len(b) for b in blocks)])[:-1]
    starts = [np.frombuffer(c, "<u4") for c in checkpoints]
    lanes = np.array([len(s) for s in starts])
    at = np.concatenate(starts).astype(np.int64) + np.repeat(base, lanes)
    index = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    left = np.minimum(np.repeat(sizes, lanes) - index * CHECKPOINT_IDS, CHECKPOINT_IDS)
    target = np.repeat(np.cumsum(sizes) - sizes, lanes) + index * CHECKPOINT_IDS
    order = np.argsort(-left, kind="stable")
    at, left, target = at[order], left[order], target[order]
    active = np.searchsorted(-left, -np.arange(CHECKPOINT_IDS), side="left")
    out = np.empty(int(sizes.sum()), np.uint32)
    for step, n in enumerate(active.tolist()):
        if not n:
            break
        now = at[:n]
        ahead = (pairs[now >> 5] << (now & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST_CODE)
        out[target[:n] + step] = symbols[ahead]
        now += bits[ahead]
    return out


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(1, LONGEST_CODE - lengths[order].astype(np.int64))
    symbols, bits = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.int64)
    symbols[:spans.sum()], bits[:spans.sum()] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return symbols, bits


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, order: Sequence[str] = ()) -> None:
    """Write the ids of all documents under ``path`` in the order of the columns ``order``, or else by doc_id (nulls first).

    ``path``/blocks has one row per document: its place in the order, number of
    ids, coded ids and checkpoints. ``path``/code has the code length of each
    id, which defines the code. Lengths follow from the counts of ids in the
    whole corpus. Texts are encoded once; their ids wait in shared storage,
    are sorted there and then coded. An empty table gives empty files.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    ids = materialize(token_ids(docs, tokenizer, end_id, kind, order), "token-ids")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for x in batch["ids"]:
                part = np.bincount(np.frombuffer(x.as_buffer(), kind))
                if len(part) > len(total):
                    total = np.pad(total, (0, len(part) - len(total)))
                total[:len(part)] += part
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    # At most one row per entry of the vocabulary.
    counted = ids.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    for r in counted:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id long, bits int").coalesce(1).write.parquet(
        f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), kind) for x in batch["ids"]]
            for part in parts(map(len, held), BATCH_IDS):
                blocks, checkpoints = encode_blocks(held[part], lengths, codes)
                yield pa.record_batch([batch["doc_id"][part.start:part.stop],
                                       pa.array([len(x) for x in held[part]], pa.int64()),
                                       pa.array(blocks, pa.binary()), pa.array(checkpoints, pa.binary())],
                                      names=["doc_id", "n_tokens", "block", "checkpoints"])

    by = [*(c for c in ids.columns if c.startswith("order_")), "doc_id"]
    ordered = ids.repartitionByRange(*by).sortWithinPartitions(*by, "ids").select("doc_id", "ids")
    coded = ordered.mapInArrow(encode, "doc_id long, n_tokens long, block binary, checkpoints binary")
    coded.withColumn("place", F.monotonically_increasing_id()).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(place, doc_id, n_tokens, ids: packed 32-bit numbers) of every document, decoded."""
    lengths = np.zeros(0, np.uint8)
    for r in spark.read.parquet(f"{path}/code").collect():
        lengths = np.pad(lengths, (0, max(0, r.id + 1 - len(lengths))))
        lengths[r.id] = r.bits

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            for part in parts(sizes.tolist(), BATCH_IDS):
                rows = batch.slice(part.start, part.stop - part.start)
                n = sizes[part]
                flat = decode_blocks(rows["block"].to_pylist(), rows["checkpoints"].to_pylist(), n, *table)
                ids = [x.tobytes() for x in np.split(flat, np.cumsum(n)[:-1])]
                yield pa.record_batch([rows["place"], rows["doc_id"], rows["n_tokens"], pa.array(ids, pa.binary())],
                                      names=["place", "doc_id", "n_tokens", "ids"])
    return spark.read.parquet(f"{path}/blocks").select("place", "doc_id", "n_tokens", "block", "checkpoints").mapInArrow(
        decode, "place long, doc_id long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand in the stream of all ids, with their checksum.

    (doc_id, start, n_tokens, ids_crc32). Totals come from the size column of
    the files; within a file, documents are added up in their order.
    """
    file = F.shiftright("place", 33)  # the part of a monotonically increasing id that names its partition
    totals = spark.read.parquet(f"{path}/blocks").groupBy(file.alias("file")).agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = read_token_files(spark, path).select("doc_id", "place", "n_tokens", file.alias("file"),
                                                F.crc32("ids").alias("ids_crc32"))
    return rows.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def packed_tokens(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json",
                  folder: str | None = None) -> DataFrame:
    """Write the token files of the corpus under ``root`` to the shared work folder and index them."""
    return pack_documents(documents(spark, root), tokenizer, folder)


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                   order: Sequence[str] = ()) -> DataFrame:
    """Write the token files of ``docs`` to the shared work folder, sorted by ``order`` or doc_id, and index them."""
    path = work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_json(tokenizer, folder), order=order)
    return token_file_index(docs.sparkSession, path)
