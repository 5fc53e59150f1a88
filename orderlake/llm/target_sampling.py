"""Importance resampling: draw documents whose words and word pairs look like those of a target set.

Features are hashed into buckets. A bucket's gain tells how much more frequent
it is in the target than in the corpus, and a document's weight is the mean
gain of its features. Counts and gains are integers, held as planes of one bit
per bucket: the product of two planes is the number of bits that they share,
times a power of two, so a few AND and popcount steps give exact sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import documents, materialize
from orderlake.sources.tables import read_table

BUCKETS = 10_000
WORDS_OF_BITS = -(-BUCKETS // 64)
# Documents whose bucket counts a task holds at a time, as one matrix.
TEXTS_AT_A_TIME = 256
# ASCII characters other than letters and digits part words; capital letters become small.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def text_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two words joined by a space."""
    words = text.translate(LETTERS).split()
    singles = list(map(crc32, words))
    # A checksum continues over further bytes, so a pair costs no new text.
    pairs = map(crc32, words[1:], [crc32(b" ", c) for c in singles[:-1]])
    return len(words), np.array([*singles, *pairs], np.uint32) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. One number per bucket reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(text_buckets(text.as_py() or b"", buckets)[1], minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets, dtype=np.int32)), pa.array(total)], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "bucket int, n long")
    counts = np.zeros(buckets, np.int64)
    for row in rows.where("n > 0").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    s, t, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(power of two, plane) for each bit that any number in the rows has; a plane packs a row's bits into words."""
    out = []
    for bit in range(int(numbers.max(initial=0)).bit_length()):
        packed = np.packbits((numbers >> bit & 1).astype(bool), axis=-1)
        plane = np.zeros((*numbers.shape[:-1], -(-numbers.shape[-1] // 64) * 8), np.uint8)
        plane[..., :packed.shape[-1]] = packed
        out.append((1 << bit, plane.view(np.uint64)))
    return out


def plane_sums(counts: np.ndarray, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum of count times gain over the buckets of each row. ``gains`` are planes with signed powers of two."""
    out = np.zeros(len(counts), np.int64)
    most = counts.max(axis=1, initial=0)
    for power, plane in bit_planes(counts):
        rows = np.flatnonzero(most >= power)   # only long texts have high bits
        some = plane[rows]
        for gain, mask in gains:
            out[rows] += power * gain * np.bitwise_count(some & mask).sum(axis=1, dtype=np.int64)
    return out


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document against the texts of ``target``.

    ``weight`` is the mean gain of the document's features, rounded down; 0
    without features, as for null and empty texts. Rows are kept as they
    come, repeated and null doc_ids included; other columns are dropped.
    """
    gain = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    gains = [(sign * power, plane) for sign in (1, -1) for power, plane in bit_planes(np.maximum(sign * gain, 0))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                part = batch.slice(at, TEXTS_AT_A_TIME)
                counts, words = np.zeros((len(part), buckets), np.uint32), []
                for row, text in zip(counts, part["text"]):
                    n_words, found = text_buckets(text.as_py() or b"", buckets)
                    words.append(n_words)
                    row += np.bincount(found, minlength=buckets).astype(np.uint32)
                features = counts.sum(axis=1, dtype=np.int64)
                weight = plane_sums(counts, gains) // np.maximum(features, 1)
                yield pa.record_batch([part["doc_id"], pa.array(words, pa.int64()), pa.array(features), pa.array(weight)],
                                      names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier the higher their weight.

    Adds ``score``, the weight plus noise fixed by seed and doc_id, and
    ``rank``: 1 for the highest score, null if not drawn; ties go to the
    smaller doc_id, null ids last. Rows that repeat a doc_id are drawn one by
    one. Scores are whole numbers, so ranks follow from the number of
    documents per score, and only those with equal scores are sorted.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = materialize(weighted.withColumns({"score": F.col("weight") + noise, "enough": F.col("n_words") >= min_words}), "scores")
    per_score = scored.where("enough").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    # One row per different score, a bounded number whatever the corpus holds.
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    places = per_score.select(F.col("score").alias("at"), higher.alias("higher"), size.alias("size")).where("higher < size")
    found = scored.join(F.broadcast(places), F.col("enough") & (F.col("score") == F.col("at")), "left")
    columns = ["doc_id", "n_features", "weight", "score"]
    near = found.where("at is not null")
    same = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "n_features", "weight")
    rank = F.col("higher") + F.row_number().over(same)
    drawn = near.select(*columns, F.when(rank <= F.col("size"), rank).alias("rank"))
    return drawn.unionByName(found.where("at is null").select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document for a draw of a quarter that resembles the benchmark."""
    return draw(importance_weights(documents(spark, root), read_table(spark, root, "benchmark")))
