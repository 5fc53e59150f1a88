"""Score text quality with an additive model: one lookup table per statistic and per pair of statistics."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import documents
from orderlake.sources.tables import read_table

# Labelled documents to learn from, picked by a hash of their id; their statistics are held on the driver.
MAX_LABELLED = 30_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
LEAST_ROWS = 10
ACCEPT_SCORE = 0.3
FOLDS = 5

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>@^~=_{}[]\\/"


def statistics(text: bytes | None) -> list[float]:
    """Numbers that describe a text, all 0 for an empty one."""
    text = text or b""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 10
    letters = sum(map(len, words))
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / letters
    lines = [x for x in text.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(n), letters / n, share(UPPER), share(DIGITS), share(SYMBOLS), share(b"!?"), share(b".,;:"),
            len(set(words)) / n, (pairs + 1) / n, 1 - len(set(lines)) / len(lines)]


def best_steps(weight: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """A tree of at most four leaves over ordered bins, as a value per bin.

    ``pull`` and ``weight`` are sums of first and second derivatives of the
    loss in each bin. Each split is the one that lowers the loss most.
    """
    def split(a: int, b: int) -> int | None:
        w, p = np.cumsum(weight[a:b]), np.cumsum(pull[a:b])
        left, right = w[:-1], w[-1] - w[:-1]
        gain = np.where((left > 1e-3) & (right > 1e-3), p[:-1] ** 2 / (left + 1) + (p[-1] - p[:-1]) ** 2 / (right + 1), 0.0)
        return a + 1 + int(gain.argmax()) if len(gain) and gain.max() > p[-1] ** 2 / (w[-1] + 1) else None

    top = split(0, len(weight))
    edges = {0, len(weight)} | ({top, split(0, top), split(top, len(weight))} - {None} if top else set())
    out = np.zeros(len(weight))
    for a, b in zip(sorted(edges), sorted(edges)[1:]):
        out[a:b] = pull[a:b].sum() / (weight[a:b].sum() + 1)
    return out


@dataclass
class AdditiveModel:
    """Sum of looked-up values, turned into a probability."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        for i, edges in enumerate(self.edges):
            total += self.tables[i][np.searchsorted(edges, values[:, i], side="right")]
        for k, (i, j) in enumerate(self.pairs):
            total += self.pair_tables[k][np.searchsorted(self.coarse[i], values[:, i], side="right"),
                                         np.searchsorted(self.coarse[j], values[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, target: np.ndarray) -> AdditiveModel:
    """Boost shallow trees, one statistic at a time in turn, then pairs of statistics on what is left.

    The pairs are those whose joint bins explain most of the remaining error.
    Trees of one statistic add up to its table, so the model stays a sum of
    tables that can be read and drawn.
    """
    n = values.shape[1]
    cuts = lambda bins: [np.unique(np.quantile(values[:, i], np.arange(1, bins) / bins)) if len(values) else np.zeros(0)
                         for i in range(n)]
    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    share = (target.sum() + 1) / (len(target) + 2)
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), np.zeros((n, BINS)), [],
                          np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(target)) < 2:
        return model
    bins = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(edges)]
    total = np.full(len(target), model.base)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, p * (1 - p), size), np.bincount(place, target - p, size)

    for _ in range(ROUNDS):
        for i in range(n):
            step = RATE * best_steps(*sums(bins[i], BINS))
            model.tables[i] += step
            total += step[bins[i]]
    small = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(coarse)]

    def explained(i: int, j: int) -> float:
        weight, pull = sums(small[i] * PAIR_BINS + small[j], PAIR_BINS ** 2)
        return float((pull ** 2 / (weight + 1)).sum())
    model.pairs = sorted(((i, j) for i in range(n) for j in range(i)), key=lambda p: explained(*p), reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((PAIRS, PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 3):
        for k, (i, j) in enumerate(model.pairs):
            place = small[i] * PAIR_BINS + small[j]
            weight, pull = (x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(place, PAIR_BINS ** 2))
            # Split on one statistic so that splits on the other, on either side, explain most.
            trials = []
            for cut in range(1, PAIR_BINS):
                halves = [(weight[r].sum(0), pull[r].sum(0)) for r in (slice(0, cut), slice(cut, None))]
                steps = [best_steps(*half) for half in halves]
                trials.append((sum(float(s @ half[1]) for s, half in zip(steps, halves)), cut, steps))
            _, cut, (before, after) = max(trials, key=lambda t: t[:2])
            step = RATE * np.concatenate((np.tile(before, (cut, 1)), np.tile(after, (PAIR_BINS - cut, 1))))
            model.pair_tables[k] += step
            total += step[small[i], small[j]]
    return model


def held_out(doc_id: int | None) -> bool:
    """Documents that are never learned from: a fifth, by checksum of the id."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == 0


def learn_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model to labelled documents outside the held-out fifth. Only texts are inputs."""
    key = F.col("doc_id").cast("long")
    picked = (labels.where(F.col("quality").isin(0, 1) & (F.crc32(key.cast("string")) % FOLDS != 0))
              .groupBy(key.alias("label_id")).agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(MAX_LABELLED))
    rows = docs.select(key.alias("doc_id"), F.col("text").cast("binary").alias("text")).join(
        F.broadcast(picked), F.col("doc_id") == F.col("label_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], batch["quality"].cast(pa.int32()),
                                   pa.array([statistics(x.as_py()) for x in batch["text"]], pa.list_(pa.float64()))],
                                  names=["doc_id", "quality", "values"])
    found = sorted(rows.select("doc_id", "quality", "text").mapInArrow(
        run, "doc_id long, quality int, values array<double>").collect())
    values = np.array([r["values"] for r in found]).reshape(-1, len(statistics(b"")))
    return fit(values, np.array([r["quality"] for r in found], float))


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every whole text; null and empty texts get the score of an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([statistics(x.as_py()) for x in batch["text"]]).reshape(len(batch), -1)
            scores = model.scores(values) if len(batch) else np.zeros(0)
            yield pa.record_batch([batch["doc_id"], pa.array([held_out(x) for x in batch["doc_id"].to_pylist()], pa.bool_()),
                                   pa.array(scores), pa.array((scores >= ACCEPT_SCORE).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document of the corpus under ``root``, learned from its labelled documents."""
    docs = documents(spark, root)
    return score_documents(docs, learn_quality(docs, read_table(spark, root, "labels")))
