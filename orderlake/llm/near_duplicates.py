"""Near-duplicate documents by SimHash fingerprints, linked through a ring of segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.store import documents, materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Candidate groups up to this size are compared pair by pair; larger ones link through shared neighbours.
PAIRWISE_LIMIT = 32


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Words are runs of non-blank characters, with A-Z lower-cased; repeated
    shingles count each time. A text shorter than a shingle is hashed whole,
    one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in zip(starts, last)], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint: long holding the 64 bits) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  names=["doc_id", "text_hash", "fingerprint"])
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def ring_keys(value: Column, max_distance: int) -> Column:
    """Keys of which two values within ``max_distance`` bits share at least one.

    The bits form a ring of ``2 * max_distance + 1`` segments. If two values
    differ in at most d bits, some start on the ring has, for every chain
    length l, at most ``l * d / segments`` differing bits in its first l
    segments. So the first segments of that chain agree fully, and of the
    following ones, which may hold one differing bit, all but one agree. A key
    is the start, the segment left out and the bits that must agree.
    """
    m = 2 * max_distance + 1
    cuts = [BITS * i // m for i in range(m + 1)]
    masks = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(m)]
    exact = (m - 1) // max_distance
    loose = range(exact, min(m, (2 * m - 1) // max_distance))
    keys = []
    for start in range(m):
        for out in loose:
            kept = [*range(exact), *(x for x in loose if x != out)]
            mask = sum(masks[(start + x) % m] for x in kept)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            keys.append(F.struct(F.lit(start * m + out).alias("place"),
                                 value.bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct values of ``fingerprint`` within ``max_distance`` bits.

    Candidates share a ring key. Small candidate groups are compared pair by
    pair by their full distance. In a large one (thousands of near copies that
    differ in a few bits) pairs would grow with the square of the group, so
    there each value is listed under all values one bit away: with a distance
    of 2, two values are linked exactly if they share such a neighbour.
    Links within such a neighbourhood go to its smallest member.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance is 1 or 2")
    values = prints.select("fingerprint").distinct()
    keyed = values.select("fingerprint", F.explode(ring_keys(F.col("fingerprint"), max_distance)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(keyed.join(sizes, "key"), "ring-candidates")

    groups = (shared.where(F.col("members") <= PAIRWISE_LIMIT).groupBy("key")
              .agg(F.sort_array(F.collect_list("fingerprint")).alias("group")))
    pairs = (groups.select("group", F.explode("group").alias("a"))
             .select("a", F.explode(F.filter("group", lambda x: (x > F.col("a")) & (
                 F.bit_count(x.bitwiseXOR(F.col("a"))) <= max_distance))).alias("b")))

    crowded = shared.where(F.col("members") > PAIRWISE_LIMIT).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long")
                                             for i in range(BITS)))
    near = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
    if max_distance == 1:
        # One bit apart: one of the two values is itself the neighbour.
        near = near.join(crowded.select(F.col("fingerprint").alias("neighbour")), "neighbour", "left_semi")
        stars = near.select(F.col("fingerprint").alias("a"), F.col("neighbour").alias("b"))
    else:
        centres = near.groupBy("neighbour").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
        stars = near.join(centres.where("n > 1"), "neighbour").select(F.col("fingerprint").alias("a"), "b")
    return pairs.unionByName(stars.where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Give every document its group of near duplicates: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits; a document
    without links is its own group. Equal fingerprints are reduced to one
    before any comparison. Null texts count as empty; all texts without words
    form one group. A null doc_id is kept and never names a group that has
    other ids. Repeated rows return as often as they came.
    """
    prints = materialize(fingerprints(docs, shingle_words).drop("text_hash"), "fingerprints")
    parts = connected_components(link_fingerprints(prints, max_distance))
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = lowest.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near duplicates: (doc_id, text_hash).

    It is the one with the smallest doc_id, nulls last. Groups are told apart
    by their fingerprints, so documents that share a doc_id or have none stay
    in groups of their own. ``text_hash`` is Spark's xxhash64 of the text.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    parts = connected_components(link_fingerprints(prints, max_distance))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    lowest = prints.groupBy("fingerprint").agg(first.alias("first"))
    groups = lowest.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return groups.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select(
        "first.doc_id", "first.text_hash")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents of the corpus under ``root``."""
    return near_duplicate_groups(documents(spark, root))
