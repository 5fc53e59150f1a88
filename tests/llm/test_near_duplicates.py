"""Near-duplicate groups against a brute-force search over all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from orderlake.llm import near_duplicates as nd
from orderlake.llm.components import connected_components


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints):
    """doc_id to smallest linked doc_id, by comparing every pair."""
    parent = {d: d for d in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {d: find(d) for d in ids}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocab = [f"Word{i}é" for i in range(300)]
    base = [" ".join(rng.choices(vocab, k=rng.randint(1, 200))) for _ in range(60)]
    texts = [None, "", " \n\t", "one", "two words", "ONE", "non breaking\x1cparts stay", *base, *base[:9]]
    for text in base[:30]:  # copies with a word changed
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in nd.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {d: f for d, (f, _) in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: c for d, (_, c) in got.items()} == brute_groups(prints)


def test_links_of_crowded_neighbourhoods(spark):
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    values = {centre}
    for _ in range(400):  # many values a few bits from one centre, as a large group of near copies has
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    for distance in (1, 2):
        parts = {r.node: r.component for r in connected_components(nd.link_fingerprints(prints, distance)).collect()}
        parent = {}

        def find(x):
            while parent.get(x, x) != x:
                x = parent[x]
            return x
        ordered = sorted(values, key=signed.get)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                if (a ^ b).bit_count() <= distance:
                    x, y = sorted((find(a), find(b)), key=signed.get)
                    parent[y] = x
        expected = {signed[v]: signed[find(v)] for v in values}
        assert {v: parts.get(v, v) for v in expected} == expected


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same text here now"), (7, "same text here now"), (7, "same text here now")]
    out = nd.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in out) == [("7", 7), ("7", 7), ("None", 7)]


def test_components_of_a_long_chain(spark):
    links = spark.range(0, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    parts = connected_components(links)
    assert parts.count() == 301 and parts.select("component").distinct().first()[0] == 0
