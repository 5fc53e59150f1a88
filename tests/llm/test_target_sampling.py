"""Importance resampling against a plain version that counts features in dictionaries. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from orderlake.llm import target_sampling as ts


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs, target):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s = Counter(bucket(f) for _, t in docs for f in features(t)[1])
    t = Counter(bucket(f) for x in target for f in features(x)[1])
    n, m = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n + 10000) / ((s[b] + 1) * (m + 10000))))
    rows = []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), None, len(words)])
    chosen = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    for rank, row in enumerate(chosen[:len(chosen) * 25 // 100], 1):
        row[4] = rank
    return rows


def test_draw_equals_the_plain_version(spark):
    some = random.Random(2)
    vocabulary = ["The", "cat", "é1", "don't", "x_y", "世界", "RUN", "İ", "a\x00b", "42", "-", "sat"]
    docs = [(i, " ".join(some.choices(vocabulary, k=some.randint(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!!"), (303, "the cat " * 70_000), (5, docs[5][1]), (None, docs[6][1]), (None, "cat " * 30)]
    target = ["the cat sat", "Cat sat 42", None]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, weight int, score string")
    got = ts.draw(ts.importance_weights(frame.repartition(7), spark.createDataFrame([(t,) for t in target], "text string")))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted((tuple(r[:5]) for r in plain(docs, target)), key=key)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ts.draw(ts.importance_weights(none, none)).count() == 0


def test_plane_sums_are_products():
    some = np.random.default_rng(1)
    counts = some.integers(0, 3, (20, 10_000)).astype(np.uint32)
    counts[3, 7], counts[4] = 1_000_003, 0
    gain = some.integers(-20_000, 20_000, 10_000)
    gains = [(sign * p, plane) for sign in (1, -1) for p, plane in ts.bit_planes(np.maximum(sign * gain, 0))]
    assert (ts.plane_sums(counts, gains) == counts.astype(np.int64) @ gain).all()
