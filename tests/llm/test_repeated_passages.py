"""Passages removed, against a plain search over all windows."""

from __future__ import annotations

import random
import re

from orderlake.llm import repeated_passages as rp


def kept_by_hand(rows, window=13):
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for d, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, float("inf")), float("inf") if d is None else d)
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (float("inf") if d is None else d):
                gone.update(range(i, i + window))
        out.append((d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(2)
    vocab = [f"w{i}ß" for i in range(4000)]
    passages = [rng.choices(vocab, k=k) for k in (12, 13, 14, 60, 200)]
    rows = [(None, None), (1, ""), (2, " \n "), (3, "a\x1cb " * 20)]
    for i in range(400):
        words = rng.choices(vocab, k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)
        rows.append((rng.randint(-50, 10 ** 12), rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(None, rows[20][1]), (None, rows[20][1]), rows[30], rows[31], (rows[31][0], rows[30][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, starts string").repartition(6)
    got = rp.remove_repeated_passages(docs).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, kept_by_hand(rows)))


def test_empty_and_unique_tables(spark):
    schema = "doc_id long, text string"
    assert rp.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    out = rp.remove_repeated_passages(spark.createDataFrame([(1, "only one")], schema)).collect()
    assert [tuple(r) for r in out] == [(1, 2, 0, "only one")]


def test_rows_do_not_grow_with_the_parts(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(3012))
    docs = spark.createDataFrame([(i, text) for i in range(1, 5)], "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert rp.estimate_repeats(docs.selectExpr("cast(text as binary) text"), 13)[1] == 12000
    for windows in (4_000_000, 50):   # few and many parts
        monkeypatch.setattr(rp, "PART_WINDOWS", windows)
        found = rp.repeated_windows(docs).collect()
        assert sorted((r.doc_id, len(r.starts) // 4) for r in found) == [(2, 3000), (3, 3000), (4, 3000)]
