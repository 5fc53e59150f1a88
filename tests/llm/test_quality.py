"""Text statistics against plain counting; verdicts and scores against held-out labels."""

from __future__ import annotations

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm import quality_model as qm
from orderlake.llm import quality_rules as qr

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counting(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "é\x1c漢 # |\n\n \nx\nx\r\nx"]
    texts += [rng.choice(" \n").join(rng.choices("abcd", k=rng.randint(0, 60))) + "\n" for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = qr.judge_documents(docs, labels).select("row.*", "stats", "base_failed", "kept").collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = counted(r.text)
        assert tuple(r.stats)[:5] == expected, r.text
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert (r.base_failed, r.kept) == (failed, not failed)
    kept = qr.good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert qr.good_documents(docs.where("false"), labels).count() == 0


def test_covering_finds_the_rule():
    rng = random.Random(1)
    samples = [{"a": rng.random(), "b": rng.random(), "noise": rng.random()} for _ in range(3000)]
    rules = qr.learn_rules([(s, s["a"] > 0.7 and s["b"] < 0.4 or s["a"] < 0.1) for s in samples])
    fresh = [{"a": rng.random(), "b": rng.random(), "noise": rng.random()} for _ in range(2000)]
    found = [any(all(c.holds(s[c.statistic]) for c in rule) for rule in rules) for s in fresh]
    truth = [s["a"] > 0.7 and s["b"] < 0.4 or s["a"] < 0.1 for s in fresh]
    assert sum(a == b for a, b in zip(found, truth)) > 0.96 * len(fresh)
    assert qr.learn_rules([]) == [] and qr.learn_rules([(s, False) for s in samples]) == []


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = [r for r in qm.quality_scores(spark, sf001).collect()]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
               and r.predicted == (r.score >= 0.3) for r in scored)
    judged = [r for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and sum(r.predicted == labels[r.doc_id] for r in judged) >= 0.93 * len(judged)
    verdicts = qr.document_quality(spark, sf001).where("not base_failed").collect()
    good = [r.kept for r in verdicts if labels.get(r.doc_id) == 1]
    bad = [r.kept for r in verdicts if labels.get(r.doc_id) == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_model_learns_interactions():
    import numpy as np
    rng = np.random.default_rng(0)
    values = rng.random((6000, 3))
    target = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = qm.fit(values[:4000], target[:4000])
    assert ((model.scores(values[4000:]) > 0.5) == target[4000:]).mean() > 0.95
    assert qm.fit(values[:0], target[:0]).scores(values[:2]) == pytest.approx([0.5, 0.5])


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "x " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    out = qm.score_documents(docs, qm.learn_quality(docs, labels))
    assert out.count() == 4 and out.where(F.col("score").isNull() | F.isnan("score")).count() == 0
