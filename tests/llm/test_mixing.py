"""Source targets against plain re-sharing, the words taken, and the training order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import mixing


def shared_out(sizes, weights, cap):
    """Targets by literally sharing the excess again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(cap * sizes[s] for s in capped)
        target = {s: cap * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in free) for s in names}
        above = {s for s in free if target[s] > cap * sizes[s]}
        if not above:
            return target
        capped |= above


def corpus(seed, n):
    rng = random.Random(seed)
    names = ["big", "b", "Z", "é", "", None, "=x", "null"]
    return [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40, 200])) if i % 50 else None,
             "big" if rng.random() < 0.4 else rng.choice(names), "clash") for i in range(n)]


def test_mix_meets_targets(spark):
    rows = corpus(3, 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    plan = mixing.mixing_plan(docs).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = shared_out(sizes, [5, 2, 1], 3)
    taken = dict.fromkeys(sizes, 0)
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert len(r.positions) == r.copies <= 3 and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.copies * r.size
    assert len(plan) == len(rows)
    for source, words in taken.items():
        assert abs(words - expected[source]) <= max(0.01 * expected[source], 50)
    assert sorted(map(str, mixing.mixing_plan(docs.repartition(5)).collect())) == sorted(map(str, plan))


def test_positions_follow_the_schedule(spark):
    schedule = ((0.0, 3.0), (0.25, 1.0), (1.0, 2.0))
    shares = spark.range(0, 101).select((F.col("id") / 100).alias("share"))
    got = shares.select("share", mixing.progress_at(F.col("share"), schedule).alias("t")).collect()
    total = mixing.mean_weight(schedule)

    def given(t, steps=4000):
        weight = lambda x: 3 - 8 * x if x < 0.25 else 1 + (x - 0.25) / 0.75
        return sum(weight((i + 0.5) * t / steps) for i in range(steps)) * t / steps / total
    for r in got:
        assert given(r.t) == pytest.approx(r.share, abs=1e-3)


def test_mixed_documents_are_in_training_order(spark):
    docs = spark.createDataFrame([(i, "a b c", "s" + str(i % 3)) for i in range(300)] + [(5, "a b c", "s2")],
                                 "doc_id long, text string, source string")
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    order = [r.source for r in out.collect()]
    half = len(order) // 2
    assert order[:half].count("s0") > order[half:].count("s0")  # its weight falls
    assert order[:half].count("s2") < order[half:].count("s2")  # its weight rises
    assert mixing.mix_documents(docs.where("false")).count() == 0


def test_documents_after_an_overlong_one_follow_the_schedule(spark):
    rows = [(i, "w " * 10, "a") for i in range(200)] + [(1000 + i, "w " * 10, "b") for i in range(300)]
    for long_id in range(2000, 2005):  # wherever the long document falls in the source's order
        docs = spark.createDataFrame([*rows, (long_id, "w " * 5000, "b")], "doc_id long, text string, source string")
        plan = mixing.mixing_plan(docs).where("source = 'b' and copies > 0").collect()
        ends = sorted(r.positions[-1] for r in plan)
        assert len(ends) == 300 and len(set(ends)) == 300 and ends[-1] < 0.8
        assert max(b - a for a, b in zip(ends, ends[1:])) < 0.01


def test_gaps_are_filled_exactly_where_sizes_allow(spark):
    for start in (0, 4, 8):  # whatever the order of the documents
        sizes = [1000, 400, 400, 400]
        rows = [(start + i, "w " * n, "a") for i, n in enumerate(sizes)] + [(900, "w " * 2000, "b")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        plan = mixing.mixing_plan(docs).where("source = 'a'").collect()
        assert plan[0].target == pytest.approx(3000)
        assert sum(r.copies * r.size for r in plan) == 3000
