"""Benchmark items found in documents, against a full edit-distance search."""

from __future__ import annotations

import random
import re

from orderlake.llm import decontamination as dc


def fewest_edits(item, text):
    """Edits between the item and its best part of the text, over the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_matches_full_search(spark):
    rng = random.Random(9)
    letters = "abcdeé漢 "
    words = lambda n: " ".join("".join(rng.choices("abcdeé漢", k=rng.randint(1, 9))) for _ in range(n))
    items = [(i, words(rng.choice([3, 8, 25]))) for i in range(12)] + [(50, "ab"), (51, None), (None, words(9)), (52, words(60))]
    items.append((53, items[1][1]))
    rows = [(None, items[3][1]), (-1, None), (-2, ""), (-3, " ... ")]
    for i in range(200):
        text = words(rng.randint(0, 30))
        if i % 2:
            part = list(rng.choice([t for _, t in items if t and len(t) > 9]).upper())
            for _ in range(rng.randint(0, len(part) // 12)):
                at = rng.randrange(len(part))
                part[at:at + 1] = rng.choice([[], [rng.choice(letters)], [part[at], rng.choice(letters)]])
            text += rng.choice([" ", ", "]) + "".join(part) + rng.choice(["", ". "]) + words(rng.randint(0, 9))
        rows.append((i, text))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: re.sub(r"[\W_]+", " ", (t or "").lower()).strip()
    expected = {}
    for d, t in rows:
        for i, item in items:
            item = plain(item)
            if len(item) >= 8:
                edits = fewest_edits(item, plain(t))
                if edits <= int(len(item) * 0.05):
                    expected[d, i] = edits
    found = dc.benchmark_leaks(docs, benchmark).collect()
    assert len(expected) > 40 and {(r.doc_id, r.item_id): r.edits for r in found} == expected and len(found) == len(expected)


def test_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x the first item text here"), (2, "a second benchmark item!")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "The first item text"), (2, "second benchmark item")], "item_id long, text string")
    monkeypatch.setattr(dc, "BLOCK_CHARACTERS", 5)
    assert sorted((r.doc_id, r.item_id) for r in dc.benchmark_leaks(docs, benchmark).collect()) == [(1, 1), (2, 2)]
    assert dc.benchmark_leaks(docs, benchmark.where("false")).count() == 0
    assert dc.benchmark_leaks(docs.where("false"), benchmark).count() == 0


def test_short_items_with_an_edit_in_the_middle(spark):
    items = ["abcdefghijklm", "nopqrstuvwxyza", "bdfhjlnprtvxzac", "cfilorux0369behk"]
    texts = [t[:i] + change + t[i + 1:] for t in items for i in range(len(t)) for change in ("y", "", t[i] + "y")]
    docs = spark.createDataFrame([(i, f"so {t} on") for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = dc.benchmark_leaks(docs, benchmark, 0.08).collect()
    owner = [i for i, t in enumerate(items) for _ in range(3 * len(t))]
    assert sorted((r.doc_id, r.item_id) for r in found) == list(enumerate(owner))
