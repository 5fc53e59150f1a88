"""The filter audit against a version that applies the filters document by document. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from orderlake.llm.filter_audit import audit_filters


def fails(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": smaller}


def plain(docs, labels):
    texts = defaultdict(list)
    for i, text, _ in docs:
        if i is not None:
            texts[text or ""].append(i)
    good, toxic = ({i for i, *marks in labels if i is not None and marks[at] == 1} for at in (0, 1))
    out = defaultdict(lambda: [0] * 7)
    for i, text, lang in docs:
        failed = fails(text or "", i is not None and min(texts[text or ""]) < i)
        for order in permutations("ABCDE"):
            there = True
            for step, name in enumerate(order, 1):
                row, bad = out[lang or "", "".join(order), step], failed[name]
                lost = bad and there
                for at, hit in enumerate([there and not bad, lost, bad and not there, bad and sum(failed.values()) == 1,
                                          lost and i in good, lost and i in toxic]):
                    row[at] += hit
                there = there and not bad
    removed = defaultdict(int)
    for (part, order, step), row in out.items():
        removed[part, order[step - 1]] += row[1]
    return {key: (*row[:6], removed[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_equals_the_plain_version(spark):
    some = random.Random(4)
    few, many = ["a", "é", "Bb"], [f"w{i}" for i in range(300)]
    text = lambda: some.choice([" ", "\n", "\x0b ", " "]).join(
        some.choices(some.choice([few, many]), k=some.choice([0, 5, 199, 200, 260]))) + some.choice(["", "", " #", "A" * 90])
    texts = [text() for _ in range(40)] + ["", None, "x y " * 50_000]
    docs = [(i, some.choice(texts), some.choice(["en", "de", None, ""])) for i in range(200)]
    docs += [docs[3], docs[3], (7, texts[1], "en"), (None, texts[1], "en"), (None, texts[1], None)]
    labels = [(i, some.choice([0, 1, None]), some.choice([0, 1])) for i in range(0, 150)] + [(4, 1, 1), (None, 1, 1), (999, 1, 1)]
    frame = spark.createDataFrame([(*d, 1, True) for d in docs], "doc_id long, text string, lang string, n int, good boolean")
    got = audit_filters(frame.repartition(6), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain(docs, labels) and len(got) == 3 * 600


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
