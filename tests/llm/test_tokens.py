"""Token counts against plain longest match, and token files against the tokenizer itself."""

from __future__ import annotations

import heapq
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import token_counts as tc
from orderlake.llm import token_files as tf
from orderlake.llm.tokenizer_files import tokenizer_json


def longest_match(word, vocabulary, end="</w>"):
    letters, at, n = [*word, end], 0, 0
    while at < len(letters):
        stop = next((s for s in range(len(letters), at, -1) if "".join(letters[at:s]) in vocabulary), None)
        if stop is None:
            return 1
        at, n = stop, n + 1
    return n


def test_automaton_matches_longest_match():
    rng = random.Random(4)
    for _ in range(60):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 5))) + rng.choice(["", "</w>"]) for _ in range(12)}
        automaton = tc.LongestMatch(vocabulary)
        for _ in range(80):
            word = "".join(rng.choices("abcd" if rng.random() < 0.1 else "abc", k=rng.randint(1, 12)))
            assert automaton.count(word) == longest_match(word, vocabulary), (word, vocabulary)


def test_document_counts(spark):
    vocabulary = {"th", "e", "the</w>", "e</w>", ",</w>", "Ã", "©", "©</w>", "Ã©</w>", "1</w>"}
    rows = [(1, "The the, thee é 11"), (2, None), (3, ""), (None, " \n"), (4, "zzz the")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in tc.count_tokens(docs, vocabulary).collect()}
    letters = tc.byte_letters()
    plain = lambda t: sum(longest_match("".join(letters[b] for b in p.encode()), vocabulary)
                          for p in re.findall(r"[^\W\d_]+|\d|[^\w\s]+", t.lower()))
    assert got == {d: (len((t or "").split()), plain(t or "")) for d, t in rows}


def test_code_lengths_are_optimal():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 700):
        counts = rng.zipf(1.3, n).clip(0, 10 ** 9)
        lengths = tf.code_lengths(np.append(counts, 0), 18)
        heap = [(int(c), i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        cost = 0
        while len(heap) > 1:
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            cost += a[0] + b[0]
            heapq.heappush(heap, (a[0] + b[0], a[1]))
        if n > 1 and lengths.max() < 18:
            assert (counts * lengths[:-1]).sum() == cost
        assert lengths[-1] == 0 and (2.0 ** -lengths[:-1].astype(float)).sum() <= 1
    short = tf.code_lengths(np.array([1, 2, 4, 8, 16, 32, 64, 128]), 4)
    assert short.max() <= 4 and (2.0 ** -short.astype(float)).sum() == 1


def test_token_files_round_trip(spark):
    rng = random.Random(7)
    words = ["The", "don't", "é", "Été,", "42", "|", "a|b", "~", "x\x1cy", "non breaking", "é", "<|endoftext|>",
             "ΣΑΣ", "漢字", "😀!!", "***", " "]
    rows = [(i * 7 - 100, rng.choice([" ", "\n", "\t\t"]).join(rng.choices(words, k=rng.choice([0, 1, 9, 300, 3000]))))
            for i in range(150)] + [(None, None), (5000, None), (5000, "x"), (5001, "")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(5)
    model = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    ids = {}
    for d, t in rows:
        ids.setdefault(d, []).append([*model.encode(t or "", add_special_tokens=False).ids, 1])
    out = sorted(tf.pack_documents(docs).collect(), key=lambda r: (r.start, r.n_tokens))
    assert [r.doc_id for r in out] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d or 0))
    at = 0
    for r in out:
        crcs = [(len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in ids[r.doc_id]]
        assert r.start == at and (r.n_tokens, r.ids_crc32) in crcs
        at += r.n_tokens


def test_tokenizer_that_keeps_white_space(spark):
    text = tokenizer_json("byte_bpe_50k.json")
    assert tf.word_separator(Tokenizer.from_str(text)) is None
    docs = spark.createDataFrame([(1, "two  words\n"), (2, " x")], "doc_id long, text string")
    model = Tokenizer.from_str(text)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tf.token_ids(docs, text, 0).collect()}
    assert got == {1: [*model.encode("two  words\n").ids, 0], 2: [*model.encode(" x").ids, 0]}


def test_empty_token_files(spark):
    docs = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    assert tf.pack_documents(docs).count() == 0
