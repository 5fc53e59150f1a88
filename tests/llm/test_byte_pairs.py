"""Token ids and decoded texts are those of the tokenizer's own library. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from orderlake.llm import byte_pairs
from orderlake.llm.tokenizer_files import tokenizer_json

TEXTS = [
    "Hello, World!  It's 2024 - we'll see\n\n\tTHE end.", "", None, " \n ", "x", "a" * 500 + " " + "an" * 300,
    "été ÅÅ İstanbul ΣΣ straße", "你好　世界 \U0001f600\U0001f469‍\U0001f4bb",
    "no break space\x85next\x1cline\x00null", "<|ENDOFTEXT|>, Yes. <|endoftext|> and<|startoftext|>joined <|endof text|>",
    "'s 's't 'RE y'all're ''ll", " private ", " ̈combining ̈", "1234567890 a1b2 #$%&*|",
    "same words " * 30_000,
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return tokenizer_json(request.param)


def test_texts_encode_and_decode_as_the_library_does(spark, tokenizer):
    shuffled = random.Random(3)
    mixed = ["".join(shuffled.choices("aeinrst 'é世,.9\nTH", k=200)) for _ in range(200)]
    rows = list(enumerate([*TEXTS, *mixed, *mixed[:5]])) + [(None, "without id"), (3, "id again")]
    docs = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, ids string").repartition(5)
    library = Tokenizer.from_str(tokenizer)
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, tokenizer), tokenizer).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in got), key=key) == sorted(expected, key=key)
    assert byte_pairs.encode_texts(docs.limit(0), tokenizer).count() == 0


def test_words_encode_as_merging_does(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_PAIRS", 100)
    encoder = byte_pairs.text_encoder(tokenizer).pairs
    model, some = Tokenizer.from_str(tokenizer).model, random.Random(5)
    for _ in range(20_000):
        word = "".join(some.choices("aaabeehinorstthe", k=some.randint(1, 30)))
        assert encoder.encode(word) == [t.id for t in model.tokenize(word)], word


def test_documents_digest(spark, sf0001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in byte_pairs.encoded_documents(spark, sf0001).collect():
        ids = library.encode(texts.pop(row.doc_id), add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert not texts
