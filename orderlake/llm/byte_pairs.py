"""Byte-pair encoding of texts to token ids and back, without replaying merges.

A word's tokens are found from left to right. At each place the longest token
is tried first; it stands if byte-pair merging would keep it apart from the
token before it, otherwise the next shorter one is tried, and if none fits the
last token is taken back. Whether two tokens stay apart depends on these two
alone, so the answers are remembered in a table and the time grows with the
length of the word only.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm.store import documents, parts
from orderlake.llm.tokenizer_files import tokenizer_json

# Bounds on what a Python worker remembers and on the text and ids it works on at a time.
KNOWN_CHUNKS = 200_000
KNOWN_PAIRS = 500_000
BATCH_BYTES = 4_000_000
# Punctuation that ends a chunk of text.
CLOSING = re.compile(rb"(?<=[a-z0-9])[.,;:!?]+(?=\s|\Z)")
END = "\ue000"  # stands for the end-of-word suffix, as a single character


class PairEncoder:
    """The tokens that byte-pair merging makes of a word given in the vocabulary's own characters."""

    def __init__(self, model: dict) -> None:
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged: dict[tuple[int, int], int] = {}   # pair -> when it merges
        self.rank: dict[int, int] = dict.fromkeys(vocab.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        for when, (left, right) in enumerate(merges):
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            if max(map(self.rank.__getitem__, pair)) >= when or whole in self.halves:
                raise ValueError(f"merge {when} does not follow the merges that make its halves, or repeats a token")
            self.merged[pair], self.rank[whole], self.halves[whole] = when, when, pair
        self.known: dict[int, int] = {}   # by two ids in one number, see after()
        self.tokens = ahocorasick.Automaton()
        text: dict[int, str] = {}
        for token, i in vocab.items():
            # A token whose halves would merge otherwise first never comes out of merging.
            if i not in self.halves or self.apart(*self.halves[i], self.rank[i]):
                ends = self.suffix and token.endswith(self.suffix) and token != self.suffix
                text[i] = token.removesuffix(self.suffix) + END if ends else token
                self.tokens.add_word(text[i][::-1], i)
        self.tokens.make_automaton()
        # The next shorter token that starts a token, or None.
        ids = {t: i for i, t in text.items()}
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for i, t in text.items()}
        self.length = {i: len(t) for i, t in text.items()}

    def apart(self, a: int, b: int, until: int | None = None) -> bool:
        """Whether merging leaves ``a`` and ``b`` next to each other, up to merge ``until`` or to the end.

        Undoes their merges, latest first. Before each undone merge the two
        tokens at the boundary lay side by side; had their own merge come
        earlier, it would have been made. Of equal merges the left one is first.
        """
        limit = len(self.merged) if until is None else until
        merged, rank = self.merged, self.rank
        while True:
            when = merged.get((a, b))
            if when is not None and when < limit:
                return False
            if rank[a] > rank[b]:
                limit = rank[a]
                a = self.halves[a][1]
            elif rank[b] >= 0:
                limit = rank[b] + 1
                b = self.halves[b][0]
            else:
                return True

    def after(self, last: int, token: int | None) -> int:
        """The longest token that starts ``token`` and stays apart from ``last`` (-1: none before it), or -1."""
        key = last << 32 | (-1 if token is None else token)
        found = self.known.get(key)
        if found is None:
            while token is not None and last >= 0 and not self.apart(last, token):
                token = self.shorter[token]
            if len(self.known) >= KNOWN_PAIRS:
                self.known.clear()
            found = self.known[key] = -1 if token is None else token
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one word."""
        places = len(word)
        if self.suffix:
            word += END
        size = len(word)
        # Read backwards, tokens end where they start in the word. Of the matches that end at a place the longest comes first.
        longest = dict(reversed(list(self.tokens.iter(word[::-1]))))
        if len(longest) < places:
            raise ValueError(f"the vocabulary has no token for a character of {word!r}")
        known, length, after = self.known, self.length, self.after
        out: list[int] = []
        closed: set[int] = set()   # places from which the word cannot be finished
        last, left = -1, size      # the token before, and the characters after it
        while left:
            token = longest.get(left - 1)
            next_token = None if token is None else known.get(last << 32 | token)
            token = after(last, token) if next_token is None else next_token
            while token >= 0 and closed and left - length[token] in closed:
                token = after(last, self.shorter[token])
            while token < 0:       # take the last token back and try a shorter one
                closed.add(left)
                left += length[last]
                token = self.shorter[out.pop()]
                last = out[-1] if out else -1
                token = after(last, token)
                while token >= 0 and left - length[token] in closed:
                    token = after(last, self.shorter[token])
            out.append(token)
            left -= length[token]
            last = token
        return out


class TextEncoder:
    """Token ids of whole texts, as the tokenizer's own library gives them.

    The tokenizer's rules for cases, characters and word borders are applied
    by that library, to each different chunk between white space once; where
    white space is part of its tokens, to whole texts. Chunks and words seen
    first are remembered, up to KNOWN_CHUNKS; others for one batch.
    """

    def __init__(self, tokenizer: str) -> None:
        config = json.loads(tokenizer)
        self.rules, self.pairs = Tokenizer.from_str(tokenizer), PairEncoder(config["model"])
        added = config["added_tokens"]
        if any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {t["content"]: array("i", [t["id"]]).tobytes() for t in added}
        self.marks = [content.lower().encode() for content in self.added]
        self.apart = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        probe = " One two's\t3\n\n\u00e9 , x "
        self.spaced = self.split(probe) == [word for chunk in probe.split() for word in self.split(chunk)]
        # Where case is dropped and punctuation stands apart, most chunks are plain words that need no rules.
        self.plain = self.spaced and self.split("One9?!") == self.split("one") + self.split("9") + self.split("?!") and (
            self.split("Plain") == ["plain"])
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text, in the characters of the vocabulary."""
        if self.rules.normalizer:
            text = self.rules.normalizer.normalize_str(text)
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def simplify(self, text: bytes) -> bytes:
        """The text with fewer different chunks but the same ids: small letters, closing punctuation apart."""
        small = text.lower()
        # Added tokens are found before case is dropped, so no other text may become one.
        return text if any(t in small for t in self.marks) else CLOSING.sub(rb" \g<0>", small)

    def encode_chunk(self, chunk: bytes) -> bytes:
        if self.plain and chunk.isalpha() and chunk.islower():
            return array("i", self.pairs.encode(chunk.decode())).tobytes()
        text, out, at = chunk.decode(), [], 0
        for found in [*self.apart.finditer(text), None]:
            for word in self.split(text[at:found.start() if found else None]):
                ids = self.words.get(word)
                if ids is None:
                    ids = self.words[word] = array("i", self.pairs.encode(word)).tobytes()
                out.append(ids)
            if found:
                out.append(self.added[found[0]])
                at = found.end()
        return b"".join(out)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed 32-bit ids of each text."""
        if self.plain:
            texts = list(map(self.simplify, texts))
        split = [text.split() if self.spaced else [text] for text in texts]
        for chunk in set().union(*split).difference(self.chunks):
            self.chunks[chunk] = self.encode_chunk(chunk)
        out = [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]
        for known in (self.chunks, self.words):
            for key in list(islice(known, KNOWN_CHUNKS if self.spaced else 0, None)):
                del known[key]
        return out


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """Shared by the tasks that a Python worker runs one after another."""
    return TextEncoder(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every whole text; null and empty texts have no ids.

    ``tokenizer`` is the content of a byte-pair tokenizer's JSON file. Rows
    are kept as they come, repeated and null doc_ids included; other columns
    are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            for part in parts(sizes.tolist(), BATCH_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                ids = encoder.encode([text or b"" for text in rows["text"].to_pylist()])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch([rows["doc_id"], pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


@lru_cache(maxsize=1)
def token_table(tokenizer: str) -> tuple[pa.Array, bytes]:
    """The bytes of every token by id, as one buffer with offsets, and what decoding puts between two tokens."""
    config = json.loads(tokenizer)
    kind = (config["decoder"] or {"type": None})["type"]
    if kind not in (None, "ByteLevel"):
        raise ValueError(f"decoder {kind} is not supported")
    tokens = {i: token for token, i in config["model"]["vocab"].items()} | {t["id"]: t["content"] for t in config["added_tokens"]}
    if kind is None:
        table = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]
    else:
        # Printable bytes stand for themselves, the others for the characters from 256 on, in order.
        plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
        table = [bytes(map(byte.__getitem__, tokens.get(i, ""))) for i in range(max(tokens) + 1)]
    return pa.array(table, pa.binary()), b" " if kind is None else b""


def decode_ids(rows: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): the text that each row's ``ids`` decode to, special tokens included; null ids give none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, between = token_table(tokenizer)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy()
            for part in parts(sizes.tolist(), BATCH_BYTES // 4):
                some = batch.slice(part.start, part.stop - part.start)
                ids = some["ids"]
                ends = pa.array(np.cumsum([0, *sizes[part]]).astype(np.int32))
                text = pc.binary_join(pa.ListArray.from_arrays(ends, table.take(ids.flatten())), between)
                if not between:   # tokens may hold parts of characters
                    text = pa.array([t.decode(errors="replace") for t in text.to_pylist()])
                yield pa.record_batch([some["doc_id"], ids, text.cast(pa.string())], names=["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json",
                      folder: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text that they decode to."""
    content = tokenizer_json(tokenizer, folder)
    rows = decode_ids(encode_texts(documents(spark, root), content), content)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
