"""Greedy longest-match token counts, by an automaton that never builds the pieces."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import documents
from orderlake.llm.tokenizer_files import tokenizer_json

# Runs of letters, single digits, and runs of other characters.
PIECES = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
CACHED_WORDS = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class LongestMatch:
    """Counts the pieces that repeated longest match cuts a word into, in one pass over its letters.

    The vocabulary forms a trie. Where no child fits the next letter, the
    longest piece read so far is taken off, then as many more as needed until
    the letters left form a node that may go on: the node's failure link. How
    many pieces that takes off is stored with the link, so a word costs time
    in its length however the pieces fall. A word's last piece ends with the
    mark ``word_end``, which is read as one more letter.
    """

    def __init__(self, vocabulary: Iterable[str], word_end: str = "</w>") -> None:
        self.end = "\0"
        self.child: list[dict[str, int]] = [{}]
        whole = {0: False}
        for piece in vocabulary:
            ends = piece.endswith(word_end) and piece != word_end
            node = 0
            for letter in (piece[:-len(word_end)] + self.end if ends else piece):
                node = self.child[node].setdefault(letter, len(self.child))
                if node == len(self.child):
                    self.child.append({})
            whole[node] = True
        self.link: list[int] = [-1] * len(self.child)  # -1: no way to go on
        self.taken: list[int] = [0] * len(self.child)
        level = [(0, letter, node) for letter, node in self.child[0].items()]
        while level:
            for parent, letter, node in level:
                if whole.get(node):
                    self.link[node], self.taken[node] = 0, 1
                    continue
                back, taken = self.link[parent], self.taken[parent]
                while back >= 0 and letter not in self.child[back]:
                    taken += self.taken[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[node], self.taken[node] = self.child[back][letter], taken
            level = [(node, letter, x) for _, _, node in level for letter, x in self.child[node].items()]

    def count(self, word: str) -> int:
        """Number of pieces; 1 for a word that the vocabulary cannot spell, as it becomes one unknown token."""
        node = pieces = 0
        for letter in word + self.end:
            while letter not in self.child[node]:
                pieces += self.taken[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.child[node][letter]
        while node:
            pieces += self.taken[node]
            node = self.link[node]
        return pieces if node == 0 else 1


class WordCounts(dict):
    """Token counts of blank-separated words, kept for words that come again."""

    def __init__(self, automaton: LongestMatch) -> None:
        super().__init__()
        self.automaton, self.letters = automaton, byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        spell = lambda piece: "".join(map(self.letters.__getitem__, piece.encode()))
        self[word] = n = sum(self.automaton.count(spell(x)) for x in PIECES.findall(word))
        return n


def count_tokens(docs: DataFrame, vocabulary: Iterable[str], word_end: str = "</w>") -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document's whole, lower-cased text.

    ``vocabulary`` is a byte-level one whose word-final pieces end with
    ``word_end``. Null and empty texts have no tokens; repeated rows return as
    often as they came, and other columns are ignored.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary, word_end))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(automaton.value)
        for batch in batches:
            words = [(x.as_py() or "").lower().split() for x in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, words), pa.int64()),
                                   pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64())],
                                  names=["doc_id", "n_words", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json",
                          folder: str | None = None) -> DataFrame:
    """Token counts of the corpus under ``root`` in the vocabulary of a tokenizer file."""
    vocabulary = json.loads(tokenizer_json(tokenizer, folder))["model"]["vocab"]
    return count_tokens(documents(spark, root), vocabulary)
