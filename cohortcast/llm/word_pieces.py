"""Count word pieces of whole texts without building the pieces.

Greedy segmentation takes the longest piece of the vocabulary at the start of
a word, then the longest inner piece for the rest, and so on. The automaton
does this in one pass over the letters: a trie of all pieces, and for each
node a link to follow when no branch fits, with the number of pieces that are
complete by then.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

# The piece model's mark for the start of a word.
WORD_START = "▁"
MEMO_WORDS = 500_000
# Added to the count of a word that the vocabulary can't spell.
UNKNOWN = 1 << 40


class PieceAutomaton:
    """Counts pieces; `initial` pieces start a word, `inner` ones continue it.

    An empty initial piece is the mark of a word's start on its own. With
    `in_bytes`, a character without a piece counts as its UTF-8 bytes.
    """

    def __init__(self, initial: Iterable[str], inner: Iterable[str], in_bytes: bool = False) -> None:
        # Node 0 starts a word, node 1 continues one.
        self.branches: list[dict[str, int]] = [{}, {}]
        self._in_bytes = in_bytes
        initial, inner = set(initial), set(inner)
        complete = {self._add(0, piece): 1 for piece in initial} | {self._add(1, piece): 1 for piece in inner if piece}
        if in_bytes:
            complete.setdefault(0, len(WORD_START.encode()))
            for letter in set().union(*initial, *inner):
                complete.setdefault(self._add(1, letter), len(letter.encode()))
        self.link = [-1] * len(self.branches)
        self.popped = [0] * len(self.branches)
        if 0 in complete:
            self.link[0], self.popped[0] = 1, complete[0]
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for letter, node in self.branches[parent].items():
                    below.append(node)
                    if node in complete:
                        self.link[node], self.popped[node] = 1, complete[node]
                        continue
                    to, popped = self.link[parent], self.popped[parent]
                    while to >= 0 and letter not in self.branches[to]:
                        popped += self.popped[to]
                        to = self.link[to]
                    if to >= 0:
                        self.link[node], self.popped[node] = self.branches[to][letter], popped
            level = below

    def _add(self, node: int, piece: str) -> int:
        for letter in piece:
            if letter not in self.branches[node]:
                self.branches[node][letter] = len(self.branches)
                self.branches.append({})
            node = self.branches[node][letter]
        return node

    def count(self, word: str) -> int:
        """Pieces of a word; 1 + UNKNOWN if it can't be spelled."""
        node, pieces = 0, 0
        for letter in word:
            while letter not in self.branches[node]:
                if self.link[node] < 0:
                    if not self._in_bytes:
                        return 1 + UNKNOWN
                    pieces += len(letter.encode())
                    break
                pieces += self.popped[node]
                node = self.link[node]
            else:
                node = self.branches[node][letter]
        while node > 1:
            if self.link[node] < 0:
                return 1 + UNKNOWN
            pieces += self.popped[node]
            node = self.link[node]
        return pieces


class _Counts(dict):
    """Pieces of each word met."""

    def __init__(self, automaton: PieceAutomaton) -> None:
        super().__init__()
        self._automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        pieces = self[word] = self._automaton.count(word)
        return pieces


@lru_cache(maxsize=1)
def _counts(path: str) -> _Counts:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    # A text can hold the mark itself, so pieces with it also continue a word.
    return _Counts(PieceAutomaton([p[1:] for p in pieces if p.startswith(WORD_START)], pieces, any(map(model.is_byte, ids))))


def count_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Word pieces of each document (doc_id long, text string).

    model: path of a SentencePiece model, readable on every executor, whose
    pieces are the vocabulary. Words lie between white space. A character
    without a piece counts as its UTF-8 bytes if the model has byte pieces;
    otherwise its whole word is one unknown token. Null and empty texts have
    none.

    Returns (doc_id, n_words, n_tokens, n_unknown).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counts(model)
        for batch in batches:
            words = [(text.as_py() or "").split() for text in batch.column(1)]
            sums = [divmod(sum(map(pieces.__getitem__, each)), UNKNOWN) for each in words]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_words": pa.array(map(len, words), pa.int64()),
                "n_tokens": pa.array([tokens for _, tokens in sums], pa.int64()),
                "n_unknown": pa.array([unknown for unknown, _ in sums], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def piece_counts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Word pieces of the documents in `folder` with the piece model of TOKENIZER_DIR."""
    return count_pieces(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
