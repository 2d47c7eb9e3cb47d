"""Token counts under a unigram vocabulary, without producing the tokens.

For each word an automaton lists every vocabulary piece that occurs in it, and a
Viterbi pass keeps, for every position, the best score that leads there and how many
pieces it takes. Of equal scores the one whose last piece is longest wins, as in the
tokenizer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import small_batches
from .word_memo import WordMemo

# The mark that stands for a space at the start of a word.
SPACE = "▁"
# How much worse an unknown character scores than the worst piece.
UNKNOWN_PENALTY = 10.0


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts pieces as a unigram tokenizer with byte fallback does, for text whose
    words are split at spaces and start with the space mark. The first piece of the
    vocabulary is the unknown one, which no text spells."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary[1:]:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._letters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._words = WordMemo(self._count_word)

    def _count_word(self, word: str) -> int:
        word = SPACE + word
        if not self._letters.issuperset(word):
            return self._count_with_unknown(word)
        best = [0.0] + [-math.inf] * len(word)
        count = [0] * (len(word) + 1)
        # Matches come by their end and, of one end, the longest first.
        for at, (length, score) in self._pieces.iter(word):
            start = at + 1 - length
            score += best[start]
            if score > best[at + 1]:
                best[at + 1] = score
                count[at + 1] = count[start] + 1
        return count[-1]

    def _count_with_unknown(self, word: str) -> int:
        """The same where some characters are no pieces; each becomes its bytes."""
        steps: list[list[tuple[float, int, int]]] = [[] for _ in range(len(word) + 1)]
        for at, (length, score) in self._pieces.iter(word):
            steps[at + 1].append((score, length, 1))
        best, count = [0.0], [0]
        for end, letter in enumerate(word, 1):
            if letter not in self._letters:
                steps[end].append((self._unknown, 1, len(letter.encode())))
            score, length, takes = max(
                (best[end - length] + score, length, takes) for score, length, takes in steps[end])
            best.append(score)
            count.append(count[end - length] + takes)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of the whole text; none for a null or empty one."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self._words.__getitem__, words if words[0] else words[1:]))


def count_pieces(docs: DataFrame, vocabulary: list[tuple[str, float]], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null or empty text has 0.

    Repeated rows stay repeated, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for doc_ids, texts in small_batches(batches):
            counts = pa.array([counter.count(text) for text in texts.to_pylist()], pa.int64())
            yield pa.record_batch([doc_ids, counts], names=["doc_id", "n_tokens"])

    chosen = docs.select(F.col(id_column).cast("bigint"), F.col(text_column))
    return chosen.mapInArrow(count, "doc_id bigint, n_tokens bigint")
