"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The tokens of a word's prefix are the same whatever follows, as long as a token
ends there. So each prefix has exactly one last token: the one of all vocabulary
entries that end there which is compatible with the last token of what precedes it.
An automaton lists those entries in one pass over the word, a test on the merge
history of two neighbouring tokens decides whether they stand, and the stored last
tokens lead back from the end of the word to its ids.

This works for vocabularies that mark the end of a word.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import text_batches
from .tokens import byte_alphabet
from .word_memo import WordMemo

# Stands for the end-of-word suffix; byte-level words never contain it.
_END = "\0"
# Below this character nothing composes or changes class with Unicode versions.
_PLAIN = "̀"
# Pairs of tokens whose border is remembered, about 150 bytes each.
_PAIRS = 200_000
# Python splits words at these control characters, tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class PrefixEncoder:
    """Ids and decoded texts as the ``tokenizers`` library gives them."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix = model["end_of_word_suffix"]
        vocabulary, merges = model["vocab"], model["merges"]
        self._rank: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            self._merge.setdefault(pair, rank)
            if whole not in self._rank:
                self._rank[whole], self._halves[whole] = rank, pair
        self._special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._matches = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in self._special:
                text = token[:-len(suffix)] + _END if token.endswith(suffix) else token
                self._matches.add_word(text, (i, len(text)))
        self._matches.make_automaton()
        self._special_in = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._alphabet = byte_alphabet()
        self._stands: dict[tuple[int, int], bool] = {}
        self._parts = WordMemo(self._encode_part)
        self._words = WordMemo(self._encode_word)
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self._texts = [tokenizer.id_to_token(i) for i in range(size)]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two finished tokens alone.

        Undoes their merges, latest first, and looks at each pair that faced the
        border meanwhile: it must not have merged before the merge just undone.
        Equal merges happen from left to right.
        """
        rank, merge = self._rank, self._merge
        if (left, right) in merge:
            return False
        while True:
            last_left, last_right = rank.get(left, -1), rank.get(right, -1)
            if last_left == last_right == -1:
                return True
            if last_right >= last_left:
                right = self._halves[right][0]
                if merge.get((left, right), last_right + 1) <= last_right:
                    return False
            else:
                left = self._halves[left][1]
                if merge.get((left, right), last_left) < last_left:
                    return False

    def _encode_part(self, part: str) -> bytes:
        """Ids of one word in the byte alphabet."""
        stands = self._stands
        if len(stands) > _PAIRS:
            stands.clear()
        size = len(part) + 1
        last = [-1] * (size + 1)
        start_of = [0] * (size + 1)
        for at, (token, length) in self._matches.iter(part + _END):
            end = at + 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = (before, token)
                fits = stands.get(pair)
                if fits is None:
                    fits = stands[pair] = self._compatible(before, token)
                if not fits:
                    continue
            last[end], start_of[end] = token, start
        ids = []
        while size:
            ids.append(last[size])
            size = start_of[size]
        return array("I", ids[::-1]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids of text without white space, or of any text."""
        mark = word[-1] if word[-1] in ".," else ""
        core = (word[:-1] if mark else word).lower()
        if core.isalpha() and max(core) < _PLAIN:
            if not core.isascii():
                core = core.encode().decode("latin-1").translate(self._alphabet)
            return self._parts[core] + (self._parts[mark] if mark else b"")
        return b"".join([self._parts[part] for part, _ in self._split(self._normalize(word))])

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if "<|" in text and self._special_in.search(text):
            return b"".join(
                array("I", [self._special[part]]).tobytes() if part in self._special
                else self.encode(part)
                for part in self._special_in.split(text))
        if _SEPARATORS.search(text):
            return self._encode_word(text)
        return b"".join(map(self._words.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The text of ids; tokens are set apart by spaces, as the file has no decoder."""
        return " ".join(map(self._texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def prefix_encoder(path: str) -> PrefixEncoder:
    """The worker's encoder for ``path``, kept between tasks."""
    return PrefixEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                     text_column: str = "text", decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of whole texts; if
    asked for, also ``decoded``, the text that the ids stand for.

    A null or empty text has no ids. Every row gives one row, repeated or not; other
    columns are ignored.
    """
    names = ["doc_id", "ids", "decoded"] if decoded else ["doc_id", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(tokenizer)
        for doc_ids, texts in text_batches(batches):
            ids = [encoder.encode(text) for text in texts.to_pylist()]
            columns = [doc_ids, pa.array(ids, pa.binary())]
            if decoded:
                # Here rather than in a step of its own, whose worker would load the file too.
                columns.append(pa.array([encoder.decode(value) for value in ids], pa.string()))
            yield pa.record_batch(columns, names=names)

    chosen = docs.select(F.col(id_column).cast("bigint"), F.col(text_column))
    return chosen.mapInArrow(encode, "doc_id bigint, ids binary" + ", decoded string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the text that its ids stand for, as ``decoded``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(tokenizer)
        for doc_ids, ids in text_batches(batches):
            texts = pa.array([encoder.decode(value) for value in ids.to_pylist()], pa.string())
            yield pa.record_batch([doc_ids, ids, texts], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id bigint, ids binary, decoded string")
