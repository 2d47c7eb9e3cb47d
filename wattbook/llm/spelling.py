"""Spelling variants: words one edit apart, and the common form behind a rare one.

If two words differ by one inserted, deleted or replaced character, one half of the word
appears unchanged at the same end of the other. So a search matches either half exactly
and goes on across the other half, allowing one error. It runs on an index of suffix ranks
over the vocabulary, whose words are set apart by a delimiter: all places where a string
occurs are one interval of ranks, and putting a character before the string narrows it.
The index is built over the words as they are, to go from their end to their start, and
over the reversed words, to go the other way.

The vocabulary is split by the first and by the last letters of its words, which near words
share at one end. Larger parts are split again, and each piece is searched for each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

# Letters with their accents, as in Western European texts.
LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST = 6
MINIMUM = 5
# How much more common than a variant its form must be.
TIMES = 5
# Characters of one index, about, and parts at least, so that small tables use all cores.
SHARD_SIZE = 1_000_000
LEAST_PARTS = 8
# Words searched together.
BATCH = 4_096

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SuffixRanks:
    """Intervals of suffix ranks over distinct words, each with a 0 before it."""

    def __init__(self, words: list[np.ndarray]):
        text = np.concatenate([np.concatenate([[0], word]) for word in words])
        self.size = len(text)
        self.word_at = np.cumsum(text == 0) - 1
        # Rotations sorted by ever longer prefixes; distinct words make them distinct.
        ranks, known = np.unique(text, return_inverse=True)[1], 1
        while ranks.max() + 1 < self.size:
            ranks = np.unique(ranks * self.size + np.roll(ranks, -known), return_inverse=True)[1]
            known *= 2
        self.places = np.argsort(ranks)
        self.before = text[self.places - 1]
        self._steps = np.sort(self.before * self.size + np.arange(self.size))
        self.letters = np.unique(text[text > 0])

    def extend(self, letter, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after putting ``letter`` before the strings of ``low`` to ``high``."""
        return (np.searchsorted(self._steps, letter * self.size + low),
                np.searchsorted(self._steps, letter * self.size + high))

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters may stand before each interval: positions in ``low``, and letters."""
        width = high - low
        wide = np.flatnonzero(width > len(self.letters))
        slim = np.flatnonzero(width <= len(self.letters))
        sizes = width[slim]
        row = np.repeat(slim, sizes)
        rank = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[row]
        pairs = np.unique(row * (1 << 21) + self.before[rank])
        row, letter = pairs >> 21, pairs & ((1 << 21) - 1)
        row, letter = row[letter > 0], letter[letter > 0]
        return (np.concatenate([row, np.repeat(wide, len(self.letters))]),
                np.concatenate([letter, np.tile(self.letters, len(wide))]))


def one_error_matches(index: SuffixRanks, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word (its place in ``words``) and an indexed word one edit away, for all
    pairs that agree in the last half of the word."""
    sizes = np.array([len(word) for word in words])
    text, starts = np.concatenate(words), np.cumsum(sizes) - sizes
    exact = sizes // 2
    # From the end of the word: the delimiter that follows it, then its last half as it is.
    row = np.arange(len(words))
    low, high = index.extend(0, np.zeros(len(words), np.int64), np.full(len(words), index.size))
    left = sizes.copy()
    found = []

    def narrowed(letter, row, left, low, high):
        low, high = index.extend(letter, low, high)
        alive = low < high
        return row[alive], left[alive], low[alive], high[alive]

    waiting = []
    while len(row):
        going = left > sizes[row] - exact[row]
        waiting.append([part[~going] for part in (row, left, low, high)])
        row, left, low, high = (part[going] for part in (row, left, low, high))
        row, left, low, high = narrowed(text[starts[row] + left - 1], row, left - 1, low, high)
    row, left, low, high = (np.concatenate(parts) for parts in zip(*waiting))
    # States without an error yet; each round allows one at the current place.
    strays = [np.empty((4, 0), np.int64)]
    while len(row):
        some = left > 0
        strays.append(np.stack([row[some], left[some] - 1, low[some], high[some]]))     # left out
        at, letter = index.letters_before(low, high)
        new_row, new_left = row[at], left[at]
        new_low, new_high = index.extend(letter, low[at], high[at])
        alive = new_low < new_high
        strays.append(np.stack([new_row, new_left, new_low, new_high])[:, alive])       # added
        replaced = alive & (new_left > 0)
        replaced[replaced] = text[starts[new_row[replaced]] + new_left[replaced] - 1] != letter[replaced]
        strays.append(np.stack([new_row, new_left - 1, new_low, new_high])[:, replaced])
        row, left, low, high = (part[some] for part in (row, left, low, high))
        row, left, low, high = narrowed(text[starts[row] + left - 1], row, left - 1, low, high)
    row, left, low, high = np.concatenate(strays, axis=1)
    while len(row):
        done = left == 0
        ends = narrowed(0, row[done], left[done], low[done], high[done])
        found.append(np.stack([ends[0], index.word_at[index.places[ends[2]]]]))
        row, left, low, high = (part[~done] for part in (row, left, low, high))
        row, left, low, high = narrowed(text[starts[row] + left - 1], row, left - 1, low, high)
    pairs = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    # The same word can be reached by several edits, as with doubled letters. Adding and
    # leaving out a letter never gives the word itself back.
    return tuple(np.unique(pairs, axis=1))


def _codes(word: str, reverse: bool) -> np.ndarray:
    """Code points from 1 on, as 0 is the delimiter."""
    codes = np.frombuffer(word.encode("utf-32-le"), dtype="<u4").astype(np.int64) + 1
    return codes[::-1] if reverse else codes


def search_part(rows: pa.Table) -> pa.Table:
    """Near words of the rows that ask, among the rows that are ``indexed``."""
    reverse = rows["end"][0].as_py() == "first"
    indexed, asking = rows.filter(rows["indexed"]), rows.filter(pc.invert(rows["indexed"]))
    out = []
    if indexed.num_rows:
        index = SuffixRanks([_codes(word, reverse) for word in indexed["word"].to_pylist()])
        for at in range(0, asking.num_rows, BATCH):
            some = asking["word"].slice(at, BATCH)
            row, near = one_error_matches(index, [_codes(word, reverse) for word in some.to_pylist()])
            out.append(pa.table({"word": some.take(row), "near": indexed["word"].take(near),
                                 "near_n": indexed["n"].take(near)}))
    none = pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()),
                     "near_n": pa.array([], pa.int64())})
    return pa.concat_tables([none, *out])


def near_words(vocabulary: DataFrame, shortest: int = SHORTEST, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``vocabulary`` (distinct ``word``
    and its ``n``, at least ``shortest`` characters) that are one edit apart."""
    size = F.length("word") + 1
    parts = max(LEAST_PARTS, -(-(vocabulary.agg(F.sum(size)).first()[0] or 0) // shard_size))
    shared = shortest // 2
    ends = F.inline(F.array(
        F.struct(F.lit("first").alias("end"), F.left("word", F.lit(shared)).alias("letters")),
        F.struct(F.lit("last").alias("end"), F.right("word", F.lit(shared)).alias("letters"))))
    placed = vocabulary.select("word", "n", ends).withColumn(
        "part", F.pmod(F.xxhash64("letters"), F.lit(parts))).drop("letters")
    pieces = placed.groupBy("end", "part").agg(
        F.ceil(F.sum(size) / shard_size).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("word", F.lit("piece")), F.col("pieces")).cast("int")
    roles = F.inline(F.array(
        F.struct(F.lit(True).alias("indexed"), F.col("own").alias("index"), F.col("other").alias("asking")),
        F.struct(F.lit(False).alias("indexed"), F.col("other").alias("index"), F.col("own").alias("asking"))))
    dealt = (
        placed.join(pieces, ["end", "part"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("word", "n", "end", "part", roles)
    )
    found = dealt.groupBy("end", "part", "index", "asking").applyInArrow(
        search_part, "word string, near string, near_n bigint")
    # Words that agree in both halves but for a letter between them are found from both ends.
    return found.dropDuplicates(["word", "near"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word on the way from ``word`` over ``form``.

    Each round doubles the steps taken. Counts grow at every step, so ways are short and
    have no loops.
    """
    ways = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            return ways
        ways = saved(ways.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "forms")


def letter_runs(docs: DataFrame, shortest: int = SHORTEST, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``shortest`` letters in whole texts,
    with A-Z in lower case. A null text has none; repeated rows count again."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", _UPPER, _UPPER.lower()))


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, minimum: int = MINIMUM,
                      times: int = TIMES, shard_size: int = SHARD_SIZE) -> DataFrame:
    """All words with at least ``shortest`` characters and ``minimum`` uses, each with ``n``,
    its uses, and ``n_near``, the number of such words one edit away.

    ``words`` has a row for each use of a ``word``; null ones don't count. ``form`` is the
    most used near word (the first one in code-point order, if several are), provided that it
    has at least ``times`` as many uses, ``form_n``; else null. ``times`` must exceed 1.
    ``root`` is the last word on the way from form to form, or the word itself.
    """
    if shortest < 2 or times <= 1:
        raise ValueError("words need at least two characters, and forms more uses than variants")
    vocabulary = saved(
        words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
        .filter(F.col("n") >= minimum), "vocabulary")
    near = near_words(vocabulary, shortest, shard_size).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best")["less"] >= F.col("n") * times
    forms = saved(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(common, F.col("best")["near"]).alias("form"),
            F.when(common, -F.col("best")["less"]).alias("form_n")),
        "word-forms")
    return forms.join(last_forms(forms.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
