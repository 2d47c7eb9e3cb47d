"""Phrases whose words keep together: counts of all word sequences, and their ranking.

One window starts at every word of a piece of text: the word and those after it, padded
where the piece ends. Only these longest windows are counted. ROLLUP over their columns
then sums ever shorter prefixes, which gives the count of every phrase of every length.

A phrase can be frequent only if all shorter phrases in it are. So short phrases are first
counted by a hash, one length after the other, and the frequent ones are marked in a bit
table of fixed size; windows are padded from where they cannot be frequent any more.
Each phrase has two bits there, so that few rare ones pass for frequent, also when the table
fills up. Those that do are counted like others and sorted out by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import saved, text_batches

LONGEST = 4
MINIMUM = 30
# A phrase is part of a longer one if that has at least this share of its count.
PART_PERCENT = 80
TOP = 2000

# Bits of the table of frequent phrases: 8 MB, whatever the corpus.
TABLE_BITS = 1 << 26
_UPPER_SHIFT = 32 - 26      # leaves the upper bits of a slot, as many as the table needs
_BITMAP_BITS = 8 * 4096     # bits of one bitmap of Spark's bitmap functions

# Byte values: A-Z to a-z, tabs to spaces, and whatever ends a piece to a full stop.
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_BREAKS = b",;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_UPPER + b"\t" + _BREAKS, _UPPER.lower() + b" " + b"." * len(_BREAKS))


class Words:
    """The words of some texts, as codes into ``vocabulary``; -1 ends a piece."""

    def __init__(self, languages: pa.Array, texts: pa.Array):
        import pandas as pd

        # Space before a text would give an empty word.
        plain = [((text or "").encode().translate(_PLAIN).replace(b".", b" . ") + b" .").lstrip()
                 for text in texts.to_pylist()]
        parts = pc.ascii_split_whitespace(pa.array(plain, pa.string()))
        sizes = pc.list_value_length(parts).to_numpy()
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        stop = coded.dictionary.index(".").as_py()
        self.codes = np.where(codes == stop, -1, codes)
        self.vocabulary = coded.dictionary
        coded = languages.fill_null("und").dictionary_encode()
        self.languages = coded.dictionary
        self.language = np.repeat(coded.indices.to_numpy().astype(np.int64), sizes)
        self._hashes = [pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
                        for words in (self.vocabulary, self.languages)]

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit hash of the language and ``size`` words from each place ``at``, the same
        in every task."""
        word, language = self._hashes
        mixed = language[self.language[at]]
        for lead in range(size):
            mixed = (mixed ^ word[self.codes[at + lead]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return mixed.view(np.int64)

    def slots(self, at: np.ndarray, size: int) -> np.ndarray:
        """The lower half of ``hashes``, which takes less room where many are counted."""
        return self.hashes(at, size).astype(np.int32)

    def candidates(self, size: int, table: np.ndarray, shorter: np.ndarray | None = None) -> np.ndarray:
        """Where ``size`` words of one piece start that may be a frequent phrase, as far as
        ``table`` knows the shorter ones. ``shorter`` is what ``frequent`` gives for one word
        less, if known."""
        if size == 1:
            return np.flatnonzero(self.codes >= 0)
        frequent = np.zeros(len(self.codes) + 1, dtype=bool)
        frequent[self.frequent(size - 1, table) if shorter is None else shorter] = True
        return np.flatnonzero(frequent[:-1] & frequent[1:])

    def frequent(self, size: int, table: np.ndarray, shorter: np.ndarray | None = None) -> np.ndarray:
        """Those of the candidates that ``table`` marks."""
        at = self.candidates(size, table, shorter)
        slots = self.slots(at, size)
        lower = _marked(table, slots % TABLE_BITS)
        at, slots = at[lower], slots[lower]
        return at[_marked(table, slots.view(np.uint32) >> _UPPER_SHIFT)]


def _marked(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of these bits of ``table`` are set."""
    return ((table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).astype(bool)


def mark_frequent(docs: DataFrame, size: int, minimum: int, table: np.ndarray) -> np.ndarray:
    """``table``, which knows all shorter phrases, with both bits set for every phrase of
    ``size`` words that has ``minimum`` uses."""
    known = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, texts in text_batches(batches):
            words = Words(languages, texts)
            found = words.slots(words.candidates(size, known.value), size)
            slots, uses = np.unique(found, return_counts=True)
            yield pa.record_batch([pa.array(slots), pa.array(uses)], names=["slot", "uses"])

    frequent = (
        docs.mapInArrow(count, "slot int, uses bigint")
        .groupBy("slot").agg(F.sum("uses").alias("uses")).filter(F.col("uses") >= minimum)
        .select(F.explode(F.array(F.pmod("slot", F.lit(TABLE_BITS)),
                                  F.shiftrightunsigned("slot", _UPPER_SHIFT))).alias("bit"))
    )
    # Bit positions count from 1 in these functions. At most 2,048 maps of 4 KB come back.
    maps = frequent.select(F.bitmap_bucket_number(F.col("bit") + 1).alias("map"),
                           F.bitmap_bit_position(F.col("bit") + 1).alias("at")).groupBy("map").agg(
        F.bitmap_construct_agg("at").alias("bits"))
    marked = table.copy()
    for row in maps.collect():
        first = (row.map - 1) * _BITMAP_BITS // 8
        marked[first:first + len(row.bits)] |= np.frombuffer(row.bits, dtype=np.uint8)
    return marked


def window_counts(docs: DataFrame, longest: int, minimum: int) -> DataFrame:
    """Counts of the windows that start at each word: ``lang``, ``w1`` to ``w<longest>``
    and ``uses``."""
    marked = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for size in range(1, longest + 1):
        marked = mark_frequent(docs, size, minimum, marked)
    table = docs.sparkSession.sparkContext.broadcast(marked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pandas as pd

        for languages, texts in text_batches(batches):
            words = Words(languages, texts)
            starts = words.candidates(1, table.value)
            group, columns, at = words.language[starts], [], None
            for lead in range(longest):
                at = words.frequent(lead + 1, table.value, at)
                column = np.full(len(words.codes), -1)
                column[at] = words.codes[at + lead]
                columns.append(column[starts])
                # Numbered again for each column, so that the numbers stay small.
                group = pd.factorize(group * (len(words.vocabulary) + 1) + columns[-1] + 1)[0]
            first = np.zeros(group.max(initial=-1) + 1, dtype=np.int64)
            first[group] = np.arange(len(group))
            texts = []
            for column in columns:
                codes = column[first]
                texts.append(words.vocabulary.take(pa.array(codes, mask=codes < 0)))
            # Windows of a rare word alone become empty text.
            texts[0] = texts[0].fill_null("")
            yield pa.record_batch(
                [words.languages.take(pa.array(words.language[starts[first]])),
                 pc.binary_join_element_wise(*texts, " ", null_handling="skip"),
                 pa.array(np.bincount(group, minlength=len(first)))],
                names=["lang", "window", "uses"])

    # Summed before the rollup, which makes several rows of each, and as one text, which
    # takes less room than a column for each word.
    sums = docs.mapInArrow(count, "lang string, window string, uses bigint").groupBy("lang", "window").agg(
        F.sum("uses").alias("uses"))
    words = F.split("window", " ")
    return sums.select("lang", *[F.nullif(F.get(words, F.lit(i)), F.lit("")).alias(f"w{i + 1}")
                                 for i in range(longest)], "uses")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, minimum: int = MINIMUM,
                  language_column: str = "lang", text_column: str = "text") -> DataFrame:
    """``lang``, ``words`` (an array) and ``uses`` of every phrase of up to ``longest``
    words with at least ``minimum`` uses. An empty array stands for all words.

    Words are in lower case (A-Z only) and set apart by spaces or tabs. A phrase does not
    reach across ``.,;:!?`` or line ends. A null text is empty, a null language is
    ``und``; repeated rows count again.
    """
    chosen = docs.select(F.col(language_column).cast("string").alias("lang"),
                         F.col(text_column).alias("text"))
    names = [f"w{i}" for i in range(1, longest + 1)]
    sums = window_counts(chosen, longest, minimum).rollup("lang", *names).agg(
        F.sum("uses").alias("uses"), F.grouping_id().alias("level"))
    # Level 0 has all columns; each further bit leaves out one more of the last ones.
    size = F.lit(longest) - F.bit_count("level")
    words = F.slice(F.array(*names), 1, F.greatest(size, F.lit(0)))
    # A null last word is padding: those windows belong to the shorter phrase.
    return sums.select("lang", size.alias("size"), words.alias("words"), "uses").filter(
        (F.col("size") == 0)
        | ((F.col("uses") >= minimum) & F.get("words", F.col("size") - 1).isNotNull())
    ).select("lang", "words", "uses")


def _parts(candidates: DataFrame) -> DataFrame:
    """The largest count of a candidate around each shorter phrase: ``lang``, ``phrase``
    and ``around``."""
    inner = F.explode(F.sequence(F.lit(2), F.size("words") - 1))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    return (
        candidates.filter(F.size("words") > 2)
        .select("lang", "words", "uses", inner.alias("length"))
        .select("lang", "words", "uses", "length", start.alias("start"))
        .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"))
        .agg(F.max("uses").alias("around"))
    )


def rank_phrases(counts: DataFrame, part_percent: int = PART_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most.

    ``counts`` are those of ``phrase_counts``. A phrase is cut in two at the place where
    its parts appear most often without each other; ``score`` is twice its share of the
    uses of both parts, in millionths. A phrase is left out if a longer one holds it and
    has at least ``part_percent`` of its uses.
    """
    phrase = F.array_join("words", " ")
    known = counts.filter(F.size("words") > 0).select("lang", phrase.alias("phrase"), "uses")
    candidates = counts.filter(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = candidates.select("lang", phrase.alias("phrase"), "words", "uses", cut.alias("cut")).select(
        "lang", "phrase", "uses", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    lefts, rights = (known.select("lang", F.col("phrase").alias(side), F.col("uses").alias(name))
                     for side, name in (("left", "l"), ("right", "r")))
    # Decimals, as the product can pass 64 bits; div rounds down.
    score = F.expr("cast(uses as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = (
        cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
        .groupBy("lang", "phrase", "uses")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
        .join(_parts(candidates), ["lang", "phrase"], "left")
        .filter(F.col("around").isNull() | (F.col("around") * 100 < F.col("uses") * part_percent))
        .select("lang", "phrase", "uses", "worst.l", "worst.r", "worst.score")
    )
    order = [F.desc("score"), F.desc("uses"), "phrase"]
    # The best of each of 64 shares first, so that no task sorts a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    totals = counts.filter(F.size("words") == 0).select("lang", F.col("uses").alias("n"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "uses", "l", "r", "n", "score")


def collocations(docs: DataFrame, longest: int = LONGEST, minimum: int = MINIMUM,
                 part_percent: int = PART_PERCENT, top: int = TOP,
                 language_column: str = "lang", text_column: str = "text") -> DataFrame:
    """``rank_phrases`` over the ``phrase_counts`` of ``docs``."""
    counts = saved(phrase_counts(docs, longest, minimum, language_column, text_column), "phrases")
    return rank_phrases(counts, part_percent, top)
