"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs. For every sample,
two gamma and one uniform variate that depend only on the word and the sample give
the word a level at or below its weight and a rank; the word with the lowest rank is
the sample. Two texts agree on a sample with a probability equal to the generalised
Jaccard similarity of their weights, so the share of equal samples estimates it.

All of it runs as built-in expressions. Words are hashed and sorted within their row,
so equal words stand together; then one pass over them keeps the lowest rank of
each sample.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
# A word's weight is 1 plus the times its count can be halved. No array is longer than
# two to this power, so every count has its weight.
MAX_HALVINGS = 30


def _gamma(first: Column, second: Column) -> Column:
    """A gamma variate of shape 2 from two uniform variates above 0."""
    return -F.ln(first * second)


def sample_rank(word: Column, log_weight: Column, sample: int) -> Column:
    """Rank of a word for a sample, as a long: the higher half orders, the lower half
    names the word at its level."""
    first = F.xxhash64(word, F.lit(sample))
    second = F.xxhash64(word, F.lit(-1 - sample))

    def uniform(bits: Column, from_bit: int, size: int) -> Column:
        """A variate strictly between 0 and 1 from ``size`` bits of a hash."""
        part = F.shiftrightunsigned(bits, from_bit).bitwiseAND(F.lit((1 << size) - 1))
        return (part + F.lit(0.5)) * F.lit(2.0 ** -size)

    r = _gamma(uniform(first, 32, 32), uniform(first, 0, 32))
    c = _gamma(uniform(second, 42, 22), uniform(second, 20, 22))
    shift = uniform(second, 0, 20)
    level = F.floor(log_weight / r + shift)
    # c stays below 32, so the rank fits in 31 bits.
    rank = c * F.exp(r * (shift - level - F.lit(1.0)))
    return F.shiftleft((rank * F.lit(float(1 << 26))).cast("bigint"), 32).bitwiseOR(
        word.bitwiseXOR(level * F.lit(0x9E3779B1)).bitwiseAND(F.lit(0xFFFFFFFF)))


def fingerprint_texts(texts: DataFrame, keys: list[str], text_column: str = "text",
                      samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each text: 4 hexadecimal digits a sample.

    ``keys`` must tell texts apart; if ``texts`` is already partitioned by some of them,
    nothing is shuffled. Words are runs of visible characters in lower case. A text
    without words has a fingerprint of its own, shared by all such texts.
    """
    words = F.split(F.trim(F.lower(F.coalesce(F.col(text_column), F.lit("")))), r"\s+")
    at = F.col("_at")
    word = F.get("_words", at)

    def occurs(times: int) -> Column:
        """Whether the word at the start of its run occurs so often."""
        return F.coalesce(F.get("_words", at + F.lit(times - 1)) == word, F.lit(False))

    weight = F.lit(log(1 + MAX_HALVINGS))
    for halvings in reversed(range(MAX_HALVINGS)):
        weight = F.when(~occurs(2 << halvings), F.lit(log(1 + halvings))).otherwise(weight)
    distinct = (
        texts.select(*keys, F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("_words"))
        .select(*keys, "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - 1)).alias("_at"))
        .filter((at == 0) | (F.get("_words", at - 1) != word))
        .select(*keys, word.alias("_word"), weight.alias("_weight"))
    )
    lowest = distinct.groupBy(*keys).agg(*[
        F.min(sample_rank(F.col("_word"), F.col("_weight"), i)).alias(f"_{i}") for i in range(samples)])
    digits = [F.lpad(F.hex(F.col(f"_{i}").bitwiseAND(F.lit(0xFFFF))), 4, "0") for i in range(samples)]
    return lowest.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples on which two fingerprints agree."""
    agree = [F.when(F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4), 1).otherwise(0)
             for i in range(samples)]
    return sum(agree[1:], agree[0]) / F.lit(float(samples))
