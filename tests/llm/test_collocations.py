"""Phrase counts and ranks against a plain version that lists every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from wattbook.llm.collocations import TABLE_BITS, Words, collocations, mark_frequent, phrase_counts

SCHEMA = "doc_id bigint, text string, lang string, uses string"


def plain_phrases(docs, longest=4):
    counts = Counter()
    for _, text, lang, _ in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for start in range(len(words)):
                counts[lang, ()] += 1
                for end in range(start + 1, min(len(words), start + longest) + 1):
                    counts[lang, tuple(words[start:end])] += 1
    return counts


def plain_ranking(counts, minimum, part_percent, top):
    candidates = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= minimum}
    ranked = {}
    for (lang, words), n in candidates.items():
        inside = any(
            lang == other and len(longer) > len(words) and 100 * m >= part_percent * n
            and any(longer[i:i + len(words)] == words for i in range(len(longer)))
            for (other, longer), m in candidates.items())
        if not inside:
            cuts = [(2_000_000 * n // (counts[lang, words[:k]] + counts[lang, words[k:]]), k)
                    for k in range(1, len(words))]
            score, k = min(cuts)
            ranked.setdefault(lang, []).append(
                (-score, -n, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {
        (lang, rank, phrase.decode(), -n, left, right, counts[lang, ()], -score)
        for lang, rows in ranked.items()
        for rank, (score, n, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up_docs(n=300):
    """Texts drawn from few words, so that phrases repeat."""
    rng = random.Random(5)
    words = ["New", "york", "the", "THE", "of", "ÉCOLE", "école", "x\x85y", " ", "'s", "ß", "word\x1c"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "\r\n", "?!"]
    docs = [(i, "".join(w + rng.choice(gaps) for w in rng.choices(words, k=rng.randrange(60))),
             rng.choice(["en", "en", "fr", None, ""]), "x") for i in range(n)]
    return docs + docs[:40] + [(None, None, None, None), (1, "", "en", "y"), (2, "the " * 500, "en", ""),
                             (3, "only here, and only once", "de", "")]


def test_counts_and_ranks_match_a_plain_version(spark):
    docs = made_up_docs()
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    counts = plain_phrases(docs)
    got = {(r.lang, tuple(r.words)): r.uses for r in phrase_counts(table, minimum=8).collect()}
    assert got == {k: n for k, n in counts.items() if n >= 8 or not k[1]}
    ranked = [tuple(r) for r in collocations(table, minimum=8, top=50).collect()]
    assert len(ranked) == len(set(ranked)) > 100
    assert set(ranked) == plain_ranking(counts, 8, 80, 50)


def test_scores_are_exact_beyond_64_bits(spark):
    from wattbook.llm.collocations import rank_phrases

    big = 9_000_000_000_000_001
    rows = [("en", [], 3 * big), ("en", ["a"], big), ("en", ["b"], big + 2), ("en", ["a", "b"], big - 1)]
    counts = spark.createDataFrame(rows, "lang string, words array<string>, uses bigint")
    assert rank_phrases(counts).first().score == 2_000_000 * (big - 1) // (2 * big + 2)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_are_first_counted_by_four_bytes_each():
    words = Words(pa.array(["en", None]), pa.array(["one two three. one two", "one two"]))
    at = words.candidates(1, np.zeros(TABLE_BITS // 8, dtype=np.uint8))
    slots = words.slots(at, 1)
    assert slots.dtype.itemsize == 4
    assert (slots % TABLE_BITS == words.hashes(at, 1) % TABLE_BITS).all()
    # "one" of the first text twice, and "one" of another language.
    assert slots[0] == slots[3] != slots[5]


def test_few_rare_words_pass_for_frequent_ones(spark):
    """Some 400,000 frequent words take up a hundredth of the table."""
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    often = spark.range(0, 400_000, 200).selectExpr(
        "'en' AS lang", "array_join(transform(sequence(id, id + 199), i -> 'often' || i), ' ') AS text")
    table = mark_frequent(often, 1, 1, table)
    known = Words(pa.array(["en"]), pa.array([" ".join(f"often{i}" for i in range(0, 400_000, 7))]))
    assert len(known.frequent(1, table)) == len(range(0, 400_000, 7))
    rare = Words(pa.array(["en"]), pa.array([" ".join(f"rare{i}" for i in range(200_000))]))
    assert len(rare.frequent(1, table)) < 200


def test_words_of_empty_texts_and_texts_with_outer_spaces():
    texts = pa.array([" \tone  two ", "", None, " ", ".", "two\x85 \x1c"], pa.string())
    words = Words(pa.array(["en"] * 6), texts)
    named = [words.vocabulary[code].as_py() if code >= 0 else "." for code in words.codes]
    assert named == ["one", "two", ".", ".", ".", ".", ".", ".", "two\x85", "\x1c", "."]
    assert np.bincount(words.language).tolist() == [11]


def test_shorter_phrases_are_looked_up_once_for_longer_ones():
    words = Words(pa.array(["en"]), pa.array(["one two three four. one two"]))
    table = np.full(TABLE_BITS // 8, 255, dtype=np.uint8)
    pairs = words.frequent(2, table)
    assert pairs.tolist() == [0, 1, 2, 5]
    assert words.frequent(3, table, pairs).tolist() == words.frequent(3, table).tolist() == [0, 1]
    # What is given is used as it is.
    assert words.frequent(3, table, pairs[1:]).tolist() == [1]
