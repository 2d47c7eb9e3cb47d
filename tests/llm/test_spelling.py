"""Spelling variants against a plain version that compares all pairs of words."""

import random
import re
from collections import Counter

import pytest

from wattbook.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(words, shortest, minimum, times):
    uses = {w: n for w, n in Counter(words).items() if w and len(w) >= shortest and n >= minimum}
    near = {w: sorted((-uses[v], v) for v in uses if one_edit(w, v)) for w in uses}
    form = {w: near[w][0][1] for w in uses if near[w] and -near[w][0][0] >= times * uses[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), uses.get(form.get(w))) for w, n in uses.items()}


def made_up_words():
    """Words of few letters with all numbers of uses, so that many are near each other."""
    rng = random.Random(2)
    words = {"".join(rng.choices(rng.choice(["ab", "abé", "a\U0001f600b"]), k=rng.randrange(4, 9)))
             for _ in range(400)} | {"a" * 300, "a" * 301, "Word", "a\0bbbb", "a\0bbb"}
    return [w for w in sorted(words) for _ in range(rng.choice([1, 2, 3, 11, 30, 150]))] + [None]


@pytest.mark.parametrize("shard_size", [300, 1_000_000])
def test_variants_match_a_plain_version(spark, shard_size):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    got = [tuple(r) for r in spelling_variants(table, 5, 2, 3, shard_size).collect()]
    expected = plain_variants(words, 5, 2, 3)
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(form and root != form for _, form, root, *_ in got)


def test_runs_are_whole_words_in_lower_case(spark):
    texts = ["ÉTÉS Wordly,short x-ABCDEFé÷ABCDEF", None, "", "ž" + "q" * 50_000 + "1234567"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted(tuple(r) for r in letter_runs(docs).collect())
    expected = [(i, "".join(c.lower() if c < "\x7f" else c for c in run))
                for i, text in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) > 5]
    assert got == sorted(expected)


def test_an_empty_table_has_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
