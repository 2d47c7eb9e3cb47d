"""Texts with very long runs of one kind of character."""

import os
import time

from tokenizers import Tokenizer

from wattbook.llm.quality_grades import word_slots
from wattbook.llm.tokens import byte_level_encoder, default_tokenizer


def test_long_white_space_is_encoded_like_the_library_does():
    path = default_tokenizer("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), byte_level_encoder(path)
    for space in (" " * 1_200_000, " \n\t" * 20_000, "\n" * 9_000):
        text = f"a{space}b"
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_word_with_many_marks_takes_no_time():
    start = time.process_time()
    assert word_slots("a" + "-" * 1_000_000 + "b") and word_slots("-" * 1_000_000)
    assert time.process_time() - start < 1
    assert word_slots("--Word!") != word_slots("Word") == word_slots("word.")
