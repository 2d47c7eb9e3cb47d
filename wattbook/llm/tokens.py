"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# Splits text as byte-level vocabularies of this family expect.
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
            r"|\s+(?!\S)|\s+")

# Characters below U+0530 have had their class in every Unicode version in use, so
# both libraries split them alike; a text with others goes to the slower one.
_UNSETTLED = re.compile("[԰-\U0010ffff]")

# Long runs of white space, which the faster library cannot split.
_SPACE = re.compile(r"\s{32,}+")
_LONG = 10_000


def _has_long_space(text: str) -> bool:
    return len(text) > _LONG and any(m.end() - m.start() > _LONG for m in _SPACE.finditer(text))


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteLevelEncoder:
    """Gives the ids of the ``tokenizers`` library for a byte-level BPE file whose
    ids are its merge order, running the merges of most texts in ``tiktoken``,
    which is about four times as fast."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        byte_of = {c: b for b, c in byte_alphabet().items()}
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items()
            if token not in self._special
        }
        self._merges = tiktoken.Encoding(
            "merges", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; a null text is empty."""
        if not text:
            return np.empty(0, dtype="<u4")
        if (text.isascii() or not _UNSETTLED.search(text)) and not any(
                s in text for s in self._special) and not _has_long_space(text):
            return self._merges.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


@functools.lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder for ``path``, kept between tasks."""
    return ByteLevelEncoder(path)
