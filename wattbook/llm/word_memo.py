"""A bounded memory of results by word, for work that repeats over natural text."""

from __future__ import annotations

from collections.abc import Callable

# Words kept per Python worker, about 150 bytes each.
MEMO_WORDS = 200_000


class WordMemo(dict):
    """``memo[word]`` is ``compute(word)``, computed again only if it was forgotten.

    Words live in two generations: when the newer one is full, it replaces the
    older. So memory is bounded, and common words stay known.
    """

    def __init__(self, compute: Callable, size: int = MEMO_WORDS):
        super().__init__()
        self._compute = compute
        self._half = size // 2
        self._older: dict = {}

    def __missing__(self, word):
        result = self._older.get(word)
        if result is None:
            result = self._compute(word)
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[word] = result
        return result
