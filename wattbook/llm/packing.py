"""Packing documents into token sequences of one length with hardly any padding.

Every partition works through its documents in blocks. Full windows are cut off
first. What is left of each document is shorter than a window; its length, in
units of a small bin, is counted in a histogram. All short ways to fill a window
with such lengths are enumerated, and non-negative least squares says how often
to repeat each so that together they use up the histogram. The repeat counts are
rounded down and carried out; the remaining pieces then fill the gaps greedily and
line up in further windows, cut where a window ends. The last window of a block is
split into sequences whose lengths are powers of two, which need no padding.

No document leaves its partition, so there is no shuffle, and a block bounds the
memory of a task.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import small_batches
from .tokens import byte_level_encoder

WINDOW = 2048
# Lengths are counted in this many units to a window.
UNITS = 32
# Most pieces that a combination puts in one window.
DEPTH = 4
# Tokens that a task holds before it packs them.
BLOCK_TOKENS = 4_000_000

PIECES = ("doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@functools.lru_cache(maxsize=4)
def combinations(units: int, depth: int) -> np.ndarray:
    """How often each length 1..units occurs in each way to fill ``units`` with at
    most ``depth`` pieces; one column for each way."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int, most: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < depth:
            for part in range(min(left, most), 0, -1):
                extend([*parts, part], left - part, part)

    extend([], units, units)
    counts = np.zeros((units, len(found)))
    for column, parts in enumerate(found):
        for part in parts:
            counts[part - 1, column] += 1
    return counts


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that nearly minimises |a x - b|, by accelerated projected gradient."""
    gram, target = a.T @ a, a.T @ b
    rate = 1 / np.linalg.norm(a, 2) ** 2
    x = ahead = np.zeros(a.shape[1])
    pace = 1.0
    for _ in range(steps):
        last, x = x, np.maximum(0, ahead - rate * (gram @ ahead - target))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = x + (pace - 1) / faster * (x - last)
        pace = faster
    return x


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << bit for bit in reversed(range(n.bit_length())) if n >> bit & 1]


def plan_block(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences for documents of these lengths, as lists of (document, start, length)."""
    unit = window // UNITS
    sequences: list[list[tuple[int, int, int]]] = []
    bins: list[deque] = [deque() for _ in range(UNITS + 1)]
    for doc, length in enumerate(lengths):
        full = length - length % window
        sequences += [[(doc, start, window)] for start in range(0, full, window)]
        if length > full:
            bins[-(-(length - full) // unit)].append((doc, full, length - full))

    ways = combinations(UNITS, DEPTH)
    histogram = np.array([len(b) for b in bins[1:]], dtype=float)
    # A small margin keeps whole counts whole when they are rounded down.
    repeats = np.floor(non_negative_least_squares(ways, histogram) + 1e-6).astype(int)
    planned: list[tuple[int, list]] = []
    for way in np.argsort(-repeats, kind="stable"):
        need = ways[:, way].astype(int)
        used = np.flatnonzero(need)
        for _ in range(repeats[way]):
            if any(len(bins[u + 1]) < need[u] for u in used):
                break
            pieces = [bins[u + 1].popleft() for u in used for _ in range(need[u])]
            planned.append((window - sum(p[2] for p in pieces), pieces))

    # What the plan leaves over fills the gaps, narrow ones first. When it runs out,
    # the planned window with the widest gap is taken apart to fill the others.
    rest = deque(piece for b in reversed(bins) for piece in b)
    waiting = deque(sorted(planned, key=lambda plan: plan[0]))

    def fill(pieces: list, room: int) -> list:
        while room:
            if not rest:
                if not waiting:
                    break
                rest.extend(waiting.pop()[1])
            doc, start, length = rest.popleft()
            taken = min(length, room)
            pieces.append((doc, start, taken))
            room -= taken
            if length > taken:
                rest.appendleft((doc, start + taken, length - taken))
        return pieces

    while waiting:
        room, pieces = waiting.popleft()
        sequences.append(fill(pieces, room))
    if planned and sum(p[2] for p in sequences[-1]) < window:
        rest.extend(sequences.pop())
    left = sum(p[2] for p in rest)
    for size in [window] * (left // window) + powers_of_two(left % window):
        sequences.append(fill([], size))
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document, its token
    ids (little-endian unsigned 32-bit integers) and its place in a sequence.

    A document's tokens are those of its whole text and then ``end_id``, so an
    empty or null text is one token. Each token lies in exactly one piece. Sequences
    hold ``window`` tokens, apart from a few whose lengths are smaller powers of two.
    Repeated rows are packed as separate documents, a null id stays null, and an
    empty table gives no rows. Other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = byte_level_encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 36
        block: list[tuple[int | None, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows: list[tuple] = []
            for sequence in plan_block([len(tokens) for _, tokens in block], window):
                offset = 0
                for doc, start, length in sequence:
                    doc_id, tokens = block[doc]
                    ids = tokens[start:start + length].tobytes()
                    rows.append((doc_id, start, ids, len(tokens), next_id, offset))
                    offset += length
                next_id += 1
                if len(rows) >= 2000:
                    yield _piece_batch(rows)
                    rows = []
            if rows:
                yield _piece_batch(rows)
            block.clear()

        held = 0
        for columns in small_batches(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in columns)):
                block.append((doc_id, np.concatenate([encoder.encode(text), end])))
                held += len(block[-1][1])
                if held >= BLOCK_TOKENS:
                    yield from packed()
                    held = 0
        yield from packed()

    chosen = docs.select(F.col(id_column).cast("bigint"), F.col(text_column))
    return chosen.mapInArrow(pack, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
