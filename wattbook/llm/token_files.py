"""Token files: ids of a whole corpus, compressed with static range asymmetric
numeral systems.

A file row is a segment of whole documents. All blocks of a segment share its
frequency table, and each block is coded on its own by many interleaved states
that numpy advances together. A block stores the states to start from and a
checksum, so blocks decode in parallel and damage is noticed where it happens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import small_batches
from .tokens import byte_level_encoder

# Frequencies of a table add up to 2^SCALE.
SCALE = 20
# Interleaved states of a block.
LANES = 2048
BLOCK_TOKENS = 1 << 20
# A segment closes after the document that reaches this many tokens.
SEGMENT_TOKENS = 1 << 22

_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE)

SEGMENTS = ("part int, segment int, n_tokens bigint, doc_ids array<bigint>, "
            "doc_tokens array<bigint>, frequencies binary, "
            "blocks array<struct<n_tokens: int, crc32: bigint, states: binary, words: binary>>")
_BLOCK = pa.struct([("n_tokens", pa.int32()), ("crc32", pa.int64()),
                    ("states", pa.binary()), ("words", pa.binary())])
_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK))])


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Share of each id in 2^SCALE, at least 1 for every id that occurs."""
    counts = np.bincount(ids)
    table = np.maximum(counts * (1 << SCALE) // max(1, counts.sum()), counts > 0)
    order = np.argsort(-table, kind="stable")
    excess = int(table.sum()) - (1 << SCALE)
    if excess > 0:
        spare = np.maximum(table[order] - 1, 0)
        before = np.cumsum(spare) - spare
        table[order] -= np.clip(excess - before, 0, spare)
    else:
        table[order[0]] -= excess
    return table


def encode_block(ids: np.ndarray, table: np.ndarray) -> tuple[bytes, bytes]:
    """The states to start decoding from, and the words that decoding reads."""
    size = table.astype(np.uint64)
    first = np.cumsum(size) - size
    states = np.full(LANES, _LOWEST)
    written = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        step = ids[at:at + LANES]
        x, f = states[:len(step)], size[step]
        full = x >= f << np.uint64(63 - SCALE)
        written.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        states[:len(step)] = (quotient << _BITS) + (x - quotient * f) + first[step]
    return states.astype("<u8").tobytes(), np.concatenate(written[::-1]).tobytes()


def decode_block(n_tokens: int, states: bytes, words: bytes, table: np.ndarray) -> np.ndarray:
    """The ids that ``encode_block`` was given."""
    size = table.astype(np.uint64)
    first = np.cumsum(size) - size
    id_at = np.repeat(np.arange(len(table), dtype=np.uint32), table)
    lanes = np.frombuffer(states, dtype="<u8").astype(np.uint64)
    stream, read = np.frombuffer(words, dtype="<u4"), 0
    ids = np.empty(n_tokens, dtype="<u4")
    for at in range(0, n_tokens, LANES):
        x = lanes[:min(LANES, n_tokens - at)]
        slot = x & np.uint64((1 << SCALE) - 1)
        step = id_at[slot]
        ids[at:at + len(x)] = step
        x = size[step] * (x >> _BITS) + slot - first[step]
        low = np.flatnonzero(x < _LOWEST)
        x[low] = x[low] << _WORD | stream[read:read + len(low)]
        read += len(low)
        lanes[:len(x)] = x
    return ids


def _segment_row(part: int, segment: int, docs: list[tuple[int | None, np.ndarray]]) -> dict:
    ids = np.concatenate([tokens for _, tokens in docs])
    table = frequency_table(ids)
    blocks = []
    for at in range(0, len(ids), BLOCK_TOKENS):
        block = ids[at:at + BLOCK_TOKENS]
        states, words = encode_block(block, table)
        blocks.append({"n_tokens": len(block), "crc32": zlib.crc32(block.tobytes()),
                       "states": states, "words": words})
    return {
        "part": part, "segment": segment, "n_tokens": len(ids),
        "doc_ids": [doc_id for doc_id, _ in docs],
        "doc_tokens": [len(tokens) for _, tokens in docs],
        "frequencies": zlib.compress(table.astype("<u4").tobytes()), "blocks": blocks,
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the tokens of every whole text, each followed by ``end_id``, to new
    files under ``path`` in ascending id order.

    A null or empty text is ``end_id`` alone. Null ids come first; repeated ids stay
    separate documents, next to each other. An empty table gives files without rows.
    """
    end = np.array([end_id], dtype="<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, segment = byte_level_encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0
        for columns in small_batches(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in columns)):
                held.append((doc_id, np.concatenate([encoder.encode(text), end])))
                size += len(held[-1][1])
                if size >= SEGMENT_TOKENS:
                    yield pa.RecordBatch.from_pylist([_segment_row(part, segment, held)], _SEGMENT)
                    held, size, segment = [], 0, segment + 1
        if held:
            yield pa.RecordBatch.from_pylist([_segment_row(part, segment, held)], _SEGMENT)

    order = [F.col("_id").asc_nulls_first(), F.col("_tie")]
    (
        docs.select(F.col(id_column).cast("bigint").alias("_id"), F.col(text_column).alias("_text"),
                    F.xxhash64(text_column).alias("_tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("_id", "_text")
        .mapInArrow(encode, SEGMENTS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its ids (little-endian unsigned 32-bit integers), its
    segment, and where it starts in that segment.

    Fails if a block does not match its checksum.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.frombuffer(zlib.decompress(row["frequencies"]), dtype="<u4")
                parts = []
                for block in row["blocks"]:
                    ids = decode_block(block["n_tokens"], block["states"], block["words"], table)
                    if zlib.crc32(ids.tobytes()) != block["crc32"]:
                        raise ValueError(f"damaged block in segment {row['part']}/{row['segment']}")
                    parts.append(ids)
                data, ends = np.concatenate(parts).tobytes(), np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                for at in range(0, len(ends), 2000):
                    span = slice(at, at + 2000)
                    yield pa.record_batch({
                        "part": pa.array([row["part"]] * len(ends[span]), pa.int32()),
                        "segment": pa.array([row["segment"]] * len(ends[span]), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"][span], pa.int64()),
                        "segment_start": pa.array(starts[span], pa.int64()),
                        "ids": pa.array([data[4 * a:4 * b] for a, b in
                                         zip(starts[span], ends[span])], pa.binary()),
                    })

    return spark.read.schema(SEGMENTS).parquet(path).mapInArrow(
        decode, "part int, segment int, doc_id bigint, segment_start bigint, ids binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many tokens of the corpus come before each segment (``before``).

    Only one row per part meets in a single task; segments are added up by part.
    """
    sizes = spark.read.schema(SEGMENTS).parquet(path).select("part", "segment", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_size")).select(
        "part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(parts, "part").select(
        "part", "segment",
        (F.col("_part_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("before"))
