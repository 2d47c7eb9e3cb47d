"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds the majority bits of the hashes of a text's word shingles. To
find fingerprints within a few bits of each other, each is embedded as the number
of set bits in every segment of two. The Manhattan distance of two embeddings never
exceeds the number of differing bits. The segments are dealt to blocks; a pair
within distance d differs in at most d blocks, so it agrees on all others and meets
in a grid cell given by their counts. There the Manhattan distance sorts out most
pairs, and the bits themselves decide.

Equal fingerprints are reduced to one row before that, however many documents share
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import connected_components
from .tables import saved, small_batches

SHINGLE_WORDS = 4
MAX_BITS = 4
# Blocks of the grid. More blocks make smaller cells, but more cells a fingerprint.
BLOCKS = 6

_LOW_BITS = 0x5555555555555555


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text; 0 if it has no words.

    Words are runs of visible characters with A-Z in lower case. A text with fewer
    words than a shingle counts as one shingle.
    """
    import xxhash

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    last = max(0, len(parts) - words)
    spans = zip(starts[:last + 1].tolist(), ends[min(words, len(parts)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):
        # At most 255 rows at a time, so that counts fit in a byte.
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``bits`` (the fingerprint)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, keys, texts in small_batches(batches):
            bits = pa.array([simhash(text, words) for text in texts.to_pylist()], pa.int64())
            yield pa.record_batch([doc_ids, keys, bits], names=["doc_id", "text_key", "bits"])

    chosen = docs.select(F.col(id_column).cast("bigint"), F.xxhash64(text_column),
                         F.col(text_column))
    return chosen.mapInArrow(compute, "doc_id bigint, text_key bigint, bits bigint")


def segment_counts(bits: Column) -> Column:
    """The bit count of each segment of two, written in unary: 00, 01 or 11.

    So the Manhattan distance of two embeddings is the bit count of their XOR.
    """
    neighbour = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(neighbour).bitwiseAND(F.lit(_LOW_BITS))
    both = bits.bitwiseAND(neighbour).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def cell_masks(blocks: int, distance: int) -> list[int]:
    """For each choice of the blocks that a pair surely agrees on, a mask over them,
    as a signed 64-bit integer."""
    segments = [list(part) for part in np.array_split(np.arange(32), blocks)]
    masks = []
    for chosen in combinations(segments, blocks - distance):
        mask = sum(3 << 2 * int(s) for part in chosen for s in part)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def near_links(distinct: DataFrame, distance: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``bits`` differing in at most ``distance``.

    ``distinct`` has one row for each ``bits`` and the number of its ``copies``. A link
    may come up more than once. In each cell the most copied fingerprint is the
    centre: two fingerprints that are both near it are connected through it, and their
    own link is left out. So a group of near copies gives a star, not all its pairs.
    """
    def differing(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y))

    cells = F.array(*[
        F.struct(F.lit(i).alias("choice"),
                 F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(cell_masks(blocks, distance))])
    in_cell = Window.partitionBy("choice", "cell")
    placed = (
        distinct.select("bits", "copies", segment_counts(F.col("bits")).alias("counts"))
        .select("bits", "copies", "counts", F.inline(cells))
        .withColumn("centre", F.max(F.struct("copies", "bits")).over(in_cell)["bits"])
        .withColumn("by_centre", differing(F.col("bits"), F.col("centre")) <= distance)
        .drop("copies")
    )
    a, b = placed.alias("a"), placed.alias("b")
    return a.join(
        b,
        (F.col("a.choice") == F.col("b.choice")) & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.bits") < F.col("b.bits"))
        & (differing(F.col("a.counts"), F.col("b.counts")) <= distance)
        & (differing(F.col("a.bits"), F.col("b.bits")) <= distance)
        & (~(F.col("a.by_centre") & F.col("b.by_centre"))
           | F.col("a.centre").isin(F.col("a.bits"), F.col("b.bits"))),
    ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_BITS,
                blocks: int = BLOCKS, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Every document with its fingerprint ``bits`` and ``component_id``: the smallest
    id that it reaches through fingerprints at most ``distance`` bits apart.

    A null or empty text has fingerprint 0 and links like any other. Repeated rows
    stay; null ids are kept and never name a group unless it has no other. ``text_key``
    is a hash of the text. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("bits").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, distance, blocks))
    placed = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(groups, "root").select("bits", "root", "component_id"), "bits")


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the
    smallest id; columns stay as they are. ``settings`` are those of ``near_groups``.

    Rows that repeat both id and text count as one document.
    """
    id_column = settings.get("id_column", "doc_id")
    text_column = settings.get("text_column", "text")
    groups = near_groups(docs, **settings)
    # Smallest id first; a null id only if there is no other.
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    copies = groups.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    kept = saved(
        copies.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_key", "copies"), rank).alias("k"))
        .select(F.col("k.doc_id").alias("_kept_id"), F.col("k.text_key").alias("_kept_text"),
                F.col("k.copies").alias("_copies")),
        "kept")
    same = (docs[id_column].cast("bigint").eqNullSafe(F.col("_kept_id"))
            & (F.xxhash64(docs[text_column]) == F.col("_kept_text")))
    single = docs.join(kept.filter("_copies = 1"), same, "left_semi")
    repeated = docs.join(kept.filter("_copies > 1"), same, "left_semi")
    return single.union(repeated.dropDuplicates([id_column, text_column]))
