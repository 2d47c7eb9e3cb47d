"""Near-duplicate vectors by cosine, from products of 8-bit tiles.

Each vector is scaled to length one and rounded to 8-bit steps of its own size, and the
length of what rounding lost is kept with it. Two such lengths bound how far the product
of the rounded vectors can be from the true cosine. So the products of two whole tiles
settle almost every pair; only pairs within the bound of the threshold are computed again
from the full vectors, in double precision.

Every tile meets every other one, as unrelated vectors give no way to leave pairs out. A
tile pair sends on one row for each vector with links: how many there are, and the smallest
vector it reaches, never the pairs themselves. Equal vectors are reduced to one row first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import saved

THRESHOLD = 0.9
# Numbers in a tile at most, and tiles at least, so that small tables use all cores too.
TILE_VALUES = 1 << 22
LEAST_TILES = 12
# Rows of a tile multiplied at a time.
STRIP = 1_024


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of the rows, the size of one step, and the length of the rounding error."""
    steps = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / steps[:, None]).astype(np.int8)
    errors = np.linalg.norm(units - codes * steps[:, None], axis=1)
    return codes, steps, errors


def encode_vectors(distinct: DataFrame) -> DataFrame:
    """``node``, ``copies`` and ``vector`` of ``distinct`` with ``codes``, ``step`` and ``error``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, copies, vectors = batch.columns
            codes, steps, errors = [], [], []
            for vector in vectors:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                # Divided first, since squares of very large or small values leave the range.
                values = values / np.abs(values).max()
                code, step, error = quantised((values / np.linalg.norm(values))[None])
                codes.append(code.tobytes())
                steps.append(step[0])
                errors.append(error[0])
            yield pa.record_batch(
                [node, copies, vectors, pa.array(codes, pa.binary()), pa.array(steps), pa.array(errors)],
                names=["node", "copies", "vector", "codes", "step", "error"])

    chosen = distinct.select("node", "copies", "vector")
    kind = chosen.schema["vector"].dataType.simpleString()
    return chosen.mapInArrow(
        encode, f"node bigint, copies bigint, vector {kind}, codes binary, step double, error double")


class Tile:
    """Vectors of one size, read from rows of ``encode_vectors``."""

    def __init__(self, rows: pa.Table):
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        vectors = rows["vector"].combine_chunks()
        self.vectors = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), dtype=np.int8)
        self.rounded = (codes.reshape(self.vectors.shape)
                        * rows["step"].to_numpy()[:, None]).astype(np.float32)
        self.errors = rows["error"].to_numpy()


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of ``a`` and ``b``, one by one, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    a /= np.abs(a).max(axis=1, keepdims=True)
    b /= np.abs(b).max(axis=1, keepdims=True)
    return np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def near_pairs(a: Tile, b: Tile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``threshold``, some at a time."""
    size = a.vectors.shape[1]
    # Sums of single-precision products stray by less than this.
    rounding = 2.0 * (size + 2) * np.finfo(np.float32).eps
    widest = a.errors.max() + (1 + a.errors.max()) * b.errors.max() + rounding
    for at in range(0, len(a.nodes), STRIP):
        products = a.rounded[at:at + STRIP] @ b.rounded.T
        hits = np.flatnonzero(products >= threshold - widest)
        for part in range(0, len(hits), 1 << 20):
            row, column = np.divmod(hits[part:part + (1 << 20)], len(b.nodes))
            product = products[row, column]
            row += at
            bound = a.errors[row] + (1 + a.errors[row]) * b.errors[column] + rounding
            near = product >= threshold + bound
            open_ = np.flatnonzero(~near & (product >= threshold - bound))
            for some in np.array_split(open_, len(open_) * size // (1 << 22) + 1):
                near[some] = cosines(a.vectors[row[some]], b.vectors[column[some]]) >= threshold
            yield row[near], column[near]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each node's smallest known fellow) after linking ``a`` with ``b``."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        least = np.minimum(x, y)
        np.minimum.at(labels, x, least)
        np.minimum.at(labels, y, least)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def compare_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Links between the two tiles in ``rows`` (within one, if there is only one)."""
    same = rows["first_tile"][0] == rows["second_tile"][0]
    in_first = rows["tile"].to_numpy() == rows["first_tile"][0].as_py()
    if not same and in_first.all() or not in_first.any():
        # The other tile has no vectors of this size.
        return pa.table({name: pa.array([], pa.int64()) for name in ("node", "fellow", "links")})
    a = Tile(rows.filter(pa.array(in_first)))
    b = a if same else Tile(rows.filter(pa.array(~in_first)))
    nodes = a.nodes if same else np.concatenate([a.nodes, b.nodes])
    copies = a.copies if same else np.concatenate([a.copies, b.copies])
    links, labels = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    for row, column in near_pairs(a, b, threshold):
        if same:
            # Both orders come up. A row's link to itself stands for its copies.
            row, column = row[row != column], column[row != column]
            np.add.at(links, row, copies[column])
        else:
            column = column + len(a.nodes)
            np.add.at(links, row, copies[column])
            np.add.at(links, column, copies[row])
        labels = _merge(labels, row, column)
    linked = np.flatnonzero(links)
    return pa.table({"node": nodes[linked], "fellow": nodes[labels[linked]], "links": links[linked]})


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile_values: int = TILE_VALUES,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every row's ``vec_id``, its ``n_links`` (other rows with a cosine of at least
    ``threshold``) and ``component_id``, the smallest id it reaches through links.

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, and those of different sizes don't link. Repeated rows count as further
    vectors. A null id names a group only if there is no other. Other columns are ignored.
    """
    single = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    vector = F.col(vector_column).cast("array<float>" if single else "array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(
        vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector"))
        .withColumn("vector", F.when(finite & F.exists("vector", lambda x: x != 0), F.col("vector"))),
        "vectors")
    distinct = saved(
        rows.filter("vector is not null").groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors")
    encoded = saved(encode_vectors(distinct), "encoded-vectors")
    values = distinct.agg(F.sum(F.size("vector"))).first()[0] or 0
    tiles = max(LEAST_TILES, -(-values // tile_values))
    # Tiles are dealt by hash; each row goes to every pair that its tile is in.
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    placed = (
        encoded.withColumn("tile", F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int"))
        .withColumn("other", other)
        .withColumn("first_tile", F.least("tile", "other"))
        .withColumn("second_tile", F.greatest("tile", "other"))
        .withColumn("size", F.size("vector"))
        .drop("other")
    )
    found = saved(
        placed.groupBy("size", "first_tile", "second_tile").applyInArrow(
            lambda rows: compare_tiles(rows, threshold), "node bigint, fellow bigint, links bigint"),
        "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("fellow").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        distinct.join(links, "node", "left").join(roots, "node", "left")
        .select("vector", "copies", "first_id", F.coalesce("links", F.lit(0)).alias("links"),
                F.coalesce("root", "node").alias("root"))
    )
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = members.join(groups, "root").select(
        "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
