"""Approximate nearest neighbours by a robust-pruned directed graph per shard.

Vectors are dealt to shards of bounded size. A shard's graph grows in batches: a
greedy beam search from spread-out entry points proposes neighbours for each new vector,
and pruning keeps a neighbour only if no kept one is much closer to it. So edges
stay few but lead in all directions. Queries are then searched in every shard with
the same beam search, and the best of all shards remain.

Equal vectors enter a graph once, with as many of their ids as a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import saved

# Distinct vectors of a shard, about; a task holds one shard at a time.
SHARD_ROWS = 8_000
# Edges of a vector, width of the beam, and how much closer to a kept neighbour
# another one must be to be dropped.
DEGREE = 32
BEAM = 64
SLACK = 1.2
# Queries take a wider beam, as there are few of them.
QUERY_BEAM = 128
# Vectors far from each other where searches start, so that no group is out of reach.
ENTRIES = 256
# Vectors searched together.
BATCH = 512


class VectorGraph:
    """Graph over the rows of ``vectors``; squared Euclidean distances."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM,
                 slack: float = SLACK):
        # Around their mean and at size one, so that single precision is enough.
        self.centre = vectors.mean(axis=0)
        self.scale = np.abs(vectors - self.centre).max() or 1.0
        self.vectors = self._placed(vectors)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.degree, self.beam, self.slack = degree, beam, slack * slack
        self.edges = np.full((len(vectors), degree), -1, dtype=np.int32)
        self.entries = self._spread_out(min(ENTRIES, len(vectors)))
        # Rows come in arbitrary order.
        done = 1
        while done < len(vectors):
            new = np.arange(done, min(len(vectors), done + min(done, BATCH)))
            found, distances = self._search(self.vectors[new], beam)
            self._link(new, found, distances)
            done = new[-1] + 1
        self._reach_all()

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) / self.scale).astype(np.float32)

    def _spread_out(self, n: int) -> np.ndarray:
        """``n`` rows, each the farthest from those before it."""
        chosen, nearest = [0], np.full(len(self.vectors), np.inf)
        while len(chosen) < n:
            nearest = np.minimum(nearest, np.square(self.vectors - self.vectors[chosen[-1]]).sum(axis=1))
            chosen.append(int(nearest.argmax()))
        return np.unique(chosen)

    def _reach_all(self) -> None:
        """Add entries until edges lead from them to every row."""
        reached, front = np.zeros(len(self.vectors), dtype=bool), self.entries
        while True:
            reached[front] = True
            front = np.unique(self.edges[front])
            front = front[front >= 0]
            front = front[~reached[front]]
            if not len(front):
                if reached.all():
                    return
                front = np.array([reached.argmin()])
                self.entries = np.append(self.entries, front)

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """From each query to each of its own ``rows``; infinite for a missing row."""
        dots = np.matmul(self.vectors[rows], queries[:, :, None])[:, :, 0]
        squares = np.einsum("ij,ij->i", queries, queries)[:, None] + self.squares[rows]
        return np.where(rows < 0, np.inf, np.maximum(squares - 2 * dots, 0))

    def search(self, points: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The rows that a beam search finds for each point, nearest first, and their squared
        distances at the graph's scale; -1 and infinity fill up."""
        return self._search(self._placed(points), beam or self.beam)

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        rows = np.full((n, beam), -1, dtype=np.int32)
        distances = np.full((n, beam), np.inf, dtype=np.float32)
        apart = self.squares[self.entries] - 2 * queries @ self.vectors[self.entries].T
        apart = np.maximum(apart + np.einsum("ij,ij->i", queries, queries)[:, None], 0)
        first = np.argsort(apart, axis=1, kind="stable")[:, :beam]
        rows[:, :first.shape[1]] = self.entries[first]
        distances[:, :first.shape[1]] = np.take_along_axis(apart, first, 1)
        open_ = rows >= 0
        seen = np.zeros((n, len(self.vectors)), dtype=bool)
        seen[:, self.entries] = True
        while len(active := np.flatnonzero(open_.any(axis=1))):
            nearest = open_[active].argmax(axis=1)
            open_[active, nearest] = False
            reached = self.edges[rows[active, nearest]]
            reached = np.where((reached < 0) | seen[active[:, None], reached], -1, reached)
            at, column = np.nonzero(reached >= 0)
            seen[active[at], reached[at, column]] = True
            merged = np.concatenate([distances[active], self._distances(queries[active], reached)], 1)
            best = np.argsort(merged, axis=1, kind="stable")[:, :beam]
            pick = lambda old, new: np.take_along_axis(np.concatenate([old, new], 1), best, 1)
            rows[active] = pick(rows[active], reached)
            open_[active] = pick(open_[active], reached >= 0)
            distances[active] = np.take_along_axis(merged, best, 1)
        return rows, distances

    def _prune(self, rows: np.ndarray, near: np.ndarray, distances: np.ndarray) -> None:
        """Set the edges of ``rows`` to a diverse choice of ``near``, sorted by distance."""
        alive = (near >= 0) & (near != rows[:, None])
        edges = np.full((len(rows), self.degree), -1, dtype=np.int32)
        each = np.arange(len(rows))
        for k in range(self.degree):
            if not alive.any():
                break
            first = alive.argmax(axis=1)
            some = alive[each, first]
            kept = np.where(some, near[each, first], -1)
            edges[:, k] = kept
            between = self._distances(self.vectors[kept], near)
            alive &= ~((self.slack * between <= distances) & some[:, None])
            alive[each, first] = False
        self.edges[rows] = edges

    def _link(self, new: np.ndarray, found: np.ndarray, distances: np.ndarray) -> None:
        self._prune(new, found, distances)
        # The way back: each neighbour gets the new rows that chose it, and is pruned
        # again where they don't fit.
        at, column = np.nonzero(self.edges[new] >= 0)
        source, target = new[at], self.edges[new[at], column]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        targets, first, counts = np.unique(target, return_index=True, return_counts=True)
        near = np.full((len(targets), self.degree + counts.max(initial=0)), -1, dtype=np.int32)
        near[:, :self.degree] = self.edges[targets]
        near[np.repeat(np.arange(len(targets)), counts),
             self.degree + np.arange(len(target)) - np.repeat(first, counts)] = source
        full = (near >= 0).sum(axis=1) > self.degree
        loose = np.sort(near[~full], axis=1)[:, ::-1][:, :self.degree]
        self.edges[targets[~full]] = loose
        for part in np.array_split(np.flatnonzero(full), len(full) // BATCH + 1):
            if len(part):
                between = self._distances(self.vectors[targets[part]], near[part])
                by = np.argsort(between, axis=1, kind="stable")
                self._prune(targets[part], np.take_along_axis(near[part], by, 1),
                            np.take_along_axis(between, by, 1))


def usable_vectors(table: DataFrame, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part: no null id, and neither null,
    empty or zero vectors nor null or infinite components. Repeated rows count once."""
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (
        table.select(F.col(id_column).cast("bigint").alias("vec_id"),
                     F.col(vector_column).cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & vector.isNotNull())
        .filter(sound & F.exists(vector, lambda x: x != 0))
        .distinct()
    )


def nearest_neighbours(table: DataFrame, is_query, k: int = 10, shard_rows: int = SHARD_ROWS,
                       beam: int = QUERY_BEAM, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each row that meets ``is_query``, a condition
    on ``vec_id``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    Euclidean distance. Ties go to the smaller id; a query never finds its own id.

    With fewer than ``k`` candidates all are returned, and an empty table gives no
    rows. All vectors must have one length.
    """
    vectors = saved(usable_vectors(table, id_column, vector_column), "vectors")
    same = Window.partitionBy("vector").orderBy("vec_id")
    # A result can hold k ids of one vector, and one more may be the query's own.
    distinct = (
        vectors.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    shards = max(1, -(-vectors.count() // shard_rows))
    none = F.lit(None)
    indexed = distinct.select(
        F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
        none.cast("bigint").alias("query_id"), "ids", "vector")
    queries = vectors.filter(is_query).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("vec_id").alias("query_id"), none.cast("array<bigint>").alias("ids"), "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, vectors before queries; only one shard is held."""
        shard, ids, vectors, graph = None, [], [], None
        for batch in batches:
            asked: list[tuple[int, list[float]]] = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if asked:
                        yield _answers(graph, ids, vectors, asked, k, beam)
                    shard, ids, vectors, graph, asked = row["shard"], [], [], None, []
                if row["query_id"] is None:
                    ids.append(row["ids"])
                    vectors.append(np.array(row["vector"]))
                elif ids:
                    if graph is None:
                        vectors = np.stack(vectors)
                        graph = VectorGraph(vectors)
                    asked.append((row["query_id"], row["vector"]))
            if asked:
                yield _answers(graph, ids, vectors, asked, k, beam)

    found = (
        indexed.union(queries)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", F.col("query_id").asc_nulls_first(), F.xxhash64("vector"))
        .mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _answers(graph: VectorGraph, ids: list[list[int]], vectors: np.ndarray,
             asked: list[tuple[int, list[float]]], k: int, beam: int) -> pa.RecordBatch:
    """What one shard offers each query, with exact distances."""
    answers = []
    for at in range(0, len(asked), BATCH):
        part = asked[at:at + BATCH]
        points = np.array([vector for _, vector in part])
        rows, _ = graph.search(points, beam)
        for (query_id, _), point, near in zip(part, points, rows):
            near = near[near >= 0]
            scores = np.sqrt(np.square(vectors[near] - point).sum(axis=1))
            # One more than k, as the query's own vector may be among them. Ids decide
            # between equal distances, so all vectors at the last one are handed on.
            last = np.sort(scores)[:k + 1][-1]
            if len(near) < len(vectors) and scores.max() <= last:
                # The beam ends among them; there may be more.
                near = np.arange(len(vectors))
                scores = np.sqrt(np.square(vectors - point).sum(axis=1))
                last = np.sort(scores)[:k + 1][-1]
            for row in np.flatnonzero(scores <= last):
                answers += [(query_id, i, scores[row]) for i in ids[near[row]] if i != query_id]
    columns = zip(*answers) if answers else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.float64())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                           names=["query_id", "vec_id", "score"])
