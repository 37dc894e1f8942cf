"""Approximate nearest neighbours by cosine, from a robust-pruned directed graph in each shard.

Vectors are dealt out to shards of a bounded size.  A shard's graph grows in batches: a greedy
search for each new vector proposes its neighbours, and pruning keeps those that are not much
closer to a neighbour kept already, so that edges lead in all directions.  A query walks the
graph of every shard with a beam of the best vectors found so far.

All searches of a batch take their steps together, as operations on arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize

#: Vectors of a shard, and queries that search it in one task.
SHARD_VECTORS, QUERY_BLOCK = 1 << 14, 1 << 14

#: Edges of a vector, and width of the beam while the graph grows and while it is searched.
EDGES, BUILD_BEAM, SEARCH_BEAM = 32, 64, 128

#: Searches start from the best few of the first vectors of a shard, which are a random sample.
#: So they need no edges that lead out of a dense group of near copies.
START_SAMPLE, STARTS = 512, 16

#: A neighbour is dropped if one kept already is nearer to it by this factor.
RELAXATION = 1.2

#: Searches that step together, and numbers that a step may hold in memory.
BATCH, STEP_NUMBERS = 256, 1 << 24


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; dividing by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Graph:
    """Directed graph over unit vectors in random order, with -1 in ``edges`` where a vector has fewer."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors, self.size = vectors, 1 if edges is None else len(vectors)
        self.edges = np.full((len(vectors), EDGES), -1, np.int32) if edges is None else edges

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances of each point to its row of nodes; infinite for -1."""
        found = 2 - 2 * np.matmul(self.vectors[nodes], points[:, :, None])[:, :, 0]
        return np.where(nodes < 0, np.inf, found)

    def search(self, points: np.ndarray, beam: int, visited: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and distances of the ``beam`` best vectors found for each point, nearest first.

        With ``visited``, those that the search passed and dropped again follow.
        """
        rows = np.arange(len(points))[:, None]
        sample = 2 - 2 * points @ self.vectors[: min(self.size, START_SAMPLE)].T
        starts = np.argsort(sample, axis=1)[:, : min(STARTS, beam)]
        seen = np.zeros((len(points), len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[rows, starts] = seen[:, -1:] = True
        nodes, distances = np.full((len(points), beam), -1, np.int32), np.full((len(points), beam), np.inf, np.float32)
        nodes[:, : starts.shape[1]], distances[:, : starts.shape[1]] = starts, np.take_along_axis(sample, starts, axis=1)
        waiting = nodes >= 0
        passed = [], []
        active = np.arange(len(points))
        while len(active):
            # The nearest four vectors that are still waiting tell where to look next.
            order = np.argsort(np.where(waiting[active], distances[active], np.inf), axis=1)[:, :4]
            at = active[:, None]
            from_nodes = np.where(waiting[at, order], nodes[at, order], -1)
            waiting[at, order] = False
            if visited:
                every = np.full((2, len(points), 4), -1.0)
                every[0, active], every[1, active] = from_nodes, distances[at, order]
                passed[0].append(every[0].astype(np.int32))
                passed[1].append(np.where(every[0] < 0, np.inf, every[1]))
            new = np.where(from_nodes[:, :, None] < 0, -1, self.edges[from_nodes]).reshape(len(active), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[at, new]] = -1
            seen[at, new] = True
            all_nodes = np.concatenate([nodes[active], new], axis=1)
            all_distances = np.concatenate([distances[active], self._distances(points[active], new)], axis=1)
            all_waiting = np.concatenate([waiting[active], new >= 0], axis=1)
            best = np.argsort(all_distances, axis=1, kind="stable")[:, :beam]
            line = rows[: len(active)]
            nodes[active], distances[active], waiting[active] = all_nodes[line, best], all_distances[line, best], all_waiting[line, best]
            active = active[waiting[active].any(axis=1)]
        if visited:
            nodes, distances = np.concatenate([nodes, *passed[0]], axis=1), np.concatenate([distances, *passed[1]], axis=1)
        return nodes, distances

    def prune(self, own: np.ndarray, nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """For each vector, the neighbours to keep of those proposed, which may repeat."""
        kept = np.full((len(own), EDGES), -1, np.int32)
        step = max(1, STEP_NUMBERS // (nodes.shape[1] * self.vectors.shape[1]))
        for begin in range(0, len(own), step):
            some = slice(begin, begin + step)
            order = np.argsort(distances[some], axis=1)
            some_nodes = np.take_along_axis(nodes[some], order, axis=1)
            away = np.take_along_axis(distances[some], order, axis=1)
            left = (some_nodes >= 0) & (some_nodes != own[some, None])
            lines, points = np.arange(len(order)), self.vectors[some_nodes]
            for edge in range(EDGES):
                first = left.argmax(axis=1)
                found = left[lines, first]
                if not found.any():
                    break
                kept[some][found, edge] = some_nodes[lines, first][found]
                between = 2 - 2 * np.matmul(points, points[lines, first][:, :, None])[:, :, 0]
                left &= RELAXATION**2 * between > away
                left[lines, first] = False
        return kept

    def insert(self, new: np.ndarray) -> None:
        """Connect vectors to the graph, in both directions."""
        self.edges[new] = self.prune(new, *self.search(self.vectors[new], BUILD_BEAM, visited=True))
        back, source = self.edges[new].ravel(), np.repeat(new, EDGES).astype(np.int32)
        order = np.argsort(back, kind="stable")
        order = order[np.searchsorted(back[order], 0) :]
        targets, first, n = np.unique(back[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(first, n)
        # Vectors with many new neighbours are pruned apart, so that the others need no wide rows.
        for width in 2 ** np.arange(int(n.max(initial=0)).bit_length() + 1):
            group = np.flatnonzero((n <= width) & (2 * n > width))
            if len(group):
                row = np.full(len(targets), -1)
                row[group] = np.arange(len(group))
                line, inside = np.repeat(row, n), np.repeat(row, n) >= 0
                added = np.full((len(group), width), -1, np.int32)
                added[line[inside], place[inside]] = source[order][inside]
                self._add(targets[group], added)

    def _add(self, targets: np.ndarray, added: np.ndarray) -> None:
        proposed = np.concatenate([self.edges[targets], added], axis=1)
        fits = (proposed >= 0).sum(axis=1) <= EDGES
        packed = np.take_along_axis(proposed, np.argsort(proposed < 0, axis=1, kind="stable"), axis=1)[:, :EDGES]
        self.edges[targets[fits]] = packed[fits]
        full, proposed = targets[~fits], proposed[~fits]
        step = max(1, STEP_NUMBERS // (proposed.shape[1] * self.vectors.shape[1]))
        for begin in range(0, len(full), step):
            own, nodes = full[begin : begin + step], proposed[begin : begin + step]
            self.edges[own] = self.prune(own, nodes, self._distances(self.vectors[own], nodes))

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Graph over all vectors; batches double in size up to ``BATCH``."""
        graph = cls(vectors)
        while graph.size < len(vectors):
            end = min(len(vectors), graph.size + min(graph.size, BATCH))
            graph.insert(np.arange(graph.size, end))
            graph.size = end
        return graph


def _rows(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _build_shard(table: pa.Table) -> pa.Table:
    """The shard's vectors in random order with their edges."""
    order = np.random.default_rng(len(table)).permutation(len(table))
    vectors = unit(_rows(table["vector"], np.float64)).astype(np.float32)
    edges = Graph.build(vectors[order]).edges
    table = table.set_column(table.column_names.index("ids"), "ids", table["ids"].cast(pa.list_(pa.int64())))
    return (table.take(order).append_column("node", pa.array(np.arange(len(order), dtype=np.int32)))
            .append_column("edges", pa.array(list(edges), pa.list_(pa.int32()))))


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (the column ``embedding``) of all rows that can take part.

    Rows without ``vec_id``, and vectors that are null, zero or hold null or non-finite components
    do not.  Of several vectors with one id the smallest counts.
    """
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return table.where(usable).groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def build_index(vectors: DataFrame, nearest: int = 5, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Graphs over ``vectors`` (``vec_id``, ``vector``), to be searched for up to ``nearest`` neighbours.

    One row per different vector: ``dims``, ``shard``, ``node`` (number in the shard), ``vector``,
    ``edges`` (numbers of its neighbours) and ``ids``.  Of many equal vectors only the smallest
    ``nearest + 1`` ids are kept, as no answer can hold more of them.  Vectors of different lengths
    have graphs of their own.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = materialize(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= nearest + 1)
                           .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    shards = max(1, -(-distinct.count() // shard_vectors))
    dealt = distinct.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in dealt.schema)
    return materialize(dealt.groupBy("dims", "shard").applyInArrow(_build_shard, f"{schema}, node int, edges array<int>"))


def _search_shard(queries: pa.Table, index: pa.Table, nearest: int, beam: int) -> pa.Table:
    """For each query, the ids of the best vectors of one shard with their exact scores."""
    found = [], [], []
    if len(queries) and len(index):
        index = index.sort_by("node")
        exact, ids = unit(_rows(index["vector"], np.float64)), index["ids"].to_pylist()
        graph = Graph(exact.astype(np.float32), _rows(index["edges"], np.int32))
        points, own_ids = unit(_rows(queries["vector"], np.float64)), queries["query_id"].to_pylist()
        firsts = np.array([some[0] for some in ids])
        step = max(1, min(BATCH, STEP_NUMBERS // (beam * exact.shape[1])))
        for begin in range(0, len(points), step):
            some = points[begin : begin + step]
            nodes, _ = graph.search(some.astype(np.float32), beam)
            scores = np.where(nodes < 0, -np.inf, (exact[nodes] * some[:, None, :]).sum(axis=2))
            best = np.lexsort((firsts[nodes], -scores), axis=1)[:, : nearest + 1]
            for own, row, row_scores in zip(own_ids[begin:], np.take_along_axis(nodes, best, 1).tolist(), np.take_along_axis(scores, best, 1).tolist()):
                for node, score in zip(row, row_scores):
                    for vec_id in ids[node] if node >= 0 else ():
                        if vec_id != own:
                            for column, value in zip(found, (own, vec_id, score)):
                                column.append(value)
    return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                    ["query_id", "vec_id", "score"])


def search(index: DataFrame, queries: DataFrame, nearest: int = 5, beam: int = SEARCH_BEAM, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``nearest`` vectors of an index for each row of ``queries`` (``vec_id``, ``vector``).

    Returns ``query_id``, ``rank`` (from 1 on), ``vec_id`` and ``score``, the cosine in double
    precision.  Ties go to the smaller id, and a query never finds its own id.  Queries are cut
    into blocks, and each block searches each shard in a task of its own.
    """
    blocks = max(1, -(-queries.count() // query_block))
    shards = index.groupBy("dims").agg(F.collect_set("shard").alias("shards"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("dims"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.join(shards, "dims").select("dims", F.explode("shards").alias("shard"), "block", "query_id", "vector")
    known = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = asked.groupBy("dims", "shard", "block").cogroup(known.groupBy("dims", "shard", "block")).applyInArrow(
        lambda some, graph: _search_shard(some, graph, nearest, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"))
