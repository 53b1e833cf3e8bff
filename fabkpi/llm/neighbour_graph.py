"""Nearest neighbours by beam search in pruned graphs, one graph per shard of the vectors.

Each vector's edges lead to near vectors in different directions: a greedy search proposes
neighbours, and one is dropped where a nearer neighbour already leads towards it. A query walks each
shard's graph with a beam of the best vectors found so far; the shards' answers are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.llm.vectors import finite_vectors, matrix, usual_length
from fabkpi.session import scratch_path

#: Least and most vectors of one graph. Between them, there is one for each core.
LEAST_ROWS, MOST_ROWS = 5_000, 200_000
#: Edges of a vector, places in the beam while building and searching, and how much nearer (in squared
#: distance) a neighbour must be to stand in for another.
DEGREE, BUILD_BEAM, SEARCH_BEAM, SLACK = 32, 32, 160, 1.1
#: Entries of the table that marks which vectors a batch of searches has seen.
SEEN_CELLS = 1 << 24
#: Distances between proposed neighbours that are held at once.
PAIR_CELLS = 1 << 23


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of a[i] to each b[i, j]."""
    gap = b - a[:, None, :]
    return np.einsum("ijk,ijk->ij", gap, gap)


class Graph:
    """A directed graph over the rows of `vectors`, on which searches start from the row nearest to the mean.

    Built the same way from the same rows, so that a repeated task gives the same answers.
    """

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, slack: float = SLACK):
        self.vectors, self.degree, self.slack = vectors, degree, slack
        n, random = len(vectors), np.random.default_rng(0)
        self.entry = int(_squares(vectors.mean(axis=0, keepdims=True), vectors[None]).argmin())
        # -1 stands for no edge. A random graph to begin with lets the first searches get anywhere.
        edges = random.integers(0, n, (n, degree)) if n > degree + 1 else np.tile(np.arange(n), (n, 1))
        self.edges = edges.astype(np.int32)
        batch = max(1, min(1024, SEEN_CELLS // n, n // 8))
        order = random.permutation(n)
        batch = min(batch, PAIR_CELLS // (beam + degree) ** 2)
        for start in range(0, n, batch):
            rows = order[start : start + batch]
            met, _ = self.search(vectors[rows], beam)
            self._link(rows, np.hstack([met, self.edges[rows]]))
            self._link_back(rows)

    def _link(self, rows: np.ndarray, proposed: np.ndarray) -> None:
        """Replace the edges of `rows` by the diverse ones among those proposed."""
        proposed = np.sort(np.where(proposed == rows[:, None], -1, proposed), axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        far = _squares(self.vectors[rows], self.vectors[proposed])
        far[proposed < 0] = np.inf
        by_distance = np.argsort(far, axis=1, kind="stable")
        far, proposed = np.take_along_axis(far, by_distance, 1), np.take_along_axis(proposed, by_distance, 1)
        width = int(np.isfinite(far).sum(axis=1).max(initial=0))
        far, proposed = far[:, :width], proposed[:, :width]
        points = self.vectors[proposed]
        squares = np.einsum("ijk,ijk->ij", points, points)
        between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        found, each = np.full((len(rows), self.edges.shape[1]), -1), np.arange(len(rows))
        for at in range(found.shape[1]):
            best = far.argmin(axis=1) if width else 0
            left = np.isfinite(far[each, best]) if width else np.zeros(len(rows), bool)
            if not left.any():
                break
            found[left, at] = proposed[each, best][left]
            far[self.slack * between[each, best] <= far] = np.inf
            far[each, best] = np.inf
        self.edges[rows] = found

    def _link_back(self, rows: np.ndarray) -> None:
        """Give each new neighbour of `rows` an edge back; where it has no room, prune its edges."""
        ends = self.edges[rows].ravel()
        starts = np.repeat(rows, self.edges.shape[1])[ends >= 0]
        ends = ends[ends >= 0]
        by_end = np.argsort(ends, kind="stable")
        starts, ends = starts[by_end], ends[by_end]
        targets, first, counts = np.unique(ends, return_index=True, return_counts=True)
        # Rows with many new edges come first, so that each part is as wide as its rows need.
        by_count, start = np.argsort(-counts, kind="stable"), 0
        while start < len(targets):
            width = int(counts[by_count[start]])
            part = by_count[start : start + max(1, PAIR_CELLS // (width + self.degree) ** 2)]
            added = first[part, None] + np.arange(width)
            added = np.where(np.arange(width) < counts[part, None], starts[np.minimum(added, len(starts) - 1)], -1)
            self._link(targets[part], np.hstack([self.edges[targets[part]], added]))
            start += len(part)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and squared distances of the best vectors that a walk with `beam` places meets, nearest first.

        -1 fills places left over. All queries take their steps together.
        """
        n, count = len(self.vectors), len(queries)
        rows, far = np.full((count, beam), -1), np.full((count, beam), np.inf, self.vectors.dtype)
        rows[:, 0] = self.entry
        far[:, 0] = _squares(queries, self.vectors[[[self.entry]] * count])[:, 0]
        done, seen = np.zeros((count, beam), bool), np.zeros((count, n), bool)
        seen[:, self.entry] = True
        active = np.arange(count)
        while len(active):
            waiting = np.where(done[active], np.inf, far[active])
            at = waiting.argmin(axis=1)
            going = np.isfinite(waiting[np.arange(len(active)), at])
            active, at = active[going], at[going]
            if not len(active):
                break
            done[active, at] = True
            near = self.edges[rows[active, at]]
            new = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(new, near, self.entry)] = True
            gap = np.where(new, _squares(queries[active], self.vectors[near]), np.inf)
            all_far = np.hstack([far[active], gap])
            keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            far[active] = np.take_along_axis(all_far, keep, 1)
            rows[active] = np.take_along_axis(np.hstack([rows[active], np.where(new, near, -1)]), keep, 1)
            done[active] = np.take_along_axis(np.hstack([done[active], np.zeros_like(new)]), keep, 1)
        by_distance = np.argsort(far, axis=1, kind="stable")
        far = np.take_along_axis(far, by_distance, 1)
        return np.where(np.isfinite(far), np.take_along_axis(rows, by_distance, 1), -1), far


class _Shard:
    """The vectors of one shard, their ids, and the graph over them."""

    def __init__(self, vectors: np.ndarray, ids: list[list]):
        self.vectors, self.ids, self.scale = vectors, ids, np.abs(vectors).max()
        self.graph = Graph(self._scaled(vectors))

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        # Half the memory; a length of 1e15 is as good as endless, and its square still fits.
        return np.clip(vectors / self.scale, -1e15, 1e15).astype(np.float32)

    def answers(self, queries: np.ndarray, count: int, beam: int) -> Iterator[list[tuple[float, list]]]:
        """Per query: the distances and ids of `count` vectors, nearest first."""
        found, _ = self.graph.search(self._scaled(queries), beam)
        exact = np.sqrt(_squares(queries, self.vectors[found]))
        for rows, far in zip(found.tolist(), exact.tolist(), strict=True):
            yield sorted((d, self.ids[row]) for row, d in zip(rows, far, strict=True) if row >= 0)[:count]


def _searcher(count: int, beam: int):
    """Answers from one shard, whose vectors come before the queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids, shard = [], [], None
        for batch in batches:
            stored = batch.num_rows - batch.column("ids").null_count
            if stored:
                parts.append(matrix(batch.column("vector").slice(0, stored)))
                ids += batch.column("ids").slice(0, stored).to_pylist()
            asked = batch.slice(stored)
            if not asked.num_rows or not ids:
                continue
            if shard is None:
                shard = _Shard(np.concatenate(parts), ids)
            step = max(1, min(512, SEEN_CELLS // len(ids)))
            for start in range(0, asked.num_rows, step):
                some = asked.slice(start, step)
                best = list(shard.answers(matrix(some.column("vector")), count, beam))
                sizes = np.array([len(found) for found in best])
                columns = [
                    some.column("query_id").take(pa.array(np.repeat(np.arange(len(best)), sizes))),
                    pa.array([d for found in best for d, _ in found], pa.float64()),
                    pa.array([same for found in best for _, same in found], batch.column("ids").type),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "score", "ids"])

    return search


def nearest(
    table: DataFrame, asked: Column, neighbours: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the nearest rows found for each row that fits `asked`.

    The score is the Euclidean distance in double precision; ties go to the smaller id. A row is no
    neighbour of its own id. Rows with a null id take no part, nor do vectors that are null, zero, of
    another length than most, or that hold null or non-finite entries. Rows that repeat an id are one
    query and one neighbour, at the least distance. Where there are fewer rows than `neighbours`, all
    of them come back. `asked` may use any column of `table`; the result has no other columns.
    """
    spark = table.sparkSession
    marked = table.select(F.col(id_column), F.col(vector_column), asked.alias("_asked"))
    usable = finite_vectors(marked, id_column, vector_column, "_asked").where("id is not null and exists(vector, x -> x != 0)")
    # Copies of a vector are one point of the graph. Of their ids, only the first can be among the nearest.
    key = F.xxhash64("vector").alias("key")
    alike = Window.partitionBy("key", "vector").orderBy("id")
    first = usable.select("id", "vector", key).withColumn("at", F.dense_rank().over(alike)).where(F.col("at") <= neighbours + 1)
    path = scratch_path(spark, "distinct-vectors")
    first.groupBy("key", "vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).write.parquet(path)
    points = spark.read.parquet(path)
    length, count = usual_length(points, "vector")
    shards = max(-(-count // MOST_ROWS), min(-(-count // LEAST_ROWS), spark.sparkContext.defaultParallelism), 1)

    ids = points.schema["ids"].dataType
    kind = ids.elementType.simpleString()
    stored = points.select(
        F.pmod("key", F.lit(shards)).cast("int").alias("shard"), "key", F.lit(None).cast(kind).alias("query_id"), "ids", "vector"
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    queries = usable.where("_asked").select(every, F.lit(None).cast("long").alias("key"), F.col("id").alias("query_id"), F.lit(None).cast(ids).alias("ids"), "vector")
    rows = stored.unionByName(queries).where(F.size("vector") == length)
    # One shard a partition, in an order that a repeated task meets again.
    dealt = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.col("ids").isNull(), "key", "vector", "query_id")
    found = dealt.select("query_id", "ids", "vector").mapInArrow(
        _searcher(neighbours + 1, SEARCH_BEAM), f"query_id {kind}, score double, ids {ids.simpleString()}"
    )
    pairs = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
