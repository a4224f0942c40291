"""Approximate search for the largest inner products with robustly pruned neighbour graphs.

Distinct vectors are dealt into shards of bounded size. In each shard a directed graph is grown:
a greedy search proposes neighbours for new vectors, and pruning drops a neighbour when a kept one
is much closer to it, which leaves diverse edges. A query runs a beam search in every shard, the
vectors found are scored exactly in double precision, and the shards' best are merged.

Vectors get one more component that makes all of them equally long, so that the nearest by distance
is the one with the largest inner product. Vectors take no part if they are null, zero, hold a null
or non-finite component, or differ from the usual length. Of equal vectors each shard keeps the
smallest ids only, one more than a query returns, which ties can never exceed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import stored_copy

SHARD = 8192
DEGREE = 32
BEAM = 96
SPREAD = 1.2
GRAPH = "shard int, vectors binary, graph binary, entry int, ids binary, ends binary"
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows that take part."""
    rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(
        "id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


@dataclass
class Graph:
    """Vectors (with the added component), their out-neighbours (-1: none), and where searches begin."""

    vectors: np.ndarray
    graph: np.ndarray
    entry: int

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors met per query and their squared distances, nearest first (-1, inf: none)."""
        many, rows = len(queries), np.arange(len(queries))[:, None]
        norms = (self.vectors ** 2).sum(axis=1)
        distance = lambda at: norms[at] - 2 * np.matmul(self.vectors[at], queries[:, :, None])[:, :, 0]
        seen = np.zeros((many, len(self.vectors) + 1), bool)  # the last column stands for no vector
        seen[:, [self.entry, -1]] = True
        near, far = np.full((many, beam), -1), np.full((many, beam), np.inf, np.float32)
        near[:, :1] = self.entry
        far[:, :1] = distance(near[:, :1])
        open_ = np.zeros((many, beam), bool)
        open_[:, 0] = True
        while open_.any():
            turn = np.argsort(~open_, axis=1, kind="stable")[:, :4]  # the nearest that are not yet expanded
            nodes = np.where(open_[rows, turn], near[rows, turn], -1)
            open_[rows, turn] = False
            new = np.where(nodes[:, :, None] >= 0, self.graph[nodes], -1).reshape(many, -1)
            new = np.sort(np.where(seen[rows, new], -1, new), axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[rows, new] = True
            width = max(1, int((new >= 0).sum(axis=1).max()))
            new = -np.sort(-new, axis=1)[:, :width]
            added = np.where(new >= 0, distance(new), np.inf)
            ids, all_far = np.hstack([near, new]), np.hstack([far, added])
            waits = np.hstack([open_, new >= 0])
            best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            near, far, open_ = ids[rows, best], all_far[rows, best], waits[rows, best]
        return near, far + (queries ** 2).sum(axis=1)[:, None]

    def prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Choose the nodes' neighbours among the candidates (-1: none), nearest first and spread out."""
        for start in range(0, len(nodes), 256):
            own, near = nodes[start:start + 256], np.sort(candidates[start:start + 256], axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[near == own[:, None]] = -1
            points = self.vectors[near]
            far = np.where(near >= 0, ((points - self.vectors[own][:, None]) ** 2).sum(axis=2), np.inf)
            order = np.argsort(far, axis=1)[:, :3 * DEGREE]
            near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
            points = np.take_along_axis(points, order[:, :, None], 1)
            norms = (points ** 2).sum(axis=2)
            between = norms[:, :, None] + norms[:, None] - 2 * np.matmul(points, points.transpose(0, 2, 1))
            rows, left = np.arange(len(own)), np.isfinite(far)
            chosen = np.full((len(own), DEGREE), -1)
            for place in range(DEGREE):
                if not left.any():
                    break
                first = left.argmax(axis=1)
                has = left[rows, first]
                chosen[has, place] = near[rows, first][has]
                left &= SPREAD ** 2 * between[rows, first] > far
                left[rows, first] = False
            self.graph[own] = chosen

    @classmethod
    def grow(cls, vectors: np.ndarray) -> Graph:
        """Insert the vectors in random order, in batches up to as large as what is there."""
        order = np.random.default_rng(5).permutation(len(vectors))
        self = cls(vectors, np.full((len(vectors), DEGREE), -1), int(order[0]) if len(order) else 0)
        done = 1
        while done < len(vectors):
            new = order[done:done + min(done, 512)]
            near, _ = self.search(vectors[new], BEAM)
            self.prune(new, near)
            source, target = np.repeat(new, DEGREE), self.graph[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            turn = np.argsort(target, kind="stable")
            source, target = source[turn], target[turn]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(nodes), DEGREE + int(count.max())), -1)
            back[:, :DEGREE] = self.graph[nodes]
            back[np.repeat(np.arange(len(nodes)), count), DEGREE + np.arange(len(target)) - np.repeat(first, count)] = source
            filled = (back >= 0).sum(axis=1)
            roomy = filled <= DEGREE
            self.graph[nodes[roomy]] = -np.sort(-back[roomy], axis=1)[:, :DEGREE]
            self.prune(nodes[~roomy], back[~roomy])
            done += len(new)
        return self


def lengthened(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length: the added component makes up for what each lacks."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))[:, None]]).astype(np.float32)


def build_index(rows: DataFrame, nearest: int = 20) -> DataFrame:
    """One stored row per shard of the vectors in ``rows`` (id, vector)."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stored_copy(rows.withColumn("place", place).where(F.col("place") <= nearest + 1)
                           .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, -(-distinct.count() // SHARD))

    def build(own: pd.DataFrame) -> pd.DataFrame:
        vectors = np.vstack(own["vector"].to_numpy()).astype(np.float32)
        graph = Graph.grow(lengthened(vectors))
        ids = own["ids"].to_list()
        return pd.DataFrame({"shard": own["shard"].iloc[:1], "vectors": [vectors.tobytes()], "graph": [graph.graph.astype(np.int32).tobytes()],
                             "entry": [graph.entry], "ids": [np.concatenate(ids).astype(np.int64).tobytes()],
                             "ends": [np.cumsum([len(x) for x in ids]).astype(np.int64).tobytes()]})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
    return stored_copy(dealt.groupBy("shard").applyInPandas(build, GRAPH), "graphs")


def search_index(index: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """Each query's (id, vector) best vectors other than itself: query_id, rank from 1, vec_id, score.

    Queries travel in packed blocks, one copy per shard.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()], pa.binary()),
                    pa.array([np.vstack(part.column(1).to_numpy(zero_copy_only=False)).astype(np.float32).tobytes()], pa.binary())],
                    names=["query_ids", "query_vectors"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                yield best(row)

    def best(row: dict) -> pa.RecordBatch:
        ids, ends, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "ends", "query_ids"))
        vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(ends), -1)
        queries = np.frombuffer(row["query_vectors"], np.float32).reshape(len(query_ids), -1)
        graph = Graph(lengthened(vectors), np.frombuffer(row["graph"], np.int32).reshape(len(vectors), -1), row["entry"])
        near, _ = graph.search(np.hstack([queries, np.zeros((len(queries), 1), np.float32)]), BEAM)
        out: list[list[np.ndarray]] = [[], [], []]
        starts = np.append(0, ends[:-1])
        for query, vector, found in zip(query_ids, queries.astype(np.float64), near):
            found = found[found >= 0]
            score = (vectors[found].astype(np.float64) * vector).sum(axis=1)
            top = np.argsort(-score, kind="stable")
            top = top[score[top] >= score[top[min(nearest, len(top) - 1)]]]
            size = (ends - starts)[found[top]]
            own = np.concatenate([ids[starts[f]:ends[f]] for f in found[top]])
            score = np.repeat(score[top], size)
            other = own != query
            own, score = own[other], score[other]
            order = np.lexsort((own, -score))[:nearest]
            for values, new in zip(out, (np.full(len(order), query), own[order], score[order])):
                values.append(new)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["query_id", "vec_id", "score"])

    shards = index.agg(F.collect_set("shard")).first()[0]  # one number per shard
    if not shards:
        return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    packed = queries.select("id", "vector").mapInArrow(pack, "query_ids binary, query_vectors binary")
    found = packed.withColumn("shard", F.explode(F.array(*map(F.lit, sorted(shards))))).join(index, "shard").mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
