"""Exact search for the largest inner products by reading sorted lists, without random access.

Vectors are dealt into blocks. A block keeps one list per component, sorted by it. A query reads the
lists in steps, each from the end where its products are largest. What was read of a vector, with the
last product read of every other list, bounds its score from above. The k vectors with the highest
bounds so far are scored, and the lowest of these scores bounds the k-th best from below. Vectors whose
upper bound is under it can't qualify any more. When at least half are out, reading stops, the rest are
scored in full, and the best of all blocks are merged. In dense vectors without preferred directions
that takes about half of every list.

Components are whole numbers and scores are exact. Ties go to the smaller id, and equal vectors are
candidates each on its own. Vectors take no part if they are null, hold a null or non-finite component
or differ from the usual length. An empty table gives an empty result. Scores that may exceed 53
bits stop the job with an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import stored_copy

BLOCK = 8192
QUERIES = 512


def whole_vectors(table: DataFrame, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, whose components are floor(scale * x), of the rows that take part."""
    rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        "id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale)))


class SortedLists:
    """A block's vectors and, per component, the list of their places sorted by it, upwards and downwards."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors.T, axis=1, kind="stable")
        values = np.take_along_axis(vectors.T, order, axis=1).astype(np.float64)
        self.places = np.stack([order, order[:, ::-1]]).astype(np.int32)
        self.values = np.stack([values, values[:, ::-1]])

    def candidates(self, query: np.ndarray, most: int) -> np.ndarray:
        """Places of all vectors that may be among the ``most`` best, ties included."""
        many, used = len(self.ids), np.flatnonzero(query)
        if many <= 4 * most or not len(used):
            return np.arange(many)
        lists = (query[used] > 0).astype(int), used
        floor, left = -np.inf, np.arange(many)
        for depth in (-(-many // 8), many // 4, many // 2, many):
            places = self.places[..., :depth][lists]
            products = self.values[..., :depth][lists] * query[used, None]
            last = products[:, -1:]
            upper = last.sum() + np.bincount(places.ravel(), (products - last).ravel(), many)
            leaders = np.argpartition(upper, many - most)[many - most:]
            floor = max(floor, (self.vectors[leaders] @ query).min())
            left = np.flatnonzero(upper >= floor)
            if len(left) <= many // 2:
                break
        return left

    def best(self, query_id: int, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` best vectors other than the query's own."""
        found = self.candidates(query, most + 1)
        found = found[self.ids[found] != query_id]
        scores = self.vectors[found] @ query
        order = np.lexsort((self.ids[found], -scores))[:most]
        return self.ids[found][order], scores[order]


def packed(rows: DataFrame, size: int, names: tuple[str, str]) -> DataFrame:
    """Rows of (id, vector) as binary blocks of up to ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                yield pa.RecordBatch.from_arrays([pa.array([part.column(0).to_numpy().tobytes()]),
                                                  pa.array([part.column(1).flatten().to_numpy().tobytes()])], names=names)
    return rows.select("id", "vector").mapInArrow(run, f"{names[0]} binary, {names[1]} binary")


def top_scores(rows: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """Each query's ``most`` highest scores among ``rows``, both of (id, vector): query_id, rank from 1, vec_id, score."""
    widest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if widest[0] and widest[1] and widest[0] * widest[1] ** 2 >= 2 ** 53:
        raise OverflowError("scores may exceed 53 bits")
    parts = max(1, -(-rows.count() // BLOCK))
    index = stored_copy(packed(rows.repartition(parts), BLOCK, ("ids", "vectors")).withColumn("block", F.spark_partition_id()), "vector-blocks")
    asked = packed(queries.coalesce(max(1, parts // 16)), QUERIES, ("query_ids", "queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lists = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: np.frombuffer(batch.column(name)[row].as_py(), np.int64) for name in ("ids", "vectors", "query_ids", "queries")}
                if known is None or not np.array_equal(known, own["ids"]):
                    known = own["ids"]
                    lists = SortedLists(known, own["vectors"].reshape(len(known), -1))
                found = [(np.full(len(ids), query_id), ids, scores)
                         for query_id, query in zip(own["query_ids"], own["queries"].reshape(len(own["query_ids"]), -1))
                         for ids, scores in [lists.best(query_id, query, most)]]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    # The stated queries meet every block of vectors; only each block's best leave the task.
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = asked.repartition(parts, "block").join(index.repartition(parts, "block"), "block")
    found = met.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
