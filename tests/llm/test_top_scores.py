"""Exact top scores against scoring every vector. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from bazaar.llm import top_scores as module
from bazaar.llm.top_scores import SortedLists, top_scores, whole_vectors

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def plain_top(rows, queries, most):
    found = set()
    for query_id, query in queries:
        scores = sorted((-int(np.dot(query, vector)), i) for i, vector in rows if i != query_id)[:most]
        found |= {(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return found


def test_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 150)
    draw = np.random.default_rng(3)
    vectors = [x.tolist() for x in draw.normal(size=(400, 6))] + [[1.0, 0.0, 0.0, 0.0, 0.0, 0.0]] * 200 + [[0.0] * 6] * 2
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors + odd)], SCHEMA).repartition(3)
    whole = whole_vectors(table)
    rows = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in enumerate(vectors)]
    assert {r.id: r.vector for r in whole.collect()} == {i: v.tolist() for i, v in rows}
    got = {tuple(r) for r in top_scores(whole, whole.where("id % 50 = 0 or id = 601")).collect()}
    assert got == plain_top(rows, [x for x in rows if x[0] % 50 == 0 or x[0] == 601], 10)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0], None) for i in range(3)], SCHEMA)
    rows = whole_vectors(table)
    assert sorted(map(tuple, top_scores(rows, rows.where("id = 0")).collect())) == [(0, 1, 1, 2 ** 20), (0, 2, 2, 2 ** 20)]
    assert top_scores(rows, rows.limit(0)).count() == 0 and top_scores(rows.limit(0), rows.limit(0)).count() == 0
    with pytest.raises(OverflowError):
        top_scores(rows.selectExpr("id", "transform(vector, x -> x * 100000) as vector"), rows)


def test_reading_stops_before_the_lists_end():
    """A few vectors that stand out are found without reading the lists to their ends."""
    vectors = np.random.default_rng(1).integers(-9, 9, (4000, 5))
    vectors[:20] += 100
    lists = SortedLists(np.arange(4000), vectors)
    lists.places[:, :, 2000:] = 4000  # no such place: reading it would fail
    assert set(lists.candidates(np.ones(5, int), 5)) <= set(range(20))
