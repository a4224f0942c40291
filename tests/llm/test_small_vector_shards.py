"""Graph search over very few vectors finds all of them."""

from __future__ import annotations

import numpy as np

from bazaar.llm.vector_graph import build_index, search_index, usable


def test_few_vectors_are_all_found_in_order(spark):
    for count in (1, 2, 15, 60):
        vectors = np.random.default_rng(count).normal(size=(count, 6)).astype(np.float32)
        rows = usable(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>"))
        got = search_index(build_index(rows), rows).collect()
        scores = vectors.astype(np.float64) @ vectors.astype(np.float64).T
        want = {(q, rank, v) for q in range(count)
                for rank, v in enumerate([v for v in np.argsort(-scores[q], kind="stable") if v != q][:20], 1)}
        assert {(r.query_id, r.rank, r.vec_id) for r in got} == want
