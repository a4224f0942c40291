"""Operators that compare rows, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.byte_pairs import read_ranks
from bazaar.llm.components import connected_components, draw, thinned
from bazaar.llm.language_model import score_texts
from bazaar.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from bazaar.llm.repeated_lines import drop_repeated_lines
from bazaar.llm.sharding import assign, place, read_map, rebalance, slot_loads, store_map, with_slots
from bazaar.llm.texts import fold
from bazaar.llm.vector_graph import Graph, build_index, lengthened, search_index, usable
from bazaar.llm.warc import digest, read_records, write_archives
from bazaar.session import fresh_location


def corpus() -> list[tuple[int | None, str | None]]:
    random = np.random.default_rng(2)
    fresh = lambda n: [f"w{x}" for x in random.integers(0, 10**6, n)]
    rows: list[tuple[int | None, str | None]] = []
    for group in range(12):
        base = fresh(120)
        for copy in range(1 + group):
            own = list(base)
            for at in random.integers(0, 120, copy % 4):
                own[at] = f"new{group}-{copy}-{at}"
            rows.append((len(rows), " ".join(own)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", " ", "one", "one", "two words", "x" * 50_000])]
    return [*rows, (None, "one")]


def bag(text: str | None) -> Counter:
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicate_classes_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, key string, class_id int").repartition(3)
    keyed = [(i, t) for i, t in rows if i is not None]
    label = {i: i for i, _ in keyed}
    for i, a in keyed:
        for j, b in keyed:
            x, y = bag(a), bag(b)
            if i < j and ((a or "") == (b or "") or x and y and (x & y).total() >= 0.8 * (x | y).total()):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    assert got.pop(None) == label[next(i for i, t in keyed if t == "one")]
    assert got == label
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*label.values(), None}
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 70), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 50, 50: 50, 70: 50}


def test_thinned_edges_keep_the_components(spark):
    hubs = [r.id for r in spark.range(303).orderBy(draw("id")).limit(3).collect()]
    edges = [(i, hub) for i in range(303) for hub in hubs]
    fewer = [(r.a, r.b) for r in thinned(spark.createDataFrame(edges, "a bigint, b bigint")).collect()]
    assert len(fewer) < 310
    reached = {hubs[0]}
    for _ in range(4):
        reached |= {x for edge in fewer if reached & set(edge) for x in edge}
    assert reached == set(range(303))


def test_repeated_lines(spark):
    long = ["alpha beta gamma delta one", "second line with five words", "a third line of many words"]
    texts = {0: "\n".join([long[0], "", "short", long[1]]), 1: "\n".join(["own words that nobody else has", long[1], "  ", long[0]]),
             2: "\n".join([long[0], "short", long[1], "tail"]), 3: long[2] + "\n" + long[2], 4: None, 5: "", 6: "short\nshort"}
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, long[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, first int").repartition(2)
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {
        0: texts[0], 1: "own words that nobody else has", 2: "tail", 3: long[2], 4: None, 5: "", 6: "short\nshort", None: long[0]}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_first_copy_of_every_long_line_stays(spark):
    random = np.random.default_rng(4)
    lines = [" ".join(f"v{x}" for x in random.integers(0, 999, n)) for n in (5, 8, 30, 6, 12) for _ in range(8)]
    texts = [[lines[i] for i in random.integers(0, len(lines), 9)] for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    seen, want = set(), {}
    for i, own in enumerate(texts):
        want[i] = [line for line in own if not (line in seen or seen.add(line))]
    assert {r.doc_id: r.text.split("\n") if r.text else [] for r in drop_repeated_lines(docs).collect()} == want


def test_language_model(spark):
    random = np.random.default_rng(6)
    words = [f"{a}{b}" for a in ("ba", "te", "Lo", "mi") for b in ("ra", "den", "ka")]
    texts = [" ".join(random.choice(words, random.integers(0, 60))) for _ in range(80)] + [None, "", "unseen thing", "é É A a"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "ba", 0.5)], "doc_id bigint, text string, score double").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, fold("doc_id", 7) == 2, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).collect()}
    low = [[*(t or "").encode().lower().split(), "END"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(low, held) if not out for w in own)
    total = counts.total()
    for i, own in enumerate(low):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    assert got[None].held_out and len(got) == len(texts) + 1
    assert score_texts(docs.limit(0), fold("doc_id", 7) == 2, {bytes([i]): i for i in range(256)}).count() == 0


def test_attention_model_learns_from_whole_texts(spark):
    random = np.random.default_rng(12)
    words = [f"{a}{b}" for a in ("ba", "te", "Lo", "mi", "su") for b in ("ra", "den", "ka", "vo")]
    steps = random.choice([1, 7], (60, 3000)).cumsum(axis=1) % len(words)  # two words can follow each word
    docs = spark.createDataFrame([(i, " ".join(words[at] for at in own)) for i, own in enumerate(steps)], "doc_id bigint, text string").repartition(3)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    held = score_texts(docs, fold("doc_id", 7) == 2, ranks).where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert held.score > 0.5 * held.base  # the order of words is learnt, which word counts don't know


def test_archives_round_trip(spark):
    pages = [(5, "http://a.example/x y", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b.example", None), (2, "u", ""), (7, "v", "a\r\n\r\nWARC/1.1\r\n" * 4000), (None, "w", "<p>é</p>")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, archive string").repartition(2)
    folder = fresh_location(spark, "archives")
    index = write_archives(df, folder)
    got = {r.page_id: r for r in read_records(index, folder).collect()}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        first = min(p for p, _, h in pages if p is not None and (h or "") == (html or ""))
        again = page_id is not None and first != page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))
        assert r.payload == (None if again else bytearray(payload))
    assert [r.page_id for r in read_records(index.where("page_id = 7"), folder).collect()] == [7]
    empty = fresh_location(spark, "archives")
    assert read_records(write_archives(df.limit(0), empty), empty).count() == 0


def test_vector_search(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(900, 12)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [0.0] * 12, "x"), (1002, [math.nan] * 12, "x"), (1003, [None] * 12, "x"), (1004, [1.0], "x"), (None, [1.0] * 12, "x")]
    table = usable(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score string"))
    assert table.count() == 900
    found = defaultdict(list)
    for r in search_index(build_index(table, 10), table.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    hits = 0
    for query, own in found.items():
        order = [i for i in np.lexsort((np.arange(900), -exact[query])) if i != query][:10]
        hits += len({i for i, _ in own} & set(order))
        assert len(own) == 10 and np.allclose([s for _, s in own], [exact[query][i] for i, _ in own])
    assert len(found) == 45 and hits >= 0.9 * 450
    assert [i for i, _ in found[120]] == [i for i in range(100, 160) if i != 120][:10]
    few = table.where("id < 4")
    assert search_index(build_index(few), few.where("id = 0")).count() == 3
    none = table.limit(0)
    assert search_index(build_index(none), none).count() == 0


def test_graph_of_clusters_stays_connected():
    random = np.random.default_rng(9)
    vectors = (random.normal(size=(20, 16)).repeat(60, axis=0) * 3 + random.normal(size=(1200, 16)) * 0.2).astype(np.float32)
    graph = Graph.grow(lengthened(vectors))
    near, _ = graph.search(np.hstack([vectors, np.zeros((1200, 1), np.float32)]), 64)
    best = np.argsort(-(vectors @ vectors.T), axis=1)[:, :10]
    assert np.mean([np.isin(b, n).mean() for b, n in zip(best, near)]) > 0.9


def test_shards(spark):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(3000)] + [(None, None), (7, "again")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id bigint, text string, shard string")
    records, folder = with_slots(docs, slots=512), fresh_location(spark, "slots")
    loads = slot_loads(records)
    first = assign(loads, 8)
    version = store_map(spark, first, loads, folder)
    placed = place(records, read_map(spark, folder, version)).toPandas()
    assert len(placed) == len(rows)
    sums = placed.groupby("shard")["size"].sum()
    assert sums.sum() == sum(len(t or "") + 16 for _, t in rows) and sums.max() < 1.02 * sums.min()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    grown = rebalance(first, loads, 9, tolerance=0.1)
    assert {grown[s] for s in grown if grown[s] != first[s]} == {8}
    assert store_map(spark, grown, loads, folder) == version + 1
    total = lambda chosen, shard: sum(loads[s][0] for s in chosen if chosen[s] == shard)
    assert min(total(grown, s) for s in range(9)) > 0.85 * max(total(grown, s) for s in range(9))
    assert with_slots(docs.limit(0)).count() == 0 and assign({}, 4) == {}
