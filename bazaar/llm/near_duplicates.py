"""Grouping documents whose multisets of five-word shingles overlap by 80 % or more.

Signatures come from BagMinHash: every shingle runs one Poisson process per weight interval
[0, 1), [1, 2), [2, 4), [4, 8) ... up to its count. Points fall on random signature entries, and
an entry keeps the earliest, so two texts agree in an entry with the probability of their
weighted Jaccard similarity. Processes stop once they are later than every entry.

Texts that agree in a band of entries become candidates, and real overlap is checked on the texts.
Within a bucket of candidates members are first compared with a few leaders instead of each other,
which joins most copies. Where a bucket still holds several groups, what lies outside its largest is
compared with all members, block by block: a product of two blocks' shingle matrices gives every
overlap, and a task returns one row per group that it joined to another, however many pairs of texts
are near. Exact copies are folded together beforehand.

A text of fewer than five words is one shingle; texts without words match equal texts only. Null
texts count as empty. A row with a null key gets the class of its equals, or none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components, draw
from bazaar.llm.texts import WordNumbers, blocks, map_texts, mix, word_hash
from bazaar.session import stored_copy

WORDS = 5
BANDS, ROWS = 25, 5
ENTRIES = BANDS * ROWS
LEADERS = 3
BLOCK = 512
COLUMNS = 4096
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str], numbers: WordNumbers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner text, hash and count of every distinct shingle, ordered by owner and hash."""
    words = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    each = mix(numbers.of([w for ws in words for w in ws]).astype(np.uint64))
    ends = np.cumsum(sizes)
    found = np.zeros(len(each), np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(each)) - np.repeat(ends - sizes, sizes)
    for shift in range(WORDS):
        has = place + shift < sizes[owner]
        found[has] = found[has] * STEP + each[np.flatnonzero(has) + shift]
    starts = (place + WORDS <= sizes[owner]) | (place == 0)
    owner, found = owner[starts], mix(found[starts])
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[:len(found)])
    return owner[new], found[new], np.diff(np.append(new, len(found)))


def signatures(count: int, owner: np.ndarray, element: np.ndarray, weight: np.ndarray, size: int = ENTRIES) -> np.ndarray:
    """BagMinHash signatures of ``size`` entries (earliest times) of ``count`` texts."""
    entries = np.full(count * size, np.inf)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1  # intervals that reach below the weight
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    owner, seed, weight = (np.repeat(x, levels) for x in (owner, element, weight))
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    length = np.maximum(low, 1)
    state = mix(seed + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(owner))
    while len(owner):
        state = state + STEP
        bits = mix(state)
        time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / length
        other = mix(bits)
        inside = low + (other >> np.uint64(34)).astype(np.int64) % length < weight
        entry = owner * size + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(entries, entry[inside], time[inside])
        going = time < entries.reshape(count, size).max(axis=1)[owner]
        owner, state, weight, low, length, time = (x[going] for x in (owner, state, weight, low, length, time))
    return entries.reshape(count, size)


def bands(entries: np.ndarray) -> np.ndarray:
    """One bucket number per band of entries."""
    bits = entries.view(np.uint64).reshape(len(entries), BANDS, ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2]).copy()
    for row in range(ROWS):
        total = mix(total * STEP + bits[:, :, row])
    return total.view(np.int64)


def signed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key``, a digest of the whole text and its buckets (none without words)."""
    def prepare():
        numbers = WordNumbers(word_hash)

        def make(texts: list[str]):
            owner, element, weight = shingles(texts, numbers)
            filled = np.bincount(owner, minlength=len(texts)) > 0
            found = iter(bands(signatures(int(filled.sum()), (np.cumsum(filled) - 1)[owner], element, weight)))
            return [hashlib.md5(t.encode("utf-8", "replace")).digest() for t in texts], [next(found) if has else [] for has in filled]
        return make

    return map_texts(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")), "text",
                     [("digest", "binary"), ("buckets", "array<bigint>")], prepare, keep=["key"])


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets given as sorted hashes and counts."""
    common, at, other = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][at], right[1][other]).sum()
    return float(shared / (left[1].sum() + right[1].sum() - shared))


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts (key, text) are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers(word_hash)
        for block in blocks(batches, "text_a"):
            names = {t: i for i, t in enumerate(dict.fromkeys(block.column("text_a").to_pylist() + block.column("text_b").to_pylist()))}
            owner, element, weight = shingles(list(names), numbers)
            cuts = np.searchsorted(owner, np.arange(1, len(names)))
            bags = list(zip(np.split(element, cuts), np.split(weight, cuts)))
            near = [similarity(bags[names[a]], bags[names[b]]) >= least
                    for a, b in zip(block.column("text_a").to_pylist(), block.column("text_b").to_pylist())]
            yield pa.RecordBatch.from_arrays([block.column(c) for c in ("a", "b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    return (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b").mapInArrow(run, "a bigint, b bigint"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``key`` and ``bag``: a number for each shingle of a text, and another for each time it is repeated."""
    def prepare():
        numbers = WordNumbers(word_hash)

        def make(own: list[str]):
            owner, element, weight = shingles(own, numbers)
            turn = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            found = mix(np.repeat(element, weight) + turn.astype(np.uint64) * STEP)
            cuts = np.searchsorted(np.repeat(owner, weight), np.arange(1, len(own)))
            return [[x.tobytes() for x in np.split(found, cuts)]]
        return make
    return map_texts(texts, "text", [("bag", "binary")], prepare, keep=["key"])


def overlaps(bags: list[np.ndarray]) -> np.ndarray:
    """How many numbers each two different bags share."""
    owner = np.repeat(np.arange(len(bags)), list(map(len, bags)))
    _, column, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    found = np.zeros((len(bags), len(bags)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(bags), COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        found += has @ has.T
    return found.astype(np.float64)


def joined_groups(component: np.ndarray, bags: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join the components which near texts connect: one pair for each that gets joined to a smaller."""
    names, group = np.unique(component, return_inverse=True)
    if len(names) == 1:
        return names[:0], names[:0]
    sizes, common = np.array(list(map(len, bags))), overlaps(bags)
    left, right = np.nonzero(common / (sizes[:, None] + sizes - common) >= least)
    left, right = group[left], group[right]
    label = np.arange(len(names))
    while True:
        lower = label.copy()
        np.minimum.at(lower, left, label[right])
        lower = lower[lower]
        if (lower == label).all():
            return names[label < np.arange(len(names))], names[label[label < np.arange(len(names))]]
        label = lower


def compared_in_blocks(split: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that join all components of ``split`` (bucket, key, component) that near texts of one bucket connect.

    Members outside a bucket's largest component are compared with all, those within it only with the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in batches:
            for bucket, low, high, component, bag in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if (bucket, low, high) != held:
                    yield joined(rows)
                    held, rows = (bucket, low, high), []
                rows.append((component, np.frombuffer(bag, np.uint64)))
        yield joined(rows)

    def joined(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        found = joined_groups(np.array([c for c, _ in rows], np.int64), [b for _, b in rows], least) if rows else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["a", "b"])

    sizes = split.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
    inside, blocks_ = F.col("component") == F.col("largest.component"), lambda n: F.ceil(n / BLOCK).cast("int")
    outer, inner = blocks_(F.col("n") - F.col("largest.n")), blocks_(F.col("largest.n"))
    own = F.when(inside, outer + F.pmod(F.xxhash64("key"), inner)).otherwise(F.pmod(F.xxhash64("key"), outer)).cast("int")
    dealt = (split.join(sizes, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, outer).otherwise(outer + inner) - 1)))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "key", "component"))
    bags = shingle_sets(texts.join(split.select("key").distinct(), "key", "left_semi"))
    return (dealt.join(bags, "key").select("bucket", "low", "high", "component", "bag").repartition("bucket", "low", "high")
            .sortWithinPartitions("bucket", "low", "high").mapInArrow(run, "a bigint, b bigint").distinct())


def duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """One row per document: its key, ``copy_of`` (smallest key with the same text) and ``class_id``
    (smallest key that links of at least ``least`` similarity reach)."""
    every = stored_copy(signed(docs, text, key), "signed")
    distinct = (every.groupBy("digest").agg(F.min(F.when(F.col("key").isNotNull(), F.struct("key", "buckets"))).alias("x"))
                .select("digest", "x.key", "x.buckets"))
    members = distinct.where("key is not null").select("key", F.posexplode("buckets").alias("band", "bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored_copy(members.join(crowded, "bucket"), "buckets")
    texts = stored_copy(docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
                        .join(members.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]), "candidates")

    # Leaders are the members drawn lowest, so that buckets with the same members share them.
    leads = draw("key") * F.col("n") < LEADERS
    pairs = members.join(members.where(leads).select("bucket", F.col("key").alias("leader")), "bucket").where("key <> leader")
    links = stored_copy(verified(pairs.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct(), texts, least), "links")
    labels = connected_components(links)
    split = members.where(F.col("n") > LEADERS).join(labels, F.col("key") == F.col("node"), "left").select("bucket", "key", F.coalesce("component", "key").alias("component"))
    several = split.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("bucket")
    split = stored_copy(split.join(several, "bucket"), "split")
    labels = connected_components(stored_copy(links.union(compared_in_blocks(split, texts, least)), "links"))
    copies = distinct.select("digest", F.col("key").alias("copy_of"))
    return (every.select("key", "digest").join(copies, "digest").join(labels, F.col("copy_of") == F.col("node"), "left")
            .select(F.col("key").alias(key), "copy_of", F.coalesce("component", "copy_of").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest key. Rows with a null key stay."""
    others = duplicate_classes(docs, text, key, least).where(F.col(key) != F.col("class_id")).select(F.col(key).alias("__other")).distinct()
    return docs.join(others, F.col(key) == F.col("__other"), "left_anti")
