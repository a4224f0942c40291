"""Text quality as a probability, from a logistic regression over hashed word n-grams.

A text's features are its words, pairs and triples of consecutive words, and the same n-grams of
word shapes (letter case, digits, punctuation, and whether a word repeats the one before), which
tell about words never seen in training. All are hashed into one weight vector.
A feature's value is its share of the text, so length does not sway the score. Weights are
learnt with follow-the-regularised-leader updates from every labelled row: each task learns from
its own rows, and the tasks' weights are averaged. Scoring is a sparse dot product per text inside
each task.

Texts without words have no features and get the model's bias. Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import WordNumbers, blocks, map_texts, mix, word_hash

BITS = 20
LONGEST = 3
STEP = np.uint64(0x9E3779B97F4A7C15)
REPEATED = 0x3A5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1e-4, 1e-3  # of the FTRL-proximal updates
HELD_ROWS, COPY_ROWS = 2_000, 6_000  # rows learnt from at a time, and rows for each copy of the weights at least
FIRST_PASSES, PASSES = 6, 2  # over the rows that a copy starts with, and over later ones
SLICE = 1 << 12
RUNS = re.compile(rb"([a-z\x80-\xff])[a-z\x80-\xff]+|([A-Z])[A-Z]+|([0-9])[0-9]+|(([^A-Za-z0-9\x80-\xff])\5+)")
CLASSES = bytes.maketrans(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" + bytes(range(128, 256)),
                          b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128)


def shape(word: bytes) -> bytes:
    """The word with letters and digits reduced to their class and runs of one class to one."""
    return RUNS.sub(lambda m: m[0][:1], word.translate(CLASSES))


def word_number(word: bytes) -> int:
    """32 bits of the word's hash above 30 bits of its shape's hash."""
    return (word_hash(word) & 0xFFFFFFFF) << 30 | word_hash(shape(word)) & 0x3FFFFFFF


def features(texts: list[str], numbers: WordNumbers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed feature of every n-gram occurrence, its text's position, and its value."""
    words = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    packed = numbers.of([w for ws in words for w in ws])
    owner = np.repeat(np.arange(len(texts)), sizes)
    shapes = packed & 0x3FFFFFFF
    shapes[1:][(packed[1:] == packed[:-1]) & (owner[1:] == owner[:-1])] = REPEATED
    index, owners = [], []
    for kind, own in enumerate((packed >> 30, shapes)):
        each = (own + (kind + 1 << 40)).astype(np.uint64)
        gram = each
        for length in range(1, LONGEST + 1):
            inside = owner[length - 1:] == owner[:len(owner) - length + 1]
            index.append((mix(gram[inside]) >> np.uint64(64 - BITS)).astype(np.int64))
            owners.append(owner[length - 1:][inside])
            gram = gram[:-1] * STEP + each[length:]
    owner = np.concatenate(owners)
    return np.concatenate(index), owner, 1.0 / sizes[owner]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str], numbers: WordNumbers) -> np.ndarray:
        index, owner, value = features(texts, numbers)
        total = np.bincount(owner, self.weights[index] * value, len(texts)) + self.bias
        return 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))


def follow_the_leader(z: np.ndarray, n: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """FTRL-proximal updates of the state ``z``, ``n``, one labelled row of (features, values, label) at a time."""
    order = np.random.default_rng(7)
    for _ in range(PASSES if n.any() else FIRST_PASSES):
        for k in order.permutation(len(rows)):
            index, value, label = rows[k]
            own, root = n[index], np.sqrt(n[index])
            w = leader(z[index], root)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            own += gradient ** 2
            z[index] += gradient - (np.sqrt(own) - root) / ALPHA * w
            n[index] = own


def leader(z: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The weights that belong to ``z`` and the square root of ``n``."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + root) / ALPHA + L2))


def sparse_rows(texts: list[str], labels: list[int], numbers: WordNumbers) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Each text's distinct features with the bias, their values, and its label."""
    index, owner, value = features(texts, numbers)
    found, where = np.unique(owner << BITS | index, return_inverse=True)
    value = np.bincount(where, value, len(found))
    cuts = np.searchsorted(found, np.arange(1, len(texts)) << BITS)
    return [(np.append(i, 1 << BITS).astype(np.int32), np.append(v, 1.0).astype(np.float32), y)
            for i, v, y in zip(np.split(found & (1 << BITS) - 1, cuts), np.split(value, cuts), labels)]


def train_quality_model(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from every labelled row. Without any, every text scores 0.5.

    Tasks learn weights from their share of the rows, a few thousand rows at a time. A feature's final weight
    is the mean of theirs, in which each counts by what it has learnt about that feature.
    """
    chosen = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("y"), F.col(text).alias("t"))
    copies = max(1, chosen.select("y").count() // COPY_ROWS)  # small tables train few copies

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, z, n = WordNumbers(word_number), np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        held: list[tuple[np.ndarray, np.ndarray, int]] = []
        for block in blocks(batches, "t"):
            held += sparse_rows([t or "" for t in block.column("t").to_pylist()], block.column("y").to_pylist(), numbers)
            if len(held) >= HELD_ROWS:
                follow_the_leader(z, n, held)
                held = []
        follow_the_leader(z, n, held)
        weights = leader(z, np.sqrt(n))
        if n.any():
            for at in range(0, len(n), SLICE):
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), *(pa.array([x[at:at + SLICE].astype(np.float32).tobytes()]) for x in (n, weights))],
                                                 names=["at", "n", "w"])

    def average(copies: pa.Table) -> pa.Table:
        pairs = sorted(zip(copies.column("n").to_pylist(), copies.column("w").to_pylist()))
        n, w = (np.stack([np.frombuffer(x, np.float32) for x in own]).astype(float) for own in zip(*pairs))
        mean = (n * w).sum(axis=0) / np.maximum(n.sum(axis=0), 1e-30)
        return pa.table({"at": copies.column("at")[:1], "w": [mean.astype(np.float32).tobytes()]})

    learnt = chosen.coalesce(copies).mapInArrow(learn, "at int, n binary, w binary").groupBy("at").applyInArrow(average, "at int, w binary")
    slices = sorted(learnt.collect())  # 4 MB whatever the data
    if not slices:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    final = np.concatenate([np.frombuffer(row.w, np.float32) for row in slices])
    return QualityModel(final[:-1], float(final[-1]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB whatever the data

    def prepare():
        numbers = WordNumbers(word_number)

        def make(texts: list[str]):
            score = shared.value.score(texts, numbers)
            return score, (score >= 0.5).astype(np.int32)
        return make

    return map_texts(docs, text, [("score", "double"), ("predicted", "int")], prepare, keep)
