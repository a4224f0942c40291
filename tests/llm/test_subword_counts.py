"""The attention model: the token frequencies behind it and what it can tell apart."""

from __future__ import annotations

import numpy as np

from bazaar.llm.attention import AttentionModel, Vocabulary, first_weights, gradient, train, windows
from bazaar.llm.language_model import read_texts, train_attention

from conftest import most_rows_in_a_group


def test_frequencies_cover_whole_texts(spark):
    texts = ["a" * 20_000 + "bc" * 9_000 + chr(100 + i) for i in range(8)] + [None, ""]
    rows = [(i, False, t) for i, t in enumerate(texts)] + [(99, True, "held out")]
    docs = spark.createDataFrame(rows, "key bigint, held boolean, text string").repartition(3)
    got = train_attention(read_texts(docs, {bytes([i]): i for i in range(256)}), 256, rounds=0).vocabulary
    counts = np.bincount(np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8), minlength=257)
    counts[256] = len(texts)  # each text has an end
    want = Vocabulary.of(counts.astype(float))
    assert np.array_equal(got.classes, want.classes) and np.array_equal(got.inputs, want.inputs) and np.allclose(got.within, want.within)


def test_each_block_is_written_and_read_on_its_own(spark):
    texts = [chr(97 + i) * 3_000_000 for i in range(6)]
    docs = spark.createDataFrame([(i, False, t) for i, t in enumerate(texts)], "key bigint, held boolean, text string").coalesce(1)
    stored = read_texts(docs, {bytes([i]): i for i in range(256)})
    assert stored.count() >= 4 and most_rows_in_a_group(stored) == 1


def test_rare_ids_are_predicted_from_what_precedes_them():
    random = np.random.default_rng(4)
    ids = np.repeat(random.integers(0, 300, 40_000), 2) + np.tile([0, 300], 40_000)  # each id is followed by its own partner
    ends = np.array([len(ids)])
    vocabulary = Vocabulary.of(np.append(np.bincount(ids, minlength=600), 1.0))
    source, target, _ = windows(ids, ends, 600)
    inputs, targets = vocabulary.inputs[source], np.where(target >= 0, vocabulary.inputs[target], -1)
    weights = first_weights(vocabulary)
    before = AttentionModel(vocabulary, weights).log10(ids, ends)[0]
    for turn in range(6):
        weights = train(weights, inputs, targets, seed=turn)
    assert AttentionModel(vocabulary, weights).log10(ids, ends)[0] > 0.75 * before


def test_gradient_is_the_slope_of_the_log_probability():
    random = np.random.default_rng(5)
    vocabulary = Vocabulary.of(random.integers(0, 50, 1001).astype(float))
    weights = {name: value + random.normal(0, 0.1, value.shape).astype(np.float32) for name, value in first_weights(vocabulary).items()}
    ids, ends = random.integers(0, 1000, 700), np.array([300, 300, 700])
    source, target, _ = windows(ids, ends, 1000)
    slopes = gradient(weights, vocabulary.inputs[source], np.where(target >= 0, vocabulary.inputs[target], -1))

    def loss(name: str, step: float) -> float:
        moved = weights | {name: weights[name] + np.float32(step) * slopes[name] / np.linalg.norm(slopes[name])}
        return -AttentionModel(vocabulary, moved).log10(ids, ends).sum() * np.log(10) / (len(ids) + len(ends))

    for name, slope in slopes.items():
        assert np.isclose((loss(name, 0.02) - loss(name, -0.02)) / 0.04, np.linalg.norm(slope), rtol=0.03), name
