"""Comparing the members of candidate buckets with each other. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bazaar.llm import near_duplicates
from bazaar.llm.near_duplicates import compared_in_blocks, joined_groups, overlaps, shingles, similarity
from bazaar.llm.texts import WordNumbers, word_hash


def plain_components(near: np.ndarray, component: list[int]) -> list[int]:
    """The smallest component that near texts and given components connect each text with."""
    found = list(component)
    while True:
        lower = [min(found[j] for j in range(len(found)) if near[i, j] or component[i] == component[j]) for i in range(len(found))]
        if lower == found:
            return found
        found = lower


def variants(many: int) -> list[str]:
    """Copies of one text with a few words replaced each: near the original, but often not near each other."""
    pick = random.Random(6)
    original = [f"w{i}" for i in range(120)] + ["again"] * 12
    copies = [" ".join(original)]
    for number in range(many - 1):
        own = list(original)
        for at in pick.sample(range(120), pick.choice([1, 2, 3])):
            own[at] = f"x{number}"
        copies.append(" ".join(own))
    return copies


@pytest.mark.parametrize("block", [512, 7])
def test_blocks_join_what_near_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 50)
    texts = variants(40) + ["other words that are not near to any of them", "one two three"]
    component = [i - i % 4 for i in range(len(texts))]
    component[-2:] = [40, 41]
    owner, element, weight = shingles(texts, WordNumbers(word_hash))
    cuts = np.searchsorted(owner, np.arange(1, len(texts)))
    bags = list(zip(np.split(element, cuts), np.split(weight, cuts)))
    near = np.array([[similarity(a, b) >= 0.8 for b in bags] for a in bags])
    assert not near[:40, :40].all()

    split = spark.createDataFrame([(5, i, c) for i, c in enumerate(component)], "bucket bigint, key bigint, component bigint")
    rows = compared_in_blocks(split, spark.createDataFrame(list(enumerate(texts)), "key bigint, text string"), 0.8).collect()
    joined = {i: c for i, c in enumerate(component)}
    for _ in component:
        for a, b in rows:
            joined = {i: min(a, b) if c in (a, b) else c for i, c in joined.items()}
    assert list(joined.values()) == plain_components(near, component)


def test_a_large_group_gives_one_row_per_member():
    bags = [np.arange(100, dtype=np.uint64) + np.uint64(i % 3) for i in range(600)]
    assert overlaps(bags[:3])[np.triu_indices(3, 1)].tolist() == [99, 98, 99]
    left, right = joined_groups(np.arange(600), bags, 0.8)
    assert left.tolist() == list(range(1, 600)) and set(right.tolist()) == {0}
